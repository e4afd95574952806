"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, tile string, windows string"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = {}
    for i, vector, label in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in map(float, vector)])
        usable[i] = min(usable.get(i, row), row)
    out = []
    for anchor, (label, query) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, (other, v) in usable.items() if i != anchor and len(v) == len(query))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def test_mining_equals_a_search_through_all_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "TILE", 150)
    monkeypatch.setattr(H, "ANCHORS", 20)
    monkeypatch.setattr(H, "LEAF", 8)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.2) for _ in range(6)] for _ in range(5)]
    rows = [(i, np.float32([c + rng.gauss(0, 0.1) for c in rng.choice(centres)]).tolist(), rng.randrange(4)) for i in range(500)]
    rows += [(i, rows[7][1], i % 3) for i in range(500, 700)]  # a large group of equal vectors
    rows += [(700, None, 1), (701, [], 1), (702, [1.0, None], 1), (703, [math.nan] * 6, 1), (704, [math.inf] * 6, 1), (705, [0.5] * 6, None),
             (None, [0.5] * 6, 1), (710, [0.5, 0.25], 1), (720, [0.5, 0.5], 1), (721, [0.5, 0.125], 2), (20, rows[3][1], 9), (20, rows[3][1], 9), (730, [0.0] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = H.hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 1000
    assert H.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_boxes_far_from_an_anchor_stay_closed():
    rng = np.random.default_rng(1)
    vectors = np.floor(np.concatenate([rng.normal(50 * c, 3, (1000, 3)) for c in range(-4, 5)]))
    tree, opened = H.BoxTree(vectors), []
    tree.starts = type("Watched", (list,), {"__getitem__": lambda self, i: opened.append(i) or list.__getitem__(self, i)})(tree.starts)
    best, = tree.best(np.array([1.0, 1, 1]), np.ones(9000, bool), tree.rows, [(-np.inf, np.inf)], 5)
    scores = vectors.sum(axis=1)
    assert best == sorted(zip((-scores).tolist(), range(9000)))[:5]
    assert len(opened) / 2 < 0.15 * len(tree.starts)
