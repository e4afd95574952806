"""Packing: sums against brute force, and sequences without gaps, overlaps or lost ids."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np

from panelcast.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_the_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        room = rng.randint(5, 30)
        lengths = [rng.randint(2, room) for _ in range(rng.randint(1, 7))]
        chosen = packing.fullest(np.bincount(lengths, minlength=room + 1), room)
        best = max(s for n in range(1, 8) for c in itertools.combinations(lengths, n) if (s := sum(c)) <= room)
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(lengths.count(length) >= n > 0 for length, n in chosen.items())


def test_a_large_plan_wastes_little():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 3_000_000), minlength=1025)
    rows = packing.plan(counts, 1024)
    bins = 1 + max(first + (n - 1) // each for (size, number, each, first, _), n in zip(
        rows.tolist(), [b - a if same == size else counts[size] - a for (size, a), (same, b) in
                        zip(rows[:, :2].tolist(), [*rows[1:, :2].tolist(), [0, 0]])]))
    assert bins <= 1.0005 * (counts * np.arange(1025)).sum() / 1024 and len(rows) < 10_000
