"""Hard negatives: rows of other labels that score close to an anchor's own positives.

Vectors are laid into tiles, and each tile into a tree of bounding boxes, packed by
sorting and cutting one component after the other. A box gives an interval for
every product of a component with the anchor's, so their sum bounds the scores
inside. The best box is opened first. Boxes outside all score windows, or
strictly below the last row kept, are never opened.

Anchors and tiles meet in blocks of bounded size. Where vectors point in all
directions alike, boxes rule out little and most rows are scored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import saved
from panelcast.workers import ship_package

#: Components are rounded down to multiples of 1 / ``STEPS``, so that scores are whole numbers and ties are exact.
STEPS = 256
#: Rows in a tile, and anchors that it meets in one task.
TILE, ANCHORS = 20_000, 2_000
#: Rows in the lowest boxes, and boxes in a higher one.
LEAF, FANOUT = 128, 8
#: Length of a whole-number vector from which sums might not be exact.
LONGEST = 2.0 ** 22


class BoxTree:
    """Rows packed into nested bounding boxes: ``levels[0]`` holds the lowest boxes."""

    def __init__(self, vectors: np.ndarray):
        order = self._packed(vectors, np.arange(len(vectors)), np.argsort(-vectors.var(axis=0), kind="stable").tolist())
        self.rows = np.concatenate(order)
        self.vectors = vectors[self.rows]
        starts = np.cumsum([0, *map(len, order)])
        self.starts = starts.tolist()
        low, high = np.minimum.reduceat(self.vectors, starts[:-1]), np.maximum.reduceat(self.vectors, starts[:-1])
        self.levels = [(low, high)]
        while len(low) > 1:
            firsts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)
            self.levels.append((low, high))

    def _packed(self, vectors: np.ndarray, rows: np.ndarray, components: list[int]) -> list[np.ndarray]:
        """Rows of each lowest box: slabs along the first component, each cut along the next ones."""
        boxes = -(-len(rows) // LEAF)
        if boxes <= 1:
            return [rows]
        if not components:
            return [rows[i: i + LEAF] for i in range(0, len(rows), LEAF)]
        slabs = int(np.ceil(boxes ** (1 / len(components)) - 1e-9))
        size = LEAF * -(-boxes // slabs)
        rows = rows[np.argsort(vectors[rows, components[0]], kind="stable")]
        return [box for i in range(0, len(rows), size) for box in self._packed(vectors, rows[i: i + size], components[1:])]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple[float, int]]]:
        """For each window of scores, the ``k`` best allowed rows in it: (minus score, id), ties by smaller id.

        ``allowed`` and ``ids`` are in the tree's order of rows.
        """
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        floors = [low for low, _ in windows]  # a row below its window's floor can't be among the best

        def bounds(level: int, first: int, last: int) -> Iterator[tuple[float, float, int, int]]:
            low, high = (side[first:last] for side in self.levels[level])
            return zip((-(high @ up + low @ down)).tolist(), (low @ up + high @ down).tolist(), [level] * (last - first), range(first, last))

        queue = list(bounds(len(self.levels) - 1, 0, 1))
        while queue:
            most, least, level, box = heapq.heappop(queue)
            if -most < min(floors):
                break
            if not any(-most >= floor and least <= high for floor, (_, high) in zip(floors, windows)):
                continue
            if level:
                first = box * FANOUT
                for child in bounds(level - 1, first, min(first + FANOUT, len(self.levels[level - 1][0]))):
                    heapq.heappush(queue, child)
                continue
            span = slice(self.starts[box], self.starts[box + 1])
            scores = self.vectors[span] @ anchor
            for i, (_, high) in enumerate(windows):
                fits = np.flatnonzero(allowed[span] & (scores >= floors[i]) & (scores <= high))
                if len(fits):
                    found[i] = heapq.nsmallest(k, [*found[i], *zip((-scores[fits]).tolist(), ids[span][fits].tolist())])
                    if len(found[i]) == k:
                        floors[i] = -found[i][-1][0]
        return found


def _matrix(table: pa.Table, size: int) -> tuple[pa.Table, np.ndarray]:
    """The rows whose vector has ``size`` components, and these vectors."""
    held = table.filter(pa.compute.equal(pa.compute.list_value_length(table["vector"]), size))
    return held, pa.compute.list_flatten(held["vector"]).to_numpy().reshape(-1, size)


def _search(tiles: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every tile for each window of each anchor.

    ``anchors`` has ``windows``, an array of (``key``, ``low``, ``high``). Returns ``anchor_id``, ``key``, ``vec_id`` and ``score``.
    """
    schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "key", "vec_id", "score")])

    def search(rows: pa.Table, sought: pa.Table) -> pa.Table:
        out = []
        for size in pa.compute.unique(pa.compute.list_value_length(sought["vector"])).to_pylist():
            held, vectors = _matrix(rows, size)
            if not held.num_rows:
                continue
            tree = BoxTree(vectors)
            ids, labels = (held[name].to_numpy()[tree.rows] for name in ("vec_id", "label"))
            wanted, queries = _matrix(sought, size)
            for anchor, label, query, windows in zip(*(wanted[name].to_pylist() for name in ("vec_id", "label")), queries, wanted["windows"].to_pylist()):
                allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                limits = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in windows]
                for window, best in zip(windows, tree.best(query, allowed, ids, limits, k)):
                    out += [(anchor, window["key"], other, int(-score)) for score, other in best]
        return pa.Table.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)] if out else [pa.array([], pa.int64())] * 4, schema=schema)

    last = tiles.agg(F.max("tile")).first()[0]
    if last is None:
        return tiles.sparkSession.createDataFrame([], "anchor_id bigint, key bigint, vec_id bigint, score bigint")
    blocks = -(-anchors.count() // ANCHORS) or 1
    rows = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sought = (anchors.drop("tile").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    return (rows.groupBy("tile", "block").cogroup(sought.groupBy("tile", "block"))
            .applyInArrow(search, "anchor_id bigint, key bigint, vec_id bigint, score bigint"))


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``anchors`` selects.

    A row's score is its inner product with the anchor, in steps of 1/256 per
    component. An anchor's positives are its best rows of the same label. For
    each, the best rows of other labels are taken whose score is within
    ``window``, in percent of the positive's score. Ties go to smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Fewer rows are returned where
    fewer fit. Rows without an id or a label, and vectors that are null, empty,
    or hold a component that is null or not finite, take no part; nor do
    vectors longer than 16,384. Vectors are compared with those of as many
    components. Of rows with one id, that with the smallest label and vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = f"transform(vector, x -> floor({STEPS} * x))"
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("is_anchor"))
            .where(usable).where(f"sqrt(aggregate(vector, 0D, (s, x) -> s + x * x)) <= {LONGEST / STEPS}")
            .withColumn("vector", F.expr(whole).cast("array<double>"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    rows = saved(rows, "vectors")
    count = -(-rows.count() // TILE) or 1
    tiles = saved(rows.repartitionByRange(count, F.size("vector"), F.col("vector")[0], "vec_id").withColumn("tile", F.spark_partition_id()), "tiles")

    every = F.array(F.struct(F.lit(0).cast("bigint").alias("key"), F.lit(None).cast("bigint").alias("low"), F.lit(None).cast("bigint").alias("high")))
    asked = tiles.where("is_anchor").drop("is_anchor")
    held = tiles.drop("is_anchor")
    best = saved(_first(_search(held, asked.withColumn("windows", every), positives, True), positives)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = window
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("key"), F.ceil(F.expr(f"positive_score * {low}BD / 100")).cast("bigint").alias("low"),
        F.floor(F.expr(f"positive_score * {high}BD / 100")).cast("bigint").alias("high"))).alias("windows"))
    found = _first(_search(held, saved(asked.join(limits, "vec_id"), "anchors"), negatives, False), negatives)
    return (found.withColumnsRenamed({"key": "positive_id", "vec_id": "negative_id", "score": "negative_score"}).join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
