"""Documents packed into training sequences of bounded length, with as little padding as possible.

Only the histogram of piece lengths, which has at most one number per length,
decides how sequences are filled. The longest piece left opens a sequence, as it
is the hardest to place. A bit set of reachable sums finds the combination of
the lengths left that fills the rest best, which is then taken out. The same combination is taken as often as its lengths last, so the
plan is short however large the corpus is, and pieces find their place in it by
their number among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.byte_level import TextEncoder
from panelcast.llm.tables import saved, with_keys
from panelcast.workers import ship_package

#: Documents encoded at a time.
SLICE = 500


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best; ``counts[n]`` pieces of length n are there.

    Of equally full combinations, one with long pieces is taken, as short ones are easier to place later.
    """
    sums, steps = 1, []  # bit n is set if some pieces have n ids together
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, chunk = min(int(counts[length]), room // length), 1
        while left > 0:
            taken = min(chunk, left)
            steps.append((length, taken, sums))
            sums |= sums << length * taken & (1 << room + 1) - 1
            left, chunk = left - taken, 2 * chunk
    total, chosen = sums.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan(counts: np.ndarray, room: int) -> np.ndarray:
    """Where the pieces of each length go, for ``counts[n]`` pieces of length n.

    A row for each length of each combination: the length, the number of the
    first piece that the row is about, pieces of this length per sequence, the
    first sequence and the place in it. Rows are in order of the first two.
    """
    counts, used, sequence, rows = counts.copy(), np.zeros_like(counts), 0, []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = fullest(counts, room - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            counts[length] -= n * times
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Encoded documents, cut where they are longer than ``length``.

    ``ids`` are little-endian unsigned 32-bit integers. ``part`` and ``nth``
    number the pieces of equal length: ``nth`` counts those of one ``part``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = TextEncoder(spec.value), [0] * (length + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                rows, numbers, starts, ids, sizes, nth = [], [], [], [], [], []
                for row, coded in enumerate(encoder.texts(part.column(2).to_pylist())):
                    coded += end
                    n = len(coded) // 4
                    for number, stop in enumerate(range((n - 1) % length + 1, n + 1, length)):
                        start = max(stop - length, 0)
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        sizes.append(stop - start)
                        ids.append(coded[4 * start: 4 * stop])
                        nth.append(seen[stop - start])
                        seen[stop - start] += 1
                held = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [held.column(0), held.column(1), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(nth, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "part", "piece", "start", "length", "nth", "ids"])

    docs = docs.select("doc_id", F.spark_partition_id().alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, part int, piece int, start bigint, length bigint, nth bigint, ids binary")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into few sequences of at most ``length`` ids.

    ``end_id`` follows each document. Only documents of more than ``length`` ids
    are cut; their first piece may be shorter than the others. Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``, its place in that sequence. Null and empty
    texts give the end id alone, and each repeated row is a document. Other
    columns of ``docs`` are ignored.
    """
    made = saved(pieces(docs, tokenizer_file, length, end_id), "pieces")
    tallies = saved(made.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-tallies")
    counts = np.zeros(length + 1, np.int64)
    for size, n in tallies.groupBy("length").agg(F.sum("n")).collect():  # a row per length
        counts[size] = n
    places = made.sparkSession.sparkContext.broadcast(plan(counts, length))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(sizes: pd.Series, number: pd.Series) -> pd.DataFrame:
        rows, sizes, number = places.value, sizes.to_numpy(), number.to_numpy()
        key = lambda size, n: size * (int(counts.max()) + 1) + n
        row = rows[np.searchsorted(key(rows[:, 0], rows[:, 1]), key(sizes, number), "right") - 1]
        within = number - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + within // row[:, 2], "offset": row[:, 4] + within % row[:, 2] * sizes})

    before = tallies.alias("t").select("part", "length", F.expr(
        "coalesce(sum(n) OVER (PARTITION BY length ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("before"))
    return (with_keys(made, before, ["part", "length"], "inner").withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "place.*"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (as in :func:`pack`) and ``documents``, the pieces' starts and ids in order."""
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.expr("aggregate(held, X'', (ids, h) -> ids || h.ids)").alias("ids"),
        F.transform("held", lambda h: F.struct(h["offset"].alias("offset"), h["doc_id"].alias("doc_id"))).alias("documents"))
