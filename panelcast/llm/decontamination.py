"""Finding benchmark passages in documents, with DataFrame functions only.

Every item is compared with document windows of its own size:

1. A window as similar to an item as asked shares at least one five-word
   shingle with it, at some alignment. A join on shingle hashes finds those
   alignments.
2. Each such window gets a 64-bit SimHash. It is looked up by bit blocks: with
   one block more than the radius, two fingerprints within the radius agree in
   at least one whole block.
3. The exact similarity of the two shingle lists decides, each distinct shingle
   weighted by how often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import saved, with_keys

#: Bits by which fingerprints may differ. Lists that are 75% alike differ by 11 of 64 bits on average, with a deviation of 3.
RADIUS = 24
SIMILARITY = 0.75
#: Item shingles that are broadcast at once; a larger benchmark takes several passes over the documents.
BROADCAST_SHINGLES = 500_000

#: 64-bit SimHash of an array of hashes: a bit is set where most hashes have it.
_FINGERPRINT = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
    2 * aggregate({0}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1L AS int)) > size({0}), shiftleft(1L, b), 0L))"""
#: The fingerprint cut into one block more than the radius, as even as 64 bits allow.
_BLOCKS = f"""transform(sequence(0, {RADIUS}), i -> shiftrightunsigned({{0}}, cast(i * 64 div {RADIUS + 1} AS int))
    & (shiftleft(1L, cast((i + 1) * 64 div {RADIUS + 1} - i * 64 div {RADIUS + 1} AS int)) - 1L))"""
#: How many shingles two lists share, counting repeats.
_COMMON = """aggregate(array_intersect(item, window), 0, (n, x) -> n + least(
    size(filter(item, y -> y = x)), size(filter(window, y -> y = x))))"""


def _shingled(table: DataFrame, key: str) -> DataFrame:
    """Each row's ``key`` and the hashes of its five-word shingles in order; up to four words are one shingle."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), "[\\x20\\x09-\\x0D]+"), "")
    return (table.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("words")).where("size(words) > 0")
            .select(key, F.expr("""if(size(words) < 5, array(xxhash64(words)), transform(slice(words, 1, greatest(size(words) - 4, 0)),
                (w, i) -> xxhash64(w, words[i + 1], words[i + 2], words[i + 3], words[i + 4])))""").alias("shingles")))


def _leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    places = items.select("item_id", F.size("shingles").alias("length"), F.posexplode("shingles").alias("offset", "shingle"))
    # The outer form keeps Spark from testing the array's size below, where it would build the shingles once per word.
    aligned = saved(_shingled(docs, "doc_id").select("doc_id", F.posexplode_outer("shingles").alias("position", "shingle"))
                    .join(F.broadcast(places), "shingle")
                    .select("doc_id", "item_id", "length", F.expr("position - offset").alias("start")).distinct(), "benchmark-places")
    windows = (_shingled(with_keys(docs, aligned.select("doc_id").distinct(), "doc_id"), "doc_id").join(aligned, "doc_id")
               .select("doc_id", "item_id", "start",
                       F.expr("slice(shingles, greatest(start, 0) + 1, length + least(start, 0))").alias("window")))
    windows = saved(windows.withColumn("print", F.expr(_FINGERPRINT.format("window"))), "benchmark-windows")
    known = items.select("item_id", F.col("shingles").alias("item"), F.expr(_FINGERPRINT.format("shingles")).alias("item_print"))
    index = known.select("item_id", "item_print", F.posexplode(F.expr(_BLOCKS.format("item_print"))).alias("block", "bits"))
    near = (windows.select("*", F.posexplode(F.expr(_BLOCKS.format("print"))).alias("block", "bits"))
            .join(F.broadcast(index), ["item_id", "block", "bits"])
            .where(f"bit_count(print ^ item_print) <= {RADIUS}").dropDuplicates(["doc_id", "item_id", "start"]))
    common = F.expr(_COMMON)
    return (near.join(F.broadcast(known.select("item_id", "item")), "item_id").withColumn("common", common)
            .withColumn("similarity", F.col("common") / (F.size("item") + F.size("window") - F.col("common")))
            .where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.greatest("start", F.lit(0))).alias("first"))).alias("best"))
            .select("doc_id", "item_id", F.col("best.similarity").alias("similarity"),
                    (-F.col("best.first")).cast("bigint").alias("first_word")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, or a passage of its size that is at least 75% alike.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``similarity`` and
    ``first_word`` (where the best window starts, from 0), one row per pair.
    Case and white space don't matter. Null and blank texts hold nothing and
    are found nowhere. An item of up to four words is found only in documents
    of just those words. Repeated rows count once; other columns are ignored.
    """
    items = saved(_shingled(benchmark, "item_id").dropDuplicates(["item_id"]), "benchmark-shingles")
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    passes = -(-total // BROADCAST_SHINGLES) or 1
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    return reduce(DataFrame.union, (_leaks(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
                                           if passes > 1 else items) for i in range(passes)))
