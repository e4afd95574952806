"""Near-duplicate groups by min-max hashing.

Each hash function gives two signature values, the smallest and the largest
hash of a document's shingles, so half as many hash evaluations fill a
signature. Bands of the signature propose pairs, whole shingle sets confirm
them, and connected documents form a group.

- Documents with equal shingle sets collapse into one class first.
- In every band bucket all members are compared with one of them only: the one
  that shares most buckets, which is usually the text the others derive from.
- Buckets whose members are still in different groups afterwards are searched
  for the missing links: members outside the bucket's largest group are compared
  with all others, in blocks of bounded size.
- The smallest and the largest hash of a short text often belong to the same few
  shingles, so bands can miss it. Short texts also share buckets by shingle:
  two of them that are alike have one in common among their rarest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from panelcast.llm.components import connected_components
from panelcast.llm.shingles import mix, shingle_set
from panelcast.llm.tables import saved, saved_alone, with_keys
from panelcast.workers import ship_package

HASHES = 60
#: Values in a band; 30 bands find a pair of longer texts of similarity 0.75 with probability 0.99999.
ROWS = 4
#: Texts of at most so many shingles are linked by shingle too. No link of a text with up to 75% of that is missed.
SHORT = 40
#: Similarity in percent from which two documents are linked.
PERCENT = 75
#: Share of equal signature values below which a pair isn't worth comparing: five deviations under ``PERCENT``.
LEAST_EQUAL = 0.55
#: Shingles in the texts of a bucket that one task compares with as many others: some 10 MB of text.
BLOCK = 1_500_000
#: Bytes of shingle sets that a task keeps while it confirms pairs.
KEPT = 16_000_000

_rng = np.random.default_rng(20240607)
_FACTORS = _rng.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, (HASHES, 1), np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest hash per function, side by side, for at least one shingle."""
    low, high = np.full(HASHES, 0xFFFFFFFF, np.uint32), np.zeros(HASHES, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        hashes = short[None, i: i + 4096] * _FACTORS + _OFFSETS
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    return np.column_stack((low, high)).ravel()


def band_keys(values: np.ndarray) -> np.ndarray:
    bands = values.reshape(-1, ROWS).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands, signatures, short = [], [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            short.append(shingles.view(np.int64) if 0 < len(shingles) <= SHORT else None)
            if len(shingles):
                values = signature(shingles)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(values))
                signatures.append(values.astype(np.uint8).tobytes())
            else:
                digests.append(None)
                bands.append(None)
                signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()), pa.array(short, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_digest", "bands", "signature", "short"])


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two shingle sets are similar enough to link their documents."""
    if 100 * min(len(x), len(y)) < PERCENT * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= PERCENT * (len(x) + len(y) - common)


class ShingleSets(dict):
    """Shingle sets by text, up to ``KEPT`` bytes of them."""

    used = 0

    def __missing__(self, text: str) -> np.ndarray:
        shingles = shingle_set(text)
        self.used += len(text) + shingles.nbytes
        if self.used > KEPT:
            self.clear()
            self.used = len(text) + shingles.nbytes
        self[text] = shingles
        return shingles


@F.pandas_udf(BooleanType())
def _similar(texts: pd.Series, others: pd.Series) -> pd.Series:
    sets = ShingleSets()
    return pd.Series([similar(sets[a], sets[b]) for a, b in zip(texts, others)], dtype=bool)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""
    pairs = saved(pairs, "near-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(with_keys(docs, ids, "doc_id"), "near-texts")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(_similar("text_a", "text_b")).select("a", "b"))


def _links_between(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different groups that a block of a bucket's outsiders has with a block of all its members.

    Signatures rule out most pairs, and whole shingle sets decide on the rest.
    A pair that shares several bands is looked at in the first one only. One
    link joins a text to a group, so the group's other members are passed over.
    """
    left, right = rows[rows["seeks"]], rows[~rows["seeks"]]
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    codes = np.frombuffer(b"".join(right["signature"]), np.uint8).reshape(len(right), -1)
    bands = np.array(right["bands"].tolist(), np.int64).reshape(len(right), -1)
    sizes, groups, ids, texts, outside = (right[c].to_numpy() for c in ("n_shingles", "component", "doc_id", "text", "outside"))
    sets, found = ShingleSets(), []
    columns = ("doc_id", "n_shingles", "component", "signature", "bands", "text", "slot")
    for doc, size, group, sketch, own_bands, text, slot in zip(*(left[c] for c in columns)):
        near = np.flatnonzero((groups != group) & (~outside | (ids > doc))
                              & (100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)))
        shared = bands[near] == np.asarray(own_bands)
        here = ~shared.any(axis=1) if slot < 0 else shared.argmax(axis=1) == slot
        alike = (codes[near] == np.frombuffer(sketch, np.uint8)).mean(axis=1) >= LEAST_EQUAL
        joined = set()
        for i in near[here & (alike | (size <= SHORT))]:
            if groups[i] not in joined and similar(sets[text], sets[texts[i]]):
                joined.add(groups[i])
                found.append((max(doc, ids[i]), min(doc, ids[i])))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def blocks_to_search(members: DataFrame, classes: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """What each task needs to find missing links in buckets that still hold members of several groups.

    Every member goes to each block of outsiders, and every outsider to each block of members.
    Two members alone have been compared already. Of buckets with the same members only the one
    of the first band is searched, as a pair is looked at in the first band that it shares.
    """
    placed = saved(members.join(groups, "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")), "near-members")
    buckets = (placed.groupBy("band", "component").agg(
        F.sum("n_shingles").alias("n"), F.count(F.lit(1)).alias("size"), F.min("slot").alias("slot"), F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"), F.expr("bit_xor(xxhash64(doc_id))").alias("hash"))
        .groupBy("band").agg(
            F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("groups"), F.min("slot").alias("slot"),
            F.struct(F.sum("size").alias("size"), F.min("first"), F.max("last"), F.expr("bit_xor(hash)")).alias("members"))
        .where("groups > 1 AND members.size > 2"))
    mixed = saved(buckets.groupBy("members").agg(F.min(F.struct(F.expr("slot < 0"), "slot", "band", "main", "all")).alias("b")).select(
        "b.band", F.col("b.main.component").alias("main"), F.ceil(F.col("b.all") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("b.all") - F.col("b.main.n")) / BLOCK).cast("int").alias("outer_blocks")), "near-mixed")
    open_members = saved(placed.drop("n_shingles").join(mixed, "band").withColumn("outside", F.col("component") != F.col("main")), "near-open")
    texts = saved(with_keys(docs, open_members.select("doc_id").distinct(), "doc_id"), "near-texts")
    whole = (open_members.join(classes.select("doc_id", "n_shingles", "signature", "bands"), "doc_id").join(texts, "doc_id")
             .withColumn("hash", F.xxhash64("doc_id")))
    sought = whole.select("*", F.explode(F.expr(
        "transform(sequence(0, outer_blocks - 1), i -> struct(false AS seeks, cast(pmod(hash, blocks) AS int) AS block, i AS outer))")).alias("place"))
    seeking = whole.where("outside").select("*", F.explode(F.expr(
        "transform(sequence(0, blocks - 1), i -> struct(true AS seeks, i AS block, cast(pmod(hash, outer_blocks) AS int) AS outer))")).alias("place"))
    return sought.union(seeking).select("band", "slot", "place.*", "doc_id", "n_shingles", "component", "outside", "signature", "bands", "text")


def _rarest_shingles(classes: DataFrame) -> DataFrame:
    """Buckets of short texts that share one of their rarest shingles.

    Of two sets that are alike enough, each has a common shingle among its first
    ``n - ceil(0.75 n) + 1`` in any order that both follow.
    """
    shingles = saved(classes.where("short IS NOT NULL").select("doc_id", "n_shingles", F.explode("short").alias("band")), "short-shingles")
    uses = shingles.groupBy("band").agg(F.count(F.lit(1)).alias("uses"))
    order = Window.partitionBy("doc_id").orderBy("uses", "band")
    return (shingles.join(uses, "band").withColumn("place", F.row_number().over(order))
            .where(f"uses > 1 AND place <= n_shingles - ceil(n_shingles * {PERCENT} / 100) + 1")
            .select("doc_id", "n_shingles", F.lit(-1).alias("slot"), "band"))


def sketched(docs: DataFrame) -> DataFrame:
    """What groups are formed from: each text's number of shingles, digest, bands, signature and, if it is short, its shingles."""
    return docs.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>, signature binary, "
                                      "short array<bigint>")


def _groups(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The component of every class that is linked with another."""
    banded = saved(classes.select("doc_id", "n_shingles", F.posexplode("bands").alias("slot", "band"))
                   .union(_rarest_shingles(classes)), "near-banded")
    buckets = saved(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-buckets")
    members = saved(banded.join(buckets, "band"), "near-bucketed")
    scores = members.groupBy("doc_id").agg(F.sum("n").alias("score"))
    pivots = saved(members.join(scores, "doc_id").groupBy("band").agg(F.max(F.struct("score", (-F.col("doc_id")).alias("order"))).alias("best"))
                   .select("band", (-F.col("best.order")).alias("pivot")), "near-pivots")
    stars = saved_alone(lambda: confirmed(members.join(pivots, "band").where("doc_id <> pivot").select(
        F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct(), docs), "near-links")
    groups = connected_components(stars)
    missing = saved_alone(lambda: blocks_to_search(members.select("band", "slot", "doc_id", "n_shingles"), classes, groups, docs)
                          .groupBy("band", "block", "outer").applyInPandas(_links_between, "a bigint, b bigint").distinct(), "near-links")
    if not missing.isEmpty():
        groups = connected_components(stars.union(missing))
    return groups


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id`` bigint, ``text``) whose five-word shingles are at least 75% alike.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether this is that row).
    A null or blank text has no shingles and stays alone; a text of fewer than
    five words has one shingle. Repeated rows are equal sets and share a group.
    Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = saved(sketched(docs), "near-sketches")
    classes = saved(sketches.where("set_digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_digest")
                    .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "signature", "short")).alias("least"))
                    .select("set_digest", "least.*"), "near-classes")
    groups = saved_alone(lambda: _groups(classes, docs), "near-groups")
    placed = saved(classes.select("set_digest", "doc_id").join(groups, "doc_id", "left")
                   .select("set_digest", F.coalesce("component", "doc_id").alias("component_id")), "near-groups")
    return (sketches.select("doc_id", "n_shingles", "set_digest").join(placed, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
