"""From raw documents to token ids: the stages a training corpus goes through, in order.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the
columns of ``docs``. ``run`` writes what a stage returns and reads it again for
the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, decontamination, near_duplicates, quality_rules, queries, secret_scan
from panelcast.llm.tables import read, saved, saved_alone, with_keys


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.good_documents(docs, read(spark, data_dir, "labels"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row as ``doc``, with a ``row_key`` that tells rows apart, as ids can be missing or repeated; written, so that it never changes."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("doc")), "numbered")


def _by_row(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row_key").alias("doc_id"), "doc.text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group; one without an id only if none has one."""
    numbered = _numbered(docs)
    groups = saved_alone(lambda: near_duplicates.near_duplicates(_by_row(numbered)).select(F.col("doc_id").alias("row_key"), "component_id"),
                         "near-groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = (groups.join(numbered.select("row_key", "doc.doc_id"), "row_key")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key"))
    extra = saved(groups.select("row_key").join(first, "row_key", "left_anti"), "extra-copies")
    return with_keys(numbered, extra, "row_key", "left_anti").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    numbered = _numbered(docs)
    leaking = saved_alone(lambda: decontamination.benchmark_leaks(_by_row(numbered), read(spark, data_dir, "benchmark"))
                          .select(F.col("doc_id").alias("row_key")).distinct(), "leaking")
    return with_keys(numbered, leaking, "row_key", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in every text by a mark."""
    return secret_scan.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, queries.word_tokenizer()).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
