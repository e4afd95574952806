"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import (alignment, bpe, chat, decontamination, licences, near_duplicates, packing, perplexity, quality_rules,
                           secret_scan, token_files, warc)
from panelcast.llm.tables import new_folder, read, saved


def word_tokenizer() -> str:
    """The vocabulary file with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_level_tokenizer() -> str:
    """The byte-level vocabulary file in that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judgements(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def token_files_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compact token files and describe each document from the files."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), byte_level_tokenizer(), path, end_id=2)
    found = saved(token_files.read_token_digests(spark, path), "token-digests")
    place = ["block", "file", "number"]
    blocks = found.groupBy(*place).agg(F.sum("n_tokens").alias("n"))  # a row for some two million ids
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*place, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before"))
    return found.join(starts, place).select("doc_id", (F.col("ids_before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def word_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = word_tokenizer()
    coded = bpe.decode(bpe.encode(read(spark, data_dir, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def licences_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that is, or names in a line, a known licence."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document under a model of trusted text, and whether it is kept."""
    return perplexity.perplexity_verdicts(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return chat.perspectives(read(spark, data_dir, "conversations"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and describe each page from the archives."""
    path = new_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.archived_pages(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the similarity."""
    return decontamination.benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of it stays."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document, and how common their links are in the corpus."""
    aligner = alignment.Aligner(spark, byte_level_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return aligner.align(read(spark, data_dir, "documents")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.expr("if(n_a = 0, '', sha2(groups, 256))").alias("groups_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence of 1,024 ids that holds each piece of every document, and the piece's place in it."""
    packed = packing.pack(read(spark, data_dir, "documents"), byte_level_tokenizer())
    return packed.select(F.col("doc_id").cast("bigint").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
