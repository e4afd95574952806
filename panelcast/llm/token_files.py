"""Token ids in compact binary files.

A file is a row of blocks. Within a block, ids are replaced by their rank in
the block's own frequency order, so common ids are small numbers. A rank takes
one to four bytes; the lengths of four ranks stand in one control byte, apart
from the data. Blocks follow each other in document order, within a file and
from file to file.

Block, all little-endian: ``TOKB``, then the number of documents, of distinct
ids, of ids and of data bytes (uint64 each); document ids (int64); ids per
document (uint32); the distinct ids by falling frequency (uint32); control
bytes, the first rank in the lowest two bits; data bytes; a line feed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.binary_files import read_files, write_blocks
from panelcast.llm.byte_level import TextEncoder
from panelcast.workers import ship_package

MAGIC, HEADER = b"TOKB", struct.Struct("<4s4Q")
#: A block ends with the document that reaches so many ids; so many blocks go into a file.
BLOCK_IDS, BLOCKS_PER_FILE = 2_000_000, 8
SLICE = 500
#: For each control byte, the lengths of its four ranks.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes."""
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    codes = np.append(lengths - 1, np.zeros(-len(ranks) % 4, np.uint8)).reshape(-1, 4).astype(np.uint8)
    return (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ranks, their lengths looked up by control byte."""
    lengths = LENGTHS[control].ravel()[:n].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    data = np.append(data, np.zeros(4, np.uint8))
    ranks = data[starts].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(lengths > i)
        ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def write_block(doc_ids: list[int], counts: list[int], ids: np.ndarray) -> bytes:
    frequency = np.bincount(ids)
    ranked = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank_of = np.zeros(len(frequency), np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    control, data = pack(rank_of[ids])
    return b"".join((HEADER.pack(MAGIC, len(doc_ids), len(ranked), len(ids), len(data)), np.array(doc_ids, "<i8").tobytes(),
                     np.array(counts, "<u4").tobytes(), ranked.astype("<u4").tobytes(), control, data))


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, ids per document, all ids) of each block in a file."""
    at = 0
    while at < len(content):
        magic, n_docs, n_distinct, n, n_data = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        at, parts = at + HEADER.size, []
        for kind, count in (("<i8", n_docs), ("<u4", n_docs), ("<u4", n_distinct), (np.uint8, -(-n // 4)), (np.uint8, n_data)):
            parts.append(np.frombuffer(content, kind, count, at))
            at += parts[-1].nbytes
        at += 1
        yield parts[0], parts[1], parts[2][unpack(parts[3], parts[4], n)]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every whole text and write the ids, with ``end_id`` after each document, in ascending ``doc_id`` order.

    Takes a byte-level vocabulary file of the ``tokenizers`` library. Null
    texts count as empty and give the end id alone. Rows without an id come
    first, as document -1. Repeated ids stay next to each other, each row as a document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, coded, size = TextEncoder(spec.value), [], [], 0

        def block() -> pa.RecordBatch:
            made = write_block(doc_ids, [len(c) // 4 for c in coded], np.frombuffer(b"".join(coded), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], names=["block"])

        for batch in rows:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.texts(part.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    size += len(coded[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield block()
                        doc_ids, coded, size = [], [], 0
        if doc_ids:
            yield block()

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    write_blocks(ordered.mapInArrow(blocks, "block binary"), path, "\n", BLOCKS_PER_FILE)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document, decoded from them.

    ``doc_id``, ``block`` (the first document of its block), ``offset`` (ids
    before it in the block), ``n_tokens``, ``ids_crc32`` (of its ids as 32-bit
    little-endian integers), ``file`` and ``number`` (the block's place in it).
    Blocks are in order by ``block``, ``file`` and ``number``, as documents that share an id can fill several.
    """
    ship_package(spark)

    def digests(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for content, file in zip(batch.column(0), batch.column(1).to_pylist()):
                for number, (doc_ids, counts, ids) in enumerate(read_blocks(content.as_py())):
                    ends = np.cumsum(counts, dtype=np.int64)
                    starts = ends - counts
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crc = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    columns = [doc_ids, np.full(len(doc_ids), doc_ids[0]), starts, counts.astype(np.int64), np.array(crc, np.int64),
                               [file] * len(doc_ids), np.full(len(doc_ids), number)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                     names=["doc_id", "block", "offset", "n_tokens", "ids_crc32", "file", "number"])

    return read_files(spark, path).mapInArrow(
        digests, "doc_id bigint, block bigint, offset bigint, n_tokens bigint, ids_crc32 bigint, file string, number bigint")
