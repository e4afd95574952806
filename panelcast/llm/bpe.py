"""Byte-pair encoding with word ends, and decoding, for vocabulary files of the ``tokenizers`` library.

A word's parts stand in one contiguous array, beside the merge rank of every
neighbouring pair. The smallest rank is found by scanning, its boundary is
deleted and the two ranks around it are refreshed. NumPy does this for all
words of one length at once; the rare long ones use a heap.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelcast.llm.byte_level import Remembered
from panelcast.workers import ship_package

#: Rank of a pair that doesn't merge.
NEVER = 1 << 30
#: Bytes of a word from which a heap is used.
LONG = 64
#: Documents encoded at a time.
SLICE = 500
#: Strings of these characters are already in normal form; other ones go through the library's normalizer.
_PLAIN = regex.compile(r"[!-;=-~\xa1-\u024f]+")


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of strings without white space."""

    def __init__(self, spec: str):
        parsed, library = json.loads(spec), Tokenizer.from_str(spec)
        model = parsed["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = _byte_symbols()
        self.byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + suffix] for s in symbols], np.int64)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.size = max(vocabulary.values()) + 2
        self.ranks = {vocabulary[a] * self.size + vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        pairs = np.array(list(self.ranks), np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.append(pairs[order], np.iinfo(np.int64).max), np.append(order, NEVER)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of short words of equal length, all merged side by side: a row for each word."""
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = np.column_stack((self.inner[letters[:, :-1]], self.last[letters[:, -1]]))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        done: list[np.ndarray | None] = [None] * len(words)
        row = np.arange(len(words))
        while True:
            least = ranks.min(axis=1, initial=NEVER)
            for i in np.flatnonzero(least == NEVER):
                done[row[i]] = parts[i]
            going = least < NEVER
            if not going.any():
                return done
            row, parts, ranks, least = row[going], parts[going], ranks[going], least[going]
            at, lines, columns = ranks.argmin(axis=1), np.arange(len(row)), np.arange(parts.shape[1])
            parts[lines, at] = self.merged[least]
            parts = parts[columns != at[:, None] + 1].reshape(len(row), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(row), -1)
            inside = np.flatnonzero(at > 0)
            ranks[inside, at[inside] - 1] = self._rank(parts[inside, at[inside] - 1], parts[inside, at[inside]])
            inside = np.flatnonzero(at < ranks.shape[1])
            ranks[inside, at[inside]] = self._rank(parts[inside, at[inside]], parts[inside, at[inside] + 1])

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same merges from a heap of (rank, position); deleted parts are -1."""
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.ranks[p], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (p := a * self.size + b) in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (p := parts[a] * self.size + parts[b]) in self.ranks:
                    heapq.heappush(heap, (self.ranks[p], a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0])

    def _words(self, text: str) -> list[bytes | int]:
        """The words of a string in UTF-8, and the ids of special tokens in it."""
        if _PLAIN.fullmatch(text):
            return [word.encode() for word in self.words.findall(text.lower())]
        found: list[bytes | int] = []
        for piece in self.at_special.split(text) if self.at_special else [text]:
            if piece in self.special:
                found.append(self.special[piece])
            elif piece:
                found += [bytes(map(self.byte_of.__getitem__, word))
                          for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))]
        return found

    def strings(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of every string; each distinct word is merged once."""
        words = [self._words(text.decode()) for text in texts]
        by_length: dict[int, list[bytes]] = defaultdict(list)
        for word in {w for found in words for w in found if isinstance(w, bytes)}:
            by_length[len(word)].append(word)
        ids: dict[bytes | int, bytes] = {i: np.array([i], "<i4").tobytes() for i in self.special.values()}
        for length, same in by_length.items():
            merged = self.merge(same) if length < LONG else map(self.merge_long, same)
            ids |= {word: parts.astype("<i4").tobytes() for word, parts in zip(same, merged)}
        return [b"".join([ids[word] for word in found]) for found in words]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


@lru_cache(maxsize=1)
def _tokens(spec: str) -> pa.Array:
    parsed = json.loads(spec)
    by_id = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())


def _spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    parsed = json.loads(spec)
    if parsed["model"]["type"] != "BPE" or parsed["model"].get("unk_token") or parsed.get("decoder"):
        raise ValueError(f"{tokenizer_file}: only BPE files without an unknown token and without a decoder are read")
    return spec


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (array of int), one row per input row.

    The ids are those that the library gives without adding special tokens.
    White space separates words in these vocabularies, so each text is cut
    there and every distinct string is encoded once per task. Null and blank
    texts give an empty array. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(_spec(tokenizer_file))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(_encoder(spec.value).strings)
        for batch in rows:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                coded = known.look_up([(text or "").encode().split() for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(coded), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)],
                                                 names=["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``decoded``, each row's tokens joined by a space, to ``doc_id`` and ``ids``.

    This is what the library's decoder gives for files without a decoder of
    their own; no ids give an empty text.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(_spec(tokenizer_file))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(spec.value)
        for batch in rows:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                ids = part.column(1)
                ends = pc.subtract(ids.offsets, ids.offsets[0])
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([part.column(0), ids, texts], names=["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(batches, f"doc_id {kind}, ids array<int>, decoded string")
