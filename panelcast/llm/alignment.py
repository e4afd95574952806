"""Texts tokenized by two vocabularies, and which of their tokens go together.

One side is a byte-level vocabulary file of the ``tokenizers`` library (``a``),
the other a ``sentencepiece`` model (``b``), which puts a space before each
text. Places where tokens of both sides end cut a text into groups. Two tokens
are linked where their bytes overlap.

Most groups are one token on each side, with equal bytes. Which ``b`` token
equals an ``a`` token is known from the vocabularies, so these links are counted
in a vector as long as the vocabulary. Only other groups' links are counted as
pairs in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelcast.llm.byte_level import Remembered, TextEncoder, token_bytes
from panelcast.llm.tables import saved, with_keys
from panelcast.workers import ship_package

#: Documents encoded, and documents aligned, at a time.
SLICE, ALIGNED = 500, 100
#: Links that a task gathers before it sums them up.
GATHERED = 4_000_000
#: Pairs whose counts every worker holds: some 50 MB. The links of less frequent pairs get theirs by a join.
FREQUENT = 2_000_000
#: Stands for the ids of a string that they don't give back. No id is that large.
_LOST = b"\xff\xff\xff\xff"


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else piece.replace("▁", " ").encode() for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and ``same``: for each ``a`` token the ``b`` token of the same bytes, or -1."""

    def __init__(self, spec: str, model: bytes):
        self.spec, self.model = spec, SentencePieceProcessor(model_proto=model)
        self.a_tokens, self.b_tokens = token_bytes(spec), piece_bytes(self.model)
        # No piece has a space behind another character, so texts can be cut before spaces.
        if any(b" " in token.lstrip(b" ") for token in self.b_tokens):
            raise ValueError("pieces that hold a space behind another character aren't supported")
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens], np.int64) for tokens in (self.a_tokens, self.b_tokens))
        by_bytes = {token: i for i, token in enumerate(self.b_tokens) if self.model.is_byte(i)}
        by_bytes |= {token: i for i, token in enumerate(self.b_tokens) if token and not self.model.is_byte(i)}
        #: Ids take two bytes if both vocabularies allow it.
        self.kind = "<u2" if max(len(self.a_tokens), len(self.b_tokens)) <= 1 << 16 else "<u4"
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.a_tokens], np.int64)

    def pieces(self, texts: list[str]) -> list[bytes]:
        """``b`` ids of every string with a space before it."""
        return [np.array(ids, "<u4").tobytes() if b"".join([self.b_tokens[i] for i in ids]) == b" " + text.encode() else _LOST
                for text, ids in zip(texts, self.model.encode(texts, num_threads=1))]


@lru_cache(maxsize=1)
def _vocabularies(spec: str, model: bytes) -> Vocabularies:
    return Vocabularies(spec, model)


class BothEncoder:
    """Ids of whole texts on both sides; none for texts whose bytes they don't give back."""

    def __init__(self, known: Vocabularies):
        self.known, self.a, self.b = known, TextEncoder(known.spec, special=False), Remembered(known.pieces)

    def texts(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        a = self.a.texts([" " + text if text else "" for text in texts])
        even = lambda text: "  " not in text and text[0] != " " and text[-1] != " "
        b = self.b.look_up([[] if not text else text.split(" ") if even(text) else [text] for text in texts])
        for i, pieces in enumerate(b):
            if _LOST in pieces:
                a[i] = b[i] = b""
        return a, b


class Links:
    """All links of some texts, whose ids follow each other on both sides.

    ``a`` and ``b`` are the linked ids in order of their place. ``exact`` tells
    links of two tokens that are a group by themselves and equal by ``same``.
    """

    def __init__(self, known: Vocabularies, a_ids: np.ndarray, b_ids: np.ndarray):
        self.a_ids, self.b_ids, self.n_b_ids = a_ids, b_ids, len(known.b_tokens)
        a_ends, b_ends = np.cumsum(known.a_lengths[a_ids]), np.cumsum(known.b_lengths[b_ids])
        a_end, b_end = np.zeros((2, 1 + max(a_ends[-1:].sum(), b_ends[-1:].sum())), bool)
        a_end[a_ends], b_end[b_ends] = True, True
        # A stretch between two ends lies in one token of each side, and every link has one such stretch.
        self.ends = np.flatnonzero(a_end | b_end)
        self.a_end, self.b_end = a_end[self.ends], b_end[self.ends]
        self.closed = self.a_end & self.b_end
        self.a = a_ids[np.cumsum(self.a_end) - self.a_end].astype(np.int64)
        self.b = b_ids[np.cumsum(self.b_end) - self.b_end].astype(np.int64)
        alone = self.closed & np.append(True, self.closed[:-1])[: len(self.closed)]
        self.exact = alone & (known.same[self.a] == self.b)

    def codes(self, chosen: np.ndarray) -> np.ndarray:
        """One number for each chosen pair."""
        return self.a[chosen] * self.n_b_ids + self.b[chosen]

    def written(self, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """Every text's groups, such as ``5,6|7;8|9``: ids of ``a``, then of ``b``. ``n_a`` and ``n_b`` are the tokens of each text."""
        group = np.cumsum(self.closed) - self.closed
        a_group, b_group = group[self.a_end], group[self.b_end]
        n_groups = int(self.closed.sum())
        a_before, b_before = (np.append(0, np.cumsum(np.bincount(g, minlength=n_groups))) for g in (a_group, b_group))
        first = lambda groups: np.diff(groups, prepend=-1) > 0
        marked = np.empty(len(self.a_ids) + len(self.b_ids), np.int64)
        marked[np.arange(len(a_group)) + b_before[a_group]] = self.a_ids * np.int64(3) + first(a_group)
        marked[np.arange(len(b_group)) + a_before[b_group + 1]] = self.b_ids * np.int64(3) + 2 * first(b_group)
        names, ends = _names(max(int(marked.max(initial=0)) // 3 + 1, 1 << 16)), np.cumsum(n_a + n_b).tolist()
        return ["".join([names[i] for i in marked[start:end].tolist()])[1:] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _names(n: int) -> list[str]:
    """Ids as text behind a comma, a semicolon and a bar."""
    return [mark + str(i) for i in range(n) for mark in ",;|"]


class PairCounts:
    """How often pairs are linked in the whole corpus, and whether that is the most for their ``b`` token. 0 for unknown pairs."""

    def __init__(self, known: Vocabularies, codes: np.ndarray, counts: np.ndarray, best: np.ndarray):
        order = np.argsort(codes)
        self.codes = np.append(codes[order], np.iinfo(np.int64).max)
        self.counts, self.best = np.append(counts[order], 0), np.append(best[order], False)
        equal = np.where(known.same >= 0, np.arange(len(known.same)) * len(known.b_tokens) + known.same, -1)
        self.of_equal = self._place(equal)

    def _place(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, at, len(self.codes) - 1)

    def look_up(self, links: Links) -> tuple[np.ndarray, np.ndarray]:
        at = self.of_equal[links.a]
        at[~links.exact] = self._place(links.codes(~links.exact))
        return self.counts[at], self.best[at]


def _slices(batches: Iterator[pa.RecordBatch], known: Vocabularies) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Links]]:
    """Some rows at a time, their tokens per text on both sides, and their links."""
    for batch in batches:
        for start in range(0, batch.num_rows, ALIGNED):
            part = batch.slice(start, ALIGNED)
            sides = [part.column(part.schema.get_field_index(name)).to_pylist() for name in ("a_ids", "b_ids")]
            n_a, n_b = (np.array([len(ids) for ids in side], np.int64) // np.dtype(known.kind).itemsize for side in sides)
            yield part, n_a, n_b, Links(known, *(np.frombuffer(b"".join(side), known.kind) for side in sides))


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends], prepend=0)


class Aligner:
    """Aligns the tokens of two vocabulary files over a corpus."""

    def __init__(self, spark: SparkSession, byte_level_file: str, piece_file: str):
        ship_package(spark)
        with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            files = spark.sparkContext.broadcast((a.read(), b.read()))
        self.spark, self.known = spark, lambda: _vocabularies(*files.value)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Ids on both sides: ``doc_id``, ``row`` (its own for every row), and the packed ``a_ids`` and ``b_ids``."""
        known = self.known

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, kind = BothEncoder(known()), known().kind
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE):
                    part = batch.slice(start, SLICE)
                    columns = [part.column(0), part.column(1)]
                    for side in encoder.texts(part.column(2).to_pylist()):
                        columns.append(pa.array([np.frombuffer(ids, "<u4").astype(kind).tobytes() for ids in side], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "a_ids", "b_ids"])

        docs = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
        kind = docs.schema["doc_id"].dataType.simpleString()
        return saved(docs.mapInArrow(encoded, f"doc_id {kind}, row bigint, a_ids binary, b_ids binary"), "token-pairs")

    def count_pairs(self, encoded: DataFrame) -> DataFrame:
        """Every linked pair of ids: ``a``, ``b``, ``n`` (its links) and ``best`` (no other ``a`` has more links with this ``b``)."""
        known = self.known

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabularies = known()
            equal, others, size = np.zeros(len(vocabularies.same), np.int64), [], 0

            def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n, pa.int64())], names=["a", "b", "n"])

            def irregular() -> pa.RecordBatch:
                codes, n = np.unique(np.concatenate(others), return_counts=True)
                return rows(*np.divmod(codes, len(vocabularies.b_tokens)), n)

            for _, _, _, links in _slices(batches, vocabularies):
                equal += np.bincount(links.a[links.exact], minlength=len(equal))
                others.append(links.codes(~links.exact))
                size += len(others[-1])
                if size > GATHERED:
                    yield irregular()
                    others, size = [], 0
            if size:
                yield irregular()
            met = np.flatnonzero(equal)
            yield rows(met, vocabularies.same[met], equal[met])

        counts = saved(encoded.select("a_ids", "b_ids").mapInArrow(counted, "a int, b int, n bigint")
                       .groupBy("a", "b").agg(F.sum("n").alias("n")), "pair-counts")
        most = counts.groupBy("b").agg(F.max("n").alias("most"))
        return saved(counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "pair-ranks")

    def _rare(self, encoded: DataFrame, pairs: DataFrame, counts) -> DataFrame:
        """For each row with links of pairs that ``counts`` lacks: ``rare_best`` and ``rare_sum`` over these links."""
        known = self.known

        def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, n_a, _, links in _slices(batches, known()):
                rare = np.flatnonzero(counts().look_up(links)[0] == 0)
                token = np.cumsum(links.a_end) - links.a_end
                text = np.searchsorted(np.cumsum(n_a), token[rare], "right")
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(links.a[rare], pa.int32()),
                                                  pa.array(links.b[rare], pa.int32())], names=["row", "a", "b"])

        return saved(encoded.select("row", "a_ids", "b_ids").mapInArrow(unknown, "row bigint, a int, b int").join(pairs, ["a", "b"])
                     .groupBy("row").agg(F.count_if("best").alias("rare_best"), F.sum("n").alias("rare_sum")), "rare-pairs")

    def align(self, docs: DataFrame) -> DataFrame:
        """Align every whole text, one row per row of ``docs`` (``doc_id`` and ``text``; other columns are ignored).

        Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
        ``n_links``, ``n_best`` (links of pairs that are their ``b`` token's
        most frequent, ties included), ``count_sum`` (over all links, how often
        their pair is linked in the corpus) and ``groups`` (such as
        ``5,6|7;8|9``). Repeated rows count each time. Special tokens' strings
        are ordinary text. Null and empty texts have no tokens, nor have
        texts whose bytes the tokens of either side don't give back.
        """
        encoded = self.encode(docs)
        pairs = self.count_pairs(encoded)
        frequent = pairs
        if pairs.count() > FREQUENT:
            sizes = pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()  # 64 rows at most
            least = min((p for p, _ in sizes if sum(n for q, n in sizes if q >= p) <= FREQUENT), default=63)
            frequent = pairs.where(F.col("n") >= 2 ** least)
        table = frequent.toArrow()
        columns = self.spark.sparkContext.broadcast([table.column(name).to_numpy() for name in ("a", "b", "n", "best")])
        known = self.known

        def counts() -> PairCounts:
            a, b, n, best = columns.value
            return PairCounts(known(), a.astype(np.int64) * len(known().b_tokens) + b, n, best)

        rare = self._rare(encoded, pairs, counts) if frequent is not pairs else None
        rows = with_keys(encoded, rare, "row", "left") if rare else encoded.withColumns({"rare_best": F.lit(0), "rare_sum": F.lit(0)})

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = counts()
            for part, n_a, n_b, links in _slices(batches, known()):
                n, best = table.look_up(links)
                ends = np.append(0, np.cumsum(links.a_end))  # links up to each text's last token
                ends = np.searchsorted(ends, np.cumsum(n_a))
                columns = [n_a, n_b, _per_text(links.closed, ends), _per_text(np.ones(len(n)), ends),
                           _per_text(best, ends) + part.column(3).to_numpy(), _per_text(n, ends) + part.column(4).to_numpy()]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(links.written(n_a, n_b), pa.string())],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

        kind = encoded.schema["doc_id"].dataType.simpleString()
        return rows.select("doc_id", "a_ids", "b_ids", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in ("rare_best", "rare_sum")]).mapInArrow(
            scored, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
