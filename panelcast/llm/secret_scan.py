"""Secrets in texts: known patterns, and strings that their surroundings don't explain.

A string beside a word like "credential" is suspicious if it can't be
compressed even by a compressor primed with the surrounding text and with
common identifiers. Its marginal size under zstandard tells.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.workers import ship_package

#: Kinds of spans in the order in which those that start together are listed.
KINDS = ["assign", "access", "hex", "novel"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: One of these stands in every match of ``_ASSIGN``, in lower case.
_ASSIGNED = (b"password", b"passwd", b"secret", b"token", b"api")

#: Words that make what follows sensitive.
SENSITIVE = ("credential", "private", "passphrase", "password", "passwd", "secret", "token", "apikey", "api_key", "api-key",
             "access_key", "accesskey", "auth", "bearer", "signature", "pwd")
_SENSITIVE_BYTES = tuple(word.encode() for word in SENSITIVE)
_WORD = re.compile("|".join(map(re.escape, SENSITIVE)), re.I | re.A)
#: How far a word reaches in its line.
_REST = re.compile(r"[^\n]{0,80}")
_RUN = "[A-Za-z0-9+/_.=-]"
#: Line ends, also as they are written inside strings.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
_LINE_END = r"""(?=[\x20\t]*(?:\r?\n|(?:\\r)?\\n|["']|\Z))"""
#: From a line's end to key material that fills a line below it, past headers and blank lines.
_BELOW = re.compile(rf"(?:\r?\n[A-Za-z-]+:\x20[^\n]*)*+(?:{_BREAK})+(?={_RUN}{{16,}}+{_LINE_END})")
#: Where a string starts; the letter of a written-out line end isn't part of it.
_START = re.compile(rf"(?:(?<!\\)|(?![nrt])){_RUN}{{16}}")
#: A string with the lines of key material below it, and the short last line of a key.
_CANDIDATE = re.compile(rf"{_RUN}{{16,}}+(?:{_BREAK}{_RUN}{{16,}}+{_LINE_END})*+(?:{_BREAK}{_RUN}++(?={_BREAK}-----END))?")
#: What code and configuration name things; primes the compressor beside the surrounding text.
IDENTIFIERS = b"""access account address application authorization background bearer client certificate change config
configuration connection container content context count credential current customer database default description development
document element endpoint environment example expires extension function handler header identifier import instance interface
internal language library location manager message method module number object option output package parameter password path
permission placeholder private process production profile project property protocol provider public reference register repository
request resource response return secret security sequence server service session setting signature source staging status storage
string subscription system template test token transaction undefined update username value variable version your-key-here xxxxxxxx
localhost example.com http:// https:// www. .com .org .json .html .yaml 0123456789 abcdefghijklmnopqrstuvwxyz 00000000 12345678"""
#: Characters around a candidate that prime the compressor, to either side.
SURROUNDINGS = 2000
#: Marginal compressed bytes per character from which a string counts as incompressible.
NOVELTY = 0.85
#: Longest piece that is compressed at once; in longer ones, the compressor profits from letters being fewer than bytes.
PIECE = 64

Span = tuple[int, int, int]


def novelty(candidate: str, surroundings: str) -> float:
    """Compressed bytes that ``candidate`` adds to its surroundings, per character."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + surroundings.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False)
    return (len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))) / len(candidate)


def _irregular(candidate: str) -> bool:
    """Whether a string can be a key: it has digits, or capitals where words and names made of words have none."""
    if re.search("[0-9]", candidate):
        return re.search("[A-Za-z]", candidate) is not None
    return 2 * max(len(re.findall(pair, candidate)) for pair in ("[a-z](?=[a-z])", "[A-Z](?=[A-Z])")) < len(candidate) - 1 and (
        re.search("[a-z]", candidate) is not None and re.search("[A-Z]", candidate) is not None)


def _incompressible(text: str, start: int, end: int) -> bool:
    """Whether any piece of ``text[start:end]`` is new beside what surrounds the whole."""
    around = text[max(0, start - SURROUNDINGS): start] + text[end: end + SURROUNDINGS]
    pieces = -(-(end - start) // PIECE)
    cuts = [start + (end - start) * i // pieces for i in range(pieces + 1)]
    return any(novelty(text[a:b], around) >= NOVELTY for a, b in zip(cuts, cuts[1:]))


def _sensitive_ranges(text: str) -> list[list[int]]:
    """Where candidates may start: after every sensitive word, overlapping ranges merged."""
    ranges: list[list[int]] = []
    for word in _WORD.finditer(text):
        end = _REST.match(text, word.end()).end()
        below = _BELOW.match(text, end - text.endswith("\r", word.end(), end))
        end = below.end() + 1 if below else end
        if ranges and word.start() <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([word.start(), end])
    return ranges


def _novel(text: str, known: list[Span]) -> list[Span]:
    found, at = [], 0
    for first, last in _sensitive_ranges(text):
        at = max(at, first)
        while at < last and (begun := _START.search(text, at, min(last + 15, len(text)))):
            start, end = _CANDIDATE.match(text, begun.start()).span()
            if inside := [e for s, e, _ in known if start < e and s < end]:
                at = max(inside)
                continue
            at = end
            if _irregular(text[start:end]) and _incompressible(text, start, end):
                found.append((start, end, 3))
    return found


def find_spans(text: str | None) -> list[Span]:
    """(start, end, index in ``KINDS``) of every secret, in code points, by start and kind."""
    text = text or ""
    low = text.encode().lower()
    spans = [(*m.span(), 2) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if any(word in low for word in _ASSIGNED):
        spans += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(word in low for word in _SENSITIVE_BYTES):
        spans += _novel(text, spans)
    return sorted(spans, key=lambda span: (span[0], span[2]))


def secret_spans(text: Column) -> Column:
    """An array of (kind, start, end) structs; empty for null and blank texts."""
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_spans(t)] for t in texts], dtype=object)

    return F.pandas_udf(spans, "array<struct<kind: string, start: int, end: int>>").asNondeterministic()(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: where its secrets stand, and of which kind.

    Every whole text is searched, one row per input row. Positions count code
    points, ends are exclusive. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every secret replaced; overlapping ones by a single mark."""
    if text is None:
        return None
    parts, done = [], 0
    for start, end, _ in find_spans(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark and ``n_chars``, if there is one, counted anew.

    Null texts stay null, and all rows and other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    clean = F.pandas_udf(lambda texts: pd.Series([redact(t) for t in texts], dtype=object), "string").asNondeterministic()
    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned
