"""Web archives: writing pages as WARC records, and putting records back together.

A page's payload is framed in chunks, as servers send it. A record longer than
a segment is split: the first segment is a response, the others are
continuation records with its identifier and their number, the last of which
states the total length. Reading groups segments by that identifier, orders
them, checks the length and undoes the chunks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.binary_files import read_files, write_blocks
from panelcast.llm.tables import saved
from panelcast.workers import ship_package

#: Bytes of a record's content from which it is split.
SEGMENT = 1 << 16
#: Bytes in a transfer chunk.
CHUNK = 1 << 14
#: Records in a file at most.
PER_FILE = 2000
END = b"\r\n\r\n"
_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """A payload's SHA-1 in upper-case base32: five hexadecimal digits make four letters."""
    letters = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(
        F.conv(F.substring(F.sha1(payload), i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(letters, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the smallest id with the same payload, if another one has it and it has ``least_bytes``."""
    shared = saved(pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"),
                   "shared-payloads")
    return pages.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(page_id > first, first, NULL)")).drop("first")


def _record(kind: str, fields: list[tuple[str, object]], content: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields if value is not None),
             f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + END + content


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i: i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0" + END


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{_ID}{page_id}"
    fields = [("WARC-Record-ID", f"<{name}>"), ("WARC-Date", date), ("WARC-Target-URI", "".join(url.split()) if url else None),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE)]
        yield _record("revisit", fields, status + b"Content-Length: %d" % len(payload) + END)
        return
    content = status + b"Transfer-Encoding: chunked" + END + _chunked(payload)
    if len(content) <= SEGMENT:
        yield _record("response", fields, content)
        return
    yield _record("response", [*fields, ("WARC-Segment-Number", 1)], content[:SEGMENT])
    for number, start in enumerate(range(SEGMENT, len(content), SEGMENT), 2):
        total = len(content) if start + SEGMENT >= len(content) else None
        yield _record("continuation", [("WARC-Record-ID", f"<{name}:{number}>"), ("WARC-Date", date),
                                       ("WARC-Segment-Origin-ID", f"<{name}>"), ("WARC-Segment-Number", number),
                                       ("WARC-Segment-Total-Length", total)], content[start: start + SEGMENT])


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Write each page (``page_id``, ``url``, ``html``) to WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest id is a response and the others revisit it. A null ``html`` is an
    empty payload and a null ``url`` is left out. A page without an id is a
    response under a random identifier. Ids are expected to be unique otherwise;
    other columns are ignored.
    """
    ship_package(pages.sparkSession)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    marked = with_originals(pages.withColumn("digest", base32_sha1(F.col("payload"))), least_bytes)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                made = [r for row in batch.slice(start, 200).to_pylist() for r in page_records(**row, date=stamp)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["block"])

    rows = marked.select("page_id", "url", "payload", "digest", "refers_to")
    write_blocks(rows.mapInArrow(records, "block binary"), path, END.decode(), PER_FILE)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, content) of every record in a file."""
    at = 0
    while at < len(content):
        split = content.index(END, at)
        version, *lines = content[at:split].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = split + len(END)
        end = start + int(fields["content-length"])
        yield fields, content[start:end]
        at = end + len(END)


def http_payload(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields in lower case and the payload of an HTTP response, without its transfer framing."""
    head, _, body = content.partition(END)
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
    if fields.get("transfer-encoding", "").lower() != "chunked":
        return fields, body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return fields, b"".join(parts)
        parts.append(body[line + 2: line + 2 + size])
        at = line + 2 + size + 2


_RECORD = "record_id string, kind string, refers_to string, url string, digest string, number int, total bigint, content binary"


def _parsed(files: DataFrame, segmented: bool) -> DataFrame:
    """One row per record; segments have the identifier of their first one."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                            ("digest", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("content", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in parse_records(content.as_py()):
                    if ("warc-segment-number" in f) == segmented:
                        number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                        rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]).strip("<>"), f["warc-type"],
                                     f.get("warc-refers-to", "").strip("<>") or None, f.get("warc-target-uri"),
                                     f.get("warc-payload-digest"), number and int(number), total and int(total), block))
                for start in range(0, len(rows), 200):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[start: start + 200]), schema.types)], schema=schema)

    return files.mapInArrow(records, _RECORD)


def _joined(parts: pd.Series, totals: pd.Series) -> pd.Series:
    def whole(segments, total) -> bytes | None:
        numbers = {s["number"]: s["content"] for s in segments}
        content = b"".join(numbers[n] for n in sorted(numbers))
        return content if sorted(numbers) == list(range(1, len(numbers) + 1)) and len(content) == total else None

    return pd.Series([whole(s, t) for s, t in zip(parts, totals)], dtype=object)


def _payloads(contents: pd.Series) -> pd.DataFrame:
    made = []
    for content in contents:
        fields, payload = http_payload(content) if content is not None else ({}, None)
        made.append((payload, fields.get("content-length")))
    return pd.DataFrame(made, columns=["payload", "stated_length"]).astype(object)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit in the WARC files below ``path``, segments joined and transfer framing undone.

    Returns ``record_id``, ``kind``, ``refers_to``, ``url``, ``digest`` (as
    stated), ``payload`` and ``stated_length`` (the HTTP header's). A record
    with a missing segment or a wrong total length has a null payload. Revisits
    have an empty one.
    """
    ship_package(spark)
    files = read_files(spark, path)
    whole = _parsed(files, False).where("kind IN ('response', 'revisit')").drop("number", "total")
    first = lambda name: F.max(name).alias(name)  # only the first segment states it
    join = F.pandas_udf(_joined, "binary")
    split = (_parsed(files, True).groupBy("record_id")
             .agg(F.lit("response").alias("kind"), first("refers_to"), first("url"), first("digest"), first("total"),
                  F.collect_list(F.struct("number", "content")).alias("parts"))
             .select("record_id", "kind", "refers_to", "url", "digest", join("parts", "total").alias("content")))
    http = F.pandas_udf(_payloads, "payload binary, stated_length string").asNondeterministic()
    return (whole.unionByName(split).withColumn("http", http("content"))
            .select("record_id", "kind", "refers_to", "url", "digest", "http.payload", F.col("http.stated_length").cast("bigint").alias("stated_length")))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What archives written here say of each page: its full payload's size and digest, and what it refers to.

    Sizes and digests of responses are taken from the payloads read. Pages written without an id have none here.
    """
    page = lambda column: F.substring_index(column, ":", -1).try_cast("bigint")
    records = read_archives(spark, path)
    revisit = F.col("kind") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("stated_length")).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
