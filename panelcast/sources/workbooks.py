"""Cells of spreadsheet workbooks (``.xlsx``) in a folder, one file per task unit.

Each workbook is read whole by Spark's ``binaryFile`` source and unpacked on
an executor with ``zipfile`` and ``xml.etree`` into one row per non-empty
cell: ``workbook, sheet, row_idx, col_idx, text, number, date_value``.
Shared and inline strings, numbers and date-formatted serial numbers are
understood. A file that cannot be read yields a single row with sheet NULL
so the caller can report it. Finding headers and cleaning stay in Spark.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.tables import INDEX_CELLS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EPOCH = dt.date(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "").lower())
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dy")
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def workbook_cells(name: str, content: bytes) -> list[tuple]:
    """Cells of one workbook as tuples in the ``INDEX_CELLS`` column order."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            strings.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    dates = _date_styles(zf)
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    rows = []
    for sheet in book.findall("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        data = ET.fromstring(zf.read(target))
        for c in data.iter(f"{{{_NS['m']}}}c"):
            ref = c.get("r")
            row_idx = int(re.search(r"[0-9]+", ref).group(0)) - 1
            col_idx = _col_index(ref)
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            text = number = date_value = None
            if kind == "s" and v is not None:
                text = strings[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind in ("str", "e") and v is not None:
                text = v.text
            elif kind == "b" and v is not None:
                number = float(v.text)
            elif v is not None and v.text is not None:
                value = float(v.text)
                if int(c.get("s", "0")) in dates:
                    date_value = _EPOCH + dt.timedelta(days=int(value))
                else:
                    number = value
            if text is None and number is None and date_value is None:
                continue
            rows.append((name, sheet.get("name"), row_idx, col_idx, text, number, date_value))
    return rows


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in INDEX_CELLS.fields]
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                out.extend(workbook_cells(name, bytes(content)))
            except Exception:
                out.append((name, None, None, None, None, None, None))
        yield pd.DataFrame(out, columns=cols)


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook in ``folder``; unreadable files give one row with NULL sheet."""
    from panelcast.workers import ship_package

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(_cells_of_files, INDEX_CELLS)


def read_release_csv(spark: SparkSession, path: str, edition: str) -> DataFrame:
    """Rows of one release CSV edition in the ``measure_obs`` layout, all text.

    Headers are trimmed and upper-cased; the first header starting with
    ``LGA`` is the code column. Files without a code column fail; files
    without ``MEASURE`` or ``REGION`` get NULL there. ``line_no`` increases
    in file order.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    headers = [h.strip().upper() for h in raw.columns]
    seen: dict[str, int] = {}
    for i, h in enumerate(headers):
        seen.setdefault(h, i)
    code_pos = next((i for i, h in enumerate(headers) if h.startswith("LGA")), None)
    if code_pos is None:
        raise ValueError(f"{path}: no region code column")
    col = lambda h: F.col(f"`{raw.columns[seen[h]]}`") if h in seen else F.lit(None).cast("string")
    return raw.select(
        F.lit(edition).alias("edition"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        col("MEASURE").alias("measure"),
        F.col(f"`{raw.columns[code_pos]}`").alias("lga_code"),
        col("REGION").alias("region"),
        col("TIME_PERIOD").alias("time_period"),
        col("OBS_VALUE").alias("obs_value"),
    )
