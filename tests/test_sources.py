"""Workbook files, release CSV files, and invariance of results to input layout."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from panelcast.operators.ingest import index_from_cells
from panelcast.plans import panel as P
from panelcast.sources import tables
from panelcast.sources.workbooks import read_release_csv, read_workbook_cells
from tests.oracle import rows_of

_CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
       '<Default Extension="xml" ContentType="application/xml"/></Types>')
_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _write_workbook(path: str, header: str, rows: list[tuple]) -> None:
    """A minimal workbook: sheet Data1 with a header row, one metadata row and dated rows.

    The series names and values are made up for the test.
    """
    strings = ["Date", header, "Other series", "Series ID", ".."]
    cells = ['<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>2</v></c><c r="C1" t="s"><v>1</v></c></row>',
             '<row r="2"><c r="A2" t="s"><v>3</v></c></row>']
    for i, (day, other, value) in enumerate(rows, start=3):
        serial = (day - dt.date(1899, 12, 30)).days
        v = f'<c r="C{i}" t="s"><v>4</v></c>' if value is None else f'<c r="C{i}"><v>{value}</v></c>'
        cells.append(f'<row r="{i}"><c r="A{i}" s="1"><v>{serial}</v></c><c r="B{i}"><v>{other}</v></c>{v}</row>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", _CT)
        zf.writestr("xl/workbook.xml", f'<workbook {_NS}><sheets><sheet name="Notes" sheetId="1" r:id="rId1"/>'
                                       f'<sheet name="Data1" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet {_NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/>'
                                     '</cellXfs></styleSheet>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                                '<is><t>notes</t></is></c></row></sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet {_NS}><sheetData>{"".join(cells)}</sheetData></worksheet>')


def test_workbook_folder_to_index(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    rows = [(dt.date(2020, 3, 1), 1.0, 101.5), (dt.date(2020, 6, 1), 2.0, None), (dt.date(2020, 9, 1), 3.0, 103.0)]
    _write_workbook(os.path.join(folder, "a.xlsx"), "House construction Australia ;  Index", rows)
    _write_workbook(os.path.join(folder, "b.xlsx"), "Unrelated series", rows)
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip file")  # deliberately corrupt, made up for the test
    cells = read_workbook_cells(spark, folder)
    assert cells.where(F.col("sheet").isNull()).select("workbook").collect()[0][0] == "broken.xlsx"
    index, report = index_from_cells(cells)
    got = sorted((r["workbook"], r["quarter"], r["construction_cost_index"]) for r in index.collect())
    assert got == [("a.xlsx", dt.date(2020, 1, 1), 101.5), ("a.xlsx", dt.date(2020, 7, 1), 103.0),
                   ("b.xlsx", dt.date(2020, 1, 1), 1.0), ("b.xlsx", dt.date(2020, 4, 1), 2.0),
                   ("b.xlsx", dt.date(2020, 7, 1), 3.0)]
    problems = {r["workbook"]: r["problem"] for r in report.collect()}
    assert problems["broken.xlsx"] is not None and problems["a.xlsx"] is None


def test_release_csv_headers(spark, scratch):
    path = os.path.join(scratch, "release.csv")
    with open(path, "w") as fh:
        # Made-up release rows with padded, mixed-case headers.
        fh.write(" measure ,Lga_2021,REGION, time_period ,OBS_VALUE\n")
        fh.write("BUILDING_4,LGA0001000,Port Town,2020-21,12\n")
        fh.write("BUILDING_4,LGA0001000,Port Town,2021-22,n/a\n")
    rows = read_release_csv(spark, path, "LGA2021").orderBy("line_no").collect()
    assert [r["lga_code"] for r in rows] == ["LGA0001000", "LGA0001000"]
    assert [r["time_period"] for r in rows] == ["2020-21", "2021-22"]
    assert rows[0]["line_no"] < rows[1]["line_no"] and rows[0]["edition"] == "LGA2021"


def test_features_ignore_row_order_and_partitions(spark, sf_small, scratch):
    base = P.features(spark, sf_small).toPandas()
    shuffled = os.path.join(scratch, "shuffled")
    for name in ("dwelling_approvals", "resident_population", "cost_index"):
        (tables.read_table(spark, sf_small, name).orderBy(F.rand(7)).repartition(5)
         .write.parquet(os.path.join(shuffled, f"{name}.parquet")))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = P.features(spark, shuffled).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    cols = [c for c in base.columns if c != "lga_name"]
    key = lambda df: sorted(rows_of(df, cols), key=lambda r: (r[0], r[1]))
    assert key(base) == key(other)


def test_csv_panels_and_missing_covariates(spark, sf_small, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    tables.approvals(spark, sf_small).toPandas().to_csv(os.path.join(folder, "dwelling_approvals.csv"), index=False)
    from panelcast.operators.features import build_features

    approvals = tables.optional_table(spark, folder, "dwelling_approvals")
    assert tables.optional_table(spark, folder, "cost_index") is None
    got = build_features(approvals, None, None)
    want = build_features(tables.approvals(spark, sf_small), None, None)
    assert got.count() == want.count()
    assert got.where("population_growth_yoy != 0 OR construction_cost_yoy != 0").count() == 0


def test_release_without_measure_column(spark, scratch):
    from panelcast.operators.ingest import release_panel

    path = os.path.join(scratch, "population.csv")
    with open(path, "w") as fh:
        # Made-up population release rows without a measure column.
        fh.write("LGA_CODE_2020,Region,TIME_PERIOD,OBS_VALUE\n")
        fh.write("0001000,Port Town (C),2019-20,1000\n0001000,Port Town (C),2020-21,1010\nTOTAL,All,2020-21,9\n")
    rows = read_release_csv(spark, path, "LGA2020")
    panel, rejected = release_panel(rows, "ERP_P_20", "population", with_name=False)
    assert sorted((r["lga_code"], r["quarter"], r["population"]) for r in panel.collect()) == [
        ("0001000", dt.date(2020, 4, 1), 1000.0), ("0001000", dt.date(2021, 4, 1), 1010.0)]
    assert [r["reject_reason"] for r in rejected.collect()] == ["code_without_digits"]
