"""Ingestion jobs: release rows to panels, edition checks, index workbooks."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.features import feature_changes
from panelcast.operators.ingest import edition_overlap, index_from_cells, of_measure, release_panel
from panelcast.plans.panel import build_feature_table
from panelcast.sources import tables
from panelcast.sources.published import current_version, read_published
from panelcast.sources.store import store_path
from panelcast.sources.workbooks import read_release_csv, read_workbook_cells

log = logging.getLogger(__name__)

APPROVALS_MEASURE = "BUILDING_4"
POPULATION_MEASURE = "ERP_P_20"


def _write_sorted(df: DataFrame, path: str, keys: list[str]) -> None:
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def ingest_release(spark: SparkSession, rows: DataFrame, out_root: str, suffix: str = "") -> DataFrame:
    """Write the approvals and population panels and their quarantine; return approvals.

    Fails when the approvals measure is absent from ``rows``.
    """
    if rows.where(of_measure(APPROVALS_MEASURE)).isEmpty():
        raise ValueError(f"measure {APPROVALS_MEASURE} is absent from the release rows")
    approvals, rejected_a = release_panel(rows, APPROVALS_MEASURE, "dwellings_approved", True)
    population, rejected_p = release_panel(rows, POPULATION_MEASURE, "population", False)
    _write_sorted(approvals, f"{out_root}/dwelling_approvals{suffix}", ["lga_code", "quarter"])
    _write_sorted(population, f"{out_root}/resident_population{suffix}", ["lga_code", "quarter"])
    rejected_a.unionByName(rejected_p).write.mode("overwrite").parquet(f"{out_root}/quarantine{suffix}")
    return spark.read.parquet(f"{out_root}/dwelling_approvals{suffix}")


def ingest_regional_release(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean dwelling-approvals panel from two overlapping release editions."""
    return ingest_release(spark, tables.measure_obs(spark, data_dir), out_root or store_path(spark, data_dir, "clean"))


def write_latest_index(spark: SparkSession, workbooks: str, path: str) -> None:
    """Write the cost index of the workbook that reaches the latest quarter; ties go to the greatest name.

    ``path`` + ``_report`` lists every workbook with its problem, if it has one.
    """
    index, report = index_from_cells(read_workbook_cells(spark, workbooks))
    report.write.mode("overwrite").parquet(f"{path}_report")
    newest = index.groupBy("workbook").agg(F.max("quarter").alias("last")).agg(F.max(F.struct("last", "workbook")).alias("w")).select("w.workbook").scalar()
    latest = index.where(F.col("workbook") == newest).groupBy("quarter").agg(F.max("construction_cost_index").alias("construction_cost_index"))
    latest.write.mode("overwrite").parquet(path)


def features_from_files(spark: SparkSession, editions: dict[str, str], workbooks: str, out_root: str,
                        features_root: str | None = None) -> DataFrame:
    """From landed release files to the feature table.

    ``editions`` names the delimited file of each release edition, and
    ``workbooks`` is the folder of index workbooks. Clean approvals, population
    and index tables, quarantined rows and the feature table are written below
    ``out_root`` (features below ``features_root``, if given); the features are built from the written tables.
    """
    rows = functools.reduce(DataFrame.unionByName, (read_release_csv(spark, path, edition) for edition, path in editions.items()))
    ingest_release(spark, rows, out_root, ".parquet")
    write_latest_index(spark, workbooks, f"{out_root}/cost_index.parquet")
    return build_feature_table(spark, out_root, features_root or f"{out_root}/features")


def refresh_features(spark: SparkSession, editions: dict[str, str], workbooks: str, out_root: str, features_root: str) -> DataFrame:
    """Publish the feature table anew from the landed files, and return what changed against the version before.

    Clean tables go below ``out_root``, new for each run; ``features_root`` keeps every version of
    the feature table. The first version has nothing to compare with, so all of its rows are ``added``.
    """
    last = current_version(spark, features_root)
    after = features_from_files(spark, editions, workbooks, out_root, features_root)
    return feature_changes(after.limit(0) if last is None else read_published(spark, features_root, last), after)


def edition_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return edition_overlap(tables.measure_obs(spark, data_dir))


def scan_index_workbooks(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarterly cost index of every published workbook, from their cells.

    Writes the index sorted by quarter and logs workbooks that yield no rows.
    """
    index, report = index_from_cells(tables.index_cells(spark, data_dir))
    path = out_path or store_path(spark, data_dir, "cost_index_by_workbook")
    index.repartitionByRange("quarter").sortWithinPartitions("quarter", "workbook") \
        .write.mode("overwrite").parquet(path)
    problems = report.where(F.col("problem").isNotNull())
    problems.write.mode("overwrite").parquet(path + "_report")
    for row in spark.read.parquet(path + "_report").limit(100).collect():
        log.warning("workbook %s yields no index rows: %s", row["workbook"], row["problem"])
    return spark.read.parquet(path)


# Reference SQL (DuckDB) over the input tables registered under their names.

_VALID_SQL = """
valid AS (
  SELECT edition, line_no, region,
    regexp_extract(lga_code, '[0-9]+') AS code,
    CASE WHEN regexp_matches(trim(time_period), '^[0-9]{4}-[0-9]{2}$')
           THEN make_date(CAST(substr(trim(time_period), 1, 4) AS INTEGER) + 1, 4, 1)
         WHEN regexp_matches(trim(time_period), '^[0-9]{4}$')
           THEN make_date(CAST(trim(time_period) AS INTEGER), 4, 1) END AS quarter,
    CASE WHEN regexp_matches(trim(obs_value), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(obs_value) AS DOUBLE) END AS value
  FROM measure_obs WHERE measure = 'BUILDING_4'
),
ok AS (SELECT * FROM valid WHERE code <> '' AND quarter IS NOT NULL AND value IS NOT NULL)"""

INGEST_REGIONAL_RELEASE_SQL = f"""
WITH {_VALID_SQL},
w AS (
  SELECT code, quarter, arg_min(value, (CASE edition WHEN 'LGA2020' THEN 0 WHEN 'LGA2021' THEN 1 ELSE 2 END, line_no)) AS value,
         arg_min(region, (CASE edition WHEN 'LGA2020' THEN 0 WHEN 'LGA2021' THEN 1 ELSE 2 END, line_no)) AS own
  FROM ok GROUP BY 1, 2
),
n AS (
  SELECT code, (SELECT o.region FROM ok o WHERE o.code = k.code AND o.edition = 'LGA2021'
                ORDER BY o.line_no LIMIT 1) AS newest
  FROM (SELECT DISTINCT code FROM ok) k
)
SELECT w.code AS lga_code, coalesce(n.newest, w.own) AS lga_name, w.quarter, w.value AS dwellings_approved
FROM w LEFT JOIN n USING (code)
"""

EDITION_OVERLAP_REPORT_SQL = f"""
WITH {_VALID_SQL},
o AS (SELECT code, quarter, arg_min(value, line_no) AS v, arg_min(region, line_no) AS r, min(line_no) AS l
      FROM ok WHERE edition = 'LGA2020' GROUP BY 1, 2),
n AS (SELECT code, quarter, arg_min(value, line_no) AS v, arg_min(region, line_no) AS r
      FROM ok WHERE edition = 'LGA2021' GROUP BY 1, 2)
SELECT o.code AS lga_code, o.quarter, o.v AS value_2020, n.v AS value_2021, n.v - o.v AS diff,
  (SELECT region FROM ok x WHERE x.code = o.code AND x.quarter = o.quarter AND x.edition = 'LGA2020'
   ORDER BY line_no LIMIT 1) AS name_2020,
  (SELECT region FROM ok x WHERE x.code = o.code AND x.quarter = o.quarter AND x.edition = 'LGA2021'
   ORDER BY line_no LIMIT 1) AS name_2021
FROM o JOIN n USING (code, quarter)
"""

SCAN_INDEX_WORKBOOKS_SQL = """
WITH d AS (SELECT * FROM index_cells WHERE sheet = 'Data1'),
s AS (SELECT workbook, min(row_idx) AS start FROM d WHERE col_idx = 0 AND date_value IS NOT NULL GROUP BY 1),
h AS (SELECT b.workbook, coalesce((SELECT min(col_idx) FROM d x WHERE x.workbook = b.workbook AND x.row_idx = 0
         AND contains(lower(x.text), 'house construction australia')), 1) AS vc
      FROM (SELECT DISTINCT workbook FROM d) b)
SELECT dt.workbook, CAST(date_trunc('quarter', dt.date_value) AS DATE) AS quarter, v.number AS construction_cost_index
FROM d dt JOIN s USING (workbook) JOIN h USING (workbook)
JOIN d v ON v.workbook = dt.workbook AND v.row_idx = dt.row_idx AND v.col_idx = h.vc
WHERE dt.col_idx = 0 AND dt.date_value IS NOT NULL AND dt.row_idx >= s.start AND v.number IS NOT NULL
"""
