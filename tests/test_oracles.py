"""Every query with reference SQL equals DuckDB on the small and the dirty tables."""

from __future__ import annotations

import pytest
from panelcast.plans import ingest as I
from panelcast.plans import monitoring as M
from tests.oracle import assert_matches


def test_ingest_and_index(spark, odd_dir, scratch):
    out = I.ingest_regional_release(spark, odd_dir, out_root=scratch + "/clean")
    assert_matches(out, I.INGEST_REGIONAL_RELEASE_SQL, odd_dir, ["lga_code", "quarter"])
    pop = spark.read.parquet(scratch + "/clean/resident_population")
    assert pop.columns == ["lga_code", "quarter", "population"]
    assert spark.read.parquet(scratch + "/clean/quarantine").where("reject_reason IS NULL").count() == 0
    idx = I.scan_index_workbooks(spark, odd_dir, out_path=scratch + "/index")
    assert_matches(idx, I.SCAN_INDEX_WORKBOOKS_SQL, odd_dir, ["workbook", "quarter"])


def test_compaction_is_rerunnable(spark, sf_small, scratch):
    path = scratch + "/log"
    first = M.compact_prediction_log(spark, sf_small, out_path=path)
    n_first = assert_matches(first, M.COMPACT_PREDICTION_LOG_SQL, sf_small, ["id"])
    again = M.compact_prediction_log(spark, sf_small, out_path=path)
    assert again.count() == again.select("id").distinct().count() == n_first


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_drift_report_by_version(spark, folder, request):
    """All but the rounded ratio equals the SQL; at a tie both neighbours are right."""
    data = request.getfixturevalue(folder)
    report = M.drift_report_by_version(spark, data)
    assert_matches(report.drop("mae_ratio"), f"SELECT * EXCLUDE (mae_ratio) FROM ({M.DRIFT_REPORT_BY_VERSION_SQL})", data,
                   ["model_version", "lga_code"], rel=1e-7, abs_=1e-7)
    assert report.where("abs(mae_ratio - current_mae / baseline_mae) > 0.0005000001").isEmpty()
