"""Tables published whole, percentiles by counting, and approvals that arrive late on a stream."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.analytics import level_breaks
from panelcast.operators.features import feature_changes
from panelcast.operators.ranking import exact_percentiles
from panelcast.sources.published import current_version, publish, read_published


def test_a_failed_run_leaves_the_last_version_current(spark, scratch):
    root = f"{scratch}/table"
    assert current_version(spark, root) is None
    assert publish(spark.range(3), root) == 1 and publish(spark.range(5), root) == 2
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")), root)
    assert current_version(spark, root) == 2 and read_published(spark, root).count() == 5
    assert read_published(spark, root, 1).count() == 3
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, 7)


def test_feature_changes(spark):
    schema = "lga_code string, lga_name string, quarter date, dwellings_approved double, b double, a double"
    day, later = dt.date(2020, 4, 1), dt.date(2021, 4, 1)
    before = spark.createDataFrame([("1", "x", day, 5.0, 1.0, None), ("2", "x", day, 5.0, 1.0, None), ("3", "x", day, 0.0, 1.0, 2.0)], schema)
    after = spark.createDataFrame([("1", "renamed", day, 5.0, 1.0 + 1e-12, None), ("2", "x", day, 5.0, 1.1, 3.0), ("3", "x", day, -0.0, None, 2.0),
                                   ("1", "x", later, None, None, None)], schema)
    got = {(r.lga_code, r.quarter): (r.change, r.changed_columns, r.dwellings_approved) for r in feature_changes(before, after).collect()}
    assert got == {("2", day): ("changed", ["a", "b"], 5.0), ("3", day): ("changed", ["b"], 0.0), ("1", later): ("added", None, None)}


def test_percentiles_equal_numpy(spark):
    values = [0.0] * 50 + [float(v) for v in np.random.default_rng(3).normal(size=77)] + [None] * 5
    df = spark.createDataFrame([(v, None if v is None else -v * v, None) for v in values], "a double, b double, none double")
    row = exact_percentiles(df, {"x": ("a", 0.98), "low": ("a", 0.0), "high": ("a", 1.0), "y": ("b", 0.37), "z": ("none", 0.5)}).first()
    known = [v for v in values if v is not None]
    want = [np.quantile(known, 0.98), min(known), max(known), np.quantile([-v * v for v in known], 0.37)]
    assert row.z is None and np.allclose([row.x, row.low, row.high, row.y], want, rtol=1e-12)


def test_level_breaks(spark):
    quarter = lambda i: dt.date(2000 + i // 4, 1 + i % 4 * 3, 1)
    made = {"step": [10.0] * 9 + [30.0] * 11, "flat": [4.0] * 20, "short": [1.0] * 7 + [9.0] * 8, "even": [1.0, 2.0] * 8}
    series = spark.createDataFrame([(k, quarter(i), v) for k, vs in made.items() for i, v in enumerate(vs)],
                                   "lga_code string, quarter date, dwellings_approved double")
    got = {r.lga_code: r for r in level_breaks(series).collect()}
    assert set(got) == {"step", "even"} and got["even"].break_quarter == quarter(8)
    step = got["step"]
    assert (step.n_rows, step.break_quarter, step.mean_before, step.mean_after) == (20, quarter(9), pytest.approx(10), pytest.approx(30))
    assert step.explained == pytest.approx(1)
