"""Exact-value cases for single operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window

from panelcast.functions.growth import with_growth
from panelcast.operators import drift as D
from panelcast.operators.features import build_features

UTC = dt.timezone.utc


def test_growth_forward_fills_and_guards_zero(spark):
    vals = [None, 10.0, None, 15.0, 0.0, 0.0, 5.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, t int, x double")
    out = with_growth(df, "x", "g", Window.partitionBy("k").orderBy("t")).orderBy("t")
    assert [r["g"] for r in out.collect()] == [None, None, 0.0, 0.5, -1.0, None, None]


def _log(spark, rows):
    return spark.createDataFrame(rows, "id long, timestamp timestamp, lga_code string, horizon_quarters int, "
                                       "predicted_values array<double>, model_version string, actual_values array<double>")


def _drift_rows(spark):
    rows = []
    start = dt.date(2018, 1, 1)
    values = [0.02, 0.04, 0.06, 0.04, 0.5]  # four quarters before the break: mean 0.04, deviation 0.016330
    for i, v in enumerate(values):
        q = dt.date(start.year + (start.month - 1 + 3 * i) // 12, (start.month - 1 + 3 * i) % 12 + 1, 1)
        rows.append((q, "a", "A", 100.0, v, 1 if i >= 4 else 0))
    return spark.createDataFrame(rows, "quarter date, lga_code string, lga_name string, dwellings_approved double, "
                                       "construction_cost_yoy double, post_accord_2022 int")


@pytest.mark.parametrize("current,z,flag", [(0.09, 3.062, True), (0.03, -0.612, False), (None, None, False)])
def test_feature_drift(spark, current, z, flag):
    row = D.feature_drift(_drift_rows(spark), current).first()
    assert row["cost_pressure_z_score"] == z and row["feature_drift_detected"] is flag


def test_features_without_covariates(spark):
    rows = [("a", "A", dt.date(2018, 1, 1) + dt.timedelta(days=92 * i), float(50 + i)) for i in range(6)]
    rows = [(c, n, dt.date(q.year, (q.month - 1) // 3 * 3 + 1, 1), v) for c, n, q, v in rows]
    df = spark.createDataFrame(rows, "lga_code string, lga_name string, quarter date, dwellings_approved double")
    out = build_features(df).collect()
    assert len(out) == 5
    assert all(r["construction_cost_yoy"] == 0.0 and r["population_growth_yoy"] == 0.0 for r in out)


def test_exemplar_positions_are_exact(spark):
    from panelcast.operators.analytics import quantile_exemplars

    for n in (180, 340):  # n * 0.35 falls below a whole number in binary fractions
        panel = spark.createDataFrame([(f"{i:04}", float(i)) for i in range(n)], "lga_code string, dwellings_approved double")
        assert sorted(r.position for r in quantile_exemplars(panel).collect()) == [n * q // 100 for q in (10, 35, 65, 90)]
