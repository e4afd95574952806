"""Approximate queries within their stated bounds, and streams against batch results."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from panelcast.plans import monitoring as M
from panelcast.plans import panel as P
from panelcast.sources.tables import FORECAST_LOG
from tests.oracle import duck


def test_approx_daily_regions_bounds(spark, odd_dir):
    got = M.approx_daily_regions(spark, odd_dir).toPandas()
    got.index = [str(d)[:10] for d in got["log_date"]]
    exact = duck(odd_dir).execute(
        "SELECT CAST(timezone('UTC', timestamp) AS DATE) AS d, count(DISTINCT id) AS n, count(DISTINCT lga_code) AS r "
        "FROM forecast_log GROUP BY 1").df()
    exact.index = [str(d)[:10] for d in exact["d"]]
    assert len(got) == len(exact)
    for d, row in exact.iterrows():
        g = got.loc[d]
        assert g["n_records"] == row["n"]
        assert abs(g["approx_regions"] - row["r"]) <= round(0.05 * row["r"]) and g["approx_regions"] <= g["n_records"]


def test_approx_error_percentiles_bounds(spark, odd_dir):
    got = M.approx_log_error_percentiles(spark, odd_dir).toPandas()
    errs = duck(odd_dir).execute("""
        WITH r AS (SELECT DISTINCT ON (id) * FROM forecast_log WHERE actual_values IS NOT NULL)
        SELECT model_version, abs(predicted_values[i] - actual_values[i]) AS a
        FROM r, LATERAL (SELECT unnest(range(1, least(len(predicted_values), len(actual_values)) + 1)) AS i)
    """).df()
    for row in got.itertuples(index=False):
        a = errs[errs.model_version == row.model_version]["a"].sort_values().to_numpy()
        n = len(a)
        assert row.n_errors == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [i + 1 for i in range(n) if a[i] == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_quantile_exemplars_bounds(spark, sf_small):
    exact = P.quantile_exemplars(spark, sf_small).toPandas()
    feats = P.features(spark, sf_small).groupBy("lga_code").agg(F.avg("dwellings_approved").alias("m")) \
        .where("m IS NOT NULL").toPandas().sort_values(["m", "lga_code"]).reset_index(drop=True)
    n = len(feats)
    pos = {c: i for i, c in enumerate(feats["lga_code"])}
    for row in P.approx_quantile_exemplars(spark, sf_small).collect():
        assert abs(pos[row["lga_code"]] - math.floor(n * row["q"])) <= 0.01 * n + 1
    assert len(exact) == 4


def _split_log(spark, src: str, folder: str, parts: int) -> None:
    """Lands the log as several files in arrival (id) order, as a stream would see it."""
    pdf = spark.read.parquet(f"{src}/forecast_log.parquet").toPandas().sort_values("id", kind="mergesort")
    size = math.ceil(len(pdf) / parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        spark.createDataFrame(pdf.iloc[i * size:(i + 1) * size], FORECAST_LOG) \
            .coalesce(1).write.parquet(f"{folder}/part{i:02d}")
