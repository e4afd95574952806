"""Prediction-log and drift-monitoring jobs.

Defaults: baseline MAE 100, a 90-day window ending 2025-07-01 00:00 UTC, a
current cost growth of 0.08; every one is a parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import config
from panelcast.functions.arrays import abs_errors, array_mean
from panelcast.operators import drift as D
from panelcast.operators import prediction_log as L
from panelcast.plans.models import served_log_path, served_requests
from panelcast.plans.panel import FEATURE_TABLE_SQL, features, realised_panel
from panelcast.sources import prediction_log as log_store
from panelcast.sources import tables
from panelcast.sources.store import store_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.forecast_log(spark, data_dir)


def log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_count(_log(spark, data_dir))


def log_recent(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return L.log_recent(_log(spark, data_dir), n)


def log_recent_by_entity(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return L.log_recent_by_entity(_log(spark, data_dir), n)


def record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.record_errors(_log(spark, data_dir))


def log_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_accuracy(_log(spark, data_dir), "model_version")


def approx_log_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_error_percentiles(_log(spark, data_dir), "model_version")


def approx_daily_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_daily_regions(_log(spark, data_dir))


def served_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast that the batch, nightly and stream jobs have logged."""
    return log_store.read_served(spark, served_log_path(spark, data_dir))


def trailing_mae_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.trailing_mae(_log(spark, data_dir), ["model_version"])


def trailing_mae_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.trailing_mae(_log(spark, data_dir), ["lga_code"])


def drift_report(spark: SparkSession, data_dir: str, baseline_mae: float = config.BASELINE_MAE,
                 window_days: int = config.WINDOW_DAYS, as_of: dt.datetime = config.DRIFT_AS_OF,
                 current_cost_growth: float | None = config.CURRENT_COST_GROWTH, by: tuple[str, ...] = ()) -> DataFrame:
    """Trailing pooled MAE against a baseline, and cost-growth z-score: one row, or one per ``by`` with records in the window."""
    residual = L.trailing_mae(_log(spark, data_dir), list(by), as_of, window_days, baseline_mae)
    feature = D.feature_drift(features(spark, data_dir), current_cost_growth)
    return D.drift_report(residual, feature, baseline_mae, window_days, by)


def drift_report_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift report of every served model version in every region, so that each can raise its own alert."""
    return drift_report(spark, data_dir, by=("model_version", "lga_code"))


def rolling_time_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rolling_time_mae(_log(spark, data_dir))


def rolling_row_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rolling_row_breach(_log(spark, data_dir))


def compact_prediction_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the raw log as a de-duplicated table partitioned by UTC date."""
    path = out_path or store_path(spark, data_dir, "prediction_log")
    return log_store.compact(spark, _log(spark, data_dir), path, store_path(spark, data_dir, "staging/log"))


def score_logged_forecasts(spark: SparkSession, data_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Score logged forecasts that lack actuals against realised approvals.

    ``log`` defaults to the delivered log; pass ``served_log`` to score what
    the jobs here have forecast. One row per record, with the realised value of
    each predicted one (NULL where it isn't known), the number of scored pairs
    and their MAE.
    """
    records = L.open_records(_log(spark, data_dir) if log is None else log)
    scored = L.with_realised(records, realised_panel(spark, data_dir))
    errors = F.filter(abs_errors("predicted_values", "realised_values"), lambda e: e.isNotNull())
    return scored.select("id", "timestamp", "lga_code", "model_version", "first_quarter", "realised_values",
                         F.size(errors).alias("n_scored"), array_mean(errors).alias("mae"))


def serve_and_monitor(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                      end: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Score all requests with the champion, log the forecasts and check served and delivered records for residual drift.

    Records without actuals get realised approvals. One row per ``origin``:
    ``served`` is what the requests' forecasts are in the log, ``log`` the delivered records.
    """
    requests = served_requests(spark, data_dir)
    served = served_log(spark, data_dir).join(requests.select("record_key"), "record_key", "left_semi")
    panel = realised_panel(spark, data_dir)
    rows = []
    for origin, log in (("served", served), ("log", L.distinct_records(_log(spark, data_dir)))):
        known = F.when(F.size("actual_values") > 0, F.col("actual_values")).otherwise(F.col("realised_values"))
        totals = L.residual_totals(L.with_realised(log, panel).withColumn("actual_values", known), start, end)
        rows.append(totals.select(F.lit(origin).alias("origin"), "*"))
    return rows[0].unionByName(rows[1])


# Reference SQL (DuckDB) over the input tables registered under their names.

_RECS = "recs AS (SELECT DISTINCT ON (id) * FROM forecast_log)"
_PAIRS = """pairs AS (
  SELECT r.*, i, r.predicted_values[i] AS p, r.actual_values[i] AS y
  FROM recs r, LATERAL (SELECT unnest(range(1, least(len(r.predicted_values), len(r.actual_values)) + 1)) AS i)
  WHERE r.actual_values IS NOT NULL
)"""

LOG_COUNT_SQL = "SELECT count(DISTINCT id) AS n_predictions FROM forecast_log"

LOG_RECENT_SQL = f"""
WITH {_RECS}
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank,
       id, timestamp, lga_code, horizon_quarters, predicted_values, model_version, actual_values
FROM recs ORDER BY rank LIMIT 100
"""

LOG_RECENT_BY_ENTITY_SQL = f"""
WITH {_RECS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY lga_code ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank
      FROM recs)
SELECT lga_code, rank, id, timestamp, horizon_quarters, predicted_values, model_version, actual_values
FROM r WHERE rank <= 100
"""

RECORD_ERRORS_SQL = f"""
WITH {_RECS}
SELECT id, timestamp, lga_code, model_version,
  list_avg(predicted_values) AS mean_predicted, list_avg(actual_values) AS mean_actual,
  list_avg(list_transform(range(1, least(len(predicted_values), len(actual_values)) + 1),
                          lambda i: abs(predicted_values[i] - actual_values[i]))) AS mae
FROM recs
"""

LOG_ACCURACY_BY_VERSION_SQL = f"""
WITH {_RECS}, {_PAIRS}
SELECT model_version, count(*) AS n_pairs, avg(abs(p - y)) AS mae,
  avg(abs(p - y) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
  avg(CASE WHEN abs(p - y) / (abs(y) + 1e-8) <= 0.15 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM pairs GROUP BY model_version
"""


def _trailing_sql(group: str | None) -> str:
    sel = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    return f"""
WITH w AS (
  SELECT DISTINCT ON (id) * FROM forecast_log
  WHERE actual_values IS NOT NULL
    AND timestamp >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 90 DAY
    AND timestamp <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
e AS (
  SELECT *, least(len(predicted_values), len(actual_values)) AS n,
    coalesce(list_sum(list_transform(range(1, least(len(predicted_values), len(actual_values)) + 1),
                      lambda i: abs(predicted_values[i] - actual_values[i]))), 0.0) AS s
  FROM w
),
g AS (SELECT {sel}count(*) AS records, sum(n) AS n, sum(s) AS s FROM e {grp})
SELECT {sel}CASE WHEN n > 0 THEN s / n ELSE 0.0 END AS current_mae,
  CASE WHEN n > 0 THEN records ELSE 0 END AS n_predictions,
  n > 0 AND s / n > 150.0 AS residual_drift_detected
FROM g"""


TRAILING_MAE_BY_VERSION_SQL = _trailing_sql("model_version")
TRAILING_MAE_BY_ENTITY_SQL = _trailing_sql("lga_code")

def _drift_report_sql(group: str | None) -> str:
    return f"""
WITH r AS ({_trailing_sql(group)}),
feat AS ({FEATURE_TABLE_SQL}),
b AS (
  SELECT count(*) AS n, avg(construction_cost_yoy) AS m, stddev_samp(construction_cost_yoy) AS s,
         min(construction_cost_yoy) = max(construction_cost_yoy) AS const
  FROM feat WHERE post_accord_2022 = 0 AND construction_cost_yoy IS NOT NULL
),
z AS (
  SELECT CASE WHEN n < 2 THEN NULL WHEN const THEN 0.0 ELSE (0.08 - m) / s END AS z FROM b
)
SELECT {f"{group}, " if group else ""}100.0 AS baseline_mae, r.current_mae, round(r.current_mae / 100.0, 3) AS mae_ratio,
  r.residual_drift_detected, coalesce(abs(z.z) > 2.5, false) AS feature_drift_detected,
  round(z.z, 3) AS cost_pressure_z_score, 90 AS window_days, r.n_predictions
FROM r CROSS JOIN z
"""


DRIFT_REPORT_SQL = _drift_report_sql(None)
DRIFT_REPORT_BY_VERSION_SQL = _drift_report_sql("model_version, lga_code")

ROLLING_TIME_MAE_SQL = f"""
WITH {_RECS},
m AS (
  SELECT id, timestamp,
    list_avg(list_transform(range(1, least(len(predicted_values), len(actual_values)) + 1),
                            lambda i: abs(predicted_values[i] - actual_values[i]))) AS mae
  FROM recs WHERE actual_values IS NOT NULL
),
x AS (SELECT 1)
SELECT a.id, a.timestamp, a.mae,
  (SELECT avg(b.mae) FROM m b WHERE b.timestamp > a.timestamp - INTERVAL 30 DAY AND b.timestamp <= a.timestamp)
    AS rolling_mae,
  coalesce((SELECT avg(b.mae) FROM m b WHERE b.timestamp > a.timestamp - INTERVAL 30 DAY
            AND b.timestamp <= a.timestamp) > 150.0, false) AS breach
FROM m a
"""

ROLLING_ROW_BREACH_SQL = f"""
WITH {_RECS},
m AS (
  SELECT lga_code, id, timestamp,
    list_avg(list_transform(range(1, least(len(predicted_values), len(actual_values)) + 1),
                            lambda i: abs(predicted_values[i] - actual_values[i]))) AS mae
  FROM recs
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY lga_code ORDER BY timestamp, id) - 1 AS idx,
    avg(mae) OVER (PARTITION BY lga_code ORDER BY timestamp, id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling
  FROM m WHERE mae IS NOT NULL
),
b AS (SELECT lga_code, count(*) AS n_records, avg(mae) FILTER (WHERE idx < 4) AS baseline,
      max(rolling) AS peak_rolling FROM k GROUP BY 1)
SELECT b.lga_code, b.n_records, b.baseline, b.peak_rolling,
  CAST((SELECT min(idx) FROM k WHERE k.lga_code = b.lga_code AND k.rolling > 1.5 * b.baseline) AS INTEGER)
    AS first_breach_index
FROM b
"""

COMPACT_PREDICTION_LOG_SQL = f"""
WITH {_RECS}
SELECT id, timestamp, lga_code, horizon_quarters, predicted_values, model_version, actual_values,
  CAST(timezone('UTC', timestamp) AS DATE) AS log_date
FROM recs
"""
