"""Request validation and run-tracking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import runs as R
from panelcast.operators.requests import validate_requests as validate
from panelcast.sources import tables
from panelcast.sources.run_tracking import set_alias
from panelcast.sources.store import materialize, store_path


def validate_requests(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Validated requests; rejected ones are also written to the quarantine table.

    Requests are parsed once: the validated table (with bodies) is written
    to the store, and both the result and the quarantine are read from it.
    """
    checked = validate(tables.forecast_requests(spark, data_dir), keep_body=quarantine)
    if not quarantine:
        return checked
    checked = materialize(checked, spark, data_dir, "validated_requests")
    (checked.where(~F.col("accepted")).select("request_id", "received_at", "reject_reason", "body")
     .write.mode("overwrite").parquet(store_path(spark, data_dir, "request_quarantine")))
    return checked.drop("body")


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_runs(tables.run_metrics(spark, data_dir))


def best_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric history by step of each experiment's best recent run."""
    return R.best_run_history(tables.run_metrics(spark, data_dir))


def select_champion(spark: SparkSession, data_dir: str, alias_path: str | None = None) -> DataFrame:
    """Both picks; the lowest-MAE pick is written as the champion alias."""
    picks = R.select_champion(tables.run_metrics(spark, data_dir))
    set_alias(picks.where(F.col("criterion") == "lowest_mae"), alias_path or store_path(spark, data_dir, "model_aliases"))
    return picks


# Reference SQL (DuckDB) over the input tables registered under their names.

_FINAL_MAE_SQL = """
f AS (
  SELECT run_id, first(experiment) AS experiment, first(model) AS model, max(version) AS version,
    min(started_at) AS started_at,
    coalesce(
      (SELECT max_by(value, (step IS NOT NULL, coalesce(step, 0), value)) FROM run_metrics x WHERE x.run_id = r.run_id AND x.metric = 'val_mae'
         AND x.value IS NOT NULL AND NOT isnan(x.value)),
      (SELECT max_by(value, (step IS NOT NULL, coalesce(step, 0), value)) FROM run_metrics x WHERE x.run_id = r.run_id AND x.metric = 'mae'
         AND x.value IS NOT NULL AND NOT isnan(x.value))) AS final_mae
  FROM run_metrics r GROUP BY run_id
)"""

RANK_RUNS_SQL = f"""
WITH {_FINAL_MAE_SQL},
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id) AS INTEGER) AS recency
      FROM f QUALIFY recency <= 4)
SELECT experiment, recency, run_id, started_at, final_mae,
  coalesce(final_mae IS NOT NULL AND row_number() OVER (PARTITION BY experiment
    ORDER BY final_mae ASC NULLS LAST, run_id) = 1, false) AS is_best
FROM k
"""

SELECT_CHAMPION_SQL = f"""
WITH {_FINAL_MAE_SQL},
c AS (SELECT * FROM f WHERE model = 'lstm' AND version IS NOT NULL)
SELECT * FROM (SELECT 'lowest_mae' AS criterion, version, run_id, final_mae FROM c WHERE final_mae IS NOT NULL
               ORDER BY final_mae, version DESC, run_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'latest' AS criterion, version, run_id, final_mae FROM c ORDER BY version DESC, run_id LIMIT 1)
"""

BEST_RUN_HISTORY_SQL = f"""
WITH {_FINAL_MAE_SQL},
k AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id) AS recency
      FROM f QUALIFY recency <= 4),
b AS (SELECT experiment, run_id, final_mae FROM k WHERE final_mae IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY final_mae, run_id) = 1),
r AS (SELECT DISTINCT run_id, metric, step, value FROM run_metrics WHERE metric IS NOT NULL)
SELECT b.experiment, b.run_id, b.final_mae, r.metric, r.step, r.value FROM r JOIN b USING (run_id)
"""
