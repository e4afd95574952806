"""Streaming monitors over the prediction log.

Records with the same id count once, across micro-batches too: a watermark
on event time bounds the de-duplication state and the window state, and is
set wide enough to admit records that arrive up to ``late`` after newer ones.
Windows are emitted in update mode, so the final result covers every record,
late ones included, without waiting for the watermark to close them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast import config
from panelcast.functions.arrays import common_length, error_sum
from panelcast.sources.tables import DWELLING_APPROVALS, FORECAST_LOG
from panelcast.streaming.sinks import MERGE_EVERY, epoch_writer

PREDICTED_KEYS = ["lga_code", "quarter", "model_version"]


def read_log_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """The log as a stream of Parquet files in ``folder`` with the declared schema."""
    return _file_stream(spark, FORECAST_LOG, folder, glob, max_files)


def read_approvals_stream(spark: SparkSession, folder: str, glob: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Realised approvals as they are published, with the declared schema."""
    return _file_stream(spark, DWELLING_APPROVALS, folder, glob, max_files)


def _file_stream(spark: SparkSession, schema, folder: str, glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def distinct_stream(log: DataFrame, late: str) -> DataFrame:
    return log.withWatermark("timestamp", late).dropDuplicatesWithinWatermark(["id"])


def drift_windows(log: DataFrame, late: str = "40 days", window: str = "7 days", slide: str = "1 day") -> DataFrame:
    """Pooled absolute errors per sliding window of records with actuals."""
    recs = distinct_stream(log, late).where(F.col("actual_values").isNotNull())
    return (recs.groupBy(F.window("timestamp", window, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(common_length("predicted_values", "actual_values")).alias("n_errors"),
                 F.sum(error_sum("predicted_values", "actual_values")).alias("err_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_records", F.col("n_errors").cast("long"), "err_sum"))


def finish_drift(windows: DataFrame, baseline_mae: float = config.BASELINE_MAE,
                 ratio: float = config.RESIDUAL_DRIFT_RATIO) -> DataFrame:
    mae = F.when(F.col("n_errors") > 0, F.col("err_sum") / F.col("n_errors"))
    return windows.select("window_start", "window_end", "n_records", "n_errors", mae.alias("mae"),
                          F.coalesce(mae > F.lit(ratio * baseline_mae), F.lit(False)).alias("drift"))


def daily_counts(log: DataFrame, late: str = "40 days") -> DataFrame:
    """Records and records with actuals per UTC day and model version."""
    recs = distinct_stream(log, late)
    return (recs.groupBy(F.window("timestamp", "1 day").alias("w"), "model_version")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("actual_values").isNotNull()).alias("n_with_actuals"))
            .select(F.col("w.start").alias("day_start"), "model_version", "n_records", "n_with_actuals"))


def start_update_sink(agg: DataFrame, keys: list[str], sink: str, checkpoint: str, name: str,
                      available_now: bool = True, transform=None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Run an aggregate in update mode into a sink of the newest rows per key, each batch changed by ``transform`` if given."""
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .queryName(name).foreachBatch(epoch_writer(sink, keys, transform, merge_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def request_feature_windows(requests: DataFrame, late: str = "40 days", window: str = "7 days",
                            slide: str = "1 day") -> DataFrame:
    """Accepted requests' cost growth per sliding window of receipt time.

    Exact repeats are dropped under a watermark; validation is stateless and
    runs per micro-batch row.
    """
    from panelcast.operators.requests import validate_requests

    distinct = (requests.withWatermark("received_at", late)
                .dropDuplicatesWithinWatermark(["request_id", "received_at", "body"]))
    ok = validate_requests(distinct, dedupe=False).where(F.col("accepted"))
    return (ok.groupBy(F.window("received_at", window, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum("construction_cost_yoy").alias("cost_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_requests", "cost_sum"))


def finish_feature_drift(windows: DataFrame, mean: float | None, std: float | None, constant: bool,
                         n_baseline: int, threshold: float = config.FEATURE_DRIFT_Z) -> DataFrame:
    """Mean cost growth per window and its z-score against the pre-break baseline.

    The baseline is one row of statistics of the feature table, passed as
    numbers; a constant baseline gives z 0.0 and under two rows NULL.
    """
    avg = F.col("cost_sum") / F.col("n_requests")
    if n_baseline < 2 or mean is None:
        z = F.lit(None).cast("double")
    elif constant:
        z = F.lit(0.0)
    else:
        z = (avg - F.lit(mean)) / F.lit(std)
    return windows.select("window_start", "window_end", "n_requests", avg.alias("mean_cost_growth"),
                          F.round(z, 3).alias("z_score"),
                          F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("drift"))


def realised_values(approvals: DataFrame) -> DataFrame:
    """The largest value that has arrived for each region and quarter; NULLs don't count.

    A figure can be revised at any later time, so the state keeps every region and quarter: it is as large as the panel.
    """
    return (approvals.where(F.col("dwellings_approved").isNotNull()).groupBy("lga_code", "quarter")
            .agg(F.max("dwellings_approved").alias("dwellings_approved")))


def start_late_actuals(approvals: DataFrame, predictions: DataFrame, sink: str, checkpoint: str,
                       merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Score stored predictions whenever a realised value arrives or is revised.

    ``predictions`` has ``lga_code``, ``quarter``, ``model_version`` and
    ``predicted``. A batch joins only the regions and quarters whose value it
    changed. It writes their error sums per model version, which replace those of
    earlier batches, so neither a revision nor a replay counts twice.
    """
    def errors(changed: DataFrame) -> DataFrame:
        return (predictions.join(changed, ["lga_code", "quarter"]).groupBy(*PREDICTED_KEYS)
                .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(F.abs(F.col("predicted") - F.col("dwellings_approved"))).alias("err_sum")))

    return start_update_sink(realised_values(approvals), PREDICTED_KEYS, sink, checkpoint, "stream_late_actuals",
                             transform=errors, merge_every=merge_every)


def finish_late_actuals(sums: DataFrame, baseline_mae: float = config.BASELINE_MAE,
                        ratio: float = config.RESIDUAL_DRIFT_RATIO) -> DataFrame:
    """Pairs, MAE and drift flag per quarter and model version."""
    mae = F.col("err_sum") / F.col("n_pairs")
    return (sums.groupBy("quarter", "model_version").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("err_sum").alias("err_sum"))
            .select("quarter", "model_version", "n_pairs", mae.alias("mae"), (mae > F.lit(ratio * baseline_mae)).alias("drift")))
