"""Declared schemas and readers for the input tables.

Every reader takes the folder that holds the tables; a table is read as
``<folder>/<name>.parquet``. Schemas are declared so a scan never infers one,
and columns are projected early so Parquet reads only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURE_OBS = T.StructType([
    T.StructField("edition", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("measure", T.StringType()),
    T.StructField("lga_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("time_period", T.StringType()),
    T.StructField("obs_value", T.StringType()),
])

DWELLING_APPROVALS = T.StructType([
    T.StructField("lga_code", T.StringType()),
    T.StructField("lga_name", T.StringType()),
    T.StructField("quarter", T.DateType()),
    T.StructField("dwellings_approved", T.DoubleType()),
])

RESIDENT_POPULATION = T.StructType([
    T.StructField("lga_code", T.StringType()),
    T.StructField("quarter", T.DateType()),
    T.StructField("population", T.DoubleType()),
])

COST_INDEX = T.StructType([
    T.StructField("quarter", T.DateType()),
    T.StructField("construction_cost_index", T.DoubleType()),
])

INDEX_CELLS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("date_value", T.DateType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lga_code", T.StringType()),
    T.StructField("horizon_quarters", T.IntegerType()),
    T.StructField("predicted_values", T.ArrayType(T.DoubleType())),
    T.StructField("model_version", T.StringType()),
    T.StructField("actual_values", T.ArrayType(T.DoubleType())),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RUN_METRICS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metric", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "measure_obs": MEASURE_OBS,
    "dwelling_approvals": DWELLING_APPROVALS,
    "resident_population": RESIDENT_POPULATION,
    "cost_index": COST_INDEX,
    "index_cells": INDEX_CELLS,
    "forecast_log": FORECAST_LOG,
    "forecast_requests": FORECAST_REQUESTS,
    "run_metrics": RUN_METRICS,
    "later_approvals": DWELLING_APPROVALS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Timestamp columns are cast to instants (``TimestampType``) so event-time
    operators work whether the file stores UTC-adjusted or local timestamps.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwelling_approvals")


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resident_population")


def cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_index")


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")


def measure_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_obs")


def index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_cells")


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table from Parquet, or from CSV with a header when the path ends in ``.csv``.

    CSV columns are read as text and cast to the declared types, so dates
    such as ``2024-04-01`` become ``DateType`` and malformed values NULL.
    """
    if path.endswith(".csv"):
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """A table of ``data_dir`` as Parquet or CSV, or None when neither exists.

    Covariate panels are optional inputs of the feature table: without them
    the corresponding growth columns are constant rather than unknown.
    """
    from panelcast.session import path_exists

    for suffix in (".parquet", ".csv"):
        path = f"{data_dir.rstrip('/')}/{name}{suffix}"
        if path_exists(spark, path):
            return read_path(spark, path, SCHEMAS[name])
    return None
