"""Where the jobs keep the tables they write.

Each input folder gets its own store below the shared workspace, so run
tracking, the prediction log and model tables of different datasets never
mix. The workspace is ``spark.checkpoint.dir``, shared by all executors.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from panelcast.session import workspace


def store_root(spark: SparkSession, data_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{workspace(spark)}/store-{key}"


def store_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{store_root(spark, data_dir)}/{table}"


def materialize(df, spark: SparkSession, data_dir: str, name: str):
    """Write ``df`` to a new folder of the store and return it read back.

    Used where a result feeds both the caller and a side output (run
    tracking, a log): the plan runs once and the written table cuts its
    lineage, so a lost executor never recomputes the upstream shuffle.
    """
    import uuid

    path = f"{store_root(spark, data_dir)}/results/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
