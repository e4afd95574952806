"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import workspace

#: Lists of at most this many keys are broadcast; longer ones are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Folders made since the innermost running :func:`saved_alone` began.
_made: ContextVar[list] = ContextVar("made", default=None)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared work folder, which Spark deletes when the application ends."""
    path = f"{workspace(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(hadoop_path)
    store.deleteOnExit(hadoop_path)
    if _made.get() is not None:
        _made.get().append((store, hadoop_path))
    return f"{path}/data"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and return it read back.

    The written table cuts the lineage, so losing an executor never repeats
    the work above it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Save the table that ``make`` returns, then delete the tables saved on the way to it, which nothing else may read."""
    token = _made.set([])
    try:
        df, on_the_way = make(), _made.get()
    finally:
        _made.reset(token)
    result = saved(df, name)
    for store, folder in on_the_way:
        store.delete(folder, True)
    return result


def with_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Join ``df`` with a table of distinct ``key`` values, broadcasting it only when it is counted as short."""
    short = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if short else keys, key, how)
