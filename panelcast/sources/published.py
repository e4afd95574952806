"""Tables published whole: readers always see the last complete version.

Each version is a new folder. Once all of it is written, an empty marker file
with the folder's name makes it visible, and the greatest marker names the
current version. A run that fails leaves no marker, so the version before it
stays current; older versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import file_system


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of every published version. Of two writers of one version, the one with the greater name counts."""
    store, folder = file_system(spark, f"{root}/published")
    if not store.exists(folder):
        return {}
    names = sorted(status.getPath().getName() for status in store.listStatus(folder))
    return {int(name.split("-")[0]): f"{root}/versions/{name}" for name in names}


def publish(table: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``table`` as a new version below ``root``, then make it visible. Without a number it follows the last one."""
    spark = table.sparkSession
    if version is None:
        version = max(_versions(spark, root), default=0) + 1
    name = f"{version:012d}-{uuid.uuid4().hex}"
    table.write.parquet(f"{root}/versions/{name}")
    store, marker = file_system(spark, f"{root}/published/{name}")
    store.create(marker, False).close()
    return version


def current_version(spark: SparkSession, root: str) -> int | None:
    return max(_versions(spark, root), default=None)


def read_published(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The current version, or an earlier one by its number."""
    versions = _versions(spark, root)
    if not versions or (version is not None and version not in versions):
        raise FileNotFoundError(f"{root} has no published version {'' if version is None else version}".rstrip())
    return spark.read.parquet(versions[max(versions) if version is None else version])
