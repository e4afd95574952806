"""Binary files written and read by Spark, so that they can lie in any store it reaches.

Spark's text writer puts out a string's bytes as they are, and a separator
after each. Its commit protocol keeps the output of lost or repeated tasks out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(blocks: DataFrame, path: str, separator: str, per_file: int) -> None:
    """Write the binary column ``block`` of every row, each followed by ``separator``, ``per_file`` rows to a file at most."""
    (blocks.select(F.col("block").cast("string").alias("value")).write
     .option("lineSep", separator).option("maxRecordsPerFile", per_file).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The binary column ``content`` of every file below ``path``, and the file's own ``path``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content", "path")
