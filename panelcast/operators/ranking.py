"""Exact global ranks without moving every row into one task.

Rows are range-partitioned on the order keys (Spark samples the keys to
pick boundaries), numbered inside each partition, and shifted by the number
of rows in all earlier partitions. The per-partition count table has one
row per partition, so it is small and broadcast; no task ever holds more
than one range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranged(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Range-partitioned rows tagged with their partition, checkpointed.

    Range boundaries come from sampling, so two evaluations of the same plan
    could cut differently; a reliable checkpoint fixes one assignment that
    both the per-partition totals and the rows use, and survives executor loss.
    """
    from panelcast.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint()


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = _ranged(df, order, n)
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))).select("__part", "__off")
    return (local.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__off") + F.col("__local"))
            .drop("__part", "__local", "__off"))


def with_running_sums(df: DataFrame, order: list[Column], values: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``<value>_cum``: running sums of ``values`` in ``order`` (which must be total).

    Rows are range-partitioned on the order keys; each partition computes its
    own running sums and adds the totals of all earlier partitions, taken
    from a per-partition table of one row per partition. No task holds more
    than one range partition.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = _ranged(df, order, n)
    w = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(w).alias(f"__l_{v}") for v in values])
    totals = ranged.groupBy("__part").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}")
                                        for v in values])
    out = local.join(F.broadcast(offsets), "__part")
    for v in values:
        out = out.withColumn(f"{v}_cum", F.col(f"__l_{v}") + F.col(f"__o_{v}"))
    return out.drop("__part", *[f"__l_{v}" for v in values], *[f"__o_{v}" for v in values])


def exact_percentiles(df: DataFrame, wanted: dict[str, tuple[str, float]]) -> DataFrame:
    """One row of percentiles, linearly interpolated between order statistics; NULL for a column without values.

    ``wanted`` maps each output name to its column and its fraction. Equal values are counted
    together first, and the counts summed up in value order over range
    partitions, so neither many values nor a frequent one fills a task.
    """
    columns = sorted({column for column, _ in wanted.values()})
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("v")).select("v.*")
    counts = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    summed = with_running_sums(counts, [F.col("column"), F.col("value")], ["n"])
    ends = summed.groupBy("column").agg((F.max("n_cum") - F.sum("n")).alias("before"), F.sum("n").alias("total"))
    ranked = summed.join(F.broadcast(ends), "column").withColumn("upto", F.col("n_cum") - F.col("before"))

    def percentile(column: str, fraction: float) -> Column:
        position = F.lit(fraction) * (F.col("total") - 1)
        low, high = (F.min(F.when((F.col("column") == column) & (F.col("upto") > rank(position)), F.col("value"))) for rank in (F.floor, F.ceil))
        return low + (high - low) * F.max(F.when(F.col("column") == column, position - F.floor(position)))

    return ranked.agg(*[percentile(column, fraction).alias(name) for name, (column, fraction) in wanted.items()])
