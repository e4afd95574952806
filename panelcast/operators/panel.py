"""Cleaning, splitting and eligibility of a quarterly panel.

A panel may hold exact repeated rows and a second row for the same
(entity, period) carrying a revised value; the cleaned panel has one row per
key with the largest non-NULL value. All steps are clustered by entity once,
so the de-duplication and every later entity window share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import config
from panelcast.config import PanelSpec, DEFAULT_SPEC


def entity_partitions(df: DataFrame) -> int:
    """Partition count for entity-clustered work: the session's shuffle partitions,
    and at least the cluster's parallelism."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def cluster_by_entity(df: DataFrame, entity: str = DEFAULT_SPEC.entity) -> DataFrame:
    """Hash-partition by entity so aggregations and windows on it need no further shuffle.

    The count is explicit: per-series work downstream (such as model fits in
    Python) is CPU-bound while the panel is small in bytes, and adaptive
    coalescing would otherwise pack every series into one task.
    """
    return df.repartition(entity_partitions(df), F.col(entity))


def clean_series(df: DataFrame, value: str | None = None, spec: PanelSpec = DEFAULT_SPEC,
                 keep_name: bool = False, drop_null: bool = True) -> DataFrame:
    """One row per (entity, period) with the largest non-NULL value.

    Exact repeats collapse; revisions keep the larger value. With
    ``drop_null`` keys whose every value is NULL are dropped. With
    ``keep_name`` the smallest name of the key is kept.
    """
    value = value or spec.target
    aggs = [F.max(value).alias(value)]
    if keep_name:
        aggs.append(F.min(spec.name).alias(spec.name))
    out = cluster_by_entity(df, spec.entity).groupBy(spec.entity, spec.period).agg(*aggs)
    if drop_null:
        out = out.where(F.col(value).isNotNull())
    return out


def split_role(period: Column, train_end, eval_end) -> Column:
    """``'train'`` up to ``train_end``, ``'holdout'`` after it up to ``eval_end``, else NULL.

    The bounds are dates or columns (one split per scenario row).
    """
    lit = lambda v: v if isinstance(v, Column) else F.lit(v)
    hold = period > lit(train_end)
    if eval_end is not None:
        hold = hold & (period <= lit(eval_end))
    return F.when(period <= lit(train_end), F.lit("train")).when(hold, F.lit("holdout"))


def with_roles(series: DataFrame, train_end=config.TRAIN_END, eval_end=config.EVAL_END,
               spec: PanelSpec = DEFAULT_SPEC, min_train: int = 1, min_holdout: int = 1,
               by: list[str] | None = None) -> DataFrame:
    """Tag rows as training or hold-out and keep eligible entities only.

    An entity is eligible with at least ``min_train`` training rows and
    ``min_holdout`` hold-out rows. Rows outside both ranges are dropped. The
    counts are entity windows, so no join or extra shuffle is needed; ``by``
    adds scenario keys (several splits of the same panel in one pass).
    """
    w = Window.partitionBy(spec.entity, *(by or []))
    role = split_role(F.col(spec.period), train_end, eval_end)
    return (
        series.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .withColumn("n_train", F.count_if(F.col("role") == "train").over(w))
        .withColumn("n_holdout", F.count_if(F.col("role") == "holdout").over(w))
        .where((F.col("n_train") >= min_train) & (F.col("n_holdout") >= min_holdout))
    )
