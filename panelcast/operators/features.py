"""The per-region quarterly feature table.

Columns: lags of the target, same-season growth of the target, growth of an
entity covariate (population) and of a national covariate (cost index),
season dummies and the policy-break flag. Offsets count rows of each
entity's series, so gaps stay unfilled.

Plan shape: the target and covariate panels are unioned, clustered by entity
and aggregated per (entity, period) in one shuffle; that single aggregation
de-duplicates both panels and performs their left join. Every entity window
reuses the same partitioning. The national index is one row per period, a
size bounded by the calendar rather than the data, and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import config
from panelcast.config import PanelSpec, DEFAULT_SPEC
from panelcast.functions.growth import with_growth
from panelcast.operators.panel import cluster_by_entity

FEATURE_COLUMNS = (
    "lga_code", "lga_name", "quarter", "dwellings_approved", "population_growth_yoy",
    "construction_cost_yoy", "approvals_lag1", "approvals_yoy", "season_q1", "season_q2",
    "season_q3", "season_q4", "post_accord_2022",
)


def index_growth(index: DataFrame | None, offset: int = 4, period: str = "quarter",
                 value: str = "construction_cost_index",
                 out: str = "construction_cost_yoy") -> DataFrame | None:
    """Growth of a national series over ``offset`` rows, ordered by period.

    Computed on the national series before any join, so panel gaps do not
    change it. One row per period: the largest non-NULL value of a period is
    kept if it repeats. The window is unpartitioned on purpose: the series
    has one row per period.
    """
    if index is None:
        return None
    one = index.groupBy(period).agg(F.max(value).alias(value))
    w = Window.orderBy(period)
    return with_growth(one, value, out, w, offset).select(period, out)


def build_features(approvals: DataFrame, population: DataFrame | None = None,
                   cost_index: DataFrame | None = None, n_lags: int = 1,
                   policy_break: dt.date = config.POLICY_BREAK, population_offset: int = 1,
                   index_offset: int = 4, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Feature table from the approvals panel and optional covariates.

    A missing population panel makes population growth 0.0; a missing index
    makes cost growth 0.0 (the covariate is then constant rather than unknown).
    Rows whose deepest lag is NULL are dropped.
    """
    e, p, y = spec.entity, spec.period, spec.target
    a = approvals.select(
        F.col(e), F.col(p), F.col(spec.name).alias("__name"), F.col(y).alias("__y"),
        F.lit(None).cast("double").alias("__pop"), F.lit(True).alias("__in_a"),
    )
    parts = a
    if population is not None:
        parts = parts.unionByName(population.select(
            F.col(e), F.col(p), F.lit(None).cast("string").alias("__name"),
            F.lit(None).cast("double").alias("__y"), F.col("population").cast("double").alias("__pop"),
            F.lit(False).alias("__in_a"),
        ))
    merged = (
        cluster_by_entity(parts, e)
        .groupBy(e, p)
        .agg(
            F.min("__name").alias(spec.name),
            F.max("__y").alias(y),
            F.max("__pop").alias("population"),
            F.max(F.col("__in_a").cast("int")).alias("__in_a"),
        )
        .where(F.col("__in_a") == 1)
        .drop("__in_a")
    )
    w = Window.partitionBy(e).orderBy(p)
    if population is not None:
        merged = with_growth(merged, "population", "population_growth_yoy", w, population_offset)
    else:
        merged = merged.withColumn("population_growth_yoy", F.lit(0.0))

    growth = index_growth(cost_index, index_offset, period=p)
    if growth is not None:
        merged = merged.join(F.broadcast(growth), on=p, how="left")
    else:
        merged = merged.withColumn("construction_cost_yoy", F.lit(0.0))

    for k in range(1, n_lags + 1):
        merged = merged.withColumn(f"approvals_lag{k}", F.lag(y, k).over(w))
    w_season = Window.partitionBy(e, F.quarter(p)).orderBy(p)
    merged = with_growth(merged, y, "approvals_yoy", w_season, 1)
    for q in range(1, 5):
        merged = merged.withColumn(f"season_q{q}", (F.quarter(p) == q).cast("int"))
    merged = merged.withColumn("post_accord_2022", (F.col(p) >= F.lit(policy_break)).cast("int"))
    lag_cols = [f"approvals_lag{k}" for k in range(1, n_lags + 1)]
    cols = [e, spec.name, p, y, "population_growth_yoy", "construction_cost_yoy", *lag_cols,
            "approvals_yoy", "season_q1", "season_q2", "season_q3", "season_q4", "post_accord_2022"]
    return merged.where(F.col(lag_cols[-1]).isNotNull()).select(*cols)


def in_key_order(features: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The feature table as it is written: files cover ranges of the key, rows in key order."""
    return features.repartitionByRange(F.col(spec.entity), F.col(spec.period)).sortWithinPartitions(spec.entity, spec.period)


def feature_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """What ``after`` brought over ``before``: one row per region and quarter that is new or differs.

    ``changed_columns`` names the differing columns in alphabetical order (NULL
    for ``added`` rows). Region names aren't compared. Two NULLs are equal, and
    so are numbers within a relative ``tolerance``. Both tables have one row per
    region and quarter.
    """
    def differs(name: str) -> Column:
        old, new = F.col(f"b.{name}").cast("double"), F.col(f"a.{name}").cast("double")
        close = F.abs(old - new) <= F.lit(tolerance) * F.greatest(F.abs(old), F.abs(new))
        return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))

    compared = sorted(set(after.columns) - {"lga_code", "lga_name", "quarter"})
    both = after.alias("a").join(before.withColumn("__held", F.lit(True)).alias("b"), ["lga_code", "quarter"], "left")
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in compared]))
    added = F.col("b.__held").isNull()
    return (both.select("lga_code", "quarter", F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
                        F.when(~added, changed).alias("changed_columns"), F.col("a.dwellings_approved").alias("dwellings_approved"))
            .where(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0)))
