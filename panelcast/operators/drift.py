"""Feature drift of a national covariate against its pre-break history.

The baseline is the covariate's mean and sample deviation over pre-break
rows, weighted by feature row (every region's copy counts) or by quarter
(each quarter once). Baselines are one-row aggregates; joining them to the
per-quarter series is a broadcast of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import config

COVARIATE = "construction_cost_yoy"
FLAG = "post_accord_2022"


def baseline_stats(rows: DataFrame, col: str = COVARIATE, flag: str = FLAG) -> DataFrame:
    """One row: ``n, m, s, lo, hi`` of ``col`` over rows with ``flag = 0``."""
    base = rows.where((F.col(flag) == 0) & F.col(col).isNotNull())
    return base.agg(
        F.count(F.lit(1)).alias("__bn"),
        F.avg(col).alias("__m"),
        F.stddev_samp(col).alias("__s"),
        F.min(col).alias("__lo"),
        F.max(col).alias("__hi"),
    )


def national_series(features: DataFrame, col: str = COVARIATE, flag: str = FLAG) -> DataFrame:
    """One row per quarter of a covariate that is constant within a quarter."""
    return features.groupBy("quarter").agg(F.max(col).alias(col), F.max(flag).alias(flag))


def as_scalar(stats: DataFrame) -> Column:
    """A one-row aggregate as a scalar subquery holding a struct of its columns.

    Spark evaluates it once and fails if it ever returns more than one row,
    so the baseline reaches every row without a join.
    """
    return stats.select(F.struct(*stats.columns).alias("s")).scalar()


def z_score(value: Column, b: Column, constant_divisor_one: bool) -> Column:
    """z of ``value`` against baseline ``b`` (a struct from :func:`baseline_stats`).

    Under two baseline rows gives NULL. For a constant baseline either the
    divisor is 1 or z is 0.0, as chosen by the caller.
    """
    m, s = b["__m"], b["__s"]
    const = b["__lo"] == b["__hi"]
    if constant_divisor_one:
        z = F.when(const, value - m).otherwise((value - m) / s)
    else:
        z = F.when(const, F.lit(0.0)).otherwise((value - m) / s)
    return F.when((b["__bn"] >= 2) & value.isNotNull(), z)


def zscore_timeline(features: DataFrame, threshold: float = config.FEATURE_DRIFT_Z) -> DataFrame:
    """Per quarter z-score of cost growth against the row-weighted pre-break baseline."""
    b = as_scalar(baseline_stats(features))
    series = national_series(features)
    z = z_score(F.col(COVARIATE), b, constant_divisor_one=True)
    return (series.select("quarter", COVARIATE, FLAG, z.alias("z_score"))
            .withColumn("breach", F.coalesce(F.abs("z_score") > F.lit(threshold), F.lit(False))))


def drift_bands(features: DataFrame) -> DataFrame:
    """Per quarter cost growth with bands at 1 and 1.5 deviations (quarter-weighted baseline)."""
    series = national_series(features)
    b = as_scalar(baseline_stats(series))
    ok = b["__bn"] >= 2
    band = lambda k: F.when(ok, b["__m"] + F.lit(k) * b["__s"])
    return (series.select("quarter", COVARIATE, FLAG,
                    band(-1.0).alias("lower_1"), band(1.0).alias("upper_1"),
                    band(-1.5).alias("lower_15"), band(1.5).alias("upper_15")))


def feature_drift(features: DataFrame, current: float | None,
                  threshold: float = config.FEATURE_DRIFT_Z) -> DataFrame:
    """One row: ``feature_drift_detected`` and ``cost_pressure_z_score`` for a current value.

    The flag compares the unrounded z; the score is rounded to 3 decimals.
    Zero deviation gives ``(false, 0.0)``; under two baseline rows or no
    current value gives ``(false, NULL)``.
    """
    stats = baseline_stats(features)
    value = F.lit(current).cast("double")
    b = F.struct(*[F.col(c) for c in stats.columns])
    z = z_score(value, b, constant_divisor_one=False)
    return stats.select(
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("feature_drift_detected"),
        F.round(z, 3).alias("cost_pressure_z_score"),
    )


def drift_report(residual: DataFrame, feature: DataFrame, baseline_mae: float,
                 window_days: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine the residual part, one row per ``by``, with the one-row feature part."""
    ratio = (F.round(F.col("current_mae") / F.lit(baseline_mae), 3) if baseline_mae > 0 else F.lit(0.0))
    f = as_scalar(feature)
    return residual.select(
        *by, F.lit(float(baseline_mae)).alias("baseline_mae"),
        "current_mae",
        ratio.alias("mae_ratio"),
        "residual_drift_detected",
        f["feature_drift_detected"].alias("feature_drift_detected"),
        f["cost_pressure_z_score"].alias("cost_pressure_z_score"),
        F.lit(window_days).cast("int").alias("window_days"),
        "n_predictions",
    )
