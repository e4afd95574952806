"""Panel profiling: summaries, missingness, national totals, tiers, correlations.

Inputs are the feature table or the approvals panel. National outputs (one
row per quarter or year) are bounded by the calendar, so windows over them
need no partitioning and their joins broadcast; per-entity outputs are
aggregations with map-side combining.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import config
from panelcast.functions.metrics import pearson
from panelcast.operators.ranking import with_global_rank

NUMERIC_FEATURES = (
    "dwellings_approved", "population_growth_yoy", "construction_cost_yoy", "approvals_lag1",
    "approvals_yoy", "season_q1", "season_q2", "season_q3", "season_q4", "post_accord_2022",
)


def describe_panel(features: DataFrame, target: str = "dwellings_approved") -> DataFrame:
    """Period range, entity and row counts, and the target's moments."""
    return features.agg(
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
        F.countDistinct("lga_code").alias("n_entities"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(target).alias("mean_approved"),
        F.stddev_samp(target).alias("std_approved"),
        F.min(target).alias("min_approved"),
        F.max(target).alias("max_approved"),
    )


def missing_profile(features: DataFrame) -> DataFrame:
    """Percent NULL per column, to one decimal, listing columns above zero."""
    cols = features.columns
    counts = features.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = counts.select(
        F.col("__n"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("m"),
    )
    pct = F.round(F.try_divide(F.col("m.nulls") * 100.0, F.col("__n")), 1)
    return (long.select(F.col("m.column_name").alias("column_name"), pct.alias("pct_missing"))
            .where(F.col("pct_missing") > 0))


def period_totals(features: DataFrame) -> DataFrame:
    """National total per quarter with its cost growth and policy flag."""
    return features.groupBy("quarter").agg(
        F.sum("dwellings_approved").alias("total_approved"),
        F.max("construction_cost_yoy").alias("construction_cost_yoy"),
        F.max("post_accord_2022").alias("post_accord_2022"),
    )


NATIONAL_COLUMNS = ("quarter", "construction_cost_yoy", "season_q1", "season_q2", "season_q3",
                    "season_q4", "post_accord_2022")


def distinct_period_series(features: DataFrame) -> DataFrame:
    """The national columns, one row per quarter."""
    return features.select(*NATIONAL_COLUMNS).distinct()


def regime_counts(features: DataFrame) -> DataFrame:
    """Rows and first quarter before and after the policy break."""
    return features.groupBy("post_accord_2022").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("quarter").alias("first_quarter"))


def tier_lower_edge(value: Column, edges=config.TIER_EDGES) -> Column:
    """Lower edge of the ``[lo, hi)`` tier holding ``value``; NULL for NULL or negative."""
    expr = F.lit(None).cast("double")
    for lo in edges:
        expr = F.when(value >= F.lit(lo), F.lit(float(lo))).otherwise(expr)
    return expr


def tier_composition(features: DataFrame, edges=config.TIER_EDGES) -> DataFrame:
    """Entities per tier at each year's last quarter present, with shares.

    One pass over the feature table counts tiers per quarter (a table of one
    row per quarter); each year's last quarter is then picked from that
    small table. Every tier appears for every year, empty ones with 0.
    """
    tier = tier_lower_edge(F.col("dwellings_approved"), edges)
    per_quarter = features.groupBy("quarter").agg(*[
        F.count_if(tier == F.lit(float(lo))).alias(f"t{i}") for i, lo in enumerate(edges)
    ])
    w = Window.partitionBy(F.year("quarter"))
    counts = (per_quarter.withColumn("__last", F.max("quarter").over(w))
              .where(F.col("quarter") == F.col("__last"))
              .withColumn("year", F.year("quarter")))
    total = sum((F.col(f"t{i}") for i in range(len(edges))), F.lit(0))
    long = counts.select(
        F.col("year").cast("int").alias("year"), total.alias("__total"),
        F.explode(F.array(*[
            F.struct(F.lit(float(lo)).alias("tier_lo"), F.col(f"t{i}").alias("n_entities"))
            for i, lo in enumerate(edges)
        ])).alias("t"),
    )
    return long.select(
        "year", F.col("t.tier_lo").alias("tier_lo"), F.col("t.n_entities").alias("n_entities"),
        F.try_divide(F.col("t.n_entities").cast("double"), F.col("__total")).alias("share"),
    )


def entity_means(features: DataFrame, cols=("dwellings_approved",)) -> DataFrame:
    return features.groupBy("lga_code").agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


def entity_mean_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation across entities of mean approvals and mean population growth."""
    means = entity_means(features, ("dwellings_approved", "population_growth_yoy"))
    both = means.where(F.col("mean_dwellings_approved").isNotNull()
                       & F.col("mean_population_growth_yoy").isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("n_entities"),
        pearson("mean_dwellings_approved", "mean_population_growth_yoy").alias("r"),
    )


def correlation_matrix(features: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """Pairwise-complete Pearson matrix, one row per ordered pair.

    One pass over the rows aggregates every unordered pair, each partition
    into a single row of sums. The pairs are then mirrored, so ``r(a, b)`` and
    ``r(b, a)`` are identical.
    """
    values = features.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = list(itertools.combinations_with_replacement(cols, 2))
    sums = values.agg(*[pearson(a, b).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    cells = [F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), F.col(f"r{i}").alias("r"))
             for i, (a, b) in enumerate(pairs) for x, y in sorted({(a, b), (b, a)})]
    return sums.select(F.explode(F.array(*cells)).alias("m")).select("m.*")


def policy_response(approvals: DataFrame, population: DataFrame, policy_break: dt.date = config.POLICY_BREAK) -> DataFrame:
    """Per region, yearly approvals per 1,000 residents before and since the policy break, and the gap in dwellings.

    Both panels have one row per region and quarter. Quarters with a known
    population above 0 count; regions without any on either side are left out.
    ``pace_gap`` is what was approved since the break, less what the rate before
    it would have given for the same residents.
    """
    after = F.col("quarter") >= F.lit(policy_break)
    side = lambda value, when: F.sum(F.when(when, F.col(value)))
    sums = (approvals.join(population.where("population > 0"), ["lga_code", "quarter"]).groupBy("lga_code")
            .agg(F.count_if(~after).alias("n_before"), F.count_if(after).alias("n_after"),
                 (4000 * side("dwellings_approved", ~after) / side("population", ~after)).alias("rate_before"),
                 (4000 * side("dwellings_approved", after) / side("population", after)).alias("rate_after"),
                 side("population", after).alias("residents")))
    gap = (F.col("rate_after") - F.col("rate_before")) / 4000 * F.col("residents")
    return (sums.where("n_before > 0 AND n_after > 0")
            .select("lga_code", "n_before", "n_after", "rate_before", "rate_after", gap.alias("pace_gap")))


def level_breaks(series: DataFrame, min_rows: int = 8, tolerance: float = 1e-9) -> DataFrame:
    """Per region, the split of its series into two levels that leaves the least squared deviation.

    Each part has at least ``min_rows`` rows; of splits within a relative
    ``tolerance`` of the best, the earliest wins. Regions with too few rows, or
    with equal values only, are left out. ``explained`` is the share of squared deviations
    that the two levels take away. Values are centred first, so running
    sums stay small and precise.
    """
    region, y = Window.partitionBy("lga_code"), F.col("dwellings_approved")
    earlier = region.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    centred = (series.select("lga_code", "quarter", y, F.count(F.lit(1)).over(region).alias("n_rows"), F.avg(y).over(region).alias("mean"),
                             (F.min(y).over(region) < F.max(y).over(region)).alias("varies"))
               .where(F.col("varies") & (F.col("n_rows") >= 2 * min_rows)).withColumn("c", y - F.col("mean")))
    n_left, n_right = F.col("n_left"), F.col("n_rows") - F.col("n_left")
    between = F.col("left") * F.col("left") * F.col("n_rows") / (n_left * n_right)
    splits = (centred.select("*", F.sum(F.col("c") * F.col("c")).over(region).alias("total"), F.sum("c").over(earlier).alias("left"),
                             F.count(F.lit(1)).over(earlier).alias("n_left"))
              .where((n_left >= min_rows) & (n_right >= min_rows))
              .withColumn("within", F.greatest(F.col("total") - between, F.lit(0.0)))
              .withColumn("least", F.min("within").over(region)).where(F.col("within") <= F.col("least") * (1 + tolerance)))
    first = splits.groupBy("lga_code").agg(F.min(F.struct(
        F.col("quarter").alias("break_quarter"), "n_rows", (F.col("mean") + F.col("left") / n_left).alias("mean_before"),
        (F.col("mean") - F.col("left") / n_right).alias("mean_after"), (1 - F.col("within") / F.col("total")).alias("explained"))).alias("s"))
    return first.select("lga_code", "s.n_rows", "s.break_quarter", "s.mean_before", "s.mean_after", "s.explained")


def top_correlates(matrix: DataFrame, target: str = "dwellings_approved", k: int = 3) -> DataFrame:
    """The ``k`` columns most correlated with the target by absolute r."""
    rows = matrix.where((F.col("col_a") == target) & (F.col("col_b") != target) & F.col("r").isNotNull())
    w = Window.orderBy(F.abs("r").desc(), F.col("col_b").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), F.col("col_b").alias("column_name"), "r"))


def top_entities_share(approvals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` names by mean approvals and their share of the sum of all names' means.

    Rows are grouped by the stored name, so codes sharing a name pool
    together. The total is a scalar subquery over the per-name means.
    """
    means = (approvals.distinct().groupBy("lga_name")
             .agg(F.avg("dwellings_approved").alias("mean_approved"))
             .where(F.col("mean_approved").isNotNull()))
    total = means.agg(F.sum("mean_approved")).scalar()
    top = means.orderBy(F.col("mean_approved").desc(), F.col("lga_name").asc()).limit(k)
    w = Window.orderBy(F.col("mean_approved").desc(), F.col("lga_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lga_name", "mean_approved",
                      (F.col("mean_approved") / total).alias("share"))


QUANTILES = (0.10, 0.35, 0.65, 0.90)


def quantile_exemplars(features: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Entities at 0-based position ``floor(n q)`` by mean approvals (ties by code).

    Ranks one row per entity with an exact distributed rank;
    :func:`approx_quantile_exemplars` avoids the global ordering altogether.
    """
    means = (features.groupBy("lga_code").agg(F.avg("dwellings_approved").alias("mean_approved"))
             .where(F.col("mean_approved").isNotNull()))
    ranked = with_global_rank(means, [F.col("mean_approved").asc(), F.col("lga_code").asc()], "__r")
    n = means.agg(F.count(F.lit(1)).alias("__n"))
    wanted = n.select(F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("q"), F.floor(F.col("__n") * F.lit(Decimal(str(q)))).alias("__pos"))
        for q in quantiles])).alias("w")).select("w.*")
    return (ranked.join(F.broadcast(wanted), F.col("__r") - 1 == F.col("__pos"))
            .select("q", F.col("__pos").cast("int").alias("position"), "lga_code", "mean_approved"))


def approx_quantile_exemplars(features: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Quantile exemplars without a global sort.

    ``percentile_approx`` finds each quantile's mean (rank error at most
    ``n / accuracy``); the exemplar is then chosen among entities with that
    mean, at the tie rank that brings it closest to ``floor(n q)``.
    """
    means = (features.groupBy("lga_code").agg(F.avg("dwellings_approved").alias("mean_approved"))
             .where(F.col("mean_approved").isNotNull()))
    qv = means.agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("mean_approved", F.array(*[F.lit(float(q)) for q in quantiles]), accuracy).alias("__v"),
    )
    targets = qv.select("__n", F.posexplode("__v").alias("__i", "__v")).select(
        "__n", "__v", F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("__i") + 1).alias("q"),
        F.floor(F.element_at(F.array(*[F.col("__n") * F.lit(Decimal(str(q))) for q in quantiles]), F.col("__i") + 1)).alias("__pos"))
    below = (means.join(F.broadcast(targets), means["mean_approved"] < targets["__v"])
             .groupBy("q").agg(F.count(F.lit(1)).alias("__below")))
    ties = means.join(F.broadcast(targets), means["mean_approved"] == targets["__v"])
    w = Window.partitionBy("q").orderBy("lga_code")
    ranked = (ties.join(F.broadcast(below), "q", "left")
              .withColumn("__tie", F.row_number().over(w) - 1)
              .withColumn("__ties", F.count(F.lit(1)).over(Window.partitionBy("q"))))
    want = F.least(F.greatest(F.col("__pos") - F.coalesce(F.col("__below"), F.lit(0)),
                              F.lit(0)), F.col("__ties") - 1)
    return ranked.where(F.col("__tie") == want).select("q", "lga_code", "mean_approved")


def latest_rows(features: DataFrame, k: int = 6, train_end: dt.date = config.TRAIN_END,
                eval_end: dt.date = config.EVAL_END) -> DataFrame:
    """Latest feature row of the ``k`` entities with the most hold-out quarters."""
    hold = (F.col("quarter") > F.lit(train_end)) & (F.col("quarter") <= F.lit(eval_end))
    per = features.groupBy("lga_code").agg(
        F.count_if(hold).alias("n_holdout"),
        F.max_by(F.struct("quarter", "dwellings_approved", "approvals_lag1"), F.col("quarter")).alias("latest"),
    )
    top = per.orderBy(F.col("n_holdout").desc(), F.col("lga_code").asc()).limit(k)
    return top.select("lga_code", "n_holdout", "latest.quarter", "latest.dwellings_approved",
                      "latest.approvals_lag1")


def target_progress(totals: DataFrame, start: dt.date = config.POLICY_BREAK,
                    target_per_period: float = config.TARGET_PER_PERIOD) -> DataFrame:
    """Cumulative national approvals from ``start`` against a straight-line target."""
    w = Window.orderBy("quarter")
    rows = totals.where(F.col("quarter") >= F.lit(start))
    return (rows.withColumn("n", F.row_number().over(w).cast("int"))
            .withColumn("cumulative", F.sum(F.coalesce(F.col("total_approved"), F.lit(0.0))).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("target", F.col("n") * F.lit(float(target_per_period)))
            .select("quarter", "n", "total_approved", "cumulative", "target",
                    (F.col("target") - F.col("cumulative")).alias("gap")))


#: Approved dwellings are completed in equal parts, this many quarters later.
COMPLETION_DELAYS = (4, 8)


def with_completions(approved: DataFrame) -> DataFrame:
    """Adds ``completed`` to a panel of ``approved`` dwellings without gaps."""
    soonest, latest = COMPLETION_DELAYS
    w = Window.partitionBy("lga_code").orderBy("quarter").rowsBetween(-latest, -soonest)
    return approved.withColumn("completed", F.coalesce(F.sum("approved").over(w) / (latest - soonest + 1), F.lit(0.0)))


def target_outlook(completions: DataFrame, start: dt.date, n_quarters: int, target_per_period: float = config.TARGET_PER_PERIOD) -> DataFrame:
    """National approvals and completions per quarter from ``start``, against a straight-line target. Quarters without any are 0."""
    calendar = completions.sparkSession.range(1, n_quarters + 1).select(
        F.add_months(F.lit(start), (F.col("id").cast("int") - 1) * 3).alias("quarter"), F.col("id").cast("int").alias("n"))
    sums = ("observed", "approved", "completed")
    totals = completions.groupBy("quarter").agg(*[F.sum(c).alias(c) for c in sums])
    rows = calendar.join(totals, "quarter", "left").select("quarter", "n", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in sums])
    so_far = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("cumulative_completed", F.sum("completed").over(so_far)).withColumn("target", F.col("n") * F.lit(float(target_per_period)))
            .withColumn("gap", F.col("target") - F.col("cumulative_completed")))
