"""Feature-table jobs: build it, profile it, and derive model inputs from it.

Every job here starts from the same lazy feature plan (one shuffle clustered
by region); Catalyst prunes it to the columns each job reads.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import analytics as A
from panelcast.operators import drift as D
from panelcast.operators import prediction_log as L
from panelcast.operators.features import build_features, in_key_order
from panelcast.operators.panel import clean_series
from panelcast.operators.seasonal_mean import filled_series, fit_seasonal_mean
from panelcast.operators.sequences import entity_split as split_entities
from panelcast.operators.sequences import scale_columns, scaler_ranges, sequence_samples as make_samples
from panelcast.sources import tables
from panelcast.sources.published import publish, read_published
from panelcast.sources.store import store_path

log = logging.getLogger(__name__)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan over the three input panels.

    Each is stored as Parquet or CSV. The population panel and the cost index
    are optional; without one, its growth column is 0.0.
    """
    approvals = tables.optional_table(spark, data_dir, "dwelling_approvals")
    if approvals is None:
        raise FileNotFoundError(f"{data_dir} holds no dwelling_approvals table")
    return build_features(approvals,
                          tables.optional_table(spark, data_dir, "resident_population"),
                          tables.optional_table(spark, data_dir, "cost_index"))


def build_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table, publish it as a new version in key order, and return it.

    Readers keep the version before until the new one is whole. The panel
    summary of the written table is logged.
    """
    path = out_path or store_path(spark, data_dir, "features")
    table = read_published(spark, path, publish(in_key_order(features(spark, data_dir)), path))
    summary = A.describe_panel(table).first()
    log.info("feature table %s: %s", path, summary.asDict() if summary else None)
    return table


def realised_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals per region and quarter, those published after the panel's end included; the largest of revised values."""
    columns = ("lga_code", "quarter", "dwellings_approved")
    panel = tables.approvals(spark, data_dir).select(*columns)
    later = tables.optional_table(spark, data_dir, "later_approvals")
    return clean_series(panel if later is None else panel.unionByName(later.select(*columns)))


def policy_response_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which regions run ahead of or behind their pace before the policy break, per resident and in dwellings."""
    return A.policy_response(clean_series(tables.approvals(spark, data_dir)), clean_series(tables.population(spark, data_dir), "population"))


def region_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each region's approvals broke most clearly from their former level."""
    return A.level_breaks(realised_panel(spark, data_dir))


def target_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the housing target will be met by completed dwellings, with approvals still missing estimated by seasonal means.

    Approved and completed dwellings per region and quarter are published as the table ``completions``.
    """
    start, end = dt.date(2022, 7, 1), dt.date(2027, 4, 1)
    series = realised_panel(spark, data_dir)
    filled = filled_series(series, fit_seasonal_mean(series), dt.date(2020, 7, 1), end)  # the earliest approvals completed from the start on
    path = store_path(spark, data_dir, "completions")
    return A.target_outlook(read_published(spark, path, publish(A.with_completions(filled), path)), start, 20)


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.describe_panel(features(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_profile(features(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.period_totals(features(spark, data_dir))


def distinct_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_period_series(features(spark, data_dir))


def regime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.regime_counts(features(spark, data_dir))


def tier_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.tier_composition(features(spark, data_dir))


def entity_mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.entity_mean_correlation(features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_matrix(features(spark, data_dir))


def top_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_correlates(A.correlation_matrix(features(spark, data_dir)))


def top_entities_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_entities_share(tables.approvals(spark, data_dir))


def quantile_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.quantile_exemplars(features(spark, data_dir))


def approx_quantile_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_quantile_exemplars(features(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_rows(features(spark, data_dir))


def target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.target_progress(A.period_totals(features(spark, data_dir)))


def zscore_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.zscore_timeline(features(spark, data_dir))


def drift_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_bands(features(spark, data_dir))


def entity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_entities(features(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str, save_ranges: bool = True) -> DataFrame:
    """Min-max scaled model features and target, ranges from training regions.

    The ranges are written to the store so scoring can invert them.
    """
    feats = features(spark, data_dir)
    split = split_entities(feats)
    train = feats.join(split.where(F.col("split") == "train"), "lga_code", "left_semi")
    ranges = scaler_ranges(train)
    if save_ranges:
        ranges.coalesce(1).write.mode("overwrite").parquet(store_path(spark, data_dir, "scaler_ranges"))
        ranges = spark.read.parquet(store_path(spark, data_dir, "scaler_ranges"))
    return scale_columns(feats.select("lga_code", "quarter", *[c for c in A.NUMERIC_FEATURES if c != "approvals_yoy"]),
                         ranges).select(
        "lga_code", "quarter", "approvals_lag1", "population_growth_yoy", "construction_cost_yoy",
        *[F.col(c).cast("double").alias(c) for c in ("season_q1", "season_q2", "season_q3", "season_q4",
                                                      "post_accord_2022")],
        "dwellings_approved")


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_samples(features(spark, data_dir))


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: panel history, latest tier and served-forecast accuracy.

    The log side is de-duplicated by id and reduced to one row per region
    with map-side combining before it meets the panel side.
    """
    feats = features(spark, data_dir)
    panel = feats.groupBy("lga_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
        F.avg("dwellings_approved").alias("mean_approved"),
        F.max_by("dwellings_approved", "quarter").alias("latest_value"),
    ).withColumn("latest_tier_lo", A.tier_lower_edge(F.col("latest_value")))
    recs = L.with_record_errors(L.distinct_records(tables.forecast_log(spark, data_dir)
                                                   .select("id", "lga_code", "predicted_values", "actual_values")))
    logged = recs.groupBy("lga_code").agg(
        F.count(F.lit(1)).alias("n_logged"),
        F.sum("err_sum").alias("__s"), F.sum("err_n").alias("__n"))
    return (panel.join(logged, "lga_code", "left")
            .select("lga_code", "n_rows", "first_quarter", "last_quarter", "mean_approved", "latest_value",
                    "latest_tier_lo", F.coalesce("n_logged", F.lit(0)).cast("long").alias("n_logged"),
                    F.when(F.col("__n") > 0, F.col("__s") / F.col("__n")).alias("log_mae")))


# Reference SQL (DuckDB) over the input tables registered under their names.

FEATURE_TABLE_SQL = """
WITH a AS (
  SELECT lga_code, quarter, max(dwellings_approved) AS y, min(lga_name) AS lga_name
  FROM dwelling_approvals GROUP BY 1, 2
),
p AS (SELECT lga_code, quarter, max(population) AS pop FROM resident_population GROUP BY 1, 2),
c AS (SELECT quarter, max(construction_cost_index) AS idx FROM cost_index GROUP BY 1),
cf AS (
  SELECT quarter, last_value(idx IGNORE NULLS) OVER (ORDER BY quarter
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM c
),
cg AS (
  SELECT quarter, CASE WHEN lag(f, 4) OVER (ORDER BY quarter) <> 0
                       THEN f / lag(f, 4) OVER (ORDER BY quarter) - 1 END AS construction_cost_yoy
  FROM cf
),
f1 AS (
  SELECT a.*, p.pop,
    last_value(p.pop IGNORE NULLS) OVER (PARTITION BY a.lga_code ORDER BY a.quarter
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf,
    last_value(a.y IGNORE NULLS) OVER (PARTITION BY a.lga_code, quarter(a.quarter) ORDER BY a.quarter
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yf,
    lag(a.y) OVER (PARTITION BY a.lga_code ORDER BY a.quarter) AS approvals_lag1
  FROM a LEFT JOIN p ON a.lga_code = p.lga_code AND a.quarter = p.quarter
),
f2 AS (
  SELECT *, lag(pf) OVER (PARTITION BY lga_code ORDER BY quarter) AS pf1,
         lag(yf) OVER (PARTITION BY lga_code, quarter(quarter) ORDER BY quarter) AS yf1
  FROM f1
)
SELECT f2.lga_code, f2.lga_name, f2.quarter, f2.y AS dwellings_approved,
  CASE WHEN pf1 <> 0 THEN pf / pf1 - 1 END AS population_growth_yoy,
  cg.construction_cost_yoy, approvals_lag1,
  CASE WHEN yf1 <> 0 THEN yf / yf1 - 1 END AS approvals_yoy,
  CAST(quarter(f2.quarter) = 1 AS INTEGER) AS season_q1,
  CAST(quarter(f2.quarter) = 2 AS INTEGER) AS season_q2,
  CAST(quarter(f2.quarter) = 3 AS INTEGER) AS season_q3,
  CAST(quarter(f2.quarter) = 4 AS INTEGER) AS season_q4,
  CAST(f2.quarter >= DATE '2022-07-01' AS INTEGER) AS post_accord_2022
FROM f2 LEFT JOIN cg ON f2.quarter = cg.quarter
WHERE approvals_lag1 IS NOT NULL
"""


def _on_features(body: str) -> str:
    return f"WITH features AS ({FEATURE_TABLE_SQL})\n{body}"


DESCRIBE_PANEL_SQL = _on_features("""
SELECT min(quarter) AS first_quarter, max(quarter) AS last_quarter, count(DISTINCT lga_code) AS n_entities,
       count(*) AS n_rows, avg(dwellings_approved) AS mean_approved, stddev_samp(dwellings_approved) AS std_approved,
       min(dwellings_approved) AS min_approved, max(dwellings_approved) AS max_approved
FROM features
""")

MISSING_PROFILE_SQL = _on_features("""
, counts AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE lga_code IS NULL) AS lga_code, count(*) FILTER (WHERE lga_name IS NULL) AS lga_name,
    count(*) FILTER (WHERE quarter IS NULL) AS quarter,
    count(*) FILTER (WHERE dwellings_approved IS NULL) AS dwellings_approved,
    count(*) FILTER (WHERE population_growth_yoy IS NULL) AS population_growth_yoy,
    count(*) FILTER (WHERE construction_cost_yoy IS NULL) AS construction_cost_yoy,
    count(*) FILTER (WHERE approvals_lag1 IS NULL) AS approvals_lag1,
    count(*) FILTER (WHERE approvals_yoy IS NULL) AS approvals_yoy,
    count(*) FILTER (WHERE season_q1 IS NULL) AS season_q1, count(*) FILTER (WHERE season_q2 IS NULL) AS season_q2,
    count(*) FILTER (WHERE season_q3 IS NULL) AS season_q3, count(*) FILTER (WHERE season_q4 IS NULL) AS season_q4,
    count(*) FILTER (WHERE post_accord_2022 IS NULL) AS post_accord_2022
  FROM features) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
SELECT column_name, round(nulls * 100.0 / (SELECT count(*) FROM features), 1) AS pct_missing
FROM counts WHERE round(nulls * 100.0 / (SELECT count(*) FROM features), 1) > 0
""")

PERIOD_TOTALS_SQL = _on_features("""
SELECT quarter, sum(dwellings_approved) AS total_approved, max(construction_cost_yoy) AS construction_cost_yoy,
       max(post_accord_2022) AS post_accord_2022
FROM features GROUP BY quarter
""")

DISTINCT_PERIOD_SERIES_SQL = _on_features("""
SELECT DISTINCT quarter, construction_cost_yoy, season_q1, season_q2, season_q3, season_q4, post_accord_2022
FROM features
""")

REGIME_COUNTS_SQL = _on_features("""
SELECT post_accord_2022, count(*) AS n_rows, min(quarter) AS first_quarter FROM features GROUP BY 1
""")

TIER_COMPOSITION_SQL = _on_features("""
, lastq AS (SELECT year(quarter) AS year, max(quarter) AS q FROM features GROUP BY 1),
tiers AS (SELECT * FROM (VALUES (0.0, 50.0), (50.0, 200.0), (200.0, 500.0), (500.0, 2000.0),
                                (2000.0, 'infinity'::DOUBLE)) t(lo, hi)),
counts AS (
  SELECT l.year, t.lo AS tier_lo,
         count(f.lga_code) AS n_entities
  FROM lastq l CROSS JOIN tiers t
  LEFT JOIN features f ON f.quarter = l.q AND f.dwellings_approved >= t.lo AND f.dwellings_approved < t.hi
  GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, tier_lo, n_entities,
       CASE WHEN sum(n_entities) OVER (PARTITION BY year) > 0
            THEN n_entities / sum(n_entities) OVER (PARTITION BY year) END AS share
FROM counts
""")

ENTITY_MEAN_CORRELATION_SQL = _on_features("""
, m AS (
  SELECT lga_code, avg(dwellings_approved) AS a, avg(population_growth_yoy) AS g FROM features GROUP BY 1
)
SELECT count(*) AS n_entities,
       CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(g) > 0 THEN corr(a, g) END AS r
FROM m WHERE a IS NOT NULL AND g IS NOT NULL
""")

_NUMERIC = ("dwellings_approved", "population_growth_yoy", "construction_cost_yoy", "approvals_lag1",
            "approvals_yoy", "season_q1", "season_q2", "season_q3", "season_q4", "post_accord_2022")

CORRELATION_MATRIX_SQL = _on_features("""
, cols AS (SELECT * FROM (VALUES {names}) t(name, pos)),
long AS (
  SELECT row_number() OVER () AS rid, * FROM features
),
cells AS (
  UNPIVOT (SELECT rid, {casts} FROM long) ON {cols} INTO NAME name VALUE v
),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y
  FROM cells a JOIN cells b ON a.rid = b.rid
)
SELECT c1.name AS col_a, c2.name AS col_b,
  (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
   FROM pairs p WHERE p.col_a = least(c1.name, c2.name) AND p.col_b = greatest(c1.name, c2.name)) AS r
FROM cols c1 CROSS JOIN cols c2
""".format(
    names=", ".join(f"('{c}', {i})" for i, c in enumerate(_NUMERIC)),
    casts=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC),
    cols=", ".join(_NUMERIC),
))

TOP_CORRELATES_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_b) AS INTEGER) AS rank, col_b AS column_name, r
FROM m WHERE col_a = 'dwellings_approved' AND col_b <> 'dwellings_approved' AND r IS NOT NULL
ORDER BY rank LIMIT 3
"""

TOP_ENTITIES_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM dwelling_approvals),
m AS (SELECT lga_name, avg(dwellings_approved) AS mean_approved FROM d GROUP BY 1 HAVING count(dwellings_approved) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean_approved DESC, lga_name) AS INTEGER) AS rank, lga_name, mean_approved,
       mean_approved / (SELECT sum(mean_approved) FROM m) AS share
FROM m ORDER BY rank LIMIT 10
"""

QUANTILE_EXEMPLARS_SQL = _on_features("""
, m AS (SELECT lga_code, avg(dwellings_approved) AS mean_approved FROM features GROUP BY 1
        HAVING count(dwellings_approved) > 0),
r AS (SELECT *, row_number() OVER (ORDER BY mean_approved, lga_code) - 1 AS position, count(*) OVER () AS n FROM m),
q AS (SELECT * FROM (VALUES (0.10), (0.35), (0.65), (0.90)) t(q))
SELECT CAST(q.q AS DOUBLE) AS q, CAST(r.position AS INTEGER) AS position, r.lga_code, r.mean_approved
FROM q JOIN r ON r.position = floor(r.n * q.q)
""")

LATEST_ROWS_SQL = _on_features("""
, h AS (
  SELECT lga_code, count(*) FILTER (WHERE quarter > DATE '2022-04-01' AND quarter <= DATE '2023-04-01') AS n_holdout
  FROM features GROUP BY 1 ORDER BY n_holdout DESC, lga_code LIMIT 6
)
SELECT h.lga_code, h.n_holdout, f.quarter, f.dwellings_approved, f.approvals_lag1
FROM h JOIN features f ON f.lga_code = h.lga_code
WHERE f.quarter = (SELECT max(quarter) FROM features g WHERE g.lga_code = h.lga_code)
""")

TARGET_PROGRESS_SQL = f"""
WITH t AS ({PERIOD_TOTALS_SQL})
SELECT quarter, CAST(row_number() OVER (ORDER BY quarter) AS INTEGER) AS n, total_approved,
  sum(coalesce(total_approved, 0)) OVER (ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
  60000.0 * row_number() OVER (ORDER BY quarter) AS target,
  60000.0 * row_number() OVER (ORDER BY quarter)
    - sum(coalesce(total_approved, 0)) OVER (ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
FROM t WHERE quarter >= DATE '2022-07-01'
"""

ZSCORE_TIMELINE_SQL = _on_features("""
, b AS (
  SELECT count(*) AS n, avg(construction_cost_yoy) AS m, stddev_samp(construction_cost_yoy) AS s,
         min(construction_cost_yoy) = max(construction_cost_yoy) AS const
  FROM features WHERE post_accord_2022 = 0 AND construction_cost_yoy IS NOT NULL
),
q AS (SELECT DISTINCT quarter, construction_cost_yoy, post_accord_2022 FROM features),
z AS (
  SELECT q.*, CASE WHEN b.n >= 2 AND q.construction_cost_yoy IS NOT NULL THEN
      (q.construction_cost_yoy - b.m) / CASE WHEN b.const THEN 1.0 ELSE b.s END END AS z_score
  FROM q CROSS JOIN b
)
SELECT quarter, construction_cost_yoy, post_accord_2022, z_score, coalesce(abs(z_score) > 2.5, false) AS breach FROM z
""")

DRIFT_BANDS_SQL = _on_features("""
, q AS (SELECT DISTINCT quarter, construction_cost_yoy, post_accord_2022 FROM features),
b AS (
  SELECT count(*) AS n, avg(construction_cost_yoy) AS m, stddev_samp(construction_cost_yoy) AS s
  FROM q WHERE post_accord_2022 = 0 AND construction_cost_yoy IS NOT NULL
)
SELECT quarter, construction_cost_yoy, post_accord_2022,
  CASE WHEN n >= 2 THEN m - s END AS lower_1, CASE WHEN n >= 2 THEN m + s END AS upper_1,
  CASE WHEN n >= 2 THEN m - 1.5 * s END AS lower_15, CASE WHEN n >= 2 THEN m + 1.5 * s END AS upper_15
FROM q CROSS JOIN b
""")

ENTITY_SPLIT_SQL = _on_features("""
, c AS (SELECT DISTINCT lga_code FROM features),
r AS (SELECT lga_code, row_number() OVER (ORDER BY md5('42:' || lga_code), lga_code) AS pos, count(*) OVER () AS n FROM c)
SELECT lga_code, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM r
""")

SCALED_FEATURES_SQL = ENTITY_SPLIT_SQL.replace(
    "SELECT lga_code, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM r",
    """, s AS (SELECT lga_code, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM r),
t AS (SELECT f.* FROM features f JOIN s USING (lga_code) WHERE s.split = 'train'),
g AS (SELECT {aggs} FROM t)
SELECT lga_code, quarter, {scaled} FROM features CROSS JOIN g""".format(
        aggs=", ".join(f"min(CAST({c} AS DOUBLE)) AS {c}_lo, max(CAST({c} AS DOUBLE)) AS {c}_hi"
                       for c in ("approvals_lag1", "population_growth_yoy", "construction_cost_yoy", "season_q1",
                                 "season_q2", "season_q3", "season_q4", "post_accord_2022", "dwellings_approved")),
        scaled=", ".join(
            f"CASE WHEN {c}_hi = {c}_lo THEN CAST({c} AS DOUBLE) - {c}_lo "
            f"ELSE (CAST({c} AS DOUBLE) - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}"
            for c in ("approvals_lag1", "population_growth_yoy", "construction_cost_yoy", "season_q1",
                      "season_q2", "season_q3", "season_q4", "post_accord_2022", "dwellings_approved")),
    ))

ENTITY_PROFILE_SQL = _on_features("""
, p AS (
  SELECT lga_code, count(*) AS n_rows, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
         avg(dwellings_approved) AS mean_approved
  FROM features GROUP BY 1
),
pl AS (
  SELECT p.*, (SELECT g.dwellings_approved FROM features g
               WHERE g.lga_code = p.lga_code AND g.quarter = p.last_quarter) AS latest_value
  FROM p
),
recs AS (SELECT DISTINCT ON (id) id, lga_code, predicted_values AS pv, actual_values AS av FROM forecast_log),
pairs AS (
  SELECT lga_code, id, abs(pv[i] - av[i]) AS e
  FROM recs, LATERAL (SELECT unnest(range(1, least(len(pv), len(av)) + 1)) AS i)
  WHERE av IS NOT NULL
),
lg AS (SELECT lga_code, count(*) AS n_logged FROM recs GROUP BY 1),
le AS (SELECT lga_code, avg(e) AS log_mae FROM pairs GROUP BY 1)
SELECT p.lga_code, p.n_rows, p.first_quarter, p.last_quarter, p.mean_approved, p.latest_value,
  CASE WHEN latest_value >= 2000 THEN 2000.0 WHEN latest_value >= 500 THEN 500.0 WHEN latest_value >= 200 THEN 200.0
       WHEN latest_value >= 50 THEN 50.0 WHEN latest_value >= 0 THEN 0.0 END AS latest_tier_lo,
  coalesce(lg.n_logged, 0) AS n_logged, le.log_mae
FROM pl p LEFT JOIN lg USING (lga_code) LEFT JOIN le USING (lga_code)
""")

POLICY_RESPONSE_SQL = """
WITH a AS (SELECT lga_code, quarter, max(dwellings_approved) AS y FROM dwelling_approvals GROUP BY 1, 2),
p AS (SELECT lga_code, quarter, max(population) AS pop FROM resident_population GROUP BY 1, 2),
j AS (SELECT *, quarter >= DATE '2022-07-01' AS late FROM a JOIN p USING (lga_code, quarter) WHERE y IS NOT NULL AND pop > 0),
g AS (
  SELECT lga_code, count(*) FILTER (NOT late) AS n_before, count(*) FILTER (late) AS n_after,
    4000 * sum(y) FILTER (NOT late) / sum(pop) FILTER (NOT late) AS rate_before,
    4000 * sum(y) FILTER (late) / sum(pop) FILTER (late) AS rate_after,
    sum(y) FILTER (late) AS approved, sum(pop) FILTER (late) AS residents
  FROM j GROUP BY 1
)
SELECT lga_code, n_before, n_after, rate_before, rate_after, approved - rate_before / 4000 * residents AS pace_gap
FROM g WHERE n_before > 0 AND n_after > 0
"""

REGION_BREAKS_SQL = """
WITH u AS (SELECT lga_code, quarter, dwellings_approved FROM dwelling_approvals
           UNION ALL SELECT lga_code, quarter, dwellings_approved FROM later_approvals),
s AS (SELECT lga_code, quarter, max(dwellings_approved) AS y FROM u GROUP BY 1, 2 HAVING max(dwellings_approved) IS NOT NULL),
l AS (SELECT lga_code, list(y ORDER BY quarter) AS ys, list(quarter ORDER BY quarter) AS qs FROM s GROUP BY 1
      HAVING count(*) >= 16 AND min(y) < max(y)),
k AS (SELECT *, unnest(range(8, len(ys) - 7)) AS n FROM l),
e AS (
  SELECT *, list_avg(ys[1:n]) AS b, list_avg(ys[n + 1:]) AS a, list_var_pop(ys) * len(ys) AS total,
    list_var_pop(ys[1:n]) * n + list_var_pop(ys[n + 1:]) * (len(ys) - n) AS sse
  FROM k
),
m AS (SELECT *, min(sse) OVER (PARTITION BY lga_code) AS least FROM e)
SELECT DISTINCT ON (lga_code) lga_code, len(ys) AS n_rows, qs[n + 1] AS break_quarter, b AS mean_before, a AS mean_after,
  1 - sse / total AS explained
FROM m WHERE sse <= least * (1 + 1e-9) ORDER BY lga_code, n
"""

TARGET_OUTLOOK_SQL = """
WITH u AS (SELECT lga_code, quarter, dwellings_approved FROM dwelling_approvals
           UNION ALL SELECT lga_code, quarter, dwellings_approved FROM later_approvals),
s AS (SELECT lga_code, quarter, max(dwellings_approved) AS y FROM u GROUP BY 1, 2 HAVING max(dwellings_approved) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY lga_code ORDER BY quarter DESC) AS k FROM s),
m AS (SELECT lga_code, quarter(quarter) AS season, avg(y) AS mean FROM r WHERE k <= 12 GROUP BY 1, 2),
f AS (SELECT lga_code, avg(mean) AS fallback FROM m GROUP BY 1),
c AS (SELECT CAST(d AS DATE) AS quarter FROM range(DATE '2020-07-01', DATE '2027-07-01', INTERVAL 3 MONTH) t(d)),
g AS (
  SELECT b.lga_code, c.quarter, s.y AS observed, coalesce(s.y, m.mean, f.fallback) AS approved
  FROM (SELECT lga_code, min(quarter) AS first FROM s GROUP BY 1) b JOIN c ON c.quarter >= b.first
  JOIN f USING (lga_code) LEFT JOIN s ON s.lga_code = b.lga_code AND s.quarter = c.quarter
  LEFT JOIN m ON m.lga_code = b.lga_code AND m.season = quarter(c.quarter)
),
t AS (SELECT quarter, sum(observed) AS observed, sum(approved) AS approved FROM g GROUP BY 1),
o AS (
  SELECT c.quarter, CAST(row_number() OVER (ORDER BY c.quarter) AS INTEGER) AS n,
    coalesce((SELECT observed FROM t WHERE t.quarter = c.quarter), 0.0) AS observed,
    coalesce((SELECT approved FROM t WHERE t.quarter = c.quarter), 0.0) AS approved,
    coalesce((SELECT sum(approved) / 5 FROM t WHERE t.quarter BETWEEN c.quarter - INTERVAL 24 MONTH AND c.quarter - INTERVAL 12 MONTH), 0.0) AS completed
  FROM c WHERE c.quarter >= DATE '2022-07-01'
)
SELECT *, sum(completed) OVER (ORDER BY n) AS cumulative_completed, 60000.0 * n AS target,
  60000.0 * n - sum(completed) OVER (ORDER BY n) AS gap
FROM o
"""
