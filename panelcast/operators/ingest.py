"""Release rows to clean quarterly panels.

Rules for a raw row of a regional release (all text):

- code: the first run of digits of the released code, leading zeros kept;
  a code without digits is rejected;
- period: ``YYYY-YY`` (a fiscal year) or ``YYYY`` (its ending year) maps to
  1 April of the ending year; any other form is rejected;
- value: a trimmed decimal number; empty or non-numeric values are dropped.

Editions overlap. Per (code, quarter) the older edition wins, then the first
line of its file. A code's name comes from its first valid row of the newest
edition, else the winning row's own name. Rejected and dropped rows are kept
with a reason for quarantine.

Plan shape: valid rows are clustered by code once; the per-(code, quarter)
winner and the per-code name are aggregations on that clustering and meet in
a join that needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.codes import normalize_entity_code, parse_decimal
from panelcast.functions.periods import fiscal_period

EDITIONS = ("LGA2020", "LGA2021")


def parse_release_rows(rows: DataFrame) -> DataFrame:
    """Adds ``code``, ``period``, ``value`` and ``reject_reason`` (NULL when valid)."""
    code = normalize_entity_code("lga_code")
    period = fiscal_period("time_period")
    value = parse_decimal("obs_value")
    reason = (F.when(code.isNull(), F.lit("code_without_digits"))
              .when(period.isNull(), F.lit("unrecognised_period"))
              .when(value.isNull(), F.lit("missing_or_non_numeric_value")))
    return rows.select("*", code.alias("code"), period.alias("period"), value.alias("value"),
                       reason.alias("reject_reason"))


def edition_rank(editions=EDITIONS):
    """0 for the oldest edition, increasing; unknown editions rank last."""
    expr = F.lit(len(editions))
    for i, ed in reversed(list(enumerate(editions))):
        expr = F.when(F.col("edition") == ed, F.lit(i)).otherwise(expr)
    return expr


def consolidate(valid: DataFrame, value_name: str, with_name: bool = True,
                editions=EDITIONS) -> DataFrame:
    """One row per (code, quarter) from parsed valid rows of several editions."""
    ranked = valid.withColumn("__ed", edition_rank(editions)).repartition("code")
    winners = ranked.groupBy("code", "period").agg(
        F.min(F.struct("__ed", "line_no", "value", "region")).alias("__w"))
    out = winners.select(
        F.col("code").alias("lga_code"), F.col("period").alias("quarter"),
        F.col("__w.value").alias(value_name), F.col("__w.region").alias("__own_name"))
    if not with_name:
        return out.select("lga_code", "quarter", value_name)
    newest = editions[-1]
    names = (ranked.where(F.col("edition") == newest).groupBy("code")
             .agg(F.min(F.struct("line_no", "region")).alias("__n"))
             .select(F.col("code").alias("lga_code"), F.col("__n.region").alias("__new_name")))
    return (out.join(names, "lga_code", "left")
            .select("lga_code", F.coalesce("__new_name", "__own_name").alias("lga_name"), "quarter", value_name))


def of_measure(measure: str):
    """Rows of one measure; a file without a measure column (NULL) holds only one."""
    return (F.col("measure") == F.lit(measure)) | F.col("measure").isNull()


def release_panel(rows: DataFrame, measure: str, value_name: str, with_name: bool = True,
                  editions=EDITIONS) -> tuple[DataFrame, DataFrame]:
    """``(panel, rejected)`` for one measure of the release rows."""
    parsed = parse_release_rows(rows.where(of_measure(measure)))
    valid = parsed.where(F.col("reject_reason").isNull())
    rejected = parsed.where(F.col("reject_reason").isNotNull()).drop("code", "period", "value")
    return consolidate(valid, value_name, with_name, editions), rejected


def edition_overlap(rows: DataFrame, measure: str = "BUILDING_4", old: str = "LGA2020",
                    new: str = "LGA2021") -> DataFrame:
    """Values and names of both editions where both report a (code, quarter)."""
    parsed = parse_release_rows(rows.where(of_measure(measure))).where(F.col("reject_reason").isNull())
    first = lambda ed: F.min(F.when(F.col("edition") == ed, F.struct("line_no", "value", "region")))
    agg = parsed.groupBy("code", "period").agg(first(old).alias("__o"), first(new).alias("__n"))
    both = agg.where(F.col("__o").isNotNull() & F.col("__n").isNotNull())
    return both.select(
        F.col("code").alias("lga_code"), F.col("period").alias("quarter"),
        F.col("__o.value").alias("value_2020"), F.col("__n.value").alias("value_2021"),
        (F.col("__n.value") - F.col("__o.value")).alias("diff"),
        F.col("__o.region").alias("name_2020"), F.col("__n.region").alias("name_2021"))


SERIES_PHRASE = "house construction australia"


def index_from_cells(cells: DataFrame, sheet: str = "Data1", phrase: str = SERIES_PHRASE,
                     fallback_col: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(index, report)`` from the cells of published index workbooks.

    Per workbook: data start at the first row with a date in column 0; the
    value column is the first whose header (row 0) contains ``phrase``
    (case-blind), else ``fallback_col``. Rows with a date and a numeric value
    become ``(workbook, quarter, construction_cost_index)``. ``report`` lists
    every workbook with its row count and a problem, if any.
    """
    data = cells.where(F.col("sheet") == sheet).repartition("workbook")
    layout = data.groupBy("workbook").agg(
        F.min(F.when((F.col("col_idx") == 0) & F.col("date_value").isNotNull(), F.col("row_idx"))).alias("__start"),
        F.min(F.when((F.col("row_idx") == 0) & F.lower(F.col("text")).contains(phrase.lower()),
                     F.col("col_idx"))).alias("__hdr"),
    ).withColumn("__col", F.coalesce("__hdr", F.lit(fallback_col)))
    dates = data.where((F.col("col_idx") == 0) & F.col("date_value").isNotNull()) \
        .select("workbook", "row_idx", "date_value")
    values = data.select("workbook", "row_idx", "col_idx", "number")
    rows = (dates.join(layout, "workbook")
            .where(F.col("row_idx") >= F.col("__start"))
            .join(values, ["workbook", "row_idx"])
            .where((F.col("col_idx") == F.col("__col")) & F.col("number").isNotNull()))
    index = rows.select("workbook", F.trunc("date_value", "quarter").alias("quarter"),
                        F.col("number").alias("construction_cost_index"))
    books = cells.select("workbook").distinct()
    counts = index.groupBy("workbook").agg(F.count(F.lit(1)).alias("n_rows"))
    report = (books.join(layout, "workbook", "left").join(counts, "workbook", "left")
              .select("workbook", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      F.when(F.col("__start").isNull() & F.col("__hdr").isNull() & F.col("__col").isNull(),
                             F.lit("no_data_sheet"))
                      .when(F.col("__start").isNull(), F.lit("no_dated_rows"))
                      .when(F.coalesce("n_rows", F.lit(0)) == 0, F.lit("no_values"))
                      .alias("problem")))
    return index, report
