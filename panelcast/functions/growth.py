"""Forward fill and growth over ordered rows of a series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window
from pyspark.sql import functions as F


def ffill(col: str, window: WindowSpec) -> Column:
    """Latest non-NULL value up to and including the current row."""
    return F.last(F.col(col), ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_growth(df: DataFrame, col: str, out: str, window: WindowSpec, offset: int = 1,
                fill: bool = True) -> DataFrame:
    """Add ``out = x / lag(x, offset) - 1`` over ``window``'s row order.

    With ``fill`` the series is forward-filled first, so a missing value
    repeats the previous one. Offsets count rows, not calendar periods. A
    NULL or zero denominator gives NULL rather than an infinity.
    """
    tmp = f"__ff_{out}"
    base = ffill(col, window) if fill else F.col(col)
    return (
        df.withColumn(tmp, base)
        .withColumn(out, F.try_divide(F.col(tmp), F.lag(F.col(tmp), offset).over(window)) - F.lit(1.0))
        .drop(tmp)
    )
