"""Column helpers shared by the operators: series windows, value hygiene and
three-way comparisons. Everything here is a native Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

Keys = Sequence[str]


def series_window(keys: Keys, order: str | Sequence[str] = "ts") -> WindowSpec:
    """Rows of one series (one value of ``keys``) in time order."""
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, 0)


def running(w: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: Keys) -> WindowSpec:
    """Every row of the series, unordered (for series-level totals)."""
    return Window.partitionBy(*keys)


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NULL, NaN or infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def positive(c: Column | str) -> Column:
    """True when the value is a finite number above zero."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def compare(a: Column, b: Column, digits: int | None = None) -> Column:
    """+1 when ``a > b``, -1 when ``a < b``, 0 on a tie or a NULL side.

    With ``digits`` the difference is rounded first, so that averages equal
    up to float noise count as a tie.
    """
    diff = a - b
    if digits is not None:
        diff = F.round(diff, digits)
    return F.when(diff > 0, F.lit(1)).when(diff < 0, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def signal_from(buy: Column, sell: Column) -> Column:
    """+1 where ``buy`` holds, otherwise -1 where ``sell`` holds, else 0."""
    return F.when(buy, F.lit(1)).when(sell, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def row_index(keys: Keys, order: str | Sequence[str] = "ts") -> Column:
    """Zero-based position of a row within its series."""
    return (F.row_number().over(series_window(keys, order)) - 1).cast("long")


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is zero or NULL."""
    return F.try_divide(a, b)
