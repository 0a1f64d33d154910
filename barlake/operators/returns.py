"""Returns, cumulative growth and drawdowns per series (window functions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import Keys, running, safe_div, series_window

SYMBOL = ("symbol",)


def forward_fill(df: DataFrame, col: str, out: str, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Latest non-NULL value of ``col`` at or before each row."""
    w = running(series_window(keys, ts))
    return df.withColumn(out, F.last(col, ignorenulls=True).over(w))


def simple_return(
    df: DataFrame, col: str = "close", keys: Keys = SYMBOL, ts: str = "ts", out: str = "ret"
) -> DataFrame:
    """``x / x_prev - 1`` with gaps forward-filled first; NULL on the first row
    and while no earlier value exists."""
    w = series_window(keys, ts)
    df = forward_fill(df, col, "__filled", keys, ts)
    return df.withColumn(
        out, safe_div(F.col("__filled"), F.lag("__filled").over(w)) - F.lit(1.0)
    ).drop("__filled")


def log_return(
    df: DataFrame, col: str = "close", keys: Keys = SYMBOL, ts: str = "ts", out: str = "log_ret"
) -> DataFrame:
    """``ln(x / x_prev)`` with gaps forward-filled first."""
    w = series_window(keys, ts)
    df = forward_fill(df, col, "__filled", keys, ts)
    return df.withColumn(
        out, F.log(safe_div(F.col("__filled"), F.lag("__filled").over(w)))
    ).drop("__filled")


def lag_feature(df: DataFrame, col: str, n: int = 1, keys: Keys = SYMBOL, ts: str = "ts",
                out: str | None = None) -> DataFrame:
    """Value ``n`` rows earlier in the series; rows without one are dropped."""
    out = out or f"{col}_lag{n}"
    w = series_window(keys, ts)
    return df.withColumn(out, F.lag(col, n).over(w)).filter(F.col(out).isNotNull())


def cumulative_sum(df: DataFrame, col: str, out: str, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Running sum, NULL where the input is NULL."""
    w = running(series_window(keys, ts))
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.sum(col).over(w)))


def wealth_index(df: DataFrame, col: str, out: str = "wealth", keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Running product of ``1 + r``."""
    w = running(series_window(keys, ts))
    return df.withColumn(out, F.product(F.lit(1.0) + F.col(col)).over(w))


def drawdown_log(df: DataFrame, cum: str = "cum", keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Running peak of a cumulative log return and the distance below it
    (>= 0). The peak starts at the first value, not at zero."""
    w = running(series_window(keys, ts))
    return df.withColumn("peak", F.max(cum).over(w)).withColumn(
        "drawdown", F.col("peak") - F.col(cum)
    )


def drawdown_value(df: DataFrame, col: str = "value", keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Peak value so far, the amount below it (<= 0) and that as a fraction."""
    w = running(series_window(keys, ts))
    return (
        df.withColumn("peak", F.max(col).over(w))
        .withColumn("dd", F.col(col) - F.col("peak"))
        .withColumn("dd_pct", safe_div(F.col("dd"), F.col("peak")))
    )


def drawdown_wealth(df: DataFrame, wealth: str = "wealth", keys: Keys = SYMBOL, ts: str = "ts",
                    out: str = "drawdown") -> DataFrame:
    """``1 - wealth / peak`` (>= 0); the peak excludes the starting 1.0."""
    w = running(series_window(keys, ts))
    return df.withColumn(out, F.lit(1.0) - safe_div(F.col(wealth), F.max(wealth).over(w)))
