"""OHLCV bars from trades, per symbol and epoch-aligned interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "trades"]


def ohlcv_aggregates(price: str = "price", size: str = "size", ts: str = "ts",
                     tie: str = "tick_id") -> list[Column]:
    """Open and close by ``(ts, tie)``, high, low, summed size (0 if none) and
    the trade count. All are partial aggregates, so a hot symbol or interval
    is combined on the map side before any shuffle."""
    order = F.struct(F.col(ts), F.col(tie))
    return [
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def resample_ohlcv(ticks: DataFrame, interval: str, symbol: str = "symbol", ts: str = "ts") -> DataFrame:
    """Bars of ``interval`` (e.g. ``"10 seconds"``, ``"1 hour"``) aligned to the
    epoch in UTC, one row per symbol and interval with at least one tick."""
    return (
        ticks.groupBy(symbol, F.window(ts, interval).alias("w"))
        .agg(*ohlcv_aggregates(ts=ts))
        .select(F.col(symbol).alias("symbol"), F.col("w.start").alias("ts"), *BAR_COLUMNS[2:])
    )
