"""Projections, filters, reshaping and small joins used around the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import Keys
from barlake.functions.joins import checked_broadcast


def select_price(bars: DataFrame, field: str = "close", aliases: dict[str, str] | None = None,
                 out: str = "price") -> DataFrame:
    """Keep one price field (close or adjusted close) under ``out``,
    optionally renaming symbols."""
    symbol = F.col("symbol")
    if aliases:
        symbol = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]), symbol),
                            symbol)
    return bars.select(symbol.alias("symbol"), "ts", F.col(field).alias(out))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every given column."""
    return df.dropna(subset=list(cols))


def slice_period(df: DataFrame, start: str, end: str | None = None, ts: str = "ts") -> DataFrame:
    """Inclusive date slice. Apply it after window indicators so warm-up rows
    still feed them."""
    cond = F.col(ts) >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(end).cast("date"))
    return df.filter(cond)


def signal_points(df: DataFrame, side: int, position: str = "position", price: str = "close",
                  keys: Keys = ("symbol",), ts: str = "ts") -> DataFrame:
    """Time and price of the rows held on one side (+1 long, -1 short)."""
    return df.filter(F.col(position) == side).select(*keys, ts, price)


def to_trading_date(df: DataFrame, tz: str, ts: str = "ts", out: str = "date") -> DataFrame:
    """The local trading date of a UTC instant in time zone ``tz``."""
    return df.withColumn(out, F.to_date(F.from_utc_timestamp(F.col(ts), tz)))


def to_wide(df: DataFrame, symbols: Sequence[str], field: str = "close", ts: str = "ts") -> DataFrame:
    """One row per time and one ``<symbol>_<field>`` column per listed symbol
    (an export layout; the symbol list is the caller's)."""
    wide = df.groupBy(ts).pivot("symbol", list(symbols)).agg(F.first(field))
    return wide.select(ts, *[F.col(f"`{s}`").alias(f"{s}_{field}") for s in symbols])


def stack_series(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Append tables with a column naming where each row came from; repeated
    rows are kept."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def attach_weights(bars: DataFrame, weights: DataFrame, keys: Keys = ("portfolio_id",)) -> DataFrame:
    """Bars of weighted symbols with their weight; the weight table is
    broadcast after a size check."""
    return bars.join(checked_broadcast(weights.select(*keys, "symbol", "weight")), "symbol")


def price_at(bars: DataFrame, anchors: DataFrame, field: str = "open", ts: str = "ts") -> DataFrame:
    """Each anchor's price on its exact date (anchors: symbol, ts)."""
    return anchors.join(bars.select("symbol", ts, field), ["symbol", ts], "left")


def first_price(bars: DataFrame, field: str = "open", ts: str = "ts") -> DataFrame:
    """Each symbol's price on its first date."""
    return bars.groupBy("symbol").agg(F.min(ts).alias(ts), F.min_by(field, ts).alias(field))
