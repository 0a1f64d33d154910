"""Signals to orders, fills and daily account values, for many accounts at once.

Orders and valuations are joins, windows and aggregates. Share sizing that
depends on the previous fill (whole-share rounding of the cash on hand) is a
short sequential pass per account over its order days only, run as a grouped
pandas function: accounts are processed in parallel, and each group holds
only that account's orders, whose number is bounded by its trading days.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, DateType

from barlake.functions.columns import running, series_window
from barlake.operators import signals as sig

PORTFOLIO = "portfolio_id"
ROTATION_POLICIES = ("signal_else_rest", "all_rest", "signal_only")


def member_bars(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct members that have bars, joined to their bars."""
    return members.select(PORTFOLIO, "symbol").distinct().join(bars, "symbol")


def start_dates(priced_members: DataFrame) -> DataFrame:
    """Per portfolio, the first date on which every member has a bar."""
    n = priced_members.groupBy(PORTFOLIO).agg(F.countDistinct("symbol").alias("members"))
    per_day = priced_members.groupBy(PORTFOLIO, "ts").agg(F.count(F.lit(1)).alias("present"))
    return (
        per_day.join(n, PORTFOLIO)
        .filter(F.col("present") == F.col("members"))
        .groupBy(PORTFOLIO)
        .agg(F.min("ts").alias("start"), F.first("members").alias("members"))
    )


def initial_holdings(priced_members: DataFrame, starts: DataFrame, per_member: float = 200_000.0) -> DataFrame:
    """Equal split of ``per_member * N`` at the start date's open: whole shares
    rounded half to even; cash starts at 0 whatever the rounding."""
    return (
        priced_members.join(starts, PORTFOLIO)
        .filter(F.col("ts") == F.col("start"))
        .select(
            PORTFOLIO,
            "symbol",
            "ts",
            "open",
            F.bround(F.lit(per_member) / F.col("open"))
            .cast("long")
            .alias("shares"),
        )
        .withColumn("cost", F.col("shares") * F.col("open"))
    )


def rotation_orders(priced_members: DataFrame, signals: DataFrame, starts: DataFrame,
                    policy: str = "signal_else_rest") -> DataFrame:
    """Orders at each day's open from the previous bar's signal.

    A member whose previous signal is -1 sells. Buyers: the +1 members,
    except on days with a sale, where ``signal_else_rest`` uses all
    non-sellers when no member has a buy signal, ``all_rest`` always uses
    all non-sellers and ``signal_only`` never does.
    """
    if policy not in ROTATION_POLICIES:
        raise ValueError(f"unknown rotation policy {policy!r}")
    prev = signals.withColumn("prev_signal", F.lag("signal").over(series_window(["symbol"]))).select(
        "symbol", "ts", "prev_signal"
    )
    df = (
        priced_members.join(starts.select(PORTFOLIO, "start"), PORTFOLIO)
        .filter(F.col("ts") > F.col("start"))
        .join(prev, ["symbol", "ts"], "left")
    )
    day = Window.partitionBy(PORTFOLIO, "ts")
    sells = F.count_if(F.col("prev_signal") == -1).over(day)
    buys = F.count_if(F.col("prev_signal") == 1).over(day)
    seller = F.col("prev_signal") == -1
    signalled = F.col("prev_signal") == 1
    if policy == "signal_else_rest":
        buyer = signalled | ((sells > 0) & (buys == 0) & ~seller)
    elif policy == "all_rest":
        buyer = signalled | ((sells > 0) & ~seller)
    else:
        buyer = signalled
    seller_null_safe = F.coalesce(seller, F.lit(False))
    buyer_null_safe = F.coalesce(buyer, F.lit(False)) & ~seller_null_safe
    role = F.when(seller_null_safe, F.lit("sell")).when(buyer_null_safe, F.lit("buy"))
    return df.withColumn("role", role).filter(F.col("role").isNotNull()).select(
        PORTFOLIO, "ts", "symbol", "role", "open"
    )


_FILL_SCHEMA = StructType(
    [
        StructField(PORTFOLIO, StringType()),
        StructField("ts", DateType()),
        StructField("symbol", StringType()),
        StructField("units", LongType()),
        StructField("price", DoubleType()),
        StructField("cash_after", DoubleType()),
    ]
)


def _round_half_even(x: float) -> int:
    return int(round(x))


def _size_rotation(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential sizing for one portfolio. Rows: opening holdings (role
    'hold') and orders; days in date order, sellers first, then buyers, each
    in symbol order."""
    holdings = {r.symbol: int(r.units) for r in pdf[pdf.role == "hold"].itertuples()}
    orders = pdf[pdf.role != "hold"].copy()
    orders["rank"] = (orders.role == "buy").astype(int)
    orders = orders.sort_values(["ts", "rank", "symbol"])
    cash = 0.0
    out = []
    pid = pdf[PORTFOLIO].iloc[0]
    for ts, day in orders.groupby("ts", sort=True):
        for r in day[day.role == "sell"].itertuples():
            units = holdings.get(r.symbol, 0)
            if units:
                cash += units * r.open
                holdings[r.symbol] = 0
                out.append((pid, ts, r.symbol, -units, r.open, cash))
        buyers = day[day.role == "buy"]
        if cash > 0 and len(buyers):
            budget = cash / len(buyers)
            for r in buyers.itertuples():
                units = _round_half_even(budget / r.open)
                if units:
                    cash -= units * r.open
                    holdings[r.symbol] = holdings.get(r.symbol, 0) + units
                    out.append((pid, ts, r.symbol, units, r.open, cash))
    return pd.DataFrame(out, columns=[f.name for f in _FILL_SCHEMA.fields])


def rotation_fills(orders: DataFrame, holdings: DataFrame) -> DataFrame:
    """Sales add their proceeds to cash; if cash is positive it is split
    equally among the day's buyers in whole shares (half to even) at the
    open. No fees; rounding can leave cash negative."""
    opening = holdings.select(
        PORTFOLIO, "ts", "symbol", F.lit("hold").alias("role"), "open", F.col("shares").alias("units")
    )
    book = orders.select(PORTFOLIO, "ts", "symbol", "role", "open", F.lit(None).cast("long").alias("units"))
    return opening.unionByName(book).groupBy(PORTFOLIO).applyInPandas(_size_rotation, _FILL_SCHEMA)


def member_close_grid(priced_members: DataFrame, starts: DataFrame) -> DataFrame:
    """Each member on each date (from the start date) on which any member of
    its portfolio has a bar, with the close carried over gaps."""
    days = (
        priced_members.join(starts.select(PORTFOLIO, "start"), PORTFOLIO)
        .filter(F.col("ts") >= F.col("start"))
        .select(PORTFOLIO, "ts")
        .distinct()
    )
    grid = days.join(priced_members.select(PORTFOLIO, "symbol").distinct(), PORTFOLIO)
    grid = grid.join(priced_members.select(PORTFOLIO, "symbol", "ts", "close"), [PORTFOLIO, "symbol", "ts"], "left")
    w = running(series_window([PORTFOLIO, "symbol"]))
    return grid.withColumn("px", F.last("close", ignorenulls=True).over(w))


def portfolio_values(grid: DataFrame, holdings: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Daily cash, holdings value and total per portfolio. Shares start at the
    opening holdings and change by the fills; cash starts at 0."""
    opening = holdings.select(PORTFOLIO, "symbol", F.col("shares").alias("open_shares"))
    df = grid.join(opening, [PORTFOLIO, "symbol"], "left")
    if fills is not None:
        moves = fills.groupBy(PORTFOLIO, "symbol", "ts").agg(F.sum("units").alias("moved"))
        df = df.join(moves, [PORTFOLIO, "symbol", "ts"], "left")
        w = running(series_window([PORTFOLIO, "symbol"]))
        df = df.withColumn("shares", F.coalesce("open_shares", F.lit(0)) + F.coalesce(F.sum("moved").over(w), F.lit(0)))
    else:
        df = df.withColumn("shares", F.coalesce("open_shares", F.lit(0)))
    held = df.groupBy(PORTFOLIO, "ts").agg(
        F.sum(F.when(F.col("shares") != 0, F.col("shares") * F.col("px")).otherwise(F.lit(0.0))).alias(
            "holdings_value"
        )
    )
    if fills is None:
        return held.withColumn("cash", F.lit(0.0))
    last_fill = F.struct(F.when(F.col("units") < 0, 0).otherwise(1), "symbol")
    cash = fills.groupBy(PORTFOLIO, "ts").agg(F.max_by("cash_after", last_fill).alias("day_cash"))
    out = held.join(cash, [PORTFOLIO, "ts"], "left")
    w = running(series_window([PORTFOLIO]))
    return out.withColumn("cash", F.coalesce(F.last("day_cash", ignorenulls=True).over(w), F.lit(0.0))).drop("day_cash")


def reversal_orders(bars: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """An order at the bar's close whenever the SMA regime flips.

    Regime: +1 above, -1 below, 0 on a tie or NULL; rows before zero-based
    row ``slow`` count as 0. The position is the latest non-zero regime; an
    order is emitted where it differs from the previous row's.
    """
    from barlake.operators import indicators as ind

    df = ind.with_index(bars)
    df = ind.sma(df, "close", fast, "__f")
    df = ind.sma(df, "close", slow, "__s")
    regime = F.when(F.col(ind.INDEX) < slow, F.lit(0)).otherwise(sig.regime_signal(F.col("__f"), F.col("__s")))
    df = sig.hold_position(df.withColumn("__regime", regime), "__regime", "__pos")
    df = df.withColumn("__prev", F.lag("__pos").over(series_window(["symbol"])))
    return df.filter(F.col("__prev").isNotNull() & (F.col("__pos") != F.col("__prev"))).select(
        "symbol", "ts", F.col("__pos").alias("side"), F.col("close").alias("price")
    )


_REVERSAL_FILL_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("ts", DateType()),
        StructField("seq", LongType()),
        StructField("units", LongType()),
        StructField("price", DoubleType()),
        StructField("cash", DoubleType()),
        StructField("trades", LongType()),
    ]
)


def reversal_fills(orders: DataFrame, capital: float = 10_000.0, fee: float = 0.01) -> DataFrame:
    """Close the open side, then open the new side with all cash:
    ``units = trunc(cash / price)`` (the fee is ignored in sizing). A buy costs
    ``q p (1 + fee)``, a sale brings ``q p (1 - fee)``."""

    def size(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        cash, units, trades, rows = capital, 0, 0, []
        sym = pdf.symbol.iloc[0]
        for r in pdf.itertuples():
            seq = 0
            if units:
                q = -units
                cash += -q * r.price * (1 - fee) if q < 0 else -q * r.price * (1 + fee)
                units, trades = 0, trades + 1
                rows.append((sym, r.ts, seq, q, r.price, cash, trades))
                seq += 1
            q = int(math.trunc(cash / r.price)) * int(r.side)
            if q:
                cash += -q * r.price * (1 - fee) if q < 0 else -q * r.price * (1 + fee)
                units, trades = q, trades + 1
                rows.append((sym, r.ts, seq, q, r.price, cash, trades))
        return pd.DataFrame(rows, columns=[f.name for f in _REVERSAL_FILL_SCHEMA.fields])

    return orders.groupBy("symbol").applyInPandas(size, _REVERSAL_FILL_SCHEMA)


def close_out(fills: DataFrame, bars: DataFrame, capital: float = 10_000.0) -> DataFrame:
    """Liquidate open units at the last close with no fee and count one more
    trade even when flat; final capital, return in percent and trades."""
    last_bar = bars.groupBy("symbol").agg(F.max_by("close", "ts").alias("last_close"))
    final = fills.groupBy("symbol").agg(
        F.max_by(F.struct("cash", "trades"), F.struct("ts", "seq")).alias("f"),
        F.sum("units").alias("open_units"),
    )
    df = last_bar.join(final, "symbol", "left")
    cash = F.coalesce(F.col("f.cash"), F.lit(capital)) + F.coalesce(F.col("open_units"), F.lit(0)) * F.col(
        "last_close"
    )
    return df.select(
        "symbol",
        cash.alias("final_capital"),
        (F.lit(100.0) * (cash - F.lit(capital)) / F.lit(capital)).alias("return_pct"),
        (F.coalesce(F.col("f.trades"), F.lit(0)) + F.lit(1)).cast("long").alias("trades"),
    )
