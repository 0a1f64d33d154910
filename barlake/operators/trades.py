"""Closed trades from an account's fills: when a position was opened, when it
was back at zero, and what it earned in between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prefix import RunningSum, hour_chunk, running_sums

FILL_ORDER = ["ts", "seq", "fill_id"]
SERIES = ["account_id", "symbol"]


def trade_parts(fills: DataFrame) -> DataFrame:
    """Fills with the ``trade_no`` that each belongs to within its account and
    symbol, counted from 1.

    A trade opens when the units held leave zero. A fill that takes them across
    zero belongs to two trades and is split there: the part up to zero closes
    one, the rest opens the next. Both the units held and the number of trades
    opened are running sums over hourly chunks of an account, so an account
    with most of the fills stays spread over many tasks.
    """
    held = running_sums(
        fills, ["account_id"], FILL_ORDER, hour_chunk("ts"), [RunningSum("held", F.col("units").cast("long"), by=("symbol",))]
    )
    before = F.col("held") - F.col("units")
    crosses = F.signum(before) * F.signum("held") < 0
    opened = held.withColumns({"before": before, "crosses": crosses})
    opened = running_sums(
        opened,
        ["account_id"],
        FILL_ORDER,
        hour_chunk("ts"),
        [RunningSum("trade_no", ((F.col("before") == 0) | F.col("crosses")).cast("long"), by=("symbol",))],
    )
    whole = F.array(F.struct("trade_no", "units"))
    split = F.array(
        F.struct((F.col("trade_no") - 1).alias("trade_no"), (-F.col("before")).alias("units")),
        F.struct("trade_no", F.col("held").alias("units")),
    )
    part = F.explode(F.when(F.col("crosses"), split).otherwise(whole)).alias("part")
    return opened.select(*SERIES, *FILL_ORDER, "price", part).select(
        *SERIES, *FILL_ORDER, "part.trade_no", "part.units", "price"
    )


def closed_trades(fills: DataFrame, fee: float = 0.01) -> DataFrame:
    """One row for each trade that is back at zero units: its side, the units
    bought in a long trade or sold in a short one, the times of its first and
    last fill, and sales less purchases less ``fee`` of the money moved."""
    money = F.col("units") * F.col("price")
    trades = trade_parts(fills).groupBy(*SERIES, "trade_no").agg(
        F.sum("units").alias("open_units"),
        F.min_by("units", F.struct(*FILL_ORDER)).alias("first_units"),
        F.sum(F.greatest("units", F.lit(0))).alias("bought"),
        F.min("ts").alias("opened_at"),
        F.max("ts").alias("closed_at"),
        F.sum(-money - F.abs(money) * F.lit(fee)).alias("pnl"),
    )
    # what was bought is sold by the end, so both sides' units are the same number
    side = F.when(F.col("first_units") > 0, F.lit("long")).otherwise(F.lit("short"))
    return trades.filter(F.col("open_units") == 0).select(
        *SERIES, "trade_no", side.alias("side"), F.col("bought").alias("units"), "opened_at", "closed_at", "pnl"
    )
