"""Trades of a live signal and their profit in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.asof import with_latest
from barlake.functions.columns import running, series_window

#: The currency that profits are reported in.
HOME = "USD"


def signal_trades(signals: DataFrame, units: int = 5_000) -> DataFrame:
    """One trade of ``units`` for each time that ``signal`` turns to the other
    side, at that candle's close. It ends with the next one (``reversal``), or
    with the instrument's last candle (``session_end``)."""
    w = series_window(["instrument"])
    side = F.last(F.when(F.col("signal") != 0, F.col("signal")), ignorenulls=True).over(running(w))
    end = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    candles = signals.select("instrument", "ts", "close", side.alias("side")).withColumns(
        {"before": F.lag("side").over(w), "end": F.last(F.struct("ts", "close")).over(end)}
    )
    turns = candles.where(F.col("side").isNotNull() & ~F.col("side").eqNullSafe(F.col("before")))
    following = F.lead(F.struct("ts", "close")).over(w)
    trades = turns.select(
        "instrument",
        F.row_number().over(w).cast("long").alias("trade_no"),
        (F.col("side") * F.lit(units)).cast("long").alias("units"),
        F.col("ts").alias("opened_at"),
        F.col("close").alias("entry_price"),
        following.alias("next"),
        "end",
    )
    closing = F.coalesce("next", "end")
    return trades.select(
        "instrument", "trade_no", "units", "opened_at", closing["ts"].alias("closed_at"), "entry_price",
        closing["close"].alias("exit_price"),
        F.when(F.col("next").isNull(), F.lit("session_end")).otherwise(F.lit("reversal")).alias("reason"),
        (F.col("units") * (closing["close"] - F.col("entry_price"))).alias("pnl"),
    )


def home_prices(ticks: DataFrame) -> DataFrame:
    """Ticks of the pair that prices each ``currency`` in dollars: the currency
    against the dollar, or the dollar against it (``inverse``) for currencies
    whose first pair has no tick."""
    inverse = F.col("symbol").startswith(f"{HOME}_")
    pairs = ticks.where(inverse | F.col("symbol").endswith(f"_{HOME}")).select(
        F.when(inverse, F.substring("symbol", 5, 100)).otherwise(F.expr("left(symbol, length(symbol) - 4)")).alias("currency"),
        inverse.alias("inverse"), "ts", "tick_id", "price",
    )
    return pairs.join(pairs.groupBy("currency").agg(F.min("inverse").alias("inverse")), ["currency", "inverse"])


def usd_rates(moments: DataFrame, ticks: DataFrame) -> DataFrame:
    """``moments`` (``currency`` and ``closed_at``, each once) with ``usd_rate``,
    dollars for one unit of the currency by the latest tick at that time.

    Only the last tick of each minute is carried forward in time; ticks of the
    moment's own minute are looked up by that minute. So a pair with most of all
    ticks is cut down before it is sorted.
    """
    latest = F.max_by(F.struct("price", "inverse"), F.struct("ts", "tick_id"))
    prices = home_prices(ticks).withColumn("minute", F.date_trunc("minute", "ts"))
    closing = moments.withColumn("minute", F.date_trunc("minute", "closed_at"))
    same = (
        prices.join(closing, ["currency", "minute"])
        .where(F.col("ts") <= F.col("closed_at"))
        .groupBy("currency", "closed_at")
        .agg(latest.alias("same"))
    )
    minutes = prices.groupBy("currency", "minute").agg(latest.alias("quote"))
    earlier = with_latest(
        closing.withColumn("minute", F.col("minute") - F.expr("INTERVAL 1 MINUTE")), minutes, ["currency"], "minute", "earlier"
    )
    quote = F.coalesce("same", "earlier.quote")
    rate = F.when(quote["inverse"], F.lit(1.0) / quote["price"]).otherwise(quote["price"])
    return earlier.join(same, ["currency", "closed_at"], "left").select("currency", "closed_at", rate.alias("usd_rate"))


def in_dollars(trades: DataFrame, instruments: DataFrame, ticks: DataFrame) -> DataFrame:
    """``trades`` with the ``currency`` that each instrument is quoted in, its
    ``usd_rate`` when the trade closed, and ``pnl_usd``. An instrument without a
    listing, or a currency without a price until then, gives NULL."""
    listed = instruments.select(F.col("symbol").alias("instrument"), F.col("quote_currency").alias("currency"))
    trades = trades.join(listed, "instrument", "left")
    foreign = trades.where(F.col("currency") != HOME).select("currency", "closed_at").distinct()
    rated = trades.join(usd_rates(foreign, ticks), ["currency", "closed_at"], "left")
    rated = rated.withColumn("usd_rate", F.when(F.col("currency") == HOME, F.lit(1.0)).otherwise(F.col("usd_rate")))
    return rated.select(
        "instrument", "trade_no", "units", "opened_at", "closed_at", "entry_price", "exit_price", "reason", "currency",
        "pnl", "usd_rate", (F.col("pnl") * F.col("usd_rate")).alias("pnl_usd"),
    )
