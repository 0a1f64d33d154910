"""Feed jobs: tick cleaning and bars, broker payloads, fills and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import corrections
from barlake.operators import indicators as ind
from barlake.operators import ledger as ledger_ops
from barlake.operators import live_trades, trades
from barlake.operators import signals as sig
from barlake.operators.resample import BAR_COLUMNS, ohlcv_aggregates, resample_ohlcv
from barlake.sources import bars as bars_src
from barlake.sources import fills as fills_src
from barlake.sources import payloads, ticks
from barlake.sources.tables import read_table, replace_partitions, write_table


def clean_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ticks.clean_ticks(read_table(spark, base, "ticks"))


def ingest_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Clean and quarantined ticks from one scan, written as one table
    partitioned by ``quality`` (``quality=clean`` is the clean tick table,
    ``quality=quarantine`` holds invalid prices); returns the clean part,
    which the read prunes to its partition."""
    raw = read_table(spark, base, "ticks")
    stored = write_table(ticks.ticks_by_quality(raw), "ticks_by_quality", partition_by=["quality"])
    return stored.filter(F.col("quality") == "clean").drop("quality")


def _tick_bars(spark: SparkSession, base: str, interval: str) -> DataFrame:
    return resample_ohlcv(clean_ticks(spark, base), interval)


def tick_bars_10s(spark: SparkSession, base: str) -> DataFrame:
    return _tick_bars(spark, base, "10 seconds")


def tick_bars_1m(spark: SparkSession, base: str) -> DataFrame:
    return _tick_bars(spark, base, "1 minute")


def tick_bars_1h(spark: SparkSession, base: str) -> DataFrame:
    return _tick_bars(spark, base, "1 hour")


def tick_bars_1d(spark: SparkSession, base: str) -> DataFrame:
    return _tick_bars(spark, base, "1 day")


#: Where the trading day of ``local_day_bars`` begins and ends at midnight.
EXCHANGE_ZONE = "America/New_York"


def local_day_bars(spark: SparkSession, base: str, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Daily bars by the calendar date that the exchange's clock showed at each
    tick, whatever time zone the session has."""
    local = F.unix_micros(F.from_utc_timestamp("ts", zone))
    dated = clean_ticks(spark, base).withColumn("trading_date", F.date_from_unix_date(F.floor(local / 86_400_000_000).cast("int")))
    return dated.groupBy("symbol", "trading_date").agg(*ohlcv_aggregates())


def late_tick_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Publish minute bars without the ticks that came too late for them, then
    bring those ticks in and report each bar that changed. Bars are stored by
    day, and only days with a late tick are written again."""
    ticks = ingest_ticks(spark, base)
    on_time = resample_ohlcv(ticks.where(~corrections.is_late("1 minute", "5 minutes")), "1 minute")
    published = write_table(on_time.withColumn("day", F.to_date("ts")), "minute_bars", partition_by=["day"])
    changes = corrections.corrections(corrections.late_bars(ticks), published)
    changes = write_table(changes, "minute_bar_corrections")
    days = changes.select(F.to_date("ts").alias("day")).distinct()
    touched = published.join(days, "day", "left_semi").select(*BAR_COLUMNS)
    merged = write_table(corrections.corrected(touched, changes), "minute_bars_merged")
    replace_partitions(merged.withColumn("day", F.to_date("ts")), "minute_bars", ["day"])
    return changes


def live_strategy_pnl(spark: SparkSession, base: str) -> DataFrame:
    """What the live trading rule would have earned on the stored candles, trade
    by trade and in dollars."""
    buffered = ind.buffered_indicators(candles(spark, base), keys=("instrument",))
    signals = sig.triple_confirmation(buffered, rsi_buy=60.0, rsi_sell=40.0, out="trade_signal")
    signals = signals.select("instrument", "ts", "close", F.col("trade_signal").alias("signal"))
    made = write_table(live_trades.signal_trades(signals), "live_trades")
    listed = read_table(spark, base, "security_master")
    return write_table(live_trades.in_dollars(made, listed, clean_ticks(spark, base)), "live_trades_usd")


def candles(spark: SparkSession, base: str) -> DataFrame:
    """Typed one-minute candles from the stored pages (not written)."""
    return payloads.parse_candles(read_table(spark, base, "candle_payloads"))


def parse_candle_payloads(spark: SparkSession, base: str) -> DataFrame:
    return write_table(candles(spark, base), "candles")


def candle_payload_errors(spark: SparkSession, base: str) -> DataFrame:
    return write_table(payloads.candle_errors(read_table(spark, base, "candle_payloads")), "candle_errors")


def parse_account_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return payloads.parse_account_snapshots(read_table(spark, base, "account_snapshots"))


def parse_positions(spark: SparkSession, base: str) -> DataFrame:
    return payloads.parse_positions(read_table(spark, base, "account_snapshots"))


def clean_fills(spark: SparkSession, base: str) -> DataFrame:
    return fills_src.clean_fills(read_table(spark, base, "order_fills"))


def ingest_order_fills(spark: SparkSession, base: str) -> DataFrame:
    return write_table(clean_fills(spark, base), "fills_clean")


def fills_ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger_ops.ledger(clean_fills(spark, base)).select(
        "fill_id", "account_id", "symbol", "ts", "units_held", "cash", "trades"
    )


def closed_trades(spark: SparkSession, base: str) -> DataFrame:
    """Trades of each account that were opened and closed, with their profit."""
    return trades.closed_trades(clean_fills(spark, base))


def mark_to_market(spark: SparkSession, base: str) -> DataFrame:
    book = ledger_ops.ledger(clean_fills(spark, base))
    bars = bars_src.clean_daily_bars(spark, base)
    return ledger_ops.mark_to_market(book, bars)
