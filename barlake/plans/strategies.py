"""Strategy jobs on daily bars: rotation portfolios, a long/short account,
passive baselines and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions import metrics as m
from barlake.functions.columns import running, safe_div, series_window
from barlake.functions.joins import checked_broadcast
from barlake.operators import long_short
from barlake.operators import signals as sig
from barlake.operators import trading
from barlake.plans import market
from barlake.session import output_path
from barlake.sources import bars as bars_src
from barlake.sources.tables import read_table, write_table

PORTFOLIO = trading.PORTFOLIO
PER_MEMBER = 200_000.0
COMPARISON_RF = 0.0227


def members(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "portfolio_members").select(PORTFOLIO, "symbol", "weight").distinct()


def priced_members(spark: SparkSession, base: str) -> DataFrame:
    return trading.member_bars(members(spark, base), bars_src.clean_daily_bars(spark, base))


def scan_member_bars(spark: SparkSession, base: str, start: str = "2019-01-01", end: str = "2020-01-01") -> DataFrame:
    """Bars of each portfolio's members for ``start <= ts < end``; the date
    filter reaches the parquet scan."""
    bars = bars_src.read_daily_bars(spark, base).filter(
        (F.col("ts") >= F.lit(start).cast("date")) & (F.col("ts") < F.lit(end).cast("date"))
    )
    bars = bars_src.price_series(bars)
    mem = members(spark, base).select(PORTFOLIO, "symbol").distinct()
    return mem.join(bars, "symbol").select(PORTFOLIO, "symbol", "ts", "open", "high", "low", "close", "volume")


class Rotation:
    """The pieces of one rotation run, built lazily from the stored tables."""

    def __init__(self, spark: SparkSession, base: str, policy: str = "signal_else_rest",
                 signals: str = "defensive"):
        self.spark, self.base, self.policy = spark, base, policy
        self.priced = priced_members(spark, base)
        self.starts = trading.start_dates(self.priced)
        self.holdings = trading.initial_holdings(self.priced, self.starts, PER_MEMBER)
        held = members(spark, base).select("symbol").distinct()
        series = bars_src.price_series(bars_src.read_daily_bars(spark, base).join(held, "symbol", "left_semi"))
        if signals == "defensive":
            self.signals = sig.defensive_signals(series)
        elif signals == "cash":
            self.signals = sig.defensive_signals(series, k=14, d=3, low=20.0, high=80.0)
        elif signals == "trend":
            self.signals = sig.trend_signals(series)
        else:
            raise ValueError(signals)
        self.signals = self.signals.select("symbol", "ts", "signal")

    def orders(self) -> DataFrame:
        return trading.rotation_orders(self.priced, self.signals, self.starts, self.policy)

    def fills(self) -> DataFrame:
        return trading.rotation_fills(self.orders(), self.holdings)

    def grid(self) -> DataFrame:
        return trading.member_close_grid(self.priced, self.starts)

    def values(self, fills: DataFrame | None) -> DataFrame:
        v = trading.portfolio_values(self.grid(), self.holdings, fills)
        return v.select(PORTFOLIO, "ts", "cash", "holdings_value",
                        (F.col("cash") + F.col("holdings_value")).alias("value"))


def initial_holdings(spark: SparkSession, base: str) -> DataFrame:
    r = Rotation(spark, base)
    return r.holdings.select(PORTFOLIO, "symbol", "ts", "open", "shares", "cost")


def rotation_orders_defensive(spark: SparkSession, base: str) -> DataFrame:
    return Rotation(spark, base, "signal_else_rest", "defensive").orders()


def rotation_orders_trend(spark: SparkSession, base: str) -> DataFrame:
    return Rotation(spark, base, "all_rest", "trend").orders()


def rotation_orders_cash(spark: SparkSession, base: str) -> DataFrame:
    return Rotation(spark, base, "signal_only", "cash").orders()


def rotation_fills(spark: SparkSession, base: str) -> DataFrame:
    return Rotation(spark, base).fills()


def rotation_backtest_defensive(spark: SparkSession, base: str) -> DataFrame:
    """Whole defensive rotation: signals, orders, fills and daily value, each
    written as a table, and the values exported as CSV."""
    r = Rotation(spark, base)
    r.signals = write_table(r.signals, "rotation_signals")
    fills = write_table(r.fills(), "rotation_fills")
    values = write_table(r.values(fills), "rotation_values")
    values.write.mode("overwrite").option("header", "true").csv(output_path(spark, "rotation_values_csv"))
    return values


def buy_and_hold_frame(spark: SparkSession, base: str) -> DataFrame:
    r = Rotation(spark, base)
    return r.values(None).select(PORTFOLIO, "ts", "value")


def buy_and_hold_value(spark: SparkSession, base: str) -> DataFrame:
    return buy_and_hold_frame(spark, base)


def max_drawdown_value(spark: SparkSession, base: str) -> DataFrame:
    df = buy_and_hold_frame(spark, base)
    w = running(series_window([PORTFOLIO]))
    df = df.withColumn("peak", F.max("value").over(w)).withColumn("dd", F.col("value") - F.col("peak"))
    return df.groupBy(PORTFOLIO).agg(
        F.min("dd").alias("max_dd"), F.min(safe_div(F.col("dd"), F.col("peak"))).alias("max_dd_pct")
    )


def benchmark_value(spark: SparkSession, base: str, capital: float = 1_000_000.0) -> DataFrame:
    idx = market.index_closes(spark, base)
    w = series_window(["index_code"])
    first_open = F.first("index_open", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    units = F.bround(F.lit(capital) / first_open).cast("long")
    return idx.select("ts", units.alias("units"), (units * F.col("index_close")).alias("value"))


def untraded_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Members with no order on an order date of the cash-holding rotation."""
    r = Rotation(spark, base, "signal_only", "cash")
    days = r.priced.join(r.starts.select(PORTFOLIO, "start"), PORTFOLIO).filter(F.col("ts") > F.col("start"))
    all_members = days.select(PORTFOLIO, "ts").distinct().join(r.priced.select(PORTFOLIO, "symbol").distinct(), PORTFOLIO)
    return all_members.join(r.orders(), [PORTFOLIO, "ts", "symbol"], "left_anti").select(PORTFOLIO, "ts", "symbol")


def comparison_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily value of the defensive rotation, its buy-and-hold baseline and
    an index position bought with the same capital, per portfolio, with the
    daily simple return ``r`` of each and the index's return ``ir`` beside
    it, plus the portfolio's starting ``capital``."""
    r = Rotation(spark, base)
    strategy = r.values(write_table(r.fills(), "comparison_fills"))
    strategy = write_table(strategy.select(PORTFOLIO, "ts", "value", F.lit("strategy").alias("series")), "comparison_strategy")
    passive = r.values(None).select(PORTFOLIO, "ts", "value").withColumn("series", F.lit("buy_hold"))
    capital = r.starts.select(PORTFOLIO, "start", (F.lit(PER_MEMBER) * F.col("members")).alias("capital"))
    idx = market.index_closes(spark, base).select("ts", "index_open", "index_close")
    # portfolio dates from the strategy series; the index is looked up by date
    dates = strategy.select(PORTFOLIO, "ts")
    on_dates = dates.join(checked_broadcast(idx), "ts")
    w = series_window([PORTFOLIO])
    first_open = F.first("index_open", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    index_series = (
        on_dates.join(capital, PORTFOLIO)
        .withColumn("units", F.bround(F.col("capital") / first_open))
        .select(PORTFOLIO, "ts", (F.col("units") * F.col("index_close")).alias("value"), F.lit("index").alias("series"))
    )
    # every figure and return below reads these values: they are worked out once
    series = write_table(strategy.unionByName(passive).unionByName(index_series), "comparison_values")
    ws = series_window([PORTFOLIO, "series"])
    series = series.withColumn("r", F.col("value") / F.lag("value").over(ws) - F.lit(1.0))
    index_r = series.filter(F.col("series") == "index").select(PORTFOLIO, "ts", F.col("r").alias("ir"))
    return series.join(index_r, [PORTFOLIO, "ts"], "left").join(capital, PORTFOLIO)


def comparison_report(spark: SparkSession, base: str, rf: float = COMPARISON_RF) -> DataFrame:
    """Rotation, buy-and-hold and index side by side per portfolio."""
    series = comparison_series(spark, base)
    agg = series.groupBy(PORTFOLIO, "series").agg(
        F.max_by("value", "ts").alias("final_value"),
        F.first("capital").alias("capital"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        m.annual_volatility("r").alias("vol"),
        m.negative_deviation("r").alias("neg_dev"),
        m.beta("r", "ir").alias("beta"),
    )
    years = F.datediff("last", "first") / F.lit(365.25)
    agg = agg.withColumn("cagr", F.pow(F.col("final_value") / F.col("capital"), F.lit(1.0) / years) - F.lit(1.0))
    index_cagr = agg.filter(F.col("series") == "index").select(PORTFOLIO, F.col("cagr").alias("index_cagr"))
    agg = agg.join(index_cagr, PORTFOLIO, "left")
    return agg.select(
        PORTFOLIO,
        "series",
        "final_value",
        (F.lit(100.0) * (F.col("final_value") - F.col("capital")) / F.col("capital")).alias("total_return_pct"),
        "cagr",
        "vol",
        safe_div(F.col("cagr") - F.lit(rf), F.col("vol")).alias("sharpe"),
        safe_div(F.col("cagr") - F.lit(rf), F.col("neg_dev")).alias("sortino"),
        "beta",
        (F.col("cagr") - (F.lit(rf) + F.col("beta") * (F.col("index_cagr") - F.lit(rf)))).alias("alpha"),
    )


def volatility_horizons(spark: SparkSession, base: str) -> DataFrame:
    """Risk of each comparison series at three horizons: the sample deviation
    of its daily simple returns (one day), scaled by sqrt(21) for a month and
    by sqrt(252) for a year, per portfolio and series."""
    daily = F.stddev_samp("r")
    return comparison_series(spark, base).groupBy(PORTFOLIO, "series").agg(
        daily.alias("daily_vol"),
        (daily * F.sqrt(F.lit(21.0))).alias("monthly_vol"),
        (daily * F.sqrt(F.lit(252.0))).alias("annual_vol"),
    )


def reversal_orders_50_200(spark: SparkSession, base: str) -> DataFrame:
    return trading.reversal_orders(market.series_bars(spark, base), 50, 200)


def long_short_backtest(spark: SparkSession, base: str, capital: float = 10_000.0, fee: float = 0.01) -> DataFrame:
    """Reversal orders filled with all cash at a 1% fee, a ledger of the fills
    and a close-out at the last bar; fills, ledger and result are written."""
    bars = market.series_bars(spark, base)
    orders = trading.reversal_orders(bars, 50, 200)
    fills = write_table(trading.reversal_fills(orders, capital, fee), "long_short_fills")
    w = running(series_window(["symbol"], ["ts", "seq"]))
    ledger = fills.select("symbol", "ts", "seq", "units", "price", "cash", "trades",
                          F.sum("units").over(w).alias("units_held"))
    write_table(ledger, "long_short_ledger")
    return write_table(trading.close_out(fills, bars, capital), "long_short_result")


def long_short_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk of the all-cash long/short accounts from their daily values, which
    are written as a table."""
    bars = market.series_bars(spark, base)
    fills = trading.reversal_fills(trading.reversal_orders(bars, 50, 200))
    values = write_table(long_short.account_values(fills, bars), "long_short_values")
    return long_short.account_risk(values, bars)


def long_short_sizing(spark: SparkSession, base: str) -> DataFrame:
    """The long/short accounts with orders of a fixed size; fills are written."""
    bars = market.series_bars(spark, base)
    fills = write_table(long_short.fixed_size_fills(trading.reversal_orders(bars, 50, 200)), "long_short_fixed_fills")
    return long_short.fixed_size_result(fills, bars)
