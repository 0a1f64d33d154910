"""Jobs that run several strategies over the stored tables and rank them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import comparison, trading
from barlake.operators import signals as sig
from barlake.plans import market
from barlake.plans.strategies import COMPARISON_RF, PER_MEMBER, PORTFOLIO, members
from barlake.sources import bars as bars_src
from barlake.sources.tables import write_table

#: Rotations by name: who buys on a day with orders.
ROTATIONS = {"defensive": "signal_else_rest", "trend": "all_rest", "cash": "signal_only"}


def signal_scoreboard(spark: SparkSession, base: str) -> DataFrame:
    """Every technical signal traded on every symbol, ranked against holding it."""
    signals = comparison.all_signals(market.series_bars(spark, base))
    return write_table(comparison.signal_scores(signals), "signal_scoreboard")


def rotation_signals(bars: DataFrame) -> DataFrame:
    """The signals of all ``ROTATIONS``, one column each, from one pass."""
    df = sig.defensive_signals(bars, out="defensive")
    df = sig.defensive_signals(df, k=14, d=3, low=20.0, high=80.0, out="cash")
    return sig.trend_signals(df, out="trend").select("symbol", "ts", *ROTATIONS)


def rotation_strategy_comparison(spark: SparkSession, base: str) -> DataFrame:
    """All rotations on every portfolio, side by side. Members' bars, signals
    and prices are written once and serve every rotation; so are the fills and
    daily values of all rotations, which the report is made of."""
    held = members(spark, base).select("symbol").distinct()
    raw = bars_src.read_daily_bars(spark, base).join(held, "symbol", "left_semi")
    raw = write_table(raw.distinct(), "rotation_bars")
    signals = write_table(rotation_signals(bars_src.price_series(raw)), "rotation_comparison_signals")
    priced = write_table(trading.member_bars(members(spark, base), bars_src.validate_bars(raw)), "rotation_priced")
    starts = write_table(trading.start_dates(priced), "rotation_starts")
    holdings = write_table(trading.initial_holdings(priced, starts, PER_MEMBER), "rotation_holdings")

    def fills_of(name: str, policy: str) -> DataFrame:
        orders = trading.rotation_orders(priced, signals.select("symbol", "ts", F.col(name).alias("signal")), starts, policy)
        return trading.rotation_fills(orders, holdings).withColumn("strategy", F.lit(name))

    fills = write_table(
        reduce(DataFrame.unionByName, [fills_of(*r) for r in ROTATIONS.items()]), "rotation_comparison_fills", ["strategy"]
    )
    prices = write_table(trading.member_close_grid(priced, starts), "rotation_prices")

    def values_of(name: str) -> DataFrame:
        v = trading.portfolio_values(prices, holdings, fills.where(F.col("strategy") == name))
        return v.select(PORTFOLIO, F.lit(name).alias("strategy"), "ts", (F.col("cash") + F.col("holdings_value")).alias("value"))

    values = write_table(reduce(DataFrame.unionByName, map(values_of, ROTATIONS)), "rotation_comparison_values")
    capital = starts.select(PORTFOLIO, (F.lit(PER_MEMBER) * F.col("members")).alias("capital"))
    return write_table(comparison.run_results(values, fills, capital, COMPARISON_RF), "rotation_comparison")
