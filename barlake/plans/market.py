"""Daily-bar jobs: each function takes a session and the folder holding the
stored tables and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.columns import positive, running, series_window
from barlake.functions.joins import checked_broadcast
from barlake.operators import indicators as ind
from barlake.operators import reports, returns
from barlake.operators import signals as sig
from barlake.session import output_path
from barlake.sources import bars as bars_src
from barlake.sources import reference
from barlake.sources.tables import read_table, write_table

BROAD_INDEX = "IDX-BROAD"
SYMBOL = ("symbol",)


# -- inputs -----------------------------------------------------------------

def series_bars(spark: SparkSession, base: str) -> DataFrame:
    """Repeats collapsed, rows without a positive close dropped, clustered
    by symbol for the indicator windows."""
    return bars_src.price_series(bars_src.read_daily_bars(spark, base))


def deduped_bars(spark: SparkSession, base: str) -> DataFrame:
    return bars_src.clustered_series(bars_src.read_daily_bars(spark, base))


def index_closes(spark: SparkSession, base: str, code: str = BROAD_INDEX) -> DataFrame:
    """One index's levels by date. The table holds one row per trading day,
    so its size is fixed by the calendar; the broadcast is still checked."""
    idx = read_table(spark, base, "index_levels").filter(F.col("index_code") == code)
    return idx.dropDuplicates(["ts"]).select("index_code", "ts", F.col("open").alias("index_open"),
                                             F.col("close").alias("index_close"))


# -- ingestion and reshaping ------------------------------------------------

def ingest_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return bars_src.ingest_daily_bars(spark, base)


def quarantine_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return bars_src.quarantine_daily_bars(spark, base)


def export_bars_csv(spark: SparkSession, base: str) -> DataFrame:
    return bars_src.export_bars_csv(spark, base)


def align_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every symbol on every trading date between its first and last bar,
    closes forward-filled. Calendar days from each symbol's range are
    generated, then kept only where some symbol traded (an equi-join to the
    distinct trading dates), so no range join is needed."""
    bars = bars_src.collapse_repeats(bars_src.read_daily_bars(spark, base)).select("symbol", "ts", "close")
    trading_days = bars.select("ts").distinct()
    spans = bars.groupBy("symbol").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    grid = spans.select("symbol", F.explode(F.sequence("first", "last")).alias("ts")).join(
        trading_days, "ts", "left_semi"
    )
    df = grid.join(bars, ["symbol", "ts"], "left")
    w = running(series_window(SYMBOL))
    return df.select(
        "symbol",
        "ts",
        F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled"),
    )


def align_benchmark(spark: SparkSession, base: str) -> DataFrame:
    bars = bars_src.collapse_repeats(bars_src.read_daily_bars(spark, base)).filter(
        F.col("close").isNotNull()
    )
    idx = checked_broadcast(index_closes(spark, base).select("ts", "index_close"))
    return bars.join(idx, "ts", "inner").select("symbol", "ts", "close", "index_close")


def first_open_prices(spark: SparkSession, base: str, start: str = "2015-01-02") -> DataFrame:
    bars = bars_src.read_daily_bars(spark, base).filter(F.col("ts") >= F.lit(start).cast("date"))
    return bars.groupBy("symbol").agg(
        F.min("ts").alias("ts"), F.min_by("open", "ts").alias("open")
    )


def unpriced_holdings(spark: SparkSession, base: str) -> DataFrame:
    members = read_table(spark, base, "portfolio_members").select("portfolio_id", "symbol").distinct()
    priced = bars_src.read_daily_bars(spark, base).filter(F.col("close").isNotNull()).select("symbol")
    return members.join(priced, "symbol", "left_anti").select("portfolio_id", "symbol")


def list_usd_instruments(spark: SparkSession, base: str) -> DataFrame:
    return reference.instruments_containing(read_table(spark, base, "security_master"), "USD")


def normalise_sectors(spark: SparkSession, base: str) -> DataFrame:
    return reference.equity_sectors(read_table(spark, base, "security_master"))


#: Most symbol columns a wide (spreadsheet) export may have.
MAX_WIDE_SYMBOLS = 10_000


def wide_close_export(spark: SparkSession, base: str) -> DataFrame:
    """Closes with one column per symbol and one row per date, written as CSV
    for spreadsheets. The column list is the distinct symbols (one column
    each), which is what a spreadsheet export asks for."""
    bars = bars_src.collapse_repeats(bars_src.read_daily_bars(spark, base)).filter(
        F.col("close").isNotNull()
    )
    found = bars.select("symbol").distinct().limit(MAX_WIDE_SYMBOLS + 1).collect()
    if len(found) > MAX_WIDE_SYMBOLS:
        raise ValueError(f"a wide export holds at most {MAX_WIDE_SYMBOLS} symbol columns")
    symbols = sorted(r.symbol for r in found)
    wide = bars.groupBy("ts").pivot("symbol", symbols).agg(F.first("close")).orderBy("ts")
    wide.write.mode("overwrite").option("header", "true").csv(output_path(spark, "wide_closes_csv"))
    return wide


def edge_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.edge_rows(bars_src.clean_daily_bars(spark, base), 5)


def describe_bars(spark: SparkSession, base: str) -> DataFrame:
    return reports.describe(bars_src.clean_daily_bars(spark, base), ["open", "high", "low", "close", "volume"])


# -- returns and indicators -------------------------------------------------

def simple_returns(spark: SparkSession, base: str) -> DataFrame:
    return returns.simple_return(deduped_bars(spark, base)).select("symbol", "ts", "ret")


def log_returns(spark: SparkSession, base: str) -> DataFrame:
    return returns.log_return(deduped_bars(spark, base)).select("symbol", "ts", "log_ret")


def adjusted_close_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily return of the adjusted close, which counts dividends. A missing or
    unusable price is that of the row before."""
    w = series_window(SYMBOL)
    usable = F.when(positive("adj_close"), F.col("adj_close"))
    priced = deduped_bars(spark, base).withColumn("price", F.last(usable, ignorenulls=True).over(running(w)))
    return priced.select("symbol", "ts", "price", (F.col("price") / F.lag("price").over(w) - F.lit(1.0)).alias("ret"))


def sma_5_21(spark: SparkSession, base: str) -> DataFrame:
    df = ind.sma(series_bars(spark, base), "close", 5, "sma_5")
    return ind.sma(df, "close", 21, "sma_21").select("symbol", "ts", "close", "sma_5", "sma_21")


def sma_50_200(spark: SparkSession, base: str) -> DataFrame:
    df = ind.sma(series_bars(spark, base), "close", 50, "sma_50")
    return ind.sma(df, "close", 200, "sma_200").select("symbol", "ts", "sma_50", "sma_200")


def stochastic_21_5(spark: SparkSession, base: str) -> DataFrame:
    return ind.stochastic(series_bars(spark, base), 21, 5).select("symbol", "ts", "k", "d")


def ema_5_21(spark: SparkSession, base: str) -> DataFrame:
    df = ind.emas(series_bars(spark, base), {"ema_5": ("close", 5), "ema_21": ("close", 21)}, hide_warmup=True)
    return df.select("symbol", "ts", "ema_5", "ema_21")


def macd_12_26_9(spark: SparkSession, base: str) -> DataFrame:
    return ind.macd(series_bars(spark, base), 12, 26, 9).select("symbol", "ts", "macd", "signal", "hist")


def rsi_14(spark: SparkSession, base: str) -> DataFrame:
    return ind.rsi(series_bars(spark, base), 14).select("symbol", "ts", "rsi")


def adx_5(spark: SparkSession, base: str) -> DataFrame:
    return ind.adx(series_bars(spark, base), 5).select("symbol", "ts", "adx")


def buffered_indicators(spark: SparkSession, base: str) -> DataFrame:
    return ind.buffered_indicators(series_bars(spark, base)).select(
        "symbol", "ts", "sma_fast_prev", "sma_fast", "sma_slow_prev", "sma_slow",
        "macd_prev", "macd", "signal_prev", "signal", "rsi",
    )


# -- signals and positions --------------------------------------------------

def sma_position_frame(spark: SparkSession, base: str) -> DataFrame:
    df = ind.sma(series_bars(spark, base), "close", 5, "sma_5")
    df = ind.sma(df, "close", 21, "sma_21").filter(F.col("sma_5").isNotNull() & F.col("sma_21").isNotNull())
    return df.withColumn("position", sig.sma_position(F.col("sma_5"), F.col("sma_21")))


def sma_position_5_21(spark: SparkSession, base: str) -> DataFrame:
    return sma_position_frame(spark, base).select("symbol", "ts", "position")


def signal_points(spark: SparkSession, base: str) -> DataFrame:
    """Where a chart marks the crossover: side and close of every bar that the
    strategy is long or short on."""
    side = F.when(F.col("position") == 1, F.lit("buy")).otherwise(F.lit("sell"))
    return sma_position_frame(spark, base).select("symbol", "ts", side.alias("side"), F.col("close").alias("price"))


def ema_regime_signal(spark: SparkSession, base: str) -> DataFrame:
    df = ind.emas(series_bars(spark, base), {"ema_5": ("close", 5), "ema_21": ("close", 21)}, hide_warmup=True)
    return df.select("symbol", "ts", sig.regime_signal(F.col("ema_5"), F.col("ema_21")).alias("signal"))


def macd_cross_signal(spark: SparkSession, base: str) -> DataFrame:
    return sig.macd_cross(series_bars(spark, base), 12, 26, 9, out="signal").select("symbol", "ts", "signal")


def stochastic_signal_25_75(spark: SparkSession, base: str) -> DataFrame:
    return sig.stochastic_signals(series_bars(spark, base), 21, 5, 25.0, 75.0, out="signal").select(
        "symbol", "ts", "signal"
    )


def rsi_band_signal(spark: SparkSession, base: str) -> DataFrame:
    df = ind.rsi(series_bars(spark, base), 14)
    return df.select("symbol", "ts", sig.band_inside_signal(F.col("rsi"), 30.0, 70.0).alias("signal"))


def adx_gated_cross(spark: SparkSession, base: str) -> DataFrame:
    return sig.adx_gated_cross(series_bars(spark, base)).select("symbol", "ts", "signal")


def defensive_signal_frame(spark: SparkSession, base: str) -> DataFrame:
    return sig.defensive_signals(series_bars(spark, base))


def defensive_signals(spark: SparkSession, base: str) -> DataFrame:
    return defensive_signal_frame(spark, base).select("symbol", "ts", "signal")


def trend_signals(spark: SparkSession, base: str) -> DataFrame:
    return sig.trend_signals(series_bars(spark, base)).select("symbol", "ts", "signal")


def triple_confirmation(spark: SparkSession, base: str) -> DataFrame:
    df = ind.buffered_indicators(series_bars(spark, base))
    return sig.triple_confirmation(df, rsi_buy=60.0, rsi_sell=40.0, out="trade_signal").select(
        "symbol", "ts", F.col("trade_signal").alias("signal")
    )


def hold_position(spark: SparkSession, base: str) -> DataFrame:
    return sig.hold_position(defensive_signal_frame(spark, base)).select("symbol", "ts", "position")


def strategy_frame(spark: SparkSession, base: str) -> DataFrame:
    df = sma_position_frame(spark, base)
    w = series_window(SYMBOL)
    df = df.withColumn("log_ret", F.log(F.col("close") / F.lag("close").over(w)))
    return sig.strategy_return(df, "position", "log_ret")


def strategy_log_returns(spark: SparkSession, base: str) -> DataFrame:
    return strategy_frame(spark, base).select("symbol", "ts", "position", "log_ret", "strat_ret")


def drawdown_series(spark: SparkSession, base: str) -> DataFrame:
    df = returns.cumulative_sum(strategy_frame(spark, base), "strat_ret", "cum")
    w = running(series_window(SYMBOL))
    df = df.withColumn("peak", F.max("cum").over(w))
    return df.select(
        "symbol", "ts", "cum", "peak", (F.col("peak") - F.col("cum")).alias("drawdown"),
        F.exp("cum").alias("wealth"),
    )


# -- reports ----------------------------------------------------------------

def crossover_report(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: how a 5/21 SMA crossover did per symbol against holding the
    stock and against the broad index. Written as a report table."""
    bars = bars_src.clean_daily_bars(spark, base).select("symbol", "ts", "close")
    idx = checked_broadcast(index_closes(spark, base).select("ts", "index_close"))
    frame = reports.crossover_frame(bars, idx)
    return write_table(reports.crossover_report(frame), "crossover_report")


def return_metrics(spark: SparkSession, base: str) -> DataFrame:
    return reports.return_metrics(returns.simple_return(deduped_bars(spark, base))).select(
        "symbol", "n", "total_return", "annual_return", "annual_vol", "sharpe"
    )


def sortino_ratio(spark: SparkSession, base: str) -> DataFrame:
    return reports.sortino(returns.log_return(deduped_bars(spark, base)))


def beta_alpha_treynor(spark: SparkSession, base: str) -> DataFrame:
    """Both returns run from one date that the stock and the index share to the
    next, so that each pair spans the same days."""
    idx = index_closes(spark, base).filter(positive("index_close")).select("ts", "index_close")
    paired = series_bars(spark, base).select("symbol", "ts", "close").join(checked_broadcast(idx), "ts")
    w = series_window(SYMBOL)
    paired = paired.select(
        "symbol",
        F.log(F.col("close") / F.lag("close").over(w)).alias("stock"),
        F.log(F.col("index_close") / F.lag("index_close").over(w)).alias("index"),
    )
    return reports.beta_alpha_treynor(paired)


def exposure_days(spark: SparkSession, base: str) -> DataFrame:
    positions = sig.hold_position(defensive_signal_frame(spark, base))
    return reports.exposure_days(positions)


def signal_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.signal_counts(defensive_signal_frame(spark, base))


def split_by_date(spark: SparkSession, base: str, train=("2015-01-01", "2022-12-31"),
                  test=("2023-01-01", "2023-12-31")) -> DataFrame:
    """Train/test label by inclusive date ranges; returns within each part."""
    bars = bars_src.clean_daily_bars(spark, base)
    split = F.when(F.col("ts").between(F.lit(train[0]).cast("date"), F.lit(train[1]).cast("date")), "train").when(
        F.col("ts").between(F.lit(test[0]).cast("date"), F.lit(test[1]).cast("date")), "test"
    )
    df = bars.withColumn("split", split).filter(F.col("split").isNotNull())
    return returns.simple_return(df, keys=("symbol", "split")).select("symbol", "ts", "split", "ret")
