"""Per-series performance and risk reports: one aggregation per report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import metrics as m
from barlake.functions.columns import Keys, running, safe_div, series_window
from barlake.operators import indicators as ind
from barlake.operators import signals as sig

SYMBOL = ("symbol",)


def crossover_frame(bars: DataFrame, index_close: DataFrame, fast: int = 5, slow: int = 21,
                    keys: Keys = SYMBOL) -> DataFrame:
    """Bars joined to the index close by date, with both SMAs, warm-up rows
    dropped, the crossover position and the stock, index and strategy log
    returns of the kept rows, plus cumulative return and drawdown."""
    df = bars.join(index_close, "ts", "inner")
    df = ind.sma(df, "close", fast, "sma_fast", keys)
    df = ind.sma(df, "close", slow, "sma_slow", keys)
    df = df.filter(F.col("sma_fast").isNotNull() & F.col("sma_slow").isNotNull())
    df = df.withColumn("position", sig.sma_position(F.col("sma_fast"), F.col("sma_slow")))
    w = series_window(keys)
    df = (
        df.withColumn("stock", F.log(F.col("close") / F.lag("close").over(w)))
        .withColumn("index", F.log(F.col("index_close") / F.lag("index_close").over(w)))
        .withColumn("strat", F.lag("position").over(w) * F.col("stock"))
    )
    wr = running(w)
    df = df.withColumn("cum", F.when(F.col("strat").isNotNull(), F.sum("strat").over(wr)))
    return df.withColumn("drawdown", F.max("cum").over(wr) - F.col("cum"))


def crossover_report(frame: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Return, volatility and Sharpe of stock, strategy and index, with the
    strategy's drawdown, Calmar, beta, tracking error and information ratio."""
    active = F.col("strat") - F.col("index")
    aggs = []
    for name in ("stock", "strat", "index"):
        aggs += [
            m.log_mean_annual_return(name).alias(f"{name}_return"),
            m.log_annual_volatility(name).alias(f"{name}_vol"),
        ]
    aggs += [
        F.max("drawdown").alias("max_drawdown"),
        m.beta("strat", "index").alias("beta"),
        F.stddev_samp(active).alias("tracking_error"),
        F.avg(active).alias("__active_mean"),
    ]
    out = frame.groupBy(*keys).agg(*aggs)
    for name in ("stock", "strat", "index"):
        out = out.withColumn(f"{name}_sharpe", safe_div(F.col(f"{name}_return"), F.col(f"{name}_vol")))
    return out.select(
        *keys,
        "stock_return", "stock_vol", "stock_sharpe",
        "strat_return", "strat_vol", "strat_sharpe",
        "index_return", "index_vol", "index_sharpe",
        "max_drawdown",
        safe_div(F.col("strat_return"), F.col("max_drawdown")).alias("calmar"),
        "beta",
        "tracking_error",
        (safe_div(F.col("__active_mean"), F.col("tracking_error")) * F.sqrt(F.lit(252.0))).alias(
            "information_ratio"
        ),
    )


def return_metrics(returns: DataFrame, ret: str = "ret", keys: Keys = SYMBOL,
                   periods: int = m.PERIODS_PER_YEAR) -> DataFrame:
    """Compound and geometric annual return, volatility and Sharpe (rf 0)."""
    out = returns.groupBy(*keys).agg(
        F.count(ret).alias("n"),
        m.compound_return(ret).alias("total_return"),
        m.geometric_annual_return(ret, periods).alias("annual_return"),
        m.annual_volatility(ret, periods).alias("annual_vol"),
    )
    return out.filter(F.col("n") >= 2).withColumn(
        "sharpe", safe_div(F.col("annual_return"), F.col("annual_vol"))
    )


def sortino(returns: DataFrame, log_ret: str = "log_ret", keys: Keys = SYMBOL) -> DataFrame:
    """Annual log-mean return over the semi-deviation counting every row."""
    return returns.groupBy(*keys).agg(
        safe_div(m.log_mean_annual_return(log_ret), m.semi_deviation(log_ret)).alias("sortino")
    )


def beta_alpha_treynor(paired: DataFrame, stock: str = "stock", market: str = "index",
                       keys: Keys = SYMBOL) -> DataFrame:
    """Beta to the market, Jensen alpha (rf 0) and Treynor ratio."""
    out = paired.groupBy(*keys).agg(
        m.beta(stock, market).alias("beta"),
        m.log_mean_annual_return(stock).alias("__ann_stock"),
        m.log_mean_annual_return(market).alias("__ann_index"),
    )
    return out.select(
        *keys,
        "beta",
        (F.col("__ann_stock") - F.col("beta") * F.col("__ann_index")).alias("alpha"),
        safe_div(F.col("__ann_stock"), F.col("beta")).alias("treynor"),
    )


def exposure_days(positions: DataFrame, position: str = "position", keys: Keys = SYMBOL) -> DataFrame:
    return positions.groupBy(*keys).agg(
        F.count_if(F.col(position) == 1).alias("long_days"),
        F.count_if(F.col(position) == -1).alias("short_days"),
        F.count_if(F.col(position) == 0).alias("flat_days"),
    )


def signal_counts(signals: DataFrame, signal: str = "signal", keys: Keys = SYMBOL) -> DataFrame:
    return signals.groupBy(*keys, signal).agg(F.count(F.lit(1)).alias("n"))


def trade_log(events: DataFrame, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """One trade per non-zero signal: entry at the previous close, exit at this
    close, P&L ``signal * (exit - entry)``. This logs the move into the signal
    bar, which a real fill could not capture (look-ahead kept on purpose)."""
    w = series_window(keys, ts)
    return (
        events.withColumn("entry", F.lag("close").over(w))
        .filter(F.col("signal") != 0)
        .select(
            *keys,
            ts,
            F.when(F.col("signal") == 1, F.lit("buy")).otherwise(F.lit("sell")).alias("action"),
            "entry",
            F.col("close").alias("exit"),
            (F.col("signal") * (F.col("close") - F.col("entry"))).alias("pnl"),
        )
    )


def trade_stats(trades: DataFrame, group: Sequence[str] = ("symbol",), pnl: str = "pnl") -> DataFrame:
    """Trade count, win rate, average win and average loss per group and for
    all trades pooled (group columns NULL). Zero P&L is a loss; an empty set
    gives 0."""
    win = F.col(pnl) > 0
    cube = trades.rollup(*group).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(win).alias("__wins"),
        F.avg(F.when(win, F.col(pnl))).alias("avg_win"),
        F.avg(F.when(~win, F.col(pnl))).alias("avg_loss"),
        F.grouping_id().alias("__level"),
    )
    # rollup also yields partial prefixes when several group columns are
    # given; keep the full grouping and the grand total only
    full = 0
    total = (1 << len(group)) - 1
    return cube.filter(F.col("__level").isin(full, total)).select(
        *group,
        "trades",
        F.coalesce(safe_div(F.col("__wins").cast("double"), F.col("trades").cast("double")), F.lit(0.0)).alias(
            "win_rate"
        ),
        F.coalesce("avg_win", F.lit(0.0)).alias("avg_win"),
        F.coalesce("avg_loss", F.lit(0.0)).alias("avg_loss"),
    )


def describe(df: DataFrame, cols: Sequence[str], keys: Keys = SYMBOL) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    each column per series (exact percentiles with linear interpolation)."""
    long = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("kv"),
    ).select(*keys, "kv.column", "kv.v")
    return long.groupBy(*keys, "column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", 0.25).alias("q25"),
        F.percentile("v", 0.5).alias("q50"),
        F.percentile("v", 0.75).alias("q75"),
        F.max("v").alias("max"),
    )


def edge_rows(df: DataFrame, n: int = 5, keys: Keys = SYMBOL, ts: str = "ts",
              cols: Sequence[str] = ("close",)) -> DataFrame:
    """First and last ``n`` rows of each series, with the 1-based position
    from that end. A top-n per key, so Spark keeps only ``n`` rows per key
    before the window (group limit)."""
    head = Window.partitionBy(*keys).orderBy(F.col(ts).asc())
    tail = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    firsts = df.withColumn("pos", F.row_number().over(head)).filter(F.col("pos") <= n).withColumn(
        "end", F.lit("head")
    )
    lasts = df.withColumn("pos", F.row_number().over(tail)).filter(F.col("pos") <= n).withColumn(
        "end", F.lit("tail")
    )
    return firsts.unionByName(lasts).select(*keys, "end", F.col("pos").cast("int"), ts, *cols)
