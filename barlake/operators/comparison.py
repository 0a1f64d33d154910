"""Strategies side by side: technical signals on every symbol, and runs of a
portfolio under different rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import metrics as m
from barlake.functions.columns import Keys, running, safe_div, series_window
from barlake.operators import indicators as ind
from barlake.operators import signals as sig

SIGNALS = ("sma", "ema", "macd", "stochastic", "rsi", "adx", "defensive", "trend", "hold")


def all_signals(bars: DataFrame) -> DataFrame:
    """Every technical signal of every bar, one column each, and ``hold``, which
    is long throughout. The two consensus signals are put together from the
    columns they agree on, so each indicator is worked out once."""
    df = ind.sma(ind.sma(bars, "close", 5, "__fast"), "close", 21, "__slow")
    known = F.col("__fast").isNotNull() & F.col("__slow").isNotNull()
    df = df.withColumn("sma", F.when(known, sig.sma_position(F.col("__fast"), F.col("__slow"))).otherwise(0))
    df = ind.emas(df, {"__ema_fast": ("close", 5), "__ema_slow": ("close", 21)}, hide_warmup=True)
    df = df.withColumn("ema", sig.regime_signal(F.col("__ema_fast"), F.col("__ema_slow")))
    df = sig.macd_cross(df, 12, 26, 9, out="macd")
    df = sig.stochastic_signals(df, 21, 5, 25.0, 75.0, out="stochastic")
    df = ind.rsi(df, 14, out="__rsi").withColumn("rsi", sig.band_inside_signal(F.col("__rsi"), 30.0, 70.0))
    df = sig.adx_gated_cross(df, out="adx")
    return df.select(
        "symbol", "ts", "close", *SIGNALS[:6],
        sig.consensus([F.col("stochastic"), F.col("macd")]).alias("defensive"),
        sig.consensus([F.col("ema"), F.col("rsi"), F.col("adx")]).alias("trend"),
        F.lit(1).alias("hold"),
    )


def signal_scores(signals: DataFrame, names: Sequence[str] = SIGNALS, keys: Keys = ("symbol",), ts: str = "ts",
                  least_bars: int = 3) -> DataFrame:
    """What trading each signal column earned on each series of at least
    ``least_bars`` bars, best first (``place``).

    A signal is held until the next one that is not 0, and earns the return of
    the bars after its own. All signals are scored in the same sorted pass over
    a series; only their totals are turned into one row for each.
    """
    w = series_window(keys, ts)
    so_far = running(w)

    def step(suffix: str, value) -> dict[str, Column]:
        return {f"{n}__{suffix}": value(n) for n in names}

    df = signals.withColumns(
        {"__ret": F.col("close") / F.lag("close").over(w) - F.lit(1.0)}
        | step("held", lambda n: F.coalesce(F.last(F.when(F.col(n) != 0, F.col(n)), ignorenulls=True).over(so_far), F.lit(0)))
    )
    df = df.withColumns(step("before", lambda n: F.lag(f"{n}__held").over(w)))
    df = df.withColumns(step("earned", lambda n: F.col(f"{n}__before") * F.col("__ret")))
    df = df.withColumns(step("wealth", lambda n: F.product(F.lit(1.0) + F.col(f"{n}__earned")).over(so_far)))
    df = df.withColumns(step("peak", lambda n: F.max(f"{n}__wealth").over(so_far)))

    def score(n: str) -> Column:
        changed = F.col(f"{n}__held") != F.coalesce(f"{n}__before", F.lit(0))
        return F.struct(
            F.lit(n).alias("strategy"),
            m.compound_return(f"{n}__earned").alias("total_return"),
            m.per_bar_sharpe(f"{n}__earned").alias("sharpe"),
            F.max(F.lit(1.0) - safe_div(F.col(f"{n}__wealth"), F.col(f"{n}__peak"))).alias("max_drawdown"),
            F.count_if(changed).alias("changes"),
        )

    scores = df.groupBy(*keys).agg(F.count("*").alias("__bars"), F.array(*[score(n) for n in names]).alias("__scores"))
    scores = scores.where(F.col("__bars") >= least_bars).select(*keys, F.inline("__scores"))
    best_first = series_window(keys, [F.round("total_return", 9).desc(), F.col("strategy").asc()])
    return scores.withColumn("place", F.row_number().over(best_first))


def run_results(values: DataFrame, fills: DataFrame, capital: DataFrame, rf: float, run: str = "strategy",
                owner: str = "portfolio_id") -> DataFrame:
    """Results of each run of each portfolio from its daily ``value``, highest
    final value first (``place``). ``capital`` has what each portfolio started
    with. A figure that would divide by 0, or take a root of a negative number,
    is NULL."""
    keys = [owner, run]
    w = series_window(keys)
    daily = values.withColumns(
        {"__r": safe_div(F.col("value"), F.lag("value").over(w)) - F.lit(1.0), "__peak": F.max("value").over(running(w))}
    )
    results = daily.groupBy(*keys).agg(
        F.max_by("value", "ts").alias("final_value"),
        F.datediff(F.max("ts"), F.min("ts")).alias("__days"),
        m.annual_volatility("__r").alias("vol"),
        F.min(safe_div(F.col("value"), F.col("__peak")) - F.lit(1.0)).alias("max_drawdown"),
    )
    traded = fills.groupBy(*keys).agg(F.count_if(F.col("units") != 0).alias("fills"))
    growth = F.col("final_value") / F.col("capital")
    cagr = F.when((F.col("__days") > 0) & (growth >= 0), F.pow(growth, F.lit(365.25) / F.col("__days")) - F.lit(1.0))
    best_first = series_window([owner], [F.round("final_value", 2).desc(), F.col(run).asc()])
    return (
        results.join(traded, keys, "left")
        .join(capital.select(owner, "capital"), owner)
        .withColumn("cagr", cagr)
        .select(
            *keys,
            F.coalesce("fills", F.lit(0)).alias("fills"),
            "final_value",
            (F.lit(100.0) * (F.col("final_value") - F.col("capital")) / F.col("capital")).alias("total_return_pct"),
            "cagr",
            "vol",
            safe_div(F.col("cagr") - F.lit(rf), F.col("vol")).alias("sharpe"),
            "max_drawdown",
            F.row_number().over(best_first).alias("place"),
        )
    )
