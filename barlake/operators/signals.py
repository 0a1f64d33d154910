"""Signals (+1 buy, -1 sell, 0 none) and positions derived from indicators.

A NULL input gives 0. Crosses compare a series with its own previous row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import Keys, compare, running, series_window, signal_from
from barlake.operators import indicators as ind

SYMBOL = ("symbol",)


def sma_position(fast: Column, slow: Column, digits: int = 9) -> Column:
    """+1 when the fast average is above the slow one, otherwise -1: a tie is
    short. The difference is rounded to ``digits`` so float noise is a tie."""
    return F.when(F.round(fast - slow, digits) > 0, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def regime_signal(fast: Column, slow: Column) -> Column:
    """+1 above, -1 below, 0 on a tie or a NULL side."""
    return compare(fast, slow)


def cross_signal(df: DataFrame, diff: str, out: str = "signal", keys: Keys = SYMBOL,
                 ts: str = "ts") -> DataFrame:
    """+1 when ``diff`` goes from below 0 to above 0, -1 for the reverse.
    Touching exactly 0 is no cross; the first row is 0."""
    prev = F.lag(diff).over(series_window(keys, ts))
    cur = F.col(diff)
    return df.withColumn(out, signal_from((prev < 0) & (cur > 0), (prev > 0) & (cur < 0)))


def band_exit_signal(x: Column, low: float, high: float) -> Column:
    """+1 below ``low``, -1 above ``high`` (stochastic oversold/overbought)."""
    return signal_from(x < low, x > high)


def band_inside_signal(x: Column, low: float, high: float) -> Column:
    """+1 inside the inclusive band, -1 outside it, 0 when NULL."""
    return F.when(x.isNull(), F.lit(0)).when(x.between(low, high), F.lit(1)).otherwise(F.lit(-1)).cast("int")


def consensus(cols: Sequence[Column]) -> Column:
    """The shared value when all inputs agree, otherwise 0."""
    return F.when(F.least(*cols) == F.greatest(*cols), cols[0]).otherwise(F.lit(0)).cast("int")


def hold_position(df: DataFrame, signal: str = "signal", out: str = "position",
                  initial: int = 0, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Carry the last non-zero signal forward; a sell goes short, not flat."""
    w = running(series_window(keys, ts))
    last = F.last(F.when(F.col(signal) != 0, F.col(signal)), ignorenulls=True).over(w)
    return df.withColumn(out, F.coalesce(last, F.lit(initial)).cast("int"))


def strategy_return(df: DataFrame, position: str, ret: str, out: str = "strat_ret",
                    keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """The previous row's position times this row's return."""
    prev = F.lag(position).over(series_window(keys, ts))
    return df.withColumn(out, prev * F.col(ret))


def stochastic_signals(df: DataFrame, k: int = 21, d: int = 5, low: float = 25.0,
                       high: float = 75.0, keys: Keys = SYMBOL, ts: str = "ts",
                       out: str = "stoch_signal") -> DataFrame:
    df = ind.stochastic(df, k, d, keys=keys, ts=ts, k_out="__k", d_out="__d")
    return df.withColumn(out, band_exit_signal(F.col("__d"), low, high)).drop("__k", "__d")


def macd_cross(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
               keys: Keys = SYMBOL, ts: str = "ts", out: str = "macd_signal") -> DataFrame:
    df = ind.macd(df, fast, slow, signal, keys=keys, ts=ts, names=("__line", "__sig", "__hist"))
    return cross_signal(df, "__hist", out, keys, ts).drop("__line", "__sig", "__hist")


def defensive_signals(df: DataFrame, k: int = 21, d: int = 5, low: float = 25.0, high: float = 75.0,
                      macd_spans: tuple[int, int, int] = (12, 26, 9), keys: Keys = SYMBOL,
                      ts: str = "ts", out: str = "signal") -> DataFrame:
    """Consensus of the stochastic band exit and the MACD histogram cross."""
    df = stochastic_signals(df, k, d, low, high, keys, ts, "__s1")
    df = macd_cross(df, *macd_spans, keys=keys, ts=ts, out="__s2")
    return df.withColumn(out, consensus([F.col("__s1"), F.col("__s2")])).drop("__s1", "__s2")


def adx_gated_cross(df: DataFrame, spans: tuple[int, int, int] = (7, 21, 4), adx_n: int = 5,
                    threshold: float = 25.0, keys: Keys = SYMBOL, ts: str = "ts",
                    out: str = "signal") -> DataFrame:
    """MACD histogram cross kept only where ADX exceeds ``threshold``."""
    df = macd_cross(df, *spans, keys=keys, ts=ts, out="__cross")
    df = ind.adx(df, adx_n, keys=keys, ts=ts, out="__adx")
    return df.withColumn(
        out, F.when(F.col("__adx") > threshold, F.col("__cross")).otherwise(F.lit(0)).cast("int")
    ).drop("__cross", "__adx")


def trend_signals(df: DataFrame, ema_spans: tuple[int, int] = (5, 21), rsi_n: int = 14,
                  rsi_band: tuple[float, float] = (30.0, 70.0),
                  macd_spans: tuple[int, int, int] = (7, 21, 4), adx_n: int = 5,
                  adx_threshold: float = 25.0, keys: Keys = SYMBOL, ts: str = "ts",
                  out: str = "signal") -> DataFrame:
    """Consensus of the EMA regime, the RSI band and the ADX-gated MACD cross."""
    f, s = ema_spans
    df = ind.emas(df, {"__ef": ("close", f), "__es": ("close", s)}, keys, ts, hide_warmup=True)
    df = df.withColumn("__s1", regime_signal(F.col("__ef"), F.col("__es")))
    df = ind.rsi(df, rsi_n, keys=keys, ts=ts, out="__rsi")
    df = df.withColumn("__s2", band_inside_signal(F.col("__rsi"), *rsi_band))
    df = adx_gated_cross(df, macd_spans, adx_n, adx_threshold, keys, ts, "__s3")
    return df.withColumn(out, consensus([F.col("__s1"), F.col("__s2"), F.col("__s3")])).drop(
        "__ef", "__es", "__s1", "__rsi", "__s2", "__s3"
    )


def triple_confirmation(df: DataFrame, rsi_buy: float = 30.0, rsi_sell: float = 70.0,
                        macd_rule: str = "cross", out: str = "signal") -> DataFrame:
    """Live rule over buffered indicators: buy on SMA and MACD up-crosses with
    RSI below ``rsi_buy``; sell on both down-crosses with RSI above
    ``rsi_sell``; buy is checked first.

    ``macd_rule="literal"`` compares the MACD line with the previous bar's
    signal value (a looser test some live rules use); the default is a true
    cross of line and signal.
    """
    sfp, sf, ssp, ss = (F.col(c) for c in ("sma_fast_prev", "sma_fast", "sma_slow_prev", "sma_slow"))
    mp, m, gp, g = (F.col(c) for c in ("macd_prev", "macd", "signal_prev", "signal"))
    if macd_rule == "cross":
        macd_up, macd_down = (mp < gp) & (m > g), (mp > gp) & (m < g)
    elif macd_rule == "literal":
        macd_up, macd_down = (m < gp) & (mp > gp), (m > gp) & (mp < gp)
    else:
        raise ValueError(f"unknown macd_rule {macd_rule!r}")
    buy = (sfp < ssp) & (sf > ss) & macd_up & (F.col("rsi") < rsi_buy)
    sell = (sfp > ssp) & (sf < ss) & macd_down & (F.col("rsi") > rsi_sell)
    return df.withColumn(out, signal_from(buy, sell))
