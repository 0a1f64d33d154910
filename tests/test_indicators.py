"""Indicators against plain sequential loops and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators import returns, signals
from barlake.plans import market
from tests import reference_loops as rl
from tests.compare import isclose


def series(spark, values, symbol="A", start=dt.date(2020, 1, 1), extra=None):
    rows = []
    for i, v in enumerate(values):
        row = {"symbol": symbol, "ts": start + dt.timedelta(days=i), "close": v}
        if extra:
            row.update({k: extra[k][i] for k in extra})
        rows.append(row)
    return spark.createDataFrame(rows)


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_simple_return_fills_gaps(spark):
    df = series(spark, [1.0, 2.0, None, 4.0])
    assert column(returns.simple_return(df), "ret") == [None, 1.0, 0.0, 1.0]


def test_sma_needs_a_full_window(spark):
    df = series(spark, [1.0, 2.0, None, 4.0])
    assert column(ind.sma(df, "close", 2, "s"), "s") == [None, 1.5, None, None]


def test_ema_span_3(spark):
    df = series(spark, [1.0, 2.0, 3.0, 4.0])
    got = column(ind.emas(df, {"e": ("close", 3)}), "e")
    assert all(isclose(a, b) for a, b in zip(got, [1.0, 1.5, 2.25, 3.125]))


def test_stochastic_flat_window_is_null(spark):
    df = series(spark, [1.0, 3.0, 2.0, 2.0, 2.0])
    assert column(ind.stochastic(df, 3, 1), "k") == [None, None, 50.0, 0.0, None]


def test_rsi_n2(spark):
    df = series(spark, [1.0, 2.0, 1.0])
    got = column(ind.rsi(df, 2), "rsi")
    assert got[0] is None and isclose(got[1], 100.0) and isclose(got[2], 100 / 3, 1e-6)


def test_cross_signal_needs_a_strict_cross(spark):
    df = series(spark, [-1.0, 1.0, 0.0, -1.0, 1.0, -1.0])
    assert column(signals.cross_signal(df, "close"), "signal") == [0, 1, 0, 0, 1, -1]


def test_rsi_band_signal(spark):
    df = series(spark, [None, 29.0, 30.0, 70.0, 71.0])
    got = column(df.withColumn("s", signals.band_inside_signal(F.col("close"), 30, 70)), "s")
    assert got == [0, -1, 1, 1, -1]


def test_hold_position_carries_last_non_zero(spark):
    df = series(spark, [0.0, 1.0, 0.0, -1.0, 0.0]).withColumn("signal", F.col("close").cast("int"))
    assert column(signals.hold_position(df), "position") == [0, 1, 1, -1, -1]


def test_tie_is_short(spark):
    df = series(spark, [10.0] * 30)
    df = ind.sma(ind.sma(df, "close", 5, "f"), "close", 21, "s").filter(F.col("s").isNotNull())
    got = column(df.withColumn("p", signals.sma_position(F.col("f"), F.col("s"))), "p")
    assert set(got) == {-1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recurrences_match_sequential_loops(spark, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    bars = market.series_bars(spark, base).toPandas().sort_values(["symbol", "ts"])
    got = {
        n: getattr(market, n)(spark, base).toPandas().sort_values(["symbol", "ts"])
        for n in ["ema_5_21", "macd_12_26_9", "rsi_14", "adx_5"]
    }
    checked = 0
    for sym, g in bars.groupby("symbol"):
        closes = g.close.tolist()
        line, sig, hist = rl.macd(closes, 12, 26, 9)
        want = {
            ("ema_5_21", "ema_5"): rl.ema(closes, 5, True),
            ("ema_5_21", "ema_21"): rl.ema(closes, 21, True),
            ("macd_12_26_9", "macd"): line,
            ("macd_12_26_9", "signal"): sig,
            ("macd_12_26_9", "hist"): hist,
            ("rsi_14", "rsi"): rl.rsi(closes, 14),
            ("adx_5", "adx"): rl.adx(g.high.tolist(), g.low.tolist(), closes, 5),
        }
        for (query, col), expected in want.items():
            frame = got[query]
            values = frame[frame.symbol == sym][col].tolist()
            values = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in values]
            assert len(values) == len(expected)
            for a, b in zip(values, expected):
                assert rl.close_enough(a, b, 1e-8, 1e-8), (query, col, sym, a, b)
                checked += 1
    assert checked > 1000


def test_buffered_indicators_match_restarted_loops(spark, sf001):
    got = market.buffered_indicators(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    bars = market.series_bars(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        closes = g.close.tolist()
        rows = got[got.symbol == sym].reset_index(drop=True)
        assert len(rows) == len(closes) - 29
        for j in (0, len(rows) // 2, len(rows) - 1):
            buf = closes[j:j + 30]
            line, sig, _ = rl.macd(buf, 12, 26, 9)
            assert rl.close_enough(rows.macd[j], line[-1], 1e-9, 1e-9)
            assert rl.close_enough(rows.signal_prev[j], sig[-2], 1e-9, 1e-9)
            assert rl.close_enough(rows.rsi[j], rl.rsi(buf, 14)[-1], 1e-9, 1e-9)
            assert rl.close_enough(rows.sma_slow[j], sum(buf[-21:]) / 21, 1e-12, 1e-12)


def test_long_series_blocks(spark):
    """A series longer than several scan blocks matches the loop."""
    values = [100 + math.sin(i / 7.0) * 5 + i * 0.01 for i in range(3000)]
    df = series(spark, values)
    got = column(ind.emas(df, {"e": ("close", 26)}), "e")
    want = rl.ema(values, 26)
    assert all(rl.close_enough(a, b, 1e-10, 1e-10) for a, b in zip(got, want))


def test_buffer_values_cover_a_whole_series_at_once():
    weights, rng = ind.buffer_weights(30), np.random.default_rng(3)
    closes = np.append(100 + rng.normal(size=70).cumsum(), [90.0] * 31)
    together = ind.buffer_values(closes, weights)
    for i in range(len(closes) - 29):
        alone = ind.buffer_values(closes[i : i + 30], weights)
        assert all(len(together[k]) == 72 and together[k][i] == alone[k][0] for k in ind.BUFFER_OUTPUTS)
    assert together["rsi"][-1] == 100.0
