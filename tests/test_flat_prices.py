"""Indicators over a long stretch without price changes, against plain loops."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators import indicators as ind
from tests import reference_loops as loops

#: Made-up prices: 40 moving bars, then 1,300 equal ones.
CLOSES = [100.0 + ((i * 37) % 11 - 5) * 0.7 for i in range(40)] + [101.3] * 1300


@pytest.fixture(scope="module")
def bars(spark):
    day = dt.date(2000, 1, 1)
    rows = [("A", day + dt.timedelta(i), c + 0.5 * (i < 40), c - 0.5 * (i < 40), c) for i, c in enumerate(CLOSES)]
    return spark.createDataFrame(rows, "symbol string, ts date, high double, low double, close double")


def _column(df, name):
    return [row[name] for row in df.orderBy("ts").select(name).collect()]


def test_smoothed_gains_keep_their_ratio(bars):
    assert _column(ind.rsi(bars, 14), "rsi")[13:] == pytest.approx(loops.rsi(CLOSES, 14)[13:], rel=1e-8)


def test_directional_index_does_not_decay(bars):
    highs = [c + 0.5 * (i < 40) for i, c in enumerate(CLOSES)]
    lows = [c - 0.5 * (i < 40) for i, c in enumerate(CLOSES)]
    assert _column(ind.adx(bars, 5), "adx") == pytest.approx(loops.adx(highs, lows, CLOSES, 5), rel=1e-7)


def test_histogram_does_not_change_sign(bars):
    hist = _column(ind.macd(bars), "hist")
    crosses = [i for i in range(250, len(hist)) if hist[i - 1] * hist[i] < 0]
    assert not crosses
    assert hist == pytest.approx(loops.macd(CLOSES, 12, 26, 9)[2], abs=1e-9)
