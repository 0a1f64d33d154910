"""Late ticks and live trades on cases worked out by hand. All prices are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators import corrections
from barlake.operators.live_trades import in_dollars, signal_trades
from barlake.operators.resample import BAR_COLUMNS, resample_ohlcv
from barlake.plans import feeds
from barlake.session import output_path
from tests.compare import assert_same_rows

NOON = dt.datetime(2024, 1, 1, 12)
TICKS = "tick_id long, symbol string, ts timestamp, price double, size long, received_at timestamp"


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_late_ticks_revise_or_add_bars_and_can_be_merged_again(spark):
    rows = [(1, "X", at(0.1), 10.0, 1, at(0.2)), (2, "X", at(0.2), 12.0, 1, at(6)),  # just in time
            (3, "X", at(0.5), 9.0, 1, at(6.1)), (4, "X", at(3), 5.0, None, at(30)), (5, "X", at(7), 8.0, 1, at(7))]
    ticks = spark.createDataFrame(rows, TICKS)
    published = resample_ohlcv(ticks.where(~corrections.is_late("1 minute", "5 minutes")), "1 minute")
    late = corrections.late_bars(ticks)
    revised, added = corrections.corrections(late, published).orderBy("ts").collect()
    assert (revised.kind, revised.published_close, revised.close, revised.low) == ("revised", 12.0, 9.0, 9.0)
    assert (revised.trades, revised.late_trades) == (3, 1)
    assert (added.kind, added.published_close, added.close, added.volume) == ("added", None, 5.0, 0)
    once = corrections.corrected(published, late)
    want = resample_ohlcv(ticks, "1 minute").toPandas()
    assert_same_rows(once.toPandas(), want)
    assert_same_rows(corrections.corrected(once, late).toPandas(), want)


def test_the_stored_bars_equal_those_of_all_ticks_afterwards(spark, odd):
    feeds.late_tick_corrections(spark, odd)
    stored = spark.read.parquet(output_path(spark, "minute_bars")).select(*BAR_COLUMNS)
    assert_same_rows(stored.toPandas(), feeds.tick_bars_1m(spark, odd).toPandas())


def test_trades_turn_with_the_signal_and_pay_in_dollars(spark):
    candles = [("JP225_JPY", at(i), c, s) for i, (c, s) in enumerate([(9030.0, -1), (9010.0, -1), (9000.0, 1), (9001.0, 0)])]
    candles += [("AU200_AUD", at(5), 10.0, 1), ("ODD_XXX", at(5), 1.0, 1), ("QUIET", at(5), 1.0, 0)]
    trades = signal_trades(spark.createDataFrame(candles, "instrument string, ts timestamp, close double, signal int"))
    listed = spark.createDataFrame([("JP225_JPY", "JPY"), ("AU200_AUD", "AUD")], "symbol string, quote_currency string")
    ticks = [(1, "USD_JPY", at(-90), 140.0), (2, "USD_JPY", at(2), 149.0), (3, "USD_JPY", at(2), 150.0),
             (4, "USD_JPY", at(2.5), 170.0), (5, "AUD_USD", at(9), 0.7), (6, "USD_AUD", at(1), 1.5)]
    ticks = spark.createDataFrame([(i, s, t, p, 1, t) for i, s, t, p in ticks], TICKS)
    found = {(r.instrument, r.trade_no): r for r in in_dollars(trades, listed, ticks).collect()}
    assert set(found) == {("JP225_JPY", 1), ("JP225_JPY", 2), ("AU200_AUD", 1), ("ODD_XXX", 1)}
    short, long = found["JP225_JPY", 1], found["JP225_JPY", 2]
    assert (short.units, short.reason, short.closed_at) == (-5000, "reversal", at(2))
    assert short.pnl_usd == pytest.approx(1000.0)
    assert (long.units, long.reason, long.closed_at) == (5000, "session_end", at(3))
    assert long.pnl_usd == pytest.approx(5000 / 170)
    # the first pair's only tick comes later, and the other pair does not stand in for it
    assert found["AU200_AUD", 1].usd_rate is None
    assert found["ODD_XXX", 1].currency is None and found["ODD_XXX", 1].pnl_usd is None
