"""Strategy comparisons on series worked out by hand. All prices are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators.comparison import run_results, signal_scores

DAY = dt.date(2024, 1, 1)


def days(n):
    return [DAY + dt.timedelta(days=i) for i in range(n)]


def test_a_signal_is_held_and_earns_the_bars_after_its_own(spark):
    closes, turn = [100.0, 110.0, 99.0, 99.0], [0, 1, 0, -1]
    rows = [("X", d, c, t, 1, 0) for d, c, t in zip(days(4), closes, turn)]
    rows += [("short", d, 1.0, 1, 1, 0) for d in days(2)]
    signals = spark.createDataFrame(rows, "symbol string, ts date, close double, turn int, hold int, never int")
    found = {r.strategy: r for r in signal_scores(signals, ["turn", "hold", "never"]).collect()}
    assert {r.symbol for r in found.values()} == {"X"}
    assert found["turn"].total_return == pytest.approx(-0.1) and found["turn"].changes == 2
    assert found["hold"].total_return == pytest.approx(-0.01) and found["hold"].max_drawdown == pytest.approx(0.1)
    never = found["never"]
    assert (never.total_return, never.sharpe, never.max_drawdown, never.changes) == (0.0, 0.0, 0.0, 0)
    assert [found[n].place for n in ("never", "hold", "turn")] == [1, 2, 3]


def test_runs_are_placed_by_final_value_to_the_cent(spark):
    values = {"b": [100.0, 50.0, 110.001], "a": [100.0, 120.0, 110.004], "c": [100.0, 0.0, -5.0]}
    rows = [("p", name, d, v) for name, vs in values.items() for d, v in zip(days(3), vs)]
    values = spark.createDataFrame(rows + [("one day", "a", DAY, 7.0)], "portfolio_id string, strategy string, ts date, value double")
    fills = spark.createDataFrame([("p", "a", 3), ("p", "a", -3), ("p", "b", 0)], "portfolio_id string, strategy string, units long")
    capital = spark.createDataFrame([("p", 100.0), ("one day", 7.0)], "portfolio_id string, capital double")
    found = {(r.portfolio_id, r.strategy): r for r in run_results(values, fills, capital, 0.02).collect()}
    assert [found["p", s].place for s in "abc"] == [1, 2, 3]
    assert [found["p", s].fills for s in "abc"] == [2, 0, 0]
    assert found["p", "b"].max_drawdown == pytest.approx(-0.5)
    assert found["p", "a"].cagr == pytest.approx(1.10004 ** (365.25 / 2) - 1)
    assert found["p", "c"].cagr is None and found["p", "c"].sharpe is None
    assert found["one day", "a"].cagr is None and found["one day", "a"].vol is None
