"""Closed trades and long/short accounts on cases worked out by hand. All fills
are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from barlake.functions.asof import with_latest
from barlake.operators.long_short import account_risk, account_values, fixed_size_fills, fixed_size_result
from barlake.operators.trades import closed_trades

DAY = dt.datetime(2024, 1, 1)
FILLS = "fill_id long, account_id string, symbol string, ts timestamp, seq int, units long, price double"


def test_a_fill_across_zero_closes_one_trade_and_opens_the_next(spark):
    rows = [(1, "a", "X", DAY, 0, 10, 100.0), (2, "a", "X", DAY + dt.timedelta(days=1), 0, -15, 110.0),
            (3, "a", "X", DAY + dt.timedelta(days=2), 0, 5, 100.0), (4, "a", "Y", DAY, 0, 1, 1.0)]
    found = closed_trades(spark.createDataFrame(rows, FILLS)).orderBy("trade_no").collect()
    assert [(r.symbol, r.trade_no, r.side, r.units) for r in found] == [("X", 1, "long", 10), ("X", 2, "short", 5)]
    assert [r.pnl for r in found] == pytest.approx([79.0, 50 - 5.5 - 5])
    assert [r.opened_at for r in found] == [DAY, DAY + dt.timedelta(days=1)]
    assert [r.closed_at for r in found] == [DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)]


def stepped(rows):
    """Trades found one fill at a time."""
    trades, books = [], {}
    for _, account, symbol, ts, _, units, price in sorted(rows, key=lambda r: (r[3], r[4], r[0])):
        book = books.setdefault((account, symbol), {"held": 0, "n": 0})
        while units:
            if not book["held"]:
                book |= {"n": book["n"] + 1, "side": 1 if units > 0 else -1, "units": 0, "pnl": 0.0, "at": ts}
            part = units if book["held"] * units >= 0 or abs(units) <= abs(book["held"]) else -book["held"]
            book["held"] += part
            book["units"] += max(part * book["side"], 0)
            book["pnl"] += -part * price - abs(part) * price * 0.01
            units -= part
            if not book["held"]:
                side = "long" if book["side"] > 0 else "short"
                trades.append((account, symbol, book["n"], side, book["units"], book["at"], ts, round(book["pnl"], 6)))
    return sorted(trades)


def test_trades_of_a_busy_account_equal_single_steps(spark):
    rng = random.Random(8)
    rows = [
        (i, rng.choice("aaaab"), rng.choice("XY"), DAY + dt.timedelta(minutes=rng.randrange(6000)), rng.randrange(2),
         rng.choice([-7, -3, -2, -1, 1, 2, 3, 7]), float(rng.randrange(50, 150)))
        for i in range(1500)
    ]
    found = closed_trades(spark.createDataFrame(rows, FILLS).repartition(5)).collect()
    assert sorted((*r[:7], round(r.pnl, 6)) for r in found) == stepped(rows)


def test_latest_state_is_carried_forward(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 5), ("a", 9), ("b", 5)], "k string, ts int")
    states = spark.createDataFrame([("a", 2, 20), ("a", 5, None), ("c", 1, 1)], "k string, ts int, v int")
    found = {(r.k, r.ts): r.latest and r.latest.v for r in with_latest(rows, states, ["k"]).collect()}
    assert found == {("a", 1): None, ("a", 5): None, ("a", 9): None, ("b", 5): None}
    states = spark.createDataFrame([("a", 2, 20), ("a", 6, 60)], "k string, ts int, v int")
    found = {(r.k, r.ts): r.latest and r.latest.v for r in with_latest(rows, states, ["k"]).collect()}
    assert found == {("a", 1): None, ("a", 5): 20, ("a", 9): 60, ("b", 5): None}


def bars(spark, closes):
    days = [(s, dt.date(2024, 1, 1 + i), float(c)) for s, prices in closes.items() for i, c in enumerate(prices)]
    return spark.createDataFrame(days, "symbol string, ts date, close double")


def test_fixed_sizes_ignore_cash(spark):
    orders = [("X", dt.date(2024, 1, 1), 1, 100.0), ("X", dt.date(2024, 1, 2), -1, 110.0)]
    fills = fixed_size_fills(spark.createDataFrame(orders, "symbol string, ts date, side int, price double"))
    found = {(r.symbol, r.sizing): r for r in fixed_size_result(fills, bars(spark, {"X": [100, 110, 105], "Z": [1]})).collect()}
    assert (found["X", "units"].final_capital, found["X", "units"].trades) == (pytest.approx(11_180), 4)
    amount = 10_000 - 50 * 101 + 50 * 110 * 0.99 + 45 * 110 * 0.99 - 45 * 105
    assert found["X", "amount"].final_capital == pytest.approx(amount)
    assert (found["Z", "units"].final_capital, found["Z", "units"].return_pct, found["Z", "units"].trades) == (10_000, 0, 1)


def test_risk_of_an_account_that_never_trades_is_nothing(spark):
    fills = [("X", dt.date(2024, 1, 2), 0, 10, 100.0, 9_000.0, 1)]
    fills = spark.createDataFrame(fills, "symbol string, ts date, seq long, units long, price double, cash double, trades long")
    prices = bars(spark, {"X": [100, 100, 50, 200], "Idle": [5, 6, 7, 8], "New": [1, 2]})
    values = account_values(fills, prices)
    assert [r.value for r in values.filter("symbol = 'X'").orderBy("ts").collect()] == [10_000, 9_500, 11_000]
    found = {r.symbol: r for r in account_risk(values, prices).collect()}
    assert found["X"].annual_return == pytest.approx(1.1**126 - 1) and found["X"].max_drawdown == 0
    assert tuple(found["Idle"])[1:] == (0, 0, None, 0, None)
    assert tuple(found["New"])[1:] == (None,) * 5
