"""Orders, fills and ledgers on small hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from barlake.operators import trading
from barlake.operators.reports import trade_stats
from tests.compare import isclose

D = dt.date(2020, 1, 1)


def day(i):
    return D + dt.timedelta(days=i)


def test_reversal_fills_and_ledger(spark):
    # capital 1,000, fee 1%: long at 100, then short at 110
    orders = spark.createDataFrame(
        [("A", day(0), 1, 100.0), ("A", day(1), -1, 110.0)], "symbol string, ts date, side int, price double"
    )
    fills = trading.reversal_fills(orders, capital=1000.0, fee=0.01).orderBy("ts", "seq").collect()
    assert [f.units for f in fills] == [10, -10, -9]
    assert all(isclose(f.cash, c) for f, c in zip(fills, [-10.0, 1079.0, 2059.1]))


def test_rotation_roles_by_policy(spark):
    priced = spark.createDataFrame(
        [("P", s, day(i), 10.0, 10.0) for s in "ABC" for i in range(3)],
        "portfolio_id string, symbol string, ts date, open double, close double",
    )
    starts = spark.createDataFrame([("P", day(0), 3)], "portfolio_id string, start date, members int")

    def roles(signal_b, policy):
        sigs = spark.createDataFrame(
            [("A", day(1), -1), ("B", day(1), signal_b), ("C", day(1), 0)]
            + [(s, day(i), 0) for s in "ABC" for i in (0, 2)],
            "symbol string, ts date, signal int",
        )
        out = trading.rotation_orders(priced, sigs, starts, policy).filter("ts = date'2020-01-03'")
        return {r.symbol: r.role for r in out.collect()}

    # A sells, B and C have no signal
    assert roles(0, "signal_only") == {"A": "sell"}
    assert roles(0, "signal_else_rest") == {"A": "sell", "B": "buy", "C": "buy"}
    # A sells, B buys, C has no signal
    assert roles(1, "all_rest") == {"A": "sell", "B": "buy", "C": "buy"}
    assert roles(1, "signal_else_rest") == {"A": "sell", "B": "buy"}


def test_initial_holdings_round_half_even(spark):
    priced = spark.createDataFrame(
        [("P", "A", day(0), 80000.0, 1.0), ("P", "B", day(0), 160000.0 / 3, 1.0)],
        "portfolio_id string, symbol string, ts date, open double, close double",
    )
    starts = trading.start_dates(priced)
    got = {r.symbol: r.shares for r in trading.initial_holdings(priced, starts, 200_000.0).collect()}
    assert got == {"A": 2, "B": 4}


def test_trade_stats_zero_is_a_loss(spark):
    trades = spark.createDataFrame([("A", 2.0), ("A", 0.0), ("A", -1.0)], "symbol string, pnl double")
    rows = {r.symbol: r for r in trade_stats(trades, ["symbol"]).collect()}
    a = rows["A"]
    assert a.trades == 3 and isclose(a.win_rate, 1 / 3) and isclose(a.avg_win, 2.0) and isclose(a.avg_loss, -0.5)
    assert rows[None].trades == 3


def test_rotation_fills_sell_then_split_cash(spark):
    orders = spark.createDataFrame(
        [("P", day(1), "A", "sell", 50.0), ("P", day(1), "B", "buy", 20.0), ("P", day(1), "C", "buy", 30.0)],
        "portfolio_id string, ts date, symbol string, role string, open double",
    )
    holdings = spark.createDataFrame(
        [("P", "A", day(0), 40.0, 10), ("P", "B", day(0), 20.0, 0), ("P", "C", day(0), 30.0, 0)],
        "portfolio_id string, symbol string, ts date, open double, shares long",
    )
    fills = trading.rotation_fills(orders, holdings).toPandas().sort_values("cash_after", ascending=False)
    assert fills.units.tolist() == [-10, 12, 8]
    assert isclose(float(fills.cash_after.iloc[-1]), 500.0 - 12 * 20.0 - 8 * 30.0)
    assert isinstance(fills, pd.DataFrame)
