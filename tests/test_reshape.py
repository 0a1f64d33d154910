"""Projection, slicing, reshaping and small-join helpers on built rows,
including NULLs, a repeated row and a time zone that moves the date."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators import reshape

D = dt.date
BARS = [
    ("AAA", D(2024, 1, 2), 10.0, 9.5),
    ("AAA", D(2024, 1, 3), 11.0, None),
    ("AAA", D(2024, 1, 4), 12.0, 11.8),
    ("BBB", D(2024, 1, 3), 20.0, 19.0),
    ("BBB", D(2024, 1, 3), 20.0, 19.0),  # a repeated row
    ("BBB", D(2024, 1, 5), None, 21.0),
]


@pytest.fixture(scope="module")
def bars(spark):
    return spark.createDataFrame(BARS, "symbol string, ts date, close double, adj_close double")


def test_select_price_and_aliases(bars):
    rows = reshape.select_price(bars, "adj_close", {"BBB": "B2"}).collect()
    assert {r.symbol for r in rows} == {"AAA", "B2"}
    assert [r.price for r in rows if r.symbol == "AAA"] == [9.5, None, 11.8]
    assert rows[0].__fields__ == ["symbol", "ts", "price"]


def test_drop_incomplete_and_slice(bars):
    assert reshape.drop_incomplete(bars, ["close", "adj_close"]).count() == 4
    sliced = reshape.slice_period(bars, "2024-01-03", "2024-01-04").collect()
    assert sorted((r.symbol, r.ts) for r in sliced) == [
        ("AAA", D(2024, 1, 3)), ("AAA", D(2024, 1, 4)), ("BBB", D(2024, 1, 3)), ("BBB", D(2024, 1, 3))
    ]
    assert reshape.slice_period(bars, "2024-01-04").count() == 2


def test_signal_points(spark):
    df = spark.createDataFrame(
        [("X", D(2024, 1, 1), 1, 5.0), ("X", D(2024, 1, 2), -1, 6.0), ("X", D(2024, 1, 3), None, 7.0)],
        "symbol string, ts date, position int, close double",
    )
    assert [r.close for r in reshape.signal_points(df, 1).collect()] == [5.0]
    assert [r.close for r in reshape.signal_points(df, -1).collect()] == [6.0]


def test_to_trading_date_moves_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 30),)], "ts timestamp")
    assert reshape.to_trading_date(df, "America/New_York").first().date == D(2024, 1, 1)
    assert reshape.to_trading_date(df, "Asia/Singapore").first().date == D(2024, 1, 2)


def test_to_wide_keeps_listed_symbols(bars):
    rows = {r.ts: r for r in reshape.to_wide(bars, ["AAA", "BBB"]).collect()}
    assert rows[D(2024, 1, 3)].AAA_close == 11.0 and rows[D(2024, 1, 3)].BBB_close == 20.0
    assert rows[D(2024, 1, 5)].AAA_close is None


def test_stack_series_keeps_repeats(bars):
    stacked = reshape.stack_series({"a": bars, "b": bars.select("symbol", "ts", "close")})
    assert stacked.count() == 2 * len(BARS)
    assert stacked.filter("source = 'b' and adj_close is null").count() == len(BARS)


def test_weights_and_prices(spark, bars):
    weights = spark.createDataFrame([("P", "AAA", 0.6), ("P", "CCC", 0.4)], "portfolio_id string, symbol string, weight double")
    joined = reshape.attach_weights(bars, weights).collect()
    assert {r.symbol for r in joined} == {"AAA"} and len(joined) == 3
    anchors = spark.createDataFrame([("AAA", D(2024, 1, 3)), ("BBB", D(2024, 1, 4))], "symbol string, ts date")
    at = {r.symbol: r.close for r in reshape.price_at(bars, anchors, "close").collect()}
    assert at == {"AAA": 11.0, "BBB": None}
    first = {r.symbol: (r.ts, r.close) for r in reshape.first_price(bars, "close").collect()}
    assert first == {"AAA": (D(2024, 1, 2), 10.0), "BBB": (D(2024, 1, 3), 20.0)}
