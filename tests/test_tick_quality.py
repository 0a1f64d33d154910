"""Tick ingestion writes clean and quarantined ticks from one pass; the
quarantine part holds exactly the ticks whose price is not a finite
positive number, once per tick id."""

from __future__ import annotations

from barlake.plans import feeds
from barlake.session import output_path
from tests.compare import duckdb_rows


def test_quarantine_holds_invalid_prices_once(spark, odd):
    clean = feeds.ingest_ticks(spark, odd)
    quarantine = spark.read.parquet(f"{output_path(spark, 'ticks_by_quality')}/quality=quarantine")
    want = duckdb_rows(
        "SELECT DISTINCT ON (tick_id) tick_id FROM ticks "
        "WHERE NOT (price IS NOT NULL AND isfinite(price) AND price > 0)",
        odd,
    )
    got = sorted(r.tick_id for r in quarantine.select("tick_id").collect())
    assert got == sorted(want["tick_id"].tolist()) and len(got) > 0
    # no tick id on both sides
    assert clean.join(quarantine, "tick_id").count() == 0


def test_quality_split_on_built_rows(spark):
    import datetime as dt

    from barlake.sources.ticks import TICK_COLUMNS, ticks_by_quality

    t = dt.datetime(2024, 3, 8, 14, 30)
    # made-up ticks: a redelivered good tick, NULL, NaN, infinite, zero and negative prices
    rows = [
        (1, " eur_usd ", t, 1.1, 10, "X", t),
        (1, " eur_usd ", t, 1.1, 10, "X", t),
        (2, "EUR_USD", t, None, 5, "X", t),
        (3, "EUR_USD", t, float("nan"), 5, "X", t),
        (4, "EUR_USD", t, float("inf"), 5, "X", t),
        (5, "EUR_USD", t, 0.0, 5, "X", t),
        (6, "EUR_USD", t, -1.0, None, "X", t),
        (7, "gbp_usd\t", t, 1.3, None, "Y", t + dt.timedelta(seconds=2)),
    ]
    df = spark.createDataFrame(
        rows, "tick_id long, symbol string, ts timestamp, price double, size long, venue string, received_at timestamp"
    )
    out = {r.tick_id: r for r in ticks_by_quality(df).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7]
    assert {k for k, r in out.items() if r.quality == "clean"} == {1, 7}
    assert out[1].symbol == "EUR_USD" and out[7].symbol == "GBP_USD" and out[7].lateness_s == 2.0
    assert list(ticks_by_quality(df).columns) == [*TICK_COLUMNS, "quality"]
