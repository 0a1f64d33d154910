"""Physical plans keep the properties the jobs rely on at scale: repeats are
reduced before they are shuffled, no running sum or rank gathers a whole key
or the whole table into one task, and sweeps group by series and candidate
block."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F
from barlake.plans import feeds, market
from barlake.sources import bars as bars_src
from barlake.streaming import accounts


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bars_are_deduplicated_before_hashing_by_symbol(spark, sf001):
    series = bars_src.price_series(bars_src.read_daily_bars(spark, sf001))
    text = plan(series.groupBy("symbol").agg(F.sum("close")))
    lines = text.splitlines()
    partial = next(i for i, l in enumerate(lines) if "partial_first" in l and "keys=[symbol" in l)
    hashed = [i for i, l in enumerate(lines) if re.search(r"Exchange hashpartitioning\(symbol#\d+, ts#\d+", l)]
    # the partial aggregate sits below (after, in the printed tree) the (symbol, ts) exchange
    assert hashed and partial > min(hashed)


def test_ledger_windows_are_chunked(spark, sf001):
    text = plan(feeds.fills_ledger(spark, sf001))
    # every window over the fill rows is partitioned by the hour chunk as well as the account
    over_rows = [s for s in re.findall(r"windowspecdefinition\(([^)]*)\)", text) if "fill_id" in s]
    assert over_rows and all("__chunk" in s for s in over_rows)


def test_instrument_rank_gathers_only_chunk_totals(spark, sf001):
    text = plan(market.list_usd_instruments(spark, sf001).select("symbol", F.col("rank")))
    lines = text.splitlines()
    # symbols are counted per chunk of leading bytes ...
    assert re.search(r"Window \[sum\(1\) windowspecdefinition\(__chunk#\d+L, __bin#\d+ ASC", text)
    # ... and only the per-chunk totals (one row per chunk) meet in one partition
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert re.search(r"HashAggregate\(keys=\[__chunk#\d+L\]", lines[i + 1])


def test_polls_are_priced_without_pairing_them_with_ticks(spark):
    polls = spark.range(10).selectExpr("'A' AS account_id", "id AS snapshot_id", "timestamp_seconds(id) AS polled_at", "1D AS balance")
    ticks = spark.range(10).selectExpr("id AS tick_id", "timestamp_seconds(id) AS ts", "1D AS price")
    joins = re.findall(r"\w+Join .*", plan(accounts.asof_price(polls, ticks)))
    # only the table of one closing price a bucket is joined, and no poll looks into several buckets
    assert len(joins) == 2 and "explode" not in plan(accounts.asof_price(polls, ticks))
