"""Account curve: each balance poll beside the opening balance and a
buy-and-hold benchmark position bought at the account's first poll; and the
account board, with the latest state of every account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.asof import with_latest
from barlake.functions.columns import positive, series_window
from barlake.sources import payloads
from barlake.sources.ticks import normalise_symbol
from barlake.streaming.sinks import append_parquet
from barlake.streaming.ticks import deduplicated_ticks

BENCHMARK = "EUR_USD"
OPENING = 100_000.0
LOOKBACK_S = 600


def asof_price(polls: DataFrame, ticks: DataFrame, at: str = "polled_at", lookback_s: int = LOOKBACK_S) -> DataFrame:
    """``last_price``, of the last tick at or before each poll, and
    ``benchmark_price``, the same unless it is older than ``lookback_s``.

    Time is cut into buckets of ``lookback_s`` seconds. Within a bucket the last
    price is carried from tick to poll, so no poll is matched with more than one
    tick however many of both there are. Before the bucket's first tick, the last
    one of the buckets before it counts.
    """
    def bucket(c: Column) -> Column:
        return F.floor(F.unix_seconds(c) / lookback_s)

    quotes = (
        ticks.where(F.col("ts").isNotNull()).groupBy("ts").agg(F.max_by("price", F.struct("tick_id")).alias("price"))
        .select(bucket(F.col("ts")).alias("bucket"), F.col("ts").alias(at), F.col("ts").alias("tick_ts"), "price")
    )
    closes = quotes.groupBy("bucket").agg(F.max(F.struct("tick_ts", "price")).alias("close"))
    rows = polls.distinct().withColumn("bucket", bucket(F.col(at)))
    # one row a bucket, so the calendar bounds what is ordered in one task
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.select("bucket").distinct()
        .join(closes, "bucket", "full")
        .select("bucket", F.last("close", ignorenulls=True).over(earlier).alias("carried"))
    )
    priced = with_latest(rows, quotes, ["bucket"], at, "own").join(carried, "bucket", "left")
    last = F.coalesce("own", "carried")
    recent = F.unix_micros(last["tick_ts"]) >= F.unix_micros(at) - lookback_s * 1_000_000
    return priced.select(
        *polls.columns, F.when(recent, last["price"]).alias("benchmark_price"), last["price"].alias("last_price")
    )


def account_curve(polls: DataFrame, benchmark_ticks: DataFrame, opening: float = OPENING) -> DataFrame:
    """Balance per poll, the account's first known balance, and a fixed
    benchmark position: ``trunc(opening / price at the first poll)`` units,
    however old that price is, valued at the price at each poll (NULL without a
    tick in the lookback)."""
    priced = asof_price(polls.select("account_id", "snapshot_id", "polled_at", "balance"), benchmark_ticks)
    w = series_window(["account_id"], ["polled_at", "snapshot_id"]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    units = F.floor(F.lit(opening) / F.first("last_price").over(w))
    return priced.select(
        "account_id",
        "polled_at",
        "balance",
        F.first("balance", ignorenulls=True).over(w).alias("beginning_balance"),
        (units * F.col("benchmark_price")).alias("benchmark"),
    )


def stream_polls(snapshots: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the usable polls of a stream of snapshots under ``root``."""
    polls = payloads.parse_account_snapshots(snapshots).select("account_id", "snapshot_id", "polled_at", "balance")
    return append_parquet(polls, f"{root}/polls", checkpoint, available_now=available_now)


def stream_benchmark(ticks: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the clean benchmark ticks of a tick stream under ``root``, each
    once. A redelivery is dropped while the watermark of arrival times still
    remembers the tick; how late a tick is for its own time plays no part. Only
    benchmark ticks are remembered."""
    clean = deduplicated_ticks(ticks.filter(positive("price") & (normalise_symbol("symbol") == BENCHMARK)))
    return append_parquet(clean.select("tick_id", "ts", "price"), f"{root}/ticks", checkpoint, available_now=available_now)


def read_curve(spark: SparkSession, root: str) -> DataFrame:
    """The account curve of all that the two streams have appended so far. Polls
    and prices are paired when it is read, so a tick that came late still
    counts, and a first balance that was missing is filled by a later one."""
    return account_curve(spark.read.parquet(f"{root}/polls"), spark.read.parquet(f"{root}/ticks"))


def account_status(snapshots: DataFrame) -> DataFrame:
    """The latest usable poll of each account: balance, unrealised profit, NAV
    less balance, the change since the first known balance, and the instruments
    held. On a stream this keeps one row of state per account, which an older
    poll never replaces."""
    order = F.struct("polled_at", "snapshot_id")
    known = F.col("balance").isNotNull()
    latest = F.struct("polled_at", "balance", "unrealized_pl", "nav_minus_balance", "held")
    return (
        payloads.account_board_rows(snapshots)
        .groupBy("account_id")
        .agg(F.max_by(latest, order).alias("l"), F.min_by(F.when(known, F.col("balance")), F.when(known, order)).alias("first"))
        .select(
            "account_id",
            "l.polled_at",
            "l.balance",
            "l.unrealized_pl",
            "l.nav_minus_balance",
            (F.col("l.balance") - F.col("first")).alias("balance_change"),
            "l.held",
        )
    )


def stream_account_status(snapshots: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the account board up to date from a stream of snapshots. Each
    micro-batch writes the accounts that it changed to a folder of its own, in
    overwrite mode, so a batch that is run again replaces itself."""

    def changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    writer = account_status(snapshots).writeStream.outputMode("update").foreachBatch(changed)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_account_status(spark: SparkSession, root: str) -> DataFrame:
    """The board: what the last batch that changed each account wrote of it."""
    rows = spark.read.parquet(root)
    columns = [c for c in rows.columns if c not in ("account_id", "batch")]
    return rows.groupBy("account_id").agg(F.max_by(F.struct(*columns), "batch").alias("l")).select("account_id", "l.*")
