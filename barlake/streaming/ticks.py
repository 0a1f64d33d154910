"""Continuous tick processing: ingestion with de-duplication and quarantine,
and event-time OHLCV bars that are final once the watermark passes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import positive
from barlake.operators.resample import BAR_COLUMNS, ohlcv_aggregates
from barlake.sources.ticks import TICK_COLUMNS, tidy_ticks


def deduplicated_ticks(ticks: DataFrame, redelivery_window: str = "3 hours") -> DataFrame:
    """Tidy ticks, each tick id once: a redelivery within ``redelivery_window``
    of arrival time is dropped. State is kept only for that window."""
    return (
        tidy_ticks(ticks)
        .withWatermark("received_at", redelivery_window)
        .dropDuplicatesWithinWatermark(["tick_id"])
        .select(*TICK_COLUMNS)
    )


def split_valid(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks with a finite positive price, the others for quarantine)."""
    ok = positive("price")
    return ticks.filter(ok), ticks.filter(~ok)


def tick_bars(ticks: DataFrame, interval: str = "10 seconds", delay: str = "10 minutes") -> DataFrame:
    """Tumbling bars per symbol on event time, emitted once when the
    watermark (``delay`` behind the latest tick time) passes the interval
    end. Redelivered ticks are removed within the watermark first; ticks for
    an interval already final are dropped (and counted by the query's state
    metrics)."""
    clean = tidy_ticks(ticks).filter(positive("price"))
    timed = clean.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["tick_id"])
    return (
        timed.groupBy("symbol", F.window("ts", interval).alias("w"))
        .agg(*ohlcv_aggregates())
        .select("symbol", F.col("w.start").alias("ts"), *BAR_COLUMNS[2:])
    )


def late_split_bars(ticks: DataFrame, interval_s: int = 60, delay: str = "5 minutes") -> tuple[DataFrame, DataFrame]:
    """Bars under an arrival-time lateness rule, and the late ticks.

    A tick that arrives more than ``delay`` after its bar's end is late: it
    goes to the returned late stream instead of its bar. The rule depends
    only on the tick, so the split is stateless. On-time ticks are at most
    ``interval + delay`` behind their arrival, so an event-time watermark of
    that size on the tick time closes a bar only once every on-time tick for
    it has arrived (ticks come in arrival order, whose clock runs at or ahead
    of the tick clock). Bars are native partial aggregates. Returns
    (bars, late).
    """
    delay_s = int(pd.Timedelta(delay).total_seconds())
    clean = tidy_ticks(ticks).filter(positive("price"))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / interval_s) * interval_s)
    late_flag = F.unix_micros("received_at") > F.unix_micros(start) + (interval_s + delay_s) * 1_000_000
    flagged = clean.withColumn("late", late_flag)
    late = (
        flagged.filter(F.col("late"))
        .withWatermark("received_at", delay)
        .dropDuplicatesWithinWatermark(["tick_id"])
        .select(*TICK_COLUMNS)
    )
    on_time = (
        flagged.filter(~F.col("late"))
        .withWatermark("ts", f"{interval_s + delay_s} seconds")
        .dropDuplicatesWithinWatermark(["tick_id"])
    )
    bars = (
        on_time.groupBy("symbol", F.window("ts", f"{interval_s} seconds").alias("w"))
        .agg(*ohlcv_aggregates())
        .select("symbol", F.col("w.start").alias("ts"), *BAR_COLUMNS[2:])
    )
    return bars, late


def _ingest_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid, invalid = split_valid(batch)
        valid.write.mode("overwrite").parquet(f"{root}/clean/batch={batch_id}")
        invalid.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        batch.unpersist()

    return run


def stream_ingest(ticks: DataFrame, root: str, checkpoint: str, redelivery_window: str = "3 hours",
                  available_now: bool = True):
    """Continuous ingestion: redeliveries removed within the window, clean
    ticks appended under ``root``/clean and invalid prices under
    ``root``/quarantine. Each micro-batch writes its own folder by batch id
    in overwrite mode, so a replayed batch replaces itself (exactly once)."""
    deduped = deduplicated_ticks(ticks, redelivery_window)
    writer = deduped.writeStream.foreachBatch(_ingest_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
