"""Late ticks brought into bars that are already published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.resample import BAR_COLUMNS, ohlcv_aggregates


def is_late(interval: str, allowed: str) -> Column:
    """Whether a tick was received more than ``allowed`` after its bar ended."""
    return F.col("received_at") > F.window("ts", interval)["end"] + F.expr(f"INTERVAL {allowed}")


def late_bars(ticks: DataFrame, interval: str = "1 minute", allowed: str = "5 minutes") -> DataFrame:
    """The bars that have late ticks, each made of all its ticks, with the
    number of late ones (``late_trades``).

    They are worked out from the ticks and not from the published bars, so
    bringing them in again changes nothing. A tick counts into its bar before
    the shuffle, so a busy symbol is no hot spot.
    """
    marked = ticks.withColumn("late", is_late(interval, allowed))
    bars = marked.groupBy("symbol", F.window("ts", interval).alias("w")).agg(
        *ohlcv_aggregates(), F.count_if("late").alias("late_trades")
    )
    return bars.where(F.col("late_trades") > 0).select(
        "symbol", F.col("w.start").alias("ts"), *BAR_COLUMNS[2:], "late_trades"
    )


def corrections(late: DataFrame, published: DataFrame) -> DataFrame:
    """``late`` bars with the ``published_close`` that each replaces: ``kind``
    is 'revised', or 'added' where no bar was published."""
    before = published.select("symbol", "ts", F.col("close").alias("published_close"), F.lit(True).alias("was_published"))
    kind = F.when(F.col("was_published"), F.lit("revised")).otherwise(F.lit("added"))
    return late.join(before, ["symbol", "ts"], "left").select(
        "symbol", "ts", kind.alias("kind"), "published_close", *BAR_COLUMNS[2:], "late_trades"
    )


def corrected(published: DataFrame, late: DataFrame) -> DataFrame:
    """``published`` with the ``late`` bars in place of those that they replace."""
    return published.join(late, ["symbol", "ts"], "left_anti").unionByName(late.select(*BAR_COLUMNS))
