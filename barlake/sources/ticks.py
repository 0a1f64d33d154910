"""Tick feed cleaning: redeliveries, invalid prices and ticker spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import positive

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "venue", "received_at", "lateness_s"]


#: White space trimmed from both ends of a ticker: space, tab, line feed,
#: vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def normalise_symbol(c: Column | str) -> Column:
    """Ticker without surrounding white space, in upper case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c, F.lit(WHITE_SPACE)))


def lateness_seconds(ts: str = "ts", received: str = "received_at") -> Column:
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(ts))) / F.lit(1e6)


def tidy_ticks(ticks: DataFrame) -> DataFrame:
    """Row-level cleaning that needs no shuffle: spelling and lateness."""
    return ticks.withColumn("symbol", normalise_symbol("symbol")).withColumn(
        "lateness_s", lateness_seconds()
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick id with a finite positive price.

    The price filter runs before the de-duplication shuffle so rejected rows
    are never moved.
    """
    return (
        tidy_ticks(ticks.filter(positive("price")))
        .dropDuplicates(["tick_id"])
        .select(*TICK_COLUMNS)
    )


def ticks_by_quality(ticks: DataFrame) -> DataFrame:
    """One row per tick id with ``quality`` 'clean' (finite positive price)
    or 'quarantine'. Copies of a tick are whole rows, so a single scan and a
    single de-duplication serve both sides."""
    quality = F.when(positive("price"), F.lit("clean")).otherwise(F.lit("quarantine"))
    return (
        tidy_ticks(ticks)
        .dropDuplicates(["tick_id"])
        .withColumn("quality", quality)
        .select(*TICK_COLUMNS, "quality")
    )


def invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose price is NULL, NaN, infinite or not positive (one per id)."""
    return tidy_ticks(ticks.filter(~positive("price"))).dropDuplicates(["tick_id"]).select(
        *TICK_COLUMNS
    )
