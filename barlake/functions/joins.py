"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count the library broadcasts after checking (dimension tables
#: such as an index calendar, a parameter grid or a weight table).
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the planner falls back to a
    shuffle join (with adaptive skew splitting) instead of shipping them to
    every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_groups(df: DataFrame, keys) -> DataFrame:
    """Hash ``df`` on ``keys`` into at least one partition per core before a
    compute-heavy grouped pandas function.

    Adaptive execution merges small shuffle partitions by bytes, which would
    put every group of a small but CPU-bound input into a single task; an
    explicit partition count keeps the groups spread over all cores.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    parts = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys)
