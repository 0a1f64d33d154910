"""Daily bar ingestion: explicit schema, validation, repeat removal,
quarantine of rejected rows and CSV export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.columns import finite, positive
from barlake.session import output_path
from barlake.sources.schemas import DAILY_BARS
from barlake.sources.tables import read_table, write_table

BAR_KEYS = ("symbol", "ts")
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "adj_close", "volume"]


def collapse_repeats(bars: DataFrame, keys=BAR_KEYS) -> DataFrame:
    """One row per key. Redelivered rows repeat the whole row, so which copy
    survives does not matter."""
    return bars.dropDuplicates(list(keys))


def clustered_series(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Repeats collapsed, then one hash exchange on the series key.

    The de-duplication runs first, with partial aggregation before its own
    shuffle, so a bar redelivered any number of times is reduced on the map
    side and never piles up in one task. What remains is at most one row per
    series and date; hashing it on the series key serves every later
    per-series window and aggregate of the indicator pipeline.
    """
    return collapse_repeats(bars, [*keys, "ts"]).repartition(*keys)


def rejection_reason(c: Column | None = None) -> Column:
    """First validation rule a bar breaks, or NULL for a valid bar."""
    o, h, lo, cl = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    all_positive = positive(o) & positive(h) & positive(lo) & positive(cl)
    return (
        F.when(cl.isNull(), F.lit("null_close"))
        .when(~all_positive, F.lit("non_positive"))
        .when((lo > F.least(o, cl)) | (h < F.greatest(o, cl)), F.lit("range"))
    )


def validate_bars(raw: DataFrame) -> DataFrame:
    """Valid bars, repeats collapsed, with a non-finite ``adj_close`` as NULL.

    Rejected rows are dropped before the de-duplication (copies are whole
    rows, so every copy of a bar passes or fails alike), and the result is
    hashed on symbol, so later per-symbol windows and aggregates reuse that
    exchange. After de-duplication a symbol has one bar per trading day."""
    return (
        clustered_series(raw.filter(rejection_reason().isNull()))
        .withColumn("adj_close", finite("adj_close"))
        .select(*BAR_COLUMNS)
    )


def rejected_bars(raw: DataFrame) -> DataFrame:
    """Rows validation rejects, each with the first rule it breaks."""
    return (
        collapse_repeats(raw)
        .withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("symbol", "ts", "reason", "open", "high", "low", "close")
    )


def price_series(raw: DataFrame, keys=("symbol",)) -> DataFrame:
    """Bars for indicator work: repeats collapsed and rows without a positive
    close dropped, clustered by series key."""
    return clustered_series(raw.filter(positive("close")), keys)


def read_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "daily_bars")


def clean_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Validated daily bars (the ingest rules, without writing)."""
    return validate_bars(read_daily_bars(spark, base))


def ingest_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Validate raw bars, write the clean table and the quarantine table, and
    return the clean table as stored. A rerun replaces both tables."""
    raw = read_daily_bars(spark, base)
    write_table(rejected_bars(raw), "daily_bars_quarantine")
    return write_table(validate_bars(raw), "daily_bars_clean")


def quarantine_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the rejected daily bars with their reasons."""
    return write_table(rejected_bars(read_daily_bars(spark, base)), "daily_bars_quarantine")


_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Write bars as CSV with a header row; text is written as given."""
    bars.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported bars back with the bar schema."""
    return spark.read.schema(DAILY_BARS).options(**_CSV_OPTIONS).csv(path)


def export_bars_csv(spark: SparkSession, base: str) -> DataFrame:
    """Round trip: clean bars with a close to CSV and back."""
    bars = collapse_repeats(read_daily_bars(spark, base)).filter(F.col("close").isNotNull())
    path = output_path(spark, "daily_bars_csv")
    write_bars_csv(bars.select(*BAR_COLUMNS), path)
    return read_bars_csv(spark, path)
