"""Readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.session import ensure_utc, output_path
from barlake.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from the folder ``base`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the result table ``name``, replacing an earlier run, and
    return the table as read back from storage."""
    spark = df.sparkSession
    path = output_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Write ``df`` into the result table ``name`` in place of the partitions
    that it has rows for; the others stay as they are. ``df`` must not read
    from that table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(output_path(df.sparkSession, name))
