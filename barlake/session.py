"""Spark session settings and shared storage locations.

Jobs never pick machine-local folders: outputs go under the session's
warehouse directory and lineage cuts go to ``spark.checkpoint.dir``, both of
which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job in the library assumes: UTC wall clock, adaptive
#: execution with skew-join splitting, and Arrow transfer for pandas functions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "barlake",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Date and hour boundaries in this library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_path(spark: SparkSession, table: str) -> str:
    """Location of a result table written by a job (shared storage)."""
    root = spark.conf.get("spark.barlake.output.dir", None) or f"{warehouse_dir(spark)}/barlake"
    return f"{root.rstrip('/')}/{table}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none (a local test), a folder under the warehouse
    directory is registered instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh streaming checkpoint location for one query run."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan reuses an expensive intermediate many times; a reliable
    checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
