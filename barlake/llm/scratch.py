"""Intermediate tables of one run in the shared checkpoint folder.

They are compressed Parquet, several times smaller than checkpointed rows, and
the run removes them as soon as its last step has been materialised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barlake.session import checkpoint_root


class Scratch:
    """A new folder that belongs to one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and return the stored table. The shuffles that made
        it are finished with: a collection on the driver lets Spark delete
        their files now, not at its half-hourly collection."""
        rows.write.parquet(f"{self.folder}/{name}")
        del rows
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete the stored table ``name``. Nothing may read it any more."""
        self._delete(f"{self.folder}/{name}")

    def remove(self) -> None:
        """Delete the folder. Nothing may read its tables any more."""
        self._delete(self.folder)

    def _delete(self, folder: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
