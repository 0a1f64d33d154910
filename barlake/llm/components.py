"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage


def _attach_to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them or the node.

    With ``only_smaller`` a node hands on its smaller neighbours and itself,
    else its larger ones. Neighbours are joined, never gathered in one row.
    """
    both = links if only_smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if only_smaller:
        kept = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    else:
        kept = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return kept.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``links`` (columns ``a`` and ``b``) that has a link to another.

    Each pass at least halves the longest way to a component's smallest node,
    so the number of passes grows with the logarithm of the longest chain. Only
    a count and a checksum of the links reach the driver.
    """
    links = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    state = None
    while True:
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = new_state
        links = cut_lineage(_attach_to_smallest(_attach_to_smallest(links, False), True))
