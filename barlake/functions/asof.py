"""As-of merges: each row of one table with the latest earlier row of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import Keys


def with_latest(rows: DataFrame, states: DataFrame, keys: Keys, ts: str = "ts", out: str = "latest") -> DataFrame:
    """``rows`` with the struct ``out``: the other columns of the row of
    ``states`` that is the latest at or before ``ts`` in its series, NULL if
    there is none.

    Both tables are put one under the other and the last state is carried
    forward, so no row is matched with more than it needs: there is no range
    join and no grid of all dates. ``states`` holds one row per series and time.
    """
    keys = list(keys)
    values = [c for c in states.columns if c not in (*keys, ts)]
    state = F.struct(*values)
    row = F.struct(*[c for c in rows.columns if c not in (*keys, ts)])
    merged = states.select(*keys, ts, F.lit(0).alias("__kind"), state.alias(out)).unionByName(
        rows.select(*keys, ts, F.lit(1).alias("__kind"), row.alias("__row")), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*keys).orderBy(ts, "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = merged.withColumn(out, F.last(out, ignorenulls=True).over(so_far)).filter(F.col("__kind") == 1)
    return merged.select(*keys, ts, "__row.*", out).select(*rows.columns, out)
