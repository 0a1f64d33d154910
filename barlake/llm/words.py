"""Words and word windows as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body refers to it (also inside the lambdas of array functions)."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.coalesce(F.array_remove(F.split(text, SPACE), ""), F.array().cast("array<string>"))


def run_hashes(hashes: Column, length: int, step: int = 1) -> Column:
    """64-bit hashes of the runs of ``length`` consecutive values of an array of
    hashes that start at every ``step``-th position; none where the array is
    shorter."""
    starts = F.sequence(F.lit(0), F.size(hashes) - length, F.lit(step))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(length)]))
    return F.when(F.size(hashes) >= length, hashed).otherwise(F.array().cast("array<bigint>"))


def window_hashes(items: Column, length: int) -> Column:
    """64-bit hashes of every run of ``length`` consecutive array items, by
    start position; none where the array is shorter."""
    return bind(F.transform(items, lambda w: F.xxhash64(w)), lambda hashes: run_hashes(hashes, length))
