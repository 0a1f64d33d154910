"""Removal of long passages that occur more than once in a corpus.

A passage is any string of ``MIN_BYTES`` bytes. Instead of the suffixes at every
byte, an enhanced suffix array is kept of those at anchors: positions whose
64-byte string has the smallest hash among its neighbours. Equal passages have
equal anchors, so each repeat is seen from an anchor inside it.

Suffixes that start with the same anchor string are sorted and scanned with a
stack into the tree of common-prefix intervals. In each interval the suffixes'
left contexts are compared: where they differ marks how far the repeat extends
to the left, so every occurrence of a maximal repeat is found, not only
neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrow_text import utf8_block
from barlake.llm.rolling import RangeHashes
from barlake.session import cut_lineage

#: Length of the repeated strings that are removed, and of the anchor strings.
MIN_BYTES, ANCHOR_BYTES = 200, 64


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, size: int) -> tuple[np.ndarray, RangeHashes]:
    """Positions that have the smallest, leftmost hash of ``size`` bytes within
    some string of ``length`` bytes of one text."""
    hashes = RangeHashes(data)
    starts = np.arange(max(0, len(data) - size + 1))
    width = length - size + 1
    if len(starts) < width:
        return starts[:0], hashes
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    ranked = (hashes.of(starts, starts + size) >> bits << bits) | starts.astype(np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(ranked) - width + 1
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    inside = np.arange(n) + length <= text_end
    return np.unique(least[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), hashes


def _key() -> Column:
    """Tells rows apart that repeat a ``doc_id`` with another text."""
    return F.xxhash64("doc_id", "text")


def _anchor_rows(docs: DataFrame, length: int, size: int) -> DataFrame:
    """For each anchor its row and position, the hashes of its string and of its
    surroundings (all bytes that a repeat through the anchor may reach with
    ``length`` bytes), and how far these go to the left and right."""
    reach = length - size

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1_000):
                part = batch.slice(low, 1_000)
                data, offsets = utf8_block(part.column("text"))
                at, hashes = anchors(data, offsets, length, size)
                text = np.searchsorted(offsets, at, "right") - 1
                left = np.minimum(reach, at - offsets[text])
                right = np.minimum(length, offsets[text + 1] - at)
                around = hashes.of(at - left, at + right) + left.astype(np.uint64)
                columns = [
                    part.column("row").take(pa.array(text)),
                    pa.array((at - offsets[text]).astype(np.int32)),
                    pa.array(hashes.of(at, at + size).view(np.int64)),
                    pa.array(around.view(np.int64)),
                    pa.array(left.astype(np.int32)),
                    pa.array(right.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "at", "anchor", "around", "left", "right"])

    schema = "row bigint, at int, anchor bigint, around bigint, `left` int, `right` int"
    return docs.select(_key().alias("row"), "text").mapInArrow(rows, schema)


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes before (nearest first) and from each anchor of ``wanted``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, marks in zip(batch.column("text"), batch.column("marks")):
                data = text.as_py().encode()
                for m in marks.as_py():
                    at = m["at"]
                    out.append((m["anchor"], m["around"], data[at - m["left"] : at][::-1], data[at : at + m["right"]]))
            columns = [list(c) for c in zip(*out)] or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "around", "before", "suffix"]
            )

    marks = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "anchor", "around", "left", "right")).alias("marks"))
    joined = docs.select(_key().alias("row"), "text").join(marks, "row").select("text", "marks")
    return joined.mapInArrow(rows, "anchor bigint, around bigint, before binary, suffix binary")


def common_prefix(a: bytes, b: bytes) -> int:
    return len(a) if a == b else len(commonprefix((a, b)))


def prefix_intervals(items: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every common-prefix interval of sorted
    ``items``, inner ones first: all items from ``first`` to ``last`` begin with
    the same ``length`` bytes, and no longer range does."""
    stack = [(0, 0)]
    for i in range(1, len(items) + 1):
        shared = common_prefix(items[i - 1], items[i]) if i < len(items) else -1
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            if first < i - 1:
                yield length, first, i - 1
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeat_extents(suffixes: list[bytes], before: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far to the left and right of its anchor each suffix (sorted) lies in
    repeats of at least ``length`` bytes; (0, 0) if in none.

    Every repeat through an anchor contains the anchor, so their union is one
    run of bytes.
    """
    extents = [(0, 0)] * len(suffixes)
    for right, first, last in prefix_intervals(suffixes):
        order = sorted(range(first, last + 1), key=before.__getitem__)
        lefts = [common_prefix(before[a], before[b]) for a, b in zip(order, order[1:])]
        for i, left in zip(order, map(max, [0, *lefts], [*lefts, 0])):
            if left + right >= length:
                extents[i] = max(extents[i][0], left), max(extents[i][1], right)
    return extents


def _extents(surroundings: DataFrame, length: int) -> DataFrame:
    """``left`` and ``right`` extent of the repeats through each anchor, for
    anchors with different surroundings. Spark sorts the suffixes; a task holds
    those of one anchor string at a time."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("anchor", "around", "before", "suffix")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for anchor, group in groupby(records(batches), key=lambda r: r[0]):
            _, around, before, suffixes = map(list, zip(*group))
            found = repeat_extents(suffixes, before, length)
            out += [(anchor, a, left, right) for a, (left, right) in zip(around, found) if right]
            if len(out) > 50_000:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    def packed(out: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "around", "before", "after"])

    ordered = surroundings.repartition("anchor").sortWithinPartitions("anchor", "suffix")
    return ordered.mapInArrow(rows, "anchor bigint, around bigint, before int, after int")


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, size: int = ANCHOR_BYTES) -> DataFrame:
    """``row`` (hash of ``doc_id`` and ``text``) and ``spans``: byte ranges that
    together are all bytes in a string of ``length`` bytes which also starts
    elsewhere. Rows without any are absent."""
    by_anchor, by_around = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    seen = (
        _anchor_rows(docs, length, size)
        .withColumns({"low": F.min("around").over(by_anchor), "high": F.max("around").over(by_anchor)})
        .withColumns({"alike": F.count("*").over(by_around), "first": F.min(F.struct("row", "at")).over(by_around)})
        .where("alike > 1 or low != high")
    )
    seen = cut_lineage(seen.withColumn("mixed", F.col("low") != F.col("high")).drop("low", "high"))
    # one set of surroundings stands for all that are equal to it
    chosen = seen.where(F.col("mixed") & (F.struct("row", "at") == F.col("first")))
    extents = _extents(_surroundings(docs, chosen), length)
    whole = seen.where("alike > 1").select("row", (F.col("at") - F.col("left")).alias("a"), (F.col("at") + F.col("right")).alias("b"))
    partly = (
        seen.where("alike = 1 and mixed")
        .join(extents, ["anchor", "around"])
        .select("row", (F.col("at") - F.col("before")).alias("a"), (F.col("at") + F.col("after")).alias("b"))
    )
    return whole.unionByName(partly).groupBy("row").agg(F.collect_set(F.struct("a", "b")).alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of ``text`` without ``spans``, the bytes removed, and the
    number of separate runs removed."""
    kept, end, removed, runs = [], 0, 0, 0
    for a, b in sorted(spans):
        if a > end or not runs:
            kept.append(text[end:a])
            runs += 1
        removed += max(0, b - max(a, end))
        end = max(end, b)
    kept.append(text[end:])
    return b"".join(kept), removed, runs


def without_repeats(docs: DataFrame, length: int = MIN_BYTES, whole_signs: bool = False) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``. With
    ``whole_signs``, ``kept`` leaves out characters that a removal cut in two.

    Texts count as UTF-8 bytes, NULL as the empty text, and no match crosses a
    text's end. Every occurrence is removed, also within one text and in rows
    that repeat another; what is repeated is judged on the input.
    """

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            cut_spans(t.as_py().encode(), [(s["a"], s["b"]) for s in found.as_py() or ()])
            for t, found in zip(texts, spans)
        ]
        kept, removed, runs = map(list, zip(*rows)) if rows else ([], [], [])
        if whole_signs:
            kept = [k.decode("utf-8", "ignore").encode() for k in kept]
        columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, length).withColumnRenamed("row", "_row").withColumnRenamed("spans", "_spans")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    found = keyed.join(spans, "_row", "left").withColumn("_cut", cut(F.coalesce("text", F.lit("")), "_spans"))
    return found.select(*(docs[c] for c in docs.columns), "_cut.kept", "_cut.n_removed", "_cut.n_spans")
