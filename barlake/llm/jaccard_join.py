"""Near-duplicate documents by an exact, size-aware Jaccard join of shingles.

A document is the set of its five-word shingles. Sets of a few shingles are
joined by enumerating subsets of the size that linked sets must share; larger
sets by scanning inverted lists of part of their shingles. The boundary between
the two is where enumeration starts to cost more than scanning.

Large groups are never paired in full. Members of an inverted list are first
compared with one hub, in several turns with different hubs; then only members
of different components so far are compared with each other. Every link between different components is thereby
found, and every link is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrow_text import utf8_block
from barlake.llm.components import components
from barlake.llm.rolling import RangeHashes, mix
from barlake.llm.scratch import Scratch
from barlake.session import cut_lineage

#: Words in a shingle, and the similarity in percent from which sets link.
SHINGLE, PERCENT = 5, 75

#: Cost of following up one posting of an inverted list, in subsets written.
POSTING_COST = 4

#: Places of the table that counts how many documents have a shingle. Shingles
#: that share a place are counted together, which only changes their order.
COUNTED = 1 << 21

#: Bits of the filter that tells which documents' whole sets are needed. It is
#: sent to every executor as at most ``FILTER_BITS / 64`` rows of two numbers.
FILTER_BITS = 1 << 26

#: Turns in which each set that is left meets one more hub. Most members of a
#: group of near copies link to any other, so each turn leaves few of them apart.
HUB_TURNS = 3

#: Numbers of 64 bits in the sketch that sets carry into the last join.
SKETCH_WORDS = 16

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shared(size: int, percent: int = PERCENT) -> int:
    """Shingles that a set of ``size`` shares at least with any linked set."""
    return -(-size * percent // 100)


def subset_sizes(size: int, largest: int, percent: int = PERCENT) -> set[int]:
    """The sizes of subset that a set must enumerate to meet every linked set
    of at most ``largest`` shingles: what the larger of the two must share."""
    partners = range(shared(size, percent), min(largest, size * 100 // percent) + 1)
    return {c for m in partners if (c := shared(max(size, m), percent)) <= size}


def boundary(percent: int = PERCENT) -> int:
    """The largest set size at which enumerating subsets is no dearer than
    scanning inverted lists."""
    size = 1
    while True:
        n = size + 1
        subsets = sum(comb(n, c) for c in subset_sizes(n, 2 * n, percent))
        if subsets > POSTING_COST * (n - shared(n, percent) + 1):
            return size
        size = n


def common_lists(size: int, percent: int = PERCENT) -> int:
    """Inverted lists that linked sets share at least. Lists hold this many
    shingles more than would be needed for one common list; in return, sets
    that have only a shared passage in common drop out early."""
    return max(1, shared(size, percent) // 12)


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted different shingle hashes of each text. Words are separated by
    ASCII white space and compared without regard to the case of A to Z. A text
    of fewer words than ``length`` is one shingle; one without words has none."""
    step = 400
    for low in range(0, len(texts), step):
        data, offsets = utf8_block(texts[low : low + step])
        data = _LOWER[data]
        inside = ~_SPACES[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        words = RangeHashes(data).of(start, end)
        at = np.searchsorted(start, offsets)
        weights = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
        whole = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for k in range(length):
            whole += words[k : k + len(whole)] * weights[k]
        whole = mix(whole)
        for a, b in zip(at, at[1:]):
            if b - a >= length:
                yield np.unique(whole[a : b - length + 1])
            elif b > a:
                yield mix((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield whole[:0]


def set_id(shingles: np.ndarray) -> int:
    """Equal sets have equal ids."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def list_keys(shingles: np.ndarray, uses: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The inverted lists, or buckets of equal subsets, that a set is in, and
    the shingle's rank in the set for each list (0 for a bucket).

    The lists are those of the set's rarest shingles by the table ``uses``: a
    passage that many documents share then brings only those together that are
    made of little else.
    """
    size, light = len(shingles), boundary(percent)
    keys = [shingles[:0]]
    if size <= light:
        for c in subset_sizes(size, light, percent):
            chosen = np.array(list(combinations(shingles, c)), np.uint64)
            weights = mix(np.arange(1, c + 1, dtype=np.uint64) + np.uint64(1000 * c)) | np.uint64(1)
            keys.append(mix((chosen * weights).sum(axis=1, dtype=np.uint64)))
    buckets = sum(map(len, keys))
    if size * 100 >= (light + 1) * percent:
        rarest = np.lexsort((shingles, uses[shingles % np.uint64(len(uses))]))
        keys.append(shingles[rarest[: size - shared(size, percent) + common_lists(size, percent)]])
    joined = np.concatenate(keys)
    return joined, np.maximum(np.arange(1 - buckets, len(joined) + 1 - buckets), 0)


def _document_sets(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s)) for s in shingle_sets(batch.column("text"))]
            sizes, ids = zip(*found) if found else ((), ())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n_shingles bigint, set_id bigint")


def shingle_uses(docs: DataFrame, places: int = COUNTED) -> np.ndarray:
    """How many documents have a shingle that falls on each of ``places``. The
    driver receives at most one row for each place."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, waiting, n = np.zeros(places, np.int64), [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text")):
                waiting.append((shingles % np.uint64(places)).astype(np.int64))
                n += len(shingles)
                if n > places:
                    uses += np.bincount(np.concatenate(waiting), minlength=places)
                    waiting, n = [], 0
        if waiting:
            uses += np.bincount(np.concatenate(waiting), minlength=places)
        for low in range(0, places, 1 << 18):
            used = np.flatnonzero(uses[low : low + (1 << 18)]) + low
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(uses[used])], ["place", "n"])

    found = docs.select("text").mapInArrow(rows, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(places, np.int64)
    uses[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return uses


def _postings(docs: DataFrame, percent: int) -> DataFrame:
    """``key``, ``set_id`` and ``rank`` for every list that a set is in."""
    uses = docs.sparkSession.sparkContext.broadcast(shingle_uses(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, waiting = [], [], 0
            for shingles in shingle_sets(batch.column("text")):
                keys.append(list_keys(shingles, uses.value, percent))
                ids.append(np.full(len(keys[-1][0]), set_id(shingles)))
                waiting += len(ids[-1])
                if waiting > 200_000:
                    yield _posting_batch(keys, ids)
                    keys, ids, waiting = [], [], 0
            if keys:
                yield _posting_batch(keys, ids)

    return docs.select("text").mapInArrow(rows, "key bigint, set_id bigint, rank int")


def _posting_batch(keys: list[tuple[np.ndarray, np.ndarray]], ids: list[np.ndarray]) -> pa.RecordBatch:
    columns = [
        pa.array(np.concatenate([k for k, _ in keys]).view(np.int64)),
        pa.array(np.concatenate(ids).astype(np.int64)),
        pa.array(np.concatenate([r for _, r in keys]).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "set_id", "rank"])


def _lists_of_link(smaller: Column, larger: Column, percent: int) -> Column:
    """Inverted lists that two linked sets of these sizes share at least: what
    they have in common, less what the larger one holds outside its lists."""
    least = F.ceil(larger * percent / 100)
    common = F.ceil((smaller + larger) * percent / (100 + percent))
    return common - least + F.greatest(F.lit(1), F.floor(least / 12))


def _reachable(lists: DataFrame, percent: int) -> DataFrame:
    """``lists`` without the sets that are in too few of them to have a link,
    with ``n_lists``, how many each set is in, and ``strong``: whether the set
    can be the smaller one of a link.

    The fewer lists two linked sets share, the more their sizes differ. So the
    smaller one is in as many as it shares with the largest set that it can
    link to, or one less where sizes are rounded.
    """
    n = F.col("n")
    any_link = F.greatest(F.lit(1), F.floor(F.ceil(n * percent / 100) / 12))
    as_smaller = F.greatest(any_link, _lists_of_link(n, F.floor(n * 100 / percent), percent) - 1)
    light = n <= boundary(percent)
    counts = lists.groupBy("set_id").agg(F.count("*").alias("n_lists"), F.first("n").alias("n"))
    counts = counts.where(light | (F.col("n_lists") >= any_link)).select(
        "set_id", "n_lists", (light | (F.col("n_lists") >= as_smaller)).alias("strong")
    )
    in_list = Window.partitionBy("key")
    return (
        lists.join(counts, "set_id")
        .withColumns(
            {"low": F.min("component").over(in_list), "high": F.max("component").over(in_list), "any": F.max("strong").over(in_list)}
        )
        .where("low != high and any")
        .drop("low", "high", "any")
    )


def _apart(lists: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """``lists`` with each set's component by ``links``, without lists and sets
    that cannot add a link between two components."""
    found = components(links).withColumnRenamed("node", "set_id")
    in_list = Window.partitionBy("key")
    members = (
        lists.drop("component", "n_lists", "strong")
        .join(found, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumns({"low": F.min("component").over(in_list), "high": F.max("component").over(in_list)})
        .where("low != high")
        .drop("low", "high")
    )
    return _reachable(members, percent)


def _next_hubs(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """One pair (``a``, ``b``) at most for each set: with the hub that it meets
    in most of its lists. A list's hub is drawn by ``turn``; one of the set's own
    component, or of a size that rules out a link, does not count."""
    drawn = F.struct(F.xxhash64("set_id", F.lit(turn)).alias("draw"), "set_id", "n", "component")
    alike = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent
    return (
        members.withColumn("hub", F.min(drawn).over(Window.partitionBy("key")))
        .where((F.col("component") != F.col("hub.component")) & alike)
        .groupBy(F.col("set_id").alias("a"))
        .agg(F.mode("hub.set_id", True).alias("b"))
    )


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """The different pairs (``a``, ``b``) of ``pairs`` (one row for each list
    that both are in, with sizes and ranks) that can still be similar: beyond
    the last common list, they share at most what is left of either set."""
    last = F.least(F.col("n_a") - F.max("rank_a"), F.col("n_b") - F.max("rank_b"))
    needed = (F.col("n_a") + F.col("n_b")) * percent
    return (
        pairs.groupBy("a", "b", "n_a", "n_b")
        .agg((F.count("*") + last).alias("most"), F.min("rank_a").alias("bucket"))
        .where((F.col("bucket") == 0) | (F.col("most") * (100 + percent) >= needed))
        .select("a", "b")
    )


def _probably_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, and few others,
    found without moving a text."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    place, mask = F.floor(bit / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    filled = wanted.groupBy(place.alias("_place")).agg(F.bit_or(mask).alias("_mask"))
    marked = docs.withColumns({"_at": place, "_bit": mask}).join(F.broadcast(filled), F.col("_at") == F.col("_place"))
    return marked.where(F.col("_mask").bitwiseAND(F.col("_bit")) != 0).select("doc_id", "text")


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Two to four bits a shingle: whether an odd number of shingles fall on
    each. Shingles of only one of two sets are the only ones that can make
    their sketches differ, each in one bit at most."""
    bits = np.uint64(max(64, 1 << (2 * len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles % bits).astype(np.int64), minlength=int(bits)) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """``parity_sketch`` in ``SKETCH_WORDS`` numbers, whatever the set's size."""
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _can_link(one: str, other: str, percent: int) -> Column:
    """Whether the short sketches of two joined rows leave room for a link. As a
    part of the join's condition, it keeps other pairs from becoming rows."""
    differ = sum(F.bit_count(F.col(f"{one}.bits{i}").bitwiseXOR(F.col(f"{other}.bits{i}"))) for i in range(SKETCH_WORDS))
    return differ * (100 + percent) <= (F.col(f"{one}.n") + F.col(f"{other}.n")) * (100 - percent)


def least_difference(a: bytes, b: bytes) -> int:
    """Shingles that are in only one of two sets, at least, by their sketches."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def _whole_sets(docs: DataFrame) -> DataFrame:
    """``set_id``, sketches and all shingles, for each document of ``docs``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            columns = [
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([parity_sketch(s) for s in sets], pa.binary()),
                pa.array([short_sketch(s) for s in sets], pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "sketch", "bits", "shingles"])

    return docs.select("text").mapInArrow(
        rows, "set_id bigint, n bigint, sketch binary, bits array<bigint>, shingles binary"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets are similar enough. Sketches rule
    out most of the others before whole sets are sent to the pairs."""

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array, size: pa.Array) -> pa.Array:
        differ = (least_difference(a.as_py(), b.as_py()) for a, b in zip(left, right))
        return pa.array([d * (100 + percent) <= n * (100 - percent) for d, n in zip(differ, size.to_pylist())], pa.bool_())

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("right"))
    sketched = pairs.join(left, "a").join(right, "b")
    pairs = sketched.where(possible("left", "right", F.col("n_a") + F.col("n_b"))).select("a", "b")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents link when their shingle sets have at least ``percent`` % of
    their union in common; ``component_id`` is the smallest ``doc_id`` reachable
    by links. Documents with equal sets link; NULL, empty and wordless texts have
    no shingles and are their own component. Rows that repeat a ``doc_id`` are
    reported as they come; a NULL ``doc_id`` is never the smallest of a group
    with others.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    documents = cut_lineage(_document_sets(docs, percent))
    classes = documents.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n")
    )
    in_list = Window.partitionBy("key")
    lists = (
        _postings(docs, percent)
        .withColumns({"low": F.min("set_id").over(in_list), "high": F.max("set_id").over(in_list)})
        .where("low != high")
        .select("key", "set_id", "rank")
        .distinct()
        .join(classes.select("set_id", "n"), "set_id")
        .withColumn("component", F.col("set_id"))
    )
    lists = scratch.keep(_reachable(lists, percent), "lists")
    possible = lists.select("set_id").distinct().join(classes, "set_id").select(F.col("first_doc").alias("doc_id"))
    sets = _whole_sets(_probably_in(docs.select("doc_id", "text"), possible))
    sets = scratch.keep(sets.dropDuplicates(["set_id"]), "sets")

    hub = F.min(F.struct("n", "set_id", "rank")).over(in_list)
    to_hub = (
        lists.withColumn("hub", hub)
        .where((F.col("set_id") != F.col("hub.set_id")) & (F.col("hub.n") * 100 >= F.col("n") * percent))
        .select(
            F.col("hub.set_id").alias("a"), F.col("hub.n").alias("n_a"), F.col("hub.rank").alias("rank_a"),
            F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("rank").alias("rank_b"),
        )
    )
    links = scratch.keep(_verified(_candidates(to_hub, percent), sets, percent), "links")
    members = scratch.keep(_apart(lists, links, percent), "members")
    scratch.drop("lists")
    for turn in range(HUB_TURNS):
        links = scratch.keep(links.unionByName(_verified(_next_hubs(members, turn, percent), sets, percent)), f"links-{turn}")
        members = scratch.keep(_apart(members, links, percent), f"members-{turn}")
        scratch.drop(f"members-{turn - 1}" if turn else "members")
    sketches = sets.select("set_id", *[F.col("bits")[i].alias(f"bits{i}") for i in range(SKETCH_WORDS)])
    members = members.join(sketches, "set_id")
    one, other = members.where("strong").alias("one"), members.alias("other")
    later = (F.col("other.n") > F.col("one.n")) | (
        (F.col("other.n") == F.col("one.n")) & (~F.col("other.strong") | (F.col("other.set_id") > F.col("one.set_id")))
    )
    enough = (F.col("one.n") <= boundary(percent)) | (
        F.least("one.n_lists", "other.n_lists") >= _lists_of_link(F.col("one.n"), F.col("other.n"), percent)
    )
    apart = (
        one.join(other, F.col("one.key") == F.col("other.key"))
        .where(
            later
            & enough
            & (F.col("one.component") != F.col("other.component"))
            & (F.col("one.n") * 100 >= F.col("other.n") * percent)
            & _can_link("one", "other", percent)
        )
        .select(
            F.col("one.set_id").alias("a"), F.col("one.n").alias("n_a"), F.col("one.rank").alias("rank_a"),
            F.col("other.set_id").alias("b"), F.col("other.n").alias("n_b"), F.col("other.rank").alias("rank_b"),
        )
    )
    apart = _candidates(apart, percent)
    links = links.unionByName(_verified(apart, sets, percent))
    found = components(links).withColumnRenamed("node", "set_id")
    scratch.remove()
    grouped = classes.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_id", "component_id")
    return (
        documents.join(named, "set_id", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id")
    )
