"""Finds benchmark items inside documents.

Windows of a document as long as an item are joined with the items by a few of
their shingles, the first ones in the order of their hashes: so many that each
similar pair has one in common. Candidates are then compared exactly, by the
weighted Jaccard similarity of their shingles. Only native column functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import bind, run_hashes, words

#: Words in a shingle, and the similarity from which a window matches an item.
SHINGLE, SIMILARITY = 5, 0.75

#: Bits of the filter through which the shingles of documents pass before they
#: are joined with those of items. Its size, 64 KiB, is the same for any input.
FILTER_BITS = 1 << 19

#: Item shingles (24 bytes each) up to which they are sent to every executor.
BROADCAST_SHINGLES = 500_000


def shingles(hashes: Column) -> Column:
    """Hashes of the five-word shingles of an array of word hashes; fewer words
    are one shingle."""
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(hashes) >= SHINGLE, run_hashes(hashes, SHINGLE)).otherwise(whole)


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Similarity of two arrays in which a value weighs as often as it occurs."""

    def times(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value))

    counts = F.transform(F.array_union(a, b), lambda v: F.struct(times(a, v).alias("a"), times(b, v).alias("b")))
    both = bind(
        counts,
        lambda c: F.aggregate(c, F.lit(0), lambda n, v: n + F.least(v["a"], v["b"]))
        / F.aggregate(c, F.lit(0), lambda n, v: n + F.greatest(v["a"], v["b"])),
    )
    return both


def telling_shingles(hashes: Column, similarity: float) -> Column:
    """The different ones among the first shingles, by hash, of an array of word
    hashes. Two arrays of equal size that are similar have one in common: more
    are taken than either can have apart from the other."""
    differ = (1 - similarity) / (1 + similarity)
    # the small addition keeps rounding from taking one too few
    first = lambda s: F.slice(F.array_sort(s), 1, F.floor(F.size(s) * differ + 1e-6).cast("int") + 1)
    return F.array_distinct(bind(shingles(hashes), first))


def _word_hashes(text: str) -> Column:
    """Hashes of the lower-case words of a column."""
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def _shingle_filter(placed: DataFrame) -> Column:
    """One array of ``FILTER_BITS`` bits, in which the item shingles are set."""
    place, mask = _filter_bit(F.col("shingle"))
    filled = placed.groupBy(place.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), mask)).alias("bits"))
    every = placed.sparkSession.range(FILTER_BITS // 64).join(filled, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(ordered["bits"]).scalar()


def _filter_bit(shingle: Column) -> tuple[Column, Column]:
    """Place in the filter's array, and bit of the number there."""
    low = (FILTER_BITS // 64).bit_length() - 1
    return F.shiftrightunsigned(shingle, 64 - low).cast("int"), shingle.bitwiseAND(F.lit(63)).cast("int")


def stride(fewest: int, similarity: float) -> int:
    """The widest step at which every window of at least ``fewest`` shingles
    still has a shingle in common with each item that it is similar to.

    A window and an item of equal size differ in at most (1 - s) / (1 + s) of
    their shingles, so a step is safe if more of them than that lie on it.
    """
    differ = (1 - similarity) / (1 + similarity)

    def safe(step: int) -> bool:
        # beyond this length, rounding down no longer matters
        enough = int(step / (1 - step * differ)) + 1 if step * differ < 1 else 0
        return enough > 0 and all(n // step > n * differ for n in range(fewest, enough + 1))

    step = 1
    while safe(step + 1):
        step += 1
    return step


def _candidate_windows(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Windows (``doc_id``, ``start``, ``size``, ``window``: word hashes) that
    share a shingle with an item of their size, aligned with it, and every one
    among them that is similar enough to an item.

    Texts are read once and never moved: a shingle that passes the filter takes
    the words around it along, twice the longest item at most. Only shingles at
    regular steps are looked up in this way; where one belongs to an item, all
    shingles around it are.
    """
    least = F.greatest(F.lit(1), F.col("size") - SHINGLE + 1)
    short = F.collect_set(F.when(F.col("size") < SHINGLE, F.col("size")))
    fewest = F.min(F.when(F.col("size") >= SHINGLE, least))
    longest, fewest, short_sizes, n_shingles = items.agg(F.max("size"), fewest, short, F.sum(least)).first()
    longest, step = longest or 0, stride(fewest or 1, similarity)
    placed = items.select("size", F.posexplode(shingles(F.col("item"))).alias("place", "shingle")).distinct()
    texts = docs.select("doc_id", "text", _shingle_filter(placed).alias("known"))
    if (n_shingles or 0) <= BROADCAST_SHINGLES:
        placed = F.broadcast(placed)

    def marked(hashes: Column, length: int, step: int) -> Column:
        def mark(shingle: Column, i: Column) -> Column:
            place, bit = _filter_bit(shingle)
            found = F.struct((i * step).alias("at"), F.lit(length).alias("length"), shingle.alias("shingle"))
            return F.when(F.getbit(F.col("known")[place], bit) == 1, found)

        return F.filter(F.transform(run_hashes(hashes, length, step), mark), F.isnotnull)

    def hits(hashes: Column) -> Column:
        # items shorter than a shingle are one shingle, sought at their own length
        found = F.concat(marked(hashes, SHINGLE, step), *[marked(hashes, n, 1) for n in sorted(short_sizes)])
        first = lambda hit: F.greatest(hit["at"] - longest, F.lit(0))
        return F.transform(
            found,
            lambda hit: F.struct(
                hit.alias("run"),
                F.size(hashes).alias("n"),
                first(hit).alias("first"),
                F.slice(hashes, first(hit) + 1, F.lit(2 * longest)).alias("around"),
            ),
        )

    near = (
        texts.select("doc_id", F.explode_outer(bind(_word_hashes("text"), hits)).alias("hit"))
        .where("hit is not null")
        .join(placed, F.col("hit.run.shingle") == F.col("shingle"))
        .select("doc_id", "size", "hit.run.at", "hit.run.length", "hit.n", "hit.first", "hit.around")
    )
    every = F.when(F.col("length") == SHINGLE, run_hashes(F.col("around"), SHINGLE)).otherwise(
        F.array(F.xxhash64(F.slice("around", F.col("at") - F.col("first") + 1, F.col("length"))))
    )
    anchors = near.select("*", F.posexplode_outer(every).alias("i", "anchor")).withColumn(
        "i", F.when(F.col("length") == SHINGLE, F.col("first") + F.col("i")).otherwise(F.col("at"))
    )
    placed = placed.withColumnRenamed("size", "item_size").withColumnRenamed("shingle", "item_shingle")
    start = F.greatest(F.lit(0), F.least(F.col("i") - F.col("place"), F.col("n") - F.col("size")))
    return (
        anchors.join(placed, (F.col("anchor") == F.col("item_shingle")) & (F.col("size") == F.col("item_size")))
        .withColumn("start", start)
        .where("start <= at and start + size >= at + length")
        .select("doc_id", "size", "start", F.slice("around", F.col("start") - F.col("first") + 1, F.col("size")).alias("window"))
        # not distinct(): conditions on the window would be tested before its repeats are gone
        .groupBy("doc_id", "size", "start", F.xxhash64("window"))
        .agg(F.first("window").alias("window"))
        .select("doc_id", "size", "start", "window")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word`` and ``similarity`` for each item
    (``item_id``, ``text``) that a document (``doc_id``, ``text``) contains, at
    its most similar place, the first one in a tie.

    Words are compared in lower case. NULL, empty and wordless texts neither
    contain nor are contained; repeated rows count once.
    """
    items = (
        benchmark.select("item_id", _word_hashes("text").alias("item"))
        .withColumn("size", F.size("item"))
        .where("size > 0")
        .distinct()
    )
    windows = _candidate_windows(docs.where(F.col("text").isNotNull()), items, similarity)
    left = windows.withColumn("shared", F.explode(telling_shingles(F.col("window"), similarity)))
    right = items.withColumn("shared", F.explode(telling_shingles(F.col("item"), similarity)))
    near = (
        left.join(right, ["size", "shared"])
        .groupBy("doc_id", "start", "item_id", F.xxhash64("window"), F.xxhash64("item"))
        .agg(F.first("window").alias("window"), F.first("item").alias("item"))
    )
    alike = bind(
        F.struct(shingles(F.col("window")).alias("a"), shingles(F.col("item")).alias("b")),
        lambda s: weighted_jaccard(s["a"], s["b"]),
    )
    best = F.struct(F.col("similarity"), -F.col("start"))
    return (
        near.withColumn("similarity", alike)
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("start", best).alias("start_word"), F.max("similarity").alias("similarity"))
    )
