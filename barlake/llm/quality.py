"""Quality rules for documents: countable signs of poor text, and the
likelihood ratio between trusted and raw text.

Every expression is a native column function, so a whole corpus is judged
inside Spark's own execution engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import bind, window_hashes, words

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"

#: Length in words of the windows whose repetition is counted.
REPEAT_WINDOW = 8

#: The multinomials' tokens: runs of letters or digits, and runs of other signs.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"

#: Buckets that n-grams are hashed into, and the weight, in expected
#: occurrences, with which a bucket's ratio is drawn to 1.
BUCKETS, PRIOR = 10_000, 4.0

#: Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_DOCUMENTS = 50_000

#: Mean log-likelihood ratio per token below which a document is rejected.
MIN_RATIO = -0.25


def repeated_words(items: Column, length: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``length`` words found at least twice in
    the array, its first occurrence included."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda s, i: F.least(F.lit(length), F.coalesce(F.get(starts, i + 1) - s, F.lit(length)))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda w, i: F.coalesce(w["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )
        return bind(F.array_sort(F.transform(same, lambda w: w["i"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, F.lit(0)).otherwise(bind(placed, repeated))

    return bind(window_hashes(items, length), count)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def with_base_rules(docs: DataFrame) -> DataFrame:
    """Add the counts of the base rules and ``base_failed``.

    A document fails with fewer than 20 words or with more than 30 % of them in
    repeated windows. NULL counts as the empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rules = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        docs.withColumn("_rules", rules)
        .withColumns(
            {
                "n_words": F.col("_rules.n_words"),
                "word_chars": F.col("_rules.word_chars"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": duplicate_lines(text).cast("long"),
                "n_repeat_words": F.col("_rules.n_repeat_words"),
            }
        )
        .drop("_rules")
        .withColumn("base_failed", failed)
    )


def gram_buckets(text: Column) -> Column:
    """Hash buckets of the text's tokens and of its pairs of tokens."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))

    def both(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        return F.concat(hashes, pairs)

    grams = bind(F.transform(tokens, lambda t: F.xxhash64(t)), both)
    return F.transform(grams, lambda g: F.pmod(g, F.lit(BUCKETS)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """Constant array of log(p_target / p_raw) by bucket.

    The raw multinomial counts every document of ``docs``; the target one those
    whose ``doc_id`` is in ``trusted``, of which at most ``TRUSTED_DOCUMENTS``,
    by hash, are used. That bound is what allows the broadcast; the table that
    reaches the driver has ``BUCKETS`` numbers at any corpus size.
    """
    ids = (
        trusted.select("doc_id")
        .where(F.col("doc_id").isNotNull())
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRUSTED_DOCUMENTS)
        .withColumn("trusted", F.lit(1))
    )
    grams = docs.join(F.broadcast(ids), "doc_id", "left").select(
        "trusted", F.explode(gram_buckets(F.col("text"))).alias("bucket")
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")).collect()
    share = sum(row.target for row in counts) / max(1, sum(row.raw for row in counts))
    ratios = [0.0] * BUCKETS
    for row in counts:
        ratios[row.bucket] = math.log((row.target + PRIOR) / (row.raw * share + PRIOR))
    return F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<float>")


def likelihood_ratio(text: Column, ratios: Column) -> Column:
    """Mean log ratio of the text's tokens and token pairs; 0 without tokens."""
    total = bind(
        gram_buckets(text),
        lambda g: F.aggregate(g, F.lit(0.0), lambda s, b: s + ratios[b]) / F.greatest(F.size(g), F.lit(1)),
    )
    return total


def judge(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the base rules, ``ratio`` and ``kept`` to ``docs`` (``doc_id``,
    ``text``). A document is kept if it passes the base rules and its ratio is
    at least ``min_ratio``. Without trusted documents every ratio is 0."""
    ratios = log_ratios(docs, trusted)
    return (
        with_base_rules(docs)
        .withColumn("ratio", likelihood_ratio(F.col("text"), ratios))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    )
