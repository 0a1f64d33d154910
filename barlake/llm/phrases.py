"""Collocations: word sequences that occur together more often than apart.

Every shard of a corpus (a few million characters of one language) is indexed
as a sequence of word ids: its suffixes sorted, with the word before each one
(the Burrows-Wheeler transform). In this order the places of a phrase are one
interval. Its extensions to the right are the parts of that interval; its
extensions to the left are found by following every place of the interval to
the suffix that starts one word earlier. All phrases of one length are extended
in one such step, so the phrases up to a given length take as many passes over
the index as they have words. Counts are then summed across shards.

Most word sequences are rare, and a frequent phrase holds no rare one. A first
pass therefore counts sequences of up to ``FILTERED`` words by their hashes, and
a filter of fixed size tells the second one which of them can be frequent. A
filter that is too small for a corpus lets more phrases through, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrow_text import utf8_block
from barlake.llm.rolling import RangeHashes, mix
from barlake.llm.scratch import Scratch
from barlake.session import cut_lineage

#: Words of the longest phrase, and occurrences from which one is a candidate.
LONGEST, LEAST = 5, 100

#: Collocations returned for each language.
TOP = 2_000

#: Characters in a shard.
SHARD_CHARS = 3_000_000

#: Words of the longest sequences that are filtered, and bits of the filter.
FILTERED, FILTER_BITS = 3, 1 << 26

#: Phrases whose counts a task adds up across its shards before it hands them on.
MERGED_PHRASES = 500_000

#: Language of texts that name none.
NO_LANGUAGE = "und"

#: Signs that end a piece of text (no phrase crosses them), and that separate
#: words within one.
BREAKS, GAPS = ".,;:!?\n\v\f\r", " \t"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_BREAK, _IS_GAP = (np.isin(np.arange(256), [ord(c) for c in signs]) for signs in (BREAKS, GAPS))


def _cut(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only at breaks."""
    while len(text) > size:
        at = max(text.rfind(sign, 0, size) for sign in BREAKS) + 1
        if not at:
            later = [p for sign in BREAKS if (p := text.find(sign, size)) >= 0]
            at = min(later) + 1 if later else len(text)
        yield text[:at]
        text = text[at:]
    yield text


def shards(batches: Iterator[pa.RecordBatch], size: int = SHARD_CHARS) -> Iterator[tuple[str, list[str]]]:
    """(language, texts) from rows of ``lang`` and ``text``; no shard is much
    larger than ``size`` characters, however long a text is."""
    waiting: dict[str, list[str]] = {}
    length = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in _cut(text.as_py() or "", size):
                waiting.setdefault(NO_LANGUAGE if lang is None else lang, []).append(part)
                length += len(part)
                if length >= size:
                    yield from waiting.items()
                    waiting, length = {}, 0
    yield from waiting.items()


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Ranks of places by two small keys, equal for equal ones, from 0."""
    joined = keys[0].astype(np.int64) << 32 | keys[1]
    order = np.argsort(joined)
    new = np.diff(joined[order], prepend=-1) != 0
    ranks = np.empty(len(joined), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks


@dataclass
class Phrases:
    """The different phrases of one length: where each occurs first in the
    text, and how often it occurs."""

    length: int
    place: np.ndarray
    count: np.ndarray


class WordIndex:
    """The sorted suffixes of a shard's words, with the word before each.

    ``words`` is the text as word ids from 1, with 0 at every break between
    pieces. Suffixes are sorted by their first ``longest`` words.
    """

    def __init__(self, texts: list[str], longest: int = LONGEST):
        data, offsets = utf8_block(pa.array(texts, pa.large_string()))
        data = _LOWER[data]
        breaks = _IS_BREAK[data]
        inside = ~(breaks | _IS_GAP[data])
        starts = np.diff(inside, prepend=False) & inside
        edges = offsets[:-1][offsets[:-1] < len(data)]
        starts[edges] = inside[edges]
        after = np.append(starts[1:] | ~inside[1:], True) if len(inside) else inside
        start, end = np.flatnonzero(starts), np.flatnonzero(inside & after) + 1
        bounds = np.stack((start, end), axis=1).ravel()
        parts = pa.Array.from_buffers(
            pa.large_binary(),
            max(0, len(bounds) - 1),
            [None, pa.py_buffer(bounds.astype(np.int64) if len(bounds) else np.zeros(1, np.int64)), pa.py_buffer(data)],
        )
        coded = parts.take(pa.array(np.arange(0, len(parts), 2))).dictionary_encode()
        self.spelling, self.n_words = coded.dictionary, len(start)
        piece = np.cumsum(breaks)[start] + np.searchsorted(offsets, start, "right") if len(start) else start
        ids = coded.indices.to_numpy() + 1
        new_piece = np.flatnonzero(np.diff(piece))
        self.words = np.concatenate((np.insert(ids, new_piece + 1, 0), np.zeros(longest, ids.dtype))).astype(np.int64)
        self.longest = longest
        self._sort()

    def _sort(self) -> None:
        """Sort suffixes by doubling: the ranks of two halves rank a whole."""
        ranks, known = self.words, 1
        while known < self.longest:
            step = min(known, self.longest - known)
            ranks = _ranks(ranks, np.append(ranks[step:], np.zeros(step, ranks.dtype)))
            known += step
        self.suffixes = np.argsort(ranks, kind="stable")
        self.row = np.empty_like(self.suffixes)
        self.row[self.suffixes] = np.arange(len(self.suffixes))
        #: For each suffix, the row of the one that starts a word later.
        self.next_row = self.row[np.minimum(self.suffixes + 1, len(self.suffixes) - 1)]

    def phrases(self, allowed: list[np.ndarray]) -> Iterator[Phrases]:
        """All phrases of one word, then of two, and so on. ``allowed`` tells for
        each place of the text whether phrases may hold the word that starts
        there, then the pair of words, and so on; none is asked about more words
        than the last of these."""
        first = self.words[self.suffixes]
        inside = (first > 0) & allowed[0][self.suffixes]
        interval = np.cumsum(np.diff(first, prepend=-1) != 0)
        yield self._counted(1, interval, inside)
        for length in range(2, self.longest + 1):
            # a word before a phrase makes a longer one: rows that start with the same
            # word and go on in the same interval are the new interval
            rest = interval[self.next_row]
            interval = np.cumsum((np.diff(first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
            inside = inside & inside[self.next_row] & allowed[min(length, len(allowed)) - 1][self.suffixes]
            if not inside.any():
                return
            yield self._counted(length, interval, inside)

    def _counted(self, length: int, interval: np.ndarray, inside: np.ndarray) -> Phrases:
        rows = np.flatnonzero(inside)
        heads = np.flatnonzero(np.diff(interval[rows], prepend=-1))
        return Phrases(length, self.suffixes[rows[heads]], np.diff(np.append(heads, len(rows))))

    def hashes(self, lang: str) -> list[np.ndarray]:
        """Hashes of the word, of the pair of words and so on that start at each
        place; equal in all shards of a language."""
        data, offsets = utf8_block(self.spelling.cast(pa.large_string()))
        name = lang.encode() + b"\0"
        seed = RangeHashes(np.frombuffer(name, np.uint8)).of(np.array([0]), np.array([len(name)]))
        of_word = np.append(seed, mix(RangeHashes(data).of(offsets[:-1], offsets[1:]) ^ seed))[self.words]
        found = [of_word]
        for length in range(1, FILTERED):
            found.append(mix(found[-1] * np.uint64(3) + np.append(of_word[length:], np.repeat(seed, length))))
        return found

    def spelled(self, found: Phrases) -> pa.Array:
        """The phrases' words, joined by spaces."""
        words = [self.spelling.take(pa.array(self.words[found.place + k] - 1)) for k in range(found.length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.string())


def _hash_counts(texts: DataFrame) -> DataFrame:
    """``hash`` and count ``n`` of every sequence of up to ``FILTERED`` words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in shards(batches):
            index = WordIndex(part, FILTERED)
            for found, hashes in zip(index.phrases([np.ones(len(index.words), bool)]), index.hashes(lang)):
                columns = [pa.array(hashes[found.place].view(np.int64)), pa.array(found.count)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "n"])

    # shards have counted already and share few sequences: a second count before the shuffle would only take memory
    return texts.mapInArrow(rows, "hash bigint, n bigint").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))


def _frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every hash of a sequence that occurs ``least`` times; the
    driver receives at most ``FILTER_BITS / 64`` rows."""
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    frequent = _hash_counts(texts).where(F.col("n") >= least)
    filled = frequent.groupBy(F.floor(bit / 64).alias("place")).agg(F.bit_or(mask).alias("mask")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[filled.column("place").to_numpy()] = filled.column("mask").to_numpy()
    return bits


def _allowed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes.view(np.int64) % FILTER_BITS).astype(np.int64)
    return (bits[bit >> 6] >> (bit & 63)) & 1 == 1


def phrase_counts(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (its length) and ``n`` for every phrase of
    up to ``longest`` words that occurs ``least`` times in texts of a language.
    The empty phrase counts all words of the language."""
    bits = texts.sparkSession.sparkContext.broadcast(_frequent_bits(texts, least))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for lang, part in shards(batches):
            index = WordIndex(part, longest)
            waiting.append(counted(lang, pa.array([""]), 0, np.array([index.n_words])))
            for found in index.phrases([_allowed(bits.value, hashes) for hashes in index.hashes(lang)]):
                waiting.append(counted(lang, index.spelled(found), found.length, found.count))
            if sum(map(len, waiting)) > MERGED_PHRASES:
                waiting = [merged(waiting)]
                if len(waiting[0]) > MERGED_PHRASES // 2:
                    yield from waiting.pop().to_batches()
        if waiting:
            yield from merged(waiting).to_batches()

    def counted(lang: str, phrase: pa.Array, words: int, count: np.ndarray) -> pa.Table:
        same = pa.array([lang]).take(pa.array(np.zeros(len(phrase), np.int64)))
        columns = [same, phrase, pa.array(np.full(len(phrase), words, np.int32)), pa.array(count.astype(np.int64))]
        return pa.Table.from_arrays(columns, names)

    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(names[:3], use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns([*names[:3], "n"]).select(names)

    names = ["lang", "phrase", "words", "n"]
    counts = texts.mapInArrow(rows, "lang string, phrase string, words int, n bigint")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``lang``,
    ``text``; other columns are ignored).

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least
    ``least``, is cut in two at every place: with parts that occur ``l`` and
    ``r`` times among ``n`` words, a cut scores 1000 a n / (l r), rounded down.
    The lowest cut counts, of equal ones the first. Phrases that never occur
    outside a longer one are left out. Equal scores are ordered by ``a``, then
    by the phrase. NULL texts are empty; texts without a language are ``und``;
    repeated rows count as often as they come.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    counts = scratch.keep(phrase_counts(docs.select("lang", "text"), longest, least), "counts")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    part = counts.where("words > 0").select("lang", "phrase", "n")
    word = F.split("phrase", " ")
    cuts = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    )
    cuts = cuts.select(
        "*",
        F.array_join(F.slice(word, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(word, F.col("cut") + 1, F.col("words")), " ").alias("right"),
    )
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = scratch.keep(cuts, "cuts")
    # what is left of a phrase without its last or first word, where that is as frequent only
    last, first = F.col("cut") == F.col("words") - 1, F.col("cut") == 1
    covered = (
        cuts.where(last & (F.col("l") == F.col("a")))
        .select("lang", F.col("left").alias("phrase"))
        .unionByName(cuts.where(first & (F.col("r") == F.col("a"))).select("lang", F.col("right").alias("phrase")))
        .distinct()
    )
    score = F.expr(
        "(cast(a * 1000 as decimal(19,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))"
    )
    scored = cuts.join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = (
        weakest.join(covered, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
    found = cut_lineage(found)
    scratch.remove()
    return found
