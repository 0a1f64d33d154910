"""Language identification by cross-parsing.

Each language is represented by the suffix automaton of a sample of its text.
A document is cut greedily into the longest phrases that occur in a language's
sample; the language whose sample needs the fewest phrases per byte wins. Text
in the language of the sample falls into few long phrases, other text into
many short ones, so no features or weights have to be chosen.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrow_text import utf8_block

#: The label of texts without any letter.
UNDETERMINED = "und"

#: Texts per language from which the sample is taken, and its size in bytes.
SAMPLE_TEXTS, SAMPLE_BYTES = 64, 24_000

#: Texts are parsed in blocks of this many bytes (a phrase ends with its
#: block), so that long and short texts advance side by side.
BLOCK = 512


def letters(text: Column) -> Column:
    """``text`` in lower case with one space for each run of other signs."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def language_samples(
    labelled: DataFrame, texts: int = SAMPLE_TEXTS, size: int = SAMPLE_BYTES
) -> tuple[tuple[str, bytes], ...]:
    """One sample of at most ``size`` bytes per language of ``labelled``
    (``text``, ``lang``), from the ``texts`` different texts with the smallest
    hashes. Rows without a language or without letters are not used. Only these
    bounded samples reach the driver."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("h")
    )
    by_hash = Window.partitionBy("lang").orderBy("h")
    chosen = (
        usable.select("lang", "h").distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= texts)
    )
    hashes = [row.h for row in chosen.select("h").distinct().collect()]
    share = max(1, 2 * size // texts)
    rows = (
        usable.where(F.col("h").isin(hashes))
        .groupBy("lang", "h")
        .agg(F.min(F.substring(letters(F.col("text")), 1, share)).alias("text"))
        .collect()
    )
    samples: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.h)):
        samples[row.lang] = (samples.get(row.lang, b"") + row.text.encode() + b"\n")[:size]
    return tuple(sorted(samples.items()))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of
    ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


class Parser:
    """The samples' automata as one transition table.

    An entry is ``2 * next row + 1`` where the phrase ends before the symbol,
    else ``2 * next row``. Symbol 0 stands for bytes that no sample holds and
    the last symbol fills up short blocks.
    """

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [lang for lang, _ in samples]
        used = sorted(set(b"".join(sample for _, sample in samples)))
        self.symbol = np.zeros(256, np.int64)
        self.symbol[used] = np.arange(1, len(used) + 1)
        self.fill, self.width = len(used) + 1, len(used) + 2
        rows, self.start = [], []
        for _, sample in samples:
            base = len(rows)
            self.start.append(base * self.width)
            moves = suffix_automaton(self.symbol[np.frombuffer(sample, np.uint8)].tolist())
            restart = np.full(self.width, 2 * base * self.width + 1)
            for symbol, state in moves[0].items():
                restart[symbol] = 2 * (base + state) * self.width + 1
            for state_moves in moves:
                row = restart.copy()
                for symbol, state in state_moves.items():
                    row[symbol] = 2 * (base + state) * self.width
                row[self.fill] = 2 * base * self.width
                rows.append(row)
        self.table = np.concatenate(rows).astype(np.int32 if len(rows) * self.width < 2**30 else np.int64)

    def phrase_rates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per byte of each text (rows) by language (columns)."""
        sizes = np.diff(offsets)
        blocks = np.maximum(1, -(-sizes // BLOCK))
        first = np.concatenate(([0], np.cumsum(blocks)))
        lanes = np.full((first[-1], BLOCK), self.fill, np.uint8 if self.width <= 256 else np.int16)
        place = np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], sizes)
        lanes.ravel()[place] = self.symbol[data]
        lanes = np.ascontiguousarray(lanes.T)
        rates = np.empty((len(sizes), len(self.languages)))
        for k, start in enumerate(self.start):
            at = np.full(lanes.shape[1], start, self.table.dtype)
            ended = np.ones(lanes.shape[1], np.int32)
            for symbols in lanes:
                step = self.table[at + symbols]
                ended += step & 1
                at = step >> 1
            rates[:, k] = np.add.reduceat(ended, first[:-1]) / np.maximum(sizes, 1)
        return rates


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, bytes], ...]) -> Parser:
    """One parser per worker process, built from the samples it is sent."""
    return Parser(samples)


def identify(samples: tuple[tuple[str, bytes], ...], texts: pa.Array, step: int = 4_000_000) -> pa.Array:
    """Structs (lang_pred, score) for ``texts``, about ``step`` bytes at a time."""
    model = parser(samples)
    data, offsets = utf8_block(texts)
    best, margin = [], []
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + step, "right")) - 1)
        part = offsets[low : high + 1]
        rates = model.phrase_rates(data[part[0] : part[-1]], part - part[0])
        ranked = np.sort(rates, axis=1)
        best.append(rates.argmin(axis=1))
        margin.append(1 - ranked[:, 0] / ranked[:, 1] if rates.shape[1] > 1 else np.ones(len(rates)))
        low = high
    names = pa.array(model.languages).take(pa.array(np.concatenate(best) if best else np.empty(0, np.int64)))
    score = pa.array(np.concatenate(margin) if margin else np.empty(0))
    return pa.StructArray.from_arrays([names.cast(pa.string()), score], ["lang_pred", "score"])


def predicted_language(text: Column, samples: tuple[tuple[str, bytes], ...]) -> Column:
    """Struct (``lang_pred``, ``score``) of each whole text.

    ``score`` is 0 where two languages need equally many phrases and nears 1 as
    the runner-up needs many times more. NULL, empty and letterless texts are
    ``und`` with score 0, and so is everything where there is no sample; ties
    go to the first language in alphabetical order.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not samples:
        return none

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def cross_parse(texts: pa.Array) -> pa.Array:
        return identify(samples, texts)

    found = cross_parse(letters(F.coalesce(text, F.lit(""))))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)
