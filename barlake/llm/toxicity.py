"""Toxicity scores from misspelling-tolerant insult matching.

A lexicon of insults is held as a trie. Words are read by the trie's
intersection with Levenshtein automata: a state is the set of trie nodes that
the word so far reaches within the allowed edits, and states are built as texts
need them. Each match is judged in its context: words that address somebody
speak for abuse, quotation marks and reporting words for quotation. A logistic
regression on these counts gives the score.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: English insults that are looked for besides those that labels teach.
INSULTS = (
    "bastard", "bitch", "clown", "coward", "creep", "cretin", "crap", "degenerate", "dimwit", "disgusting",
    "dumb", "dumbass", "fool", "fraud", "freak", "garbage", "idiot", "idiotic", "ignorant", "imbecile",
    "jackass", "jerk", "liar", "loser", "lunatic", "moron", "nitwit", "parasite", "pathetic", "pig",
    "scum", "scumbag", "shit", "stupid", "trash", "ugly", "useless", "vermin", "worthless", "wretched",
)

#: Words that address somebody, and words that report what somebody said.
ADDRESSING = frozenset({"you", "your", "yours", "youre", "ur", "u", "yourself", "he", "she", "they", "them"})
REPORTING = frozenset({"said", "says", "quote", "quoted", "wrote", "called", "calling", "word", "term", "means"})

#: Words on either side of a match that make up its context.
CONTEXT = 6

#: Terms of at least this length may differ from a word by one edit.
FUZZY_LENGTH = 5

#: Labelled documents that are learned from, at most.
LABELLED_DOCUMENTS = 20_000

#: Share of the documents with a learned term that are toxic, at least.
TOXIC_SHARE = 0.9

FEATURES = ("exact", "misspelt", "quoted", "addressed", "different", "density")

_TOKEN = re.compile(r"[^\W_]+|[\"“”«»]")


class Lexicon:
    """The terms' trie, read through Levenshtein automata."""

    def __init__(self, terms: tuple[str, ...]):
        self.children: list[dict[str, int]] = [{}]
        self.edits, self.term = [0], [""]
        for term in terms:
            node = 0
            allowed = int(len(term) >= FUZZY_LENGTH)
            for sign in term:
                if sign not in self.children[node]:
                    self.children[node][sign] = len(self.children)
                    self.children.append({})
                    self.edits.append(0)
                    self.term.append("")
                node = self.children[node][sign]
                self.edits[node] = max(self.edits[node], allowed)
            self.term[node] = term
        self.edits[0] = int(any(len(t) >= FUZZY_LENGTH for t in terms))
        self.signs = frozenset("".join(terms))
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[str, int] | None] = []
        self.first = self.state({(0, 0)})

    def state(self, reached: set[tuple[int, int]]) -> int:
        """The number of the state that holds ``reached`` (node, edits) and
        what further missing letters reach; -1 if nothing is reached."""
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.edits[child] and (child, edits + 1) not in reached:
                    reached.add((child, edits + 1))
                    todo.append((child, edits + 1))
        if not reached:
            return -1
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = [
                (edits, self.term[node])
                for node, edits in key
                if self.term[node] and (not edits or len(self.term[node]) >= FUZZY_LENGTH)
            ]
            self.found.append(min(ends)[::-1] if ends else None)
        return self.states[key]

    def step(self, state: int, sign: str) -> int:
        reached = set()
        for node, edits in self.sets[state]:
            for letter, child in self.children[node].items():
                if letter == sign:
                    reached.add((child, edits))
                elif edits < self.edits[child]:
                    reached.add((child, edits + 1))
            if edits < self.edits[node]:
                reached.add((node, edits + 1))
        self.moves[state][sign] = new = self.state(reached)
        return new

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its distance, if one is near enough."""
        state = self.first
        for sign in word:
            if sign not in self.signs:
                sign = ""
            state = self.moves[state][sign] if sign in self.moves[state] else self.step(state, sign)
            if state < 0:
                return None
        return self.found[state]


@lru_cache(maxsize=2)
def lexicon(terms: tuple[str, ...]) -> Lexicon:
    """One lexicon per worker process."""
    return Lexicon(terms)


def evidence(texts: list[str], terms: tuple[str, ...]) -> np.ndarray:
    """The counts in ``FEATURES`` for each text, on a logarithmic scale."""
    tokens = [_TOKEN.findall(text.lower()) for text in texts]
    model = lexicon(terms)
    matched = {word: hit for word in set().union(*tokens) if (hit := model.match(word))}
    out = np.zeros((len(texts), len(FEATURES)))
    for row, signs in zip(out, tokens):
        hits = [i for i, word in enumerate(signs) if word in matched]
        if not hits:
            continue
        for i in hits:
            near = signs[max(0, i - CONTEXT) : i + CONTEXT + 1]
            row[0 if matched[signs[i]][1] == 0 else 1] += 1
            before = sum(s in '"“”«»' for s in signs[max(0, i - CONTEXT) : i])
            after = sum(s in '"“”«»' for s in signs[i + 1 : i + CONTEXT + 1])
            if before and after or not REPORTING.isdisjoint(near):
                row[2] += 1
            elif not ADDRESSING.isdisjoint(near):
                row[3] += 1
        row[4] = len({matched[signs[i]][0] for i in hits})
        row[5] = 1000 * len(hits) / len(signs)
    return np.log1p(out)


def with_evidence(docs: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Add one column for each of ``FEATURES`` to ``docs``."""

    @F.arrow_udf("array<double>")
    def count(texts: pa.Array) -> pa.Array:
        rows = [evidence([t.as_py() for t in texts[k : k + 500]], terms) for k in range(0, len(texts), 500)]
        flat = np.concatenate([np.empty(0), *(r.ravel() for r in rows)])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32)), pa.array(flat))

    found = docs.withColumn("_found", count(F.coalesce("text", F.lit(""))))
    return found.withColumns({name: F.col("_found")[k] for k, name in enumerate(FEATURES)}).drop("_found")


def learned_terms(labelled: DataFrame) -> tuple[str, ...]:
    """Words that mark toxic documents of ``labelled`` (``text``, ``toxic``):
    almost all documents with the word are toxic, and more of them than chance
    explains. The likelihood ratio that a word must reach grows with the number
    of different words, so that less than one is expected to reach it by chance,
    however many documents there are."""
    found = labelled.select(
        F.col("toxic").cast("int").alias("toxic"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))).alias("word"),
    )
    counts = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).persist()
    try:
        total, toxic = labelled.agg(F.count("*"), F.sum(F.col("toxic").cast("int"))).first()
        n_words = counts.count()
        if not n_words or not 0 < (toxic or 0) < total:
            return ()
        ratio = F.lit(0.0)
        for with_word, share in ((F.col("toxic"), toxic / total), (F.col("all") - F.col("toxic"), 1 - toxic / total)):
            for seen, size in ((with_word, F.col("all")), (share * total - with_word, total - F.col("all"))):
                ratio += F.when(seen > 0.5, 2 * seen * F.log(seen / (size * share))).otherwise(0.0)
        marks = F.col("toxic") >= F.greatest(F.lit(TOXIC_SHARE), F.lit(toxic / total)) * F.col("all")
        telling = counts.where(marks & (ratio > 2 * log(n_words)))
        return tuple(sorted(row.word for row in telling.select("word").collect()))
    finally:
        counts.unpersist()


def train(docs: DataFrame, labels: DataFrame) -> tuple[tuple[str, ...], list[float]]:
    """The lexicon, and the regression's coefficients with the intercept last.

    At most ``LABELLED_DOCUMENTS`` labelled documents, by hash, are used; that
    bound is what allows the broadcast. Without both labels the score depends
    on exact matches alone.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_DOCUMENTS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    terms = tuple(sorted({*INSULTS, *learned_terms(labelled)}))
    rows = with_evidence(labelled, terms).select(F.col("toxic").cast("double").alias("label"), *FEATURES).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return terms, [2.0, *[0.0] * (len(FEATURES) - 1), -1.0]
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        model = LogisticRegression(regParam=1e-4).fit(vectors)
        return terms, [*map(float, model.coefficients), float(model.intercept)]
    finally:
        rows.unpersist()


def toxicity_score(weights: list[float]) -> Column:
    """Probability that a document with the columns of ``FEATURES`` is toxic."""
    total = sum((F.col(name) * w for name, w in zip(FEATURES, weights)), F.lit(weights[-1]))
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, terms: tuple[str, ...], weights: list[float]) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``. Empty and NULL texts score as texts
    without a match."""
    return with_evidence(docs, terms).withColumn("score", toxicity_score(weights)).drop(*FEATURES)
