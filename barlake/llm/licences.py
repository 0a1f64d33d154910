"""Licence scan: which licence the paragraphs of a document declare.

A sparse logistic regression over word n-grams proposes a licence family for
every paragraph, with an ``unknown`` class fitted on the paragraphs of one half of
the corpus itself. A prediction counts only where its probability passes a limit
calibrated on those of the other half, and where comparison
with the family's own wording confirms it. Scoring uses native column functions
and Spark ML's models; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.words import bind

#: The usual wording of notices and opening paragraphs, by licence family.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0": (
        "Dedicated to the public domain under CC0 1.0.",
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all "
        "of his or her rights to the work worldwide under copyright law.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}

UNKNOWN = "unknown"

#: Weight of the unknown class beside the rows of the templates, however many
#: paragraphs it is fitted on.
BACKGROUND = 2_000

#: Share of the corpus's paragraphs that may be taken for a licence, and the steps
#: in which the limit that keeps to it is set.
FALSE_SHARE, LIMIT_STEPS = 0.001, 10_000

#: Share of a template's word pairs that confirms a prediction.
MIN_SIMILARITY = 0.6

#: Paragraphs of more characters are judged in runs of ``STEP + OVERLAP`` words.
LONG, STEP, OVERLAP = 2_000, 150, 75

_LINE_END = r"(?>\r\n|[\r\n])"
# looks back only at line breaks: a pattern that looks back first is tried at every character
_PARAGRAPH_END = (
    rf"{_LINE_END}(?:(?<=[.:!?。！？][\"')\]]{{0,2}}[ \t]{{0,4}}[\r\n]{{1,2}})|(?:[^\p{{L}}\p{{N}}\r\n]*+{_LINE_END})+)"
)
_WORD = r"(?:\S++\s*+)"
_RUN = rf"(?=({_WORD}{{1,{STEP + OVERLAP}}}+)){_WORD}{{1,{STEP}}}+(?:{_WORD}{{1,{OVERLAP}}}+\z)?+"

_TOKEN = r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"


def terms(paragraph: Column) -> Column:
    """Lower-case words; versions and hyphenated names stay whole, also those
    that are wrapped at the hyphen."""
    unwrapped = F.regexp_replace(paragraph, r"-[\r\n]+[^\p{L}\p{N}]*", "-")
    return F.regexp_extract_all(F.lower(unwrapped), F.lit(_TOKEN), F.lit(0))


def pairs(items: Column) -> Column:
    """The different pairs of neighbouring words."""
    joined = F.transform(items, lambda w, i: F.concat_ws(" ", w, F.get(items, i + 1)))
    return F.array_distinct(F.slice(joined, 1, F.greatest(F.size(items) - 1, F.lit(0))))


def grams(items: Column) -> Column:
    """Single words and pairs."""
    return F.concat(items, pairs(items))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number ``place`` of each paragraph in its text, and the
    ``paragraph``.

    A paragraph ends at a line without words or at a line that ends a sentence;
    other line breaks only wrap it. One longer than ``LONG`` characters comes as
    several overlapping rows, such that each run of ``OVERLAP`` words is whole
    in one of them.
    """
    whole = docs.select("doc_id", F.posexplode(F.split("text", _PARAGRAPH_END)).alias("place", "paragraph"))
    runs = F.regexp_extract_all("paragraph", F.lit(_RUN), F.lit(1))
    runs = F.when(F.length("paragraph") > LONG, runs).otherwise(F.array("paragraph"))
    return whole.select("doc_id", "place", F.explode(runs).alias("paragraph"))


def templates(spark: SparkSession) -> DataFrame:
    """The constant table of families, wordings and their word pairs."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    table = spark.createDataFrame(rows, "family string, wording string")
    return table.select("family", "wording", bind(terms(F.col("wording")), pairs).alias("template_pairs"))


class LicenceModel:
    """The fitted classifier with its vocabulary and calibrated limit."""

    def __init__(self, telling: list[str], vectors: CountVectorizerModel, model: LogisticRegressionModel, limit: float):
        self.telling, self.vectors, self.model, self.limit = telling, vectors, model, limit
        self.families = [*sorted(TEMPLATES), UNKNOWN]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``family`` and ``probability`` to rows with ``terms``."""
        return self.classify(rows.withColumn("grams", bind(F.col("terms"), grams)))

    def classify(self, rows: DataFrame) -> DataFrame:
        """Replace the ``grams`` of rows by ``family`` and ``probability``."""
        scored = self.model.transform(self.vectors.transform(rows))
        names = F.array(*map(F.lit, self.families))
        return (
            scored.withColumn("_p", vector_to_array("probability"))
            .withColumn("family", names[F.col("prediction").cast("int")])
            .withColumn("probability", F.array_max("_p"))
            .drop("grams", "features", "rawPrediction", "prediction", "_p")
        )


def _background(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The whole corpus as far as the templates' n-grams tell its paragraphs apart:
    ``grams``, those n-grams that a paragraph has, and ``n``, how many different
    paragraphs of a ``half`` of the corpus have just these. Paragraphs that contain
    most of a template are left out."""
    wordings = known.select(terms(F.col("wording")).alias("terms"), "template_pairs").collect()
    single = sorted({w for row in wordings for w in row.terms})
    double = sorted({p for row in wordings for p in row.template_pairs})

    def shared_pairs(items: Column) -> Column:
        following = F.slice(items, 2, F.size(items))
        both = F.zip_with(items, following, lambda v, w: F.when(v.isin(single), F.concat(v, F.lit(" "), w)))
        return F.array_sort(F.array_distinct(F.filter(both, lambda p: p.isin(double))))

    shared = (
        paragraphs(docs)
        .select(terms(F.col("paragraph")).alias("terms"))
        .where(F.size("terms") > 2)
        .select(
            F.xxhash64("terms").alias("h"),
            F.array_sort(F.array_distinct(F.filter("terms", lambda w: w.isin(single)))).alias("words"),
            bind(F.col("terms"), shared_pairs).alias("pairs"),
        )
    )
    counted = shared.groupBy(F.pmod("h", F.lit(2)).alias("half"), "words", "pairs").agg(F.count_distinct("h").alias("n"))
    most = 0.5 * F.size("template_pairs")
    near = (F.size("pairs") >= most) & (F.size(F.array_intersect("template_pairs", "pairs")) >= most)
    return counted.join(F.broadcast(known), near, "left_anti").select("half", F.concat("words", "pairs").alias("grams"), "n")


def _limit(wrong: DataFrame, allowed: float) -> float:
    """The lowest limit that at most ``allowed`` paragraphs pass; ``wrong`` has
    ``n`` of each ``probability``."""
    step = F.ceil(F.col("probability") * LIMIT_STEPS).alias("step")
    passed = 0
    for row in sorted(wrong.groupBy(step).agg(F.sum("n").alias("n")).collect(), reverse=True):
        passed += row.n
        if passed > allowed:
            return row.step / LIMIT_STEPS
    return 0.0


def train(docs: DataFrame) -> LicenceModel:
    """Fit on the templates and on all paragraphs of the corpus.

    Each template gives a row for its whole wording and for every run of 6 and
    of 12 of its words. Words that many paragraphs have are no evidence, so only
    n-grams with a telling word are features. One half of the corpus fits the
    unknown class, the other one sets the limit.
    """
    known = templates(docs.sparkSession)
    background = _background(docs, known).persist()
    try:
        n = background.agg(F.sum("n")).first()[0] or 0
        counts = background.select(F.explode("grams").alias("w"), "n").groupBy("w").agg(F.sum("n").alias("n"))
        frequent = {row.w for row in counts.where(F.col("n") > max(3, 0.01 * n)).collect()}
        wording = known.select("family", terms(F.col("wording")).alias("terms"))
        telling = sorted({w for row in wording.collect() for w in row.terms} - frequent)
        runs = F.array(F.col("terms"))
        for length in (6, 12):
            starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - length + 1, F.lit(1)))
            runs = F.concat(runs, F.transform(starts, lambda i, n=length: F.slice("terms", i, n)))
        marked = (
            wording.select("family", F.explode(runs).alias("terms"))
            .where(F.arrays_overlap("terms", _words(telling)))
            .select("family", bind(F.col("terms"), grams).alias("grams"), F.lit(1.0).alias("weight"))
        )
        vocabulary = sorted(
            {g for row in marked.select("grams").collect() for g in row.grams if not frequent.issuperset(g.split(" "))}
        )
        vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features", binary=True)
        features = F.filter("grams", lambda g: g.isin(vocabulary)).alias("grams")
        halves = background.groupBy("half", features).agg(F.sum("n").alias("n"))
        weight = F.col("n") * (2 * BACKGROUND / max(n, 2 * BACKGROUND))
        unknown = halves.where("half = 0").select(F.lit(UNKNOWN).alias("family"), "grams", weight.alias("weight"))
        families = F.array(*map(F.lit, [*sorted(TEMPLATES), UNKNOWN]))
        rows = marked.unionByName(unknown)
        rows = rows.withColumn("label", (F.array_position(families, F.col("family")) - 1).cast("double"))
        learner = LogisticRegression(
            family="multinomial", regParam=2e-3, elasticNetParam=0.5, maxIter=40, weightCol="weight"
        )
        fitted = LicenceModel(telling, vectors, learner.fit(vectors.transform(rows)), 0.0)
        wrong = fitted.classify(halves.where("half = 1")).where(F.col("family") != UNKNOWN)
        fitted.limit = max(0.5, _limit(wrong, FALSE_SHARE * n / 2))
        return fitted
    finally:
        background.unpersist()


def _words(items: list[str]) -> Column:
    return F.array(*map(F.lit, items)) if items else F.array().cast("array<string>")


def licence_paragraphs(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The paragraphs that declare a licence: ``doc_id``, ``place``,
    ``paragraph``, ``family``, ``probability`` and ``similarity`` to the family's
    wording.

    Paragraphs without a telling word have no features, so they are unknown and
    need no scoring. NULL and empty texts have no paragraphs.
    """
    known = templates(docs.sparkSession)
    candidates = (
        paragraphs(docs)
        .withColumn("terms", terms(F.col("paragraph")))
        .where(F.arrays_overlap("terms", _words(model.telling)))
    )
    proposed = model.predict(candidates).where((F.col("family") != UNKNOWN) & (F.col("probability") > model.limit))
    alike = known.groupBy("family").agg(F.collect_list("template_pairs").alias("wordings"))
    share = F.transform(
        "wordings", lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.greatest(F.size(t), F.lit(1))
    )
    return (
        proposed.withColumn("pairs", bind(F.col("terms"), pairs))
        .join(F.broadcast(alike), "family")
        .withColumn("similarity", F.array_max(share))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .select("doc_id", "place", "paragraph", "family", "probability", "similarity")
    )


def document_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per ``doc_id``: the family of its clearest licence paragraph
    (``unknown`` without one), that paragraph's probability and similarity, all
    families found, and the number of licence paragraphs. Ties go to the first
    family in alphabetical order. Rows with one ``doc_id`` count as one document,
    in which a repeated row adds nothing."""
    found = licence_paragraphs(docs, model)
    none = F.lit(None)
    rows = found.unionByName(
        docs.select(
            "doc_id",
            none.cast("int").alias("place"),
            none.cast("string").alias("paragraph"),
            none.cast("string").alias("family"),
            none.cast("double").alias("probability"),
            none.cast("double").alias("similarity"),
        )
    )
    order = F.when(F.col("family").isNotNull(), F.struct(-F.col("similarity"), -F.col("probability"), "family"))
    return rows.groupBy("doc_id").agg(
        F.coalesce(F.min_by("family", order), F.lit(UNKNOWN)).alias("licence"),
        F.min_by("probability", order).alias("probability"),
        F.min_by("similarity", order).alias("similarity"),
        F.array_sort(F.collect_set("family")).alias("families"),
        F.count_distinct("place").alias("n_paragraphs"),
    )
