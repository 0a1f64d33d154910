"""Token counts of whole texts without their token ids.

Texts are made of few different short words (pre-tokens), so each different one
is encoded once for the whole corpus and its number of pieces is joined to the
word frequencies of every document. The commonest words, which nearly every
document has, are looked up in a broadcast table of bounded size where texts are
split; only the frequencies of the rest are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bpe import portions, vocabulary
from barlake.llm.scratch import Scratch
from barlake.session import cut_lineage

#: Rows of the broadcast table of common words, and the longest word in bytes
#: that it takes: at most some 10 MB, whatever the corpus.
COMMON_WORDS, COMMON_BYTES = 100_000, 48


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def word_uses(texts: DataFrame, source: str) -> DataFrame:
    """``word`` and how often it ``uses`` occurs, for every different word of
    the column ``text``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch.column("text")):
                found = vocabulary(source).cut(part)[0].value_counts()
                yield _batch({"word": found.field("values").cast(pa.binary()), "uses": found.field("counts")})

    return texts.select("text").mapInArrow(rows, "word binary, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))


def token_parts(texts: DataFrame, source: str, common: dict[bytes, int]) -> DataFrame:
    """What each row's text is made of, by ``doc_id`` and ``copy``: a row with
    its ``n_bytes`` and the tokens ``n`` of its common words, and a row for each
    other word with how often it occurs. ``key`` is the word behind a ``w``, or
    something of the text's own, so that texts spread like words."""
    known = texts.sparkSession.sparkContext.broadcast(common)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in portions(batch.column("text")):
                words, n_words = vocabulary(source).cut(part)
                coded = words.dictionary_encode()
                spelled = coded.dictionary.to_pylist()
                pieces = np.array([known.value.get(word, 0) for word in spelled], np.int64)
                used = coded.indices.to_numpy()
                so_far = np.concatenate(([0], np.cumsum(pieces[used])))
                tokens = np.diff(so_far[np.concatenate(([0], np.cumsum(n_words)))])
                rare = pieces[used] == 0
                owner = np.repeat(np.arange(len(part)), n_words)[rare]
                pair, times = np.unique(owner * len(spelled) + used[rare], return_counts=True)
                row = np.concatenate((np.arange(len(part)), pair // max(1, len(spelled)))) + at
                keys = pa.array([b"w" + word for word in spelled], pa.binary()).take(pa.array(pair % max(1, len(spelled))))
                sizes = pa.array([len(text.encode()) for text in part], pa.int64())
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "copy": batch.column("copy").take(pa.array(row)),
                    "key": pa.concat_arrays([batch.column("own").slice(at, len(part)), keys]),
                    "n": pa.array(np.concatenate((tokens, times)).astype(np.int64)),
                    "n_bytes": pa.concat_arrays([sizes, pa.nulls(len(pair), pa.int64())]),
                }
                yield _batch(columns)
                at += len(part)

    schema = "doc_id bigint, copy bigint, key binary, n bigint, n_bytes bigint"
    own = F.xxhash64("doc_id", "copy").cast("string").cast("binary")
    return texts.select("doc_id", "copy", "text", own.alias("own")).mapInArrow(rows, schema)


def pieces(word: Column, source: str) -> Column:
    """How many tokens a word is encoded to."""

    @F.arrow_udf("bigint")
    def count(words: pa.Array) -> pa.Array:
        model = vocabulary(source)
        return pa.array([model.pieces(w.as_py()) for w in words], pa.int64())

    return count(word)


def token_counts(docs: DataFrame, source: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    ``source`` is the text of a byte-level BPE vocabulary file. Special tokens
    that a text spells out count as one. NULL counts as the empty text, which
    has no tokens; repeated rows and NULL ids are reported as they come.
    """
    scratch = Scratch(docs.sparkSession, "token-counts")
    known = word_uses(docs, source).withColumn("pieces", pieces(F.col("word"), source))
    known = scratch.keep(known, "words")
    common = known.where(F.octet_length("word") <= COMMON_BYTES).orderBy(F.desc("uses"), "word").limit(COMMON_WORDS)
    common = common.select("word", "pieces").toArrow()
    common = dict(zip(common.column("word").to_pylist(), common.column("pieces").to_pylist()))
    # rows that are equal in one partition share a copy number; they are told apart by counting
    copy = F.xxhash64(F.spark_partition_id(), "text")
    parts = token_parts(docs.select("doc_id", "text", copy.alias("copy")), source, common)
    rest = known.select(F.concat(F.lit(b"w"), "word").alias("key"), "pieces")
    is_text = F.col("n_bytes").isNotNull()
    totals = (
        parts.join(rest, "key", "left")
        .groupBy("doc_id", "copy")
        .agg(
            F.sum(F.when(is_text, F.col("n")).otherwise(F.col("n") * F.col("pieces"))).alias("n_tokens"),
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").alias("copies"),
        )
    )
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    totals = totals.select("doc_id", "n_bytes", F.expr("n_tokens div copies").alias("n_tokens"), each.alias("_")).drop("_")
    totals = cut_lineage(totals)
    scratch.remove()
    return totals
