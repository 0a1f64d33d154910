"""The corpus operators applied to the stored tables, with production settings.

Each function takes the session and a folder of Parquet tables and returns one
row per document, page or conversation, with digests of what the operator made
in place of long texts.
"""

from __future__ import annotations

import os
import uuid
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    bpe,
    chat_format,
    decontamination,
    jaccard_join,
    language_id,
    licences,
    phrases,
    quality,
    repeats,
    token_counts,
    toxicity,
    web_archive,
)
from barlake.session import checkpoint_root, cut_lineage


#: Tokens that a training sequence takes.
TRAINED_TOKENS = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """The fifth of the documents from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled languages of the
    documents that are not held out."""
    docs = _table(spark, folder, "documents")
    samples = language_id.language_samples(docs.where(~_held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        language_id.predicted_language(F.col("text"), samples).alias("found"),
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the
    text they decode to. ``vocabulary`` is the path of a byte-level BPE file,
    by default the 50k one in the folder that TOKENIZER_DIR names."""
    source = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), source).alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Size and token count of each document, and whether it is over the length
    of a training sequence (``TRAINED_TOKENS``). ``vocabulary`` as for
    ``document_tokens``."""
    source = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = token_counts.token_counts(_table(spark, folder, "documents"), source)
    return counts.withColumn("over_limit", F.col("n_tokens") > TRAINED_TOKENS)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base rules and verdict for each document; the labelled good documents
    are the trusted target."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").where(F.col("quality") == 1)
    return quality.judge(docs, trusted).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of the documents
    that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    terms, weights = toxicity.train(docs, labels.where(~_held_out(F.col("doc_id"))))
    return toxicity.score(docs, terms, weights).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document declares, if any."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licences.document_licences(docs, licences.train(docs))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of each document."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when repeated passages are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.contaminated(docs, _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page under the shared checkpoint folder, then list the
    records that the archives hold."""
    target = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    written = cut_lineage(web_archive.write_archives(_table(spark, folder, "pages"), target))
    # one archive a task: there are few rows, each of them a large file
    return web_archive.read_archives(written.repartition(max(1, written.count()), "path"), target)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and
    describe, read back from the transcripts, their turns and what the loss
    mask covers."""

    @F.arrow_udf(
        "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>"
    )
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, covered in zip(formatted, spans):
            text = text.as_py()
            turns = chat_format.parse(text)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            loss = "".join(chat_format.unescape(text[s["start"] : s["stop"]]) for s in covered.as_py())
            rows.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": sha256(said.encode()).hexdigest(),
                    "loss_chars": len(loss),
                    "loss_sha256": sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(text),
                }
            )
        longs = ("n_turns", "loss_chars", "formatted_chars")
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        return pa.array(rows, pa.struct([(n, pa.int64() if n in longs else pa.string()) for n in names]))

    chats = chat_format.format_chats(chat_format.message_events(turns))
    return chats.withColumn("found", read_back("formatted", "loss_spans")).select("conv_id", "found.*")
