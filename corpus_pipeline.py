"""From raw documents to training tokens.

Stages run in order, each on all that the one before it kept: texts without a
language go, one document of each group of near duplicates stays, passages that
repeat across documents are cut, documents that hold benchmark items go, and
what is left is tokenised.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import bpe, decontamination, jaccard_join, language_id, repeats
from barlake.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    found = language_id.predicted_language(F.col("text"), language_id.language_samples(docs))
    return docs.withColumn("_found", found).where(F.col("_found.lang_pred") != language_id.UNDETERMINED).drop("_found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; repeated rows once."""
    groups = jaccard_join.near_duplicates(docs.select("doc_id", "text"))
    kept = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    return (
        docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
        .withColumn("_copy", F.when(F.col("doc_id").isNull(), 1).otherwise(copy))
        .where("_copy = 1")
        .drop("_copy")
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that several places share."""
    cut = repeats.without_repeats(docs, whole_signs=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.contaminated(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    source = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "text", bpe.round_trip(F.col("text"), source).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is written to the
    shared checkpoint folder and read again, so a lost executor costs at most
    the stage that it was lost in."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
