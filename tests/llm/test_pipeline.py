"""The corpus pipeline on stored documents with planted cases, all made up."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from pyspark.sql import functions as F
from tests.conftest import data_root


def test_planted_documents_take_their_way(spark):
    base, folder = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="barlake-corpus-")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    item = benchmark.orderBy(F.desc(F.length("text")), "item_id").first().text
    clean = " ".join(f"plain words number {i} about rivers" for i in range(40))
    other = " ".join(f"quiet towns {i * 7} beside mountains and lakes" for i in range(30))
    planted = {
        900_001: clean,
        900_002: clean + " indeed",
        900_003: "12 34 -- 56",
        900_004: None,
        900_005: f"{other} {item} {other[::-1]}",
        900_006: " ".join(f"a {i} different thing was said by no one" for i in range(25)),
    }
    rows = [(i, text, None, "made up", len(text or "")) for i, text in planted.items()]
    documents.unionByName(spark.createDataFrame(rows + rows[-1:], documents.schema)).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    found = tokens.where("doc_id > 900000").collect()
    assert sorted(r.doc_id for r in found) == [900_001, 900_006]
    assert tokens.where("NOT decodes OR n_tokens != size(token_ids)").count() == 0
    assert tokens.count() == tokens.select("doc_id").distinct().count() > 100
