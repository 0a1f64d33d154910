"""Token counts against the ids that encoding gives. All texts are made up."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from barlake.llm import bpe, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_encoded_ids(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = [
        None, "", " ", "one two two", "It's we'll 12,345 — é ß\n\n  x\t", "a<|endoftext|>b <|endoftext|>", "<|endoftext|>",
        "ab" * 5000, "word " * 3000, "日本語 text", "one two two",
    ]
    rows = [*enumerate(texts), (2, " "), (3, "one two two"), (3, "another"), (None, "one"), (None, "one"), (None, None)]
    docs = spark.createDataFrame([(i, t, "w", 5) for i, t in rows], "doc_id long, text string, word string, n long")
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    source = bpe.read_vocabulary(vocabulary)
    found = token_counts.token_counts(docs.repartition(3), source).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_rare_words_are_counted_like_common_ones(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_WORDS", 2)
    source = bpe.read_vocabulary(vocabulary)
    docs = spark.createDataFrame([(i, f"the the of words{i} and more{i % 3}") for i in range(50)], "doc_id long, text string")
    ids = docs.select("doc_id", bpe.encode(docs["text"], source).alias("ids")).collect()
    found = token_counts.token_counts(docs, source).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {r.doc_id: len(r.ids) for r in ids}


def test_no_documents_have_no_counts(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(docs, bpe.read_vocabulary(vocabulary)).count() == 0
