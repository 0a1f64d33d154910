"""Exact round trips of tokens, chats and archives on made-up rows."""

from __future__ import annotations

import os
import random

import pytest

from barlake.llm import bpe, chat_format, web_archive
from barlake.session import checkpoint_root
from pyspark.sql import functions as F

ODD = ["don't", "'ll", "''", "  ", "\n", " ", "é", "漢字", "12", "!?", "<|endoftext|>", "<|end", "😀", "\x85", "a" * 400]


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = ["".join(rng.choices(ODD, k=rng.randrange(12))) for _ in range(2000)]
    source = bpe.read_vocabulary(path)
    rows = (
        spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
        .withColumn("ids", bpe.encode(F.col("text"), source))
        .withColumn("back", bpe.decode(F.col("ids"), source))
        .orderBy("i")
        .collect()
    )
    known = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [r.ids for r in rows] == [*(k.ids for k in known), []]
    assert [r.back for r in rows] == [*texts, ""]


def test_chats_fold_events_and_round_trip(spark):
    events = [
        (1, 0, "message", None, "user", "hi <|im_end|> <|| <"),
        (1, 1, "delta", "m1", "assistant", "wro"),
        (1, 2, "delta", "m1", "assistant", "ng"),
        (1, 2, "delta", "m1", "assistant", "ng"),
        (1, 3, "regenerate", "m1", None, None),
        (1, 4, "delta", "m1", "assistant", "ri"),
        (1, 5, "delta", "m1", "assistant", "ght"),
        (1, 6, "message", "m2", "user\nx", "old"),
        (1, 7, "edit", "m2", None, "new"),
        (1, 8, "edit", "gone", None, "ignored"),
        (2, 0, "message", None, None, None),
    ]
    rows = chat_format.format_chats(spark.createDataFrame(events, chat_format.EVENT_SCHEMA)).collect()
    found = {r.conv_id: r for r in rows}
    assert chat_format.parse(found[1].formatted) == [
        ("user", "hi <|im_end|> <|| <"), ("assistant", "right"), ("user\nx", "new"),
    ]
    assert [found[1].formatted[s.start : s.stop] for s in found[1].loss_spans] == ["right"]
    assert chat_format.parse(found[2].formatted) == [("", "")]


def test_archives_round_trip(spark):
    pages = [(i, f"http://a/{i}\n", f"<p>{i % 7}</p>" * 50) for i in range(40)] + [(50, None, None), (51, "u", ""), (None, "u", "x")]
    folder = f"{checkpoint_root(spark)}/archive-test"
    written = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).persist()
    rows = {r.page_id: r for r in web_archive.read_archives(written, folder).collect()}
    assert len(rows) == len(pages) == written.agg(F.sum("records")).first()[0]
    first = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id)
        row = rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), web_archive.payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if original == page_id else ("revisit", original))
