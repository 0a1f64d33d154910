"""Collocations against a count of every word sequence. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from barlake.llm import phrases


def every_phrase(rows):
    counts, total = defaultdict(Counter), Counter()
    upper = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(upper)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts, total


def best_phrases(rows, least, top):
    counts, total = every_phrase(rows)
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inner = {
            p[i:j]
            for p, a in frequent.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= seen[p[i:j]]
        }
        found = []
        for p, a in frequent.items():
            if p not in inner:
                cuts = [(1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = [rng.choice("red Blue green ÄRGER x é".split()) for _ in range(rng.randrange(40))]
        text = " ".join(words) + rng.choice([".", "\n", "\t", ", new york city hall, "]) + "New  York\tcity."
        rows.append((rng.choice(["en", "de", None]), text))
    return rows + [("en", None), ("en", ""), ("fr", " .,\n "), (None, "..."), ("en", "z" * 5000)] + rows[:20] * 2


def test_collocations_equal_a_count_of_every_phrase(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n long, phrase string")
    for least, top in ((4, 2000), (30, 7)):
        found = phrases.collocations(docs.repartition(3), least=least, top=top).collect()
        assert sorted(map(tuple, found)) == best_phrases(rows, least, top)


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_texts_are_cut_at_breaks_only():
    text = "".join(f"word {i} of a text{'. ' if i % 7 == 0 else ' '}" for i in range(2000))
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": text}, {"lang": None, "text": "a b" * 400}])
    parts = [t for _, texts in phrases.shards(iter([batch]), 500) for t in texts if t]
    assert "".join(parts) == text + "a b" * 400
    assert all(part.endswith(".") for part in parts[:-2]) and max(map(len, parts[:-1])) <= 500


def test_index_counts_every_phrase():
    text = "a b a b a b c. a b"
    index = phrases.WordIndex([text, text])
    everywhere = np.ones(len(index.words), bool)
    found = {
        spelled: int(count)
        for level in index.phrases([everywhere])
        for spelled, count in zip(index.spelled(level).to_pylist(), level.count)
    }
    counts, _ = every_phrase([("en", text), ("en", text)])
    assert found == {" ".join(p): n for p, n in counts["en"].items()}
