"""Document operators on small built texts, against brute-force versions.

All texts are made up for the tests."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import product

import pytest

from barlake.llm import decontamination, jaccard_join, language_id, licences, quality, repeats, toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, key string, n long"


def sentence(rng: random.Random, n: int, words: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    base = [sentence(rng, n) for n in (60, 300, 90, 8, 7)]
    passage = sentence(rng, 80)
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(10, base[0]), (11, base[1] + " tail"), (12, base[1].replace("w1", "v1", 1)), (13, base[3] + " more")]
    rows += [(20 + k, f"{sentence(rng, 150)} {passage}\n{sentence(rng, 150)}") for k in range(6)]
    rows += [(30, None), (31, ""), (32, " \n\t"), (33, "one two"), (34, "ONE  two"), (35, "é" * 300), (36, "xy " * 400)]
    return rows + [(2, base[2]), (2, sentence(rng, 50)), (None, base[4]), (None, sentence(rng, 70))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like ones that operators use inside
    return spark.createDataFrame([(i, t, "k", 1) for i, t in texts], SCHEMA)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, texts):
    rows = [(i, t) for i, t in dict(texts).items() if i is not None]
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_texts_link_to_longer_versions_of_themselves(spark):
    """At every length from 8 to 40 shingles, with as many more as still link."""
    rng = random.Random(17)
    rows = []
    for size in range(8, 41):
        for _ in range(60):
            text = sentence(rng, size * 100 // 75 + 4, 10**9).split()
            rows += [(len(rows), " ".join(text[: size + 4])), (len(rows) + 1, " ".join(text))]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_shared_lists_are_never_overstated(spark):
    """The least number for a smaller set holds for each larger one it can link to."""
    for percent in (50, 60, 75, 80, 90):
        sizes = spark.range(1, 400).select(F.col("id").alias("n"), F.floor(F.col("id") * 100 / percent).alias("top"))
        lists = jaccard_join._lists_of_link
        each = sizes.select("*", F.explode(F.sequence("n", "top")).alias("m"))
        low = lists(F.col("n"), F.col("top"), percent) - 1
        assert each.where(lists(F.col("n"), F.col("m"), percent) < low).count() == 0


def test_small_sets_share_a_subset_or_a_list():
    """Linked sets meet in a list at every size around the boundary."""
    import numpy as np

    for a in range(1, 40):
        for b in range(a, 54):
            both = -(-75 * (a + b) // 175)
            if both > a:
                continue
            rng = np.random.default_rng(a * 100 + b)
            pool = rng.choice(1 << 60, a + b - both, replace=False).astype(np.uint64)
            uses = rng.integers(0, 5, 64)
            keys = [set(jaccard_join.list_keys(np.sort(s), uses)[0].tolist()) for s in (pool[:a], pool[a - both :])]
            assert keys[0] & keys[1], (a, b)


def test_sketches_never_overstate_a_difference():
    """So no linked pair is ruled out, whatever the sizes of the sets."""
    import numpy as np

    rng = np.random.default_rng(3)
    for size, other in ((1, 1), (5, 7), (90, 70), (400, 400), (3000, 2300)):
        pool = rng.integers(0, 2**63, size + other, np.uint64)
        for common in (0, min(size, other) // 2, min(size, other)):
            a, b = pool[:size], pool[size - common : size - common + other]
            sketches = jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b)
            assert jaccard_join.least_difference(*sketches) <= size + other - 2 * common
            assert jaccard_join.least_difference(*sketches[::-1]) == jaccard_join.least_difference(*sketches)


def test_repeats_equal_every_position(docs, texts):
    size = 200
    seen = Counter(
        t.encode()[i : i + size] for _, t in texts if t for i in range(len(t.encode()) - size + 1)
    )
    want = Counter()
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - size + 1) if seen[data[i : i + size]] > 1 for j in range(i, i + size)}
        want[doc_id, bytes(b for i, b in enumerate(data) if i not in gone), len(gone)] += 1
    found = repeats.without_repeats(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in found) == want
    assert found[0].key == "k"


def test_prefix_intervals():
    items = sorted([b"aab", b"aac", b"ab", b"b", b"aab"])
    assert set(repeats.prefix_intervals(items)) == {(3, 0, 1), (2, 0, 2), (1, 0, 3), (0, 0, 4)}


def test_base_rules_equal_loops(docs, texts):
    rows = {(r.doc_id, r.text): r for r in quality.with_base_rules(docs).collect()}
    for doc_id, text in texts:
        words = (text or "").split()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        many = {r for r, n in Counter(runs).items() if n > 1}
        repeated = {j for i, r in enumerate(runs) if r in many for j in range(i, i + 8)}
        row = rows[doc_id, text]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_ratio_rejects_text_unlike_the_target(spark):
    rng = random.Random(3)
    good = [(i, sentence(rng, 60, 50)) for i in range(40)]
    bad = [(100 + i, " ".join(f"w{rng.randrange(50)}###" for _ in range(60))) for i in range(20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    kept = {r.doc_id for r in quality.judge(docs, trusted).where("kept").collect()}
    assert kept == set(range(40))


def test_decontamination_finds_items_and_near_copies(spark, docs):
    rng = random.Random(11)
    item, other = sentence(rng, 40), sentence(rng, 45)
    edited = item.split()
    edited[1] = "changed"
    rows = [(1, f"{sentence(rng, 90)} {item.upper()} {sentence(rng, 20)}"), (2, " ".join(edited)), (3, sentence(rng, 200)), (4, None)]
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, ""), (7, item)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(1, 7, 90), (2, 7, 0)}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_decontamination_equals_trying_every_window(spark):
    rng = random.Random(23)
    items = {k: sentence(rng, n) for k, n in enumerate((2, 3, 5, 9, 14, 30, 59))}
    rows = []
    for k, item in items.items():
        for edits in range(4):
            words = item.split()
            for _ in range(edits):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randrange(2)] = ["new"] * rng.randrange(2)
            rows.append((len(rows), " ".join([sentence(rng, rng.randrange(1, 40)), *words, sentence(rng, rng.randrange(1, 40))])))
    want = set()
    for (doc_id, text), (k, item) in product(rows, items.items()):
        text, item = text.split(), item.split()
        runs = lambda w: Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
        found = [runs(text[s : s + len(item)]) for s in range(max(1, len(text) - len(item) + 1))]
        if any((f & runs(item)).total() >= 0.75 * (f | runs(item)).total() for f in found):
            want.add((doc_id, k))
    got = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_items_cut_at_either_end_are_found(spark):
    """Each item lacks as many words as it can while it is still similar."""
    rng = random.Random(29)
    items, rows = [], []
    for k in range(400):
        words = sentence(rng, rng.randrange(12, 60), 10**9).split()
        cut = (len(words) - 4) // 7
        left = words[cut:] if k % 2 else words[: len(words) - cut]
        items.append((k, " ".join(words)))
        rows.append((k, " ".join([sentence(rng, 30), *left, sentence(rng, 30)])))
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(400)}


def test_languages_of_held_out_text(spark):
    rng = random.Random(5)
    sounds = {"aa": "ka to mi ru sen".split(), "bb": "schl ung ei tz orf".split()}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))
    known = spark.createDataFrame([(text(x), x) for x in sounds for _ in range(20)] + [("abc", None), (None, "aa")], "text string, lang string")
    samples = language_id.language_samples(known)
    rows = [(text(x), x) for x in sounds for _ in range(10)] + [(None, "und"), ("", "und"), ("12 %", "und")]
    unseen = spark.createDataFrame(rows, "text string, lang string")
    found = unseen.withColumn("f", language_id.predicted_language(F.col("text"), samples)).collect()
    assert all(r.f.lang_pred == r.lang and 0 <= r.f.score <= 1 for r in found)


def test_misspelt_insults_match_within_one_edit():
    words = toxicity.Lexicon(("idiot", "scum"))
    assert words.match("idiot") == ("idiot", 0) and words.match("scum") == ("scum", 0)
    assert all(words.match(w) == ("idiot", 1) for w in ("idiott", "idot", "idiat", "xidiot"))
    assert not any(words.match(w) for w in ("scam", "idi", "idioten", "", "radiot"))


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 30) + (" you idiot you scum" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([*rows, (100, None, 0), (101, "", 0)], "doc_id long, text string, toxic int")
    terms, weights = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 60"))
    found = toxicity.score(docs, terms, weights).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)


def test_rare_toxic_words_are_learned_and_chance_ones_are_not(spark):
    """Made-up words: one is in 8 toxic documents, one in 2, one in all documents."""
    rng = random.Random(13)
    for size in (1, 4):
        rows = []
        for i in range(300 * size):
            extra = " common" + " grobian" * (i % 10 == 0 and i < 80) + " seldom" * (i in (0, 10))
            words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(20)]
            rows.append((" ".join(words) + extra, int(i % 10 == 0)))
        assert toxicity.learned_terms(spark.createDataFrame(rows, "text string, toxic int")) == ("grobian",)


def test_licences_by_wording(spark):
    """Every wording is found on one line, wrapped, and as a comment block."""
    rng = random.Random(2)
    rows = [(i, "\n".join(sentence(rng, 12) + "." for _ in range(5))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n \r\n"), (62, "\n\n \r\n")]
    wanted = dict.fromkeys(range(63), "unknown")
    for family, wordings in licences.TEMPLATES.items():
        for wording in wordings:
            for width, prefix in ((1000, ""), (78, ""), (60, " * "), (45, "# ")):
                notice = "\n".join(prefix + line for line in textwrap.wrap(wording, width))
                wanted[len(wanted)] = family
                rows.append((len(wanted) - 1, f"{sentence(rng, 20)}.\r\n{notice}\n{prefix}\n{sentence(rng, 15)}"))
    wanted[len(wanted)] = "MIT"
    very_long = f"{sentence(rng, 500_000)} Released under the MIT License. {sentence(rng, 2_000)}"
    rows += [(len(wanted) - 1, very_long)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = licences.document_licences(docs, licences.train(docs)).collect()
    assert {r.doc_id: r.licence for r in found} == wanted and len(found) == len(wanted)
    assert {r.n_paragraphs for r in found if r.licence != "unknown"} == {1}


def test_licence_training_counts_every_different_paragraph(spark):
    """More made-up paragraphs than any bounded sample would take."""
    rows = [(i, f"number{i} of the software.\nnumber{i} is free.\n") for i in range(3_000)]
    docs = spark.createDataFrame([*rows, rows[0], (-1, licences.TEMPLATES["MIT"][1]), (-2, None)], "doc_id long, text string")
    found = licences._background(docs, licences.templates(spark)).groupBy("grams").agg({"n": "sum"}).collect()
    assert {tuple(r[0]): r[1] for r in found} == {
        ("of", "software", "the", "of the", "the software"): 3_000,
        ("free", "is", "is free"): 3_000,
    }


def test_long_paragraphs_are_cut_into_overlapping_runs(spark):
    for n in (1, 74, 75, 76, 150, 225, 226, 1000, 1051):
        items = [f"word{i:08d}x{'y' * 20}" for i in range(n)]
        docs = spark.createDataFrame([(1, " ".join(items))], "doc_id long, text string")
        runs = [r.paragraph.split() for r in licences.paragraphs(docs).collect()]
        seen = {tuple(run[i : i + 75]) for run in runs for i in range(max(1, len(run) - 74))}
        assert seen >= {tuple(items[i : i + 75]) for i in range(max(1, n - 74))}
        assert sum(map(len, runs)) <= 1.5 * n + 75


def test_sets_meet_one_more_hub_in_each_turn(spark):
    """Forty sets in the same three lists: compared in pairs, they would make 780."""
    lists = spark.range(40).selectExpr("id AS set_id", "100 + id % 5 AS n", "id AS component", "explode(array(1, 2, 3)) AS key")
    hubs = set()
    for turn in range(jaccard_join.HUB_TURNS):
        pairs = jaccard_join._next_hubs(lists, turn, 75).collect()
        assert len(pairs) == len({p.a for p in pairs}) == 39
        hubs |= {p.b for p in pairs}
    assert len(hubs) == jaccard_join.HUB_TURNS
    merged = lists.withColumn("component", F.lit(0))
    assert not jaccard_join._next_hubs(merged, 0, 75).count()
