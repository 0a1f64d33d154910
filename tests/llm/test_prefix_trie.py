"""The prefix tree against one built turn by turn. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from barlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node long, depth string"


def every_node(rows, more=()):
    chats = {c: [] for c in more}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(chats[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(ends.encode()).hexdigest()
        out.append((min(of), len(node), parent, len(of), len(children[node]), leaves[node], saved[node], digest))
    return sorted(out, key=str)


def test_tree_equals_one_built_turn_by_turn(spark):
    rng = random.Random(5)
    texts = ["", None, "yes", "no", "maybe later", "é" * 9]
    rows = []
    for c in [*range(-3, 60), 25_000, 25_001, 10**12]:
        for turn in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 30])):
            rows.append((c, turn, ["user", "assistant", None][turn % 2 + (rng.random() < 0.05)], rng.choice(texts[: 2 + turn % 5])))
    rows += [(70, None, "user", "first"), (70, 0, "user", "then"), (70, 0, "user", "then"), (71, 0, "a", "b"), (72, 0, "a b", "")]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(None, 0, "user", "lost", 1, "x")], SCHEMA)
    found = prefix_trie(turns.repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == every_node(rows)
    silent = spark.createDataFrame([(-9,), (4,), (400,)], "conv_id long")
    found = prefix_trie(turns, silent).collect()
    assert sorted(map(tuple, found), key=str) == every_node(rows, (-9, 4, 400))


def test_no_conversations_have_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_of_many_equal_conversations_are_hashed_in_order(spark):
    rows = [(c, 0, "user", "hi") for c in range(0, 90_000, 3)]
    found = {r.depth: r for r in prefix_trie(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    assert found[1].ends_sha256 == sha256(",".join(str(r[0]) for r in rows).encode()).hexdigest()
    assert found[0].saved_tokens == 2 * (len(rows) - 1)
