"""The prefix tree of a table of conversations.

Conversations that start with the same turns share a path from the root, as
sampled continuations and branched chats do. A node stands for a sequence of
first turns; its members are the conversations that start with it.

The turns of each conversation are laid out in columns, a block of
``BLOCK_TURNS`` at a time, and one GROUP BY ... ROLLUP over these columns
aggregates the prefixes of all lengths together. A longer conversation goes on
in further rows: each is keyed by the node that the row before it ends in, so
that the number of passes does not depend on the length of conversations.

A conversation is the smallest member of its last nodes, from some depth on.
What it adds to a node's subtree therefore follows from how many nodes it is
the smallest member of, and sums over a subtree become sums over members:

* a conversation adds a leaf if it is the smallest member of one,
* it shares the text of the turns at which another member is smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch
from barlake.session import cut_lineage

#: Turns that one row holds.
BLOCK_TURNS = 4

#: Ids of this many neighbouring numbers are written as one text before a
#: node's list of them is hashed.
ID_RANGE = 10_000

_TURNS = [f"t{k}" for k in range(1, BLOCK_TURNS + 1)]

#: Prefixes of all lengths within each block. ``depth_in`` is the number of
#: turns of the block that a prefix takes; rows that end before it are no such
#: prefix, and the empty one belongs to the block before, but for the root.
ROLLUP = f"""
    SELECT block, node, {", ".join(_TURNS)},
           {BLOCK_TURNS} - ({" + ".join(f"grouping({t})" for t in _TURNS)}) AS depth_in,
           min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest,
           min(chars_before) AS chars_before, {{sums}}
    FROM {{rows}}
    GROUP BY block, node, ROLLUP({", ".join(_TURNS)})
    HAVING CASE depth_in WHEN 0 THEN block = 0
           {" ".join(f"WHEN {k} THEN {t} IS NOT NULL" for k, t in enumerate(_TURNS, 1))} END
"""


def _turn_id(role: Column, text: Column) -> Column:
    """128 bits that name a turn's content."""
    said = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return F.substring(F.unhex(F.sha2(said, 256)), 1, 16)


def _node(depth_in: Column | int) -> Column:
    """The id of the node that the first ``depth_in`` turns of a row lead to:
    128 bits, to which every block of turns on the way adds its own."""
    taken = [F.when(F.lit(k) <= depth_in, F.col(t)) for k, t in enumerate(_TURNS, 1)]
    steps = [
        F.when(F.lit(depth_in) == 0, F.col(f"node.{half}")).otherwise(
            F.col(f"node.{half}").bitwiseXOR(F.xxhash64(F.lit(half), "block", *taken))
        )
        for half in ("high", "low")
    ]
    return F.struct(steps[0].alias("high"), steps[1].alias("low"))


def _rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and block of turns: ``node``, where the
    turns before it lead; the turns as columns; and the conversation's size."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(in_order) - 1)
        .select("conv_id", "place", F.struct(_turn_id(F.col("role"), F.col("text")).alias("id"), F.length("text").alias("chars")).alias("said"))
    )
    none = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).alias("place"), F.lit(None).cast(said.schema["said"].dataType).alias("said"))
    column = F.col("place") % BLOCK_TURNS
    rows = (
        said.unionByName(none)
        .groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
        .agg(*[F.max(F.when(column == k, F.col("said"))).alias(t) for k, t in enumerate(_TURNS)], F.count("said").alias("n"), F.sum("said.chars").alias("chars"))
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passed = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(half), "block", *_TURNS)).over(before), F.lit(0)).alias(half) for half in ("high", "low")]
    return rows.select(
        "conv_id",
        "block",
        F.struct(*passed).alias("node"),
        *_TURNS,
        F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("chars_before"),
        F.sum("n").over(whole).alias("n_turns"),
        F.coalesce(F.sum("chars").over(whole), F.lit(0)).alias("n_chars"),
    )


def _chars(turns: range) -> Column:
    """Code points of the block's turns of these numbers, from 1."""
    return sum((F.coalesce(F.col(f"t{k}.chars"), F.lit(0)) for k in turns), F.lit(0).cast("long"))


def _ending(rows: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` for nodes where conversations end: the hash
    of their ids in order. Ids are first joined within ranges, then a task
    reads a node's ranges in order and keeps none of them."""
    last = (F.col("n_turns") - F.col("block") * BLOCK_TURNS).cast("int")
    ends = rows.where((last > 0) & (last <= BLOCK_TURNS) | (F.col("n_turns") == 0)).select("conv_id", _node(last).alias("node"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[dict]:
            for batch in batches:
                yield from batch.to_pylist()

        found = []
        for node, members in groupby(records(), key=lambda r: (r["high"], r["low"])):
            digest = sha256(next(members)["ids"].encode())
            for more in members:
                digest.update(f",{more['ids']}".encode())
            found.append({"high": node[0], "low": node[1], "ends_sha256": digest.hexdigest()})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    sorted_parts = parts.select("node.high", "node.low", "part", "ids").repartition("high", "low").sortWithinPartitions("high", "low", "part")
    hashes = sorted_parts.select("high", "low", "ids").mapInArrow(hashed, "high bigint, low bigint, ends_sha256 string")
    return hashes.select(F.struct("high", "low").alias("id"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; other columns are ignored).

    Turns are ordered by ``turn`` (NULL first), then by role and text; NULL
    roles and texts are empty, and repeated rows are turns of their own.
    Rows without a ``conv_id`` are in no conversation and are left out.
    ``conversations`` may name further conversations (``conv_id``) that have no
    turns: they are members of the root only. Without any conversation there is
    no node.

    A node has the smallest member's ``conv_id``, its ``depth``, its parent's
    ``parent_conv_id``, ``n_convs`` members, ``n_children`` child nodes,
    ``n_leaves`` childless nodes in its subtree (itself included),
    ``saved_tokens``, the code points that the subtree's nodes need not repeat
    for their further members, and ``ends_sha256``, the hash of the ids of the
    members that end there.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    spark = turns.sparkSession
    turns = turns.select("conv_id", "turn", "role", "text")
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = scratch.keep(_rows(turns.where("conv_id IS NOT NULL"), listed.where("conv_id IS NOT NULL")), "rows")

    depth = (F.col("block") * BLOCK_TURNS + F.col("depth_in")).cast("long")
    first = spark.sql(ROLLUP.format(sums="count(*) AS n", rows="{rows}"), rows=rows).withColumn("depth", depth)
    last_chars = F.element_at(F.array(*[F.col(f"{t}.chars") for t in _TURNS]), F.greatest("depth_in", F.lit(1)))
    smallest = first.groupBy("conv_id").agg(
        F.sum(F.when(F.col("depth") > 0, last_chars).otherwise(0)).alias("own_chars"),
        F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"),
    )
    # what each member shares with smaller ones, and whether it is the smallest of a leaf
    known = rows.join(smallest, "conv_id", "left").select(
        rows["*"],
        (F.col("n_chars") - F.coalesce("own_chars", F.lit(0))).alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
    )
    sums = "sum(shared) AS shared, min_by(shared, conv_id) AS shared_by_smallest, sum(leaf) AS n_leaves"
    nodes = spark.sql(ROLLUP.format(sums=sums, rows="{rows}"), rows=known)
    above = F.col("chars_before") + sum(
        (F.when(F.lit(k) < F.col("depth_in"), F.col(f"{t}.chars")).otherwise(0) for k, t in enumerate(_TURNS, 1)), F.lit(0)
    )
    nodes = nodes.select(
        _node(F.col("depth_in")).alias("id"),
        F.when(depth > 0, _node(F.col("depth_in") - 1)).alias("parent"),
        depth.alias("depth"),
        "conv_id",
        "n_convs",
        "n_leaves",
        (F.col("shared") - F.col("shared_by_smallest") - (F.col("n_convs") - 1) * above).alias("saved_tokens"),
    )
    nodes = scratch.keep(nodes, "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, "id").select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.join(children, "id", "left")
        .join(_ending(rows), "id", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("n_leaves").cast("long").alias("n_leaves"),
            F.col("saved_tokens").cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
    found = cut_lineage(found)
    scratch.remove()
    return found
