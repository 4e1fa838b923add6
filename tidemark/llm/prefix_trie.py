"""The trie of conversations that begin alike, to show what a shared prefix cache would save.

A node is a distinct sequence of first turns. Conversations are laid out in
blocks of ``WIDTH`` turns, one column per turn; one ROLLUP over these columns
counts the conversations behind all prefixes of a block at once. A block is keyed
by the node before it, so longer conversations only mean more rows, and all
blocks are counted together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stage

#: Turns per block; a ROLLUP makes one row more than that of each block.
WIDTH = 8
#: Ids of conversations that end at one node are joined in runs of this many values.
_ID_RUN = 100_000

_NODE = ["depth", "high", "low"]
_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
_ROLLUP = f"""
    SELECT block, high, low, {", ".join(_TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {{measures}}
    FROM {{{{rows}}}}
    GROUP BY block, high, low, ROLLUP({", ".join(_TURNS)})"""


def _mark(position: Column, turn: Column) -> tuple[Column, Column]:
    """128 bits for a turn in its place; those of a node are the exclusive or of its turns'."""
    return F.xxhash64(position, turn), F.xxhash64(turn, F.lit("low"), position)


def lay_out(turns: DataFrame) -> DataFrame:
    """Blocks ``conv_id, block, high, low, t1.., c1..``: the node before each block, its turns' hashes and lengths."""
    step = F.col("position") - 1
    marked = turns.select(
        "conv_id", F.coalesce(F.floor(step / WIDTH), F.lit(0)).alias("block"), (step % WIDTH + 1).alias("slot"), "position",
        F.when(F.col("position").isNotNull(), F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))).alias("turn"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"))
    high, low = (F.when(F.col("turn").isNotNull(), m) for m in _mark(F.col("position"), F.col("turn")))
    blocks = marked.groupBy("conv_id", "block").agg(
        *(F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c[0]}{i}") for c in ("turn", "chars") for i in range(1, WIDTH + 1)),
        F.bit_xor(high).alias("own_high"), F.bit_xor(low).alias("own_low"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn("high", F.coalesce(F.bit_xor("own_high").over(before), F.lit(0)))
            .withColumn("low", F.coalesce(F.bit_xor("own_low").over(before), F.lit(0))).drop("own_high", "own_low"))


def _roll_up(rows: DataFrame, **measures: str) -> DataFrame:
    """Aggregates over the conversations behind every prefix: ``depth``, the node, its parent, and ``measures``."""
    text = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    rolled = rows.sparkSession.sql(_ROLLUP.format(measures=text), rows=rows)
    level = F.col("level")
    # A conversation that ended has no further turns; a block's start is the end of the one before it.
    exists = reduce(lambda found, i: F.when(level == i, F.col(f"t{i}").isNotNull()).otherwise(found), range(1, WIDTH + 1), F.col("block") == 0)

    def node(start: str, which: int, last: Column) -> Column:
        marks = (F.when(last >= i, _mark(F.col("block") * WIDTH + i, F.col(f"t{i}"))[which]).otherwise(0) for i in range(1, WIDTH + 1))
        return reduce(Column.bitwiseXOR, marks, F.col(start))

    return rolled.where(exists).select(
        (F.col("block") * WIDTH + level).alias("depth"), node("high", 0, level).alias("high"), node("low", 1, level).alias("low"),
        node("high", 0, level - 1).alias("parent_high"), node("low", 1, level - 1).alias("parent_low"), "level", *measures)


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per node: ``depth, high, low, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps), ``role`` and
    ``text``; a conversation without turns has one row with a null position. Null
    roles and texts are empty. ``high`` and ``low`` name the node at its depth.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with
    the node's turns, ``n_leaves`` counts the childless nodes of its subtree, itself
    included, and ``saved_tokens`` adds up what the subtree's nodes save when the last
    turn of each is read once instead of once per conversation, in code points.
    The root, at depth 0, has all conversations; no turns give no nodes. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    spark = turns.sparkSession
    blocks = stage(spark, lay_out(turns.where("conv_id is not null")), "turn-blocks")
    last = "CASE " + " ".join(f"WHEN {WIDTH} - bit_count(grouping_id()) = {i} THEN max(c{i})" for i in range(1, WIDTH + 1)) + " ELSE 0 END"
    nodes = stage(spark, _roll_up(blocks, conv_id="min(conv_id)", n_convs="count(*)", chars=last)
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")

    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
                .agg(F.count("*").alias("n_children")))
    nodes = stage(spark, nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    # Each node counts for its smallest conversation. Rolled up, these sums hold a node's subtree
    # and those of its ancestors that have the same smallest conversation, which are taken off.
    # A node with one conversation has one leaf below it and saves nothing.
    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = (_roll_up(blocks.join(owners.where("saved > 0 or leaves > 0"), "conv_id"), below="sum(saved)", n_leaves="sum(leaves)")
             .select(*_NODE, "below", "n_leaves"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    shared = (nodes.where("n_convs > 1").withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
              .join(below, _NODE).withColumn("saved_tokens", F.col("below") - F.col("above")).select(*nodes.columns, "n_leaves", "saved_tokens"))
    alone = nodes.where("n_convs = 1").withColumn("n_leaves", F.lit(1).cast("long")).withColumn("saved_tokens", F.lit(0).cast("long"))
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return (shared.union(alone).join(parents, ["depth", "parent_high", "parent_low"], "left")
            .select(*_NODE, "conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens"))


def end_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, high, low``: the node at which each conversation ends."""
    high, low = (F.when(F.col("position").isNotNull(), m) for m in _mark(
        F.col("position").cast("long"), F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))))
    return (turns.where("conv_id is not null").groupBy("conv_id")
            .agg(F.count("position").alias("depth"), F.coalesce(F.bit_xor(high), F.lit(0)).alias("high"), F.coalesce(F.bit_xor(low), F.lit(0)).alias("low")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id runs, which arrive in order, as one comma-joined text."""
    def row(node, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([v], pa.int64()) for v in node), pa.array([state.hexdigest()])], [*_NODE, "ends_sha256"])

    node = state = None
    for batch in batches:
        for *own, ids in zip(*(batch[c].to_pylist() for c in (*_NODE, "ids"))):
            if own == node:
                state.update(b",")
            else:
                if node:
                    yield row(node, state)
                node, state = own, hashlib.sha256()
            state.update(ids.encode())
    if node:
        yield row(node, state)


def describe_trie(turns: DataFrame) -> DataFrame:
    """The nodes of :func:`build_trie` with ``ends_sha256``, a digest of the conversations that end there.

    It is that of their ids in ascending order, joined by commas. A node's ids
    are read as a stream, so any number of conversations may end at one.
    """
    run = F.floor(F.col("conv_id") / _ID_RUN)
    runs = (end_nodes(turns).groupBy(*_NODE, run.alias("run"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))
    digests = (runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run").select(*_NODE, "ids")
               .mapInArrow(_digest, "depth long, high long, low long, ends_sha256 string"))
    return (build_trie(turns).join(digests, _NODE, "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))))
