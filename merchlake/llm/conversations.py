"""The tree of conversation prefixes: which openings conversations share, and what that saves.

Each turn becomes an id, and ``BLOCK`` turns of a conversation become one row of positional
columns. A single ROLLUP over these columns aggregates all prefixes of a block together, and
grouping_id tells how long each one is. A longer conversation continues in further rows; each
is grouped by the node at which the block before it ended. A node's id is the exclusive or of
the ids of its turns, which depend on their places, so the nodes of all blocks are known
before grouping and one pass serves conversations of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlake.llm.tables import Steps
from merchlake.operators.ranking import global_row_number

#: Turns that one row holds in columns of their own.
BLOCK = 8
#: Blocks over which a window runs; longer conversations add up the totals of such spans.
SPAN = 10_000
TURNS = [f"t{i}" for i in range(BLOCK)]


def place_turns(turns: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Number the rows of each conversation from 0 in ``order``.

    Numbers come from one distributed sort, so a conversation of any length is no single
    task's work. Rows without a conv_id are left out.
    """
    numbered = global_row_number(turns.filter(F.col("conv_id").isNotNull()), [F.col("conv_id"), *order], "_number")
    starts = numbered.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_number").alias("_start"))
    return numbered.join(starts, F.col("conv_id") == F.col("_conv")).withColumn(
        name, F.col("_number") - F.col("_start")).drop("_conv", "_start", "_number")


def _prefix_blocks(steps: Steps, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of turns, with the node at which the block begins.

    ``reach`` is the number of turns in the block, and one more if another block follows.
    """
    turn = F.struct(F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"), "bytes")
    rows = turns.select("conv_id", "place", turn.alias("turn")).unionByName(
        conversations.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit(None).cast(
            "struct<a: long, b: long, bytes: long>").alias("turn")))
    blocks = steps.store("blocks", rows.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block")).agg(
        *[F.max(F.when(F.col("place") % BLOCK == i, F.col("turn"))).alias(name) for i, name in enumerate(TURNS)],
        F.coalesce(F.bit_xor("turn.a"), F.lit(0)).alias("a"), F.coalesce(F.bit_xor("turn.b"), F.lit(0)).alias("b"),
        F.coalesce(F.sum("turn.bytes"), F.lit(0)).alias("bytes"), F.count("turn").alias("reach"))
        .withColumn("span", F.expr(f"block div {SPAN}")))

    def totals(window: Window) -> list[Column]:
        return [F.coalesce(function(name).over(window), F.lit(0)).alias(f"_{name}")
                for function, name in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "bytes"))]

    spans = blocks.groupBy("conv_id", "span").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("bytes").alias("bytes"))
    by_span = Window.partitionBy("conv_id").orderBy("span")
    spans = spans.select("conv_id", "span", F.lead("span").over(by_span).isNotNull().alias("_follows"),
                         *totals(by_span.rowsBetween(Window.unboundedPreceding, -1)))
    by_block = Window.partitionBy("conv_id", "span").orderBy("block")
    inner = blocks.select("conv_id", "block", "span", *TURNS, "reach", F.lead("block").over(by_block).isNotNull().alias("more"),
                          *totals(by_block.rowsBetween(Window.unboundedPreceding, -1)))
    joined = inner.alias("x").join(spans.alias("s"), ["conv_id", "span"])
    follows = F.col("x.more") | (F.col("s._follows") & (F.col("block") % SPAN == SPAN - 1))
    start = F.struct(F.col("x._a").bitwiseXOR(F.col("s._a")).alias("a"), F.col("x._b").bitwiseXOR(F.col("s._b")).alias("b"),
                     (F.col("x._bytes") + F.col("s._bytes")).alias("bytes"))
    return joined.select(
        "conv_id", "block", start.alias("start"), *TURNS, (F.col("reach") + follows.cast("long")).alias("reach"))


def _path(part: str, combine: Callable[[Column, Column], Column]) -> Column:
    """``part`` of all turns up to the end of a row's columns, combined."""
    return reduce(combine, (F.coalesce(F.col(f"{name}.{part}"), F.lit(0)) for name in TURNS), F.col(f"start.{part}"))


def _node() -> Column:
    """Id of the node at the end of a row's columns."""
    return F.struct(_path("a", Column.bitwiseXOR).alias("a"), _path("b", Column.bitwiseXOR).alias("b"))


def _roll_up(blocks: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate all prefixes. Adds each node's id, its parent's id and its depth.

    ``width`` is its number of turns in the block, and ``above`` counts the bytes of all texts
    before its last turn.
    """
    wanted = "".join(f", {text} AS {name}" for name, text in aggregates.items())
    columns = ", ".join(TURNS)
    groups = blocks.sparkSession.sql(
        f"""SELECT block, start, {columns}, {BLOCK} - bit_count(grouping_id()) AS width{wanted}
            FROM {{blocks}} GROUP BY block, start, ROLLUP({columns})""", blocks=blocks)
    nodes = groups.withColumn("last", F.expr(f"get(array({columns}), width - 1)")).filter(
        "last IS NOT NULL OR (block = 0 AND width = 0)").withColumn("node", _node())
    parent = F.struct(F.expr("node.a ^ last.a").alias("a"), F.expr("node.b ^ last.b").alias("b"))
    return nodes.select(
        "node", F.when(F.col("last").isNotNull(), parent).alias("parent"), (F.col("block") * BLOCK + F.col("width")).alias("depth"),
        "width", (_path("bytes", Column.__add__) - F.coalesce("last.bytes", F.lit(0))).alias("above"), *aggregates)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct opening of the conversations, and the node at which each one ends.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, null first; equal
    ones by a hash of their content. A null role or text is empty. Repeated rows are repeated
    turns, rows without a conv_id are left out, and other columns are ignored.
    ``conversations`` may name (conv_id) further conversations that have no turns.

    The first table has a row per node: node, parent (null for the root), depth, conv_id (the
    smallest member), parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes
    in the subtree) and saved_tokens (bytes of text that members other than the first need not
    repeat, from the node's last turn down). The second has conv_id and node. Without any
    conversation, both are empty.
    """
    steps = Steps(turns.sparkSession, "conversations")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                          F.octet_length(text).cast("long").alias("bytes"))
    placed = steps.store("turns", place_turns(hashed, [F.asc_nulls_first("turn"), F.col("a"), F.col("b")]))
    if conversations is None:
        conversations = placed
    conversations = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
    blocks = steps.store("prefixes", _prefix_blocks(steps, placed, conversations))
    steps.drop("blocks", "turns")

    # A conversation owns the nodes of which it is the smallest member: the end of its path.
    first = _roll_up(blocks, conv_id="min(conv_id)", reach="max(reach)")
    owned = first.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("reach") == F.col("width")).cast(
        "long")).alias("leaves"))
    last = F.max(F.struct("block", _node().alias("node"), _path("bytes", Column.__add__).alias("bytes")))
    ends = steps.store("ends", blocks.groupBy("conv_id").agg(last.alias("end")).select("conv_id", "end.node", "end.bytes"))
    shares = steps.store("shares", ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "bytes").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")))

    # Each later member saves the part that it shares with the tree of all conversations before it.
    nodes = steps.store("nodes", _roll_up(
        blocks.join(shares, "conv_id"), least="min(struct(conv_id, shared))", n_convs="count(*)", n_leaves="sum(leaves)",
        shared="sum(shared)").select(
            "node", "parent", "depth", F.col("least.conv_id").alias("conv_id"), "n_convs", "n_leaves",
            (F.col("shared") - F.col("least.shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens")))
    steps.drop("prefixes", "shares")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("parent").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    return tree, ends.select("conv_id", "node")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of neighbouring rows of one node, with the first id."""
    for batch in batches:
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        changed = np.ones(len(batch) + 1, bool)
        changed[1:-1] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        bounds = pa.array(np.flatnonzero(changed), pa.int32())
        starts = bounds[:-1]
        ids = pc.binary_join(pa.ListArray.from_arrays(bounds, batch["conv_id"].cast(pa.string())), ",")
        yield pa.RecordBatch.from_arrays([*(batch[name].take(starts) for name in ("a", "b", "conv_id")), ids],
                                         ["a", "b", "conv_id", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, whose rows follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                      ["a", "b", "ends_sha256"])


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are sorted and joined in parts. A digest needs its parts in order, so one task reads
    those of a node, as a stream that is never held as a whole.
    """
    ordered = ends.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions(
        "a", "b", "conv_id")
    kind = dict(ordered.dtypes)["conv_id"]
    parts = ordered.mapInArrow(_join_ids, f"a long, b long, conv_id {kind}, ids string")
    digests = parts.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _digest_ids, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def shared_openings_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening with its members, children, leaves and savings, by smallest member."""
    tree, ends = prefix_tree(turns, conversations)
    return tree.join(member_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
