"""The tree of shared beginnings of conversations, with sums over its subtrees.

Conversations that begin with the same turns share the nodes of those turns, so
a model that keeps what it has read needs to read them once. How much that
saves below each node comes from an Euler tour: every node has an arc into its
subtree and an arc out of it, the arcs form one list, and the difference of the
sums at a node's two arcs is the sum over its subtree. Depth and shape of the
tree don't matter.

A beginning is known by a 120-bit digest that adds up turn by turn, each with
its place, so no task needs to hold a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.list_ranking import sums_to_end
from pitchside.llm.mixing import word_count
from pitchside.llm.workers import prepare_workers
from pitchside.session import materialize, scratch_path

#: Turns of one conversation that are added up in a task, at most.
BLOCK_TURNS = 4_096
#: The children of a node are put in order in 1,024 groups; a digest of 60 bits has its group in the upper ten.
GROUP_BITS = 50
#: Conversation ids that are packed into one row for a checksum.
PACKED_IDS = 50_000


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text``, by ``turn``, null first.

    Null roles and texts become empty. Equal turns of a conversation are ordered
    by role and text. Rows without a ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("position"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn the digest (``a``, ``b``) of all turns up to it, and that of those before it (``up_a``, ``up_b``)."""
    own = F.md5(F.concat_ws(":", "position", F.length("role"), "role", "text"))
    parts = [F.conv(F.substring(own, at, 15), 16, 10).cast("long").alias(name) for at, name in ((1, "own_a"), (16, "own_b"))]
    turns = materialize(turns.select("conv_id", "position", word_count(F.col("text")).alias("words"), *parts,
                                     F.expr(f"(position - 1) div {BLOCK_TURNS}").alias("block")))
    within = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    carried = blocks.select("conv_id", "block", F.bit_xor("a").over(before).alias("more_a"), F.bit_xor("b").over(before).alias("more_b")).where("block > 0")
    summed = turns.select("*", F.bit_xor("own_a").over(within).alias("in_a"), F.bit_xor("own_b").over(within).alias("in_b"))
    whole = [F.col(f"in_{x}").bitwiseXOR(F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in "ab"]
    return (summed.join(carried, ["conv_id", "block"], "left").select("*", *whole)
            .select("conv_id", F.col("position").alias("depth"), "words", "a", "b",
                    F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b")))


def _next_siblings(nodes: DataFrame) -> DataFrame:
    """``node`` and its ``sibling``, the next child of its parent; no row for last ones.

    The children of one node can be most of all nodes, so they are put in order
    by groups, and the last of a group is followed by the first of the next.
    """
    grouped = materialize(nodes.where("depth > 0").select("node", "parent", "a", "b", F.shiftright("a", GROUP_BITS).alias("group")))
    within = Window.partitionBy("parent", "group").orderBy("a", "b")
    linked = grouped.select("node", "parent", "group", F.lead("node").over(within).alias("sibling"))
    heads = grouped.groupBy("parent", "group").agg(F.min_by("node", F.struct("a", "b")).alias("head"))
    following = heads.select("parent", "group", F.lead("head").over(Window.partitionBy("parent").orderBy("group")).alias("sibling"))
    return linked.where("sibling IS NOT NULL").select("node", "sibling").union(
        linked.where("sibling IS NULL").drop("sibling").join(following.where("sibling IS NOT NULL"), ["parent", "group"]).select("node", "sibling"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: 2 * node leads into a subtree, 2 * node + 1 out of it."""
    linked = nodes.join(_next_siblings(nodes), "node", "left")
    into, out = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = F.array(
        F.struct(into.alias("id"), F.coalesce(F.col("first_child") * 2, out).alias("next"), F.lit(1).cast("long").alias("arcs"),
                 F.col("first_child").isNull().cast("long").alias("leaves"), F.col("saved").alias("saved")),
        F.struct(out.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"), F.lit(1).cast("long").alias("arcs"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    return linked.select(F.inline(arcs))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node, joined by commas, in rows of bounded size."""
    for batch in batches:
        rows, nodes, ids = [], batch["node"].to_numpy(), batch["conv_id"].to_pylist()
        edges = [0, *((nodes[1:] != nodes[:-1]).nonzero()[0] + 1).tolist(), len(ids)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            rows += [(int(nodes[k]), ids[k], ",".join(map(str, ids[k:min(b, k + PACKED_IDS)]))) for k in range(a, b, PACKED_IDS)]
        yield pa.record_batch({k: pa.array(list(v), t) for (k, t), v in
                               zip({"node": pa.int64(), "first": pa.int64(), "ids": pa.string()}.items(), zip(*rows, strict=True), strict=True)})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's packed ids, which come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if now == node:
                digest.update(f",{ids}".encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = now, hashlib.sha256(ids.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.int64()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids of conversations that end there, ascending and joined by commas."""
    prepare_workers(ends.sparkSession)
    packed = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pack, "node long, first long, ids string")
    return packed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digest, "node long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of conversations, from the one without turns.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps), ``role`` and
    ``text``, as ``number_turns`` gives them. ``conversations`` lists every
    ``conv_id`` once, those without turns too. Returns for each node:

    - ``conv_id``: the smallest of the conversations that begin so; ``depth``: its turns
    - ``parent_conv_id``: ``conv_id`` of the node one turn shorter (root: null)
    - ``n_convs``: conversations that begin so; ``n_children``: nodes one turn longer
    - ``n_leaves``: nodes without children in its subtree, itself included
    - ``saved_tokens``: words of the last turn of each node in its subtree, times all but one of its conversations
    - ``ends_sha256``: checksum of the ids of conversations that end here
    - ``enters`` and ``leaves``: places of its arcs in the tour; a subtree's nodes have theirs between its own

    Without conversations there is no row. Other columns are ignored.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "prefixes")
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "words", "a", "b")]
    nothing = F.lit(None).cast("long")
    starts = conversations.select("conv_id", *zero, nothing.alias("up_a"), nothing.alias("up_b"))
    _beginnings(turns).union(starts).write.parquet(f"{path}/beginnings")
    beginnings = spark.read.parquet(f"{path}/beginnings")

    # Numbers of nodes are stored with them, so that every later step reads the same ones.
    beginnings.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
    ).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved: Column = (F.col("n_convs") - 1) * F.col("words")
    placed = materialize(nodes.join(parents, ["depth", "up_a", "up_b"], "left").withColumn("saved", saved))
    children = placed.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.min_by("node", F.struct("a", "b")).alias("first_child"))
    tree = materialize(placed.join(children, "node", "left"))

    sums = sums_to_end(_tour(tree), ["arcs", "leaves", "saved"])
    into = F.col("id") % 2 == 0
    subtrees = sums.groupBy(F.expr("id div 2").alias("node")).agg(
        *[F.sum(F.when(into, F.col(v)).otherwise(-F.col(v))).alias(f"sub_{v}") for v in ("leaves", "saved")],
        F.max(F.when(into, F.col("arcs"))).alias("to_end"), F.max(F.when(~into, F.col("arcs"))).alias("out_to_end"))
    all_arcs = 2 * tree.count()
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.*")
    ends = ends_digests(last.join(tree.select("node", "depth", "a", "b"), ["depth", "a", "b"]).select("node", "conv_id"))
    return tree.join(subtrees, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("sub_leaves").alias("n_leaves"), F.col("sub_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        (F.lit(all_arcs) - F.col("to_end")).alias("enters"), (F.lit(all_arcs) - F.col("out_to_end")).alias("leaves"))
