"""Prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns, so the
trie tells how much computation a cache of common beginnings saves.  A node is
named by the smallest conversation that passes through it and its depth.

Totals over subtrees come from a centroid decomposition of the forest of parent edges.
A component's centroid is the deepest node that more than half of its weight lies at or
below.  The nodes with more than half of the weight are exactly the path from the centroid
to the component's top: each of them gains the total of the centroid's subtree.  The
component then falls apart into the part above and one part for each child.  Every
round halves the weight of each component, whatever its shape, so a conversation of a
million turns takes no more rounds than a flat trie.  Components that fit a task are
summed there from the bottom up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.digests import group_digests
from riskwise.llm.tables import WORD, inner_join_hot
from riskwise.operators.ordering import prefix_sums
from riskwise.session import cut_lineage

#: Nodes that a component may have to be summed in one task.
BLOCK = 20_000
#: Nodes of small components that share a task.
NODES_PER_TASK = 200_000
#: Parts of a prefix's identity: sums of 36 bits a turn, which stay in range for 100 million turns.
PARTS = ("p0", "p1", "p2")


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1, in order of ``turn`` with null first, then role and text),
    ``role`` and ``text``, which are empty where null.  Rows without ``conv_id`` are left out."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).cast("long").alias("one"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    return prefix_sums(turns, ["conv_id"], order, {"one": "place"}).select("conv_id", "place", "role", "text")


def passages(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, the textless root (0) included: ``conv_id``,
    ``depth``, the ``prefix`` up to there, ``words`` of its last text, and ``below``, the
    number of turns that the conversation has from there on."""
    hashed = turns.select(
        "conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        *[F.shiftrightunsigned(F.xxhash64(F.lit(i), "place", "role", "text"), 28).alias(f"h{i}") for i in range(3)])
    summed = cut_lineage(prefix_sums(hashed, ["conv_id"], ["place"], {f"h{i}": f"p{i}" for i in range(3)}), "prefixes")
    every = conversations.select("conv_id").distinct().join(
        summed.groupBy("conv_id").agg(F.count("*").alias("length")), "conv_id", "left").fillna(0, ["length"])
    lengths = cut_lineage(every, "lengths")
    inner = inner_join_hot(summed, lengths.where("length > 0"), "conv_id", "length").select(
        "conv_id", F.col("place").alias("depth"), *PARTS, "words", (F.col("length") - F.col("place")).alias("below"))
    zero = F.lit(0).cast("long")
    root = lengths.select("conv_id", zero.alias("depth"), *[zero.alias(part) for part in PARTS],
                          zero.alias("words"), F.col("length").alias("below"))
    return inner.unionByName(root).withColumn("prefix", F.struct("depth", *PARTS)).drop(*PARTS)


def build_trie(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node that each conversation ends at.

    ``turns`` has ``conv_id``, ``place``, ``role`` and ``text``; ``conversations`` has every
    ``conv_id``, also of those without turns, which end at the root.  A node has ``conv_id``,
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` below or at it, and ``saved_tokens``: the words of repeated texts that a
    cache saves in its subtree.  The ends have ``member``, ``conv_id`` and ``depth``."""
    steps = cut_lineage(passages(turns, conversations), "passages")
    named = cut_lineage(steps.groupBy("prefix").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("below") + 1).alias("weight")), "named")
    path = cut_lineage(inner_join_hot(steps.select("conv_id", "depth", "below", "prefix"),
                                      named.select("prefix", "node", "n_convs"), "prefix", "n_convs")
                       .select("conv_id", "depth", "below", "node"), "paths")
    above = path.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    path_up = cut_lineage(path.join(above, ["conv_id", "depth"], "left"), "paths-up")
    nodes = (named.select(F.col("node").alias("conv_id"), F.col("prefix.depth").alias("depth"), "n_convs", "words", "weight")
             .join(path_up.select("conv_id", "depth", "parent"), ["conv_id", "depth"]))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    tree = cut_lineage(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).select(
        "conv_id", "depth", "parent", "weight", "n_convs", "n_children",
        F.expr("cast(n_children = 0 as long)").alias("leaves"), F.expr("(n_convs - 1) * words").alias("saved")), "tree")
    sums = subtree_sums(tree, path_up.select("conv_id", "depth", "node", "parent"), ["leaves", "saved"], block)
    counted = tree.drop("leaves", "saved", "weight").join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return counted, path.where("below = 0").select(F.col("conv_id").alias("member"), F.col("node").alias("conv_id"), "depth")


def subtree_sums(tree: DataFrame, path: DataFrame, measures: list[str], block: int = BLOCK) -> DataFrame:
    """``conv_id``, ``depth`` and each of the ``measures``, summed over the node's subtree.

    ``tree`` has one row per node with its ``parent``, its measures and ``weight``: positive
    weights summed over its subtree.  ``path`` tells for a conversation and depth which
    ``node`` it passes there, and that node's ``parent``.  Each round is stored, so a lost
    executor costs one round."""
    root = tree.where("depth = 0").select("conv_id").first()
    gained = [F.col(f"gained_{name}") for name in measures]
    own = ["conv_id", "depth", "parent", "weight", *measures, *[f"gained_{name}" for name in measures]]
    state = tree.select("*", *[F.lit(0).cast("long").alias(f"gained_{name}") for name in measures]).select(
        *own, F.struct(F.lit(root.conv_id if root else 0).cast("long").alias("node"),
                       F.lit(0).cast("long").alias("depth")).alias("top"))
    step = path.select("conv_id", F.col("depth").alias("_depth"), F.col("node").alias("_child"), F.col("parent").alias("_over"))
    finished: list[DataFrame] = []
    small: list[DataFrame] = []
    while True:
        sizes = cut_lineage(state.groupBy("top").agg(F.count("*").alias("size"), F.max("weight").alias("total")), "sizes")
        sized = inner_join_hot(state, sizes, "top", "size")
        if sizes.where(F.col("size") > block).isEmpty():
            return _sum_small_components([*small, sized.select(*own, "top")], measures).unionByName(
                _union(finished, tree.sparkSession, measures))
        sized = cut_lineage(sized, "components")
        small.append(sized.where(F.col("size") <= block).select(*own, "top"))
        large = sized.where(F.col("size") > block)
        centroids = cut_lineage(large.where("2 * weight > total").groupBy("top").agg(
            F.max_by(F.struct("conv_id", "depth", "weight"), "depth").alias("centroid"), F.max("size").alias("size")), "centroids")
        # below the centroid a node's conversation passes one of the centroid's children
        placed = (inner_join_hot(large.drop("size"), centroids, "top", "size")
                  .withColumn("_depth", F.col("centroid.depth") + 1).join(step, ["conv_id", "_depth"], "left")
                  .withColumn("below", F.expr("depth > centroid.depth and coalesce(_over = centroid.conv_id, false)"))
                  .withColumn("is_centroid", F.expr("depth = centroid.depth and conv_id = centroid.conv_id")))
        placed = cut_lineage(placed, "placed")
        totals = cut_lineage(placed.where("below or is_centroid").groupBy("top").agg(
            *[F.sum(name).alias(f"sum_{name}") for name in measures], F.max("size").alias("size")), "totals")
        split = cut_lineage(inner_join_hot(placed.drop("size"), totals, "top", "size").withColumn(
            "on_path", F.expr("2 * weight > total")).select(
            "conv_id", "depth", "parent", "is_centroid", *measures,
            F.expr("if(on_path and not is_centroid, weight - centroid.weight, weight)").alias("weight"),
            *[F.expr(f"gained_{name} + if(on_path, sum_{name}, 0)").alias(f"gained_{name}") for name in measures],
            F.expr("if(below, named_struct('node', _child, 'depth', _depth), top)").alias("top")), "split")
        finished.append(split.where("is_centroid").select(
            "conv_id", "depth", *[column.alias(name) for column, name in zip(gained, measures)]))
        state = split.where("not is_centroid").select(*own, "top")


def _union(frames: list[DataFrame], spark, measures: list[str]) -> DataFrame:
    union = spark.createDataFrame([], ", ".join(f"`{name}` long" for name in ["conv_id", "depth", *measures]))
    for frame in frames:
        union = union.unionByName(frame)
    return union


def _sum_small_components(frames: list[DataFrame], measures: list[str]) -> DataFrame:
    """Sum components from the bottom up, many small ones in one task."""
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    tasks = rows.count() // NODES_PER_TASK + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("depth", "descending")])
        ids, depths, parents = (table[name].to_pylist() for name in ("conv_id", "depth", "parent"))
        at = {key: i for i, key in enumerate(zip(ids, depths))}
        over = [at.get((parent, depth - 1)) for parent, depth in zip(parents, depths)]
        sums = {}
        for name in measures:
            total = table[name].to_pylist()
            for i, j in enumerate(over):
                if j is not None:
                    total[j] += total[i]
            sums[name] = [a + b for a, b in zip(total, table[f"gained_{name}"].to_pylist())]
        return pa.table({"conv_id": ids, "depth": depths, **sums})

    schema = ", ".join(f"`{name}` long" for name in ["conv_id", "depth", *measures])
    return (rows.withColumn("task", F.pmod(F.xxhash64("top"), F.lit(tasks))).groupBy("task").applyInArrow(run, schema))


def trie_with_members(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The nodes of ``build_trie``, with ``ends_sha256`` over the ids of the conversations that
    end at each, in ascending order and with commas between."""
    nodes, ends = build_trie(turns, conversations, block)
    listed = group_digests(ends.withColumn("id", F.col("member").cast("string")), ["conv_id", "depth"], ["member"], "id",
                           {"ends_sha256": str}, between=",")
    return nodes.join(listed, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
