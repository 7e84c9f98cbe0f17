"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is connected with, for every end
    of the edges (``a``, ``b``).

    Every vertex points to a smaller one of its component, which makes trees.  A round finds
    the smallest grandparent among a vertex's neighbours and hooks both the vertex and its
    parent to it, so that whole trees merge, and lets everybody point to its grandparent.  A
    path of n vertices in any order takes about log2(n) + 3 rounds.  Every round is stored,
    and a lost executor costs one round."""
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("_near"))
                         .select("id", F.least("id", "_near").alias("parent")), "labels")
    while True:
        over = labels.select(F.col("id").alias("parent"), F.col("parent").alias("_grand"))
        pointed = labels.join(over, "parent")
        near = (both.join(pointed.select(F.col("id").alias("b"), "_grand"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("_grand").alias("_near")))
        offers = near.unionByName(near.join(labels, "id").select(F.col("parent").alias("id"), "_near"))
        step = pointed.join(offers.groupBy("id").agg(F.min("_near").alias("_near")), "id")
        moved = cut_lineage(step.select(
            "id", F.least("parent", "_grand", "_near").alias("_new"), "parent").select(
            "id", F.col("_new").alias("parent"), (F.col("_new") < F.col("parent")).alias("_changed")), "labels")
        labels = moved.select("id", "parent")
        if moved.where("_changed").isEmpty():
            return labels.withColumnRenamed("parent", "component")
