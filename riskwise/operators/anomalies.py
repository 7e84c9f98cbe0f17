"""Isolation forest: how unusual a row is, without labels.

Each tree is grown in its own task on a small random sample and stored as a table
of nodes.  Rows are scored in batches against that table, whose size depends on the
number of trees and the sample size, never on the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.session import cut_lineage

TREES = 100
SAMPLE = 256
NODES = "tree int, node int, feature int, cut double, length double, sample int"


def mean_path(rows: int) -> float:
    """Mean length of an unsuccessful search in a binary search tree of ``rows`` keys."""
    return 2 * sum(1 / i for i in range(1, rows)) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def _draws(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """A random number for each id, other ones for each tree."""
    x = ids.astype(np.int64).view(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(1)).astype(np.int64)


def draw_samples(rows: DataFrame, key: str, trees: int, sample: int, seed: int) -> DataFrame:
    """``tree`` and ``key`` of ``sample`` rows per tree, without replacement: those with the
    smallest random numbers.  Every task hands on its own smallest ones only."""
    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * trees
        for batch in batches:
            ids = batch[key].to_numpy()
            for tree, (draws, known) in enumerate(best):
                draws, known = np.append(draws, _draws(ids, tree, seed)), np.append(known, ids)
                if len(draws) > sample:
                    low = np.argpartition(draws, sample - 1)[:sample]
                    draws, known = draws[low], known[low]
                best[tree] = draws, known
        for tree, (draws, known) in enumerate(best):
            yield pd.DataFrame({"tree": np.full(len(known), tree, np.int32), key: known, "_draw": draws})

    order = Window.partitionBy("tree").orderBy("_draw", key)
    return (rows.select(key).mapInPandas(smallest, f"tree int, `{key}` long, _draw long")
            .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= sample).select("tree", key))


def grow_tree(points: np.ndarray, random: np.random.Generator) -> list[tuple[int, int, float, float]]:
    """Nodes of one tree: number (children of ``i`` are ``2i + 1`` and ``2i + 2``), feature
    (-1 at a leaf), cut, and at a leaf the path length that it stands for."""
    deepest = math.ceil(math.log2(len(points))) if len(points) > 1 else 0
    nodes, waiting = [], [(0, 0, points)]
    while waiting:
        node, depth, inside = waiting.pop()
        low, high = inside.min(axis=0), inside.max(axis=0)
        varying = np.flatnonzero(low < high)
        if depth == deepest or not len(varying):
            nodes.append((node, -1, 0.0, depth + mean_path(len(inside))))
            continue
        feature = int(random.choice(varying))
        # below the largest value, so that both sides keep a row
        cut = min(float(random.uniform(low[feature], high[feature])), float(np.nextafter(high[feature], low[feature])))
        left = inside[:, feature] <= cut
        nodes.append((node, feature, cut, 0.0))
        waiting += [(2 * node + 1, depth + 1, inside[left]), (2 * node + 2, depth + 1, inside[~left])]
    return nodes


def fit_isolation_forest(rows: DataFrame, key: str, features: list[str], trees: int = TREES,
                         sample: int = SAMPLE, seed: int = 42) -> DataFrame:
    """The forest as a stored table of nodes.  Missing values count as 0; keys are unique
    integers.  No rows give no nodes."""
    drawn = F.broadcast(draw_samples(rows, key, trees, sample, seed))

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(key)
        tree = int(group["tree"].iloc[0])
        points = np.nan_to_num(group[features].to_numpy(dtype=float))
        nodes = pd.DataFrame(grow_tree(points, np.random.default_rng([seed, tree])),
                             columns=["node", "feature", "cut", "length"])
        return nodes.assign(tree=tree, sample=len(group))[["tree", "node", "feature", "cut", "length", "sample"]]

    return cut_lineage(rows.select(key, *features).join(drawn, key).groupBy("tree").applyInPandas(grow, NODES),
                       "isolation_forest")


def anomaly_scores(rows: DataFrame, features: list[str], forest: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``anomaly_score``, from 0 (ordinary) to 1.  Rows with equal features
    score equally.  A forest of single rows cannot tell rows apart and gives 0.5."""
    nodes = forest.toPandas()
    trees = int(nodes["tree"].max()) + 1 if len(nodes) else 0
    width = int(nodes["node"].max()) + 1 if len(nodes) else 1
    feature, cut, length = (np.full((trees, width), -1), np.zeros((trees, width)), np.zeros((trees, width)))
    at = nodes["tree"].to_numpy(dtype=int), nodes["node"].to_numpy(dtype=int)
    feature[at], cut[at], length[at] = nodes["feature"], nodes["cut"], nodes["length"]
    usual = mean_path(int(nodes["sample"].max())) if len(nodes) else 0.0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.nan_to_num(batch[features].to_numpy(dtype=float))
            total, row = np.zeros(len(points)), np.arange(len(points))
            for tree in range(trees):
                node = np.zeros(len(points), dtype=int)
                while (inner := feature[tree, node] >= 0).any():
                    right = points[row, feature[tree, node]] > cut[tree, node]
                    node = np.where(inner, 2 * node + 1 + right, node)
                total += length[tree, node]
            yield batch[keep].assign(anomaly_score=2.0 ** -(total / trees / usual) if usual else 0.5)

    kept = rows.select(*keep).schema
    columns = list(dict.fromkeys([*keep, *features]))
    return rows.select(*columns).mapInPandas(score, kept.add("anomaly_score", "double"))
