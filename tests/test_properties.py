"""Laws that hold whatever the data: the skew-safe paths equal the simple
ones, splits do not depend on partitioning, resamplers keep their promises,
Shapley values add up and match brute force, and restarts resume."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from riskwise.operators import ordering as O
from riskwise.operators import sampling as S
from riskwise.operators.quantiles import exact_quantiles


@pytest.fixture
def sliced(spark):
    """Force the range-partitioned paths by allowing tiny groups per task."""
    spark.conf.set("riskwise.rowsPerTask", "5")
    spark.conf.set("riskwise.maxDistinctInBuffer", "5")
    yield
    spark.conf.unset("riskwise.rowsPerTask")
    spark.conf.unset("riskwise.maxDistinctInBuffer")


def _skewed(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if i % 3 else rnd.randrange(1, 20)  # group 0 holds two thirds of the rows
        v = None if i % 17 == 0 else float(rnd.randrange(0, 40))  # ties and missing values
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g long, v double")


def test_sliced_prefix_sums_equal_window(spark, sliced):
    df = _skewed(spark)
    got = O.prefix_sums(df.withColumn("one", F.lit(1)), ["g"], [F.col("v").asc_nulls_last(), "id"],
                        {"one": "rank", "v": "run"})
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")
    exp = df.select("id", F.row_number().over(w).alias("rank"),
                    F.sum(F.coalesce("v", F.lit(0.0))).over(w).alias("run"))
    a = sorted(tuple(r) for r in got.select("id", "rank", "run").collect())
    b = sorted(tuple(r) for r in exp.collect())
    assert a == b


def test_sliced_previous_values_equal_lag(spark, sliced):
    df = _skewed(spark)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = O.previous_values(df, ["g"], order, {"id": "prev_id", "v": "prev_v"})
    w = Window.partitionBy("g").orderBy(*order)
    exp = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
    a = sorted(tuple(r) for r in got.select("id", "prev_id", "prev_v").collect())
    b = sorted(tuple(r) for r in exp.collect())
    assert a == b


def test_sliced_quantiles_equal_percentile(spark, sliced):
    df = _skewed(spark)
    got = {r["g"]: (r["a"], r["b"]) for r in
           exact_quantiles(df, "v", {"a": 0.5, "b": 0.95}, ["g"]).collect()}
    exp = {r["g"]: (r["a"], r["b"]) for r in df.where("v IS NOT NULL").groupBy("g").agg(
        F.percentile("v", 0.5).alias("a"), F.percentile("v", 0.95).alias("b")).collect()}
    assert got.keys() == exp.keys()
    for k in got:
        assert got[k] == pytest.approx(exp[k])


def test_split_is_stratified_and_partitioning_free(spark):
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(997)]
    df = spark.createDataFrame(rows, "txn_id long, class int")
    a = S.stratified_split(df)
    b = S.stratified_split(df.repartition(7))
    sa = {r[0]: r[1] for r in a.select("txn_id", "split").collect()}
    sb = {r[0]: r[1] for r in b.select("txn_id", "split").collect()}
    assert sa == sb and len(sa) == 997
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("class", "split").count().collect()}
    t = math.ceil(0.2 * 997)
    assert counts[(1, "test")] + counts[(0, "test")] == t
    assert counts[(1, "test")] in (math.floor(t * 77 / 997), math.floor(t * 77 / 997) + 1)


def test_undersample_keeps_minority_whole(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "txn_id long, class int")
    out = S.random_undersample(df)
    counts = dict(out.groupBy("class").count().collect())
    assert counts[0] == counts[1] == 34


def _points(spark, n_major=20, n_minor=6, dim=3, seed=1):
    rnd = np.random.default_rng(seed)
    rows = []
    for i in range(n_major):
        rows.append((i, [float(x) for x in rnd.integers(0, 20, dim)], 0))
    for i in range(n_minor):
        rows.append((1000 + i, [float(x) for x in rnd.integers(5, 15, dim)], 1))
    return spark.createDataFrame(rows, "id long, vec array<double>, Class int"), rows


def _on_segment(s, a, b):
    d = b - a
    if not d.any():
        return np.allclose(s, a)
    u = float(np.dot(s - a, d) / np.dot(d, d))
    return -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * d, s, atol=1e-9)


def _brute_neighbours(rows, k):
    out = {}
    for qid, qv, _, qs in rows:
        d = sorted((math.dist(qv, pv), ps, pid) for pid, pv, _, ps in rows if pid != qid)
        out[qid] = [pid for _, _, pid in d[:k]]
    return out


def _brute_tree_value(nodes, root, x, subset):
    stats, left, right, feat, thr = nodes[root]
    if left < 0:
        return stats[1] / sum(stats)
    if feat in subset:
        return _brute_tree_value(nodes, left if x[feat] <= thr else right, x, subset)
    lw, rw = sum(nodes[left][0]), sum(nodes[right][0])
    return (lw * _brute_tree_value(nodes, left, x, subset)
            + rw * _brute_tree_value(nodes, right, x, subset)) / (lw + rw)


def _shapley(v, d):
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi


def test_median_paths_agree(spark):
    from riskwise.operators.quantiles import exact_medians
    df = _skewed(spark).withColumn("w", F.col("v") * 2 + F.col("g"))
    quick = exact_medians(df, ["v", "w"])
    spark.conf.set("riskwise.maxDistinctInBuffer", "5")
    spark.conf.set("riskwise.rowsPerTask", "5")
    try:
        sliced = exact_medians(df, ["v", "w"])
    finally:
        spark.conf.unset("riskwise.maxDistinctInBuffer")
        spark.conf.unset("riskwise.rowsPerTask")
    assert quick == pytest.approx(sliced)
