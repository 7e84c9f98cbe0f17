"""Neighbour search, model fitting, components and encoders against brute force and closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwise import jobs
from riskwise.operators import components, reports


def clustered(n: int) -> np.ndarray:
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 6)) * 6
    return centres[random.integers(0, 30, n)] + random.normal(size=(n, 6))


def table_of(spark, points: np.ndarray):
    return spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "id long, vec array<double>, tie long")


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(50_001).selectExpr(
        "7.7D AS flat", "cast(id AS double) AS rising", "if(id < 3, null, cast(id % 7 AS double)) AS gaps",
        "if(id < 3, id + 1.5D, 3.3D) AS flat_beside_gaps")
    pairs = [("flat", "rising"), ("rising", "flat"), ("gaps", "flat_beside_gaps"), ("rising", "flat_beside_gaps")]
    found = [r for _, _, r in reports.pairwise_pearson(rows, rows.columns, pairs)]
    assert found[:3] == [None, None, None]
    assert found[3] == pytest.approx(rows.selectExpr("corr(rising, flat_beside_gaps)").first()[0], rel=1e-9)


def test_long_paths_are_one_component_after_few_rounds(spark, monkeypatch):
    store, rounds = components.cut_lineage, []

    def counted(frame, name):
        rounds.append(name)
        return store(frame, name)

    monkeypatch.setattr(components, "cut_lineage", counted)
    # bit-reversed order: neighbours on the path have distant ids
    path = sorted(range(1600), key=lambda i: int(f"{i:011b}"[::-1], 2))
    edges = spark.createDataFrame([*zip(path, path[1:]), (5000, 5001), (5001, 5000), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1600), 0), 5000: 5000, 5001: 5000}
    assert rounds.count("labels") < 20


def test_stored_training_set(spark, sf0001):
    parts = {r.part: r for r in jobs.training_set_sink(spark, sf0001).collect()}
    counts = {(r.stage, r["class"]): r.row_count for r in jobs.build_training_set(spark, sf0001).collect()}
    assert {name: r["rows"] for name, r in parts.items()} == {
        name: counts[name, 0] + counts[name, 1] for name in ("train", "balanced", "test")}
    assert counts["balanced", 0] == counts["balanced", 1] == counts["train", 0]
    stored = spark.read.parquet(parts["train"].path + "/sets")
    names = [r.feature for r in spark.read.parquet(parts["train"].path + "/feature_names").orderBy("position").collect()]
    assert len(names) == parts["train"].features and set(names) <= set(stored.columns)
    encoded = jobs.encode_features(spark, sf0001)
    assert encoded.columns == ["txn_id", "class", "split", *names] and encoded.count() == counts["train", 0] + counts[
        "train", 1] + counts["test", 0] + counts["test", 1]


def test_velocity_of_a_hot_account_is_summed_in_slices(spark, sf0001, same_rows):
    whole = jobs.recent_velocity(spark, sf0001).collect()
    spark.conf.set("riskwise.rowsPerTask", "50")
    try:
        same_rows(jobs.recent_velocity(spark, sf0001).collect(), whole)
    finally:
        spark.conf.unset("riskwise.rowsPerTask")


def test_velocity_counts_ties_and_both_ends(spark):
    from riskwise.operators.velocity import recent_velocity
    rows = [(1, 7, "10:00:00", 5.0, "d", "1.2.3.4"), (2, 7, "11:00:00", None, "d", "junk"), (3, 7, "11:00:01", 1.1, None, None),
            (4, 7, "11:00:01", 2.2, "e", "16909060"), (5, 7, None, 9.0, "d", "1.2.3.4")]
    table = spark.createDataFrame(rows, "txn_id long, user_id long, t string, purchase_value double, device_id string, ip_address string")
    timed = table.withColumn("purchase_time", F.expr("cast('2024-03-10 ' || t as timestamp_ntz)"))
    found = {r.txn_id: r for r in recent_velocity(timed).collect()}
    assert [found[i].account_purchases_1h for i in range(1, 6)] == [1, 2, 3, 3, None]
    assert [found[i].account_value_24h for i in range(1, 6)] == [5.0, 5.0, 8.3, 8.3, None]
    assert [found[i].device_purchases_7d for i in range(1, 6)] == [1, 2, None, 1, None]
    assert [found[i].address_purchases_24h for i in range(1, 6)] == [1, None, None, 2, None]


def test_velocity_deals_out_each_purchase_once_for_each_line(spark):
    from riskwise.operators.velocity import recent_velocity
    # one account with many purchases between accounts with few
    table = spark.range(600).selectExpr(
        "id AS txn_id", "if(id % 2 = 0, 500, id) AS user_id", "1D AS purchase_value", "'d' AS device_id",
        "'1.2.3.4' AS ip_address", "timestamp_ntz'2024-03-10 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS purchase_time")
    found = recent_velocity(table)
    assert "inline(" not in found._jdf.queryExecution().toString()
    rows = {r.txn_id: r for r in found.collect()}
    assert all(rows[i].account_purchases_1h == (min(i // 2 + 1, 31) if i % 2 == 0 else 1) for i in range(600))
    assert all(rows[i].device_purchases_1h == min(i + 1, 61) for i in range(600))


def test_calibration_is_the_closest_rising_function(spark, tmp_path):
    from pyspark.ml.regression import IsotonicRegressionModel
    from riskwise.operators.calibration import calibrated_scores
    random = np.random.default_rng(3)
    lines = [("b", s, y) for s, y in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))]
    lines += [("a", round(float(s), 2), int(random.random() < s ** 2)) for s in random.random(2000)]
    table = spark.createDataFrame(lines, "model_name string, score double, label int").repartition(5)
    found = sorted(tuple(r) for r in calibrated_scores(table, f"{tmp_path}/curves").collect())
    for name in "ab":
        blocks = []     # (fraud, lines, scores), merged while a later block has a lower share
        for _, score, n, fraud, _ in (r for r in found if r[0] == name):
            blocks.append((fraud, n, [score]))
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last, before = blocks.pop(), blocks.pop()
                blocks.append((before[0] + last[0], before[1] + last[1], before[2] + last[2]))
        expected = {score: fraud / n for fraud, n, inside in blocks for score in inside}
        assert {r[1]: r[4] for r in found if r[0] == name} == pytest.approx(expected, abs=1e-9)
    assert [r[4] for r in found if r[0] == "b"] == [0, 0.5, 0.5, 1]
    assert IsotonicRegressionModel.load(f"{tmp_path}/curves/1").predict(0.25) == 0.5
    assert calibrated_scores(table.limit(0), f"{tmp_path}/none").collect() == []
