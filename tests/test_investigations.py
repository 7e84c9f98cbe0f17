"""Account rings and anomaly scores against plain Python on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwise import jobs
from riskwise.operators import anomalies
from riskwise.operators.rings import account_rings


def test_rings_follow_chains_of_shared_devices(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(60), rng.choice([None, "", *map(str, range(70))]), int(rng.random() < 0.2)) for _ in range(130)]
    rows += [(100 + i, "crowded", 0) for i in range(40)] + [(500, None, 1), (500, None, 0)]
    ring = {user: user for user, _, _ in rows}
    for _ in ring:
        for device in {d for _, d, _ in rows if d is not None}:
            users = {u for u, d, _ in rows if d == device}
            lowest = min(ring[u] for u in users)
            ring.update({u: lowest for u in users})
    expected = set()
    for user, top in ring.items():
        inside = [r for r in rows if ring[r[0]] == top]
        expected.add((user, top, len({r[0] for r in inside}), len({r[1] for r in inside} - {None}), len(inside),
                      sum(r[2] for r in inside)))
    table = spark.createDataFrame(rows, "user_id long, device_id string, class int")
    assert {tuple(r) for r in account_rings(table).collect()} == expected
    assert account_rings(table.limit(0)).collect() == []


def test_outliers_score_highest(spark):
    points = np.random.default_rng(0).normal(size=(600, 3))
    rows = [(i, *map(float, p)) for i, p in enumerate(points)] + [(1000, 9.0, 9.0, 9.0), (1001, 9.0, 9.0, 9.0), (1002, None, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double")
    forest = anomalies.fit_isolation_forest(table, "id", ["a", "b", "c"], trees=50)
    assert forest.groupBy("tree").agg(F.max("sample").alias("n")).where("n = 256").count() == 50
    scores = {r.id: r.anomaly_score for r in anomalies.anomaly_scores(table, ["a", "b", "c"], forest, ["id"]).collect()}
    assert len(scores) == 603 and all(0 < s < 1 for s in scores.values())
    assert scores[1000] == scores[1001] == max(scores.values())
    again = anomalies.fit_isolation_forest(table.repartition(7), "id", ["a", "b", "c"], trees=50)
    assert again.exceptAll(forest).isEmpty()
    single = table.limit(1)
    assert anomalies.anomaly_scores(single, ["a"], anomalies.fit_isolation_forest(single, "id", ["a"]), ["id"]).first()[1] == 0.5
    nothing = table.limit(0)
    assert anomalies.anomaly_scores(nothing, ["a"], anomalies.fit_isolation_forest(nothing, "id", ["a"]), ["id"]).collect() == []


def test_card_scores_point_to_fraud(spark, sf001):
    rows = sorted(jobs.card_anomaly_scores(spark, sf001).collect(), key=lambda r: -r.anomaly_score)
    hits = precision = 0
    for place, row in enumerate(rows, 1):
        hits += row.Class
        precision += row.Class * hits / place
    assert precision / hits > hits / len(rows)


@pytest.mark.parametrize("check", ["overlapping_range", "inverted_range"])
def test_quarantine_names_the_check(spark, sf0001, check):
    counts = {r.check_name: r.failed_rows for r in jobs.validate_inputs(spark, sf0001).collect()}
    assert counts[check] > 0
