"""What must hold for trained models, their explanations and the profile stream."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskwise import jobs
from riskwise.operators.geo import attach_country
from riskwise.plans import preparation as P
from riskwise.plans.training import validate_over_time
from riskwise.sources import tables as T
from riskwise.streaming import profiles as SP


def _adds_up(rows, row_id: str) -> dict[int, float]:
    """The explained score of each row, after checks that every row has the same features."""
    sums = (rows.groupBy(row_id).agg((F.first("base_value") + F.sum("phi")).alias("score"), F.count("*").alias("n"),
                                     F.count_distinct("feature").alias("features")).collect())
    assert len({(r.n, r.features) for r in sums}) == 1 and sums[0].n == sums[0].features
    assert rows.agg(F.max("base_value") - F.min("base_value")).first()[0] == pytest.approx(0, abs=1e-12)
    return {r[row_id]: r.score for r in sums}


def test_card_models_and_their_explanations(spark, sf0001):
    assert {r.feature for r in jobs.train_logistic(spark, sf0001).collect()} >= {"Time", "V1", "Amount", "intercept"}
    importances = [r.importance for r in jobs.train_forest(spark, sf0001).collect()]
    assert min(importances) >= 0 and sum(importances) == pytest.approx(1)
    scored = jobs.score_rows(spark, sf0001).collect()
    for name, explained in (("random_forest", jobs.tree_attributions), ("logistic_regression", jobs.kernel_attributions)):
        scores = {r.card_txn_id: r.score for r in scored if r.model == name}
        assert _adds_up(explained(spark, sf0001), "card_txn_id") == pytest.approx(scores, abs=1e-6)


def test_selected_model_explains_its_test_split(spark, sf0001):
    board = jobs.train_and_select(spark, sf0001).collect()
    assert len({r.tn + r.fp + r.fn + r.tp for r in board}) == 1 and sum(r.is_best for r in board) == 1
    explained = jobs.explain_best_purchase_model(spark, sf0001)
    assert {r.model for r in explained.select("model").distinct().collect()} == {r.model for r in board if r.is_best}
    scores = {r.txn_id: r.score for r in explained.select("txn_id", "score").distinct().collect()}
    assert len(scores) == board[0].tn + board[0].fp + board[0].fn + board[0].tp
    assert _adds_up(explained, "txn_id") == pytest.approx(scores, abs=1e-6)


def test_a_quarter_is_tested_on_models_of_earlier_ones(spark, sf0001):
    purchases = attach_country(P.purchases(T.purchases_raw(spark, sf0001)), T.ip_ranges(spark, sf0001))
    half = purchases.where("month(purchase_time) <= 6 or purchase_time is null")
    rows = validate_over_time(spark, half).orderBy("model").collect()
    sizes = {r.quarter: (r.n, r.fraud) for r in half.groupBy(F.quarter("purchase_time").alias("quarter")).agg(
        F.count("*").alias("n"), F.sum("class").alias("fraud")).collect()}
    assert [tuple(r)[:5] for r in rows] == [("2024-Q2", m, sizes[1][0], *sizes[2]) for m in ("logistic_regression", "random_forest")]
    assert all(0 <= r.f1 <= 1 and 0 <= r.average_precision <= 1 for r in rows)
    # without fraud in the past there is no model to measure
    quiet = half.where("class = 0 or month(purchase_time) > 3")
    assert {(r.f1, r.average_precision) for r in validate_over_time(spark, quiet).collect()} == {(None, None)}


def test_profile_stream_resumes_and_counts_once(spark, sf0001, tmp_path, same_rows):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "profiles", "checkpoint"))
    purchases = spark.read.parquet(f"{sf0001}/fraud_txn.parquet")
    late, early = purchases.where("txn_id % 3 = 0"), purchases.where("txn_id % 3 <> 0 or txn_id % 2 = 0")
    for part in (late, early):      # half of the late ones are delivered again
        part.repartition(2).write.mode("append").parquet(source)
        SP.start_profiles(spark, source, table, checkpoint).awaitTermination()
    expected = SP.profiles(purchases)
    same_rows(SP.current_profiles(spark, table).collect(), expected.collect())
    assert expected.agg(F.sum("total_transactions")).first()[0] == purchases.select("txn_id").distinct().count()
