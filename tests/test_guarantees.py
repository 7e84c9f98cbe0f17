"""What callers rely on: inputs come back untouched, ties follow their rule, and
nothing stops at a number of groups, levels or rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riskwise import jobs
from riskwise.operators import  quantiles, topk
from riskwise.session import new_output_dir


def test_medians_are_exact_however_many_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MEDIAN_CANDIDATES", 20)
    random = np.random.default_rng(8)
    columns = {"even": random.normal(size=5000), "tied": np.where(random.random(5000) < 0.6, 1.5, random.normal(size=5000)),
               "split": np.where(np.arange(5000) % 2 == 0, 1.0, 2.0), "skewed": np.exp(random.normal(size=5000) * 6),
               "edge": np.where(np.arange(5000) < 2500, 3.0, 3 + random.random(5000)), "same": np.full(5000, 7.0)}
    rows = [(*map(float, values), None, float(i) if i % 5 else None) for i, values in enumerate(zip(*columns.values()))]
    names = [*columns, "empty", "gaps"]
    table = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in names))
    expected = {name: float(np.median(values)) for name, values in columns.items()}
    expected |= {"empty": None, "gaps": float(np.median([i for i in range(5000) if i % 5]))}
    assert quantiles.exact_medians(table, names) == expected
    assert quantiles.exact_medians(table.limit(0), ["even"]) == {"even": None}


def test_medians_are_found_from_a_wrong_start(spark, monkeypatch):
    table = spark.range(5001).selectExpr("double(id) AS a", "double(id % 7) AS b", "double(id) AS c", "double(id % 2) AS d")
    starts = {"a": (10.0, 20.0), "b": (6.0, 6.0), "c": (2400.0, 2600.0), "d": (1.0, 1.0)}
    monkeypatch.setattr(quantiles, "_first_ranges", lambda *_: dict(starts))
    assert quantiles.exact_medians(table, list("abcd")) == {"a": 2500.0, "b": 3.0, "c": 2500.0, "d": 0.0}
    monkeypatch.undo()
    monkeypatch.setattr(quantiles, "FIRST_LOOK_ROWS", 500)
    assert quantiles.exact_medians(table, list("abcd")) == {"a": 2500.0, "b": 3.0, "c": 2500.0, "d": 0.0}


def test_top_rows_of_more_than_a_thousand_groups(spark):
    rows = spark.range(6000).selectExpr("id % 1200 AS g", "id AS v")
    top = topk.top_k_per_group(rows, "g", [F.desc("v")], 2).collect()
    assert len(top) == 2400 and all(r.v == r.g + 1200 * (5 - r["rank"]) for r in top)


def test_user_spend_computes_no_distinct_counts(spark, sf0001, capsys):
    jobs.user_spend(spark, sf0001)
    frame = jobs.U.user_profile(jobs._purchases(spark, sf0001)).select("user_id", *jobs.U.SPEND_COLUMNS)
    frame.explain()
    assert "Expand" not in capsys.readouterr().out


def test_stream_job_called_twice_neither_loses_nor_repeats_rows(spark, sf0001):
    first = jobs.stream_enrich_transactions(spark, sf0001).count()
    again = jobs.stream_enrich_transactions(spark, sf0001)
    assert again.count() == first == again.select("txn_id").distinct().count()


def test_explanation_report_covers_every_score(spark, sf0001):
    paths = {r["part"]: r["path"] for r in jobs.explanation_report(spark, sf0001).collect()}
    scores = jobs._attributions(spark, sf0001).select("score_id").distinct().count()
    for part in ("contributions", "waterfall", "dependence"):
        assert spark.read.parquet(paths[part]).select("score_id").distinct().count() == scores


def test_models_are_trained_again_when_the_cards_change(spark, sf0001):
    folder = new_output_dir(spark, "cards")
    cards = spark.read.parquet(f"{sf0001}/card_txn.parquet")
    cards.write.parquet(f"{folder}/card_txn.parquet")
    before = {r.feature: r.coefficient for r in jobs.train_logistic(spark, folder).collect()}
    cards.withColumn("V1", -F.col("V1")).write.mode("append").parquet(f"{folder}/card_txn.parquet")
    after = {r.feature: r.coefficient for r in jobs.train_logistic(spark, folder).collect()}
    assert before != after
