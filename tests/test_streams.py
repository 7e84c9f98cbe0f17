"""Streams over tables that are replaced, and scores of arriving purchases."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq

from riskwise import jobs
from riskwise.sources import tables as T
from riskwise.streaming import enrich, profiles


def test_a_replaced_file_is_read_anew(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/ip_country.parquet", tmp_path)
    purchases = pq.read_table(f"{sf0001}/fraud_txn.parquet")
    ids = purchases["txn_id"].to_pylist()
    for size in (300, 500):
        pq.write_table(purchases.slice(0, size), tmp_path / "fraud_txn.parquet")
        found = [r.txn_id for r in jobs.stream_enrich_transactions(spark, str(tmp_path)).select("txn_id").collect()]
        assert sorted(found) == sorted(set(ids[:size]))


def test_arriving_purchases_are_scored_once(spark, sf0001):
    scored = jobs.stream_score_transactions(spark, sf0001).select("txn_id", "score").collect()
    known = {r.txn_id for r in spark.read.parquet(f"{sf0001}/fraud_txn.parquet").select("txn_id").collect()}
    assert {r.txn_id for r in scored} == known and len(scored) == len(known)
    assert all(0 <= r.score <= 1 for r in scored)


def test_waiting_files_share_a_batch(spark, sf0001, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "profiles")
    spark.read.parquet(f"{sf0001}/fraud_txn.parquet").repartition(5).write.parquet(source)
    profiles.start_profiles(spark, source, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(table).select("batch").distinct().count() == 1


def test_enrichment_takes_waiting_files_at_once(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/ip_country.parquet", tmp_path)
    spark.read.parquet(f"{sf0001}/fraud_txn.parquet").repartition(4).write.parquet(str(tmp_path / "fraud_txn.parquet"))
    query = enrich.start_enrichment(spark, str(tmp_path / "fraud_txn.parquet"), T.ip_ranges(spark, str(tmp_path)),
                                    str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]
