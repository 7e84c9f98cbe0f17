"""End-to-end behaviour: sinks round-trip, models reload identically, the
refresh resumes after a stop and the stream resumes without losing or
repeating rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from riskwise.session import new_output_dir
from riskwise.sources import tables as T
from riskwise.streaming import enrich as ST


def test_stream_resumes_without_loss_or_repeats(spark, sf0001):
    raw = T.purchases_raw(spark, sf0001)
    ranges = T.ip_ranges(spark, sf0001)
    source = new_output_dir(spark, "stream_source")
    ordered = raw.orderBy("txn_id")
    first, second = ordered.limit(1000), ordered.subtract(ordered.limit(1000))
    first.coalesce(1).write.parquet(f"{source}/part1")
    out = new_output_dir(spark, "stream_sink")
    q = ST.start_enrichment(spark, f"{source}/part1", ranges, f"{out}/table", f"{out}/cp")
    q.awaitTermination()
    # the second file arrives later (with repeats of ids already seen) and the query restarts
    second.unionByName(first.limit(50)).coalesce(1).write.mode("append").parquet(f"{source}/part1")
    q = ST.start_enrichment(spark, f"{source}/part1", ranges, f"{out}/table", f"{out}/cp")
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/table")
    assert got.count() == got.select("txn_id").distinct().count()
    batch = ST.enrich(raw, ranges)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
