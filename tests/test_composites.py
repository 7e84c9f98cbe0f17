"""The long-form reports carry exactly the values of the single reports they
collect, and the training-set report follows from the split quotas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskwise import jobs
from riskwise.operators import reports as R
from riskwise.plans import reports as PR


def _section(long_rows, section):
    return {(r["item"], r["metric"]): r["value"] for r in long_rows if r["section"] == section}


def test_eda_report_matches_single_reports(spark, sf0001):
    prepared = jobs.prepare_transactions(spark, sf0001)
    long_rows = PR.eda_report(prepared).collect()
    hours = _section(long_rows, "hour")
    for r in R.rate_by_hour(prepared).collect():
        assert hours[(str(r["hour_of_day"]), "fraud_rate")] == pytest.approx(r["fraud_rate"])
        assert hours[(str(r["hour_of_day"]), "total_transactions")] == r["total_transactions"]
    countries = _section(long_rows, "country")
    for r in R.rate_by_country(prepared).collect():
        assert countries[(r["country"], "fraud_count")] == r["fraud_count"]
    profile = _section(long_rows, "profile")
    assert profile[("all", "has_geography")] == 1.0
    assert profile[("all", "total_rows")] == prepared.count()
    assert {k[1] for k in _section(long_rows, "correlation")} == {"r"}


def test_cross_dataset_report_matches_single_reports(spark, sf0001):
    long_rows = jobs.cross_dataset_report(spark, sf0001).collect()
    prepared = jobs.prepare_transactions(spark, sf0001)
    cards = jobs.prepare_cards(spark, sf0001)
    combined = R.combined_summary(prepared, cards).first()
    got = _section(long_rows, "combined")
    assert got[("all", "total_records")] == combined["total_records"]
    assert got[("all", "overall_fraud_rate")] == pytest.approx(combined["overall_fraud_rate"])
    bands = _section(long_rows, "amount_band")
    assert len({k[0] for k in bands}) == 6
    assert all(k[1] in ("rank", "Total_Transactions") for k in _section(long_rows, "top_volume"))


def test_report_sink_counts(spark, sf0001):
    written = {r["suffix"]: r["rows_written"] for r in jobs.report_sink(spark, sf0001).collect()}
    countries = jobs.prepare_transactions(spark, sf0001).where("country IS NOT NULL") \
        .select("country").distinct().count()
    assert written == {"_geolocation_summary": countries, "_country_analysis": countries,
                       "_summary": 1}


def test_transformation_report_balances_to_the_largest_class(spark, sf0001):
    rows = {(r["stage"], r["class"]): r["row_count"]
            for r in jobs.transformation_report(spark, sf0001).collect()}
    n0 = rows[("train", 0)] + rows[("test", 0)]
    n1 = rows[("train", 1)] + rows[("test", 1)]
    t = math.ceil(0.2 * (n0 + n1))
    assert rows[("test", 0)] + rows[("test", 1)] == t
    top = max(rows[("train", 0)], rows[("train", 1)])
    assert rows[("balanced", 0)] == rows[("balanced", 1)] == top
