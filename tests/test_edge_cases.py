"""Hand-built rows at the edges of each definition: bin borders, ties,
missing values and single-row groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskwise.functions.calendar import (calendar_columns, signup_age_columns, signup_band,
                                         signup_flag_columns, time_flag_columns, time_of_day)
from riskwise.functions.ip import ip_to_integer
from riskwise.operators import reports as R
from riskwise.operators import sampling as S
from riskwise.operators.cleaning import coerce_types, fit_medians, fit_modes
from riskwise.operators.geo import attach_country
from riskwise.operators.monitoring import monitor_models
from riskwise.operators.user_features import user_features


def test_ip_parser(spark):
    rows = [("1.2.3.4",), ("255.255.255.255",), ("bad",), ("16909060.7",), (None,),
            (" 12.34.56.78 ",), ("300.12.7.1",), ("1.2.3",), ("1.2.3.4.5",), ("-5",),
            ("0x7f000001",), ("",), ("4294967296",), ("99999999999999999999999",)]
    df = spark.createDataFrame(rows, "ip string")
    got = [r[0] for r in df.select(ip_to_integer("ip")).collect()]
    assert got == [16909060, 4294967295, None, 16909060, None, 203569230, None, None, None,
                   None, None, None, None, None]


def test_range_lookup_first_match_and_unknown(spark):
    ranges = spark.createDataFrame(
        [(1, 10.0, 20, "A"), (2, 15.0, 30, "B"), (3, 40.0, 35, "C"), (4, 50.0, 60, None)],
        "range_id long, lower_bound_ip_address double, upper_bound_ip_address long, country string")
    rows = spark.createDataFrame([(i, str(ip)) for i, ip in enumerate([10, 20, 21, 31, 37, 55, 9])],
                                 "txn_id long, ip_address string")
    got = dict(attach_country(rows, ranges).select("ip_address", "country").collect())
    assert got == {"10": "A", "20": "A", "21": "B", "31": "Unknown", "37": "Unknown",
                   "55": None, "9": "Unknown"}


def test_calendar_iso_week_and_day_names(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 3, 12, 0),), (None,)], "t timestamp_ntz")
    cols = calendar_columns("t")
    r = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert (r[0]["day_of_week"], r[0]["day_of_week_name"], r[0]["week_of_year"], r[0]["year"]) == \
        (6, "Sunday", 53, 2016)
    assert all(v is None for v in r[1])


def test_hour_flags_and_bands(spark):
    hours = [0, 6, 7, 9, 12, 17, 18, 19, 22]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h),) for h in hours], "t timestamp_ntz")
    out = df.select(*[v.alias(k) for k, v in time_flag_columns("t").items()],
                    time_of_day("t").alias("band")).collect()
    assert [r["is_business_hours"] for r in out] == [0, 0, 0, 1, 1, 1, 0, 0, 0]
    assert [r["is_night_hours"] for r in out] == [1, 1, 0, 0, 0, 0, 0, 0, 1]
    assert [r["band"] for r in out] == ["Night", "Night", "Morning", "Morning", "Morning",
                                        "Afternoon", "Afternoon", "Evening", "Evening"]


def test_signup_bands_and_flags(spark):
    start = dt.datetime(2024, 1, 10)
    ages = [-1, 1, 24, 168, 169]
    df = spark.createDataFrame([(start, start + dt.timedelta(hours=h)) for h in ages] + [(None, start)],
                               "s timestamp_ntz, p timestamp_ntz")
    hours = signup_age_columns("s", "p")["time_since_signup_hours"]
    out = df.select(signup_band(hours).alias("b"),
                    *[v.alias(k) for k, v in signup_flag_columns(hours).items()]).collect()
    assert [r["b"] for r in out] == [None, "Immediate", "Same Day", "Same Week", "Long Term", None]
    assert [r["is_immediate_transaction"] for r in out] == [1, 1, 0, 0, 0, 0]
    assert [r["is_same_day_transaction"] for r in out] == [1, 1, 1, 0, 0, 0]


def test_amount_bands_and_empty_band_rows(spark):
    df = spark.createDataFrame([(a, 1) for a in [0.0, 10.0, 10.01, 1000.0, 1000.01]] + [(None, 0)],
                               "Amount double, Class int")
    bands = [r[0] for r in df.select(R.amount_band(F.col("Amount"))).collect()]
    assert bands == [None, "Very Low", "Low", "Very High", "Extreme", None]
    report = {r["amount_category"]: r for r in R.rate_by_amount_band(df).collect()}
    assert len(report) == 6
    assert report["Medium"]["Total_Transactions"] == 0 and report["Medium"]["Fraud_Rate"] is None
    assert report["Low"]["Fraud_Rate"] == 1.0


def test_rate_rounding_half_to_even(spark):
    df = spark.createDataFrame([("X", 1 if i == 0 else 0) for i in range(32)], "country string, class int")
    assert R.country_analysis(df).first()["Fraud_Rate"] == 0.0312


def test_threshold_exactly_ten_percent_is_not_high_risk(spark):
    df = spark.createDataFrame([("X", 1 if i == 0 else 0) for i in range(10)], "country string, class int")
    assert R.high_risk_by_threshold(R.country_analysis(df)).count() == 0


def test_median_and_mode_ties(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "b"), (3.0, "a"), (10.0, "a"), (None, None)],
                               "x double, s string")
    assert fit_medians(df, ["x"])["x"] == 2.5
    assert fit_modes(df, ["s"])["s"] == "a"


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0), (2.0, 5.0, 1), (3.0, 5.0, 1)], "a double, b double, Class int")
    got = dict(R.target_correlations(df, ["a", "b"], "Class").collect())
    assert got["b"] is None and got["a"] == pytest.approx(0.8660254037844386)


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "txn_id long, user_id long, purchase_time timestamp_ntz, "
                                       "purchase_value double, device_id string, browser string, "
                                       "source string, ip_address string")


def test_single_purchase_user_and_gap_flags(spark):
    t0 = dt.datetime(2024, 3, 1)
    gaps = [0, 60, 61, 300, 301]
    times = [t0]
    for g in gaps:
        times.append(times[-1] + dt.timedelta(seconds=g))
    rows = [(100 + i, 1, t, 5.0, "D", "Chrome", "SEO", "1.1.1.1") for i, t in enumerate(times)]
    rows.append((1, 2, t0, 7.0, "D", "Chrome", "SEO", "1.1.1.1"))
    out = {r["txn_id"]: r for r in user_features(_purchases(spark, rows), country=None).collect()}
    single = out[1]
    assert (single["user_lifetime_days"], single["transactions_per_day"],
            single["transaction_frequency_category"]) == (1.0, 1.0, "Low")
    assert single["transaction_velocity_category"] is None
    assert (single["is_rapid_transaction"], single["is_burst_transaction"]) == (0, 0)
    flags = [(out[100 + i]["is_rapid_transaction"], out[100 + i]["is_burst_transaction"])
             for i in range(1, 6)]
    assert flags == [(1, 1), (1, 1), (0, 1), (0, 1), (0, 0)]


def test_high_value_threshold_over_rows(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(i, i, t0, v, "D", "B", "S", "1.1.1.1") for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    out = {r["txn_id"]: r["is_high_value_user"]
           for r in user_features(_purchases(spark, rows), country=None).collect()}
    assert out == {0: 0, 1: 0, 2: 0, 3: 1}


def test_a_month_without_fraud_has_no_average_precision(spark):
    rows = [("m", "2024-01", 1, 0.1), ("m", "2024-01", 0, 0.2), ("m", "2024-02", 0, 0.2), ("m", "2024-02", 0, 0.3)]
    found = monitor_models(spark.createDataFrame(rows, "model_name string, month string, label int, score double"))
    assert sorted((r.month, r.fraud_rows, r.average_precision, r.score_shift) for r in found.collect()) == [
        ("2024-01", 1, 0.5, 0.0), ("2024-02", 0, None, 0.5)]


def test_balanced_explain_sample_takes_fraud_first(spark):
    rows = [(i, 1) for i in range(3)] + [(100 + i, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "txn_id long, class int")
    got = sorted(r[0] for r in S.balanced_explain_sample(df, 10).collect())
    assert got == [0, 1, 2] + list(range(100, 107))


def test_coercion_fails_on_unparseable_value(spark):
    ok = spark.createDataFrame([("1", "2024-01-01 00:00:00.000001")], "age string, signup_time string")
    r = coerce_types(ok).first()
    assert r["age"] == 1 and r["signup_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    bad = spark.createDataFrame([("x1",)], "age string")
    with pytest.raises(Exception):
        coerce_types(bad).collect()
