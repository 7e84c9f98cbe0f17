"""Runnable jobs: each takes a session and a dataset folder and returns the
job's result as a DataFrame.

A dataset folder holds the Parquet tables ``fraud_txn``, ``ip_country``,
``card_txn``, ``score_log`` and ``score_attribution``.  Jobs that write
(sinks, models, streams) write below the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.functions import calendar as C
from riskwise.operators import anomalies as AN
from riskwise.operators import attributions as A
from riskwise.operators import calibration as CA
from riskwise.operators import encoding as E
from riskwise.operators import metrics as M
from riskwise.operators import monitoring as MO
from riskwise.operators import reports as R
from riskwise.operators import models as ML
from riskwise.operators import resampling as RS
from riskwise.operators import sampling as S
from riskwise.operators import rings as RI
from riskwise.operators import survival as SU
from riskwise.operators import user_features as U
from riskwise.operators import velocity as VE
from riskwise.operators import validation as V
from riskwise.operators.cleaning import drop_missing as _drop_missing
from riskwise.operators.cleaning import impute_median as _impute_median
from riskwise.operators.cleaning import impute_mode as _impute_mode
from riskwise.operators.cleaning import numeric_matrix as _numeric_matrix
from riskwise.operators.geo import attach_country
from riskwise.functions.ip import ip_to_integer
from riskwise.plans import preparation as P
from riskwise.plans import explanation as XR
from riskwise.plans import features as FE
from riskwise.plans import refresh as RF
from riskwise.plans import reports as PR
from riskwise.plans import training as TR
from riskwise.sources import sinks as SK
from riskwise.streaming import enrich as ST
from riskwise.streaming import profiles as SP
from riskwise.session import checkpoint_root, cut_lineage, file_system, new_output_dir, path_exists
from riskwise.sources import tables as T
from riskwise.sources.schemas import CARD_FEATURES


# ---------------------------------------------------------------- preparation

def _prepared(spark: SparkSession, base: str) -> DataFrame:
    """Prepared purchases, written once and read back so later stages start
    from the stored table instead of replaying the cleaning lineage."""
    raw = T.purchases_raw(spark, base)
    prepared = P.prepare_transactions(raw, T.ip_ranges(spark, base))
    out = new_output_dir(spark, "prepared_transactions")
    prepared.write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    P.cleaning_audit(raw, stored).write.parquet(f"{out}/audit")
    return stored


def _prepared_cards(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "prepared_cards")
    P.prepare_cards(T.cards_raw(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def prepare_transactions(spark: SparkSession, base: str) -> DataFrame:
    return _prepared(spark, base)


def prepare_cards(spark: SparkSession, base: str) -> DataFrame:
    return _prepared_cards(spark, base)


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    stored = _prepared(spark, base)
    return P.cleaning_audit(T.purchases_raw(spark, base), stored)


def drop_missing(spark: SparkSession, base: str) -> DataFrame:
    return _drop_missing(T.purchases_raw(spark, base))


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    return _impute_median(T.purchases_raw(spark, base), P.PURCHASE_NUMERIC)


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    return _impute_mode(T.purchases_raw(spark, base),
                        ["device_id", "source", "browser", "sex", "ip_address"])


def dedupe_rows(spark: SparkSession, base: str) -> DataFrame:
    return P.purchases(T.purchases_raw(spark, base))


def numeric_matrix(spark: SparkSession, base: str) -> DataFrame:
    return _numeric_matrix(T.cards_raw(spark, base), "Class", "card_txn_id")


def ip_join_key(spark: SparkSession, base: str) -> DataFrame:
    raw = T.purchases_raw(spark, base).select("txn_id", "ip_address").distinct()
    return raw.select("txn_id", "ip_address", ip_to_integer("ip_address").alias("ip_integer"))


def geo_range_join(spark: SparkSession, base: str) -> DataFrame:
    raw = T.purchases_raw(spark, base).select("txn_id", "ip_address").distinct()
    return attach_country(raw, T.ip_ranges(spark, base)).select("txn_id", "ip_integer", "country")


def validate_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Count the broken rows of all raw tables per check and write them to a quarantine folder."""
    purchases, scores = T.purchases_raw(spark, base), T.score_log(spark, base)
    ranges, cards, attributions = T.ip_ranges(spark, base), T.cards_raw(spark, base), T.score_attribution(spark, base)
    out = new_output_dir(spark, "quarantine")
    counts = [V.quarantine(name, table, *checks, f"{out}/{name}") for name, table, checks in (
        ("fraud_txn", purchases, V.purchase_checks(purchases)),
        ("ip_country", ranges, V.range_checks(ranges)),
        ("card_txn", cards, V.card_checks(cards)),
        ("score_log", scores, V.score_checks(scores, purchases)),
        ("score_attribution", attributions, V.attribution_checks(attributions, scores)))]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- reports

def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return P.purchases(T.purchases_raw(spark, base))


def _geo_purchases(spark: SparkSession, base: str) -> DataFrame:
    return attach_country(_purchases(spark, base), T.ip_ranges(spark, base))


def _cards(spark: SparkSession, base: str) -> DataFrame:
    return P.cards(T.cards_raw(spark, base))


def country_fraud_ranking(spark: SparkSession, base: str) -> DataFrame:
    # plain per-country rates: the ranking needs no country total, so no second scan,
    # and no stored table, since it reads the prepared purchases only once
    prepared = P.prepare_transactions(T.purchases_raw(spark, base), T.ip_ranges(spark, base))
    rates = R.fraud_rate_by(prepared.where(F.col("country").isNotNull()), [F.col("country")])
    return R.top_k(rates, [F.desc("fraud_rate"), F.asc("country")], 10).select(
        "rank", "country", "total_transactions", "fraud_count", "fraud_rate")


# ---------------------------------------------------------------- row features

def _distinct_purchases(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    """One row per txn_id (re-deliveries of a txn_id are identical rows)."""
    return T.purchases_raw(spark, base).select("txn_id", *cols).distinct()


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["purchase_time"])
    return df.select("txn_id", *[e.alias(k) for k, e in C.calendar_columns("purchase_time").items()])


def time_flags(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["purchase_time"])
    return df.select("txn_id", *[e.alias(k) for k, e in C.time_flag_columns("purchase_time").items()])


def time_of_day_band(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["purchase_time"])
    return df.select("txn_id", C.time_of_day("purchase_time").alias("time_of_day"))


def signup_age(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["signup_time", "purchase_time"])
    return df.select("txn_id", *[e.alias(k) for k, e in
                                 C.signup_age_columns("signup_time", "purchase_time").items()])


def _signup_hours(df: DataFrame):
    return C.signup_age_columns("signup_time", "purchase_time")["time_since_signup_hours"]


def signup_band(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["signup_time", "purchase_time"])
    return df.select("txn_id", C.signup_band(_signup_hours(df)).alias("time_since_signup_category"))


def signup_flags(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["signup_time", "purchase_time"])
    return df.select("txn_id", *[e.alias(k) for k, e in
                                 C.signup_flag_columns(_signup_hours(df)).items()])


def cyclical_encoding(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["purchase_time"])
    parts = C.calendar_columns("purchase_time")
    return df.select("txn_id", *[e.alias(k) for k, e in C.cyclical_columns(parts).items()])


def eda_time_parts(spark: SparkSession, base: str) -> DataFrame:
    df = _distinct_purchases(spark, base, ["purchase_time"])
    return df.select("txn_id", *[e.alias(k) for k, e in C.eda_time_columns("purchase_time").items()])


def amount_band(spark: SparkSession, base: str) -> DataFrame:
    df = T.cards_raw(spark, base)
    return df.select("card_txn_id", "Amount", R.amount_band(F.col("Amount")).alias("amount_category"))


# ---------------------------------------------------------------- user features

def _user_features(spark: SparkSession, base: str, country: bool = False, gaps: bool = False,
                   high_value: bool = False, statistics: list[str] | None = None) -> DataFrame:
    rows = _geo_purchases(spark, base) if country else _purchases(spark, base)
    return U.user_features(rows, country="country" if country else None, gaps=gaps,
                           high_value=high_value, statistics=statistics)


def user_frequency(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, statistics=U.FREQUENCY_COLUMNS).select(
        "txn_id", "user_id", *U.FREQUENCY_COLUMNS)


def frequency_band(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, statistics=["transactions_per_day"]).select(
        "txn_id", "transaction_frequency_category")


def previous_gap(spark: SparkSession, base: str) -> DataFrame:
    return U.with_previous_gap(_purchases(spark, base)).select("txn_id", *U.GAP_COLUMNS)


def gap_stats(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, gaps=True, statistics=U.GAP_STAT_COLUMNS).select(
        "txn_id", *U.GAP_STAT_COLUMNS)


def velocity_band(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, gaps=True, statistics=U.GAP_STAT_COLUMNS[:1]).select(
        "txn_id", "transaction_velocity_category")


def rapid_burst_flags(spark: SparkSession, base: str) -> DataFrame:
    return U.with_previous_gap(_purchases(spark, base)).select(
        "txn_id",
        F.when(F.col(U.GAP_COLUMNS[1]) <= 1, 1).otherwise(0).cast("int").alias("is_rapid_transaction"),
        F.when(F.col(U.GAP_COLUMNS[1]) <= 5, 1).otherwise(0).cast("int").alias("is_burst_transaction"))


def user_diversity(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, country=True, statistics=U.DIVERSITY_COLUMNS).select(
        "txn_id", *U.DIVERSITY_COLUMNS)


def user_spend(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, statistics=U.SPEND_COLUMNS).select("txn_id", *U.SPEND_COLUMNS)


def high_value_user(spark: SparkSession, base: str) -> DataFrame:
    return _user_features(spark, base, high_value=True, statistics=["total_purchase_value"]).select(
        "txn_id", "is_high_value_user")


def multi_identity_flags(spark: SparkSession, base: str) -> DataFrame:
    counts = ["user_device_count", "user_country_count", "user_ip_count"]
    return _user_features(spark, base, country=True, statistics=counts).select(
        "txn_id", "is_multi_device_user", "is_multi_country_user", "is_multi_ip_user")


def approx_high_value_user(spark: SparkSession, base: str) -> DataFrame:
    rows = _purchases(spark, base)
    profile = rows.groupBy("user_id").agg(
        F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("total_purchase_value"),
        F.count(F.lit(1)).alias("total_transactions"))
    with_totals = U.join_profile(rows.select("txn_id", "user_id"), profile)
    return U.approx_high_value_flags(with_totals).select(
        "txn_id", "total_purchase_value", "is_high_value_user")


def account_rings(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that share devices, directly or through others, with each ring's size and fraud."""
    return RI.account_rings(_purchases(spark, base))


def recent_velocity(spark: SparkSession, base: str) -> DataFrame:
    """What each purchase's account, device and address bought in the last hour, day and week."""
    return VE.recent_velocity(_purchases(spark, base))


def time_to_first_fraud(spark: SparkSession, base: str) -> DataFrame:
    """The share of accounts without fraud by days since sign-up."""
    return SU.time_to_first_fraud(T.purchases_raw(spark, base))


def amount_ecdf(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_ecdf(_purchases(spark, base))


# ---------------------------------------------------------------- reports

def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return R.class_distribution(_purchases(spark, base))


def dataset_totals(spark: SparkSession, base: str) -> DataFrame:
    return (R.dataset_totals(_purchases(spark, base), "fraud_txn", "class")
            .unionByName(R.dataset_totals(_cards(spark, base), "card_txn", "Class")))


def rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return R.rate_by_hour(_purchases(spark, base))


def rate_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    return R.rate_by_weekday(_purchases(spark, base))


def rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    return R.rate_by_country(_geo_purchases(spark, base))


def country_analysis(spark: SparkSession, base: str) -> DataFrame:
    return R.country_analysis(_geo_purchases(spark, base))


def geolocation_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.geolocation_summary(_geo_purchases(spark, base))


def amount_describe(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_describe(_cards(spark, base), "Amount")


def rate_by_amount_band(spark: SparkSession, base: str) -> DataFrame:
    return R.rate_by_amount_band(_cards(spark, base))


def amount_stats_by_class(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_stats_by_class(_purchases(spark, base))


def amount_class_gap(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_class_gap(R.amount_stats_by_class(_purchases(spark, base)))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_histogram(_purchases(spark, base))


def amount_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_box_stats(_purchases(spark, base))


def amount_density(spark: SparkSession, base: str) -> DataFrame:
    return R.amount_density(_purchases(spark, base))


def target_correlations(spark: SparkSession, base: str) -> DataFrame:
    return R.target_correlations(_cards(spark, base), CARD_FEATURES, "Class")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return R.correlation_matrix(_cards(spark, base), [*CARD_FEATURES, "Class"])


def high_risk_by_threshold(spark: SparkSession, base: str) -> DataFrame:
    return R.high_risk_by_threshold(R.country_analysis(_geo_purchases(spark, base)))


def high_risk_by_mean(spark: SparkSession, base: str) -> DataFrame:
    return R.high_risk_by_mean(R.rate_by_country(_geo_purchases(spark, base)))


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.dataset_profile(_purchases(spark, base))


def insight_findings(spark: SparkSession, base: str) -> DataFrame:
    return R.insight_findings(_cards(spark, base), CARD_FEATURES)


def peak_hours(spark: SparkSession, base: str) -> DataFrame:
    rates = R.rate_by_hour(_purchases(spark, base))
    return R.top_k(rates, [F.desc("fraud_rate"), F.asc("hour_of_day")], 3).select(
        "rank", "hour_of_day", "total_transactions", "fraud_count", "fraud_rate")


def peak_days(spark: SparkSession, base: str) -> DataFrame:
    rates = R.rate_by_weekday(_purchases(spark, base))
    return R.top_k(rates, [F.desc("fraud_rate"), F.asc("day_order")], 3).select(
        "rank", "day_of_week", "day_order", "total_transactions", "fraud_count", "fraud_rate")


def top_countries_by_volume(spark: SparkSession, base: str) -> DataFrame:
    a = R.country_analysis(_geo_purchases(spark, base))
    return R.top_k(a, [F.desc("Total_Transactions"), F.asc("country")], 10).select(
        "rank", "country", "Total_Transactions", "Fraud_Count", "Fraud_Rate")


def top_countries_by_rate(spark: SparkSession, base: str) -> DataFrame:
    r = R.rate_by_country(_geo_purchases(spark, base))
    return R.top_k(r, [F.desc("fraud_rate"), F.asc("country")], 10).select(
        "rank", "country", "total_transactions", "fraud_count", "fraud_rate")


def top_correlations(spark: SparkSession, base: str) -> DataFrame:
    return R.top_correlations(R.target_correlations(_cards(spark, base), CARD_FEATURES, "Class"))


def combined_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.combined_summary(_purchases(spark, base), _cards(spark, base))


# ---------------------------------------------------------------- sampling and encoding

def seeded_sample(spark: SparkSession, base: str) -> DataFrame:
    return S.seeded_sample(_purchases(spark, base), 500, "txn_id", 42).select("txn_id", "class")


def balanced_explain_sample(spark: SparkSession, base: str) -> DataFrame:
    return S.balanced_explain_sample(_purchases(spark, base), 500).select("txn_id", "class")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return S.stratified_split(_purchases(spark, base).select("txn_id", "class")).select(
        "txn_id", "class", "split")


def random_undersample(spark: SparkSession, base: str) -> DataFrame:
    return S.random_undersample(_purchases(spark, base).select("txn_id", "class")).select(
        "txn_id", "class")


def balanced_weights(spark: SparkSession, base: str) -> DataFrame:
    return S.balanced_weights(_purchases(spark, base).select("txn_id", "class")).select(
        "txn_id", "class", "weight")


def feature_typing(spark: SparkSession, base: str) -> DataFrame:
    return E.feature_typing(_purchases(spark, base))


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    cards = _cards(spark, base)
    return E.standard_scale(cards, E.fit_standard_scale(cards, CARD_FEATURES))


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    rows = _purchases(spark, base)
    levels = E.fit_one_hot(rows, ["source", "browser", "sex"])
    return E.one_hot_long(rows, levels, "txn_id")


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    rows = _purchases(spark, base).select("txn_id", "device_id", "ip_address")
    cols = ["device_id", "ip_address"]
    vocab = E.fit_label_vocabulary(rows, cols)
    return E.label_encode(rows, vocab, cols).select("txn_id", "device_id_code", "ip_address_code")


# ---------------------------------------------------------------- deployed-model metrics

def _labelled_scores(spark: SparkSession, base: str) -> DataFrame:
    return M.labelled_scores(T.score_log(spark, base), T.purchases_raw(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return M.confusion_matrix(_labelled_scores(spark, base))


def f1_score(spark: SparkSession, base: str) -> DataFrame:
    return M.f1_from_counts(M.confusion_matrix(_labelled_scores(spark, base))).select(
        "model_name", "f1")


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return M.pr_curve(_labelled_scores(spark, base)).select(
        "model_name", "threshold", "precision", "recall")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return M.average_precision(M.pr_curve(_labelled_scores(spark, base)))


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    scored = _labelled_scores(spark, base)
    board = M.leaderboard(M.confusion_matrix(scored), M.average_precision(M.pr_curve(scored)))
    return board.select("model_name", "rank", "is_best", "average_precision", "f1",
                        "tn", "fp", "fn", "tp")


def monitor_deployed_models(spark: SparkSession, base: str) -> DataFrame:
    """Each deployed model month by month: does it still find fraud, have its scores drifted?"""
    scored = M.labelled_scores(T.score_log(spark, base), T.purchases_raw(spark, base), "scored_at")
    return MO.monitor_models(scored.withColumn("month", F.substring(F.col("scored_at").cast("string"), 1, 7)))


def calibrated_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely fraud really is at each score of each deployed model."""
    return CA.calibrated_scores(_labelled_scores(spark, base), new_output_dir(spark, "calibration"))


# ---------------------------------------------------------------- attribution reports

def _attributions(spark: SparkSession, base: str) -> DataFrame:
    return A.attributions_with_model(T.score_attribution(spark, base), T.score_log(spark, base))


def attribution_ranking(spark: SparkSession, base: str) -> DataFrame:
    return A.attribution_ranking(_attributions(spark, base))


def row_contributions(spark: SparkSession, base: str) -> DataFrame:
    return A.row_contributions(_attributions(spark, base))


def attribution_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return A.attribution_waterfall(_attributions(spark, base))


def attribution_dependence(spark: SparkSession, base: str, feature: str = "purchase_value") -> DataFrame:
    return A.attribution_dependence(_attributions(spark, base), feature)


def attribution_distribution(spark: SparkSession, base: str) -> DataFrame:
    attr = _attributions(spark, base)
    return A.attribution_distribution(attr, A.attribution_ranking(attr))


def _score_labels(spark: SparkSession, base: str) -> DataFrame:
    lines = T.score_log(spark, base).select("score_id", "txn_id").distinct()
    labels = T.purchases_raw(spark, base).select("txn_id", "class").distinct()
    return lines.join(labels, "txn_id").select("score_id", "class")


def top_fraud_reasons(spark: SparkSession, base: str) -> DataFrame:
    return A.top_fraud_reasons(_attributions(spark, base), _score_labels(spark, base))


# ---------------------------------------------------------------- card models

def _card_split(spark: SparkSession, base: str) -> DataFrame:
    return TR.card_split(_prepared_cards(spark, base))


def _card_model(spark: SparkSession, base: str, kind: str):
    split = _card_split(spark, base)
    return split, TR.card_model(spark, split, kind, _card_version(spark, base))


def _card_version(spark: SparkSession, base: str) -> tuple:
    """Models are reused only for the same files."""
    return base, RF.input_fingerprint(spark, base, ("card_txn",))


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    _, model = _card_model(spark, base, ML.LOGISTIC)
    return spark.createDataFrame(ML.logistic_coefficients(model), "feature string, coefficient double")


def train_forest(spark: SparkSession, base: str) -> DataFrame:
    _, model = _card_model(spark, base, ML.FOREST)
    return spark.createDataFrame(ML.forest_importances(model), "feature string, importance double")


def score_rows(spark: SparkSession, base: str) -> DataFrame:
    split = _card_split(spark, base)
    test = split.where(F.col("split") == "test")
    parts = []
    for kind in (ML.LOGISTIC, ML.FOREST):
        model = TR.card_model(spark, split, kind, _card_version(spark, base))
        parts.append(model.score(test, ["card_txn_id", "Class"]).select(
            "card_txn_id", F.lit(kind).alias("model"), F.col("Class").alias("label"),
            "prediction", "score"))
    return parts[0].unionByName(parts[1])


def tree_attributions(spark: SparkSession, base: str) -> DataFrame:
    split, model = _card_model(spark, base, ML.FOREST)
    out = XR.explain_scores(spark, model, split.where(F.col("split") == "test"), "card_txn_id")
    return out.drop("score").withColumnRenamed("row_id", "card_txn_id")


def kernel_attributions(spark: SparkSession, base: str) -> DataFrame:
    split, model = _card_model(spark, base, ML.LOGISTIC)
    out = XR.explain_scores(spark, model, split.where(F.col("split") == "test"), "card_txn_id",
                            background=split.where(F.col("split") == "train"))
    return out.drop("score").withColumnRenamed("row_id", "card_txn_id")


def card_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """How unusual each card transaction is, from a stored isolation forest that saw no labels."""
    cards = _prepared_cards(spark, base)
    forest = AN.fit_isolation_forest(cards, "card_txn_id", CARD_FEATURES)
    return AN.anomaly_scores(cards, CARD_FEATURES, forest, ["card_txn_id", "Class"]).select(
        "card_txn_id", "anomaly_score", "Class")


# ---------------------------------------------------------------- card rebalancing

def _rebalanced_cards(spark: SparkSession, base: str, method: Callable[..., DataFrame], **options) -> DataFrame:
    cards = _cards(spark, base)
    return TR.vectors_to_cards(method(TR.card_vectors(cards), "Class", **options), cards)


def smote(spark: SparkSession, base: str) -> DataFrame:
    return _rebalanced_cards(spark, base, RS.smote)


def adasyn(spark: SparkSession, base: str) -> DataFrame:
    return _rebalanced_cards(spark, base, RS.adasyn)


def smote_enn(spark: SparkSession, base: str) -> DataFrame:
    return _rebalanced_cards(spark, base, RS.smote_enn)


def smote_tomek(spark: SparkSession, base: str) -> DataFrame:
    return _rebalanced_cards(spark, base, RS.smote_tomek)


# ---------------------------------------------------------------- composite reports and sinks

def cross_dataset_report(spark: SparkSession, base: str) -> DataFrame:
    purchases, cards = _prepared(spark, base), _prepared_cards(spark, base)
    _write_report_tables(spark, purchases, cards)
    return PR.cross_dataset_report(purchases, cards)


def _write_report_tables(spark: SparkSession, purchases: DataFrame, cards: DataFrame) -> DataFrame:
    prefix = new_output_dir(spark, "fraud_report") + "/report"
    return SK.write_reports(spark, prefix, {
        "_geolocation_summary": R.geolocation_summary(purchases),
        "_country_analysis": R.country_analysis(purchases),
        "_summary": R.combined_summary(purchases, cards),
    })


def report_sink(spark: SparkSession, base: str) -> DataFrame:
    return _write_report_tables(spark, _prepared(spark, base), _prepared_cards(spark, base))


def eda_report(spark: SparkSession, base: str) -> DataFrame:
    return PR.eda_report(_prepared(spark, base))


def csv_sink(spark: SparkSession, base: str) -> DataFrame:
    prepared = _prepared(spark, base)
    path = new_output_dir(spark, "prepared_csv")
    SK.write_csv(prepared, path)
    return SK.read_csv(spark, path, prepared.schema)


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    cards = T.cards_raw(spark, base)
    return (cards.where(F.col("Amount").isNotNull()).groupBy("Class")
            .agg(F.percentile_approx("Amount", [0.25, 0.5, 0.75], 10_000).alias("_q"))
            .select(F.col("Class").cast("int"), F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def approx_smote_neighbors(spark: SparkSession, base: str) -> DataFrame:
    return _rebalanced_cards(spark, base, RS.smote, approximate=True)


# ---------------------------------------------------------------- purchase training

def _engineered(spark: SparkSession, base: str) -> DataFrame:
    """Engineered purchases, stored once per call."""
    engineered = FE.engineer_features(_prepared(spark, base))
    out = new_output_dir(spark, "engineered_purchases")
    engineered.write.parquet(out)
    return spark.read.parquet(out)


# per input version: where the selected model and its test split are stored
_SELECTED: dict[tuple, tuple[str, str]] = {}


def _select_model(spark: SparkSession, base: str) -> TR.Selection:
    selection = TR.train_and_select(spark, _engineered(spark, base))
    _SELECTED[_purchase_version(spark, base)] = selection.best_path, selection.test_path
    return selection


def _purchase_version(spark: SparkSession, base: str) -> tuple:
    return checkpoint_root(spark), RF.input_fingerprint(spark, base, ("fraud_txn", "ip_country"))


def train_and_select(spark: SparkSession, base: str) -> DataFrame:
    return _select_model(spark, base).results


def explain_best_purchase_model(spark: SparkSession, base: str) -> DataFrame:
    """What each feature added to the selected model's score, for every test purchase.

    Uses the model that ``train_and_select`` saved for these files in this run, or has
    it select one.  The attributions are stored for the attribution reports."""
    stored = _SELECTED.get(_purchase_version(spark, base))
    if not stored or not all(path_exists(spark, path) for path in stored):
        _select_model(spark, base)
    model_path, test_path = _SELECTED[_purchase_version(spark, base)]
    model = ML.FraudModel.load(spark, model_path)
    out = new_output_dir(spark, "purchase_attributions")
    XR.explain_scores(spark, model, spark.read.parquet(test_path), "txn_id").select(
        F.col("row_id").alias("txn_id"), "feature", F.lit(model.name).alias("model"), "value", "phi",
        "base_value", "score").write.parquet(out)
    return spark.read.parquet(out)


def time_based_validation(spark: SparkSession, base: str) -> DataFrame:
    """Train both purchase models on past quarters and test them on the next one."""
    return TR.validate_over_time(spark, _geo_purchases(spark, base))


def model_save_load(spark: SparkSession, base: str) -> DataFrame:
    sel = _select_model(spark, base)
    test = spark.read.parquet(sel.test_path)
    before = sel.best.score(test, ["txn_id"])
    other = spark.newSession()
    reloaded = ML.FraudModel.load(other, sel.best_path)
    after = reloaded.score(other.read.parquet(sel.test_path), ["txn_id"])
    # stored, as the comparison and the caller both read the scores
    out = cut_lineage(after.select("txn_id", F.lit(reloaded.name).alias("model"), "prediction", "score"),
                      "reloaded_scores")
    mismatched = (out.join(before.select("txn_id", F.col("score").alias("_before")), "txn_id")
                  .where(~F.col("score").eqNullSafe(F.col("_before"))).limit(1).count())
    if mismatched:
        raise RuntimeError("the reloaded model scores differently from the saved one")
    return out


def build_training_set(spark: SparkSession, base: str) -> DataFrame:
    ts = TR.build_training_set(spark, _engineered(spark, base))
    return ts.report


def training_set_sink(spark: SparkSession, base: str) -> DataFrame:
    ts = TR.build_training_set(spark, _engineered(spark, base))
    state = {"numeric": ts.encoder.numeric, "scale": ts.encoder.scale,
             "categorical": ts.encoder.categorical, "levels": ts.encoder.levels,
             "high_cardinality": ts.encoder.high_cardinality}
    path = new_output_dir(spark, "training_set")
    if ts.encoder.vocabulary is not None:
        ts.encoder.vocabulary.write.parquet(f"{path}/vocabulary")
    return SK.write_training_set(spark, path, ts.train, ts.balanced, ts.test,
                                 ts.encoder.feature_names(), state, ts.report)


def encode_features(spark: SparkSession, base: str) -> DataFrame:
    engineered = _engineered(spark, base)
    split = S.stratified_split(engineered, "class", "txn_id", 0.2, 42)
    train = split.where(F.col("split") == "train")
    encoder = E.FeatureEncoder.fit(train, E.feature_types(train.drop("split")))
    return encoder.transform(split, ["txn_id", "class", "split"])


def transformation_report(spark: SparkSession, base: str) -> DataFrame:
    rows = _purchases(spark, base).select("txn_id", "class")
    return TR.oversampling_report(S.stratified_split(rows, "class", "txn_id", 0.2, 42))


# ---------------------------------------------------------------- explanation report

def explanation_report(spark: SparkSession, base: str) -> DataFrame:
    attr = _attributions(spark, base)
    out = new_output_dir(spark, "explanations")
    return XR.explanation_report(spark, attr, _score_labels(spark, base), out)


# ---------------------------------------------------------------- end to end and streams

def refresh_with_resume(spark: SparkSession, base: str) -> DataFrame:
    return RF.refresh(spark, base)


def _stream_folder(spark: SparkSession, base: str, name: str) -> str:
    # the same input folder finds its checkpoint again, so a later call takes up new files only; a
    # table that is a single file can't grow but by being replaced, and is then read anew
    path, files = file_system(spark, T.table_path(base, "fraud_txn"))
    status = files.getFileStatus(path)
    version = "" if status.isDirectory() else f":{status.getLen()}:{status.getModificationTime()}"
    source = hashlib.sha256((base.rstrip("/") + version).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{source}"


def stream_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Bring every account's purchase statistics up to date with the purchases that arrived."""
    out = _stream_folder(spark, base, "user_profiles")
    SP.start_profiles(spark, T.table_path(base, "fraud_txn"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return SP.current_profiles(spark, f"{out}/table")


def stream_enrich_transactions(spark: SparkSession, base: str) -> DataFrame:
    out = _stream_folder(spark, base, "enriched_stream")
    q = ST.start_enrichment(spark, T.table_path(base, "fraud_txn"), T.ip_ranges(spark, base),
                            f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_score_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Train a row-feature model on the stored purchases, then score the
    purchase stream with the saved model."""
    rows = ST.row_level_features(attach_country(_purchases(spark, base), T.ip_ranges(spark, base)))
    features = ["purchase_value", "age", "hour_of_day", "day_of_week", "month", "day_of_month",
                "is_weekend", "is_business_hours", "is_night_hours", "time_since_signup_hours",
                "is_immediate_transaction", "is_same_day_transaction"]
    # stored, as training reads the rows many times
    stored = cut_lineage(rows.select(*features, "class"), "scoring_features")
    model = ML.train(stored, features, "class", ML.LOGISTIC)
    out = new_output_dir(spark, "scored_stream")
    model.save(f"{out}/model")
    saved = ML.FraudModel.load(spark, f"{out}/model")
    q = ST.start_scoring(spark, T.table_path(base, "fraud_txn"), T.ip_ranges(spark, base), saved,
                         f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


# ---------------------------------------------------------------- feature tables

def engineer_features(spark: SparkSession, base: str) -> DataFrame:
    """Prepared purchases with every row-level and per-user feature."""
    return _engineered(spark, base)


def user_profile_join(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with its user's statistics joined back (hot users salted)."""
    # both are read several times
    rows = cut_lineage(_geo_purchases(spark, base).drop("signup_time", "sex", "age", "class", "ip_integer"),
                       "located_purchases")
    profile = cut_lineage(U.user_profile(rows), "user_profiles")
    return U.join_profile(rows.select("txn_id", "user_id"), profile)
