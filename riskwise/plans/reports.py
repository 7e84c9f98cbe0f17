"""Composite reports in long form: one row per (section, item, metric, value).

Each section is one of the single reports of ``riskwise.operators.reports``
computed on prepared inputs; the long form lets many differently shaped
tables travel as one DataFrame.  The prepared inputs are stored tables, so
each section re-reads them rather than recomputing the cleaning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.operators import reports as R

LONG_SCHEMA = "section string, item string, metric string, value double"


def to_long(df: DataFrame, section: str, item: Column, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of every row to (section, item, metric, value)."""
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in metrics]
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     F.explode(F.array(*cells)).alias("c")).select(
        "section", "item", "c.metric", "c.value")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def cross_dataset_report(purchases: DataFrame, cards: DataFrame) -> DataFrame:
    analysis = R.country_analysis(purchases)
    top = R.top_k(analysis, [F.desc("Total_Transactions"), F.asc("country")], 10)
    totals = ["total_records", "fraud_records", "non_fraud_records", "fraud_rate"]
    return _union([
        to_long(R.dataset_totals(purchases, "fraud_txn", "class"), "fraud_totals", F.lit("all"), totals),
        to_long(R.dataset_totals(cards, "card_txn", "Class"), "card_totals", F.lit("all"), totals),
        to_long(analysis, "country", F.col("country"),
                ["Total_Transactions", "Fraud_Count", "Fraud_Rate"]),
        to_long(R.high_risk_by_threshold(analysis), "high_risk", F.col("country"), ["Fraud_Rate"]),
        to_long(top, "top_volume", F.col("country"), ["rank", "Total_Transactions"]),
        to_long(R.amount_describe(cards, "Amount"), "amount", F.lit("Amount"),
                ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        to_long(R.rate_by_amount_band(cards), "amount_band", F.col("amount_category"),
                ["band_order", "Total_Transactions", "Fraud_Count", "Fraud_Rate"]),
        to_long(R.combined_summary(purchases, cards), "combined", F.lit("all"),
                ["total_records", "total_fraud", "overall_fraud_rate", "fraud_txn_rate",
                 "card_txn_rate"]),
    ])


def eda_report(rows: DataFrame, label: str = "class", time: str = "purchase_time",
               amount: str = "purchase_value", country: str = "country") -> DataFrame:
    """Exploratory report; a section whose column is absent is skipped."""
    cols = set(rows.columns)
    parts = []
    dist = R.class_distribution(rows, label)
    parts.append(to_long(dist, "class", F.col("class"), ["row_count", "percent"]))
    parts.append(to_long(dist.limit(1), "class", F.lit("all"),
                         ["total_rows", "minority_class", "majority_class",
                          "imbalance_min_over_max", "imbalance_max_over_min"]))
    if time in cols:
        parts.append(to_long(R.rate_by_hour(rows, time, label), "hour", F.col("hour_of_day"),
                             ["total_transactions", "fraud_count", "fraud_rate"]))
        parts.append(to_long(R.rate_by_weekday(rows, time, label), "weekday", F.col("day_of_week"),
                             ["day_order", "total_transactions", "fraud_count", "fraud_rate"]))
    if country in cols:
        rates = R.rate_by_country(rows, country, label)
        parts.append(to_long(rates, "country", F.col("country"),
                             ["total_transactions", "fraud_count", "fraud_rate", "total_countries"]))
        parts.append(to_long(R.high_risk_by_mean(rates), "high_risk", F.lit("all"),
                             ["mean_country_rate", "high_risk_countries", "total_countries"]))
        top = R.top_k(rates, [F.desc("fraud_rate"), F.asc("country")], 10)
        parts.append(to_long(top, "top_rate", F.col("country"), ["rank"]))
    if amount in cols:
        stats = R.amount_stats_by_class(rows, amount, label)
        parts.append(to_long(stats, "amount", F.col("class"),
                             ["mean", "median", "std", "min", "max", "q25", "q75"]))
        parts.append(to_long(R.amount_class_gap(stats), "amount_gap", F.lit("all"),
                             ["mean_diff", "median_diff"]))
    corr_cols = [c for c in ("purchase_value", "age", "ip_integer") if c in cols]
    if corr_cols:
        corr = R.target_correlations(rows, corr_cols, label)
        parts.append(to_long(corr, "correlation", F.col("column"), ["r"]))
    prof = R.dataset_profile(rows, label).withColumns(
        {f: F.col(f).cast("int") for f in ("has_time", "has_amount", "has_geography")})
    parts.append(to_long(prof, "profile", F.lit("all"),
                         ["total_rows", "fraud_rows", "legitimate_rows", "fraud_percent",
                          "numeric_columns", "text_columns", "has_time", "has_amount",
                          "has_geography"]))
    return _union(parts)

