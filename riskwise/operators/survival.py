"""How long accounts stay clean after sign-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_first_fraud(purchases: DataFrame) -> DataFrame:
    """The share of accounts without fraud by full days since sign-up: ``day``, ``at_risk``,
    ``first_frauds`` and ``clean_share``, one row per day on which an account has its first fraud.

    Accounts still clean are followed up to the latest purchase of all, and leave the ones
    at risk after that day (the Kaplan-Meier estimate).  Purchases without a time do not
    count, and accounts without a sign-up time are left out."""
    timed = purchases.where("purchase_time IS NOT NULL")
    accounts = timed.groupBy("user_id").agg(
        F.min("signup_time").alias("_start"), F.min(F.when(F.col("class") == 1, F.col("purchase_time"))).alias("_fraud"))
    end = timed.agg(F.max("purchase_time").alias("_end"))
    followed = accounts.where("_start IS NOT NULL").crossJoin(F.broadcast(end)).select(     # a single row
        F.expr("cast(greatest(floor(timestampdiff(MICROSECOND, _start, coalesce(_fraud, _end)) / 86400000000), 0) as int)").alias("day"),
        F.col("_fraud").isNotNull().cast("long").alias("_failed"))
    # from here on there is one row per day, so the windows need no groups
    days = followed.groupBy("day").agg(F.count("*").alias("_leaving"), F.sum("_failed").alias("first_frauds"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("at_risk", F.sum("_leaving").over(later)).where("first_frauds > 0").select(
        "day", "at_risk", "first_frauds",
        F.product(1 - F.col("first_frauds") / F.col("at_risk")).over(earlier).alias("clean_share"))


# Reference SQL: the same curve from the raw table.
TIME_TO_FIRST_FRAUD_SQL = """
WITH t AS (SELECT * FROM fraud_txn WHERE purchase_time IS NOT NULL),
a AS (SELECT min(signup_time) AS s, min(purchase_time) FILTER (class = 1) AS f FROM t GROUP BY user_id),
d AS (SELECT greatest(floor(date_diff('microsecond', s, coalesce(f, (SELECT max(purchase_time) FROM t)))
                            / 86400000000), 0)::INT AS day, f IS NOT NULL AS failed FROM a WHERE s IS NOT NULL),
r AS (SELECT x.day, (SELECT count(*) FROM d WHERE d.day >= x.day) AS at_risk, count(*) AS first_frauds
      FROM d x WHERE failed GROUP BY x.day)
SELECT day, at_risk, first_frauds, product(1 - first_frauds / at_risk) OVER (ORDER BY day) AS clean_share FROM r
"""
