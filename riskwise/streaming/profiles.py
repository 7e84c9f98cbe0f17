"""Purchase statistics of every account, kept up to date while purchases arrive.

A purchase is taken apart into facts: the purchase itself, its device and its address.
Each fact of a user counts once, however often it arrives, so that one streaming
de-duplication and one streaming aggregate hold all state, distinct counts included.
Both live in the checkpoint folder and a restarted query goes on where it stopped.

Every micro-batch appends the profiles that it changed, with its number.  A batch that
is repeated after a failure appends the same profiles again, which ``current_profiles``
sorts out, so the table can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskwise.operators.user_features import with_lifetime
from riskwise.streaming.enrich import purchase_stream

PROFILE_COLUMNS = ["user_id", "total_transactions", "first_transaction", "last_transaction", "user_lifetime_days",
                   "transactions_per_day", "avg_purchase_value", "max_purchase_value", "total_purchase_value",
                   "user_device_count", "user_ip_count"]


def profiles(purchases: DataFrame) -> DataFrame:
    """One row per user over distinct ``txn_id``s; works on a batch or a stream."""
    facts = purchases.select("user_id", F.explode(F.array(
        F.struct(F.lit("purchase").alias("kind"), F.col("txn_id").cast("string").alias("fact"), "purchase_time", "purchase_value"),
        *[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("fact"), F.lit(None).cast("timestamp_ntz").alias("purchase_time"),
                   F.lit(None).cast("double").alias("purchase_value")) for kind in ("device_id", "ip_address")])).alias("f"))
    distinct = facts.select("user_id", "f.*").where("fact IS NOT NULL").dropDuplicates(["user_id", "kind", "fact"])
    counted = distinct.groupBy("user_id").agg(
        F.count_if(F.col("kind") == "purchase").alias("total_transactions"),
        F.min("purchase_time").alias("first_transaction"), F.max("purchase_time").alias("last_transaction"),
        F.avg("purchase_value").alias("avg_purchase_value"), F.max("purchase_value").alias("max_purchase_value"),
        F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("total_purchase_value"),
        F.count_if(F.col("kind") == "device_id").alias("user_device_count"),
        F.count_if(F.col("kind") == "ip_address").alias("user_ip_count"))
    return with_lifetime(counted).select(*PROFILE_COLUMNS)


def start_profiles(spark: SparkSession, source: str, table: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start the query that appends changed profiles to the Parquet folder ``table``."""
    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(table)

    writer = (profiles(purchase_stream(spark, source)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(append))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_profiles(spark: SparkSession, table: str) -> DataFrame:
    """The latest profile of every user, also while the stream runs."""
    latest = spark.read.parquet(table).groupBy("user_id").agg(
        F.max_by(F.struct(*PROFILE_COLUMNS[1:]), "batch").alias("latest"))
    return latest.select("user_id", "latest.*")


# Reference SQL: the drained stream equals this batch result.
STREAM_USER_PROFILES_SQL = """
WITH p AS (SELECT DISTINCT * FROM fraud_txn),
u AS (SELECT user_id, count(*) AS total_transactions, min(purchase_time) AS first_transaction,
        max(purchase_time) AS last_transaction, avg(purchase_value) AS avg_purchase_value,
        max(purchase_value) AS max_purchase_value, coalesce(sum(purchase_value), 0.0) AS total_purchase_value,
        count(DISTINCT device_id) AS user_device_count, count(DISTINCT ip_address) AS user_ip_count
      FROM p GROUP BY user_id),
l AS (SELECT *, CASE WHEN first_transaction IS NULL THEN 1.0 ELSE greatest(date_diff('microsecond',
        first_transaction, last_transaction) / 1000000.0 / 86400.0, 1.0) END AS user_lifetime_days FROM u)
SELECT user_id, total_transactions, first_transaction, last_transaction, user_lifetime_days,
  total_transactions / user_lifetime_days AS transactions_per_day, avg_purchase_value, max_purchase_value,
  total_purchase_value, user_device_count, user_ip_count FROM l"""
