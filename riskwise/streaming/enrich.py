"""Structured Streaming jobs over arriving purchases.

Enrichment: each new purchase gets its integer address and country (a
stream-static join with the broadcast interval lookup), calendar parts, time
flags, time-of-day band and sign-up features.  A repeated ``txn_id`` is
emitted once: ``dropDuplicates`` keeps the ids seen so far in the query's state
store, which lives in the checkpoint folder, so a restarted query neither loses
nor repeats rows.  Results are appended to a file sink whose commit log makes
the output exactly-once.

Scoring: the same row-level features are fed to a saved model and the scores
are appended to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskwise.functions.calendar import (calendar_columns, signup_age_columns, signup_band,
                                         signup_flag_columns, time_flag_columns, time_of_day)
from riskwise.operators.geo import attach_country
from riskwise.sources.schemas import PURCHASE_SCHEMA

ENRICHED_COLUMNS = [
    "txn_id", "user_id", "class", "ip_integer", "country", "hour_of_day", "day_of_week",
    "day_of_week_name", "month", "year", "day_of_month", "week_of_year", "is_weekend",
    "is_business_hours", "is_night_hours", "time_of_day", "time_since_signup_seconds",
    "time_since_signup_minutes", "time_since_signup_hours", "time_since_signup_days",
    "time_since_signup_category", "is_immediate_transaction", "is_same_day_transaction",
]


def purchase_stream(spark: SparkSession, path: str, bytes_per_trigger: int = 2 ** 30) -> DataFrame:
    """Purchases arriving as Parquet files under the folder ``path``, oldest
    first.  A single-file table is watched through its folder with a file-name
    filter.

    A micro-batch takes all waiting files up to ``bytes_per_trigger``.  Each one
    commits the whole state store and sends out the IP lookup again, so their number
    must follow the amount of data, not the number of files."""
    reader = (spark.readStream.schema(PURCHASE_SCHEMA)
              .option("maxBytesPerTrigger", bytes_per_trigger)
              .option("latestFirst", False))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def row_level_features(df: DataFrame) -> DataFrame:
    """Features that need only the row itself (valid on a stream)."""
    out = df.withColumns(calendar_columns("purchase_time"))
    out = out.withColumns(time_flag_columns("purchase_time"))
    out = out.withColumn("time_of_day", time_of_day("purchase_time"))
    out = out.withColumns(signup_age_columns("signup_time", "purchase_time"))
    hours = F.col("time_since_signup_hours")
    out = out.withColumn("time_since_signup_category", signup_band(hours))
    return out.withColumns(signup_flag_columns(hours))


def enrich(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct purchases (by txn_id) with country and row-level features;
    works on a batch or a streaming DataFrame."""
    distinct = purchases.dropDuplicates(["txn_id"])
    return row_level_features(attach_country(distinct, ranges)).select(*ENRICHED_COLUMNS)


def start_enrichment(spark: SparkSession, source: str, ranges: DataFrame, sink: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the enrichment query appending to the Parquet folder ``sink``."""
    stream = enrich(purchase_stream(spark, source), ranges)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_scoring(spark: SparkSession, source: str, ranges: DataFrame, model, sink: str,
                  checkpoint: str) -> StreamingQuery:
    """Score arriving purchases with ``model`` (a FraudModel trained on
    row-level features) and append (txn_id, model, score, prediction)."""
    stream = _scoring_input(purchase_stream(spark, source), ranges)
    scored = model.score(stream, ["txn_id"]).select(
        "txn_id", F.lit(model.name).alias("model"), "score", "prediction")
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", sink)
            .trigger(availableNow=True).start())


def _scoring_input(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    distinct = purchases.dropDuplicates(["txn_id"])
    return row_level_features(attach_country(distinct, ranges))


def _enrich_sql() -> str:
    from riskwise.operators.geo import ip_integer_sql
    sec = "(date_diff('microsecond', signup_time, purchase_time) / 1000000.0)"
    return f"""
WITH t AS (SELECT DISTINCT * FROM fraud_txn),
k AS (SELECT *, {ip_integer_sql()} AS ip_integer FROM t),
m AS (SELECT k.txn_id, min(r.range_id) AS rid FROM k JOIN ip_country r
      ON k.ip_integer BETWEEN CAST(floor(r.lower_bound_ip_address) AS BIGINT) AND r.upper_bound_ip_address
      GROUP BY k.txn_id),
g AS (SELECT k.*, CASE WHEN m.rid IS NULL THEN 'Unknown' ELSE r.country END AS country
      FROM k LEFT JOIN m ON k.txn_id = m.txn_id LEFT JOIN ip_country r ON r.range_id = m.rid)
SELECT txn_id, user_id, class, ip_integer, country,
  CAST(hour(purchase_time) AS INT) AS hour_of_day, CAST(isodow(purchase_time) - 1 AS INT) AS day_of_week,
  dayname(purchase_time) AS day_of_week_name, CAST(month(purchase_time) AS INT) AS month,
  CAST(year(purchase_time) AS INT) AS year, CAST(day(purchase_time) AS INT) AS day_of_month,
  CAST(weekofyear(purchase_time) AS INT) AS week_of_year,
  CASE WHEN isodow(purchase_time) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(purchase_time) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
  CASE WHEN hour(purchase_time) >= 22 OR hour(purchase_time) <= 6 THEN 1 ELSE 0 END AS is_night_hours,
  CASE WHEN hour(purchase_time) <= 6 THEN 'Night' WHEN hour(purchase_time) <= 12 THEN 'Morning'
       WHEN hour(purchase_time) <= 18 THEN 'Afternoon' WHEN hour(purchase_time) <= 24 THEN 'Evening' END AS time_of_day,
  {sec} AS time_since_signup_seconds, {sec} / 60 AS time_since_signup_minutes,
  {sec} / 60 / 60 AS time_since_signup_hours, {sec} / 60 / 60 / 24 AS time_since_signup_days,
  CASE WHEN {sec} / 3600 >= 0 AND {sec} / 60 / 60 <= 1 THEN 'Immediate'
       WHEN {sec} / 60 / 60 > 1 AND {sec} / 60 / 60 <= 24 THEN 'Same Day'
       WHEN {sec} / 60 / 60 > 24 AND {sec} / 60 / 60 <= 168 THEN 'Same Week'
       WHEN {sec} / 60 / 60 > 168 THEN 'Long Term' END AS time_since_signup_category,
  CASE WHEN {sec} / 60 / 60 <= 1 THEN 1 ELSE 0 END AS is_immediate_transaction,
  CASE WHEN {sec} / 60 / 60 <= 24 THEN 1 ELSE 0 END AS is_same_day_transaction
FROM g"""


# Reference SQL: the drained stream equals this batch result.
STREAM_ENRICH_TRANSACTIONS_SQL = _enrich_sql()
