"""Checks of the raw tables.  Broken rows are counted and set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.functions.ip import ip_to_integer
from riskwise.operators.geo import ip_integer_sql
from riskwise.operators.ordering import prefix_sums

#: Largest difference between a score and its base value plus contributions.
CONTRIBUTION_TOLERANCE = 1e-6


def purchase_checks(purchases: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    return purchases, {"purchase_before_signup": F.col("purchase_time") < F.col("signup_time"),
                       "unreadable_ip": F.col("ip_address").isNotNull() & ip_to_integer("ip_address").isNull()}


def range_checks(ranges: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """A range meets as many ranges as begin up to its end, less those that end before
    its begin.  Both numbers are running counts over all borders in order."""
    low, high = F.floor("lower_bound_ip_address").cast("bigint"), F.col("upper_bound_ip_address")
    whole = ranges.where(low <= high)
    borders = (whole.select("range_id", low.alias("at"), F.lit(0).alias("is_end"))
               .unionByName(whole.select("range_id", high.alias("at"), F.lit(1).alias("is_end")))
               .withColumn("_begins", (1 - F.col("is_end")).cast("bigint"))
               .withColumn("_ends", F.col("is_end").cast("bigint")))
    running = prefix_sums(borders, [], ["at", "is_end", "range_id"], {"_begins": "_begun", "_ends": "_ended"})
    met = running.groupBy("range_id").agg(
        (F.max(F.when(F.col("is_end") == 1, F.col("_begun")))
         - F.max(F.when(F.col("is_end") == 0, F.col("_ended")))).alias("_met"))
    return ranges.join(met, "range_id", "left"), {
        "inverted_range": F.col("lower_bound_ip_address") > high, "overlapping_range": F.col("_met") > 1}


def card_checks(cards: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    return cards, {"negative_amount": F.col("Amount") < 0}


def score_checks(scores: DataFrame, purchases: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    known = purchases.groupBy("txn_id").agg(F.max("purchase_time").alias("_purchased"), F.lit(True).alias("_known"))
    return scores.join(known, "txn_id", "left"), {
        "unknown_purchase": F.col("txn_id").isNotNull() & F.col("_known").isNull(),
        "scored_before_purchase": F.col("scored_at") < F.col("_purchased")}


def attribution_checks(attributions: DataFrame, scores: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    known = scores.groupBy("score_id").agg(F.max("score").alias("_score"), F.lit(True).alias("_known"))
    sums = attributions.groupBy("score_id").agg(F.sum("phi").alias("_phi"))
    return attributions.join(sums, "score_id", "left").join(known, "score_id", "left"), {
        "unknown_score": F.col("score_id").isNotNull() & F.col("_known").isNull(),
        "contributions_off": F.abs(F.col("base_value") + F.col("_phi") - F.col("_score")) > CONTRIBUTION_TOLERANCE}


def quarantine(name: str, table: DataFrame, rows: DataFrame, checks: dict[str, Column], path: str) -> DataFrame:
    """Write every row that fails to ``path``, once for each check it fails, partitioned by
    ``check_name``, and return one row of counts per check.  A check that is null passes."""
    failed = F.filter(F.array(*[F.when(condition, F.lit(check)) for check, condition in checks.items()]),
                      lambda check: check.isNotNull())
    rows.select(*table.columns, F.explode(failed).alias("check_name")).write.partitionBy("check_name").parquet(path)
    spark = table.sparkSession
    schema = table.select("*", F.lit("").alias("check_name")).schema
    counts = spark.read.schema(schema).parquet(path).groupBy("check_name").agg(F.count(F.lit(1)).alias("_failed"))
    every = spark.createDataFrame([(name, check) for check in checks], "table_name string, check_name string")
    total = table.agg(F.count(F.lit(1)).alias("checked_rows"))
    return every.join(F.broadcast(total)).join(counts, "check_name", "left").select(
        "table_name", "check_name", "checked_rows", F.coalesce("_failed", F.lit(0)).cast("bigint").alias("failed_rows"))


VALIDATE_INPUTS_SQL = f"""
WITH r AS (SELECT range_id, CAST(floor(lower_bound_ip_address) AS BIGINT) AS lo, upper_bound_ip_address AS hi FROM ip_country),
p AS (SELECT DISTINCT txn_id, purchase_time FROM fraud_txn),
l AS (SELECT DISTINCT score_id, score FROM score_log),
phi AS (SELECT score_id, sum(phi) AS total FROM score_attribution GROUP BY score_id)
SELECT 'fraud_txn', 'purchase_before_signup', count(*), count(*) FILTER (WHERE purchase_time < signup_time) FROM fraud_txn
UNION ALL SELECT 'fraud_txn', 'unreadable_ip', count(*),
  count(*) FILTER (WHERE ip_address IS NOT NULL AND {ip_integer_sql()} IS NULL) FROM fraud_txn
UNION ALL SELECT 'ip_country', 'inverted_range', count(*),
  count(*) FILTER (WHERE lower_bound_ip_address > upper_bound_ip_address) FROM ip_country
UNION ALL SELECT 'ip_country', 'overlapping_range', count(*), count(*) FILTER (WHERE lo <= hi AND EXISTS (
  SELECT 1 FROM r o WHERE o.lo <= o.hi AND o.range_id <> r.range_id AND o.lo <= r.hi AND r.lo <= o.hi)) FROM r
UNION ALL SELECT 'card_txn', 'negative_amount', count(*), count(*) FILTER (WHERE Amount < 0) FROM card_txn
UNION ALL SELECT 'score_log', 'unknown_purchase', count(*), count(*) FILTER (WHERE p.txn_id IS NULL)
  FROM score_log s LEFT JOIN p USING (txn_id)
UNION ALL SELECT 'score_log', 'scored_before_purchase', count(*), count(*) FILTER (WHERE scored_at < purchase_time)
  FROM score_log s LEFT JOIN p USING (txn_id)
UNION ALL SELECT 'score_attribution', 'unknown_score', count(*), count(*) FILTER (WHERE l.score_id IS NULL)
  FROM score_attribution a LEFT JOIN l USING (score_id)
UNION ALL SELECT 'score_attribution', 'contributions_off', count(*),
  count(*) FILTER (WHERE abs(base_value + total - score) > 1e-6)
  FROM score_attribution a JOIN phi USING (score_id) LEFT JOIN l USING (score_id)"""
