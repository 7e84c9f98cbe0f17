"""Cleaning pipelines for the raw purchase and card tables.

Purchases: fill missing values (exact medians for amounts and ages, modes for
text and timestamps), collapse repeated rows, type the columns, then attach
the integer address and country.  Cards: fill missing components with exact
medians and collapse repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators.cleaning import (dedupe_rows, fit_medians, fit_modes, impute_median,
                                          impute_mode, missing_counts)
from riskwise.operators.geo import attach_country
from riskwise.operators.scalars import attach_scalars
from riskwise.sources.schemas import CARD_FEATURES

PURCHASE_NUMERIC = ["purchase_value", "age"]
PURCHASE_MODE_COLUMNS = ["signup_time", "purchase_time", "device_id", "source", "browser",
                         "sex", "ip_address"]
PREPARED_COLUMNS = ["txn_id", "user_id", "signup_time", "purchase_time", "purchase_value",
                    "device_id", "source", "browser", "sex", "age", "ip_address", "class",
                    "ip_integer", "country"]


def purchases(raw: DataFrame) -> DataFrame:
    """Distinct purchases: rows equal in all but ``txn_id`` collapse to one
    row with the smallest ``txn_id``."""
    return dedupe_rows(raw, "txn_id")


def cards(raw: DataFrame) -> DataFrame:
    """Distinct card transactions, keeping the smallest ``card_txn_id``."""
    return dedupe_rows(raw, "card_txn_id")


def fill_purchases(raw: DataFrame) -> DataFrame:
    """Impute over all input rows, repeats included."""
    medians = fit_medians(raw, PURCHASE_NUMERIC)
    modes = fit_modes(raw, PURCHASE_MODE_COLUMNS)
    return impute_mode(impute_median(raw, PURCHASE_NUMERIC, medians), PURCHASE_MODE_COLUMNS, modes)


def prepare_transactions(raw: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fill, deduplicate, type and geolocate purchases: one row per kept txn_id."""
    filled = fill_purchases(raw)
    deduped = dedupe_rows(filled, "txn_id").withColumn("age", F.col("age").cast("double"))
    return attach_country(deduped, ranges).select(*PREPARED_COLUMNS)


def prepare_cards(raw: DataFrame) -> DataFrame:
    """Fill card components with exact medians, then collapse repeated rows."""
    medians = fit_medians(raw, CARD_FEATURES)
    filled = impute_median(raw, CARD_FEATURES, medians)
    return dedupe_rows(filled, "card_txn_id").select(*raw.columns)


def cleaning_audit(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row counting what purchase cleaning did."""
    before = raw.agg(F.count(F.lit(1)).alias("input_rows"),
                     F.sum(missing_counts(raw)).cast("bigint").alias("missing_cells"),
                     F.count_if(missing_counts(raw) > 0).alias("rows_with_missing"))
    after = prepared.agg(F.count(F.lit(1)).alias("output_rows"),
                         F.count_distinct("country").alias("distinct_countries"))
    joined = attach_scalars(before, after)
    return joined.select(
        "input_rows", F.coalesce("missing_cells", F.lit(0)).cast("bigint").alias("missing_cells"),
        F.col("rows_with_missing").cast("bigint"),
        (F.col("input_rows") - F.col("output_rows")).alias("duplicates_removed"),
        "output_rows", F.col("distinct_countries").cast("bigint"))


# Reference SQL: distinct purchases, the input of most purchase reports.
PURCHASES_CTE_SQL = """p AS (
  SELECT min(txn_id) AS txn_id, user_id, signup_time, purchase_time, purchase_value, device_id,
         source, browser, sex, age, ip_address, class
  FROM fraud_txn
  GROUP BY user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex,
           age, ip_address, class)"""

# Reference SQL: distinct card transactions.
CARDS_CTE_SQL = """c AS (
  SELECT min(card_txn_id) AS card_txn_id, * EXCLUDE (card_txn_id)
  FROM card_txn GROUP BY ALL)"""

DEDUPE_ROWS_SQL = f"WITH {PURCHASES_CTE_SQL} SELECT * FROM p"

DROP_MISSING_SQL = """
SELECT * FROM fraud_txn WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND signup_time IS NOT NULL
  AND purchase_time IS NOT NULL AND purchase_value IS NOT NULL AND device_id IS NOT NULL
  AND source IS NOT NULL AND browser IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
  AND ip_address IS NOT NULL AND class IS NOT NULL
"""

IMPUTE_MEDIAN_SQL = """
SELECT txn_id, user_id, signup_time, purchase_time,
       coalesce(purchase_value, (SELECT median(purchase_value) FROM fraud_txn)) AS purchase_value,
       device_id, source, browser, sex,
       coalesce(CAST(age AS DOUBLE), (SELECT median(CAST(age AS DOUBLE)) FROM fraud_txn)) AS age,
       ip_address, class
FROM fraud_txn
"""


def _mode_sql(col: str) -> str:
    return (f"(SELECT {col} FROM fraud_txn WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)")


IMPUTE_MODE_SQL = f"""
SELECT txn_id, user_id, signup_time, purchase_time, purchase_value,
       coalesce(device_id, {_mode_sql('device_id')}) AS device_id,
       coalesce(source, {_mode_sql('source')}) AS source,
       coalesce(browser, {_mode_sql('browser')}) AS browser,
       coalesce(sex, {_mode_sql('sex')}) AS sex,
       age,
       coalesce(ip_address, {_mode_sql('ip_address')}) AS ip_address,
       class
FROM fraud_txn
"""


def _prepared_sql() -> str:
    from riskwise.operators.geo import ip_integer_sql
    modes = {c: _mode_sql(c) for c in PURCHASE_MODE_COLUMNS}
    return f"""med AS (SELECT median(purchase_value) AS pv, median(CAST(age AS DOUBLE)) AS ag FROM fraud_txn),
f AS (SELECT txn_id, user_id, coalesce(signup_time, {modes['signup_time']}) AS signup_time,
        coalesce(purchase_time, {modes['purchase_time']}) AS purchase_time,
        coalesce(purchase_value, (SELECT pv FROM med)) AS purchase_value,
        coalesce(device_id, {modes['device_id']}) AS device_id,
        coalesce(source, {modes['source']}) AS source, coalesce(browser, {modes['browser']}) AS browser,
        coalesce(sex, {modes['sex']}) AS sex, coalesce(CAST(age AS DOUBLE), (SELECT ag FROM med)) AS age,
        coalesce(ip_address, {modes['ip_address']}) AS ip_address, class FROM fraud_txn),
d AS (SELECT min(txn_id) AS txn_id, user_id, signup_time, purchase_time, purchase_value, device_id, source,
        browser, sex, age, ip_address, class FROM f
      GROUP BY user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex, age,
        ip_address, class),
dk AS (SELECT *, {ip_integer_sql()} AS ip_integer FROM d),
dm AS (SELECT dk.txn_id, min(r.range_id) AS rid FROM dk JOIN ip_country r
       ON dk.ip_integer BETWEEN CAST(floor(r.lower_bound_ip_address) AS BIGINT) AND r.upper_bound_ip_address
       GROUP BY dk.txn_id),
prepared AS (SELECT dk.*, CASE WHEN dm.rid IS NULL THEN 'Unknown' ELSE r.country END AS country
       FROM dk LEFT JOIN dm ON dk.txn_id = dm.txn_id LEFT JOIN ip_country r ON r.range_id = dm.rid)"""


# Reference SQL: the prepared purchase table as a CTE named ``prepared``.
PREPARED_CTE_SQL = _prepared_sql()

PREPARE_TRANSACTIONS_SQL = f"WITH {PREPARED_CTE_SQL} SELECT * FROM prepared"

CLEANING_AUDIT_SQL = f"""WITH {PREPARED_CTE_SQL},
raw AS (SELECT (txn_id IS NULL)::INT + (user_id IS NULL)::INT + (signup_time IS NULL)::INT
        + (purchase_time IS NULL)::INT + (purchase_value IS NULL)::INT + (device_id IS NULL)::INT
        + (source IS NULL)::INT + (browser IS NULL)::INT + (sex IS NULL)::INT + (age IS NULL)::INT
        + (ip_address IS NULL)::INT + (class IS NULL)::INT AS m FROM fraud_txn)
SELECT (SELECT count(*) FROM raw) AS input_rows, (SELECT sum(m) FROM raw)::BIGINT AS missing_cells,
  (SELECT count(*) FROM raw WHERE m > 0) AS rows_with_missing,
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM prepared) AS duplicates_removed,
  (SELECT count(*) FROM prepared) AS output_rows,
  (SELECT count(DISTINCT country) FROM prepared) AS distinct_countries"""


def _card_fill_sql(medians_from: str) -> str:
    from riskwise.sources.schemas import CARD_FEATURES
    meds = ", ".join(f"median({c}) AS m_{c}" for c in CARD_FEATURES)
    fills = ", ".join(f"coalesce({c}, (SELECT m_{c} FROM cm)) AS {c}" for c in CARD_FEATURES)
    return f"cm AS (SELECT {meds} FROM {medians_from}), cf AS (SELECT card_txn_id, {fills}, Class FROM card_txn)"


PREPARE_CARDS_SQL = f"""WITH {_card_fill_sql('card_txn')}
SELECT min(card_txn_id) AS card_txn_id, * EXCLUDE (card_txn_id) FROM cf GROUP BY ALL"""

NUMERIC_MATRIX_SQL = f"WITH {_card_fill_sql('card_txn')} SELECT * FROM cf"
