"""Explicit schemas of the raw tables.  Readers never infer types."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

CARD_COMPONENTS = [f"V{i}" for i in range(1, 29)]
CARD_FEATURES = ["Time", *CARD_COMPONENTS, "Amount"]

PURCHASE_SCHEMA = StructType([
    StructField("txn_id", LongType()),
    StructField("user_id", LongType()),
    StructField("signup_time", TimestampNTZType()),
    StructField("purchase_time", TimestampNTZType()),
    StructField("purchase_value", DoubleType()),
    StructField("device_id", StringType()),
    StructField("source", StringType()),
    StructField("browser", StringType()),
    StructField("sex", StringType()),
    StructField("age", IntegerType()),
    StructField("ip_address", StringType()),
    StructField("class", IntegerType()),
])

IP_RANGE_SCHEMA = StructType([
    StructField("range_id", LongType()),
    StructField("lower_bound_ip_address", DoubleType()),
    StructField("upper_bound_ip_address", LongType()),
    StructField("country", StringType()),
])

CARD_SCHEMA = StructType(
    [StructField("card_txn_id", LongType())]
    + [StructField(c, DoubleType()) for c in CARD_FEATURES]
    + [StructField("Class", IntegerType())]
)

SCORE_LOG_SCHEMA = StructType([
    StructField("score_id", LongType()),
    StructField("txn_id", LongType()),
    StructField("model_name", StringType()),
    StructField("scored_at", TimestampNTZType()),
    StructField("score", DoubleType()),
])

ATTRIBUTION_SCHEMA = StructType([
    StructField("score_id", LongType()),
    StructField("feature", StringType()),
    StructField("value", DoubleType()),
    StructField("phi", DoubleType()),
    StructField("base_value", DoubleType()),
])

TABLE_SCHEMAS = {
    "fraud_txn": PURCHASE_SCHEMA,
    "ip_country": IP_RANGE_SCHEMA,
    "card_txn": CARD_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "score_attribution": ATTRIBUTION_SCHEMA,
}

PURCHASE_COLUMNS = PURCHASE_SCHEMA.fieldNames()
PURCHASE_DATA_COLUMNS = [c for c in PURCHASE_COLUMNS if c != "txn_id"]
