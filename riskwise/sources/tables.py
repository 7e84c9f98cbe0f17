"""Readers for the Parquet tables of a dataset folder.

A dataset folder holds one Parquet file or folder per table
(``fraud_txn``, ``ip_country``, ``card_txn``, ``score_log``,
``score_attribution``).  Each reader applies the table's explicit schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskwise.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def purchases_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fraud_txn")


def ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_country")


def cards_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_txn")


def score_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_log")


def score_attribution(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_attribution")
