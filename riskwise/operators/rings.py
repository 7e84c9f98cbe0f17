"""Rings of accounts that share devices, directly or through other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators.components import connected_components
from riskwise.session import cut_lineage


def account_rings(purchases: DataFrame, account: str = "user_id", device: str = "device_id",
                  label: str = "class") -> DataFrame:
    """One row per account: ``ring_id`` (the smallest account of its ring) and the ring's
    accounts, distinct devices, purchases and fraud.

    Every account of a device is linked to the device's smallest one, so a device that
    many accounts share gives as many links, not all their pairs.  A device lies in one
    ring only, which is why devices can be counted at that smallest account."""
    used = cut_lineage(purchases.groupBy(F.col(account).alias("user_id"), F.col(device).alias("_device")).agg(
        F.count(F.lit(1)).alias("_purchases"), F.count_if(F.col(label) == 1).alias("_fraud")), "account_devices")
    devices = (used.where("_device IS NOT NULL").groupBy("_device")
               .agg(F.min("user_id").alias("_first"), F.count(F.lit(1)).alias("_accounts")))
    devices = cut_lineage(devices, "devices")
    links = used.join(devices.where("_accounts > 1"), "_device").select(F.col("_first").alias("a"), F.col("user_id").alias("b"))
    rings = connected_components(links).select(F.col("id").alias("user_id"), "component")
    firsts = devices.groupBy(F.col("_first").alias("user_id")).agg(F.count(F.lit(1)).alias("_devices"))
    members = cut_lineage(
        used.groupBy("user_id").agg(F.sum("_purchases").alias("_purchases"), F.sum("_fraud").alias("_fraud"))
        .join(rings, "user_id", "left").join(firsts, "user_id", "left")
        .withColumn("ring_id", F.coalesce("component", "user_id")), "ring_members")
    totals = members.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_accounts"),
        F.coalesce(F.sum("_devices"), F.lit(0)).cast("bigint").alias("ring_devices"),
        F.sum("_purchases").alias("ring_purchases"), F.sum("_fraud").alias("ring_fraud"))
    return members.select("user_id", "ring_id").join(totals, "ring_id").select(
        "user_id", "ring_id", "ring_accounts", "ring_devices", "ring_purchases", "ring_fraud")
