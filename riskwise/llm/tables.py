"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.session import new_output_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = 2_000_000,
                ) -> Iterator[tuple[list, list[bytes]]]:
    """Yield ``(ids, texts)`` blocks of about ``limit`` bytes from batches whose
    first two columns are an id and a text; a null text counts as empty.  A text
    is never cut: one that is longer than the limit makes a block of its own."""
    ids: list = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        column = batch.column(1)
        binary = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
        for key, text in zip(batch.column(0).to_pylist(), binary):
            raw = text.as_py() or b""
            if size and size + len(raw) > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(raw)
            size += len(raw)
    if ids:
        yield ids, texts


def in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Store ``rows`` in the shared folder, bucketed by ``key``: joins on it shuffle the other side only."""
    spark, buckets = rows.sparkSession, shuffle_width(rows.sparkSession)
    path = new_output_dir(spark, "buckets")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    (rows.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).saveAsTable(name))
    return spark.table(name)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def join_by_key(rows: DataFrame, small: DataFrame, key: str, spread: str,
                broadcast_rows: int = 50_000, salts: int = 64) -> DataFrame:
    """Left-join the one-row-per-key table ``small`` to ``rows``.

    Up to ``broadcast_rows`` rows, counted first, ``small`` is sent to every
    executor.  Above that both sides are shuffled with each key spread over
    ``salts`` partitions by the row id ``spread``, so a hot key is never one
    task.  Null keys match a null key."""
    if small.limit(broadcast_rows + 1).count() <= broadcast_rows:
        right = F.broadcast(small.withColumnRenamed(key, "_key"))
        return rows.join(right, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    right = (small.withColumnRenamed(key, "_key")
             .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    match = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return left.join(right, match, "left").drop("_key", "_salt", "_copy")


def inner_join_hot(rows: DataFrame, keyed: DataFrame, key: str, count: str,
                   hot_rows: int = 20_000) -> DataFrame:
    """Inner-join ``keyed``, one row per key with the ``count`` of that key in ``rows``.

    Keys of more than ``hot_rows`` rows and more than a thousandth of all rows, of
    which there are under a thousand at any size, are sent to every executor, so
    their rows stay where they are; the others are shuffled.  ``keyed`` should be
    a stored table, as it is read three times."""
    total = keyed.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > max(hot_rows, total // 1000)
    hot, rest = keyed.where(is_hot), keyed.where(~is_hot)
    if hot.isEmpty():
        return rows.join(rest, key)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)))
