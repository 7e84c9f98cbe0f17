"""Top-k rows per group without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group's rows are dealt to for the first round.
PARTS = 64


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group in ``order`` (a total order), ranked 1..k.

    A window over whole groups would hold a group in one task.  Here each group is
    dealt to parts, each part keeps its first k rows, and the final window sees at
    most ``PARTS * k`` rows of a group."""
    keys = [c for c, kind in df.dtypes if c != group and not kind.startswith("map")]
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)))
    near = Window.partitionBy(group, "_part").orderBy(*order)
    kept = dealt.withColumn("_near", F.row_number().over(near)).where(F.col("_near") <= k).drop("_near", "_part")
    return (kept.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
            .where(F.col(rank_col) <= k))
