"""Attaching one-row statistics to a table.

A one-row aggregate (a scalar subquery) is joined on a constant key and
broadcast, so every row of the big side sees the statistics without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one"


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``."""
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(one_row.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY, "inner").drop(_KEY)
