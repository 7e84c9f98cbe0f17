"""Seeded, partitioning-independent randomness.

A row's random draw is a function of (seed, row id) only, so results do not
change with partitioning, retries or executor loss.  The first 15 hex digits
of ``md5('<seed>:<id>')`` give a uniform 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_60 = float(2 ** 60)


def seeded_hash(seed: int, *ids: Column | str, salt: str = "") -> Column:
    """Uniform 60-bit non-negative long from the seed and the row's ids."""
    parts = [F.lit(f"{seed}{salt}")]
    for i in ids:
        parts.append(F.col(i) if isinstance(i, str) else i)
    key = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int, *ids: Column | str, salt: str = "") -> Column:
    """Uniform double in [0, 1)."""
    return seeded_hash(seed, *ids, salt=salt) / F.lit(TWO_POW_60)
