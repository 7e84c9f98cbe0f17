"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate, the ratio of its target size to its
present size.  A document is written Poisson(rate) times, the count being the
inverse of the distribution at a uniform number hashed from the seed and the
document id.  The copies then get hashed positions in one global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.llm.tables import join_by_key, shuffle_width

#: A rate is split into parts of at most this size before inversion, so that the
#: exponential of its negative never underflows.
PART = 16.0
#: Terms of the distribution looked at for one part; beyond them lies less than 1e-16.
TERMS = 90


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, size: str = "text",
                 total: float | None = None, source: str = "source") -> DataFrame:
    """``source`` and ``rate``: how often a document of each source is repeated on average.

    ``weights`` are the sources' target shares, in any unit; a source that it does
    not name gets none.  Without it all sources weigh the same.  ``total`` is the
    wanted size of the result in characters, by default that of the input.
    Sources without any characters keep rate 1."""
    sizes = docs.groupBy(source).agg(F.sum(F.coalesce(F.length(size), F.lit(0))).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, 1.0).otherwise(0.0))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col(source).eqNullSafe(F.lit(name)), float(weight)).otherwise(share)
        sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, share).otherwise(0.0))
    sums = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    wanted = float(total if total is not None else sums.all_size or 0)
    weight = float(sums.all_weight or 0) or 1.0
    return sizes.select(source, F.when(F.col("size") > 0,
                                       F.col("weight") / weight * wanted / F.col("size"))
                        .otherwise(1.0).alias("rate"))


def poisson_count(rate: str, key: str, seed: int) -> Column:
    """The inverse Poisson distribution of ``rate`` at the row's hashed uniform number."""
    parts = f"cast(greatest(1, ceil({rate} / {PART})) as int)"
    drawn = f"((shiftrightunsigned(xxhash64({int(seed)}, {key}, part), 11) + 0.5D) / {float(1 << 53)!r}D)"
    one = f"""aggregate(sequence(1, {TERMS}),
        named_struct('n', 0, 'term', exp(-{rate} / {parts}), 'sum', exp(-{rate} / {parts}), 'u', {drawn}),
        (at, k) -> if(at.u <= at.sum, at, named_struct(
            'n', at.n + 1, 'term', at.term * ({rate} / {parts}) / k,
            'sum', at.sum + at.term * ({rate} / {parts}) / k, 'u', at.u)),
        at -> at.n)"""
    return F.expr(f"aggregate(sequence(1, {parts}), 0, (total, part) -> total + {one})")


def mix(docs: DataFrame, rates: DataFrame, seed: int = 17, key: str = "doc_id",
        source: str = "source") -> DataFrame:
    """The rows of ``docs`` repeated by their source's rate, in one shuffled order.

    Adds ``copy`` (from 0) and ``position``, a hashed 64-bit number; rows are dealt
    to partitions by it and sorted within them.  A source without a rate goes.
    Rows with equal keys are repeated alike.  Columns of those two names are
    replaced."""
    docs = docs.drop("copy", "position")
    # whole rows travel in one column, so that none of theirs meets a name used here
    rows = docs.select(F.col(key), F.col(source), F.struct(*docs.columns).alias("_row"))
    counted = join_by_key(rows, rates.select(F.col(source), F.col("rate").alias("_rate")), source, key)
    times = counted.withColumn("_times", poisson_count("_rate", key, seed)).where("_times > 0")
    copies = (times.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
              .withColumn("position", F.xxhash64(F.lit(seed + 1), key, "copy"))
              .select("_row", "copy", "position"))
    return (copies.repartition(shuffle_width(docs.sparkSession), "position")
            .sortWithinPartitions("position", F.col(f"_row.`{key}`"), "copy").select("_row.*", "copy", "position"))
