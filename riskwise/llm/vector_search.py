"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them and
orders them along a Hilbert curve, on which neighbours tend to stay close.  Spark
sorts each order by range; a query is compared with the vectors in its stretch of
the order and in those beside it, and the best of all curves are merged and
ranked by the exact distance.  How many stretches that are follows from the number
of vectors: vectors without clusters are found in a share of the table, not in a
fixed number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.session import cut_lineage

#: Comparisons of a query, over all curves, as a share of the number of vectors.  Some of them
#: meet the same vector again; 0.9 finds over nine in ten true neighbours even without clusters.
SHARE = 0.9
#: About so many vectors, at most, show how far the projections spread.
SAMPLE = 2_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points given by whole coordinates of ``bits``
    bits, one row each.  Coordinates are turned into the curve's own axes from the
    coarsest bit to the finest, then into one interleaved number."""
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            upper = (axes[i] & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ turn) >> level) & 1)
    return keys


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` as doubles, without vectors that are null, zero or of another
    length than most, or that hold a null or non-finite component."""
    every = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    whole = every.where("""id is not null and size(vector) > 0 and exists(vector, x -> x <> 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    sizes = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (sizes.n if sizes else 0))


def projection(seed: int, curve: int, size: int, used: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``used`` directions of a curve, as columns, and its shift along each."""
    random = np.random.default_rng([seed, curve])
    return np.linalg.qr(random.normal(size=(size, size)))[0][:, :used], random.random(used)


def spread(projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower end and width of the range of each column that the curve resolves: the middle
    nine tenths and half as much on either side, so that single far vectors do not widen it."""
    low, high = np.quantile(projected, [0.05, 0.95], axis=0)
    flat = high <= low
    low, high = np.where(flat, projected.min(axis=0), low), np.where(flat, projected.max(axis=0), high)
    width = np.where(high > low, high - low, 1.0)
    return low - width / 2, 2 * width


def nearest(vectors: DataFrame, is_query: str, k: int = 10, curves: int = 16, stretch: int = 2_000,
            dimensions: int = 7, bits: int = 8, seed: int = 11, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest vectors found for
    every row that the SQL condition ``is_query`` (on ``id``) picks, by Euclidean
    distance, ties to the smaller id; a query is never its own neighbour.

    On each of ``curves`` curves a query is compared with its own stretch of ``stretch``
    vectors and with as many on either side, one at least, as make ``SHARE`` of all
    vectors together, so work per query grows with the table.  A task holds one stretch
    and the queries that reach it.  Fewer vectors than two stretches are compared whole.
    Vectors that ``usable`` drops take no part; no usable vector gives no rows."""
    table = cut_lineage(usable(vectors, key, vector), "vectors")
    total = table.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    size = int(total["size"] or 1)
    used = min(dimensions, size)
    reach = max(1, math.ceil((SHARE * total.n / (curves * stretch) - 1) / 2))
    sample = table.where(F.pmod(F.xxhash64("id"), F.lit(total.n // SAMPLE + 1)) == 0).select("vector").toArrow()
    seen = np.stack(sample["vector"].to_numpy()) if sample.num_rows else np.zeros((1, size))
    ranges = [spread(seen @ projection(seed, curve, size, used)[0]) for curve in range(curves)]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = np.stack(batch["vector"].to_numpy(zero_copy_only=False))
            for curve in range(curves):
                axes, shift = projection(seed, curve, size, used)
                low, width = ranges[curve]
                moved = (np.clip((points @ axes - low) / width, 0, 1) + shift) / 2
                cells = np.clip(moved * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(points), curve, dtype=np.int32)), pa.array(hilbert_keys(cells, bits)),
                     batch["id"]], names=["curve", "place", "id"])

    ordered = (table.mapInArrow(order, "curve int, place long, id long")
               .repartitionByRange("curve", "place", "id").sortWithinPartitions("curve", "place", "id")
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered, "curves").withColumn("_part", F.shiftright("_row", 33))
    # a few numbers for each partition and curve turn rows of a partition into places on the curve
    counts = ordered.groupBy("curve", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("curve").orderBy("_part")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("curve", "_part", (before - F.col("_first")).alias("_shift"))
    placed = (ordered.join(F.broadcast(starts), ["curve", "_part"])
              .select("curve", "id", F.floor((F.col("_row") + F.col("_shift")) / stretch).alias("block")))
    asking = F.expr(is_query)
    own = placed.select("curve", "block", "id", F.lit(False).alias("asks"))
    asked = placed.where(asking).select("curve", F.explode(F.expr(f"sequence(block - {reach}, block + {reach})")).alias("block"),
                                        "id", F.lit(True).alias("asks"))
    members = own.unionByName(asked).join(table, "id")

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids = group["id"].to_numpy()
        points = np.stack(group["vector"].to_numpy()) if len(ids) else np.zeros((0, size))
        others, known = points[~asks], ids[~asks]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, point in zip(ids[asks], points[asks]):
            score = np.sqrt(((others - point) ** 2).sum(axis=1))
            score[known == query] = np.inf
            # all that tie with the k-th stay, and the order by id decides among them
            close = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1]) if len(score) > k else np.arange(len(score))
            close = close[np.isfinite(score[close])]
            close = close[np.lexsort((known[close], score[close]))][:k]
            found.append((np.full(len(close), query), known[close], score[close]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    best = members.groupBy("curve", "block").applyInArrow(compare, "query_id long, vec_id long, score double")
    ranked = best.distinct().withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
