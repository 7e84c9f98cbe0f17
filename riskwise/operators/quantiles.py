"""Exact quantiles without gathering a column into one task.

Spark's ``percentile`` keeps every value of a group in one aggregation buffer,
which does not bound memory when a group is huge.  Here the values are first
reduced to (group, distinct value, count) with partial aggregation, running
counts are taken over range-partitioned slices (``prefix_sums``), and the two
values bracketing each requested rank are picked with a broadcast lookup whose
size is groups x probabilities.

Quantiles interpolate linearly at position ``q * (n - 1)`` of the ascending
values (the usual "linear" definition); the median of an even count is the
mean of the two middle values.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.functions.sql import ident, stack
from riskwise.operators.ordering import prefix_sums
from riskwise.session import cut_lineage


def value_counts_with_ranks(df: DataFrame, value: str, group_cols: list[str] | None = None,
                            weight: str | None = None) -> DataFrame:
    """(groups, value, _c, _cum): count of each distinct non-null value and the
    running count through it, ascending by value within each group."""
    group_cols = group_cols or []
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(w.cast("bigint").alias("_c")))
    return prefix_sums(counts, group_cols, [value], {"_c": "_cum"})


MAX_DISTINCT_IN_BUFFER_CONF = "riskwise.maxDistinctInBuffer"
DEFAULT_MAX_DISTINCT_IN_BUFFER = 1_000_000


def _distinct_fits_buffer(df: DataFrame, value: str, group_cols: list[str]) -> bool:
    """Spark's exact ``percentile`` keeps one (value, count) entry per distinct
    value of a group; allow it only when the largest group's distinct count
    (HyperLogLog estimate) is below the configured bound."""
    limit = int(df.sparkSession.conf.get(MAX_DISTINCT_IN_BUFFER_CONF,
                                         str(DEFAULT_MAX_DISTINCT_IN_BUFFER)))
    est = df.groupBy(*group_cols).agg(F.approx_count_distinct(value, 0.05).alias("_d"))
    top = est.agg(F.max("_d")).first()[0] or 0
    return top * 1.2 <= limit


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    group_cols: list[str] | None = None, weight: str | None = None,
                    few_groups: bool = True) -> DataFrame:
    """One row per group (with at least one value) with a column per
    ``probs`` entry holding that exact quantile of ``value``.  With ``weight``
    each row counts that many times."""
    group_cols = group_cols or []
    df = df.where(F.col(value).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantiles(df, value, probs, group_cols, weight, few_groups)
    finally:
        df.unpersist()


def _exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], group_cols: list[str],
                     weight: str | None, few_groups: bool) -> DataFrame:
    if _distinct_fits_buffer(df, value, group_cols):
        freq = F.col(weight).cast("bigint") if weight else F.lit(1)
        q = F.percentile(F.col(value).cast("double"), [float(p) for p in probs.values()], freq)
        agg = df.groupBy(*group_cols).agg(q.alias("_qs")).select(
            *group_cols, *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)])
        if few_groups:
            # one row per group: small enough to hold as a local table
            return df.sparkSession.createDataFrame(agg.collect(), agg.schema)
        return cut_lineage(agg)
    ranked = cut_lineage(value_counts_with_ranks(df, value, group_cols, weight))
    sizes = ranked.groupBy(*group_cols).agg(F.max("_cum").alias("_n"))
    targets = []
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos).cast("bigint")
        hi = F.ceil(pos).cast("bigint")
        targets.append(sizes.select(*group_cols, F.lit(name).alias("_q"),
                                    (pos - lo).alias("_frac"), lo.alias("_lo"), hi.alias("_hi")))
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    picks = []
    for side in ("_lo", "_hi"):
        t = target.select(*[F.col(g).alias(f"_t_{g}") for g in group_cols], "_q", "_frac",
                          F.col(side).alias("_rank"))
        t = F.broadcast(t) if few_groups else t
        cond = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group_cols]
        cond += [(F.col("_cum") - F.col("_c") <= F.col("_rank")), (F.col("_rank") < F.col("_cum"))]
        on = cond[0]
        for c in cond[1:]:
            on = on & c
        picks.append(ranked.join(t, on, "inner").select(
            *[F.col(f"_t_{g}").alias(g) for g in group_cols], "_q", "_frac",
            F.col(value).alias(side)))
    both = picks[0].join(picks[1], on=[*group_cols, "_q", "_frac"], how="inner")
    lo_v, hi_v, frac = F.col("_lo").cast("double"), F.col("_hi").cast("double"), F.col("_frac")
    val = (F.when(frac == 0, lo_v)
           .when(frac == 0.5, (lo_v + hi_v) / 2)
           .otherwise(lo_v + (hi_v - lo_v) * frac))
    long = both.select(*group_cols, "_q", val.alias("_v"))
    if group_cols:
        wide = long.groupBy(*group_cols).pivot("_q", list(probs)).agg(F.first("_v"))
    else:
        wide = long.groupBy().pivot("_q", list(probs)).agg(F.first("_v"))
    return cut_lineage(wide)


#: A median is looked up among the distinct values of its range once these are so few.
MEDIAN_CANDIDATES = 1_000
#: So many rows tell where a median is to be looked for first.
FIRST_LOOK_ROWS = 100_000
_STEPS = 100


def _double(column: str) -> str:
    return f"CAST({ident(column)} AS DOUBLE)"


def _within(column: str, low: float | None, high: float | None) -> str:
    """The column's values from ``low`` to ``high`` as SQL text, NULL for others."""
    x = _double(column)
    bounds = [f"{x} {sign} double('{bound!r}')" for sign, bound in ((">=", low), ("<=", high)) if bound is not None]
    return f"CASE WHEN {' AND '.join(bounds)} THEN {x} END" if bounds else x


def _first_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Where each median probably is.  Only a start: counts over all rows confirm or reject it."""
    rows = df.count()
    if rows <= 2 * FIRST_LOOK_ROWS:
        return dict.fromkeys(columns, (None, None))
    found = df.sample(FIRST_LOOK_ROWS / rows, seed=42).selectExpr(
        *[f"percentile_approx({_double(c)}, array(0.48D, 0.52D), 1000) AS _q{i}" for i, c in enumerate(columns)]).first()
    return {c: tuple(found[f"_q{i}"] or (None, None)) for i, c in enumerate(columns)}


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values, as a dict.

    Counting passes over all columns at once narrow the range that holds each median to
    a few hundredths, until it has few distinct values; those are counted and looked
    through.  In large tables some rows tell where to begin, so that the passes sketch few
    values.  Memory is bounded at any size.  Where one value repeats so often that its
    range cannot shrink, the distinct values are ranked over slices instead."""
    medians: dict[str, float | None] = dict.fromkeys(columns)
    ranges = _first_ranges(df, columns)
    ranks: dict[str, tuple[int, int]] = {}
    ready: dict[str, tuple[int, float | None, float | None]] = {}
    stuck = []
    steps = ", ".join(f"{i / _STEPS}D" for i in range(_STEPS + 1))
    while ranges:
        # the values in range are columns of their own, so that each is worked out once for all its aggregates
        inputs, wanted = [], []
        for i, (c, (low, high)) in enumerate(ranges.items()):
            inputs += [f"{_double(c)} AS _v{i}", f"{_within(c, low, high)} AS _x{i}"]
            lower = "false" if low is None else f"_v{i} < double('{low!r}')"
            wanted += [f"count(_v{i}) AS _a{i}", f"count(_x{i}) AS _n{i}", f"count_if({lower}) AS _b{i}"]
            if low is None or low != high:
                wanted += [f"approx_count_distinct(_x{i}) AS _d{i}",
                           f"percentile_approx(_x{i}, array({steps}), 1000) AS _q{i}"]
            else:
                wanted += [f"1 AS _d{i}", f"NULL AS _q{i}"]
        passed = df.selectExpr(*inputs).selectExpr(*wanted).first()
        narrower = {}
        for i, (c, (low, high)) in enumerate(ranges.items()):
            inside, cuts, below = passed[f"_n{i}"], passed[f"_q{i}"], passed[f"_b{i}"]
            if not passed[f"_a{i}"]:
                continue
            first, last = ranks.setdefault(c, ((passed[f"_a{i}"] - 1) // 2, passed[f"_a{i}"] // 2))
            if first < below or last >= below + inside:
                narrower[c] = None, None
                continue
            if passed[f"_d{i}"] <= MEDIAN_CANDIDATES:
                ready[c] = below, low, high
                continue
            # a step to spare on both sides, ten times the error of the approximate cuts
            left = _STEPS * (first - below) // inside - 1
            right = _STEPS * (last + 1 - below) // inside + 2
            new = cuts[left] if left > 0 else low, cuts[right] if right < _STEPS else high
            if new == (low, high):
                stuck.append(c)
            else:
                narrower[c] = new
        ranges = narrower
    if ready:
        values = df.selectExpr(stack([(c, _within(c, low, high)) for c, (_, low, high) in ready.items()], ("_col", "_x")))
        counts = values.where("_x IS NOT NULL").groupBy("_col", "_x").agg(F.count(F.lit(1)).alias("_c")).orderBy("_x")
        seen = {c: below for c, (below, _, _) in ready.items()}
        middle: dict[str, list[float]] = {c: [] for c in ready}
        for column, x, n in counts.collect():
            middle[column] += [x for rank in ranks[column] if seen[column] <= rank < seen[column] + n]
            seen[column] += n
        medians.update({c: (low + high) / 2 for c, (low, high) in middle.items()})
    if stuck:
        row = exact_median_values(df, stuck).first()
        medians.update({c: row[c] for c in stuck})
    return medians


def exact_median_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the exact median of each column (NULL when it has no value)."""
    long = df.selectExpr(stack([(c, f"CAST({ident(c)} AS DOUBLE)") for c in columns], ("_col", "_x")))
    med = exact_quantiles(long, "_x", {"median": 0.5}, ["_col"])
    names = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "_col string"))
    row = names.join(med, "_col", "left").groupBy().pivot("_col", columns).agg(F.first("median"))
    return row
