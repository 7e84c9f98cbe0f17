"""Seeded sampling, stratified splits and undersampling.

Randomness is a seeded 60-bit hash of the row id (``riskwise.functions.hashing``),
so a row's draw does not depend on partitioning, retries or executor loss.
Choosing "k random rows of a group" means keeping the k rows with the smallest
(hash, id).  Instead of sorting the whole table, the k-th smallest key of every
group is found by narrowing on the hash's bits: each pass counts rows per
(group, 16-bit bucket) with a partial aggregate (at most groups x 65,536 rows),
locates the bucket holding rank k, and only rows in that bucket stay
candidates.  Hashes are uniform, so two or three passes leave a handful of
candidates, which are ranked exactly.  The per-group thresholds (one row per
group) are then applied as a broadcast filter.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions.hashing import seeded_hash
from riskwise.operators.scalars import attach_scalars

HASH_BITS = 60
BUCKET_BITS = 16
EXACT_CANDIDATES = 200_000
_H = "_hash"


def _group_key(row, group_cols):
    return tuple(row[g] for g in group_cols)


def kth_smallest_keys(df: DataFrame, group_cols: list[str], id_col: str,
                      quotas: dict[tuple, int],
                      sizes: dict[tuple, int] | None = None) -> dict[tuple, tuple[int, int] | None]:
    """For each group, the (hash, id) of its quota-th smallest row by
    (``_hash``, id); None when the quota is 0.  Groups whose quota covers all
    rows map to ``(2**63 - 1, 2**63 - 1)``.  ``sizes`` reuses known group sizes."""
    everything = (2 ** 63 - 1, 2 ** 63 - 1)
    state = {}  # group -> (prefix value, prefix bits, remaining rank)
    if sizes is None:
        sizes = {(_group_key(r, group_cols)): r["_n"]
                 for r in df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).collect()}
    result: dict[tuple, tuple[int, int] | None] = {}
    for g, n in sizes.items():
        k = quotas.get(g, 0)
        if k <= 0:
            result[g] = None
        elif k >= n:
            result[g] = everything
        else:
            state[g] = (0, 0, k)
    bits = 0
    while state:
        # candidates: rows whose hash starts with the group's current prefix
        shift = HASH_BITS - bits
        prefix_rows = [(*g, p, r) for g, (p, _, r) in state.items()]
        types = dict(df.dtypes)
        prefixes = df.sparkSession.createDataFrame(
            prefix_rows, ", ".join([*[f"{g} {types[g]}" for g in group_cols],
                                    "_prefix bigint", "_remaining bigint"]))
        cand = df.join(F.broadcast(prefixes), group_cols, "inner")
        if bits:
            cand = cand.where(F.shiftright(F.col(_H), shift) == F.col("_prefix"))
        n_cand = {(_group_key(r, group_cols)): r["_n"] for r in
                  cand.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).collect()}
        if all(v <= EXACT_CANDIDATES for v in n_cand.values()) and bits > 0:
            w = Window.partitionBy(*group_cols).orderBy(_H, id_col)
            picked = (cand.withColumn("_r", F.row_number().over(w))
                      .where(F.col("_r") == F.col("_remaining"))
                      .select(*group_cols, _H, id_col).collect())
            for r in picked:
                result[_group_key(r, group_cols)] = (r[_H], r[id_col])
            break
        step = min(BUCKET_BITS, HASH_BITS - bits)
        bucket = F.shiftright(F.col(_H), shift - step).bitwiseAND((1 << step) - 1)
        counts = cand.groupBy(*group_cols, bucket.alias("_b"), "_remaining").agg(
            F.count(F.lit(1)).alias("_c"))
        wb = Window.partitionBy(*group_cols).orderBy("_b")
        located = (counts.withColumn("_cum", F.sum("_c").over(wb))
                   .where((F.col("_cum") >= F.col("_remaining"))
                          & (F.col("_cum") - F.col("_c") < F.col("_remaining")))
                   .select(*group_cols, "_b", (F.col("_remaining") - F.col("_cum") + F.col("_c"))
                           .alias("_left")).collect())
        new_state = {}
        for r in located:
            g = _group_key(r, group_cols)
            p, _, _ = state[g]
            new_state[g] = ((p << step) | r["_b"], bits + step, r["_left"])
        state = new_state
        bits += step
        if bits >= HASH_BITS:
            bits = HASH_BITS
    return result


def select_by_quota(df: DataFrame, group_cols: list[str], id_col: str, seed: int,
                    quotas: dict[tuple, int], flag: str = "_selected",
                    sizes: dict[tuple, int] | None = None) -> DataFrame:
    """Add boolean ``flag``: the row is among its group's ``quotas[group]``
    rows with the smallest seeded hash (ties by id)."""
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        quotas = {(0,): k for k in quotas.values()}
        out = select_by_quota(df, ["_all"], id_col, seed, quotas, flag,
                              {(0,): v for v in sizes.values()} if sizes else None)
        return out.drop("_all")
    hashed = df.withColumn(_H, seeded_hash(seed, id_col))
    # the narrowing passes re-read these columns only: keep them while they run
    cached = hashed.select(*group_cols, id_col, _H).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keys = kth_smallest_keys(cached, group_cols, id_col, quotas, sizes)
    finally:
        cached.unpersist()
    rows = [(*g, *(v if v is not None else (None, None))) for g, v in keys.items()]
    schema_groups = [f"{g} {dict(df.dtypes)[g]}" for g in group_cols]
    thr = df.sparkSession.createDataFrame(
        rows, ", ".join([*schema_groups, "_th bigint", "_ti bigint"]))
    joined = hashed.join(F.broadcast(thr), group_cols, "left")
    sel = F.when(F.col("_th").isNull(), F.lit(False)).otherwise(
        (F.col(_H) < F.col("_th")) | ((F.col(_H) == F.col("_th")) & (F.col(id_col) <= F.col("_ti"))))
    return joined.withColumn(flag, sel).drop(_H, "_th", "_ti")


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) shared by floor of the
    proportional share, the rest to the largest remainders (ties to the
    smaller class)."""
    n = sum(counts.values())
    t = math.ceil(test_size * n)
    base = {c: (t * m) // n for c, m in counts.items()}
    rema = {c: (t * m) % n for c, m in counts.items()}
    left = t - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "class", id_col: str = "txn_id",
                     test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Label every row 'train' or 'test', keeping each class's share."""
    counts = class_counts(df, label)
    quotas = stratified_quotas(counts, test_size)
    sel = select_by_quota(df, [label], id_col, seed, {(c,): k for c, k in quotas.items()},
                          sizes={(c,): n for c, n in counts.items()})
    return sel.withColumn(split_col, F.when(F.col("_selected"), "test").otherwise("train")) \
        .drop("_selected")


def random_undersample(df: DataFrame, label: str = "class", id_col: str = "txn_id",
                       seed: int = 42) -> DataFrame:
    """Every class cut to the smallest class's size, at random."""
    counts = class_counts(df, label)
    m = min(counts.values())
    sel = select_by_quota(df, [label], id_col, seed, {(c,): m for c in counts},
                          sizes={(c,): n for c, n in counts.items()})
    return sel.where("_selected").drop("_selected")


def seeded_sample(df: DataFrame, n: int, id_col: str = "txn_id", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely; a distributed
    take-ordered on the seeded hash keeps at most n rows per task."""
    return (df.withColumn(_H, seeded_hash(seed, id_col))
            .orderBy(_H, id_col).limit(n).drop(_H))


def balanced_explain_sample(df: DataFrame, n: int = 500, label: str = "class",
                            id_col: str = "txn_id") -> DataFrame:
    """The first min(fraud rows, n // 2) fraud rows by id, topped up to n with
    the first legitimate rows; all rows when n covers them."""
    total = df.count()
    if n >= total:
        return df
    fraud = df.where(F.col(label) == 1).orderBy(id_col).limit(n // 2)
    k = fraud.count()
    legit = df.where(F.col(label) == 0).orderBy(id_col).limit(n - k)
    return fraud.unionByName(legit)


def balanced_weights(df: DataFrame, label: str = "class", weight_col: str = "weight") -> DataFrame:
    """weight = n / (classes x class size), so every class weighs n / classes."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    tot = counts.agg(F.sum("_m").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = attach_scalars(counts, tot).select(
        label, (F.col("_n") / (F.col("_k") * F.col("_m"))).alias(weight_col))
    return df.join(F.broadcast(w), label, "left")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _hash_sql(seed: int, id_col: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({id_col} AS VARCHAR)), 1, 15)) AS BIGINT)"


def _sampling_sql():
    from riskwise.plans.preparation import PURCHASES_CTE_SQL
    h = _hash_sql(42, "txn_id")
    seeded = f"""WITH {PURCHASES_CTE_SQL}
SELECT txn_id, class FROM p ORDER BY {h}, txn_id LIMIT 500"""
    balanced = f"""WITH {PURCHASES_CTE_SQL},
f AS (SELECT txn_id, class FROM p WHERE class = 1 ORDER BY txn_id LIMIT 250),
l AS (SELECT txn_id, class FROM p WHERE class = 0 ORDER BY txn_id
      LIMIT 500 - (SELECT count(*) FROM f))
SELECT * FROM (SELECT * FROM f UNION ALL SELECT * FROM l)
WHERE (SELECT count(*) FROM p) > 500
UNION ALL SELECT txn_id, class FROM p WHERE (SELECT count(*) FROM p) <= 500"""
    ranked = f"""r AS (SELECT txn_id, class,
      row_number() OVER (PARTITION BY class ORDER BY {h}, txn_id) AS rn FROM p)"""
    quotas = """cc AS (SELECT class, count(*) AS m FROM p GROUP BY class),
tt AS (SELECT CAST(ceil(0.2 * sum(m)) AS BIGINT) AS t, sum(m) AS n FROM cc),
bq AS (SELECT class, (t * m) // n AS b, (t * m) % n AS rem FROM cc, tt),
q AS (SELECT class, b + CASE WHEN row_number() OVER (ORDER BY rem DESC, class)
        <= (SELECT t FROM tt) - (SELECT sum(b) FROM bq) THEN 1 ELSE 0 END AS quota FROM bq)"""
    split = f"""WITH {PURCHASES_CTE_SQL}, {ranked}, {quotas}
SELECT txn_id, r.class, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.class = q.class"""
    under = f"""WITH {PURCHASES_CTE_SQL}, {ranked},
mm AS (SELECT min(m) AS m FROM (SELECT count(*) AS m FROM p GROUP BY class))
SELECT txn_id, class FROM r WHERE rn <= (SELECT m FROM mm)"""
    weights = f"""WITH {PURCHASES_CTE_SQL},
cc AS (SELECT class, count(*) AS m FROM p GROUP BY class)
SELECT txn_id, p.class, (SELECT sum(m) FROM cc) / ((SELECT count(*) FROM cc) * cc.m) AS weight
FROM p JOIN cc ON p.class = cc.class"""
    return seeded, balanced, split, under, weights


(SEEDED_SAMPLE_SQL, BALANCED_EXPLAIN_SAMPLE_SQL, STRATIFIED_SPLIT_SQL, RANDOM_UNDERSAMPLE_SQL,
 BALANCED_WEIGHTS_SQL) = _sampling_sql()
