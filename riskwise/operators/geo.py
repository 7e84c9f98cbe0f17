"""Country lookup by IP address range.

Ranges may overlap; the containing range with the smallest ``range_id`` wins.
Spark would plan ``lo <= ip <= hi`` as a nested-loop join, so the lookup is
built in two steps:

1. The (small, reference) range table is cut at every range border into
   disjoint elementary intervals, and each interval keeps the winning range.
   After this step an address lies in at most one interval, so the big side
   never needs a per-row aggregate to pick the first match.
2. Intervals are replicated into 65,536 buckets of the address's high 16 bits.
   The bucketed table has at most intervals + 65,536 rows, a bound that does
   not depend on the purchase table, so it is broadcast and the purchases are
   joined map-side on their bucket, with the interval bounds as a residual
   filter.  Beyond ``broadcast_rows`` the same equi-join runs as a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.functions.ip import ip_to_integer
from riskwise.operators.ordering import previous_values
from riskwise.session import cut_lineage, path_exists

BUCKET_BITS = 16
UNKNOWN_COUNTRY = "Unknown"


def _bucket(c):
    return F.shiftright(c, BUCKET_BITS)


def resolve_ranges(ranges: DataFrame, range_id: str = "range_id",
                   lower: str = "lower_bound_ip_address",
                   upper: str = "upper_bound_ip_address",
                   country: str = "country") -> DataFrame:
    """Disjoint intervals (lo, hi, range_id, country) where each address maps
    to the country of the smallest-id range containing it.  Ranges whose lower
    bound exceeds the upper bound contain nothing; the lower bound is floored."""
    r = (ranges.select(F.col(range_id).alias("range_id"),
                       F.floor(F.col(lower)).cast("bigint").alias("lo"),
                       F.col(upper).cast("bigint").alias("hi"),
                       F.col(country).alias("country"))
         .where(F.col("lo") <= F.col("hi")))
    cuts = (r.select(F.col("lo").alias("p"))
            .unionByName(r.select((F.col("hi") + 1).alias("p"))).distinct())
    # elementary interval [p_prev, p - 1] between consecutive cut points
    pieces = previous_values(cuts, [], ["p"], {"p": "p_prev"}, num_partitions=None)
    pieces = (pieces.where(F.col("p_prev").isNotNull())
              .select(F.col("p_prev").alias("lo"), (F.col("p") - 1).alias("hi")))
    # a range overlapping an elementary interval covers all of it: match on its start
    r_b = r.withColumn("b", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi")))))
    covered = (pieces.withColumn("b", _bucket(F.col("lo")))
               .join(r_b.select("b", F.col("lo").alias("rlo"), F.col("hi").alias("rhi"),
                                "range_id", "country"), "b")
               .where((F.col("rlo") <= F.col("lo")) & (F.col("lo") <= F.col("rhi"))))
    return (covered.groupBy("lo", "hi")
            .agg(F.min_by(F.struct("range_id", "country"), F.col("range_id")).alias("w"))
            .select("lo", "hi", "w.range_id", "w.country"))


def bucketed_intervals(intervals: DataFrame) -> DataFrame:
    """Replicate each interval into the address buckets it touches."""
    return intervals.withColumn(
        "_b", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi")))))


_LOOKUPS: dict[tuple, tuple[str, int]] = {}


def _source_key(spark, ranges: DataFrame) -> tuple | None:
    """Identity of a file-backed range table: its files and their change times."""
    try:
        files = sorted(ranges.inputFiles())
    except Exception:
        return None
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        stamps.append((f, st.getLen(), st.getModificationTime()))
    from riskwise.session import checkpoint_root
    return tuple(stamps), ranges.schema.simpleString(), checkpoint_root(spark)


def interval_lookup(ranges: DataFrame) -> tuple[DataFrame, int]:
    """The bucketed interval table, stored in the checkpoint folder, and its
    row count.  A range table read from files is resolved once per version of
    those files and reused."""
    spark = ranges.sparkSession
    key = _source_key(spark, ranges)
    if key is not None and key in _LOOKUPS and path_exists(spark, _LOOKUPS[key][0]):
        path, n = _LOOKUPS[key]
        return spark.read.parquet(path), n
    lookup = cut_lineage(bucketed_intervals(resolve_ranges(ranges)).select(
        "_b", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
        F.col("country").alias("_country")), "ip_intervals")
    n = lookup.count()
    if key is not None:
        _LOOKUPS[key] = (lookup.inputFiles()[0].rsplit("/", 1)[0], n)
    return lookup, n


def attach_country(df: DataFrame, ranges: DataFrame, ip_col: str = "ip_address",
                   out_ip: str = "ip_integer", out_country: str = "country",
                   broadcast_rows: int = 5_000_000) -> DataFrame:
    """Add ``ip_integer`` and ``country`` to every row, keeping the row count.

    ``country`` is the winning range's country (NULL when that country is
    NULL), or ``'Unknown'`` when the address is invalid or in no range.
    """
    lookup, n_lookup = interval_lookup(ranges)
    if n_lookup <= broadcast_rows:
        lookup = F.broadcast(lookup)
    with_ip = df.withColumn(out_ip, ip_to_integer(F.col(ip_col))) \
        .withColumn("_ib", _bucket(F.col(out_ip)))
    cond = ((with_ip["_ib"] == lookup["_b"]) & (lookup["_lo"] <= with_ip[out_ip])
            & (with_ip[out_ip] <= lookup["_hi"]))
    joined = with_ip.join(lookup, cond, "left")
    country = F.when(F.col("_lo").isNull(), F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("_country"))
    return joined.select(*df.columns, F.col(out_ip), country.alias(out_country))


_GEO_RANGE_JOIN_TEMPLATE = """
WITH t AS (SELECT DISTINCT txn_id, ip_address FROM fraud_txn),
k AS (SELECT txn_id, {ip_integer} AS ip_integer FROM t),
m AS (
  SELECT k.txn_id, min(r.range_id) AS rid
  FROM k JOIN ip_country r
    ON k.ip_integer BETWEEN CAST(floor(r.lower_bound_ip_address) AS BIGINT) AND r.upper_bound_ip_address
  GROUP BY k.txn_id)
SELECT k.txn_id, k.ip_integer,
       CASE WHEN m.rid IS NULL THEN 'Unknown' ELSE r.country END AS country
FROM k LEFT JOIN m ON k.txn_id = m.txn_id LEFT JOIN ip_country r ON r.range_id = m.rid
"""

# DuckDB expression for the address parser, over a column named ip_address.
IP_INTEGER_SQL_EXPR = """(CASE
  WHEN regexp_full_match(trim(ip_address), '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') THEN
    CASE WHEN CAST(split_part(trim(ip_address), '.', 1) AS BIGINT) <= 255
          AND CAST(split_part(trim(ip_address), '.', 2) AS BIGINT) <= 255
          AND CAST(split_part(trim(ip_address), '.', 3) AS BIGINT) <= 255
          AND CAST(split_part(trim(ip_address), '.', 4) AS BIGINT) <= 255
         THEN CAST(split_part(trim(ip_address), '.', 1) AS BIGINT) * 16777216
            + CAST(split_part(trim(ip_address), '.', 2) AS BIGINT) * 65536
            + CAST(split_part(trim(ip_address), '.', 3) AS BIGINT) * 256
            + CAST(split_part(trim(ip_address), '.', 4) AS BIGINT) END
  WHEN regexp_full_match(trim(ip_address), '[0-9]+(\\.[0-9]+)?') THEN
    CASE WHEN length(ltrim(regexp_extract(trim(ip_address), '^([0-9]+)', 1), '0')) <= 10
         THEN TRY_CAST(regexp_extract(trim(ip_address), '^([0-9]+)', 1) AS BIGINT) END
END)"""


def ip_integer_sql(column: str = "ip_address") -> str:
    """The DuckDB form of the address parser over ``column``, capped at 2^32 - 1."""
    e = IP_INTEGER_SQL_EXPR.replace("ip_address", column)
    return f"(CASE WHEN {e} <= 4294967295 THEN {e} END)"


# Reference SQL: integer address of every purchase.
IP_JOIN_KEY_SQL = f"""
SELECT DISTINCT txn_id, ip_address, {ip_integer_sql()} AS ip_integer FROM fraud_txn
"""

# Reference SQL for the lookup: first containing range by range_id.
GEO_RANGE_JOIN_SQL = _GEO_RANGE_JOIN_TEMPLATE.format(ip_integer=ip_integer_sql())
