"""Per-user frequency, velocity, diversity and spend features on every row.

Every value describes all of a user's purchases, past and future.  One
scripted or compromised account can hold a large share of all rows, so no step
sends a whole user to one task:

* the gap to the previous purchase is computed over range-partitioned slices
  of ``(user, time, id)`` (``previous_values``);
* per-user statistics are one grouped aggregate with map-side partial
  aggregation (distinct counts are de-duplicated per ``(user, value)`` first);
* the statistics are joined back to the rows with the hot users salted: a
  user with more rows than ``riskwise.rowsPerTask`` is split over
  ``ceil(rows / rowsPerTask)`` join keys, and its profile row is replicated to
  each.  There are at most ``total rows / rowsPerTask`` hot users, which bounds
  the broadcast hot-user table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.functions.bands import right_closed_band
from riskwise.functions.calendar import elapsed_seconds
from riskwise.operators.ordering import previous_values, rows_per_task
from riskwise.operators.quantiles import exact_quantiles
from riskwise.operators.scalars import attach_scalars
from riskwise.session import cut_lineage

MAX_HOT_BROADCAST_ROWS = 2_000_000

# Purchases per day: (upper bound, label), the first band includes 0.
FREQUENCY_BANDS = [(0.1, "Very Low"), (1, "Low"), (10, "Medium"), (None, "High")]
# Mean minutes between purchases: (upper bound, label), the first band includes 0.
VELOCITY_BANDS = [(1, "Very Fast"), (60, "Fast"), (1440, "Normal"), (None, "Slow")]

GAP_COLUMNS = ["time_since_previous_transaction_seconds", "time_since_previous_transaction_minutes",
               "time_since_previous_transaction_hours"]
FREQUENCY_COLUMNS = ["total_transactions", "first_transaction", "last_transaction",
                     "user_lifetime_days", "transactions_per_day"]
GAP_STAT_COLUMNS = ["avg_time_between_transactions_min", "std_time_between_transactions_min",
                    "min_time_between_transactions_min", "max_time_between_transactions_min"]
DIVERSITY_COLUMNS = ["user_activity_hours", "user_activity_days", "user_device_count",
                     "user_browser_count", "user_source_count", "user_country_count",
                     "user_ip_count"]
SPEND_COLUMNS = ["avg_purchase_value", "std_purchase_value", "min_purchase_value",
                 "max_purchase_value", "total_purchase_value"]


def with_previous_gap(df: DataFrame, user: str = "user_id", time: str = "purchase_time",
                      row_id: str = "txn_id") -> DataFrame:
    """Add the gap to the user's previous purchase (ordered by time, NULL
    times last, then id) in seconds, minutes and hours."""
    order = [F.col(time).asc_nulls_last(), F.col(row_id).asc()]
    with_prev = previous_values(df, [user], order, {time: "_prev_time"})
    seconds = elapsed_seconds(F.col("_prev_time"), F.col(time))
    minutes = seconds / 60
    return with_prev.withColumns({
        GAP_COLUMNS[0]: seconds, GAP_COLUMNS[1]: minutes, GAP_COLUMNS[2]: minutes / 60,
    }).drop("_prev_time")


def user_profile(rows: DataFrame, user: str = "user_id", time: str = "purchase_time",
                 amount: str = "purchase_value", country: str | None = "country") -> DataFrame:
    """One row per user with all per-user statistics (rows must carry the
    previous-gap columns)."""
    gap = F.col(GAP_COLUMNS[1])
    distinct = {
        "user_activity_hours": F.hour(time), "user_activity_days": F.weekday(time),
        "user_device_count": F.col("device_id"), "user_browser_count": F.col("browser"),
        "user_source_count": F.col("source"), "user_ip_count": F.col("ip_address"),
    }
    if country and country in rows.columns:
        distinct["user_country_count"] = F.col(country)
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.min(time).alias("first_transaction"), F.max(time).alias("last_transaction"),
    ]
    if GAP_COLUMNS[1] in rows.columns:
        aggs += [F.avg(gap).alias(GAP_STAT_COLUMNS[0]), F.stddev_samp(gap).alias(GAP_STAT_COLUMNS[1]),
                 F.min(gap).alias(GAP_STAT_COLUMNS[2]), F.max(gap).alias(GAP_STAT_COLUMNS[3])]
    aggs += [
        F.avg(amount).alias("avg_purchase_value"), F.stddev_samp(amount).alias("std_purchase_value"),
        F.min(amount).alias("min_purchase_value"), F.max(amount).alias("max_purchase_value"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_purchase_value"),
    ]
    aggs += [F.count_distinct(e).cast("bigint").alias(name) for name, e in distinct.items()]
    prof = rows.groupBy(user).agg(*aggs)
    return with_lifetime(prof)


def with_lifetime(prof: DataFrame) -> DataFrame:
    """Days from a user's first to last purchase, one at least, and purchases per day."""
    life = elapsed_seconds(F.col("first_transaction"), F.col("last_transaction")) / 86400.0
    lifetime = F.when(F.col("first_transaction").isNull(), F.lit(1.0)).otherwise(
        F.greatest(life, F.lit(1.0)))
    return prof.withColumn("user_lifetime_days", lifetime).withColumn(
        "transactions_per_day", F.col("total_transactions") / F.col("user_lifetime_days"))


def join_profile(rows: DataFrame, profile: DataFrame, user: str = "user_id",
                 row_id: str = "txn_id", count_col: str = "total_transactions") -> DataFrame:
    """Left-join per-user statistics to their rows, salting hot users; the
    rows' columns come first, in their order."""
    order = [*rows.columns, *[c for c in profile.columns if c not in rows.columns]]
    return _join_profile(rows, profile, user, row_id, count_col).select(*order)


def _join_profile(rows: DataFrame, profile: DataFrame, user: str, row_id: str,
                  count_col: str) -> DataFrame:
    spark = rows.sparkSession
    per_task = rows_per_task(spark)
    hot = (profile.where(F.col(count_col) > per_task)
           .select(user, F.ceil(F.col(count_col) / per_task).cast("int").alias("_salts")))
    n_hot = hot.count()
    if n_hot == 0:
        return rows.join(profile, user, "left")
    if n_hot <= MAX_HOT_BROADCAST_ROWS:
        hot = F.broadcast(hot)
    r = rows.join(hot, user, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(F.col(row_id)), F.col("_salts"))).cast("int")).drop("_salts")
    p = profile.join(hot, user, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return r.join(p, [user, "_salt"], "left").drop("_salt")


def frequency_band(x: Column) -> Column:
    return right_closed_band(x, 0, FREQUENCY_BANDS, include_lowest=True)


def velocity_band(m: Column) -> Column:
    return right_closed_band(m, 0, VELOCITY_BANDS, include_lowest=True)


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def high_value_threshold(profile: DataFrame, q: float = 0.95) -> DataFrame:
    """Exact q-quantile of the users' total spend over purchase rows: each
    user's total counts once per purchase (a weighted quantile over users)."""
    t = exact_quantiles(profile, "total_purchase_value", {"_threshold": q},
                        weight="total_transactions")
    return t.select(F.col("_threshold").alias("high_value_threshold"))


def user_features(rows: DataFrame, user: str = "user_id", time: str = "purchase_time",
                  amount: str = "purchase_value", row_id: str = "txn_id",
                  country: str | None = "country", gaps: bool = True,
                  high_value: bool = True, statistics: list[str] | None = None,
                  known: Column | None = None) -> DataFrame:
    """Rows with the previous-gap, frequency, velocity, diversity, spend,
    high-value and multi-identity features.  ``gaps`` and ``high_value`` can
    be turned off when a caller needs neither the ordered scan nor the
    threshold.  With ``statistics`` only those per-user columns, and the features
    that follow from them, are computed.  With the condition ``known`` the per-user
    columns draw only on rows that meet it, and are NULL for users without such a row."""
    base = with_previous_gap(rows, user, time, row_id) if gaps else rows
    # stored once: the profile aggregate and the join both read these rows
    gapped = cut_lineage(base, "gapped_purchases")
    # the profile has one row per user; storing it lets the threshold, the
    # hot-user check and the join read it instead of re-aggregating the rows
    profile = user_profile(gapped if known is None else gapped.where(known), user, time, amount, country)
    if statistics is not None:
        profile = profile.select(user, *dict.fromkeys(["total_transactions", *statistics]))
    profile = cut_lineage(profile)
    if high_value:
        threshold = high_value_threshold(profile)
        profile = attach_scalars(profile, threshold).withColumn(
            "is_high_value_user",
            _flag(F.col("total_purchase_value") > F.col("high_value_threshold"))).drop(
            "high_value_threshold")
    joined = join_profile(gapped, profile, user, row_id)
    gap = F.col(GAP_COLUMNS[1])
    derived = {
        "transaction_frequency_category": ("transactions_per_day", frequency_band),
        "is_multi_device_user": ("user_device_count", lambda n: _flag(n > 1)),
        "is_multi_ip_user": ("user_ip_count", lambda n: _flag(n > 1)),
        "transaction_velocity_category": (GAP_STAT_COLUMNS[0], velocity_band),
        "is_rapid_transaction": (GAP_COLUMNS[1], lambda _: _flag(gap <= 1)),
        "is_burst_transaction": (GAP_COLUMNS[1], lambda _: _flag(gap <= 5)),
        "is_multi_country_user": ("user_country_count", lambda n: _flag(n > 1)),
    }
    return joined.withColumns({name: feature(F.col(source)) for name, (source, feature) in derived.items()
                               if source in joined.columns})


def approx_high_value_flags(rows_with_totals: DataFrame, q: float = 0.95,
                            accuracy: int = 10_000) -> DataFrame:
    """Flag rows whose user's total is above an approximate q-quantile of the
    per-row totals (Greenwald-Khanna sketch, rank error about n / accuracy)."""
    t = rows_with_totals.agg(F.percentile_approx("total_purchase_value", q, accuracy)
                             .alias("_threshold"))
    return attach_scalars(rows_with_totals, t).withColumn(
        "is_high_value_user", _flag(F.col("total_purchase_value") > F.col("_threshold"))
    ).drop("_threshold")


def _user_sql(select: str, with_country: bool = False) -> str:
    """Reference SQL (DuckDB) of the per-user features with plain windows."""
    from riskwise.operators.geo import ip_integer_sql
    from riskwise.plans.preparation import PURCHASES_CTE_SQL
    geo = ""
    src = "p"
    if with_country:
        geo = f""",
k AS (SELECT *, {ip_integer_sql()} AS ip_integer FROM p),
m AS (SELECT k.txn_id, min(r.range_id) AS rid FROM k JOIN ip_country r
      ON k.ip_integer BETWEEN CAST(floor(r.lower_bound_ip_address) AS BIGINT)
                          AND r.upper_bound_ip_address GROUP BY k.txn_id),
pc AS (SELECT k.*, CASE WHEN m.rid IS NULL THEN 'Unknown' ELSE r.country END AS country
       FROM k LEFT JOIN m ON k.txn_id = m.txn_id LEFT JOIN ip_country r ON r.range_id = m.rid)"""
        src = "pc"
    country_count = ("count(DISTINCT country)" if with_country else "CAST(NULL AS BIGINT)")
    return f"""
WITH {PURCHASES_CTE_SQL}{geo},
g AS (SELECT *, date_diff('microsecond',
        lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time ASC NULLS LAST, txn_id),
        purchase_time) / 1000000.0 AS gs FROM {src}),
u AS (SELECT user_id, count(*) AS total_transactions, min(purchase_time) AS first_transaction,
        max(purchase_time) AS last_transaction,
        avg(gs / 60) AS avg_time_between_transactions_min,
        stddev_samp(gs / 60) AS std_time_between_transactions_min,
        min(gs / 60) AS min_time_between_transactions_min,
        max(gs / 60) AS max_time_between_transactions_min,
        avg(purchase_value) AS avg_purchase_value, stddev_samp(purchase_value) AS std_purchase_value,
        min(purchase_value) AS min_purchase_value, max(purchase_value) AS max_purchase_value,
        coalesce(sum(purchase_value), 0.0) AS total_purchase_value,
        count(DISTINCT hour(purchase_time)) AS user_activity_hours,
        count(DISTINCT isodow(purchase_time)) AS user_activity_days,
        count(DISTINCT device_id) AS user_device_count, count(DISTINCT browser) AS user_browser_count,
        count(DISTINCT source) AS user_source_count, {country_count} AS user_country_count,
        count(DISTINCT ip_address) AS user_ip_count
      FROM g GROUP BY user_id),
uf AS (SELECT *, CASE WHEN first_transaction IS NULL THEN 1.0 ELSE greatest(
          date_diff('microsecond', first_transaction, last_transaction) / 1000000.0 / 86400.0, 1.0)
        END AS user_lifetime_days FROM u),
x AS (SELECT g.*, uf.* EXCLUDE (user_id), total_transactions / user_lifetime_days AS transactions_per_day,
        gs / 60 AS gm FROM g JOIN uf USING (user_id))
SELECT {select} FROM x"""


USER_FREQUENCY_SQL = _user_sql(
    "txn_id, user_id, total_transactions, first_transaction, last_transaction, user_lifetime_days, "
    "transactions_per_day")
FREQUENCY_BAND_SQL = _user_sql(
    "txn_id, CASE WHEN transactions_per_day >= 0 AND transactions_per_day <= 0.1 THEN 'Very Low' "
    "WHEN transactions_per_day > 0.1 AND transactions_per_day <= 1 THEN 'Low' "
    "WHEN transactions_per_day > 1 AND transactions_per_day <= 10 THEN 'Medium' "
    "WHEN transactions_per_day > 10 THEN 'High' END AS transaction_frequency_category")
PREVIOUS_GAP_SQL = _user_sql(
    "txn_id, gs AS time_since_previous_transaction_seconds, "
    "gs / 60 AS time_since_previous_transaction_minutes, "
    "gs / 60 / 60 AS time_since_previous_transaction_hours")
GAP_STATS_SQL = _user_sql(
    "txn_id, avg_time_between_transactions_min, std_time_between_transactions_min, "
    "min_time_between_transactions_min, max_time_between_transactions_min")
VELOCITY_BAND_SQL = _user_sql(
    "txn_id, CASE WHEN m >= 0 AND m <= 1 THEN 'Very Fast' WHEN m > 1 AND m <= 60 THEN 'Fast' "
    "WHEN m > 60 AND m <= 1440 THEN 'Normal' WHEN m > 1440 THEN 'Slow' END "
    "AS transaction_velocity_category FROM (SELECT txn_id, avg_time_between_transactions_min AS m")
VELOCITY_BAND_SQL = VELOCITY_BAND_SQL + ")"
RAPID_BURST_FLAGS_SQL = _user_sql(
    "txn_id, CASE WHEN gm <= 1 THEN 1 ELSE 0 END AS is_rapid_transaction, "
    "CASE WHEN gm <= 5 THEN 1 ELSE 0 END AS is_burst_transaction")
USER_DIVERSITY_SQL = _user_sql(
    "txn_id, user_activity_hours, user_activity_days, user_device_count, user_browser_count, "
    "user_source_count, user_country_count, user_ip_count", with_country=True)
USER_SPEND_SQL = _user_sql(
    "txn_id, avg_purchase_value, std_purchase_value, min_purchase_value, max_purchase_value, "
    "total_purchase_value")
HIGH_VALUE_USER_SQL = _user_sql(
    "txn_id, CASE WHEN total_purchase_value > (SELECT quantile_cont(total_purchase_value, 0.95) "
    "FROM x) THEN 1 ELSE 0 END AS is_high_value_user")
MULTI_IDENTITY_FLAGS_SQL = _user_sql(
    "txn_id, CASE WHEN user_device_count > 1 THEN 1 ELSE 0 END AS is_multi_device_user, "
    "CASE WHEN user_country_count > 1 THEN 1 ELSE 0 END AS is_multi_country_user, "
    "CASE WHEN user_ip_count > 1 THEN 1 ELSE 0 END AS is_multi_ip_user", with_country=True)
