"""Fraud-rate reports: by hour, weekday, country and amount band, class
balance, amount profiles, correlations and top-k rankings.

Every report is a grouped aggregate with map-side partial aggregation, so a
hot key costs one partial row per task rather than a skewed reducer.  Top-k
results use ``orderBy(...).limit(k)`` (a distributed take-ordered), and exact
quantiles come from ``riskwise.operators.quantiles``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions.bands import right_closed_band
from riskwise.functions.calendar import calendar_columns
from riskwise.functions.sql import ident
from riskwise.operators.quantiles import exact_quantiles
from riskwise.operators.scalars import attach_scalars
from riskwise.session import cut_lineage

# Card amount bands, right-closed: (upper bound, label); 0 falls in no band.
AMOUNT_BANDS = [(10, "Very Low"), (50, "Low"), (100, "Medium"), (500, "High"),
                (1000, "Very High"), (None, "Extreme")]


def round_half_even(x: Column, digits: int) -> Column:
    """Round the double's actual value half-to-even at ``digits`` decimals.

    ``bround`` on a double rounds its shortest decimal text, so 33.49625
    (stored as slightly more) would round down as a tie; scaling first rounds
    the stored value, as NumPy and most SQL engines do."""
    scale = float(10 ** digits)
    return F.bround(x * scale, 0) / scale


def amount_band(amount: Column) -> Column:
    return right_closed_band(amount, 0, AMOUNT_BANDS)


def _rate_aggs(label: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col(label) == 1).alias("fraud_count")]


def fraud_rate_by(df: DataFrame, keys: list[Column], label: str = "class") -> DataFrame:
    """total_transactions, fraud_count and fraud_rate in percent per key."""
    return (df.groupBy(*keys).agg(*_rate_aggs(label))
            .withColumn("fraud_rate", F.col("fraud_count") * 100.0 / F.col("total_transactions")))


def rate_by_hour(df: DataFrame, time_col: str = "purchase_time", label: str = "class") -> DataFrame:
    hour = calendar_columns(time_col)["hour_of_day"]
    return (fraud_rate_by(df.where(F.col(time_col).isNotNull()), [hour.alias("hour_of_day")], label)
            .select("hour_of_day", "total_transactions", "fraud_count", "fraud_rate"))


def rate_by_weekday(df: DataFrame, time_col: str = "purchase_time",
                    label: str = "class") -> DataFrame:
    parts = calendar_columns(time_col)
    return (fraud_rate_by(df.where(F.col(time_col).isNotNull()),
                          [parts["day_of_week_name"].alias("day_of_week"),
                           parts["day_of_week"].alias("day_order")], label)
            .select("day_of_week", "day_order", "total_transactions", "fraud_count", "fraud_rate"))


def rate_by_country(df: DataFrame, country: str = "country", label: str = "class") -> DataFrame:
    rates = fraud_rate_by(df.where(F.col(country).isNotNull()), [F.col(country).alias("country")],
                          label)
    n = rates.agg(F.count(F.lit(1)).alias("total_countries"))
    return attach_scalars(rates, n)


def country_analysis(df: DataFrame, country: str = "country", label: str = "class") -> DataFrame:
    """Per country: count, fraud count and fraction rate rounded half-to-even to 4 dp."""
    return (df.where(F.col(country).isNotNull())
            .groupBy(F.col(country).alias("country"))
            .agg(F.count(F.lit(1)).alias("Total_Transactions"),
                 F.count_if(F.col(label) == 1).alias("Fraud_Count"))
            .withColumn("Fraud_Rate",
                        round_half_even(F.col("Fraud_Count") / F.col("Total_Transactions"), 4)))


def geolocation_summary(df: DataFrame, country: str = "country", label: str = "class",
                        amount: str = "purchase_value", user: str = "user_id") -> DataFrame:
    g = (df.where(F.col(country).isNotNull())
         .groupBy(F.col(country).alias("country"))
         .agg(F.count(F.lit(1)).alias("Total_Transactions"),
              F.count_if(F.col(label) == 1).alias("Fraud_Count"),
              F.avg(amount).alias("_avg"), F.sum(amount).alias("_sum"),
              F.count_distinct(user).alias("Unique_Users")))
    total = round_half_even(F.coalesce(F.col("_sum"), F.lit(0.0)), 4)
    return g.select(
        "country", "Total_Transactions", "Fraud_Count",
        round_half_even(F.col("Fraud_Count") / F.col("Total_Transactions"), 4).alias("Fraud_Rate"),
        round_half_even(F.col("_avg"), 4).alias("Avg_Purchase_Value"),
        total.alias("Total_Purchase_Value"),
        F.col("Unique_Users").cast("bigint"),
        round_half_even(total / F.col("Total_Transactions"), 2).alias("Avg_Transaction_Value"))


def high_risk_by_threshold(analysis: DataFrame, threshold: float = 0.10) -> DataFrame:
    return analysis.where(F.col("Fraud_Rate") > threshold)


def high_risk_by_mean(country_rates: DataFrame) -> DataFrame:
    mean = country_rates.agg(F.avg("fraud_rate").alias("mean_country_rate"))
    return (attach_scalars(country_rates, mean)
            .groupBy("mean_country_rate")
            .agg(F.count_if(F.col("fraud_rate") > F.col("mean_country_rate"))
                 .alias("high_risk_countries"),
                 F.count(F.lit(1)).alias("total_countries")))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order) numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def class_distribution(df: DataFrame, label: str = "class") -> DataFrame:
    counts = df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("row_count"))
    stats = counts.agg(
        F.sum("row_count").alias("total_rows"),
        F.min_by("class", F.struct(F.col("row_count"), F.col("class"))).alias("minority_class"),
        F.min_by("class", F.struct(-F.col("row_count"), F.col("class"))).alias("majority_class"),
        F.min("row_count").alias("_min"), F.max("row_count").alias("_max"))
    return attach_scalars(counts, stats).select(
        F.col("class").cast("int"), "row_count",
        (F.col("row_count") * 100.0 / F.col("total_rows")).alias("percent"),
        F.col("total_rows").cast("bigint"), F.col("minority_class").cast("int"),
        F.col("majority_class").cast("int"),
        (F.col("_min") / F.col("_max")).alias("imbalance_min_over_max"),
        (F.col("_max") / F.col("_min")).alias("imbalance_max_over_min"))


def dataset_totals(df: DataFrame, name: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_records"),
                  F.count_if(F.col(label) == 1).alias("fraud_records"),
                  F.count_if(F.col(label) == 0).alias("non_fraud_records")).select(
        F.lit(name).alias("dataset"), "total_records", "fraud_records", "non_fraud_records",
        F.try_divide(F.col("fraud_records"), F.col("total_records")).cast("double")
        .alias("fraud_rate"))


def combined_summary(purchases: DataFrame, cards: DataFrame, purchase_label: str = "class",
                     card_label: str = "Class") -> DataFrame:
    tagged = (purchases.select(F.lit(0).alias("_src"), F.col(purchase_label).alias("_y"))
              .unionByName(cards.select(F.lit(1).alias("_src"), F.col(card_label).alias("_y"))))
    a = tagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("_y") == 1).alias("total_fraud"),
        F.count_if(F.col("_src") == 0).alias("_n0"),
        F.count_if((F.col("_src") == 0) & (F.col("_y") == 1)).alias("_f0"),
        F.count_if(F.col("_src") == 1).alias("_n1"),
        F.count_if((F.col("_src") == 1) & (F.col("_y") == 1)).alias("_f1"))
    return a.select("total_records", "total_fraud",
                    F.try_divide(F.col("total_fraud"), F.col("total_records")).cast("double")
                    .alias("overall_fraud_rate"),
                    F.try_divide(F.col("_f0"), F.col("_n0")).cast("double").alias("fraud_txn_rate"),
                    F.try_divide(F.col("_f1"), F.col("_n1")).cast("double").alias("card_txn_rate"))


def amount_describe(df: DataFrame, amount: str = "Amount") -> DataFrame:
    basic = df.agg(F.count(amount).alias("count"), F.avg(amount).alias("mean"),
                   F.stddev_samp(amount).alias("std"), F.min(amount).alias("min"),
                   F.max(amount).alias("max"))
    q = exact_quantiles(df, amount, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return (basic.withColumn("_one", F.lit(1))
            .join(F.broadcast(q.withColumn("_one", F.lit(1))), "_one", "left")
            .select("count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def rate_by_amount_band(df: DataFrame, amount: str = "Amount", label: str = "Class") -> DataFrame:
    spark = df.sparkSession
    bands = F.broadcast(spark.createDataFrame(
        [(label_, i) for i, (_, label_) in enumerate(AMOUNT_BANDS)],
        "amount_category string, band_order int"))
    g = (df.withColumn("amount_category", amount_band(F.col(amount)))
         .where(F.col("amount_category").isNotNull())
         .groupBy("amount_category")
         .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_f")))
    j = bands.join(g, "amount_category", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    f = F.coalesce(F.col("_f"), F.lit(0)).cast("bigint")
    return j.select("amount_category", "band_order", n.alias("Total_Transactions"),
                    f.alias("Fraud_Count"),
                    F.when(n > 0, round_half_even(f / n, 4)).alias("Fraud_Rate"))


def amount_stats_by_class(df: DataFrame, amount: str = "purchase_value",
                          label: str = "class") -> DataFrame:
    classes = df.select(F.col(label).alias("class")).distinct()
    basic = (df.groupBy(F.col(label).alias("class"))
             .agg(F.avg(amount).alias("mean"), F.stddev_samp(amount).alias("std"),
                  F.min(amount).alias("min"), F.max(amount).alias("max")))
    q = exact_quantiles(df.select(F.col(label).alias("class"), F.col(amount).alias("_x")), "_x",
                        {"median": 0.5, "q25": 0.25, "q75": 0.75}, ["class"])
    return (classes.join(basic, "class", "left").join(q, "class", "left")
            .select(F.col("class").cast("int"), "mean", "median", "std", "min", "max", "q25", "q75"))


def amount_class_gap(stats: DataFrame) -> DataFrame:
    return stats.agg(
        (F.max(F.when(F.col("class") == 1, F.col("mean")))
         - F.max(F.when(F.col("class") == 0, F.col("mean")))).alias("mean_diff"),
        (F.max(F.when(F.col("class") == 1, F.col("median")))
         - F.max(F.when(F.col("class") == 0, F.col("median")))).alias("median_diff"))


def amount_histogram(df: DataFrame, amount: str = "purchase_value", label: str = "class",
                     bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins per class over its own [min, max]; last bin closed."""
    x = df.where(F.col(amount).isNotNull()).select(F.col(label).alias("class"),
                                                   F.col(amount).alias("_x"))
    rng = x.groupBy("class").agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    rng = F.broadcast(rng.select("class", lo.alias("_lo"), hi.alias("_hi"),
                                 ((hi - lo) / bins).alias("_w")))
    b = F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    counts = x.join(rng, "class").groupBy("class", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("_n"))
    grid = rng.select("class", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["class", "bin"], "left")
            .select(F.col("class").cast("int"), F.col("bin").cast("int"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count")))


def _value_counts(df: DataFrame, amount: str, label: str) -> DataFrame:
    """(class, _x, _c): how often each class has each amount, stored once."""
    return cut_lineage(df.where(F.col(amount).isNotNull())
                       .groupBy(F.col(label).alias("class"), F.col(amount).alias("_x"))
                       .agg(F.count(F.lit(1)).alias("_c")), "amount_counts")


def amount_box_stats(df: DataFrame, amount: str = "purchase_value",
                     label: str = "class") -> DataFrame:
    x = _value_counts(df, amount, label)
    q = exact_quantiles(x, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["class"], weight="_c")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = F.broadcast(q.select("class", (F.col("q1") - 1.5 * F.col("iqr")).alias("_lf"),
                                  (F.col("q3") + 1.5 * F.col("iqr")).alias("_uf")))
    w = (x.join(fences, "class")
         .groupBy("class")
         .agg(F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
              F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker")))
    outside = (F.col("_x") < F.col("lower_whisker")) | (F.col("_x") > F.col("upper_whisker"))
    outliers = (x.join(F.broadcast(w), "class").groupBy("class")
                .agg(F.sum(F.when(outside, F.col("_c")).otherwise(0)).alias("outlier_count")))
    return (q.join(w, "class").join(outliers, "class")
            .select(F.col("class").cast("int"), "q1", "median", "q3", "iqr", "lower_whisker",
                    "upper_whisker", "outlier_count"))


def amount_density(df: DataFrame, amount: str = "purchase_value", label: str = "class",
                   points: int = 100) -> DataFrame:
    """Gaussian kernel density per class on ``points`` grid points, Scott's
    bandwidth.  The grid (classes x points rows) is broadcast and every distinct
    amount adds its kernel, times its count, to every grid point of its class."""
    x = _value_counts(df, amount, label)
    means = x.groupBy("class").agg(
        F.sum("_c").alias("_n"), (F.sum(F.col("_x") * F.col("_c")) / F.sum("_c")).alias("_mean"),
        F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), F.count(F.lit(1)).alias("_d"))
    squares = F.sum(F.col("_c") * F.pow(F.col("_x") - F.col("_mean"), 2))
    st = (x.join(F.broadcast(means.where(F.col("_d") >= 2)), "class").groupBy("class", "_n", "_mn", "_mx")
          .agg(F.sqrt(squares / (F.col("_n") - 1)).alias("_s"))
          .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)))
    grid = F.broadcast(st.select(
        "class", "_n", "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "_mn", "_mx").withColumn(
        "amount", F.col("_mn") + F.col("point") * (F.col("_mx") - F.col("_mn")) / (points - 1)))
    z = (F.col("amount") - F.col("_x")) / F.col("_h")
    dens = (x.join(grid, "class")
            .groupBy("class", "point", "amount", "_n", "_h")
            .agg(F.sum(F.col("_c") * F.exp(-z * z / 2)).alias("_k")))
    return dens.select(F.col("class").cast("int"), F.col("point").cast("int"), "amount",
                       (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)))
                       .alias("density"))


def pearson_sql(x: str, y: str) -> str:
    """Pearson r over rows where both are non-null; NULL when undefined
    (a constant column or fewer than two rows), as SQL text."""
    a, b = ident(x), ident(y)
    sxx, syy, sxy = f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})"
    return f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END"


def _partial_gram(columns: list[str], means: np.ndarray):
    """Per partition: the Gram matrix of [x, x^2, m] with x the centred
    values (0 where missing) and m the non-missing mask, flattened."""
    d = len(columns)

    def gram(batches):
        acc = np.zeros((3 * d, 3 * d))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            m = (~np.isnan(x)).astype(float)
            xc = np.where(m > 0, x - means, 0.0)
            z = np.hstack([xc, xc * xc, m])
            acc += z.T @ z
        flat = acc.reshape(-1)
        yield pd.DataFrame({"i": np.arange(flat.size, dtype="int64"), "v": flat})

    return gram


def pairwise_pearson(df: DataFrame, columns: list[str],
                     pairs: list[tuple[str, str]]) -> list[tuple[str, str, float | None]]:
    """Pearson r of each pair over rows where both are non-null (NULL when
    undefined), from one pass: every partition adds up the Gram matrix of the
    centred values, squares and missing masks (3d x 3d numbers however many
    rows), and the small summed matrix gives every pair's sums."""
    d = len(columns)
    mrow = df.selectExpr(*[f"avg(CAST({ident(c)} AS DOUBLE)) AS _m{i}" for i, c in enumerate(columns)]).first()
    means = np.array([mrow[f"_m{i}"] if mrow[f"_m{i}"] is not None else 0.0 for i in range(d)])
    cast = df.selectExpr(*[f"CAST({ident(c)} AS DOUBLE) AS {ident(c)}" for c in columns])
    parts = cast.mapInPandas(_partial_gram(columns, means), "i long, v double")
    sums = parts.groupBy("i").agg(F.sum("v").alias("v")).collect()
    g = np.zeros(9 * d * d)
    for r in sums:
        g[r["i"]] = r["v"]
    g = g.reshape(3 * d, 3 * d)
    idx = {c: i for i, c in enumerate(columns)}
    out, flat = [], []
    for a, b in pairs:
        i, j = idx[a], idx[b]
        n = g[2 * d + i, 2 * d + j]
        sa, sb = g[i, 2 * d + j], g[j, 2 * d + i]
        qa, qb = g[d + i, 2 * d + j], g[d + j, 2 * d + i]
        pab = g[i, j]
        r = None
        if n >= 2:
            sxx = qa - sa * sa / n
            syy = qb - sb * sb / n
            sxy = pab - sa * sb / n
            if sxx <= 1e-9 * qa or syy <= 1e-9 * qb:
                flat.append((a, b))
            else:
                r = float(max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy))))
        out.append((a, b, r))
    exact = _exact_pearson(cast, flat)
    return [(a, b, exact.get((a, b), r)) for a, b, r in out]


def _exact_pearson(df: DataFrame, pairs: list[tuple[str, str]],
                   at_once: int = 100) -> dict[tuple[str, str], float | None]:
    """Pearson r of pairs with a column that is constant or nearly so: rounding hides
    the difference in sums, while the smallest and largest value tell it."""
    found = {}
    for begin in range(0, len(pairs), at_once):
        part = pairs[begin:begin + at_once]
        ends = [(f"if({ident(b)} IS NULL, NULL, {ident(a)})", f"if({ident(a)} IS NULL, NULL, {ident(b)})") for a, b in part]
        row = df.selectExpr(*[
            f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN "
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END AS r{i}"
            for i, (x, y) in enumerate(ends)]).first()
        found.update({pair: row[f"r{i}"] for i, pair in enumerate(part)})
    return found


def target_correlations(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """(column, r) of each column with the target."""
    cols = [*columns, target] if target not in columns else list(columns)
    rows = pairwise_pearson(df, cols, [(c, target) for c in columns])
    return df.sparkSession.createDataFrame([(a, r) for a, _, r in rows], "column string, r double")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(a, b, r) for every pair with ``a`` after ``b`` in ``columns``."""
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i)]
    rows = pairwise_pearson(df, columns, pairs)
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def top_correlations(corr: DataFrame, k: int = 10) -> DataFrame:
    known = corr.where(F.col("r").isNotNull())
    top = top_k(known, [F.desc("r"), F.asc("column")], k).withColumn("side", F.lit("top"))
    bottom = top_k(known, [F.asc("r"), F.asc("column")], k).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", "column", "r")


def amount_ecdf(df: DataFrame, amount: str = "purchase_value", label: str = "class") -> DataFrame:
    from riskwise.operators.quantiles import value_counts_with_ranks
    x = df.select(F.col(label).alias("class"), F.col(amount).alias("purchase_value"))
    ranked = value_counts_with_ranks(x, "purchase_value", ["class"])
    n = F.broadcast(ranked.groupBy("class").agg(F.max("_cum").alias("_n")))
    return (ranked.join(n, "class")
            .select(F.col("class").cast("int"), "purchase_value",
                    (F.col("_cum") / F.col("_n")).alias("cumulative_share")))


def dataset_profile(df: DataFrame, label: str = "class") -> DataFrame:
    from pyspark.sql.types import NumericType, StringType
    numeric = sum(1 for f in df.schema.fields if isinstance(f.dataType, NumericType))
    text = sum(1 for f in df.schema.fields if isinstance(f.dataType, StringType))
    cols = set(df.columns)
    has_time = bool(cols & {"purchase_time", "signup_time", "Time"})
    has_amount = bool(cols & {"amount", "Amount", "purchase_value"})
    has_geo = any("country" in c for c in df.columns)
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(F.col(label) == 1).alias("fraud_rows"),
                  F.count_if(F.col(label) == 0).alias("legitimate_rows")).select(
        "total_rows", "fraud_rows", "legitimate_rows",
        F.try_divide(F.col("fraud_rows") * 100.0, F.col("total_rows")).cast("double")
        .alias("fraud_percent"),
        F.lit(numeric).cast("int").alias("numeric_columns"),
        F.lit(text).cast("int").alias("text_columns"),
        F.lit(has_time).alias("has_time"), F.lit(has_amount).alias("has_amount"),
        F.lit(has_geo).alias("has_geography"))


def insight_findings(df: DataFrame, features: list[str], label: str = "Class",
                     amount: str = "Amount", strong: float = 0.3) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    imbalance = counts.agg((F.min("_n") / F.max("_n")).alias("value")).select(
        F.lit("imbalance").alias("finding"), F.lit(label).alias("subject"), "value",
        F.when(F.col("value") < 0.1, "severe").when(F.col("value") < 0.3, "moderate")
        .otherwise("balanced").alias("level"))
    gap = df.agg((F.avg(F.when(F.col(label) == 1, F.col(amount)))
                  - F.avg(F.when(F.col(label) == 0, F.col(amount)))).alias("value")).select(
        F.lit("amount_gap").alias("finding"), F.lit(amount).alias("subject"), "value",
        F.when(F.col("value") > 0, "higher").when(F.col("value") < 0, "lower")
        .otherwise("equal").alias("level"))
    corr = target_correlations(df, features, label).where(F.abs(F.col("r")) > strong).select(
        F.lit("strong_correlation").alias("finding"), F.col("column").alias("subject"),
        F.col("r").alias("value"),
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("level"))
    return imbalance.unionByName(gap).unionByName(corr)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _ctes():
    from riskwise.operators.geo import ip_integer_sql
    from riskwise.plans.preparation import CARDS_CTE_SQL, PURCHASES_CTE_SQL
    geo = f"""k AS (SELECT *, {ip_integer_sql()} AS ip_integer FROM p),
m AS (SELECT k.txn_id, min(r.range_id) AS rid FROM k JOIN ip_country r
      ON k.ip_integer BETWEEN CAST(floor(r.lower_bound_ip_address) AS BIGINT)
                          AND r.upper_bound_ip_address GROUP BY k.txn_id),
pc AS (SELECT k.*, CASE WHEN m.rid IS NULL THEN 'Unknown' ELSE r.country END AS country
       FROM k LEFT JOIN m ON k.txn_id = m.txn_id LEFT JOIN ip_country r ON r.range_id = m.rid)"""
    return PURCHASES_CTE_SQL, CARDS_CTE_SQL, geo


_P, _C, _GEO = _ctes()

_RATE_BY_COUNTRY = """rc AS (SELECT country, count(*) AS total_transactions,
        count(*) FILTER (WHERE class = 1) AS fraud_count,
        count(*) FILTER (WHERE class = 1) * 100.0 / count(*) AS fraud_rate
      FROM pc WHERE country IS NOT NULL GROUP BY country)"""
_COUNTRY_ANALYSIS = """ca AS (SELECT country, count(*) AS Total_Transactions,
        count(*) FILTER (WHERE class = 1) AS Fraud_Count,
        round_even(count(*) FILTER (WHERE class = 1) / count(*), 4) AS Fraud_Rate
      FROM pc WHERE country IS NOT NULL GROUP BY country)"""
_RATE_BY_HOUR = """rh AS (SELECT CAST(hour(purchase_time) AS INT) AS hour_of_day, count(*) AS total_transactions,
        count(*) FILTER (WHERE class = 1) AS fraud_count,
        count(*) FILTER (WHERE class = 1) * 100.0 / count(*) AS fraud_rate
      FROM p WHERE purchase_time IS NOT NULL GROUP BY 1)"""
_RATE_BY_WEEKDAY = """rw AS (SELECT dayname(purchase_time) AS day_of_week,
        CAST(isodow(purchase_time) - 1 AS INT) AS day_order, count(*) AS total_transactions,
        count(*) FILTER (WHERE class = 1) AS fraud_count,
        count(*) FILTER (WHERE class = 1) * 100.0 / count(*) AS fraud_rate
      FROM p WHERE purchase_time IS NOT NULL GROUP BY 1, 2)"""

CLASS_DISTRIBUTION_SQL = _with(_P, """cc AS (SELECT class, count(*) AS row_count FROM p GROUP BY class)""") + """
SELECT class, row_count, row_count * 100.0 / (SELECT sum(row_count) FROM cc) AS percent,
  CAST((SELECT sum(row_count) FROM cc) AS BIGINT) AS total_rows,
  (SELECT class FROM cc ORDER BY row_count, class LIMIT 1) AS minority_class,
  (SELECT class FROM cc ORDER BY row_count DESC, class LIMIT 1) AS majority_class,
  (SELECT min(row_count) FROM cc) / (SELECT max(row_count) FROM cc) AS imbalance_min_over_max,
  (SELECT max(row_count) FROM cc) / (SELECT min(row_count) FROM cc) AS imbalance_max_over_min
FROM cc"""

DATASET_TOTALS_SQL = _with(_P, _C) + """
SELECT 'fraud_txn' AS dataset, count(*) AS total_records,
  count(*) FILTER (WHERE class = 1) AS fraud_records, count(*) FILTER (WHERE class = 0) AS non_fraud_records,
  count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate FROM p
UNION ALL
SELECT 'card_txn', count(*), count(*) FILTER (WHERE Class = 1), count(*) FILTER (WHERE Class = 0),
  count(*) FILTER (WHERE Class = 1) / count(*) FROM c"""

RATE_BY_HOUR_SQL = _with(_P, _RATE_BY_HOUR) + "SELECT * FROM rh"
RATE_BY_WEEKDAY_SQL = _with(_P, _RATE_BY_WEEKDAY) + "SELECT * FROM rw"
RATE_BY_COUNTRY_SQL = _with(_P, _GEO, _RATE_BY_COUNTRY) + \
    "SELECT *, (SELECT count(*) FROM rc) AS total_countries FROM rc"
COUNTRY_ANALYSIS_SQL = _with(_P, _GEO, _COUNTRY_ANALYSIS) + "SELECT * FROM ca"
GEOLOCATION_SUMMARY_SQL = _with(_P, _GEO) + """
SELECT country, count(*) AS Total_Transactions, count(*) FILTER (WHERE class = 1) AS Fraud_Count,
  round_even(count(*) FILTER (WHERE class = 1) / count(*), 4) AS Fraud_Rate,
  round_even(avg(purchase_value), 4) AS Avg_Purchase_Value,
  round_even(coalesce(sum(purchase_value), 0.0), 4) AS Total_Purchase_Value,
  count(DISTINCT user_id) AS Unique_Users,
  round_even(round_even(coalesce(sum(purchase_value), 0.0), 4) / count(*), 2) AS Avg_Transaction_Value
FROM pc WHERE country IS NOT NULL GROUP BY country"""

AMOUNT_DESCRIBE_SQL = _with(_C) + """
SELECT count(Amount) AS count, avg(Amount) AS mean, stddev_samp(Amount) AS std, min(Amount) AS min,
  quantile_cont(Amount, 0.25) AS q25, quantile_cont(Amount, 0.5) AS q50,
  quantile_cont(Amount, 0.75) AS q75, max(Amount) AS max FROM c"""

RATE_BY_AMOUNT_BAND_SQL = _with(_C, """b AS (SELECT * FROM (VALUES ('Very Low', 0), ('Low', 1),
    ('Medium', 2), ('High', 3), ('Very High', 4), ('Extreme', 5)) v(amount_category, band_order))""",
    """cb AS (SELECT CASE WHEN Amount > 0 AND Amount <= 10 THEN 'Very Low'
      WHEN Amount > 10 AND Amount <= 50 THEN 'Low' WHEN Amount > 50 AND Amount <= 100 THEN 'Medium'
      WHEN Amount > 100 AND Amount <= 500 THEN 'High' WHEN Amount > 500 AND Amount <= 1000 THEN 'Very High'
      WHEN Amount > 1000 THEN 'Extreme' END AS amount_category, Class FROM c)""") + """
SELECT b.amount_category, CAST(b.band_order AS INT) AS band_order,
  count(cb.Class) AS Total_Transactions, count(cb.Class) FILTER (WHERE cb.Class = 1) AS Fraud_Count,
  CASE WHEN count(cb.Class) > 0 THEN
    round_even(count(cb.Class) FILTER (WHERE cb.Class = 1) / count(cb.Class), 4) END AS Fraud_Rate
FROM b LEFT JOIN cb ON b.amount_category = cb.amount_category GROUP BY 1, 2"""

_AMOUNT_STATS = """s AS (SELECT class, avg(purchase_value) AS mean, quantile_cont(purchase_value, 0.5) AS median,
    stddev_samp(purchase_value) AS std, min(purchase_value) AS min, max(purchase_value) AS max,
    quantile_cont(purchase_value, 0.25) AS q25, quantile_cont(purchase_value, 0.75) AS q75
  FROM p GROUP BY class)"""
AMOUNT_STATS_BY_CLASS_SQL = _with(_P, _AMOUNT_STATS) + "SELECT * FROM s"
AMOUNT_CLASS_GAP_SQL = _with(_P, _AMOUNT_STATS) + """
SELECT max(mean) FILTER (WHERE class = 1) - max(mean) FILTER (WHERE class = 0) AS mean_diff,
       max(median) FILTER (WHERE class = 1) - max(median) FILTER (WHERE class = 0) AS median_diff FROM s"""

AMOUNT_HISTOGRAM_SQL = _with(_P, """r AS (SELECT class,
      CASE WHEN min(purchase_value) = max(purchase_value) THEN min(purchase_value) - 0.5 ELSE min(purchase_value) END AS lo,
      CASE WHEN min(purchase_value) = max(purchase_value) THEN max(purchase_value) + 0.5 ELSE max(purchase_value) END AS hi
    FROM p WHERE purchase_value IS NOT NULL GROUP BY class)""",
    """rw AS (SELECT class, lo, (hi - lo) / 50 AS w FROM r)""",
    """cnt AS (SELECT p.class, least(CAST(floor((purchase_value - lo) / w) AS INT) + 1, 50) AS bin, count(*) AS n
      FROM p JOIN rw ON p.class = rw.class WHERE purchase_value IS NOT NULL GROUP BY 1, 2)""") + """
SELECT rw.class, CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
  coalesce(n, 0) AS count
FROM rw CROSS JOIN range(1, 51) g(bin) LEFT JOIN cnt ON cnt.class = rw.class AND cnt.bin = g.bin"""

AMOUNT_BOX_STATS_SQL = _with(_P, """q AS (SELECT class, quantile_cont(purchase_value, 0.25) AS q1,
      quantile_cont(purchase_value, 0.5) AS median, quantile_cont(purchase_value, 0.75) AS q3
    FROM p WHERE purchase_value IS NOT NULL GROUP BY class)""",
    """wq AS (SELECT p.class, min(purchase_value) FILTER (WHERE purchase_value >= q1 - 1.5 * (q3 - q1)) AS lw,
      max(purchase_value) FILTER (WHERE purchase_value <= q3 + 1.5 * (q3 - q1)) AS uw
    FROM p JOIN q ON p.class = q.class GROUP BY p.class)""") + """
SELECT q.class, q1, median, q3, q3 - q1 AS iqr, lw AS lower_whisker, uw AS upper_whisker,
  (SELECT count(*) FROM p WHERE p.class = q.class AND (purchase_value < lw OR purchase_value > uw)) AS outlier_count
FROM q JOIN wq ON q.class = wq.class"""

AMOUNT_DENSITY_SQL = _with(_P, """st AS (SELECT class, count(purchase_value) AS n, stddev_samp(purchase_value) AS s,
      min(purchase_value) AS mn, max(purchase_value) AS mx
    FROM p WHERE purchase_value IS NOT NULL GROUP BY class HAVING count(DISTINCT purchase_value) >= 2)""",
    """g AS (SELECT class, n, s * pow(n, -0.2) AS h, k AS point, mn + k * (mx - mn) / 99 AS amount
    FROM st CROSS JOIN range(0, 100) t(k))""") + """
SELECT g.class, CAST(point AS INT) AS point, amount,
  sum(exp(-((amount - purchase_value) / h) * ((amount - purchase_value) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN p ON p.class = g.class AND p.purchase_value IS NOT NULL GROUP BY g.class, point, amount, n, h"""


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
            f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


def _card_cols():
    from riskwise.sources.schemas import CARD_FEATURES
    return CARD_FEATURES


TARGET_CORRELATIONS_SQL = _with(_C) + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS column, {_corr_sql(x, 'Class')} AS r FROM c" for x in _card_cols())

_ALL = [*_card_cols(), "Class"]
CORRELATION_MATRIX_SQL = _with(_C) + "\nUNION ALL\n".join(
    f"SELECT '{_ALL[i]}' AS a, '{_ALL[j]}' AS b, {_corr_sql(_ALL[i], _ALL[j])} AS r FROM c"
    for i in range(len(_ALL)) for j in range(i))

HIGH_RISK_BY_THRESHOLD_SQL = _with(_P, _GEO, _COUNTRY_ANALYSIS) + "SELECT * FROM ca WHERE Fraud_Rate > 0.10"
HIGH_RISK_BY_MEAN_SQL = _with(_P, _GEO, _RATE_BY_COUNTRY) + """
SELECT avg(fraud_rate) AS mean_country_rate,
  count(*) FILTER (WHERE fraud_rate > (SELECT avg(fraud_rate) FROM rc)) AS high_risk_countries,
  count(*) AS total_countries FROM rc"""

DATASET_PROFILE_SQL = _with(_P) + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE class = 1) AS fraud_rows,
  count(*) FILTER (WHERE class = 0) AS legitimate_rows,
  count(*) FILTER (WHERE class = 1) * 100.0 / count(*) AS fraud_percent,
  5 AS numeric_columns, 5 AS text_columns, true AS has_time, true AS has_amount, false AS has_geography
FROM p"""

PEAK_HOURS_SQL = _with(_P, _RATE_BY_HOUR) + """
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, hour_of_day) AS INT) AS rank, * FROM rh
ORDER BY fraud_rate DESC, hour_of_day LIMIT 3"""
PEAK_DAYS_SQL = _with(_P, _RATE_BY_WEEKDAY) + """
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, day_order) AS INT) AS rank, * FROM rw
ORDER BY fraud_rate DESC, day_order LIMIT 3"""
TOP_COUNTRIES_BY_VOLUME_SQL = _with(_P, _GEO, _COUNTRY_ANALYSIS) + """
SELECT CAST(row_number() OVER (ORDER BY Total_Transactions DESC, country) AS INT) AS rank, * FROM ca
ORDER BY Total_Transactions DESC, country LIMIT 10"""
TOP_COUNTRIES_BY_RATE_SQL = _with(_P, _GEO, _RATE_BY_COUNTRY) + """
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, country) AS INT) AS rank, * FROM rc
ORDER BY fraud_rate DESC, country LIMIT 10"""

COMBINED_SUMMARY_SQL = _with(_P, _C) + """
SELECT (SELECT count(*) FROM p) + (SELECT count(*) FROM c) AS total_records,
  (SELECT count(*) FROM p WHERE class = 1) + (SELECT count(*) FROM c WHERE Class = 1) AS total_fraud,
  ((SELECT count(*) FROM p WHERE class = 1) + (SELECT count(*) FROM c WHERE Class = 1))
    / ((SELECT count(*) FROM p) + (SELECT count(*) FROM c)) AS overall_fraud_rate,
  (SELECT count(*) FROM p WHERE class = 1) / (SELECT count(*) FROM p) AS fraud_txn_rate,
  (SELECT count(*) FROM c WHERE Class = 1) / (SELECT count(*) FROM c) AS card_txn_rate"""

AMOUNT_ECDF_SQL = _with(_P, """v AS (SELECT class, purchase_value, count(*) AS n FROM p
    WHERE purchase_value IS NOT NULL GROUP BY 1, 2)""") + """
SELECT class, purchase_value,
  sum(n) OVER (PARTITION BY class ORDER BY purchase_value) / sum(n) OVER (PARTITION BY class) AS cumulative_share
FROM v"""


def _more_sql():
    from riskwise.plans.preparation import PREPARED_CTE_SQL
    flagship = f"""WITH {PREPARED_CTE_SQL},
rc AS (SELECT country, count(*) AS total_transactions, count(*) FILTER (WHERE class = 1) AS fraud_count,
        count(*) FILTER (WHERE class = 1) * 100.0 / count(*) AS fraud_rate
      FROM prepared WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, country) AS INT) AS rank, country,
  total_transactions, fraud_count, fraud_rate FROM rc ORDER BY fraud_rate DESC, country LIMIT 10"""
    band = """SELECT card_txn_id, Amount, CASE WHEN Amount > 0 AND Amount <= 10 THEN 'Very Low'
      WHEN Amount > 10 AND Amount <= 50 THEN 'Low' WHEN Amount > 50 AND Amount <= 100 THEN 'Medium'
      WHEN Amount > 100 AND Amount <= 500 THEN 'High' WHEN Amount > 500 AND Amount <= 1000 THEN 'Very High'
      WHEN Amount > 1000 THEN 'Extreme' END AS amount_category FROM card_txn"""
    tc = "tc AS (" + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS column, {_corr_sql(x, 'Class')} AS r FROM c" for x in _card_cols()) + ")"
    top = _with(_C, tc) + """
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY r DESC, "column") AS INT) AS rank, "column", r
FROM tc WHERE r IS NOT NULL QUALIFY rank <= 10
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY r ASC, "column") AS INT) AS rank, "column", r
FROM tc WHERE r IS NOT NULL QUALIFY rank <= 10"""
    findings = _with(_C, tc) + """,
im AS (SELECT min(n) / max(n) AS v FROM (SELECT count(*) AS n FROM c GROUP BY Class)),
gp AS (SELECT avg(Amount) FILTER (WHERE Class = 1) - avg(Amount) FILTER (WHERE Class = 0) AS v FROM c)
SELECT 'imbalance' AS finding, 'Class' AS subject, v AS value,
  CASE WHEN v < 0.1 THEN 'severe' WHEN v < 0.3 THEN 'moderate' ELSE 'balanced' END AS level FROM im
UNION ALL SELECT 'amount_gap', 'Amount', v, CASE WHEN v > 0 THEN 'higher' WHEN v < 0 THEN 'lower' ELSE 'equal' END FROM gp
UNION ALL SELECT 'strong_correlation', "column", r, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END
FROM tc WHERE abs(r) > 0.3"""
    return flagship, band, top, findings


COUNTRY_FRAUD_RANKING_SQL, AMOUNT_BAND_SQL, TOP_CORRELATIONS_SQL, INSIGHT_FINDINGS_SQL = _more_sql()
