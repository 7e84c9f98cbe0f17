"""Monthly monitoring of deployed models: detection quality and score drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators.metrics import average_precision, pr_curve
from riskwise.operators.ordering import prefix_sums
from riskwise.session import cut_lineage


def monitor_models(scored: DataFrame) -> DataFrame:
    """One row per model and month of ``scored`` (``model_name``, ``month``, ``label``,
    ``score``): volumes, mean score, average precision (null without fraud) and
    ``score_shift``.

    The shift is the largest gap between the month's cumulative score distribution and
    that of the model's first month.  Both are running counts over distinct scores."""
    # month first, at a fixed width, so that the pair can be taken apart again
    scores = scored.select(F.concat_ws(" ", "month", "model_name").alias("series"), "model_name", "month", "label", "score")
    counts = cut_lineage(scores.groupBy("series", "model_name", "month", "score").agg(
        F.count(F.lit(1)).alias("_own"), F.count_if(F.col("label") == 1).alias("_fraud")), "monthly_scores")
    months = cut_lineage(counts.groupBy("series", "model_name", "month").agg(
        F.sum("_own").alias("scored_rows"), F.sum("_fraud").alias("fraud_rows"),
        (F.sum(F.col("score") * F.col("_own")) / F.sum("_own")).alias("mean_score")), "months")
    first = months.groupBy("model_name").agg(F.min_by(F.struct("month", "scored_rows"), "month").alias("_base")).select(
        "model_name", F.col("_base.month").alias("_month"), F.col("_base.scored_rows").alias("_base_rows"))
    base = counts.join(F.broadcast(first), "model_name").where("month = _month").select(
        "model_name", "score", F.col("_own").alias("_first"))
    # the first month's scores once for each month that is compared with it
    compared = months.select("series", "model_name").join(base, "model_name").select(
        "series", "score", F.lit(0).cast("bigint").alias("_own"), "_first")
    both = (counts.select("series", "score", "_own", F.lit(0).cast("bigint").alias("_first")).unionByName(compared)
            .groupBy("series", "score").agg(F.sum("_own").alias("_own"), F.sum("_first").alias("_first")))
    running = prefix_sums(both, ["series"], ["score"], {"_own": "_own_up_to", "_first": "_first_up_to"}, small_groups=True)
    sizes = months.join(first, "model_name").select("series", "scored_rows", "_base_rows")
    shift = running.join(F.broadcast(sizes), "series").groupBy("series").agg(
        F.max(F.abs(F.col("_own_up_to") / F.col("scored_rows") - F.col("_first_up_to") / F.col("_base_rows")))
        .alias("score_shift"))
    precision = average_precision(pr_curve(scores, model="series"), model="series")
    return months.join(shift, "series").join(precision, "series", "left").select(
        "model_name", "month", "scored_rows", "fraud_rows", "mean_score", "average_precision", "score_shift")


# Reference SQL: the shift compares both distributions at every score of the model.
MONITOR_MODELS_SQL = """
WITH s AS (SELECT DISTINCT l.score_id, l.model_name, l.score, strftime(l.scored_at, '%Y-%m') AS month, f.class AS label
  FROM score_log l JOIN (SELECT DISTINCT txn_id, class FROM fraud_txn) f USING (txn_id) WHERE l.score IS NOT NULL),
t AS (SELECT model_name, month, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, avg(score) AS mean_score
  FROM s GROUP BY ALL),
ps AS (SELECT model_name, month, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos FROM s GROUP BY ALL),
pr AS (SELECT model_name, month, pos, sum(pos) OVER w AS cp, sum(n) OVER w AS cn FROM ps
  WINDOW w AS (PARTITION BY model_name, month ORDER BY score DESC)),
ap AS (SELECT model_name, month, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) END AS average_precision
  FROM pr GROUP BY ALL),
grid AS (SELECT DISTINCT model_name, score AS cut FROM s),
cdf AS (SELECT g.model_name, g.cut, t.month,
    (SELECT coalesce(sum(n), 0) FROM ps WHERE ps.model_name = g.model_name AND ps.month = t.month AND ps.score <= g.cut) / t.n AS share
  FROM grid g JOIN t USING (model_name)),
base AS (SELECT model_name, cut, share FROM cdf
  WHERE month = (SELECT min(month) FROM t WHERE t.model_name = cdf.model_name)),
shift AS (SELECT c.model_name, c.month, max(abs(c.share - b.share)) AS score_shift
  FROM cdf c JOIN base b USING (model_name, cut) GROUP BY ALL)
SELECT model_name, month, n, pos, mean_score, average_precision, score_shift
FROM t JOIN ap USING (model_name, month) JOIN shift USING (model_name, month)"""
