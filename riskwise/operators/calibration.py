"""Observed fraud probabilities for the scores of deployed models."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.session import cut_lineage


def calibrated_scores(scores: DataFrame, out: str) -> DataFrame:
    """For every ``model_name`` and distinct ``score``: ``scored_rows``, ``fraud_rows`` and
    ``fraud_probability``, the rising function of the score that is closest to the labels.

    ``scores`` has ``model_name``, ``score`` and ``label``.  Lines are counted by score first, so a
    curve is fitted to distinct scores.  Each model's curve is saved as an MLlib model below
    ``out``, in a folder numbered by the order of model names."""
    counted = cut_lineage(scores.groupBy("model_name", "score").agg(
        F.count("*").alias("scored_rows"), F.sum(F.col("label").cast("long")).alias("fraud_rows")), "scores")
    names = sorted(row[0] for row in counted.select("model_name").distinct().collect())
    curves = []
    for number, name in enumerate(names):
        rows = counted.where(F.col("model_name") == name).withColumn(
            "_share", F.col("fraud_rows") / F.col("scored_rows")).withColumn("_weight", F.col("scored_rows").cast("double"))
        curve = IsotonicRegression(featuresCol="score", labelCol="_share", weightCol="_weight",
                                   predictionCol="fraud_probability").fit(rows)
        curve.write().save(f"{out}/{number}")
        curves.append(curve.transform(rows))
    empty = counted.limit(0).withColumn("fraud_probability", F.lit(0.0))
    columns = ["model_name", "score", "scored_rows", "fraud_rows", "fraud_probability"]
    return reduce(DataFrame.unionByName, [curve.select(*columns) for curve in curves] or [empty])
