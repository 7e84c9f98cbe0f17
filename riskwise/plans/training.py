"""Training pipelines: card and purchase models, rebalanced training sets.

Card models train on prepared cards split 80/20 by class (seed 42).  The
purchase pipeline types, splits, encodes and rebalances engineered purchases,
and trains, evaluates and selects between the two classifiers.  Fitted models
are saved below the session's checkpoint folder and reused within a run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskwise.functions.sql import ident
from riskwise.operators import encoding as E
from riskwise.operators import metrics as M
from riskwise.operators import models as ML
from riskwise.operators.cleaning import fit_medians, impute_median
from riskwise.operators.resampling import rebalance
from riskwise.operators.sampling import stratified_split
from riskwise.plans.features import engineer_features
from riskwise.session import checkpoint_root, cut_lineage, new_output_dir, path_exists
from riskwise.sources.schemas import CARD_FEATURES

_MODEL_CACHE: dict[tuple, str] = {}


# ---------------------------------------------------------------- cards

def card_vectors(cards: DataFrame) -> DataFrame:
    """(id, vec, Class) with missing components filled by exact medians."""
    filled = impute_median(cards, CARD_FEATURES, fit_medians(cards, CARD_FEATURES))
    return filled.selectExpr("card_txn_id AS id",
                             "array(" + ", ".join(ident(c) for c in CARD_FEATURES) + ") AS vec", "Class")


def vectors_to_cards(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Back to the card layout.  Original rows are the stored cards, missing values
    included; synthetic rows have a NULL card_txn_id."""
    df = cut_lineage(df, "resampled")
    originals = cards.join(df.where("NOT synthetic").select(F.col("id").alias("card_txn_id")),
                           "card_txn_id", "left_semi")
    layout = [*map(ident, CARD_FEATURES), "CAST(Class AS INT) AS Class"]
    return originals.selectExpr("card_txn_id", "false AS synthetic", *layout).unionByName(
        df.where("synthetic").selectExpr("CAST(NULL AS BIGINT) AS card_txn_id", "synthetic",
                                         *[f"vec[{i}] AS {ident(c)}" for i, c in enumerate(CARD_FEATURES)],
                                         "CAST(Class AS INT) AS Class"))


def card_split(cards: DataFrame) -> DataFrame:
    """Prepared cards with split 'train' / 'test' (20% test, seed 42), stored."""
    return cut_lineage(stratified_split(cards, "Class", "card_txn_id", 0.2, 42))


def card_model(spark: SparkSession, split: DataFrame, kind: str, key: tuple) -> ML.FraudModel:
    """Train (or reuse from this run) a card model and persist it."""
    cache_key = (*key, kind, checkpoint_root(spark))
    if cache_key in _MODEL_CACHE and path_exists(spark, _MODEL_CACHE[cache_key]):
        return ML.FraudModel.load(spark, _MODEL_CACHE[cache_key])
    model = ML.train(split.where(F.col("split") == "train"), CARD_FEATURES, "Class", kind)
    path = new_output_dir(spark, f"card_{kind}")
    model.save(path)
    _MODEL_CACHE[cache_key] = path
    return model


# ---------------------------------------------------------------- purchases

INTERVAL_OR_ID = {"txn_id", "user_id", "class"}


def purchase_feature_columns(engineered: DataFrame) -> list[str]:
    """Numeric model inputs: every numeric column but ids and the label."""
    return [f.name for f in engineered.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in INTERVAL_OR_ID]


@dataclass
class Selection:
    results: DataFrame
    best: ML.FraudModel
    best_path: str
    test_path: str


def evaluate(model: ML.FraudModel, test: DataFrame) -> DataFrame:
    """The model's confusion counts, F1 and average precision on labelled purchases."""
    # stored, as the measures read the scores several times
    scored = cut_lineage(model.score(test, ["class"]).select(
        F.lit(model.name).alias("model"), F.col("class").alias("label"), "score"), "test_scores")
    precision = M.average_precision(M.pr_curve(scored, model="model"), model="model")
    return M.f1_from_counts(M.confusion_matrix(scored, model="model")).join(precision, "model", "left")


def train_and_select(spark: SparkSession, engineered: DataFrame) -> Selection:
    """Split engineered purchases, train both weighted models, evaluate them on
    the held-out split, save the test split and the best model."""
    features = purchase_feature_columns(engineered)
    split = cut_lineage(stratified_split(engineered, "class", "txn_id", 0.2, 42))
    train = split.where(F.col("split") == "train")
    test_path = new_output_dir(spark, "purchase_test_split")
    split.where(F.col("split") == "test").write.parquet(test_path)
    test = spark.read.parquet(test_path)
    medians = fit_medians(train, features)
    models = {kind: ML.train(train, features, "class", kind, medians=medians) for kind in (ML.LOGISTIC, ML.FOREST)}
    table = reduce(DataFrame.unionByName, [evaluate(model, test) for model in models.values()])
    board = M.leaderboard(table.select("model", "tn", "fp", "fn", "tp"),
                          table.select("model", "average_precision"),
                          model="model", order_hint=ML.MODEL_ORDER)
    rows = board.collect()
    best_kind = next(r["model"] for r in rows if r["is_best"])
    best_path = new_output_dir(spark, "best_model")
    models[best_kind].save(best_path)
    out = spark.createDataFrame(
        [(r["model"], r["tn"], r["fp"], r["fn"], r["tp"], float(r["f1"]),
          None if r["average_precision"] is None else float(r["average_precision"]), r["is_best"])
         for r in rows],
        "model string, tn bigint, fp bigint, fn bigint, tp bigint, f1 double, "
        "average_precision double, is_best boolean")
    return Selection(out, models[best_kind], best_path, test_path)


def validate_over_time(spark: SparkSession, purchases: DataFrame) -> DataFrame:
    """How both models would have done in use: for each quarter but the first, they are
    trained on all earlier quarters and tested on it.

    Per-user features draw only on the training quarters, so that no row knows the
    future; users without an earlier purchase get the training medians.  Purchases
    without a time are left out.  One row per (test_quarter, model); the measures are
    NULL where the training rows hold a single class."""
    quarter = F.concat_ws("-Q", F.year("purchase_time"), F.quarter("purchase_time"))
    rows = cut_lineage(purchases.where("purchase_time IS NOT NULL").withColumn("_quarter", quarter), "by_quarter")
    results = []
    for tested in sorted(r[0] for r in rows.select("_quarter").distinct().collect())[1:]:
        known = F.col("_quarter") < tested
        fold = cut_lineage(engineer_features(rows.where(F.col("_quarter") <= tested), known), "fold")
        train, test = fold.where(known), fold.where(~known)
        sizes = {(r["known"], r["class"]): r["count"]
                 for r in fold.groupBy(known.alias("known"), "class").count().collect()}
        counts = [sum(n for (early, _), n in sizes.items() if early == side) for side in (True, False)]
        single = len([label for early, label in sizes if early]) < 2
        features = purchase_feature_columns(fold)
        medians = None if single else fit_medians(train, features)
        for kind in (ML.LOGISTIC, ML.FOREST):
            found = None if single else evaluate(
                ML.train(train, features, "class", kind, medians=medians), test).first()
            results.append((tested, kind, *counts, sizes.get((False, 1), 0),
                            *((found["f1"], found["average_precision"]) if found else (None, None))))
    return spark.createDataFrame(results, "test_quarter string, model string, train_rows bigint, test_rows bigint, "
                                          "test_fraud bigint, f1 double, average_precision double")


@dataclass
class TrainingSet:
    train: DataFrame
    balanced: DataFrame
    test: DataFrame
    encoder: E.FeatureEncoder
    report: DataFrame


def build_training_set(spark: SparkSession, engineered: DataFrame, method: str = "smote",
                       seed: int = 42) -> TrainingSet:
    """Type, split, encode (fitted on train) and rebalance the training split."""
    split = cut_lineage(stratified_split(engineered, "class", "txn_id", 0.2, seed))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    encoder = E.FeatureEncoder.fit(train, E.feature_types(train.drop("split")))
    names = encoder.feature_names()
    # stored, as the medians read the encoded rows several times
    enc_train = cut_lineage(encoder.transform(train, ["txn_id", "class"]), "encoded_rows")
    enc_test = encoder.transform(test, ["txn_id", "class"])
    # missing encoded inputs are filled with training medians before resampling
    medians = fit_medians(enc_train, names)
    enc_train = cut_lineage(impute_median(enc_train, names, medians))
    enc_test = impute_median(enc_test, names, medians)
    vec = enc_train.selectExpr(
        "txn_id AS id", "array(" + ", ".join(f"CAST({ident(c)} AS DOUBLE)" for c in names) + ") AS vec",
        "class")
    balanced = rebalance(vec, "class", method, seed)
    balanced = cut_lineage(balanced.selectExpr(
        "CASE WHEN NOT synthetic THEN id END AS txn_id", "synthetic",
        *[f"vec[{i}] AS {ident(c)}" for i, c in enumerate(names)], "CAST(class AS INT) AS class"))
    report = transformation_report(enc_train, balanced, enc_test)
    return TrainingSet(enc_train, balanced, enc_test, encoder, report)


def transformation_report(train: DataFrame, balanced: DataFrame, test: DataFrame,
                          label: str = "class") -> DataFrame:
    """Row counts per (stage, class) for train, balanced and test sets."""
    parts = [d.select(F.lit(s).alias("stage"), F.col(label).cast("int").alias("class"))
             for s, d in (("train", train), ("balanced", balanced), ("test", test))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("stage", "class").agg(F.count(F.lit(1)).alias("row_count"))


def oversampling_report(split: DataFrame, label: str = "class", minority_class: int = 1) -> DataFrame:
    """The same report for a split that SMOTE is to balance.  SMOTE lifts the minority
    class to the size of all others, so its counts follow from those of the training
    rows and no synthetic row has to be made."""
    counts = split.groupBy(F.col("split").alias("stage"), F.col(label).cast("int").alias("class")).agg(
        F.count(F.lit(1)).alias("row_count"))
    is_minority = F.col("class") == minority_class
    others = F.sum(F.when(~is_minority, F.col("row_count")).otherwise(0)).over(Window.partitionBy("stage"))
    lifted = F.when(is_minority, F.greatest("row_count", "_others")).otherwise(F.col("row_count"))
    stages = F.when(F.col("stage") == "train", F.array(
        F.struct("stage", "row_count"), F.struct(F.lit("balanced").alias("stage"), lifted.alias("row_count")))).otherwise(
        F.array(F.struct("stage", "row_count")))
    return (counts.withColumn("_others", others).select("class", F.explode(stages).alias("_s"))
            .select("_s.stage", "class", "_s.row_count"))
