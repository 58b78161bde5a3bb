"""Scoring and evaluation jobs over a stored tree-ensemble model version.

The model comes from the ``model_nodes`` table of the data folder (or from the
model store for freshly trained models); the rows are the version's feature table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.expressions import utc_day
from cabinlens.operators import evaluate, trees
from cabinlens.operators.calibrate import check_steps, fit_steps
from cabinlens.operators.drift import drift
from cabinlens.operators.responses import overlap
from cabinlens.operators.train import score_with
from cabinlens.plans.survey import dated_features, version_rows
from cabinlens.session import work_path
from cabinlens.sources import stores
from cabinlens.sources.tables import read_table


def ensemble_of(spark: SparkSession, data_dir: str, version: str) -> trees.Ensemble:
    """The stored ensemble of a model version from the data folder's model table."""
    label = presets.model_version(version).label
    return trees.load_ensemble(read_table(spark, data_dir, "model_nodes"), label)


def scored_rows(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                splits=presets.SPLITS, ensemble: trees.Ensemble | None = None) -> DataFrame:
    """split, id, satisfied, log_odds, probability, prediction for every feature-table row."""
    ensemble = ensemble or ensemble_of(spark, data_dir, version)
    rows = version_rows(spark, data_dir, version, splits)
    keep = ["split", "id", presets.TARGET]
    return trees.score(rows, ensemble, keep)


def score_survey(spark: SparkSession, data_dir: str,
                 version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Score every survey row of both splits with a stored model version."""
    return scored_rows(spark, data_dir, version)


def classification_report(spark: SparkSession, data_dir: str,
                          version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per split."""
    return evaluate.classification_report(scored_rows(spark, data_dir, version))


def roc_auc(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Exact ROC AUC per split."""
    return evaluate.roc_auc(scored_rows(spark, data_dir, version))


def confusion_matrix(spark: SparkSession, data_dir: str,
                     version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Actual x predicted counts with percentages per split."""
    return evaluate.confusion_matrix(scored_rows(spark, data_dir, version))


def roc_curve(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """False- and true-positive rates at every probability threshold per split."""
    return evaluate.roc_curve(scored_rows(spark, data_dir, version))


def split_report(spark: SparkSession, data_dir: str,
                 version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """The 'Test' and 'Train' report rows of a stored model version."""
    return evaluate.split_report(scored_rows(spark, data_dir, version))


def load_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hyperparameters of every model version: the latest save wins."""
    return stores.latest_params(read_table(spark, data_dir, "stored_params"))


def evaluate_job(spark: SparkSession, data_dir: str, versions=None,
                 store_root: str | None = None, trained: bool = False) -> DataFrame:
    """Score the test split with each stored model version and store its metrics.

    Models come from the data folder's model table, or with ``trained`` from the store,
    where ``train_job`` left them.  ``versions`` defaults to every version there; a named
    version that has no stored trees is an error.  All versions are scored in one
    plan (one scan of the test split per version, unioned), reported with one
    grouped aggregation, and written with one partitioned write that replaces
    exactly the written versions' metrics.
    """
    store_root = store_root or work_path(spark, "store")
    nodes = stores.load_models(spark, store_root) if trained else read_table(spark, data_dir, "model_nodes")
    if versions is None:
        versions = sorted(r[0] for r in nodes.select("model_version").distinct().collect())
    labels = [presets.model_version(v).label for v in versions]
    scored = None
    for label in labels:
        ensemble = trees.load_ensemble(nodes, label)
        rows = version_rows(spark, data_dir, label, ("test",))
        one = score_with(ensemble, rows, ["split", "id", presets.TARGET]) \
            .withColumn("model_version", F.lit(label))
        scored = one if scored is None else scored.unionByName(one)
    metrics = evaluate.full_report(scored, group="model_version").select(
        "accuracy", "precision", "recall", "f1_score", "auc", "support", "model_version")
    metrics.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("model_version").json(os.path.join(store_root, "metrics"))
    return stores.load_metrics(spark, store_root).where(F.col("model_version").isin(labels))


def test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model version, how many test rows repeat inputs seen in training, and its accuracy on them."""
    found = []
    for label, mv in presets.MODEL_VERSIONS.items():
        learned = version_rows(spark, data_dir, label, ("train",))
        test = trees.score(version_rows(spark, data_dir, label, ("test",)), ensemble_of(spark, data_dir, label), [*mv.inputs, presets.TARGET])
        found.append(overlap(learned, test, mv.inputs, presets.TARGET, repeated=mv.countable).select(F.lit(label).alias("model_version"), "*"))
    return reduce(DataFrame.unionByName, found)


PASSENGER_GROUPS = ["gender", "is_loyal_customer", "is_personal_travel", "class"]


def error_slices(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Accuracy of a stored model on the test rows of every combination of passenger groups."""
    rows = dated_features(spark, data_dir, version, ("test",), PASSENGER_GROUPS)
    return evaluate.slices(trees.score(rows, ensemble_of(spark, data_dir, version), [*PASSENGER_GROUPS, presets.TARGET]), PASSENGER_GROUPS)


def input_drift(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """How far each model input of a month's test rows lies from the training rows."""
    inputs = presets.model_version(version).inputs
    month = F.trunc(utc_day("submitted_at"), "month").alias("month")
    test = dated_features(spark, data_dir, version, ("test",), ["submitted_at"]).select(month, *inputs)
    return drift(test, version_rows(spark, data_dir, version, ("train",)), "month", inputs)


def calibrate_model(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION, store_root: str | None = None) -> DataFrame:
    """Correct a stored model's probabilities to the satisfied share of training rows, and check this on the test split.

    The correction is kept in the store per model version and replaces an earlier one.
    """
    store_root = store_root or work_path(spark, "store")
    label = presets.model_version(version).label
    counts = scored_rows(spark, data_dir, version).groupBy("split", "probability").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(presets.TARGET) == 1).alias("positive")).persist()
    try:
        steps = fit_steps(counts.where("split = 'train'"))
        stores.save_calibration(check_steps(steps, counts.where("split = 'test'")), store_root, label)
    finally:
        counts.unpersist()
    return stores.load_calibration(spark, store_root, label)
