"""Encoding, training, tuning and experiment jobs over a data folder.

Fits run on Spark ML over all training rows; several fits (folds, trials) run as
concurrent Spark jobs.  Fitted models are exported as node rows and stored per
model version under the shared work folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cabinlens import presets
from cabinlens.functions.expressions import utc_day
from cabinlens.operators import boosting, evaluate, sampling, train, trees
from cabinlens.operators.encode import fit_encoder, fit_scaler, mark_unknown, one_hot_layout
from cabinlens.plans.survey import dated_features, version_rows
from cabinlens.session import work_path
from cabinlens.sources import stores
from cabinlens.sources.tables import MODEL_NODES_SCHEMA, read_table

REPORT_COLUMNS = ["report_row", "accuracy", "precision", "recall", "f1_score", "auc", "support"]
_TRIALS_SCHEMA = ("trial bigint, n_estimators bigint, max_depth bigint, learning_rate double, "
                  "num_leaves bigint, min_child_samples bigint, cv_auc double")


def _store(spark: SparkSession) -> str:
    return work_path(spark, "store")


def _work(spark: SparkSession) -> str:
    return work_path(spark, "work")


def standard_scale(spark: SparkSession, data_dir: str,
                   version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Numeric inputs z-scored with training-split statistics, for both splits."""
    mv = presets.model_version(version)
    rows = version_rows(spark, data_dir, mv.label)
    scaler = fit_scaler(rows.where(F.col("split") == "train"), mv.numeric_inputs)
    return rows.select("split", "id", *[scaler.column(c).alias(c) for c in mv.numeric_inputs])


def one_hot_encode(spark: SparkSession, data_dir: str, version: str = "v1.0") -> DataFrame:
    """The one-hot layout of the categorical inputs, fitted on the training split."""
    mv = presets.model_version(version)
    rows = version_rows(spark, data_dir, mv.label, ("train",))
    return one_hot_layout(rows, mv.categorical_inputs)


def encode_features(spark: SparkSession, data_dir: str,
                    version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Encoded model input per row of both splits (array of doubles) with display names."""
    mv = presets.model_version(version)
    rows = version_rows(spark, data_dir, mv.label)
    encoder = fit_encoder(rows.where(F.col("split") == "train"), mv.numeric_inputs,
                          mv.categorical_inputs, list(mv.passthrough))
    return encoder.encode(rows, ["split", "id", presets.TARGET])


def current_params(spark: SparkSession, data_dir: str, version: str) -> train.Params:
    """The latest stored hyperparameters of a version (an absent version is an error)."""
    mv = presets.model_version(version)
    return _params_of(stores.latest_params(read_table(spark, data_dir, "stored_params")), mv.label)


def _params_of(stored: DataFrame, label: str) -> train.Params:
    row = stored.where(F.col("model_version") == label).first()
    if row is None:
        raise ValueError(f"no stored hyperparameters for model version {label}")
    return train.Params(row["n_estimators"], row["max_depth"], row["learning_rate"],
                        row["num_leaves"], row["min_child_samples"])


def fit_version(spark: SparkSession, data_dir: str, version: str,
                params: train.Params | None = None, rows: DataFrame | None = None) -> train.FittedModel:
    """Fit a version on all its training rows (stored parameters by default)."""
    mv = presets.model_version(version)
    params = params or current_params(spark, data_dir, mv.label)
    rows = rows if rows is not None else version_rows(spark, data_dir, mv.label, ("train",))
    return train.fit_version(rows, mv.label, params, _work(spark))


def train_classifier(spark: SparkSession, data_dir: str,
                     version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Fit a version with its stored hyperparameters; the ensemble as node rows."""
    return fit_version(spark, data_dir, version).nodes_frame(spark)


def _folded(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """Training rows with their folds, counted where many are equal."""
    rows = version_rows(spark, data_dir, version, ("train",))
    folded = sampling.stratified_folds(rows, presets.N_FOLDS, presets.TARGET, presets.KEY)
    return train.count_equal(folded, version, ["split", "fold", presets.TARGET]).persist(StorageLevel.MEMORY_AND_DISK)


def cross_validate(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                   params: train.Params | None = None) -> DataFrame:
    """Held-out ROC AUC per stratified fold, refitting encoder and classifier per fold,
    plus a row with fold NULL holding the mean."""
    mv = presets.model_version(version)
    params = params or current_params(spark, data_dir, mv.label)
    folded = _folded(spark, data_dir, mv.label)
    try:
        folds = train.cross_validate(folded, mv.label, params, _work(spark), presets.N_FOLDS, weight="n_rows")
    finally:
        folded.unpersist()
    aucs = [a for *_, a in folds if a is not None]
    rows = [(f, tr, te, a) for f, tr, te, a in folds]
    rows.append((None, None, None, sum(aucs) / len(aucs) if aucs else None))
    return spark.createDataFrame(rows, "fold bigint, train_rows bigint, test_rows bigint, auc double")


def _trials(spark: SparkSession, data_dir: str, version: str, n_trials: int, seed: int):
    folded = _folded(spark, data_dir, version)
    try:
        return train.tune(folded, version, n_trials, seed, presets.N_FOLDS, weight="n_rows")
    finally:
        folded.unpersist()


def _trials_frame(spark: SparkSession, trials) -> DataFrame:
    return spark.createDataFrame([(t, *p.as_row(), auc) for t, p, auc in trials], _TRIALS_SCHEMA)


def tune_hyperparams(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                     n_trials: int = presets.N_TRIALS, seed: int = presets.SEARCH_SEED) -> DataFrame:
    """Seeded search over the version's space, each trial scored by cross-validated AUC."""
    mv = presets.model_version(version)
    return _trials_frame(spark, _trials(spark, data_dir, mv.label, n_trials, seed))


def _report(scored: DataFrame, names: dict[str, str], label: str = presets.TARGET) -> DataFrame:
    return evaluate.split_report(scored, names, label=label)


def _fit_report(learned: DataFrame, test: DataFrame, version: str, params: train.Params, names: dict[str, str]) -> DataFrame:
    """Report rows of a model fitted on `learned`, over it and `test`; both are rows of `train.count_equal`."""
    model = train.fit_counted(learned, version, params, weight="n_rows")
    scored = [train.score_with(model, rows, ["split", presets.TARGET, "n_rows"]) for rows in (learned, test)]
    # Two report rows: materialise them before the counted rows are released.
    report = evaluate.split_report(scored[0].unionByName(scored[1]), names, weight="n_rows").collect()
    return learned.sparkSession.createDataFrame(report, _REPORT_SCHEMA)


def shuffled_rows(spark: SparkSession, data_dir: str, version: str,
                  seed: int = presets.SHUFFLE_SEED) -> DataFrame:
    """Training rows of a version with the label randomly permuted."""
    rows = version_rows(spark, data_dir, version, ("train",))
    return sampling.permute_column(rows, presets.TARGET, seed)


def encodable_test_rows(spark: SparkSession, data_dir: str, version: str, store_root: str | None = None) -> DataFrame:
    """The test rows of a version whose categories all occur in its training rows.

    A model can't score the others. They are written to the store's table `set_aside`, which holds
    those of the latest run per version.
    """
    mv = presets.model_version(version)
    test = version_rows(spark, data_dir, mv.label, ("test",))
    if not mv.categorical_inputs:
        return test
    marked = mark_unknown(test, version_rows(spark, data_dir, mv.label, ("train",)), mv.categorical_inputs)
    stores.save_set_aside(marked.where("unknown").drop("unknown"), store_root or _store(spark), mv.label)
    return marked.where("not unknown").drop("unknown")


def shuffled_report(spark: SparkSession, data_dir: str, version: str, params: train.Params,
                    test: DataFrame | None = None) -> DataFrame:
    """'Test (shuffle)' and 'Train (shuffle)' rows of a model refitted on permuted labels.

    The training rows are scored against the permuted labels, the test rows against
    their true labels.  `test` holds test rows of `train.count_equal`.
    """
    keep = ["split", presets.TARGET]
    permuted = train.count_equal(shuffled_rows(spark, data_dir, version), version, keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test = test if test is not None else train.count_equal(encodable_test_rows(spark, data_dir, version), version, keep)
        return _fit_report(permuted, test, version, params, {"test": "Test (shuffle)", "train": "Train (shuffle)"})
    finally:
        permuted.unpersist()


_REPORT_SCHEMA = T.StructType([
    T.StructField("report_row", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()), T.StructField("auc", T.DoubleType()),
    T.StructField("support", T.LongType()),
])


def shuffled_control(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                     params: train.Params | None = None) -> DataFrame:
    """Scores of a model refitted on permuted training labels ('Test (shuffle)', 'Train (shuffle)')."""
    mv = presets.model_version(version)
    params = params or current_params(spark, data_dir, mv.label)
    return shuffled_report(spark, data_dir, mv.label, params)


def _round(df: DataFrame, digits: int = 3) -> DataFrame:
    return df.select("report_row", *[F.bround(c, digits).alias(c) for c in
                                     ("accuracy", "precision", "recall", "f1_score", "auc")], "support")


def experiment(spark: SparkSession, data_dir: str, version: str, n_trials: int = presets.N_TRIALS,
               seed: int = presets.SEARCH_SEED) -> DataFrame:
    """Tune, refit the best trial on all training rows, report plain and shuffled scores.

    The search, the refit and the reports share the counted training rows.
    """
    mv = presets.model_version(version)
    learned = _folded(spark, data_dir, mv.label)
    test = train.count_equal(encodable_test_rows(spark, data_dir, mv.label), mv.label, ["split", presets.TARGET])
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, params, _ = train.best_trial(train.tune(learned, mv.label, n_trials, seed, presets.N_FOLDS, weight="n_rows"))
        with ThreadPoolExecutor(max_workers=2) as pool:  # each fit is one long task
            plain = pool.submit(_fit_report, learned, test, mv.label, params, {"test": "Test", "train": "Train"})
            shuffled = pool.submit(shuffled_report, spark, data_dir, mv.label, params, test)
            return _round(plain.result().unionByName(shuffled.result()))
    finally:
        learned.unpersist()
        test.unpersist()


def run_experiment(spark: SparkSession, data_dir: str,
                   version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """The notebook experiment of a version: four rounded report rows."""
    return experiment(spark, data_dir, version)


def version_comparison(spark: SparkSession, data_dir: str, n_trials: int = presets.N_TRIALS) -> DataFrame:
    """The experiment of all five model versions, stacked and tagged with the version.

    Test rows that a version can't encode are left out of its test reports and kept in the
    store's table `set_aside`.  The versions' experiments run side by side.
    """
    def one(label: str) -> DataFrame:
        return experiment(spark, data_dir, label, n_trials).select(F.lit(label).alias("model_version"), "*")

    with ThreadPoolExecutor(max_workers=len(presets.MODEL_VERSIONS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, presets.MODEL_VERSIONS))


def tune_job(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
             n_trials: int = presets.N_TRIALS, store_root: str | None = None) -> DataFrame:
    """Search hyperparameters for a version and store the best set as its current one."""
    mv = presets.model_version(version)
    store_root = store_root or _store(spark)
    trials = _trials(spark, data_dir, mv.label, n_trials, presets.SEARCH_SEED)
    _, params, auc = train.best_trial(trials)
    saved = spark.createDataFrame(
        [(mv.label, *params.as_row(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "model_version string, n_estimators bigint, max_depth bigint, learning_rate double, "
        "num_leaves bigint, min_child_samples bigint, saved_at timestamp")
    stores.save_params(saved, store_root, mv.label)
    back = stores.load_params(spark, store_root, mv.label).first()
    return spark.createDataFrame(
        [(mv.label, back["n_estimators"], back["max_depth"], back["learning_rate"], back["num_leaves"],
          back["min_child_samples"], auc, len(trials))],
        "model_version string, n_estimators bigint, max_depth bigint, learning_rate double, "
        "num_leaves bigint, min_child_samples bigint, cv_auc double, trials bigint")


def train_job(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
              store_root: str | None = None, tuned: bool = False) -> DataFrame:
    """Fit a version from its current stored parameters and store the model (node rows).

    Parameters come from the data folder's table, or with ``tuned`` from the store, where
    ``tune_job`` left them.
    """
    mv = presets.model_version(version)
    store_root = store_root or _store(spark)
    params = _params_of(stores.load_params(spark, store_root), mv.label) if tuned else None
    model = fit_version(spark, data_dir, mv.label, params)
    stores.save_model(model.nodes_frame(spark), store_root, mv.label)
    return stores.load_model(spark, store_root, mv.label)


def retrain_and_evaluate(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                         n_trials: int = presets.N_TRIALS, store_root: str | None = None) -> DataFrame:
    """Search, train and evaluate a version, each stage from what the last one stored.

    A run keeps its parameters, model and metrics in a folder of its own.  They become the
    version's current ones together, after the last stage; a run that fails changes nothing.
    """
    mv = presets.model_version(version)
    store_root = store_root or _store(spark)
    run = uuid.uuid4().hex
    folder = os.path.join(store_root, "runs", run)
    searched = tune_job(spark, data_dir, mv.label, n_trials, folder)
    train_job(spark, data_dir, mv.label, folder, tuned=True)
    ensemble = trees.load_ensemble(stores.load_model(spark, folder, mv.label), mv.label)
    scored = train.score_with(ensemble, encodable_test_rows(spark, data_dir, mv.label, folder), ["split", presets.TARGET])
    metrics = _report(scored, {"test": "Test"}).withColumnRenamed("report_row", "model_version")
    stores.save_metrics(metrics, folder, mv.label)
    stores.publish_run(spark, store_root, mv.label, run)
    stored = stores.load_metrics(spark, stores.current_run(spark, store_root, mv.label))
    return searched.join(stored, "model_version")


def input_ablation(spark: SparkSession, data_dir: str, version: str = "v2.1") -> DataFrame:
    """Test AUC of a version refitted without each of its inputs, from one set of counted rows.

    Test rows with equal inputs and labels are counted, too, and scored once per model.
    """
    mv = presets.model_version(version)
    numbers, names = train.as_numbers(version_rows(spark, data_dir, mv.label, ("train",)), mv.label, [presets.TARGET])
    dropped = ["none", *mv.inputs]
    left_out = [[column for column, name in names.items() if name == d or name.startswith(f"{d} (")] for d in dropped]
    counts = boosting.count_rows(numbers, list(names), presets.TARGET)
    settings = current_params(spark, data_dir, mv.label).boosting()
    nodes = boosting.fit_without(counts, list(names), presets.TARGET, settings, left_out).collect()
    test = encodable_test_rows(spark, data_dir, mv.label).groupBy(*mv.inputs, presets.TARGET).agg(F.count(F.lit(1)).alias("n_rows"))
    scored = []
    for k, d in enumerate(dropped):
        own = [(d, r.tree_id, r.node_id, names.get(r.feature), *r[4:]) for r in nodes if r.variant == k]
        ensemble = trees.load_ensemble(spark.createDataFrame(own, MODEL_NODES_SCHEMA), d)
        scored.append(train.score_with(ensemble, test, [presets.TARGET, "n_rows"]).withColumn("dropped_input", F.lit(d)))
    auc = {r.dropped_input: r.auc for r in evaluate.roc_auc(reduce(DataFrame.unionByName, scored), "dropped_input", weight="n_rows").collect()}
    return spark.createDataFrame([(d, len(mv.inputs) - (d != "none"), auc[d], auc["none"] - auc[d]) for d in dropped],
                                 "dropped_input string, inputs bigint, auc double, auc_loss double")


def backtest_by_quarter(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Per quarter, a model that learned only from what had landed before it, scored on the responses submitted in it."""
    mv = presets.model_version(version)
    params = current_params(spark, data_dir, mv.label)
    learned, test = (dated_features(spark, data_dir, mv.label, (s,)) for s in ("train", "test"))
    test = test.withColumn("quarter_start", F.trunc(utc_day("submitted_at"), "quarter"))
    first = learned.agg(F.min(utc_day("loaded_at")).alias("day")).first()["day"]
    quarters = sorted(r[0] for r in test.select("quarter_start").distinct().collect() if first and first < r[0])

    def one(start: dt.date) -> DataFrame:
        before = learned.where(utc_day("loaded_at") < F.lit(start))
        model = train.fit_counted(before, mv.label, params)
        known = mark_unknown(test.where(F.col("quarter_start") == F.lit(start)), before, mv.categorical_inputs).where("not unknown")
        report = evaluate.full_report(train.score_with(model, known, ["quarter_start", presets.TARGET]), "quarter_start")
        shares = known.groupBy("quarter_start").agg(F.avg(presets.TARGET).alias("satisfied_share"))
        return report.join(shares, "quarter_start").select("quarter_start", F.lit(before.count()).alias("train_rows"), F.col("support").alias("test_rows"),
                                                           "satisfied_share", "accuracy", "auc")

    with ThreadPoolExecutor(max_workers=4) as pool:
        found = [r for df in pool.map(lambda q: one(q).collect(), quarters) for r in df]
    return spark.createDataFrame(found, "quarter_start date, train_rows long, test_rows long, satisfied_share double, accuracy double, auc double")
