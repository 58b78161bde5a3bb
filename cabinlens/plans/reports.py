"""Report jobs that run many queries and write their tables as one set.

The profiling report writes the cleaned survey once and runs every profile over
that written table, so the raw files are parsed once and each profile reads only
the columns it needs.  The evaluation bundle and the final-model explanations fit
models with the stored hyperparameters and write their evaluation and explanation
tables under one folder per run.  Each job returns one row per written table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.expressions import row_mean, row_median
from cabinlens.operators import association, evaluate, histograms, profile, rates, train
from cabinlens.plans import explain as explain_jobs
from cabinlens.plans.survey import cleaned, version_rows
from cabinlens.plans.training import current_params, encodable_test_rows, fit_version, shuffled_rows
from cabinlens.session import work_path
from cabinlens.sources.tables import read_raw

_SUMMARY = "table string, variant string, model_version string, rows bigint"


def _write(df: DataFrame, out_dir: str, name: str) -> int:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every profile, histogram, association and pivot table of both splits."""
    out_dir = out_dir or work_path(spark, "reports", "eda")
    clean_path = os.path.join(out_dir, "cleaned_survey")
    cleaned(spark, data_dir).write.mode("overwrite").parquet(clean_path)
    survey = spark.read.parquet(clean_path)
    raw = read_raw(spark, data_dir)
    summary = survey.select("split", presets.TARGET,
                            row_mean(presets.RATED_COLS).alias("rating_mean"),
                            row_median(presets.RATED_COLS).alias("rating_median"))
    tables = {
        "raw_quality_report": profile.raw_quality_report(raw),
        "table_profile": profile.table_profile(survey, cols=presets.CLEANED_COLS),
        "missing_counts": profile.missing_counts(survey, cols=presets.CLEANED_COLS),
        "key_uniqueness": profile.key_uniqueness(survey.select("split", "id")),
        "string_domains": profile.string_domains(survey, ["gender", "class"]),
        "class_balance": profile.class_balance(survey.select("split", presets.TARGET)),
        "pair_correlation": profile.pair_correlation(raw, "departure_delay_in_minutes",
                                                     "arrival_delay_in_minutes"),
        "pair_density": histograms.pair_density(raw, "departure_delay_in_minutes",
                                                "arrival_delay_in_minutes"),
        "missing_context": histograms.missing_context(raw, "arrival_delay_in_minutes",
                                                      "departure_delay_in_minutes"),
        "histogram_fixed": histograms.histogram_fixed(survey, ["departure_delay", "arrival_delay"]),
        "histogram_auto": histograms.histogram_auto(survey, ["age", "flight_distance"]),
        "histogram_log": histograms.histogram_edges(survey, "arrival_delay", histograms.log_edges()),
        "level_rates": rates.level_rates(survey, presets.RATED_COLS + presets.CATEGORICAL_COLS),
        "row_score_distribution": histograms.score_distribution(summary),
        "association_matrix": association.association_matrix(survey, presets.CLEANED_COLS,
                                                             presets.CATEGORICAL_COLS),
        "pivot_counts": rates.pivot_counts(survey, "online_booking_ease", "wifi_service"),
        "pivot_mean_sem": rates.pivot_mean_sem(survey, "online_booking_ease", "wifi_service"),
        "segment_rates": rates.segment_rates(survey),
        "cohort_breakdown": rates.cohort_breakdown(
            survey, F.col("wifi_service") == 0,
            [presets.TARGET, "is_personal_travel", "class", "is_loyal_customer"]),
    }
    rows = [(name, "", "", _write(df, out_dir, name)) for name, df in tables.items()]
    return spark.createDataFrame(rows, _SUMMARY)


def _evaluation_tables(scored: DataFrame, names: dict[str, str]) -> dict[str, DataFrame]:
    named = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    tag = scored.withColumn("variant", named[F.col("split")])
    return {
        "report": evaluate.split_report(scored, names),
        "confusion_matrix": evaluate.confusion_matrix(tag, group="variant"),
        "roc_curve": evaluate.roc_curve(tag, group="variant"),
    }


def evaluation_bundle(spark: SparkSession, data_dir: str, versions=None,
                      out_dir: str | None = None) -> DataFrame:
    """Per version: report, confusion matrix and ROC curve for test and train, plain and
    with shuffled labels, plus attribution summaries of the plainly trained model."""
    out_dir = out_dir or work_path(spark, "reports", "evaluation")
    versions = list(versions or presets.MODEL_VERSIONS)

    def one(label: str) -> list[tuple]:
        mv = presets.model_version(label)
        params = current_params(spark, data_dir, label)
        train_rows = version_rows(spark, data_dir, label, ("train",))
        test_rows = encodable_test_rows(spark, data_dir, label)
        permuted = shuffled_rows(spark, data_dir, label)
        with ThreadPoolExecutor(max_workers=2) as fits:  # each is one long task
            plain, shuffled = fits.map(lambda rows: train.fit_counted(rows, label, params), (train_rows, permuted))
        keep = ["split", presets.TARGET]
        scored_plain = train.score_with(plain, train_rows.unionByName(test_rows), keep)
        scored_shuffled = train.score_with(shuffled, permuted, keep).unionByName(
            train.score_with(shuffled, test_rows, keep))
        written = []
        for variant, scored, names in (
                ("plain", scored_plain, {"test": "Test", "train": "Train"}),
                ("shuffled", scored_shuffled, {"test": "Test (shuffle)", "train": "Train (shuffle)"})):
            for name, df in _evaluation_tables(scored, names).items():
                n = _write(df, out_dir, f"{mv.label}/{variant}/{name}")
                written.append((name, variant, mv.label, n))
        # Attributions over the encoded inputs, in feature-table units.
        names = plain.names
        mapping = train.indicator_names(names, train_rows.columns)
        inputs = [mapping.get(n, n) for n in names]
        explained = train.with_indicators(train_rows, mapping)
        shap = explain_jobs.counted_attributions(explain_jobs.count_inputs(explained, inputs), plain.ensemble.renamed(mapping), inputs,
                                                 explain_jobs.background_rows(explained))
        display = F.create_map(*[x for n in names for x in (F.lit(mapping.get(n, n)), F.lit(n))])
        shap = shap.withColumn("feature", display[F.col("feature")]).persist()
        try:
            for name, df in (("shap_importance", explain_jobs.importance_from(shap)),
                             ("top_features", explain_jobs.top_features_from(
                                 explain_jobs.importance_from(shap))),
                             ("shap_by_value", shap.groupBy("feature", "value").agg(
                                 F.sum("n_rows").alias("rows"), explain_jobs.mean_over_rows(F.col("shap")).alias("mean_shap")))):
                written.append((name, "plain", mv.label, _write(df, out_dir, f"{mv.label}/plain/{name}")))
        finally:
            shap.unpersist()
        return written

    with ThreadPoolExecutor(max_workers=max(1, len(versions))) as pool:
        rows = [r for part in pool.map(one, versions) for r in part]
    return spark.createDataFrame(rows, _SUMMARY)


def final_model_explanations(spark: SparkSession, data_dir: str,
                             version: str = presets.DEFAULT_VERSION,
                             out_dir: str | None = None) -> DataFrame:
    """Train the final version and write its partial dependence, two-way dependence on
    wifi and travel reason, and attributions inside and outside personal travel."""
    out_dir = out_dir or work_path(spark, "reports", "final_model")
    mv = presets.model_version(version)
    model = fit_version(spark, data_dir, mv.label)
    rows = version_rows(spark, data_dir, mv.label, ("train",))
    inputs = list(mv.inputs)
    counts = explain_jobs.count_inputs(rows, [*inputs, "is_personal_travel"]).persist()
    try:
        pd1 = spark.createDataFrame(explain_jobs.partial_dependence(counts, model.ensemble, inputs, weight="n_rows"),
                                    "feature string, grid_value double, avg_probability double")
        pd2 = spark.createDataFrame(
            explain_jobs.partial_dependence_pair(counts, model.ensemble, "wifi_service", "is_personal_travel", weight="n_rows"),
            "grid_value_1 double, grid_value_2 double, avg_probability double")
        shap = explain_jobs.counted_attributions(counts, model.ensemble, inputs, explain_jobs.background_rows(rows), ["is_personal_travel"])
        segment = explain_jobs.segment_means(shap, F.coalesce(F.col("is_personal_travel") == 1, F.lit(False)))
        written = [(name, "", mv.label, _write(df, out_dir, name)) for name, df in (
            ("model_nodes", model.nodes_frame(spark)), ("partial_dependence_1d", pd1),
            ("partial_dependence_2d", pd2), ("shap_by_segment", segment))]
    finally:
        counts.unpersist()
    return spark.createDataFrame(written, _SUMMARY)
