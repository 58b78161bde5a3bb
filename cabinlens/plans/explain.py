"""Explanation jobs for a stored model version over its training rows.

The heavy work (attributions per row, per-region scoring) runs on the executors;
only bounded things reach the driver: the model, the weighted background, the
grids (at most ``resolution`` values per input) and the per-region totals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.quantiles import approx_quantiles, exact_quantiles
from cabinlens.operators import explain, trees
from cabinlens.plans.models import ensemble_of
from cabinlens.plans.survey import version_rows

BACKGROUND_IDS = 100


def explained_rows(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """Training rows of the version's feature table, each with a distinct ``row_id``.

    The id is assigned right after the scan, before any exchange, so a recomputed
    partition gets the same ids.
    """
    rows = version_rows(spark, data_dir, version, ("train",))
    return rows.withColumn("row_id", F.monotonically_increasing_id())


def background_rows(rows: DataFrame, n_ids: int = BACKGROUND_IDS) -> DataFrame:
    """Rows whose id is among the ``n_ids`` smallest distinct positive ids (all their rows)."""
    ids = rows.where(F.col("id") > 0).select("id").distinct().orderBy("id").limit(n_ids)
    return rows.join(F.broadcast(ids), "id")


def attributions(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                 extra=(), ensemble: trees.Ensemble | None = None,
                 rows: DataFrame | None = None) -> DataFrame:
    """Shapley attribution rows of a model version, optionally carrying ``extra`` columns."""
    mv = presets.model_version(version)
    ensemble = ensemble or ensemble_of(spark, data_dir, mv.label)
    rows = rows if rows is not None else explained_rows(spark, data_dir, mv.label)
    return explain.shap_values(rows, ensemble, mv.inputs, background_rows(rows), extra)


def count_inputs(rows: DataFrame, columns) -> DataFrame:
    """Distinct rows of ``columns`` with the number of rows like them, ``n_rows``."""
    return rows.groupBy(*dict.fromkeys(columns)).agg(F.count(F.lit(1)).alias("n_rows"))


def counted_attributions(counts: DataFrame, ensemble: trees.Ensemble, inputs, background: DataFrame, extra=()) -> DataFrame:
    """Shapley attributions of the rows of count_inputs(), with ``extra`` columns and ``n_rows``.

    Equal rows have equal attributions, so summaries take them from here instead of from each row.
    """
    numbered = counts.withColumns({"row_id": F.monotonically_increasing_id(), "id": F.lit(None).cast("bigint")})
    return explain.shap_values(numbered, ensemble, inputs, background, [*extra, "n_rows"])


def _counted(spark: SparkSession, data_dir: str, version: str, extra=()) -> DataFrame:
    mv = presets.model_version(version)
    rows = version_rows(spark, data_dir, mv.label, ("train",))
    return counted_attributions(count_inputs(rows, [*mv.inputs, *extra]), ensemble_of(spark, data_dir, mv.label), mv.inputs,
                                background_rows(rows), extra)


def mean_over_rows(value: Column, where: Column | None = None) -> Column:
    """Mean of ``value`` over all rows behind counted_attributions(), or those that satisfy ``where``."""
    n = F.col("n_rows") if where is None else F.when(where, F.col("n_rows"))
    return F.sum(value * n) / F.sum(n)


def shap_values(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Per training row and model input: Shapley attribution in log-odds and base value."""
    return attributions(spark, data_dir, version)


def importance_from(shap: DataFrame) -> DataFrame:
    """Mean absolute attribution per input, from counted ones, ranked (ties by feature name)."""
    means = shap.groupBy("feature").agg(mean_over_rows(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("bigint"))


def shap_importance(spark: SparkSession, data_dir: str,
                    version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Mean absolute Shapley attribution per model input, ranked."""
    return importance_from(_counted(spark, data_dir, version))


def version_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """shap_importance of every model version, with each input's share of the version's total."""
    out = None
    for version in presets.MODEL_VERSIONS:
        rows = shap_importance(spark, data_dir, version).select(F.lit(version).alias("model_version"), "*")
        out = rows if out is None else out.unionByName(rows)
    total = F.sum("mean_abs_shap").over(Window.partitionBy("model_version"))  # one row per input
    return out.select("model_version", "feature", "mean_abs_shap",
                      F.when(total > 0, F.col("mean_abs_shap") / total).alias("share"), "rank")


def top_features_from(importance: DataFrame, k: int = 5) -> DataFrame:
    """The k most important inputs, then one row summing the rest (if any)."""
    top = importance.where(F.col("rank") <= k).select("rank", "feature", "mean_abs_shap")
    rest = importance.where(F.col("rank") > k).agg(
        F.count(F.lit(1)).alias("n"), F.sum("mean_abs_shap").alias("s"))
    rest = rest.where(F.col("n") > 0).select(
        F.lit(k + 1).cast("bigint").alias("rank"),
        F.format_string("Sum of %d other features", F.col("n")).alias("feature"),
        F.col("s").alias("mean_abs_shap"))
    return top.unionByName(rest)


def top_features(spark: SparkSession, data_dir: str, k: int = 5,
                 version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """The k most important model inputs by mean absolute attribution, plus the remainder."""
    return top_features_from(shap_importance(spark, data_dir, version), k)


def shap_by_value(spark: SparkSession, data_dir: str,
                  version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Attribution count, mean, min and max per input and input value."""
    shap = _counted(spark, data_dir, version)
    return shap.groupBy("feature", "value").agg(
        F.sum("n_rows").alias("rows"), mean_over_rows(F.col("shap")).alias("mean_shap"),
        F.min("shap").alias("min_shap"), F.max("shap").alias("max_shap"))


def segment_means(shap: DataFrame, inside: Column) -> DataFrame:
    """Mean absolute attribution per input inside and outside a segment, from counted ones."""
    return shap.groupBy("feature").agg(mean_over_rows(F.abs("shap"), inside).alias("mean_abs_in"),
                                       mean_over_rows(F.abs("shap"), ~inside).alias("mean_abs_out"))


def shap_by_segment(spark: SparkSession, data_dir: str, column: str = "is_personal_travel",
                    value: float = 1, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Mean absolute attribution per input inside (``column`` = ``value``) and outside a segment."""
    inside = F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    out = segment_means(_counted(spark, data_dir, version, [column]), inside)
    w = Window.orderBy(F.col("mean_abs_in").desc_nulls_last(), F.col("feature").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("bigint"))


# ----------------------------------------------------------------------------- dependence


def dependence_grids(rows: DataFrame, inputs, resolution: int, approximate: bool = False,
                     lower: float = 0.05, upper: float = 0.95, weight: str | None = None) -> dict[str, list[float]]:
    """Grid per input: its distinct non-NULL values if fewer than ``resolution``, else
    ``resolution`` evenly spaced points between its ``lower`` and ``upper`` percentiles
    (exact, or approximate with bounded memory).  ``weight`` names a column that says how
    many rows each row stands for; approximate percentiles don't take one."""
    keep = [weight] if weight else []
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in inputs
    ])).alias("kv")
    long = rows.select(*keep, stacked).select(*keep, "kv.*").where(F.col("v").isNotNull() & ~F.isnan("v"))
    distinct = long.groupBy("feature", "v").agg(F.count(F.lit(1)).alias("_c"))
    n_distinct = {r["feature"]: r["n"] for r in
                  distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    small = [c for c in inputs if n_distinct.get(c, 0) < resolution]
    wide = [c for c in inputs if n_distinct.get(c, 0) >= resolution]
    grids: dict[str, list[float]] = {c: [] for c in inputs}
    if small:
        for r in distinct.where(F.col("feature").isin(small)).select("feature", "v").collect():
            grids[r["feature"]].append(float(r["v"]))
        for c in small:
            grids[c] = sorted(grids[c])
    if wide:
        subset = long.where(F.col("feature").isin(wide))
        q = (approx_quantiles(subset, "v", [lower, upper], ["feature"]) if approximate
             else exact_quantiles(subset, "v", [lower, upper], ["feature"], weight))
        for r in q.collect():
            grids[r["feature"]] = [float(x) for x in np.linspace(r["q"][0], r["q"][1], resolution)]
    return grids


def partial_dependence(rows: DataFrame, ensemble: trees.Ensemble, inputs, resolution: int = 100, weight: str | None = None):
    """(feature, grid_value, avg_probability) rows as Python tuples (bounded by the grids)."""
    grids = dependence_grids(rows, inputs, resolution, weight=weight)
    stats = explain.region_statistics(rows, ensemble, inputs, weight=weight).collect()
    base = next(r for r in stats if r["feature"] == "")
    base_avg = base["sum_probability"] / base["rows"]
    by_region = {(r["feature"], r["region"]): r["sum_probability"] / r["rows"]
                 for r in stats if r["feature"] not in ("",)}
    out = []
    for f in inputs:
        if f not in ensemble.features:
            out += [(f, g, base_avg) for g in grids[f]]
            continue
        thr, _ = explain.feature_regions(ensemble, f)
        regs = explain.region_of(np.asarray(grids[f]), thr)
        out += [(f, g, by_region[(f, int(r))]) for g, r in zip(grids[f], regs)]
    return out


def partial_dependence_1d(spark: SparkSession, data_dir: str,
                          version: str = presets.DEFAULT_VERSION, resolution: int = 100) -> DataFrame:
    """Mean predicted probability with one input forced to each of its grid values."""
    mv = presets.model_version(version)
    ensemble = ensemble_of(spark, data_dir, mv.label)
    rows = version_rows(spark, data_dir, mv.label, ("train",))
    numeric_inputs = [c for c in mv.inputs if dict(rows.dtypes)[c] != "string"]
    out = partial_dependence(rows, ensemble, numeric_inputs, resolution)
    return spark.createDataFrame(out, "feature string, grid_value double, avg_probability double")


def partial_dependence_pair(rows: DataFrame, ensemble: trees.Ensemble, first: str, second: str,
                            resolution: int = 20, weight: str | None = None):
    """(g1, g2, avg_probability) tuples for the product of two inputs' grids."""
    grids = dependence_grids(rows, [first, second], resolution, weight=weight)
    stats = explain.region_statistics(rows, ensemble, [], pairs=[(first, second)], weight=weight).collect()
    key = f"{first}\t{second}"
    by_pair = {(r["region"], r["region_2"]): r["sum_probability"] / r["rows"]
               for r in stats if r["feature"] == key}
    t1, _ = explain.feature_regions(ensemble, first)
    t2, _ = explain.feature_regions(ensemble, second)
    r1 = explain.region_of(np.asarray(grids[first]), t1)
    r2 = explain.region_of(np.asarray(grids[second]), t2)
    return [(g1, g2, by_pair[(int(a), int(b))])
            for g1, a in zip(grids[first], r1) for g2, b in zip(grids[second], r2)]


def partial_dependence_2d(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION,
                          first: str = "wifi_service", second: str = "is_personal_travel",
                          resolution: int = 20) -> DataFrame:
    """Mean predicted probability with two inputs forced to each pair of grid values."""
    mv = presets.model_version(version)
    ensemble = ensemble_of(spark, data_dir, mv.label)
    rows = version_rows(spark, data_dir, mv.label, ("train",))
    out = partial_dependence_pair(rows, ensemble, first, second, resolution)
    return spark.createDataFrame(out, "grid_value_1 double, grid_value_2 double, avg_probability double")


def approx_dependence_grid(spark: SparkSession, data_dir: str, version: str = "v1.0",
                           resolution: int = 100) -> DataFrame:
    """Grids of the raw numeric inputs from approximate percentiles (bounded memory)."""
    rows = version_rows(spark, data_dir, version, ("train",))
    grids = dependence_grids(rows, presets.NUMERIC_COLS, resolution, approximate=True)
    out = [(f, i, float(g)) for f in presets.NUMERIC_COLS for i, g in enumerate(grids[f])]
    return spark.createDataFrame(out, "feature string, grid_index bigint, grid_value double")


# ----------------------------------------------------------------------------- permutation


def permutation_drops(rows: DataFrame, ensemble: trees.Ensemble, inputs, label: str) -> list[tuple[str, float, float]]:
    """(feature, mean drop in accuracy, standard deviation) per input, over all permutations of its column.

    What reaches the driver depends on the model only: one number per pair of an input's regions.
    """
    stats = explain.region_statistics(rows, ensemble, inputs, label=label, joint=True).collect()
    base = next((r for r in stats if r["feature"] == ""), None)
    out = []
    for f in inputs:
        own = {r["own_region"]: r["rows"] for r in stats if r["feature"] == f and r["own_region"] >= 0}
        if not own:  # the model doesn't read it, or there are no rows
            out.append((f, 0.0, 0.0))
            continue
        both = np.zeros((len(own), len(own)))
        for r in stats:
            if r["feature"] == f and r["region_2"] >= 0:
                both[r["region"], r["region_2"]] = both[r["region_2"], r["region"]] = r["correct"]
        counts = np.array([own[r] for r in range(len(own))], float)
        out.append((f, *explain.permutation_drop(counts, both, base["correct"] / base["rows"])))
    return out


def permutation_importance(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Mean drop in accuracy when one input column is randomly permuted.

    The mean and the standard deviation are those over all permutations, so nothing is drawn.
    A model can't read text, so permuting a text input changes nothing.
    """
    mv = presets.model_version(version)
    rows = version_rows(spark, data_dir, mv.label, ("train",))
    drops = permutation_drops(rows, ensemble_of(spark, data_dir, mv.label), mv.inputs, presets.TARGET)
    df = spark.createDataFrame(drops, "feature string, importance_mean double, importance_std double")
    w = Window.orderBy(F.col("importance_mean").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("bigint"))


IMPROVABLE = ("wifi_service", "online_boarding", "cabin_rating", "service_rating")
BEST_RATING = 5.0


def improvement_potential(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """How many passengers predicted dissatisfied the best ratings would win over, by reason for travel."""
    rows = version_rows(spark, data_dir, version, ("train",))
    scenarios = {c: [c] for c in IMPROVABLE} | {"all": list(IMPROVABLE)}
    return explain.raised_scores(rows, ensemble_of(spark, data_dir, version), scenarios, BEST_RATING, "is_personal_travel")
