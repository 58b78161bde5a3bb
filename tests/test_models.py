"""Scoring, evaluation and explanations against hand values and brute force."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.operators import explain, trees
from cabinlens.plans import explain as explain_jobs
from cabinlens.plans import models
from cabinlens.sources.tables import MODEL_NODES_SCHEMA

INPUTS = ["wifi_service", "online_boarding", "is_personal_travel"]


def fixed_nodes():
    """Three small trees over unscaled inputs, with leaf values exact in binary."""
    v = "fixed"
    return [
        (v, 0, 0, "wifi_service", 3.5, True, 1, 4, None),
        (v, 0, 1, "online_boarding", 3.5, True, 2, 3, None),
        (v, 0, 2, None, None, None, None, None, -1.25),
        (v, 0, 3, None, None, None, None, None, -0.25),
        (v, 0, 4, "is_personal_travel", 0.5, True, 5, 6, None),
        (v, 0, 5, None, None, None, None, None, 1.25),
        (v, 0, 6, None, None, None, None, None, 0.25),
        (v, 1, 0, "is_personal_travel", 0.5, True, 1, 2, None),
        (v, 1, 1, None, None, None, None, None, 0.25),
        (v, 1, 2, None, None, None, None, None, -0.75),
        (v, 2, 0, "online_boarding", 2.5, True, 1, 2, None),
        (v, 2, 1, None, None, None, None, None, -0.5),
        (v, 2, 2, None, None, None, None, None, 0.5),
    ]


@pytest.fixture(scope="module")
def fixed(spark):
    return trees.load_ensemble(spark.createDataFrame(fixed_nodes(), MODEL_NODES_SCHEMA), "fixed")


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, i + 1, *r) for i, r in enumerate(rows)],
        "row_id bigint, id bigint, wifi_service bigint, online_boarding bigint, is_personal_travel bigint")


BACKGROUND = [(1, 1, 0), (4, 3, 0), (2, 5, 1), (5, 2, 1)]


def test_fixed_scorer_log_odds(spark, fixed):
    scored = trees.score(_frame(spark, [(5, 4, 1), (2, 2, 0)]), fixed).orderBy("row_id").collect()
    assert [r.log_odds for r in scored] == [0.0, -1.5]
    assert [r.prediction for r in scored] == [0, 0]
    assert scored[0].probability == 0.5


def test_shap_hand_values(spark, fixed):
    rows = _frame(spark, [(5, 4, 1), (2, 2, 0)])
    bg = _frame(spark, BACKGROUND)
    out = explain.shap_values(rows, fixed, INPUTS, bg).collect()
    got = {(r.row_id, r.feature): r.shap for r in out}
    assert all(r.base_value == pytest.approx(-0.25) for r in out)
    assert got[(0, "wifi_service")] == pytest.approx(0.5)
    assert got[(0, "online_boarding")] == pytest.approx(0.625)
    assert got[(0, "is_personal_travel")] == pytest.approx(-0.875)
    assert got[(1, "wifi_service")] == pytest.approx(-1.125)
    assert got[(1, "online_boarding")] == pytest.approx(-0.75)
    assert got[(1, "is_personal_travel")] == pytest.approx(0.625)


def _brute_shapley(ensemble, x, background, inputs):
    """Average over background rows of exact Shapley values of v_z(S) = f(x_S, z_rest)."""
    p = len(inputs)
    phi = np.zeros(p)
    for z in background:
        for i in range(p):
            others = [j for j in range(p) if j != i]
            for k in range(len(others) + 1):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)

                    def f(members):
                        vals = {inputs[j]: np.array([x[j] if j in members else z[j]], dtype=float)
                                for j in range(p)}
                        return ensemble.log_odds(vals, 1)[0]

                    phi[i] += w * (f(set(s) | {i}) - f(set(s)))
    return phi / len(background)


def test_shap_matches_brute_force_on_stored_model(spark, small_dir):
    ensemble = models.ensemble_of(spark, small_dir, "v3.0")
    inputs = ["wifi_service", "online_boarding", "cabin_rating", "service_rating",
              "is_business_class", "is_loyal_customer", "is_personal_travel"]
    rng = np.random.default_rng(5)
    # made-up rows for the test, including a missing value and out-of-range ratings
    xs = [[float(rng.integers(1, 6)), float(rng.integers(1, 6)), float(rng.uniform(1, 5)),
           float(rng.uniform(1, 5)), float(rng.integers(0, 2)), float(rng.integers(0, 2)),
           float(rng.integers(0, 2))] for _ in range(3)]
    xs.append([np.nan, 9.0, 2.75, np.nan, 1.0, 0.0, 1.0])
    zs = [[float(rng.integers(1, 6)), float(rng.integers(1, 6)), float(rng.uniform(1, 5)),
           float(rng.uniform(1, 5)), float(rng.integers(0, 2)), float(rng.integers(0, 2)),
           float(rng.integers(0, 2))] for _ in range(3)]
    bg = pd.DataFrame(zs, columns=inputs)
    tables = explain.build_shap_tables(ensemble, bg, np.ones(len(zs)), inputs)
    got = explain.shap_frame(pd.DataFrame(xs, columns=inputs), tables, inputs)
    for x, row in zip(xs, got):
        assert row == pytest.approx(_brute_shapley(ensemble, x, zs, inputs), abs=1e-9)


def test_shap_additivity_on_training_rows(spark, small_dir):
    shap = explain_jobs.shap_values(spark, small_dir)
    per_row = shap.groupBy("row_id", "id").agg((F.sum("shap") + F.first("base_value")).alias("total"))
    scored = explain_jobs.explained_rows(spark, small_dir, "v3.0")
    ensemble = models.ensemble_of(spark, small_dir, "v3.0")
    lo = trees.score(scored, ensemble, ["row_id"])
    joined = per_row.join(lo, "row_id").select(F.max(F.abs(F.col("total") - F.col("log_odds")))).first()[0]
    assert joined < 1e-9
    n_rows = spark.read.parquet(f"{small_dir}/train_raw.parquet").count()
    assert per_row.count() == n_rows


def test_sql_and_batch_scorers_agree(spark, small_dir):
    ensemble = models.ensemble_of(spark, small_dir, "v1.0")
    rows = models.version_rows(spark, small_dir, "v1.0")
    sql = trees.score(rows, ensemble, ["split", "id", "age"]).withColumn("k", F.monotonically_increasing_id())
    udf = rows.select("split", "id", "age", trees.log_odds_udf(ensemble).alias("lo2")) \
        .withColumn("k", F.monotonically_increasing_id())
    diff = sql.join(udf, "k").select(F.max(F.abs(F.col("log_odds") - F.col("lo2")))).first()[0]
    assert diff < 1e-9


def test_partial_dependence_hand_values(spark, fixed):
    rows = _frame(spark, BACKGROUND)
    out = explain_jobs.partial_dependence(rows, fixed, INPUTS, resolution=100)
    got = {(f, g): p for f, g, p in out}
    assert got[("wifi_service", 1.0)] == pytest.approx(0.253341, abs=1e-6)
    assert got[("wifi_service", 5.0)] == pytest.approx(0.595199, abs=1e-6)


def test_partial_dependence_matches_brute_force(spark, small_dir):
    ensemble = models.ensemble_of(spark, small_dir, "v3.0")
    rows = models.version_rows(spark, small_dir, "v3.0", ("train",))
    pdf = rows.toPandas()
    out = explain_jobs.partial_dependence(rows, ensemble, ["wifi_service", "cabin_rating"], 100)
    for f, g, p in out[:: max(1, len(out) // 12)]:
        vals = {c: pd.to_numeric(pdf[c]).astype(float).to_numpy() for c in ensemble.features}
        vals[f] = np.full(len(pdf), g)
        expect = float(np.mean(1 / (1 + np.exp(-ensemble.log_odds(vals, len(pdf))))))
        assert p == pytest.approx(expect, abs=1e-9)
    pairs = explain_jobs.partial_dependence_pair(rows, ensemble, "wifi_service", "is_personal_travel")
    for g1, g2, p in pairs[:6]:
        vals = {c: pd.to_numeric(pdf[c]).astype(float).to_numpy() for c in ensemble.features}
        vals["wifi_service"] = np.full(len(pdf), g1)
        vals["is_personal_travel"] = np.full(len(pdf), g2)
        expect = float(np.mean(1 / (1 + np.exp(-ensemble.log_odds(vals, len(pdf))))))
        assert p == pytest.approx(expect, abs=1e-9)


def test_permutation_importance_close_to_expected_drop(spark, small_dir):
    ensemble = models.ensemble_of(spark, small_dir, "v3.0")
    rows = models.version_rows(spark, small_dir, "v3.0", ("train",))
    pdf = rows.toPandas()
    y = pdf["satisfied"].to_numpy()
    vals = {c: pd.to_numeric(pdf[c]).astype(float).to_numpy() for c in ensemble.features}
    base = np.mean((ensemble.log_odds(vals, len(pdf)) > 0).astype(int) == y)
    drops = dict((f, m) for f, m, _ in explain_jobs.permutation_drops(
        rows, ensemble, ["wifi_service", "is_personal_travel"], "satisfied"))
    for f in ("wifi_service", "is_personal_travel"):
        # expected accuracy over uniformly random permutations: every row gets every value equally
        col = vals[f]
        acc = 0.0
        for v, cnt in zip(*np.unique(np.where(np.isnan(col), -999, col), return_counts=True)):
            forced = dict(vals)
            forced[f] = np.full(len(pdf), np.nan if v == -999 else v)
            acc += cnt / len(col) * np.mean((ensemble.log_odds(forced, len(pdf)) > 0).astype(int) == y)
        assert drops[f] == pytest.approx(base - acc)


def test_permutation_drop_matches_all_permutations():
    rng = np.random.default_rng(4)
    own, right = np.array([0, 1, 1, 2, 0, 2]), rng.integers(0, 2, (6, 4))  # right[i, r]: row i is correct in region r
    accuracy = [np.mean([right[i, own[j]] for i, j in enumerate(order)]) for order in itertools.permutations(range(6))]
    mean, deviation = explain.permutation_drop(np.bincount(own, minlength=4).astype(float), (right.T @ right).astype(float), 0.9)
    assert (mean, deviation) == pytest.approx((0.9 - np.mean(accuracy), np.std(accuracy)))


def test_text_inputs_have_an_importance(spark, small_dir):
    rows = {r.feature: r for r in explain_jobs.permutation_importance(spark, small_dir, "v1.0").collect()}
    assert set(rows) == set(presets.model_version("v1.0").inputs) and rows["class"].importance_mean == 0


def test_top_features_remainder_row(spark):
    imp = spark.createDataFrame([("a", 3.0, 1), ("b", 2.0, 2), ("c", 1.0, 3), ("d", 0.5, 4)],
                                "feature string, mean_abs_shap double, rank int")
    got = explain_jobs.top_features_from(imp, 2).orderBy("rank").collect()
    assert [r.feature for r in got] == ["a", "b", "Sum of 2 other features"]
    assert got[-1].mean_abs_shap == 1.5
    assert explain_jobs.top_features_from(imp, 4).count() == 4


def test_evaluate_job_rejects_unknown_version(spark, small_dir, tmp_path):
    with pytest.raises(Exception):
        models.evaluate_job(spark, small_dir, versions=["v9.9"], store_root=str(tmp_path))


@pytest.mark.parametrize("version", ["v1.0", "v2.0", "v3.0"])
def test_malformed_stored_trees_score_consistently(spark, odd_dir, version):
    """The odd folder's model table has nodes with missing children, values or thresholds."""
    ensemble = models.ensemble_of(spark, odd_dir, version)
    rows = models.version_rows(spark, odd_dir, version).withColumn("k", F.monotonically_increasing_id())
    sql = rows.select("k", ensemble.log_odds_column().alias("a"))
    batch = rows.select("k", trees.log_odds_udf(ensemble).alias("b"))
    diff = sql.join(batch, "k").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff < 1e-9


def test_shap_additivity_with_malformed_trees(spark, odd_dir):
    shap = explain_jobs.shap_values(spark, odd_dir)
    per_row = shap.groupBy("row_id").agg((F.sum("shap") + F.first("base_value")).alias("total"))
    ensemble = models.ensemble_of(spark, odd_dir, "v3.0")
    lo = trees.score(explain_jobs.explained_rows(spark, odd_dir, "v3.0"), ensemble, ["row_id"])
    assert per_row.join(lo, "row_id").select(F.max(F.abs(F.col("total") - F.col("log_odds")))).first()[0] < 1e-9
