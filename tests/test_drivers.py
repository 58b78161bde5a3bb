"""Calibration, odds ratios and poorly rated combinations against plain versions over the same rows."""

import itertools
import math

import numpy as np
import pytest

from cabinlens import presets
from cabinlens.operators.calibrate import check_steps, fit_steps
from cabinlens.operators.drivers import odds_ratios
from cabinlens.plans import drivers, models, survey


def pooled(points):
    """Isotonic steps of (probability, label) by pooling neighbours with whole numbers: [least probability, rows, positives]."""
    steps = []
    for p, group in itertools.groupby(sorted(points), key=lambda x: x[0]):
        labels = [y for _, y in group]
        steps.append([p, len(labels), sum(labels)])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            _, n, positive = steps.pop()
            steps[-1][1] += n
            steps[-1][2] += positive
    return steps


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_calibration(spark, folder, request, tmp_path):
    data = request.getfixturevalue(folder)
    rows = [(r.split, r.probability, r.satisfied) for r in models.score_survey(spark, data).collect()]
    expected = pooled([(p, y) for split, p, y in rows if split == "train"])
    tested = [[] for _ in expected]
    for _, p, y in (r for r in rows if r[0] == "test"):
        tested[max(0, sum(low <= p for low, *_ in expected) - 1)].append(y)
    for _ in range(2):  # a second run replaces the first
        found = models.calibrate_model(spark, data, store_root=str(tmp_path)).orderBy("step").collect()
        assert [tuple(r) for r in found] == [(k, low, positive / n, n, len(t), sum(t) / len(t) if t else None)
                                             for k, ((low, n, positive), t) in enumerate(zip(expected, tested), 1)]


def test_calibration_without_rows_or_with_one_step(spark):
    counts = spark.createDataFrame([(0.2, 3, 2), (0.7, 3, 1)], "probability double, n bigint, positive bigint")
    steps = fit_steps(counts)
    assert [tuple(r) for r in check_steps(steps, counts.where("n > 5")).collect()] == [(1, 0.2, 0.5, 6, 0, None)]
    assert [r[4:] for r in check_steps(steps, counts).collect()] == [(6, 0.5)]
    assert check_steps(fit_steps(counts.where("n > 5")), counts).count() == 0


def test_satisfaction_drivers(spark, small_dir):
    inputs = presets.model_version("v2.0").inputs
    rows = survey.version_rows(spark, small_dir, "v2.0", ("train",)).toPandas()
    x = np.column_stack([*[rows[c].fillna(3 if c in presets.RATED_COLS else 0).astype(float) for c in inputs], np.ones(len(rows))])
    y, w = rows.satisfied.to_numpy(float), np.zeros(x.shape[1])
    for _ in range(40):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        inverse = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        w += inverse @ (x.T @ (y - p))
    errors = np.sqrt(np.diag(inverse))
    found = {r.feature: r[1:] for r in drivers.satisfaction_drivers(spark, small_dir).collect()}
    assert list(found) == [*inputs, "intercept"]
    for name, c, e in zip(found, w, errors):
        assert found[name] == pytest.approx((math.exp(c), math.exp(c - 1.96 * e), math.exp(c + 1.96 * e)), rel=1e-6)


def test_repeated_rows_leave_odds_ratios(spark, small_dir):
    rows = survey.version_rows(spark, small_dir, "v3.0", ("train",)).dropna()
    often = rows.crossJoin(spark.range(10_000).drop("id"))
    once, twice, more = (odds_ratios(r, ["wifi_service", "is_personal_travel"], "satisfied").toPandas() for r in (rows, rows.union(rows), often))
    for repeated in (twice, more):
        assert np.allclose(once.odds_ratio, repeated.odds_ratio, rtol=1e-9) and (once.odds_ratio_high > repeated.odds_ratio_high).all()


@pytest.mark.parametrize("folder,least", [("small_dir", 0.01), ("odd_dir", 0.05)])
def test_dissatisfaction_patterns(spark, folder, least, request):
    data = request.getfixturevalue(folder)
    rows = [([r[c] in (1, 2) for c in presets.RATED_COLS], r.satisfied == 0) for r in survey.cleaned(spark, data, ("train",)).collect()]
    poor, bad = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    expected, shares, level = {}, {(): bad.mean()}, [()]
    while level:
        following = []
        for s in {(*s, k) for s in level for k in range(max(s, default=-1) + 1, poor.shape[1])}:
            here = poor[:, s].all(axis=1)
            if here.sum() / len(rows) >= least and here.any():
                shares[s] = bad[here].mean()
                part = max(shares[p] for p in itertools.combinations(s, len(s) - 1))
                expected[",".join(presets.RATED_COLS[k] for k in s)] = (len(s), here.sum(), shares[s], shares[s] - part)
                following.append(s)
        level = following
    found = {r.services: r[1:] for r in drivers.dissatisfaction_patterns(spark, data, least).collect()}
    assert found.keys() == expected.keys() and len(found) > 14
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
