"""Boosted trees from counted rows, and the search that runs on them."""

import numpy as np
import pytest
from cabinlens.plans import training
from cabinlens.plans.survey import version_rows

SETTINGS = {"n_estimators": 12, "learning_rate": 0.2, "max_depth": 3, "num_leaves": 6, "min_rows": 5}


def _table(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 6, n), rng.integers(0, 2, n), rng.integers(0, 9, n) / 2]).astype(float)
    y = (x[:, 0] + 3 * x[:, 1] + rng.normal(0, 1, n) > 4).astype(float)
    x[rng.random(n) < 0.1, 0] = np.nan
    return x, y


def test_tuned_parameters_reach_training(spark, small_dir, tmp_path):
    store = str(tmp_path)
    best = training.tune_job(spark, small_dir, n_trials=2, store_root=store).first()
    trials = training.tune_hyperparams(spark, small_dir, n_trials=2).collect()
    assert best.cv_auc == max(t.cv_auc for t in trials) and best.trials == 2
    model = training.train_job(spark, small_dir, store_root=store, tuned=True)
    assert 0 < model.select("tree_id").distinct().count() <= best.n_estimators
