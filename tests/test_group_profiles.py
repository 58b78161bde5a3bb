"""Landing delays, rating groups and importance across model versions."""

import numpy as np
import pytest

from cabinlens import presets
from cabinlens.plans import explain, profiling


def test_landing_delays(spark, small_dir):
    rows = profiling.late_arrival_profile(spark, small_dir).collect()
    raw = spark.read.parquet(f"{small_dir}/train_raw.parquet").select("submitted_at", "loaded_at").toPandas()
    hours = (raw.loaded_at - raw.submitted_at).dt.total_seconds() / 3600
    bounds = [-np.inf, 0, 1, 24, 168, 720, np.inf]
    for (name, _), low, high in zip(profiling.LANDING_BANDS, bounds, bounds[1:]):
        here = ((hours >= low) & (hours < high)).sum()
        got = [r for r in rows if (r.split, r.band) == ("train", name)]
        assert [r.rows for r in got] == ([here] if here else [])
        for r in got:
            assert r.later_share == pytest.approx((hours >= high).mean())


def test_rating_groups(spark, small_dir):
    rows = profiling.rating_group_correlation(spark, small_dir).collect()
    assert len(rows) == 20 and sum(r.rating_pairs for r in rows if r.split == "test") == 91
    survey = profiling.cleaned(spark, small_dir, ("train",)).select(*presets.RATED_COLS).toPandas().fillna(0).corr()
    digital = survey.loc[presets.RATING_GROUPS["digital"], presets.RATING_GROUPS["cabin"]].to_numpy()
    got = next(r for r in rows if (r.split, r.group_a, r.group_b) == ("train", "digital", "cabin"))
    assert (got.rating_pairs, got.mean_r, got.max_r) == (12, pytest.approx(digital.mean()), pytest.approx(digital.max()))


def test_importance_of_all_versions(spark, small_dir):
    rows = explain.version_feature_importance(spark, small_dir).collect()
    for version, model in presets.MODEL_VERSIONS.items():
        own = [r for r in rows if r.model_version == version]
        assert sorted(r.feature for r in own) == sorted(model.inputs)
        assert sum(r.share for r in own) == pytest.approx(1)
