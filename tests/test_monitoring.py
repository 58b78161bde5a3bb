"""Validation, error slices, drift and backtests against plain Python over the same rows."""

import itertools
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.operators.drift import drift
from cabinlens.operators.validate import known_value
from cabinlens.plans import models, survey, training


def test_spelling_variants_are_read_as_known_values(spark):
    # Spellings made up for the test.
    texts = {"Eco Plus": "Eco Plus", " eco   PLUS​ ": "Eco Plus", "ECO": "Eco", "﻿Eco\t": "Eco", "E‍co": "Eco", "EcoPlus": None,
             "Éco": None, "": None, None: None, "Eco Plus": "Eco Plus"}
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    found = rows.select("k", known_value(F.col("t"), ["Business", "Eco", "Eco Plus"]).alias("v")).orderBy("k").collect()
    assert [r.v for r in found] == list(texts.values())


def meaning(text, known):
    plain = re.sub(r"\s+", " ", re.sub("[​-‍﻿]", "", text or "")).strip().lower()
    return next((k for k in known if k.lower() == plain), None)


def test_unusable_responses_are_set_aside(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    found = survey.validate_survey(spark, odd_dir, out).toPandas()
    expected = []
    for split in presets.SPLITS:
        for r in spark.read.parquet(os.path.join(odd_dir, f"{split}_raw.parquet")).collect():
            values = {c: meaning(r[c], known) for c, known in presets.KNOWN_VALUES.items()}
            bad = [c for c in r.asDict() if (c in values and values[c] is None) or (c in presets.RAW_RENAMES and r[c] is not None and not 0 <= r[c] <= 5)]
            expected.append((split, str(r.id), *map(str, values.values()), ",".join(bad)))
    own = found[["split", "id", *presets.KNOWN_VALUES, "problems"]].fillna("None")
    own["id"] = [str(None if i == "None" else int(i)) for i in own.id]
    assert sorted(own.itertuples(index=False, name=None)) == sorted(expected)
    accepted, rejected = (spark.read.parquet(os.path.join(out, t)) for t in ("accepted", "quarantine"))
    assert accepted.count() == (found.problems == "").sum() and rejected.count() == (found.problems != "").sum() > 0
    raw = spark.read.parquet(os.path.join(odd_dir, "train_raw.parquet"))
    assert rejected.where("split = 'train'").select(*raw.columns).exceptAll(raw).count() == 0


def test_error_slices(spark, small_dir):
    groups = models.PASSENGER_GROUPS
    found = {(r.grouped_by, *(str(r[c]) for c in groups)): (r.rows, r.satisfied_share, r.predicted_share, r.accuracy)
             for r in models.error_slices(spark, small_dir).collect()}
    scored = models.trees.score(survey.dated_features(spark, small_dir, "v3.0", ("test",), groups), models.ensemble_of(spark, small_dir, "v3.0"),
                                [*groups, "satisfied"]).toPandas()
    n = 0
    for size in range(5):
        for subset in itertools.combinations(groups, size):
            keys = [tuple(str(None if pd.isna(r[c]) else r[c]) if c in subset else "None" for c in groups) for _, r in scored.iterrows()]
            for key, part in scored.groupby(pd.Index(keys, tupleize_cols=False)):
                expected = len(part), part.satisfied.mean(), part.prediction.mean(), (part.satisfied == part.prediction).mean()
                assert found[(",".join(subset), *key)] == pytest.approx(expected)
                n += 1
    assert n == len(found)


def test_drift(spark):
    rng = np.random.default_rng(2)
    def table(n, shift):
        return [(k % 2, None if rng.random() < 0.1 else float(rng.integers(0, 9)) + shift, rng.choice(["a", "A", None])) for k in range(n)]
    own, base = table(80, 1), table(200, 0)
    form = "month int, x double, t string"
    found = {(r.month, r.feature): r for r in drift(spark.createDataFrame(own, form), spark.createDataFrame(base, form), "month", ["x", "t"]).collect()}
    for month in (0, 1):
        rows = [r for r in own if r[0] == month]
        def share(part, v):
            return np.mean([r[1] is None or r[1] <= v for r in part])
        gap = max(abs(share(rows, v) - share(base, v)) for v in np.arange(-1, 12))
        moved = sum(abs(np.mean([r[2] == t for r in rows]) - np.mean([r[2] == t for r in base])) for t in ("a", "A", None)) / 2
        assert (found[month, "x"].drift, found[month, "t"].drift) == pytest.approx((gap, moved))
        assert found[month, "x"].rows == 40 and found[month, "x"].missing_share == pytest.approx(np.mean([r[1] is None for r in rows]))


def test_backtest_learns_only_from_what_had_landed(spark, small_dir):
    found = training.backtest_by_quarter(spark, small_dir).orderBy("quarter_start").collect()
    landed, submitted = (spark.read.parquet(os.path.join(small_dir, f"{s}_raw.parquet")).select(c).toPandas()[c]
                         for s, c in (("train", "loaded_at"), ("test", "submitted_at")))
    assert len(found) == 5
    for r in found:
        start = pd.Timestamp(r.quarter_start)
        assert r.train_rows == (landed < start).sum()
        assert r.test_rows == ((submitted >= start) & (submitted < start + pd.DateOffset(months=3))).sum()
        assert r.auc > 0.7
