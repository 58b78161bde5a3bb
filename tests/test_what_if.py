"""Raised ratings, dropped inputs and the chain from search to metrics."""

import pytest
from pyspark.sql import functions as F

from cabinlens.operators import trees
from cabinlens.plans import explain, models, survey, training


def test_improvement_equals_two_separate_scorings(spark, small_dir):
    found = {(r.is_personal_travel, r.raised): r for r in explain.improvement_potential(spark, small_dir).collect()}
    ensemble = models.ensemble_of(spark, small_dir, "v3.0")
    rows = survey.version_rows(spark, small_dir, "v3.0", ("train",)).withColumn("k", F.monotonically_increasing_id())
    before = trees.score(rows, ensemble, ["k", "is_personal_travel"]).where("prediction = 0")
    scenarios = {c: [c] for c in explain.IMPROVABLE} | {"all": list(explain.IMPROVABLE)}
    n = 0
    for name, columns in scenarios.items():
        better = rows.withColumns({c: F.when(F.col(c) < 5, 5.0).otherwise(F.col(c)) for c in columns})
        after = trees.score(better, ensemble, ["k"]).select("k", F.col("probability").alias("p"), F.col("prediction").alias("won"))
        for r in before.join(after, "k").groupBy("is_personal_travel").agg(
                F.count("*").alias("n"), F.sum("won").alias("won"), F.avg(F.col("p") - F.col("probability")).alias("gain")).collect():
            own = found[r.is_personal_travel, name]
            assert (own.unsatisfied_rows, own.won_rows, own.won_share) == (r.n, r.won, r.won / r.n)
            assert own.probability_gain == pytest.approx(r.gain)
            n += 1
    assert n == len(found)


def test_input_ablation(spark, small_dir):
    rows = {r.dropped_input: r for r in training.input_ablation(spark, small_dir).collect()}
    assert len(rows) == 9 and rows["none"].auc_loss == 0 and rows["none"].inputs == 8
    assert {r.inputs for d, r in rows.items() if d != "none"} == {7}
    assert rows["wifi_service"].auc_loss > rows["arrival_delay"].auc_loss
    full = training.train.fit_counted(survey.version_rows(spark, small_dir, "v2.1", ("train",)), "v2.1",
                                      training.current_params(spark, small_dir, "v2.1"))
    test = survey.version_rows(spark, small_dir, "v2.1", ("test",))
    assert rows["none"].auc == pytest.approx(training.train.holdout_auc(full, test))
