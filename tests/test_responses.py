"""Each response once, overlap of test and training inputs, and text exports."""

import os

import pytest
from pyspark.sql import functions as F

from cabinlens.operators import clean, responses, trees
from cabinlens.plans import models, survey
from cabinlens.sources import text
from cabinlens.sources.tables import RAW_SCHEMA

from conftest import assert_frames_match, duckdb_query

ONCE = """
SELECT 'train' AS split, {columns}, MIN(loaded_at) AS loaded_at, COUNT(*) AS arrivals FROM train_raw GROUP BY {columns}
UNION ALL
SELECT 'test', {columns}, MIN(loaded_at), COUNT(*) FROM test_raw GROUP BY {columns}
"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_response_is_published_once(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    out = str(tmp_path / "responses")
    found = survey.deduplicate_survey(spark, data, out)
    columns = ", ".join(c for c in RAW_SCHEMA.fieldNames() if c != "loaded_at")
    assert_frames_match(found, duckdb_query(data, ONCE.format(columns=columns)))
    raw = sum(spark.read.parquet(os.path.join(data, f"{s}_raw.parquet")).count() for s in ("train", "test"))
    assert found.agg(F.sum("arrivals")).first()[0] == raw
    again = responses.each_response_once(found)
    assert again.where("arrivals <> 1").count() == 0
    n = found.count()
    assert again.drop("arrivals").exceptAll(found.drop("arrivals")).count() == 0 and again.count() == n
    assert survey.deduplicate_survey(spark, data, out).count() == n  # replaced, not added


def test_overlap_counts_nulls_as_equal(spark):
    learned = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0)], "x string, y double")
    scored = spark.createDataFrame([("a", None, 1, 1), ("a", None, 1, 0), ("A", None, 1, 1), ("b", 2.0, 0, 1), ("b", 1.0, 0, 0)],
                                   "x string, y double, label int, prediction int")
    row = responses.overlap(learned, scored, ["x", "y"], "label").first()
    assert tuple(row) == (5, 3, 0.6, pytest.approx(2 / 3), 0.5)
    nothing = responses.overlap(learned.limit(0), scored, ["x", "y"], "label").first()
    assert tuple(nothing) == (5, 0, 0.0, None, 0.6)


def test_overlap_of_stored_models(spark, mid_dir):
    rows = {r.model_version: r for r in models.test_overlap(spark, mid_dir).collect()}
    assert rows["v1.0"].seen_rows == rows["v1.1"].seen_rows and rows["v3.0"].seen_rows >= rows["v2.1"].seen_rows > 0
    features = [survey.select_features(spark, mid_dir, "v2.1").where(F.col("split") == s).drop("split", "id", "satisfied") for s in ("test", "train")]
    seen = {tuple(r) for r in features[1].collect()}
    assert rows["v2.1"].seen_rows == sum(tuple(r) in seen for r in features[0].collect())


# Values made up for the test, with everything that delimited text could lose.
ODD_TEXTS = ["", " ", "  both ends  ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\N", "NULL", "two\nlines", "carriage\r\nreturn", "\r", "tab\t",
             "Zoë 東京 🎉", "​zero", "#comment", "'", None]


def test_text_exports_lose_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(t, k if k % 3 else None, t, k / 2) for k, t in enumerate(ODD_TEXTS)],
                                 "class string, wifi_service long, other string, ratio double").repartition(2)
    text.write_text(rows, str(tmp_path / "export"))
    back = text.read_text(spark, str(tmp_path / "export"))
    assert [t for _, t in back.dtypes] == ["string", "bigint", "string", "string"]  # an undeclared column stays text
    assert sorted(map(repr, back.select("class", "wifi_service", "other").collect())) == sorted(
        map(repr, rows.select("class", "wifi_service", "other").collect()))


@pytest.mark.parametrize("value", ["3.5", "n/a", "", "99999999999999999999"])
def test_a_value_that_does_not_fit_fails_the_load(spark, tmp_path, value):
    spark.createDataFrame([("4", "Eco"), (value, "Eco")], "wifi_service string, class string").transform(
        lambda df: text.write_text(df, str(tmp_path / "export")) or df)
    with pytest.raises(Exception, match="can't hold"):
        text.read_text(spark, str(tmp_path / "export")).collect()


def test_numbers_are_never_rounded_to_fit(spark):
    assert clean.conform_types(spark.createDataFrame([(3.0,), (None,)], "age double")).collect()[0].age == 3
    with pytest.raises(Exception, match="can't hold"):
        clean.conform_types(spark.createDataFrame([(3.5,)], "age double")).collect()


def test_monitored_days_do_not_depend_on_files_order_or_restarts(spark, small_dir, tmp_path):
    from cabinlens.streaming import survey_stream
    raw = spark.read.parquet(os.path.join(small_dir, "test_raw.parquet"))
    ensemble = models.ensemble_of(spark, small_dir, "v3.0")
    landing, sink, progress = (str(tmp_path / x) for x in ("landing", "days", "progress"))
    for k, part in enumerate(raw.orderBy(F.desc("submitted_at")).randomSplit([1.0, 2.0, 1.0], seed=3)):
        part.repartition(k + 1).write.mode("append").parquet(landing)
        survey_stream.monitor_stream(spark, landing, sink, progress, ensemble, "v3.0").awaitTermination()
    found = {str(r.day): tuple(r)[1:] for r in survey_stream.read_monitor(spark, sink).collect()}
    # The same from all rows at once: scores don't depend on the order, so both sides are joined by position.
    table = clean.feature_table(clean.clean_survey(raw, ["submitted_at"]), 4, ["submitted_at"])
    scored = trees.score(table, ensemble, ["submitted_at", "satisfied"]).toPandas()
    scored["day"] = scored.submitted_at.dt.strftime("%Y-%m-%d")
    scored["right"] = scored.satisfied == scored.prediction
    expected = scored.groupby("day").agg(rows=("right", "size"), s=("satisfied", "mean"), p=("prediction", "mean"), a=("right", "mean"))
    assert {d: pytest.approx(tuple(r)) for d, r in zip(expected.index, expected.itertuples(index=False))} == found


def test_responses_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(responses, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("id % 150 as id", "if(id < 150, 0D, -0D) as delay", "timestamp_seconds(id) as loaded_at")
    once = responses.each_response_once(rows)
    assert once.rdd.getNumPartitions() == 30
    assert {(r.id, r.delay, r.arrivals) for r in once.collect()} == {(k, 0.0, 2) for k in range(150)}


def test_overlap_is_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(responses, "ROWS_PER_TASK", 10)
    learned = spark.range(200).selectExpr("id as x", "id / 2 as y")
    scored = spark.range(100, 300).selectExpr("id as x", "id / 2 as y", "id % 2 as label", "0 as prediction")
    spread, added = (responses.overlap(learned, scored, ["x", "y"], "label", repeated=r) for r in (False, True))
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and ", 40" in plan
    assert spread.collect() == added.collect() == [(200, 100, 0.5, 0.5, 0.5)]
