"""Cleaning and feature tables: hand cases, reference SQL, column layouts, plan shape."""

import pytest
from pyspark.sql import Row

from cabinlens.functions.expressions import flag_equals, impute_from, recode_value, row_mean, row_median
from cabinlens.operators import clean
from cabinlens.plans import reference_sql, survey
from conftest import assert_frames_match, duckdb_query


def test_flag_is_exact_and_null_is_zero(spark):
    df = spark.createDataFrame([("satisfied",), ("Satisfied",), (None,), (" satisfied",)], "s string")
    got = [r[0] for r in df.select(flag_equals("s", "satisfied")).collect()]
    assert got == [1, 0, 0, 0]


def test_imputation_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(None, 7), (2.5, 0), (-2.5, 0), (None, None), (float("nan"), 4)],
                               "a double, d bigint")
    got = [r[0] for r in df.select(impute_from("a", "d")).collect()]
    assert got == [7, 3, -3, None, 4]


def test_recode_zero_keeps_null_and_other_values(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (None,), (9,)], "r bigint")
    assert [r[0] for r in df.select(recode_value("r")).collect()] == [3, 1, 5, None, 9]


def test_row_mean_and_median_skip_nulls(spark):
    df = spark.createDataFrame([(4, None, 2, None), (None, None, None, None), (0, 1, 4, 5), (0, 5, 4, 1)],
                               "a bigint, b bigint, c bigint, d bigint")
    got = df.select(row_mean(["a", "b", "c", "d"]).alias("m"), row_median(["a", "b", "c", "d"]).alias("md")).collect()
    assert got[0] == Row(m=3.0, md=3.0)
    assert got[1] == Row(m=None, md=None)
    assert got[2] == Row(m=2.5, md=2.5)
    assert got[3].m == 2.5


def test_cabin_rating_averages_recoded_values(spark):
    raw = spark.createDataFrame([(0, 5, 4, 1)], "seat_comfort bigint, inflight_entertainment bigint, "
                                                "leg_room bigint, cleanliness bigint")
    recoded = clean.recode_sentinel(raw, raw.columns)
    got = recoded.select(row_mean(raw.columns)).first()[0]
    assert got == 3.25


@pytest.mark.parametrize("version,count", [(1, 22), (2, 16), (3, 9), (4, 8)])
def test_feature_table_layouts(spark, small_dir, version, count):
    df = survey.features(spark, small_dir, version)
    model_facing = [c for c in df.columns if c not in ("split", "id")]
    assert len(model_facing) == count
    assert df.columns[:2] == ["split", "id"]


def test_feature_v3_column_order(spark, small_dir):
    assert survey.features_v3(spark, small_dir).columns == [
        "split", "id", "is_loyal_customer", "is_personal_travel", "arrival_delay", "satisfied",
        "online_boarding", "wifi_service", "is_business_class", "cabin_rating", "service_rating"]


def test_select_features_model_order(spark, small_dir):
    assert survey.select_features(spark, small_dir).columns == [
        "split", "id", "wifi_service", "online_boarding", "cabin_rating", "service_rating",
        "is_business_class", "is_loyal_customer", "is_personal_travel", "satisfied"]


@pytest.mark.parametrize("name,query", [
    ("clean_survey", survey.clean_survey),
    ("features_v4", survey.features_v4),
    ("satisfaction_by_wifi_and_travel", survey.satisfaction_by_wifi_and_travel),
])
def test_matches_reference_sql(spark, odd_dir, name, query):
    expected = duckdb_query(odd_dir, reference_sql.text(name))
    assert_frames_match(query(spark, odd_dir), expected)


def test_cleaning_chain_has_no_exchange(spark, small_dir):
    plan = survey.features_v4(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_clean_survey_keeps_every_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/train_raw.parquet").count() + \
        spark.read.parquet(f"{odd_dir}/test_raw.parquet").count()
    assert survey.clean_survey(spark, odd_dir).count() == raw


def test_build_feature_tables_replaces_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "tables")
    first = {(r.table, r.split): r.rows for r in survey.build_feature_tables(spark, small_dir, out).collect()}
    second = {(r.table, r.split): r.rows for r in survey.build_feature_tables(spark, small_dir, out).collect()}
    assert first == second
    assert len(first) == 10
    train_rows = spark.read.parquet(f"{small_dir}/train_raw.parquet").count()
    assert first[("features_v4", "train")] == train_rows


def test_segment_mask_and_decode_flag(spark):
    from cabinlens.functions.expressions import decode_flag, segment_mask
    df = spark.createDataFrame([("Business",), ("Eco",), (None,)], "c string")
    assert [r[0] for r in df.select(segment_mask("c", "==", "Business")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(segment_mask("c", "!=", "Business")).collect()] == [False, True, True]
    assert [r[0] for r in df.select(segment_mask("c", "missing")).collect()] == [False, False, True]
    flags = spark.createDataFrame([(1,), (0,), (None,)], "f bigint")
    got = [r[0] for r in flags.select(decode_flag("f", "Personal Travel", "Business Travel")).collect()]
    assert got == ["Personal Travel", "Business Travel", "Business Travel"]
