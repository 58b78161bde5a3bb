"""Profiles, histograms, associations and helpers: reference SQL, hand cases, brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabinlens.functions.quantiles import exact_quantiles
from cabinlens.functions.ranking import prefix_sums, row_positions
from cabinlens.operators import association, histograms, profile, rates
from cabinlens.plans import models, profiling, reference_sql
from cabinlens.sources.tables import read_raw
from conftest import assert_frames_match, duckdb_query


@pytest.mark.parametrize("name,query", [
    ("key_uniqueness", profiling.key_uniqueness),
    ("class_balance", profiling.class_balance),
    ("pivot_counts", profiling.pivot_counts),
    ("pair_density", profiling.pair_density),
    ("level_rates", profiling.level_rates),
    ("load_params", models.load_params),
    ("histogram_fixed", profiling.histogram_fixed),
    ("segment_rates", profiling.segment_rates),
    ("cohort_breakdown", profiling.cohort_breakdown),
])
def test_matches_reference_sql(spark, odd_dir, name, query):
    expected = duckdb_query(odd_dir, reference_sql.text(name))
    assert_frames_match(query(spark, odd_dir), expected)


def test_missing_context_bins(spark):
    rows = [("s", None, d) for d in (0, 4, 5, 190, 195, 196, None)] + [("s", 1.0, 3)]
    raw = spark.createDataFrame(rows, "split string, a double, d bigint")
    got = {r.bin_start: r for r in histograms.missing_context(raw, "a", "d").collect()}
    assert len(got) == 39
    assert got[0].rows == 2 and got[5].rows == 1 and got[190].rows == 2
    assert got[0].missing_rows == 7 and got[0].zero_departure == 1


def test_log_edges():
    edges = histograms.log_edges()
    assert len(edges) == 44
    assert edges[10] == pytest.approx(11.123546, abs=1e-6)
    assert edges[-1] == pytest.approx(1600.0)


def test_histogram_fixed_closes_last_bin(spark):
    df = spark.createDataFrame([("s", 0, 0), ("s", 10, 1), ("s", 20, 1), ("s", -3, 0), ("s", None, 1)],
                               "split string, x bigint, satisfied bigint")
    got = sorted((r.bin_start, r.satisfied, r.rows) for r in histograms.histogram_fixed(df, ["x"]).collect())
    assert got == [(0, 0, 1), (10, 1, 2)]


def test_bucket_of_matches_search(spark):
    edges = histograms.log_edges()
    values = [-1.0, 0.0, 0.5, 9.0, 10.0, 11.2, 100.0, 1599.0, 1600.0, 1600.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(histograms.bucket_of(F.col("x"), edges)).collect()]
    expected = []
    for v in values:
        if v < edges[0] or v > edges[-1]:
            expected.append(None)
        else:
            expected.append(min(int(np.searchsorted(edges, v, side="right")) - 1, len(edges) - 2))
    assert got == expected


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 50, 500).astype(float)
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 3.0)], "g string, v double") \
        .repartition(7)
    got = {r.g: r.q for r in exact_quantiles(df, "v", [0.05, 0.25, 0.75, 0.95], ["g"]).collect()}
    assert got["a"] == pytest.approx(list(np.percentile(values, [5, 25, 75, 95])))
    assert got["b"] == pytest.approx([3.0] * 4)


def test_prefix_sums_and_positions_are_exact(spark):
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 40, 300)
    df = spark.createDataFrame([(int(k % 2), int(k), 1) for k in keys], "g int, k bigint, one int")
    counts = df.groupBy("g", "k").agg(F.sum("one").alias("n"))
    got = {(r.g, r.k): r.n_before for r in prefix_sums(counts, ["k"], ["n"], ["g"], buckets=4).collect()}
    for (g, k), before in got.items():
        assert before == sum(1 for x in keys if x % 2 == g and x < k)
    pos = row_positions(df.repartition(5), "k", ["g"], salt=3, buckets=4).collect()
    for g in (0, 1):
        mine = sorted((r.k, r.pos) for r in pos if r.g == g)
        assert [p for _, p in sorted(mine, key=lambda t: t[1])] == list(range(len(mine)))
        ordered = sorted(mine, key=lambda t: t[1])
        assert [k for k, _ in ordered] == sorted(k for k, _ in mine)


def _cramers(spark, table):
    rows = [("s", "a", "b", str(i), str(j), n) for i, r in enumerate(table) for j, n in enumerate(r) if n]
    counts = spark.createDataFrame(rows, "split string, column_a string, column_b string, a string, b string, o bigint")
    return association.cramers_v_from_counts(counts).first().value


def test_cramers_v_hand_cases(spark):
    assert _cramers(spark, [[30, 10], [10, 30]]) == pytest.approx(0.464432, abs=1e-6)
    assert _cramers(spark, [[20, 5, 0], [5, 10, 10]]) == pytest.approx(0.616667, abs=1e-6)


def test_correlation_ratio_hand_case(spark):
    df = spark.createDataFrame([("s", "x", 1.0), ("s", "x", 2.0), ("s", "x", 3.0),
                                ("s", "y", 4.0), ("s", "y", 5.0), ("s", "y", 6.0)], "split string, g string, v double")
    got = association.correlation_ratio_pairs(df, ["g"], ["v"]).first().value
    assert got == pytest.approx(0.878310, abs=1e-6)


def test_association_matrix_shape_and_measures(spark, small_dir):
    out = profiling.association_matrix(spark, small_dir).collect()
    assert len(out) == 2 * 276
    by = {(r.split, r.column_a, r.column_b): r for r in out}
    assert by[("train", "gender", "class")].measure == "cramers_v"
    assert by[("train", "id", "gender")].measure == "correlation_ratio"
    assert by[("train", "age", "flight_distance")].measure == "pearson"
    assert all(r.value is not None and not math.isnan(r.value) for r in out)


def test_pivot_label_format(spark):
    df = spark.createDataFrame([("s", 1, 1, 1), ("s", 1, 1, 1), ("s", 1, 1, 0), ("s", 1, 1, 1), ("s", 2, 2, 1)],
                               "split string, r bigint, c bigint, satisfied bigint")
    got = {(x.r, x.c): x for x in rates.pivot_mean_sem(df, "r", "c").collect()}
    assert got[(1, 1)].rate == 0.75 and got[(1, 1)].std_error == pytest.approx(0.25)
    assert got[(1, 1)].label == "0.75\n(0.250)"
    assert got[(2, 2)].std_error is None and got[(2, 2)].label == "1.00\n(nan)"


def test_raw_quality_report_counts(spark, odd_dir):
    out = {(r.split, r.column): r for r in profiling.raw_quality_report(spark, odd_dir).collect()}
    assert len(out) == 52
    raw = spark.read.parquet(f"{odd_dir}/train_raw.parquet")
    assert out[("train", "id")].distinct == raw.select("id").distinct().count()
    assert out[("train", "gender")].fractional is None
    assert out[("train", "arrival_delay_in_minutes")].fractional == raw.where(
        F.col("arrival_delay_in_minutes") % 1 != 0).count()


def test_cohort_breakdown_offsets(spark, small_dir):
    out = profiling.cohort_breakdown(spark, small_dir).collect()
    for (split, feature) in {(r.split, r.feature) for r in out}:
        part = sorted((r for r in out if r.split == split and r.feature == feature), key=lambda r: r.rank)
        assert sum(r.share for r in part) == pytest.approx(1.0)
        running = 0.0
        for r in part:
            assert r.share_before == pytest.approx(running)
            running += r.share


def test_approx_key_uniqueness_within_two_percent(spark, mid_dir):
    exact = {r.split: r.distinct_ids for r in profiling.key_uniqueness(spark, mid_dir).collect()}
    for r in profiling.approx_key_uniqueness(spark, mid_dir).collect():
        assert abs(r.distinct_ids_estimate - exact[r.split]) <= 0.02 * exact[r.split]


def test_profiles_do_not_fail_on_odd_rows(spark, odd_dir):
    for q in (profiling.table_profile, profiling.missing_counts, profiling.string_domains,
              profiling.histogram_auto, profiling.histogram_log, profiling.row_score_distribution,
              profiling.segment_rates, profiling.pivot_mean_sem, profiling.missing_context,
              profiling.histogram_fixed, profiling.pair_correlation):
        assert q(spark, odd_dir).count() > 0


def test_string_domains_keep_long_values(spark, odd_dir):
    values = [r.value for r in profiling.string_domains(spark, odd_dir).collect() if r.value]
    assert max(len(v) for v in values) > 1000


def test_pearson_pairs_match_numpy(spark, small_dir):
    from cabinlens import presets
    from cabinlens.plans.survey import cleaned
    df = cleaned(spark, small_dir)
    numeric = ["age", "flight_distance", "departure_delay", "arrival_delay", "satisfied", "wifi_service"]
    got = {(r.split, r.column_a, r.column_b): r.value for r in association.pearson_pairs(df, numeric).collect()}
    pdf = df.select("split", *numeric).toPandas()
    for split in ("train", "test"):
        part = pdf[pdf.split == split][numeric].astype(float).fillna(0.0).to_numpy()
        corr = np.corrcoef(part, rowvar=False)
        for i in range(len(numeric)):
            for j in range(i + 1, len(numeric)):
                assert got[(split, numeric[i], numeric[j])] == pytest.approx(corr[i, j], abs=1e-9)


def test_distinct_values_are_counted_by_tasks_of_one_column(spark, small_dir, capsys):
    raw = read_raw(spark, small_dir, ("train",))
    profile.raw_quality_report(raw).explain()
    assert capsys.readouterr().out.count("FileScan parquet") >= len(raw.columns) - 1
