"""Sampling, folds, encoders, training export and streaming restarts."""

import os

import numpy as np
import pytest

from cabinlens.operators import encode, trees
from cabinlens.plans import survey
from cabinlens.sources.tables import read_table
from cabinlens.streaming import survey_stream


def _rows(spark, small_dir):
    return survey.features(spark, small_dir, 4, ("train",))


def test_scaler_hand_case(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0), (None, 5.0)], "a double, c double")
    scaler = encode.fit_scaler(df, ["a", "c"])
    got = [r[0] for r in df.select(scaler.column("a")).collect()]
    assert got[:4] == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert got[4] is None
    assert [r[0] for r in df.select(scaler.column("c")).collect()] == [0.0] * 5


def test_one_hot_layout_and_unseen_category(spark):
    train_rows = spark.createDataFrame([("Eco",), ("Business",), ("Eco Plus",), ("Eco",)], "k string")
    enc = encode.fit_one_hot(train_rows, ["k"])
    assert enc.categories["k"] == ["Business", "Eco", "Eco Plus"]
    assert [i for i, _ in enc.kept("k")] == [0, 1, 2]
    two = encode.fit_one_hot(spark.createDataFrame([("Male",), ("Female",)], "g string"), ["g"])
    assert [c for _, c in two.kept("g")] == ["Male"]
    layout = encode.one_hot_layout(spark.createDataFrame([("b", "x"), (None, "y"), ("B", "x"), ("b", "x")], "k string, g string"), ["k", "g"])
    assert sorted(map(tuple, layout.collect()), key=lambda r: (r[0], r[2])) == [
        ("g", "x", 0, False, "g (x)"), ("g", "y", 1, True, "g (y)"),
        ("k", "B", 0, True, "k (B)"), ("k", "b", 1, True, "k (b)"), ("k", None, 2, True, "k (NULL)")]
    assert encode.one_hot_layout(train_rows, []).count() == 0
    unseen = spark.createDataFrame([("Eco",), ("eco",)], "k string")
    with pytest.raises(Exception):
        unseen.select(*[c for _, c in enc.columns("k")]).collect()


def test_clean_stream_survives_restart(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "train_raw.parquet"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    parts = raw.orderBy("loaded_at").randomSplit([1.0, 1.0, 1.0], seed=7)
    sink, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    parts[0].coalesce(1).write.parquet(os.path.join(landing, "a"))
    for f in os.listdir(os.path.join(landing, "a")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(landing, "a", f), os.path.join(landing, "part-a.parquet"))
    survey_stream.clean_stream(spark, landing, sink, ckpt, file_glob="part-*.parquet").awaitTermination()
    # Restart twice: once with nothing new, once after two more files have landed.
    survey_stream.clean_stream(spark, landing, sink, ckpt, file_glob="part-*.parquet").awaitTermination()
    for name, part in (("b", parts[1]), ("c", parts[2])):
        part.coalesce(1).write.parquet(os.path.join(landing, name))
        for f in os.listdir(os.path.join(landing, name)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(landing, name, f), os.path.join(landing, f"part-{name}.parquet"))
    survey_stream.clean_stream(spark, landing, sink, ckpt, file_glob="part-*.parquet").awaitTermination()
    got = spark.read.parquet(sink)
    expected = survey.cleaned(spark, small_dir, ("train",))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_streams_take_many_files_in_one_batch(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    read_table(spark, small_dir, "train_raw").repartition(6).write.parquet(landing)
    for name, start in (("clean", survey_stream.clean_stream), ("balance", survey_stream.class_balance_stream)):
        progress = tmp_path / name
        start(spark, landing, str(tmp_path / f"{name}-table"), str(progress), file_glob="part-*.parquet").awaitTermination()
        assert [f.name for f in (progress / "commits").iterdir() if f.name.isdigit()] == ["0"]


def test_class_balance_stream_counts(spark, small_dir, tmp_path):
    sink, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for _ in range(2):
        survey_stream.class_balance_stream(spark, small_dir, sink, ckpt,
                                           file_glob="train_raw.parquet").awaitTermination()
    got = {r.satisfied: r.rows for r in survey_stream.read_class_balance(spark, sink).collect()}
    expected = {r.satisfied: r["count"] for r in survey.cleaned(spark, small_dir, ("train",))
                .groupBy("satisfied").count().collect()}
    assert got == expected
