"""Rows with categories that a model never saw are set aside, not scored as something else."""

import os

import pytest
from pyspark.sql import functions as F
from cabinlens.operators import encode


def test_unknown_categories_are_marked(spark):
    learned = spark.createDataFrame([("Eco",), ("Business",), ("Eco",)], "class string")
    rows = spark.createDataFrame([(1, "Eco"), (2, "eco"), (3, None), (4, "Business ")], "id long, class string")
    marked = encode.mark_unknown(rows, learned, ["class"])
    assert {r.id: r.unknown for r in marked.collect()} == {1: False, 2: True, 3: True, 4: True}
    with_null = learned.union(spark.createDataFrame([(None,)], "class string"))
    assert {r.id for r in encode.mark_unknown(rows, with_null, ["class"]).where("unknown").collect()} == {2, 4}


@pytest.fixture
def tables_with_new_class(spark, small_dir, tmp_path):
    """The survey's tables, and three test rows more whose class is made up for the test."""
    for name in ("train_raw", "test_raw"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "test_raw":
            rows = rows.union(rows.limit(3).withColumn("travel_class", F.lit("First (new)")))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
