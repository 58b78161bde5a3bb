"""Read the survey, parameter and model tables with declared schemas.

Raw survey splits are read with an explicit schema so that type drift in a landing
file fails loudly instead of silently changing the plan; Parquet column pruning and
filter pushdown still apply because the read is a plain ``spark.read.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("type_of_travel", T.StringType()),
    T.StructField("travel_class", T.StringType()),
    T.StructField("flight_distance", T.LongType()),
    T.StructField("inflight_wifi_service", T.LongType()),
    T.StructField("departure_arrival_time_convenient", T.LongType()),
    T.StructField("ease_of_online_booking", T.LongType()),
    T.StructField("gate_location", T.LongType()),
    T.StructField("food_and_drink", T.LongType()),
    T.StructField("online_boarding", T.LongType()),
    T.StructField("seat_comfort", T.LongType()),
    T.StructField("inflight_entertainment", T.LongType()),
    T.StructField("onboard_service", T.LongType()),
    T.StructField("leg_room_service", T.LongType()),
    T.StructField("baggage_handling", T.LongType()),
    T.StructField("checkin_service", T.LongType()),
    T.StructField("inflight_service", T.LongType()),
    T.StructField("cleanliness", T.LongType()),
    T.StructField("departure_delay_in_minutes", T.LongType()),
    T.StructField("arrival_delay_in_minutes", T.DoubleType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STORED_PARAMS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("n_estimators", T.LongType()),
    T.StructField("max_depth", T.LongType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("num_leaves", T.LongType()),
    T.StructField("min_child_samples", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

MODEL_NODES_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("tree_id", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("default_left", T.BooleanType()),
    T.StructField("left_child", T.LongType()),
    T.StructField("right_child", T.LongType()),
    T.StructField("leaf_value", T.DoubleType()),
])

_SCHEMAS = {
    "train_raw": RAW_SCHEMA,
    "test_raw": RAW_SCHEMA,
    "stored_params": STORED_PARAMS_SCHEMA,
    "model_nodes": MODEL_NODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """One raw survey split ('train' or 'test') with a leading ``split`` column."""
    if split not in ("train", "test"):
        raise ValueError(f"unknown split {split!r}")
    raw = read_table(spark, data_dir, f"{split}_raw")
    return raw.select(F.lit(split).alias("split"), *raw.columns)


def read_raw(spark: SparkSession, data_dir: str, splits=("train", "test")) -> DataFrame:
    """Raw survey rows of the given splits, stacked, each tagged with its split.

    The union is narrow (no shuffle): each split keeps its own file partitions.
    """
    frames = [read_raw_split(spark, data_dir, s) for s in splits]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
