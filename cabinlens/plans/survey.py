"""Survey preparation jobs: cleaned survey, feature tables, and the table-building job.

Each function takes ``(spark, data_dir)``, reads the raw splits of that folder and
returns a lazy DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens import presets
from cabinlens.operators import clean, rates
from cabinlens.operators.responses import each_response_once
from cabinlens.operators.validate import validate
from cabinlens.session import work_path
from cabinlens.sources.tables import RAW_SCHEMA, read_raw


def cleaned(spark: SparkSession, data_dir: str, splits=presets.SPLITS) -> DataFrame:
    """Cleaned survey rows of the given splits, tagged with ``split``."""
    return clean.clean_survey(read_raw(spark, data_dir, splits))


def features(spark: SparkSession, data_dir: str, table_version: int,
             splits=presets.SPLITS) -> DataFrame:
    """Feature table ``table_version`` of the given splits."""
    return clean.feature_table(cleaned(spark, data_dir, splits), table_version)


def version_rows(spark: SparkSession, data_dir: str, version: str,
                 splits=presets.SPLITS) -> DataFrame:
    """The feature-table rows a model version reads."""
    return features(spark, data_dir, presets.model_version(version).table_version, splits)


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw splits cleaned: snake_case names, 0/1 flags, imputed arrival delay."""
    return cleaned(spark, data_dir)


def features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table v1 of both splits."""
    return features(spark, data_dir, 1)


def features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table v2 of both splits."""
    return features(spark, data_dir, 2)


def features_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table v3 of both splits."""
    return features(spark, data_dir, 3)


def features_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table v4 of both splits."""
    return features(spark, data_dir, 4)


def select_features(spark: SparkSession, data_dir: str,
                    version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Model inputs of a version in model order, framed by split, id and label."""
    return clean.select_features(version_rows(spark, data_dir, version), version)


def satisfaction_by_wifi_and_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction rate and its standard error by recoded wifi rating and travel reason,
    on the training rows of feature table v4."""
    rows = features(spark, data_dir, 4, splits=("train",))
    return rates.rate_by(rows, ["wifi_service", "is_personal_travel"])


_TABLES = ("cleaned", "features_v1", "features_v2", "features_v3", "features_v4")


def build_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the cleaned table and feature tables v1 to v4 per split as Parquet.

    Tables are written as ``{out_dir}/{table}/split={split}``; the cleaned tables are
    written first, then each feature table is derived from the written cleaned table,
    so the raw files are read once.  Each table replaces its earlier copy.  Returns
    one row per written table with its row count and the number of its columns without
    split and, in feature tables, id.
    """
    out_dir = out_dir or work_path(spark, "tables")
    cleaned_path = os.path.join(out_dir, "cleaned")
    # Dynamic partition overwrite replaces exactly the splits written now.
    cleaned(spark, data_dir).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("split").parquet(cleaned_path)
    stored = spark.read.parquet(cleaned_path)
    for version in (1, 2, 3, 4):
        table = clean.feature_table(stored, version)
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("split").parquet(os.path.join(out_dir, f"features_v{version}"))
    results = []
    for name in _TABLES:
        written = spark.read.parquet(os.path.join(out_dir, name))
        results.append(written.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table"), "split", "rows",
                               F.lit(len(written.columns) - (1 if name == "cleaned" else 2)).cast("bigint").alias("columns")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    schema = T.StructType([T.StructField("table", T.StringType()), T.StructField("split", T.StringType()),
                           T.StructField("rows", T.LongType()), T.StructField("columns", T.LongType())])
    return spark.createDataFrame(out.collect(), schema)


def deduplicate_survey(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish both raw splits with every response once, however often it landed.

    Each split is a table of its own, ``{out_dir}/split=...``, which replaces an earlier one.
    """
    out_dir = out_dir or work_path(spark, "responses")
    for split in presets.SPLITS:
        once = each_response_once(read_raw(spark, data_dir, (split,)).drop("split"))
        once.write.mode("overwrite").parquet(os.path.join(out_dir, f"split={split}"))
    schema = T.StructType([T.StructField("split", T.StringType()), *RAW_SCHEMA, T.StructField("arrivals", T.LongType())])
    return spark.read.schema(schema).parquet(out_dir).select(*schema.fieldNames())


def validate_survey(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw response with its spelling variants resolved, and what makes it unusable.

    Usable responses are written to ``accepted``, with all raw columns, and the others as they
    came to ``quarantine``, with their problems.  Both have a table per split, which replaces an earlier one.
    """
    out_dir = out_dir or work_path(spark, "validated")
    ranges = dict.fromkeys(presets.RAW_RENAMES, presets.RATING_RANGE)
    found = []
    for split in presets.SPLITS:
        raw = read_raw(spark, data_dir, (split,)).drop("split")
        checked = validate(raw, presets.KNOWN_VALUES, ranges)
        checked.where("problems = ''").drop("problems").write.mode("overwrite").parquet(os.path.join(out_dir, "accepted", f"split={split}"))
        as_read = raw.withColumn("_raw", F.struct("*"))
        rejected = validate(as_read, presets.KNOWN_VALUES, ranges).where("problems <> ''").select("_raw.*", "problems")
        rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"split={split}"))
        found.append(checked.select(F.lit(split).alias("split"), "id", *presets.KNOWN_VALUES, "submitted_at", "loaded_at", "problems"))
    return found[0].union(found[1])


def dated_features(spark: SparkSession, data_dir: str, version: str, splits=presets.SPLITS, keep=("submitted_at", "loaded_at")) -> DataFrame:
    """version_rows() with further columns of the raw or cleaned survey."""
    raw = read_raw(spark, data_dir, splits)
    survey = clean.clean_survey(raw, [c for c in keep if c in raw.columns and c not in presets.CLEANED_COLS])
    table = presets.model_version(version).table_version
    return clean.feature_table(survey, table, [c for c in keep if c not in presets.FEATURE_TABLES[table].columns])
