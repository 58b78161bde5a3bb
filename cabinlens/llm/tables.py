"""Reading tables, and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.session import work_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Workspace:
    """Intermediate tables of one run, each written once to shared storage.

    A written table ends the lineage: whoever reads it later gets the same rows, also
    after an executor was lost.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, f"{name}-{uuid.uuid4().hex}")
        self.written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` and return the stored copy."""
        path = f"{self.root}/{self.written}"
        self.written += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells rows apart that share an id but not the text, for decisions that rest on the text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def without(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose row_key() is in the only column of `keys`."""
    gone = Workspace(docs.sparkSession, "dropped").keep(keys.toDF("__key").distinct())
    return docs.join(gone, row_key(id_col, text_col) == gone["__key"], "left_anti")
