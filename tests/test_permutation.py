"""Label permutation of repeated rows, streams over tables of several files, and jobs that share a store."""

from pyspark.sql import functions as F
from cabinlens.streaming import survey_stream


def _labelled(spark):
    return spark.range(3000).select((F.col("id") % 3).alias("kind"), F.lit(None).cast("string").alias("note"),
                                    F.when(F.col("id") % 10 < 3, 1).when(F.col("id") % 10 < 9, 0).alias("label"))


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/train_raw.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "train_raw.parquet"))
    assert survey_stream.stream_clean_survey(spark, str(tmp_path)).count() == raw.count()
    assert survey_stream.stream_class_balance(spark, str(tmp_path)).agg(F.sum("rows")).first()[0] == raw.count()
