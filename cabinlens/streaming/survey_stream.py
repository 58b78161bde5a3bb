"""Clean, count and score survey responses continuously as they land.

All jobs read landing Parquet files with Structured Streaming, in arrival order and
about a gigabyte at a time, and keep their progress in a checkpoint folder:

* ``clean_stream`` appends each response's cleaned row to a Parquet table through
  the file sink, whose commit log makes every micro-batch exactly-once: after any
  stop and restart each landed row is in the table once.
* ``class_balance_stream`` keeps running counts per label in the streaming state
  store; each micro-batch rewrites the small counts table, so a replayed batch
  leaves the same table.
* ``monitor_stream`` keeps running sums of answers and predictions per day.

``trigger(availableNow=True)`` processes what has landed and stops, which is how a
scheduled job runs them; a long-running deployment uses a processing-time trigger
with the same code.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.expressions import utc_day
from cabinlens.operators import trees
from cabinlens.operators.clean import clean_survey, feature_table
from cabinlens.plans.models import ensemble_of
from cabinlens.session import work_path
from cabinlens.sources.tables import RAW_SCHEMA


def landing_stream(spark: SparkSession, landing: str, split: str = "train",
                   files_per_batch: int | None = None, file_glob: str | None = None, batch_bytes: int = 1 << 30) -> DataFrame:
    """Raw responses landing in folder ``landing`` (only files and folders of part files
    whose name matches ``file_glob`` when given), tagged with ``split``.  A batch takes
    ``files_per_batch`` files, or without that about ``batch_bytes`` of them."""
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.schema(RAW_SCHEMA).option(*size)
    if file_glob:  # a bracket makes a plain name a pattern too, which may match a single file
        landing = f"{landing}/[{file_glob[0]}]{file_glob[1:]}"
    raw = reader.parquet(landing)
    return raw.select(F.lit(split).alias("split"), *raw.columns)


def _paths(spark: SparkSession, job: str, landing: str) -> tuple[str, str]:
    key = hashlib.sha1(os.path.abspath(landing).encode()).hexdigest()[:16]
    base = work_path(spark, "streams", job, key)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def clean_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                 split: str = "train", files_per_batch: int | None = None, available_now: bool = True,
                 file_glob: str | None = None):
    """Start the cleaning stream into a Parquet table; returns the streaming query."""
    cleaned = clean_survey(landing_stream(spark, landing, split, files_per_batch, file_glob))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def class_balance_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         file_glob: str | None = None):
    """Start the running label counts stream; each batch rewrites the counts table."""
    cleaned = clean_survey(landing_stream(spark, landing, "train", files_per_batch, file_glob))
    counts = cleaned.groupBy(presets.TARGET).agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monitor_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, ensemble: trees.Ensemble, version: str,
                   available_now: bool = True, file_glob: str | None = None, batch_bytes: int = 1 << 30):
    """Start the stream that compares a stored model with the answers, per day of submission.

    The state holds one row of sums per day and no day is ever closed, so a response counts on
    its day however late it lands.  Each batch rewrites the small table of days.
    """
    raw = landing_stream(spark, landing, "test", None, file_glob, batch_bytes)
    table = feature_table(clean_survey(raw, ["submitted_at"]), presets.model_version(version).table_version, ["submitted_at"])
    scored = trees.score(table, ensemble, ["submitted_at", presets.TARGET])
    sums = scored.groupBy(utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(presets.TARGET).alias("satisfied"), F.sum("prediction").alias("predicted"),
        F.count_if(F.col(presets.TARGET) == F.col("prediction")).alias("right"))

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = sums.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monitor(spark: SparkSession, sink: str) -> DataFrame:
    """Per day: rows, satisfied_share, predicted_share and accuracy."""
    return spark.read.parquet(sink).select("day", "rows", *[(F.col(c) / F.col("rows")).alias(name) for c, name in (
        ("satisfied", "satisfied_share"), ("predicted", "predicted_share"), ("right", "accuracy"))])


def stream_model_monitor(spark: SparkSession, data_dir: str, version: str = presets.DEFAULT_VERSION) -> DataFrame:
    """Run the monitoring stream over the test responses (resuming from its checkpoint if it ran before)."""
    label = presets.model_version(version).label
    sink, checkpoint = _paths(spark, f"monitor-{label}", os.path.join(data_dir, "test_raw.parquet"))
    monitor_stream(spark, data_dir, sink, checkpoint, ensemble_of(spark, data_dir, label), label,
                   file_glob="test_raw.parquet").awaitTermination()
    return read_monitor(spark, sink)


def read_class_balance(spark: SparkSession, sink: str) -> DataFrame:
    """The counts table with each label's share of all rows."""
    counts = spark.read.parquet(sink)
    return counts.select(presets.TARGET, F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def stream_clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream over the training responses of a data folder and return the
    appended cleaned table (resuming from the job's checkpoint if it ran before)."""
    sink, checkpoint = _paths(spark, "clean_survey", os.path.join(data_dir, "train_raw.parquet"))
    clean_stream(spark, data_dir, sink, checkpoint, file_glob="train_raw.parquet").awaitTermination()
    return spark.read.parquet(sink)


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running-count stream over the training responses and return the counts
    with shares (resuming from the job's checkpoint if it ran before)."""
    sink, checkpoint = _paths(spark, "class_balance", os.path.join(data_dir, "train_raw.parquet"))
    class_balance_stream(spark, data_dir, sink, checkpoint,
                         file_glob="train_raw.parquet").awaitTermination()
    return read_class_balance(spark, sink)
