"""Correcting a model's probabilities so that they match observed shares."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens import presets

STEPS = "step bigint, probability_from double, calibrated double, train_rows bigint"


def fit_steps(counts: DataFrame, prob: str = "probability") -> DataFrame:
    """The non-decreasing step function of the probability that is closest to the label, by least squares.

    counts: one row per distinct probability, with ``n`` rows of which ``positive`` have label 1.
    Spark ML pools neighbouring probabilities.  Each step's value is then the exact share of its rows,
    and steps with equal shares are one.  Without rows there are no steps.
    """
    if counts.isEmpty():
        return counts.sparkSession.createDataFrame([], STEPS)
    points = counts.select(F.col(prob), "n", "positive", (F.col("positive") / F.col("n")).alias("share"), F.col("n").cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol=prob, labelCol="share", weightCol="weight", predictionCol="pooled").fit(points)
    pools = model.transform(points).groupBy("pooled").agg(F.min(prob).alias("low"), F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    steps = pools.groupBy((F.col("positive") / F.col("n")).alias("calibrated")).agg(F.min("low").alias("low"), F.sum("n").alias("n"))
    # There are far fewer steps than probabilities, and the fitted model already holds them all.
    found = sorted((r.low, r.calibrated, r.n) for r in steps.collect())
    return counts.sparkSession.createDataFrame([(k, *step) for k, step in enumerate(found, 1)], STEPS)


def check_steps(steps: DataFrame, counts: DataFrame, prob: str = "probability") -> DataFrame:
    """Add to each step how many rows of ``counts`` fall into it, and their share with label 1.

    Probabilities below the first step belong to it.
    """
    starts = [r.probability_from for r in steps.orderBy("step").select("probability_from").collect()]
    inner = [-float("inf"), *starts[1:], 2.0, float("inf")]  # no probability reaches 2
    placed = Bucketizer(splits=inner, inputCol=prob, outputCol="bucket").transform(counts.withColumn(prob, F.col(prob).cast("double")))
    tested = placed.groupBy((F.col("bucket") + 1).cast("bigint").alias("step")).agg(F.sum("n").alias("test_rows"), F.sum("positive").alias("positive"))
    return steps.join(tested, "step", "left").select(
        *steps.columns, F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        (F.col("positive") / F.col("test_rows")).alias(f"test_{presets.TARGET}_share"))
