"""Outcome rates by level, grid cell, segment and cohort.

Every operator aggregates the rows first (one exchange, map-side partial
aggregation) and applies windows only to the aggregated rows, whose size is
bounded by the number of levels, never by the number of survey rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.expressions import decode_flag

COUNTED_TOGETHER = 3
"""Features whose combinations of levels are counted in one pass over the rows."""


def share_in_group(counts: DataFrame, group_cols: Sequence[str], count_col: str = "rows",
                   name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over ``group_cols`` to an aggregated table."""
    w = Window.partitionBy(*group_cols)
    return counts.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def running_share(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  share_col: str = "share", name: str = "share_before") -> DataFrame:
    """Add the total of the shares ranked before each row (0 for the first)."""
    w = (Window.partitionBy(*group_cols).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(name, F.coalesce(F.sum(share_col).over(w), F.lit(0.0)))


def rate_by(df: DataFrame, group_cols: Sequence[str], label: str = presets.TARGET) -> DataFrame:
    """Per group: rows, mean label and its standard error (sample sd / sqrt(rows)).

    The standard error is NULL for a one-row group.
    """
    y = F.col(label).cast("double")
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("rate"),
        (F.stddev_samp(y) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )


def label_counts(df: DataFrame, group_cols: Sequence[str],
                 label: str = presets.TARGET) -> DataFrame:
    """Rows per group and label, with each label's share of the group."""
    counts = df.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("rows"))
    return share_in_group(counts, group_cols)


def pivot_counts(df: DataFrame, row: str, col: str, group: str = "split") -> DataFrame:
    """Rows per (row, col) cell per group; NULL cells left out, empty cells absent."""
    cells = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    return cells.groupBy(group, row, col).agg(F.count(F.lit(1)).alias("rows"))


def mean_sem_label(rate: Column, sem: Column) -> Column:
    """Display label: rate with 2 decimals, newline, standard error with 3 in parentheses."""
    # Round half to even first, as Python's formatting does for exact halves.
    sem_text = F.when(sem.isNull(), F.lit("(nan)")) \
        .otherwise(F.format_string("(%.3f)", F.bround(sem, 3)))
    return F.concat(F.format_string("%.2f", F.bround(rate, 2)), F.lit("\n"), sem_text)


def pivot_mean_sem(df: DataFrame, row: str, col: str, group: str = "split",
                   label: str = presets.TARGET) -> DataFrame:
    """Label rate and standard error on the (row, col) grid per group, with a display label."""
    cells = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    out = rate_by(cells, [group, row, col], label)
    return out.withColumn("label", mean_sem_label(F.col("rate"), F.col("std_error")))


def level_rates(df: DataFrame, features: Sequence[str], group: str = "split",
                label: str = presets.TARGET) -> DataFrame:
    """Rows and label share per feature level, for many features.

    Rows are counted per combination of the levels of a few features, and only these
    counts are unpivoted into (feature, level) text pairs; NULL levels are left out.
    """
    features, parts = list(features), []
    for start in range(0, len(features), COUNTED_TOGETHER):
        some = features[start:start + COUNTED_TOGETHER]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in some
        ])).alias("kv")
        counts = df.groupBy(group, label, *some).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(group, label, "rows", stacked).select(group, label, "rows", "kv.*"))
    long = reduce(DataFrame.unionByName, parts).where(F.col("level").isNotNull())
    keys = [group, "feature", "level"]
    return share_in_group(long.groupBy(*keys, label).agg(F.sum("rows").alias("rows")), keys)


def segment_rates(df: DataFrame, group: str = "split", label: str = presets.TARGET) -> DataFrame:
    """Label share by travel type in and out of business class, and by class in and
    out of business travel.

    ``in_segment`` is false for every row outside the segment, NULL included.
    """
    travel_type = decode_flag("is_personal_travel", presets.PERSONAL_VALUE, presets.BUSINESS_TRAVEL_VALUE)
    in_business_class = F.coalesce(F.col("class") == F.lit(presets.BUSINESS_CLASS_VALUE), F.lit(False))
    in_business_travel = travel_type == F.lit(presets.BUSINESS_TRAVEL_VALUE)
    settings = F.explode(F.array(
        F.struct(F.lit("class").alias("setting"), in_business_class.alias("in_segment"),
                 travel_type.alias("level")),
        F.struct(F.lit("travel_type").alias("setting"), in_business_travel.alias("in_segment"),
                 F.col("class").alias("level")),
    )).alias("s")
    long = df.select(group, label, settings).select(group, label, "s.*")
    long = long.where(F.col("level").isNotNull())
    return label_counts(long, [group, "setting", "in_segment", "level"], label)


def cohort_breakdown(df: DataFrame, cohort: Column, features: Sequence[str],
                     group: str = "split") -> DataFrame:
    """Within a cohort: each feature value's share, rank (largest first) and stacked offset."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in features
    ])).alias("kv")
    long = df.where(cohort).select(group, stacked).select(group, "kv.*")
    long = long.where(F.col("value").isNotNull())
    counts = long.groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    shares = share_in_group(counts, [group, "feature"])
    order = [F.col("share").desc(), F.col("value").asc()]
    ranked = shares.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group, "feature").orderBy(*order)).cast("bigint"))
    return running_share(ranked, [group, "feature"], order) \
        .select(group, "feature", "value", "rows", "share", "rank", "share_before")
