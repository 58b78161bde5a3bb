"""Survey responses as such: each one once, and which of them repeat what a model has seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_TASK = 500_000


def _together(rows: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """``rows`` with equal values of ``columns`` in one task, in tasks of about ``ROWS_PER_TASK`` rows."""
    exact = [c for c in columns if not isinstance(rows.schema[c].dataType, T.FractionalType)]  # 0.0 and -0.0 are equal
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // ROWS_PER_TASK)
    return rows.repartition(tasks, *exact) if exact else rows


def each_response_once(rows: DataFrame, landed: str = "loaded_at", arrivals: str = "arrivals") -> DataFrame:
    """One row per set of rows that agree in everything but the time they landed.

    NULLs are equal and text is compared exactly. The earliest landing stays, and
    ``arrivals`` counts the rows. A count from an earlier pass is no part of a response.

    Most responses land once, so rows are brought together before they are grouped, in tasks of
    about ``ROWS_PER_TASK`` rows, however large the files are that they come from.
    """
    columns = [c for c in rows.columns if c != arrivals]
    answers = [c for c in columns if c != landed]
    found = _together(rows, answers, rows.count()).groupBy(*answers).agg(F.min(landed).alias(landed), F.count(F.lit(1)).alias(arrivals))
    return found.select(*columns, arrivals)


def overlap(learned: DataFrame, scored: DataFrame, inputs: Sequence[str], label: str, prediction: str = "prediction",
            repeated: bool = False) -> DataFrame:
    """How many rows of ``scored`` have inputs that occur in ``learned``, and how accurate their predictions are.

    Both tables are counted per distinct input in one shuffle, so neither has to fit in
    memory.  NULLs are equal.  Inputs that are mostly ``repeated`` are added up before the shuffle.
    Others are brought together first and counted in tasks of about ``ROWS_PER_TASK`` rows.
    """
    right = (F.col(label) == F.col(prediction)).cast("long")
    both = learned.select(*inputs, F.lit(1).alias("seen"), F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("right")) \
        .union(scored.select(*inputs, F.lit(0), F.lit(1).cast("long"), F.coalesce(right, F.lit(0))))
    if not repeated:
        both = _together(both, inputs, learned.count() + scored.count())
    each = both.groupBy(*inputs).agg(F.max("seen").alias("seen"), F.sum("rows").alias("rows"), F.sum("right").alias("right"))

    def total(column: str, seen: int):
        return F.coalesce(F.sum(F.when(F.col("seen") == seen, F.col(column))), F.lit(0))

    sums = each.agg(total("rows", 1).alias("seen_rows"), total("rows", 0).alias("new_rows"),
                    total("right", 1).alias("seen_right"), total("right", 0).alias("new_right"))
    rows = F.col("seen_rows") + F.col("new_rows")
    return sums.select(rows.alias("rows"), "seen_rows", F.try_divide("seen_rows", rows).alias("seen_share"),
                       F.try_divide("seen_right", "seen_rows").alias("accuracy_seen"),
                       F.try_divide("new_right", "new_rows").alias("accuracy_new"))
