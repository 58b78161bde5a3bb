"""Exact quantiles by linear interpolation between closest ranks, computed distributedly.

Values are first de-duplicated into (group, value, count) with a partial
aggregation, cumulative counts come from bucketed prefix sums, and each needed
rank is found by a range join against a broadcast of the (group, rank) targets,
whose size is groups x 2 x quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.functions.ranking import prefix_sums


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per group, the array ``q`` of quantiles of the non-NULL values of ``col``.

    ``weight`` names a column that says how many rows each row stands for.

    For n values sorted ascending, quantile p sits at position h = (n - 1) p and is
    x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]).
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    values = df.where(F.col(col).isNotNull()).select(*group_cols, F.col(col).cast("double").alias("v"), (F.col(weight) if weight else F.lit(1)).alias("_weight"))
    counts = values.groupBy(*group_cols, "v").agg(F.sum("_weight").alias("c"))
    cum = prefix_sums(counts, ["v"], ["c"], group_cols)
    sizes = counts.groupBy(*group_cols).agg(F.sum("c").alias("n"))

    # Targets: for each group and quantile, the two ranks that bracket position h.
    probs_df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "qi int, p double")
    h = (F.col("n") - 1) * F.col("p")
    targets = sizes.crossJoin(F.broadcast(probs_df)).select(
        *[F.col(g).alias(f"_t_{g}") for g in group_cols], "qi", h.alias("h"),
        F.explode(F.array(F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1))).alias("rank"))
    targets = targets.dropDuplicates([*[f"_t_{g}" for g in group_cols], "qi", "rank"])
    # rank r is held by the value whose cumulative range [c_before, c_before + c) covers r.
    cond = [F.col(g) == F.col(f"_t_{g}") for g in group_cols] + [
        F.col("c_before") <= F.col("rank"), F.col("rank") < F.col("c_before") + F.col("c")]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    hits = F.broadcast(targets).join(cum, cond_all).select(*group_cols, "qi", "h", "rank", "v")
    per_q = hits.groupBy(*group_cols, "qi", "h").agg(
        F.min_by("v", "rank").alias("lo"), F.max_by("v", "rank").alias("hi"))
    frac = F.col("h") - F.floor(F.col("h"))
    per_q = per_q.select(*group_cols, "qi", (F.col("lo") + frac * (F.col("hi") - F.col("lo"))).alias("qv"))
    return per_q.groupBy(*group_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("qi", "qv"))), lambda s: s["qv"]).alias("q"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), relative_error: float = 0.001) -> DataFrame:
    """Per group, approximate quantiles with bounded memory (Greenwald-Khanna sketches).

    The rank of each returned value is within ``relative_error`` x n of the exact one.
    """
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    values = df.where(F.col(col).isNotNull())
    return values.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("q"))
