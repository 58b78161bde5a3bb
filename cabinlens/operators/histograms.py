"""Histograms with outcome shares, as tables.

Binning is arithmetic on the row (``floor``) or a balanced comparison tree over
literal edges, so it stays in generated code.  Rows are aggregated once per
(group, feature, bin, label); data-dependent edges (the maximum of a fixed-width
histogram, the range and quartiles of an automatic one) come from the aggregated
bins or from a small aggregate joined back as a broadcast of bounded size (one row
per group and feature).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.quantiles import exact_quantiles
from cabinlens.operators.rates import share_in_group


def _stack(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` into (feature, x double) rows, keeping ``keep`` columns."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features
    ])).alias("kv")
    return df.select(*keep, stacked).select(*keep, "kv.*")


def bucket_of(x: Column, edges: Sequence[float]) -> Column:
    """Index of the bin [e_i, e_{i+1}) holding ``x``, the last bin closed; NULL outside.

    Built as a balanced tree of comparisons over the literal edges, so the lookup
    costs log2(bins) comparisons per row inside generated code.
    """
    edges = [float(e) for e in edges]
    n_bins = len(edges) - 1

    def search(lo: int, hi: int) -> Column:
        # x is known to lie in [edges[lo], edges[hi + 1]] here.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(edges[mid]), search(lo, mid - 1)).otherwise(search(mid, hi))

    inside = (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1]))
    return F.when(inside, search(0, n_bins - 1))


def histogram_fixed(df: DataFrame, features: Sequence[str], width: float = 10.0,
                    group: str = "split", label: str = presets.TARGET) -> DataFrame:
    """Width-``width`` bins from 0 up to the first multiple of ``width`` at or above the
    maximum (at least one bin), last bin closed; negative and NULL values fall out.

    The maximum is aggregated together with the bin counts, so the rows are read
    and shuffled once; the closing of the last bin is applied to the aggregates.
    """
    long = _stack(df, features, [group, label]).where(F.col("x").isNotNull())
    binned = long.select(group, "feature", label, "x",
                         F.floor(F.col("x") / width).cast("bigint").alias("raw_bin"))
    counts = binned.groupBy(group, "feature", "raw_bin", label).agg(
        F.count(F.lit(1)).alias("rows"), F.max("x").alias("_max"))
    # The window runs over the aggregated bins (bounded by the bin count), not over rows.
    counts = counts.withColumn("_fmax", F.max("_max").over(Window.partitionBy(group, "feature")))
    last_edge = F.greatest(F.ceil(F.col("_fmax") / width) * width, F.lit(width))
    last_bin = (last_edge / width).cast("bigint") - 1
    merged = (counts
              .where(F.col("raw_bin") >= 0)
              .withColumn("bin", F.least(F.col("raw_bin"), last_bin))
              .groupBy(group, "feature", "bin", label).agg(F.sum("rows").alias("rows")))
    out = share_in_group(merged, [group, "feature", "bin"])
    return out.select(group, "feature", (F.col("bin") * F.lit(int(width))).cast("bigint")
                      .alias("bin_start"), label, F.col("rows").cast("bigint").alias("rows"), "share")


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> tuple[int, float]:
    """Number of equal bins and their width by the automatic rule.

    w = min(max(2 IQR / n^(1/3), R / (2 sqrt n)), R / (log2 n + 1)), at least 1;
    k = max(1, ceil(R / w)).
    """
    r = hi - lo
    if n <= 0:
        return 1, 1.0
    fd = 2.0 * (q3 - q1) / n ** (1.0 / 3.0)
    rt = r / (2.0 * math.sqrt(n))
    sturges = r / (math.log2(n) + 1.0)
    w = max(min(max(fd, rt), sturges), 1.0)
    return max(1, math.ceil(r / w)), w


def equal_bin_index(x: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Bin of ``x`` among ``k`` equal bins over [lo, hi], last closed, with the index
    corrected against the computed edges lo + i (hi - lo) / k."""
    r = hi - lo
    step = r / k
    raw = F.when(r > 0, F.floor((x - lo) * k / r)).otherwise(F.lit(0)).cast("bigint")
    b = F.least(F.greatest(raw, F.lit(0)), k - 1)
    lower = lo + b * step
    upper = F.when(b == k - 1, hi).otherwise(lo + (b + 1) * step)
    b = F.when((x < lower) & (b > 0), b - 1).when((x >= upper) & (b < k - 1), b + 1).otherwise(b)
    return b


def histogram_auto(df: DataFrame, features: Sequence[str], group: str = "split",
                   label: str = presets.TARGET) -> DataFrame:
    """Equal-width bins chosen from the data (range, quartiles, count), shared by labels.

    Quartiles are exact, by linear interpolation between closest ranks.  Only the
    per-(group, feature) statistics reach the driver; the bin plan goes back to
    the executors as a broadcast of that same bounded size.
    """
    spark = df.sparkSession
    long = _stack(df, features, [group, label]).where(F.col("x").isNotNull())
    stats = long.groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    quarts = exact_quantiles(long, "x", [0.25, 0.75], [group, "feature"])
    plan = []
    for r in stats.join(quarts, [group, "feature"]).collect():
        k, _ = auto_bin_count(r["n"], r["lo"], r["hi"], r["q"][0], r["q"][1])
        plan.append((r[group], r["feature"], float(r["lo"]), float(r["hi"]), int(k)))
    edges = spark.createDataFrame(
        plan, f"{group} string, feature string, lo double, hi double, k bigint")
    binned = (long.join(F.broadcast(edges), [group, "feature"])
              .withColumn("bin", equal_bin_index(F.col("x"), F.col("lo"), F.col("hi"), F.col("k"))))
    counts = binned.groupBy(group, "feature", "bin", "lo", "hi", "k", label).agg(
        F.count(F.lit(1)).alias("rows"))
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    out = share_in_group(counts, [group, "feature", "bin"])
    return out.select(
        group, "feature", "bin",
        (F.col("lo") + F.col("bin") * step).alias("bin_start"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi"))
         .otherwise(F.col("lo") + (F.col("bin") + 1) * step).alias("bin_end"),
        label, "rows", "share",
    )


def log_edges(unit_max: int = 9, start: float = 1.0, stop: float = 1600.0, points: int = 50,
              above: float = 11.0) -> list[float]:
    """Unit edges 0..unit_max, then the points of a log10-spaced range from ``start`` to
    ``stop`` that exceed ``above`` (44 edges with the defaults)."""
    logs = np.logspace(math.log10(start), math.log10(stop), points)
    return [float(i) for i in range(unit_max + 1)] + [float(v) for v in logs if v > above]


def histogram_edges(df: DataFrame, feature: str, edges: Sequence[float], group: str = "split",
                    label: str = presets.TARGET) -> DataFrame:
    """Counts and label shares on explicit bin edges, [lo, hi) with the last closed."""
    edges = list(edges)
    x = F.col(feature).cast("double")
    binned = df.select(group, label, bucket_of(x, edges).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy(group, "bin", label).agg(F.count(F.lit(1)).alias("rows"))
    starts = F.array(*[F.lit(e) for e in edges[:-1]])
    ends = F.array(*[F.lit(e) for e in edges[1:]])
    out = share_in_group(counts, [group, "bin"])
    return out.select(group, F.col("bin").cast("bigint").alias("bin"),
                      F.element_at(starts, F.col("bin") + 1).alias("bin_start"),
                      F.element_at(ends, F.col("bin") + 1).alias("bin_end"),
                      label, "rows", "share")


def missing_context(raw: DataFrame, missing_col: str, context_col: str, width: int = 5,
                    last_edge: int = 195, group: str = "split") -> DataFrame:
    """Rows missing ``missing_col``: their count, how many have ``context_col`` = 0, and
    a histogram of ``context_col`` on edges 0, width, ..., last_edge (all bins, 0 filled).

    One scan and one aggregation: every row gets a key (its bin, -1 for a missing
    row outside the bins, -2 for a present row), so splits with no missing rows
    still get their zero-filled bins.
    """
    spark = raw.sparkSession
    m = F.col(missing_col)
    if dict(raw.dtypes)[missing_col] in ("double", "float"):
        is_missing = m.isNull() | F.isnan(m)
    else:
        is_missing = m.isNull()
    ctx = F.col(context_col).cast("double")
    n_bins = last_edge // width
    in_bins = (ctx >= 0) & (ctx <= last_edge)
    key = (F.when(~is_missing, F.lit(-2))
           .when(in_bins, F.least(F.floor(ctx / width), F.lit(n_bins - 1)))
           .otherwise(F.lit(-1))).cast("bigint")
    per_key = raw.select(group, key.alias("bin"), (is_missing & (ctx == 0)).alias("zero")) \
        .groupBy(group, "bin").agg(F.count(F.lit(1)).alias("rows"), F.count_if("zero").alias("zeros"))
    missing_keys = F.col("bin") >= -1
    totals = per_key.groupBy(group).agg(
        F.sum(F.when(missing_keys, F.col("rows")).otherwise(0)).cast("bigint").alias("missing_rows"),
        F.sum("zeros").cast("bigint").alias("zero_departure"))
    bins = spark.range(n_bins).select(F.col("id").alias("bin"))
    grid = totals.crossJoin(F.broadcast(bins))
    out = grid.join(per_key.where(F.col("bin") >= 0).select(group, "bin", "rows"),
                    [group, "bin"], "left")
    return out.select(group, (F.col("bin") * width).cast("bigint").alias("bin_start"),
                      ((F.col("bin") + 1) * width).cast("bigint").alias("bin_end"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      "missing_rows", "zero_departure")


def pair_density(raw: DataFrame, x_col: str, y_col: str, width: float = 25.0,
                 lo: float = 0.0, hi: float = 1000.0, group: str = "split") -> DataFrame:
    """Two-dimensional bin counts of two columns on [lo, hi]; the top edge joins the last bin."""
    x, y = F.col(x_col).cast("double"), F.col(y_col).cast("double")
    last = math.ceil((hi - lo) / width) - 1
    inside = (x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
              & (x >= lo) & (x <= hi) & (y >= lo) & (y <= hi))

    def bin_of(c: Column) -> Column:
        return F.least(F.floor((c - lo) / width), F.lit(last))

    cells = raw.where(inside).select(group, bin_of(x).alias("bx"), bin_of(y).alias("by"))
    counts = cells.groupBy(group, "bx", "by").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.select(group, (F.col("bx") * width + lo).cast("double").alias("dep_bin_start"),
                         (F.col("by") * width + lo).cast("double").alias("arr_bin_start"), "pairs")


def score_distribution(summary: DataFrame, bins: int = 20, group: str = "split",
                       label: str = presets.TARGET) -> DataFrame:
    """Per group: ``bins`` equal bins of the row mean between its min and max, and one
    bin per distinct row median, with counts by label.

    A constant mean is widened by 0.5 on each side.  Rows are counted once per pair of
    mean and median; everything else follows from these counts.
    """
    known = F.col("rating_mean").isNotNull() & F.col("rating_median").isNotNull()
    rows = summary.groupBy(group, label, "rating_mean", "rating_median").agg(F.count_if(known).alias("rows")).where("rows > 0")
    stats = rows.groupBy(group).agg(F.min("rating_mean").alias("_lo"), F.max("rating_mean").alias("_hi"))
    same = F.col("_hi") == F.col("_lo")
    stats = stats.select(group, F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                         F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    k = F.lit(bins).cast("bigint")
    with_bin = rows.join(F.broadcast(stats), group).withColumn(
        "bin", equal_bin_index(F.col("rating_mean"), F.col("lo"), F.col("hi"), k))
    mean_counts = with_bin.groupBy(group, "bin", "lo", "hi", label).agg(F.sum("rows").alias("rows"))
    step = (F.col("hi") - F.col("lo")) / bins
    means = mean_counts.select(
        group, F.lit("mean").alias("statistic"),
        (F.col("lo") + F.col("bin") * step).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * step)
        .alias("bin_end"), label, "rows")
    medians = (rows.groupBy(group, "rating_median", label).agg(F.sum("rows").alias("rows"))
               .select(group, F.lit("median").alias("statistic"),
                       F.col("rating_median").alias("bin_start"), F.col("rating_median").alias("bin_end"),
                       label, "rows"))
    return means.unionByName(medians)
