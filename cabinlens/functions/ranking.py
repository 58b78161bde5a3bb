"""Global prefix sums and row positions without a single-partition window.

A window ordered over a whole table runs in one task.  Instead, rows are cut into
ordered buckets by approximate quantiles of the order key; each bucket is totalled
(a small table of groups x buckets), the totals become per-bucket offsets, and the
running sum runs inside each bucket in parallel.

Row positions (0-based rank of each row in an order) also split hot keys: rows of
one key are spread over ``salt`` sub-groups by a hash before numbering, so a key that holds a
third of the table does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
DEFAULT_SALT = 1024


def quantile_boundaries(df: DataFrame, col: str, buckets: int = DEFAULT_BUCKETS,
                        accuracy: int = 10000) -> list:
    """Sorted distinct approximate quantiles cutting ``col`` into about ``buckets`` ranges."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted({v for v in values if v is not None})


def bucket_index(x: Column, boundaries: Sequence) -> Column:
    """Number of boundaries at or below ``x`` (0 .. len), by a balanced comparison tree."""
    bounds = list(boundaries)

    def search(lo: int, hi: int) -> Column:
        # answer lies in [lo, hi]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x >= F.lit(bounds[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, len(bounds))


def prefix_sums(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                group_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                suffix: str = "_before") -> DataFrame:
    """Add, per row, the sum of ``sum_cols`` over the rows before it in ``order_cols``
    order within ``group_cols`` (exclusive running sums).

    Rows must be unique on ``group_cols + order_cols`` (an aggregated table).  The
    number of groups times ``buckets`` must stay small: those totals are broadcast.
    """
    order_cols, sum_cols, group_cols = list(order_cols), list(sum_cols), list(group_cols)
    lead = order_cols[0]
    bounds = quantile_boundaries(df, lead, buckets)
    with_bucket = df.withColumn("_bucket", bucket_index(F.col(lead), bounds))
    totals = with_bucket.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    w_tot = Window.partitionBy(*group_cols).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_tot), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    joined = with_bucket.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumns({
        f"{c}{suffix}": F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)) for c in sum_cols
    })
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def row_positions(df: DataFrame, order_col: str, group_cols: Sequence[str] = (),
                  tiebreak: Column | None = None, salt: int = DEFAULT_SALT, seed: int = 0,
                  name: str = "pos", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the 0-based position of each row in ``order_col`` order within ``group_cols``.

    Rows with equal ``order_col`` get consecutive positions in an arbitrary order
    (``tiebreak`` first, when given).  Rows of one key are spread over up to ``salt``
    sub-groups by a seeded hash, so even a key holding a third of the rows is
    numbered by many tasks.  Steps: count rows per (group, key, sub-group), prefix
    sums over those counts, join the offsets back, number rows within each sub-group.

    A row's sub-group follows from its values, so the counting pass and the numbering pass
    agree on it however often a partition is computed.
    """
    group_cols = list(group_cols)
    tb = tiebreak if tiebreak is not None else F.lit(0)
    salted = df.withColumns({"_sub": F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(salt)).cast("int"), "_tb": tb})
    keys = [*group_cols, order_col, "_sub"]
    counts = salted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = prefix_sums(counts, [order_col, "_sub"], ["_n"], group_cols, buckets)
    offsets = offsets.select(*keys, F.col("_n_before").alias("_start"))
    joined = salted.join(offsets, keys)
    w = Window.partitionBy(*keys).orderBy("_tb")
    out = joined.withColumn(name, (F.col("_start") + F.row_number().over(w) - 1).cast("bigint"))
    return out.drop("_sub", "_tb", "_start")
