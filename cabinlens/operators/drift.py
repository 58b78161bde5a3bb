"""How far the distribution of columns has moved from that of a base table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drift(rows: DataFrame, base: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Per ``period`` and column: rows, missing_share and drift, from 0 to 1.

    For numbers, drift is the greatest difference between the shares of rows that are at most v,
    over every v, with NULL below all numbers.  For text it is half the sum of the differences
    between each value's shares.  Only counts per distinct value are compared.
    """
    kinds = dict(base.dtypes)

    def counted(df: DataFrame, *by: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), *[(F.col(c) if (kinds[c] == "string") == text else F.lit(None)).cast(t).alias(name)
                                                       for name, t, text in (("number", "double", False), ("text", "string", True))]) for c in columns]
        return df.select(*by, F.explode(F.array(*pairs)).alias("p")).select(*by, "p.*").groupBy(*by, "feature", "number", "text").agg(
            F.count(F.lit(1)).alias("n"))

    own = counted(rows, period).withColumn("base", F.lit(0).cast("long"))
    periods = F.broadcast(rows.select(period).distinct())  # one row per period
    other = counted(base).crossJoin(periods).select(period, "feature", "number", "text", F.lit(0).cast("long").alias("n"), F.col("n").alias("base"))
    values = own.unionByName(other).groupBy(period, "feature", "number", "text").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    whole = Window.partitionBy(period, "feature")
    upto = whole.orderBy(F.asc_nulls_first("number")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def difference(window: Window | None):
        shares = [(F.sum(c).over(window) if window else F.col(c)) / F.sum(c).over(whole) for c in ("n", "base")]
        return F.abs(shares[0] - shares[1])

    each = values.select(period, "feature", "n", (F.col("number").isNull() & F.col("text").isNull()).alias("missing"),
                         difference(upto).alias("gap"), difference(None).alias("moved"))
    text = F.col("feature").isin([c for c in columns if kinds[c] == "string"])
    return each.groupBy(period, "feature").agg(
        F.sum("n").alias("rows"), (F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)) / F.sum("n")).alias("missing_share"),
        F.max("gap").alias("_gap"), (F.sum("moved") / 2).alias("_moved")).select(
        period, "feature", "rows", "missing_share", F.when(text, F.col("_moved")).otherwise(F.col("_gap")).alias("drift"))
