"""Whole-table profiles: types, null counts, key uniqueness, value domains.

Each profile is one wide aggregation per split (partial aggregates on the map
side, one tiny exchange), then an ``unpivot`` into a long table whose schema does
not depend on the data.  Exact distinct counts unpivot the columns first and
de-duplicate (split, column, value) with a partial aggregation, so a hot value,
such as the anonymous id 0, collapses on the map side instead of skewing a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType,
            T.FloatType, T.DecimalType)


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _profile_cols(df: DataFrame, group: str, cols: Sequence[str] | None) -> list[str]:
    return [c for c in (cols or df.columns) if c != group]


def _long_form(wide: DataFrame, group: str, names: Sequence[str], prefix: str,
               value_name: str) -> DataFrame:
    """Turn per-column aggregate columns ``{prefix}{i}`` into rows (group, column, value)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(f"{prefix}{i}").alias(value_name))
        for i, name in enumerate(names)
    ])).alias("kv")
    return wide.select(group, "n_rows", stacked).select(group, "n_rows", "kv.*")


def type_names(df: DataFrame) -> DataFrame:
    """(column, column_type) for every column, with Spark's short type names."""
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column string, column_type string")


def table_profile(df: DataFrame, group: str = "split",
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Per group and column: type, row count and non-NULL count."""
    names = _profile_cols(df, group, cols)
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(names)],
    )
    long = _long_form(wide, group, names, "nn", "non_null")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_col = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return long.select(
        group, "column", type_col[F.col("column")].alias("column_type"),
        F.col("n_rows").alias("rows"), "non_null",
    )


def missing_counts(df: DataFrame, group: str = "split",
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Per group, the columns with at least one missing value (NULL, or NaN for doubles)."""
    names = _profile_cols(df, group, cols)
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(names)],
    )
    long = _long_form(wide, group, names, "m", "missing")
    return long.where(F.col("missing") > 0).select(group, "column", "missing")


def key_uniqueness(df: DataFrame, key: str = "id", group: str = "split") -> DataFrame:
    """Per group: row count, exact distinct key count, and whether they are equal.

    Distinct keys are counted by a two-level aggregation (dedupe, then count) so a
    hot key is collapsed map-side.
    """
    per_key = df.groupBy(group, key).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.groupBy(group).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
    )
    return out.withColumn("is_unique", F.col("rows") == F.col("distinct_ids"))


def approx_key_uniqueness(df: DataFrame, key: str = "id", group: str = "split",
                          rsd: float = 0.005, unique_ratio: float = 0.98) -> DataFrame:
    """Per group: exact row count, HyperLogLog++ distinct-key estimate, likely-unique flag.

    One pass with bounded memory per task; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    out = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("distinct_ids_estimate"),
    )
    return out.withColumn(
        "likely_unique", F.col("distinct_ids_estimate") >= F.lit(unique_ratio) * F.col("rows"))


def string_domains(df: DataFrame, cols: Sequence[str], group: str = "split") -> DataFrame:
    """Distinct values of string columns per group; NULL is one value; compared byte for byte."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")
    return df.select(group, stacked).select(group, "kv.*").distinct()


def class_balance(df: DataFrame, label: str = "satisfied", group: str = "split") -> DataFrame:
    """Rows per group and label value, with each label's share of its group."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(group).agg(F.sum("rows").alias("_total"))
    return (counts.join(F.broadcast(totals), group)
            .select(group, label, "rows", (F.col("rows") / F.col("_total")).alias("share")))


def _value_key(df: DataFrame, name: str) -> tuple[str, Column]:
    """A value for distinct counting, as a number where one holds it exactly, and its type; NaN and NULL map to NULL."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, _FLOATING):
        return "double", F.when(~F.isnan(c), c.cast("double"))
    if isinstance(dtype, T.TimestampType):
        return "bigint", F.unix_micros(c)
    kind = "bigint" if isinstance(dtype, T.IntegralType) else "string"
    return kind, c.cast(kind)


def _distinct_values(df: DataFrame, group: str, names: Sequence[str]) -> DataFrame:
    """(group, column, distinct) for the columns that have values.

    Every column is read by tasks of its own, which hold the distinct values of that column only.
    """
    kinds: dict[str, list[DataFrame]] = {}
    for k, name in enumerate(names):
        kind, value = _value_key(df, name)
        kinds.setdefault(kind, []).append(df.select(group, F.lit(k).alias("_k"), value.alias("value")))
    counts = [reduce(DataFrame.unionByName, values).where(F.col("value").isNotNull()).distinct()
              .groupBy(group, "_k").agg(F.count(F.lit(1)).alias("distinct")) for values in kinds.values()]
    column = F.element_at(F.array(*map(F.lit, names)), F.col("_k") + 1)
    return reduce(DataFrame.unionByName, counts).select(group, column.alias("column"), "distinct")


def raw_quality_report(df: DataFrame, group: str = "split",
                       cols: Sequence[str] | None = None) -> DataFrame:
    """Per group and column: type, rows, non-NULL, NULL, non-whole numbers, exact distinct values.

    ``fractional`` counts numeric values with a non-zero remainder modulo 1 and is
    NULL for other types; NaN counts as missing.  One wide aggregation gives the counts,
    and a two-level aggregation per column the distinct values.
    """
    names = _profile_cols(df, group, cols)
    numeric = {n for n in names if isinstance(df.schema[n].dataType, _NUMERIC)}

    def fractional(name: str) -> Column:
        if name not in numeric:
            return F.lit(None).cast("bigint")
        if isinstance(df.schema[name].dataType, T.IntegralType):
            return F.lit(0).cast("bigint")
        c = F.col(name)
        present = ~_is_missing(df, name)
        return F.count_if(present & (c % 1 != 0))

    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(~_is_missing(df, c)).alias(f"nn{i}") for i, c in enumerate(names)],
        *[fractional(c).alias(f"fr{i}") for i, c in enumerate(names)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"nn{i}").alias("non_null"),
                 F.col(f"fr{i}").cast("bigint").alias("fractional"))
        for i, c in enumerate(names)
    ])).alias("kv")
    counts = wide.select(group, "n_rows", stacked).select(group, "n_rows", "kv.*")

    distinct = _distinct_values(df, group, names)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_col = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return (counts.join(distinct, [group, "column"], "left")
            .select(group, "column", type_col[F.col("column")].alias("column_type"),
                    F.col("n_rows").alias("rows"), "non_null",
                    (F.col("n_rows") - F.col("non_null")).alias("nulls"), "fractional",
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct")))


def pair_correlation(df: DataFrame, x: str, y: str, group: str = "split") -> DataFrame:
    """Pearson r of two columns over complete pairs, per group.

    Uses Spark's numerically stable co-moment aggregates; r is NULL with fewer than
    two pairs or a zero variance (guarded, since ANSI mode raises on division by 0).
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    complete = df.where(xc.isNotNull() & yc.isNotNull() & ~F.isnan(xc) & ~F.isnan(yc))
    stats = complete.groupBy(group).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop(xc, yc).alias("_cov"),
        F.var_pop(xc).alias("_vx"),
        F.var_pop(yc).alias("_vy"),
    )
    r = F.when((F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select(group, "pairs", r.alias("r"))
