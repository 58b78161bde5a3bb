"""Encoding of model inputs: z-scores, one-hot categories, passthrough columns.

Fitting collects only bounded statistics to the driver (a mean and deviation per
numeric input, the sorted categories per categorical input); applying them is a
projection of literal expressions, so encoded rows never leave the executors.
Statistics are fitted on whatever rows are passed in: the training split, or the
training folds of a cross-validation round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """Per numeric input: training mean and population deviation (0 replaced by 1)."""

    stats: dict[str, tuple[float, float]]

    def column(self, name: str) -> Column:
        mean, sd = self.stats[name]
        return (F.col(name).cast("double") - F.lit(mean)) / F.lit(sd)


def fit_scaler(train: DataFrame, numeric: Sequence[str]) -> Scaler:
    """Mean and population standard deviation of the non-NULL values of each input."""
    if not numeric:
        return Scaler({})
    row = train.agg(*[x for c in numeric for x in (
        F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
        F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    stats = {}
    for c in numeric:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        sd = row[f"s_{c}"]
        stats[c] = (float(mean), float(sd) if sd not in (None, 0.0) else 1.0)
    return Scaler(stats)


@dataclass(frozen=True)
class OneHot:
    """Per categorical input: categories sorted by code point, NULL last if present."""

    categories: dict[str, list[str | None]]

    def kept(self, name: str) -> list[tuple[int, str | None]]:
        cats = self.categories[name]
        drop_first = len(cats) == 2
        return [(i, c) for i, c in enumerate(cats) if not (drop_first and i == 0)]

    def output_name(self, name: str, category: str | None) -> str:
        return f"{name} ({'NULL' if category is None else category})"

    def columns(self, name: str) -> list[tuple[str, Column]]:
        """(display name, 0/1 indicator) per kept category; an unseen value raises."""
        cats = self.categories[name]
        c = F.col(name).cast("string")
        known = [v for v in cats if v is not None]
        seen = c.isin(known) if known else F.lit(False)
        if None in cats:
            seen = seen | c.isNull()
        check = F.raise_error(F.concat(F.lit(f"unseen category in {name}: "), F.coalesce(c, F.lit("NULL"))))
        out = []
        for k, (_, v) in enumerate(self.kept(name)):
            ind = (c.isNull() if v is None else F.coalesce(c == F.lit(v), F.lit(False))).cast("double")
            if k == 0:
                # The first indicator carries the check, so it cannot be pruned away.
                ind = F.when(~F.coalesce(seen, F.lit(False)), check.cast("double")).otherwise(ind)
            out.append((self.output_name(name, v), ind))
        return out


def fit_one_hot(train: DataFrame, categorical: Sequence[str]) -> OneHot:
    """Distinct training values of each categorical input, sorted, NULL last."""
    cats = {}
    for c in categorical:
        values = [r[0] for r in train.select(F.col(c).cast("string")).distinct().collect()]
        present = sorted(v for v in values if v is not None)
        cats[c] = present + ([None] if any(v is None for v in values) else [])
    return OneHot(cats)


def one_hot_layout(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column, category, position, kept, output_name) rows of the layout that ``train`` gives, however many there are."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in categorical]
    stacked = F.array(*pairs).cast("array<struct<column: string, category: string>>")
    found = train.select(F.explode(stacked).alias("c")).select("c.*").distinct()
    of_column = Window.partitionBy("column")
    position = F.row_number().over(of_column.orderBy(F.asc_nulls_last("category"))) - 1
    n = F.count(F.lit(1)).over(of_column)
    return found.select("column", "category", position.cast("bigint").alias("position"), ((position > 0) | (n != 2)).alias("kept"),
                        F.concat("column", F.lit(" ("), F.coalesce("category", F.lit("NULL")), F.lit(")")).alias("output_name"))


def mark_unknown(rows: DataFrame, learned: DataFrame, categorical: Sequence[str], name: str = "unknown") -> DataFrame:
    """Add whether a row has a category that no row of `learned` has; NULL is a category, text is compared exactly."""
    unknown = F.lit(False)
    for k, c in enumerate(categorical):
        known = learned.select(F.col(c).alias(f"_known_{k}"), F.lit(True).alias(f"_found_{k}")).distinct()
        rows = rows.join(known, F.col(c).eqNullSafe(F.col(f"_known_{k}")), "left")
        unknown = unknown | F.col(f"_found_{k}").isNull()
    return rows.withColumn(name, unknown).drop(*[f"_{x}_{k}" for k in range(len(categorical)) for x in ("known", "found")])


def mark_single_fold(folded: DataFrame, categorical: Sequence[str], fold: str, name: str = "single_fold") -> DataFrame:
    """Add whether a row has a category that only rows of its own fold have."""
    single = F.lit(False)
    for k, c in enumerate(categorical):
        spread = folded.groupBy(F.col(c).alias(f"_value_{k}")).agg((F.min(fold) == F.max(fold)).alias(f"_single_{k}"))
        folded = folded.join(spread, F.col(c).eqNullSafe(F.col(f"_value_{k}")), "left")
        single = single | F.col(f"_single_{k}")
    return folded.withColumn(name, single).drop(*[f"_{x}_{k}" for k in range(len(categorical)) for x in ("value", "single")])


@dataclass(frozen=True)
class Encoder:
    """Scaled numerics, then one-hot indicators, then passthrough columns."""

    numeric: list[str]
    categorical: list[str]
    passthrough: list[str]
    scaler: Scaler
    one_hot: OneHot

    def named_columns(self) -> list[tuple[str, Column]]:
        cols = [(c, self.scaler.column(c)) for c in self.numeric]
        for c in self.categorical:
            cols += self.one_hot.columns(c)
        cols += [(c, F.col(c).cast("double")) for c in self.passthrough]
        return cols

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.named_columns()]

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus ``features`` (array<double>, NULL kept) and ``names``."""
        named = self.named_columns()
        return df.select(*keep, F.array(*[c for _, c in named]).alias("features"),
                         F.array(*[F.lit(n) for n, _ in named]).alias("names"))

    def thresholds_to_units(self, name: str, threshold: float) -> tuple[str, float]:
        """Map a split on an encoded column back to (feature-table column, threshold)."""
        if name in self.scaler.stats:
            mean, sd = self.scaler.stats[name]
            return name, threshold * sd + mean
        return name, threshold


def fit_encoder(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                passthrough: Sequence[str]) -> Encoder:
    """Fit scaler and one-hot layout on ``train``."""
    return Encoder(list(numeric), list(categorical), list(passthrough),
                   fit_scaler(train, numeric), fit_one_hot(train, categorical))
