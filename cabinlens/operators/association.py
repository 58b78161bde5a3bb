"""Pairwise association of columns by role: Pearson r, Cramér's V, correlation ratio.

The number of scans does not grow with the number of column pairs:

* one matrix of centred products per group gives every Pearson r;
* sums per combination of nominal levels, unpivoted per (column, level), give every
  group mean for the correlation ratio;
* counts per combination of nominal levels, unpivoted per cell of a pair, give every
  contingency table for Cramér's V.

Everything after those three aggregations works on tables whose size is bounded
by the number of levels, never by the number of rows.  Cramér's V needs no cross
product of levels: the empty cells' share of the chi-square is n minus the
expected counts of the observed cells (2 x 2 tables, which use Yates' correction,
are completed explicitly).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _filled(df: DataFrame, col: str, as_text: bool) -> Column:
    c = F.col(col)
    if as_text:
        return F.coalesce(c.cast("string"), F.lit("0"))
    return F.coalesce(c.cast("double"), F.lit(0.0))


def pearson_pairs(df: DataFrame, numeric: Sequence[str], group: str = "split") -> DataFrame:
    """(group, column_a, column_b, value) Pearson r for every pair of ``numeric``, in order.

    The rows are centred on their group's means, and every task adds up their products as
    one p x p matrix per group, instead of one SQL aggregate per pair.  Only sums of these
    matrices reach the driver.  A zero variance scores 0.
    """
    spark = df.sparkSession
    names = [f"_x{i}" for i in range(len(numeric))]
    filled = df.select(F.col(group).alias("_group"), *[_filled(df, c, False).alias(n) for c, n in zip(numeric, names)])
    means = {r[0]: np.array(r[1:]) for r in filled.groupBy("_group").agg(*[F.avg(n) for n in names]).collect()}

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for frame in frames:
            for g, part in frame.groupby("_group"):
                x = part[names].to_numpy() - means[g]
                sums[g] = sums.get(g, 0) + x.T @ x
        yield pd.DataFrame([(g, i, j, m[i, j]) for g, m in sums.items() for i in range(len(names)) for j in range(i, len(names))],
                           columns=["g", "i", "j", "total"])

    found = filled.mapInPandas(products, "g string, i int, j int, total double").groupBy("g", "i", "j").agg(F.sum("total"))
    total = {(g, i, j): v for g, i, j, v in found.collect()}
    rows = []
    for g in means:
        for i, j in combinations(range(len(numeric)), 2):
            scale = math.sqrt(total[g, i, i]) * math.sqrt(total[g, j, j])
            v = total[g, i, j] / scale if scale else 0.0
            rows.append((g, numeric[i], numeric[j], 0.0 if math.isnan(v) else v))
    schema = f"{group} string, column_a string, column_b string, value double"
    return spark.createDataFrame(rows, schema)


def correlation_ratio_pairs(df: DataFrame, nominal: Sequence[str], numeric: Sequence[str],
                            group: str = "split") -> DataFrame:
    """(group, nominal, numeric, eta) for every nominal x numeric pair.

    eta = sqrt(sum_g n_g (mean_g - mean)^2 / sum (x - mean)^2); a zero total sum of
    squares scores 0.
    """
    xs = [_filled(df, c, False).alias(f"_x{i}") for i, c in enumerate(numeric)]
    # Rows are added up per combination of levels first, so that only the sums are unpivoted.
    sums = df.select(group, *nominal, *xs).groupBy(group, *nominal).agg(
        F.count(F.lit(1)).alias("_ng"), *[F.sum(f"_x{i}").alias(f"_s{i}") for i in range(len(numeric))])
    levels = F.explode(F.array(*[
        F.struct(F.lit(c).alias("nominal"), _filled(df, c, True).alias("level")) for c in nominal
    ])).alias("lv")
    per_level = sums.select("*", levels).groupBy(group, "lv.nominal", "lv.level").agg(
        F.sum("_ng").alias("_ng"), *[(F.sum(f"_s{i}") / F.sum("_ng")).alias(f"_m{i}") for i in range(len(numeric))])
    overall = df.select(group, *xs).groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(f"_x{i}").alias(f"_mean{i}") for i in range(len(numeric))],
        *[F.var_pop(f"_x{i}").alias(f"_var{i}") for i in range(len(numeric))])
    joined = per_level.join(F.broadcast(overall), group)
    between = joined.groupBy(group, "nominal").agg(
        F.first("_n").alias("_n"),
        *[F.first(f"_var{i}").alias(f"_var{i}") for i in range(len(numeric))],
        *[F.sum(F.col("_ng") * (F.col(f"_m{i}") - F.col(f"_mean{i}")) ** 2).alias(f"_b{i}")
          for i in range(len(numeric))])

    def eta(i: int) -> Column:
        total = F.col("_n") * F.col(f"_var{i}")
        return F.when(total > 0, F.sqrt(F.least(F.col(f"_b{i}") / total, F.lit(1.0)))).otherwise(F.lit(0.0))

    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("numeric"), eta(i).alias("value")) for i, c in enumerate(numeric)
    ])).alias("kv")
    return between.select(group, "nominal", stacked).select(group, "nominal", "kv.*")


def contingency_counts(df: DataFrame, pairs: Sequence[tuple[str, str]],
                       group: str = "split") -> DataFrame:
    """(group, column_a, column_b, a, b, o) cell counts of every pair, from one scan.

    Rows are counted per combination of all columns first, and only these counts are unpivoted.
    """
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    counts = df.groupBy(group, *columns).agg(F.count(F.lit(1)).alias("_rows"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 _filled(df, a, True).alias("a"), _filled(df, b, True).alias("b"))
        for a, b in pairs
    ])).alias("cell")
    return (counts.select(group, "_rows", cells).select(group, "_rows", "cell.*")
            .groupBy(group, "column_a", "column_b", "a", "b").agg(F.sum("_rows").alias("o")))


def cramers_v_from_counts(counts: DataFrame, group: str = "split") -> DataFrame:
    """Bias-corrected Cramér's V per table from cell counts (group, column_a, column_b, a, b, o).

    phi2 = max(0, chi2/n - (r-1)(k-1)/(n-1)), r' = r - (r-1)^2/(n-1), k' likewise,
    V = sqrt(phi2 / min(r'-1, k'-1)); chi2 counts empty cells and uses Yates'
    correction on 2 x 2 tables.  A degenerate table scores 0.
    """
    key = [group, "column_a", "column_b"]
    rows_m = counts.groupBy(*key, "a").agg(F.sum("o").alias("ra"))
    cols_m = counts.groupBy(*key, "b").agg(F.sum("o").alias("cb"))
    sizes = rows_m.groupBy(*key).agg(F.sum("ra").alias("n"), F.count(F.lit(1)).alias("r")) \
        .join(cols_m.groupBy(*key).agg(F.count(F.lit(1)).alias("k")), key)
    cells = counts.join(rows_m, [*key, "a"]).join(cols_m, [*key, "b"]).join(sizes, key)
    e = F.col("ra") * F.col("cb") / F.col("n")
    plain = cells.groupBy(*key).agg(
        F.sum((F.col("o") - e) ** 2 / e).alias("_obs"), F.sum(e).alias("_e_obs"))
    plain = plain.join(sizes, key).select(
        *key, "n", "r", "k", (F.col("_obs") + F.col("n") - F.col("_e_obs")).alias("chi2"))

    # 2 x 2 tables: complete the grid (at most 4 cells each) and apply Yates' correction.
    two = sizes.where((F.col("r") == 2) & (F.col("k") == 2)).select(*key, "n")
    grid = (rows_m.join(two, key).join(cols_m, key)
            .join(counts.select(*key, "a", "b", "o"), [*key, "a", "b"], "left")
            .withColumn("o", F.coalesce(F.col("o"), F.lit(0))))
    e2 = F.col("ra") * F.col("cb") / F.col("n")
    adj = F.abs(F.col("o") - e2) - F.least(F.lit(0.5), F.abs(F.col("o") - e2))
    yates = grid.groupBy(*key).agg(F.sum(adj ** 2 / e2).alias("chi2_yates"))

    out = plain.join(yates, key, "left").withColumn(
        "chi2", F.coalesce(F.col("chi2_yates"), F.col("chi2")))
    n, r, k = F.col("n").cast("double"), F.col("r").cast("double"), F.col("k").cast("double")
    ok = n > 1
    phi2 = F.greatest(F.lit(0.0), F.col("chi2") / n - (r - 1) * (k - 1) / (n - 1))
    rc = r - (r - 1) ** 2 / (n - 1)
    kc = k - (k - 1) ** 2 / (n - 1)
    denom = F.least(rc - 1, kc - 1)
    v = F.when(ok & (denom > 0), F.sqrt(phi2 / denom)).otherwise(F.lit(0.0))
    return out.select(*key, v.alias("value"))


def association_matrix(df: DataFrame, cols: Sequence[str], nominal: Sequence[str],
                       group: str = "split") -> DataFrame:
    """Every unordered pair of ``cols`` (column_a before column_b in ``cols`` order), scored
    by Pearson r (numeric x numeric), correlation ratio (nominal x numeric) or Cramér's V
    (nominal x nominal).  NULL becomes 0 ('0' for text) first."""
    cols = list(cols)
    nominal_set = set(nominal)
    order = {c: i for i, c in enumerate(cols)}
    numeric = [c for c in cols if c not in nominal_set]
    noms = [c for c in cols if c in nominal_set]

    pearson = pearson_pairs(df, numeric, group).withColumn("measure", F.lit("pearson"))

    eta = correlation_ratio_pairs(df, noms, numeric, group)
    nominal_first = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    a_is_nominal = nominal_first[F.col("nominal")] < nominal_first[F.col("numeric")]
    eta = eta.select(
        group,
        F.when(a_is_nominal, F.col("nominal")).otherwise(F.col("numeric")).alias("column_a"),
        F.when(a_is_nominal, F.col("numeric")).otherwise(F.col("nominal")).alias("column_b"),
        "value", F.lit("correlation_ratio").alias("measure"))

    nominal_pairs = list(combinations(noms, 2))
    cramer = cramers_v_from_counts(contingency_counts(df, nominal_pairs, group), group) \
        .withColumn("measure", F.lit("cramers_v"))

    cols_out = [group, "column_a", "column_b", "measure", "value"]
    return pearson.select(*cols_out).unionByName(eta.select(*cols_out)).unionByName(cramer.select(*cols_out))
