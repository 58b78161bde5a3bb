"""Model explanations: Shapley attributions, partial dependence, permutation importance.

All three run over every explained row on the executors (``mapInPandas`` over Arrow
batches) with only bounded inputs shipped to them: the ensemble, a weighted
background, and per-leaf tables.

Shapley values (interventional, against a background B): for a leaf whose path
tests features f_1..f_m, a row x and a background row z only matter through which
path conditions each passes.  Features that pass for x only (a of them) gain
v (a-1)! b! / (a+b)!, those passing for z only (b of them) lose v a! (b-1)! / (a+b)!;
if some feature fails for both, the leaf adds nothing.  The background is folded into
counts of the pass patterns that it shows per leaf, and a batch works out a leaf once per
pattern of its own rows, so the work hardly depends on the background's size.

Partial dependence and permutation importance use the fact that a tree ensemble
sees a feature only through the interval between consecutive thresholds (its
"region").  Each row is scored once per region of each feature, and batches emit
partial sums per (feature, region), which Spark adds up; grid values map to
regions afterwards.  Permutation importance is the mean over all permutations, which
follows from sums per pair of regions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens.operators.trees import Ensemble, leaf_paths, region_of, score


def _frame_values(pdf: pd.DataFrame, cols: Sequence[str]) -> dict[str, np.ndarray]:
    out = {}
    for c in cols:
        s = pdf[c]
        if s.dtype == object:
            out[c] = np.full(len(pdf), np.nan)
        else:
            out[c] = pd.to_numeric(s, errors="coerce").astype(float).to_numpy()
    return out


# ----------------------------------------------------------------------------- Shapley values


def _passes(values: np.ndarray, lo: float, hi: float, nan_ok: bool) -> np.ndarray:
    nan = np.isnan(values)
    with np.errstate(invalid="ignore"):
        inside = (values > lo) & (values <= hi)
    return np.where(nan, nan_ok, inside)


@cache
def _shapley_weights(m: int) -> tuple[np.ndarray, np.ndarray]:
    """gain[a, b] = (a-1)! b! / (a+b)!, loss[a, b] = a! (b-1)! / (a+b)!."""
    gain = np.zeros((m + 1, m + 1))
    loss = np.zeros((m + 1, m + 1))
    for a in range(m + 1):
        for b in range(m + 1):
            if a + b == 0:
                continue
            tot = math.factorial(a + b)
            if a > 0:
                gain[a, b] = math.factorial(a - 1) * math.factorial(b) / tot
            if b > 0:
                loss[a, b] = math.factorial(a) * math.factorial(b - 1) / tot
    return gain, loss


def _patterns(mat: np.ndarray, conds: Sequence[tuple[int, float, float, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of 'passes condition j', and which of them each row of ``mat`` shows."""
    passes = np.zeros((len(mat), len(conds)), bool)
    codes = np.zeros(len(mat), np.int64)
    for j, (k, lo, hi, nan_ok) in enumerate(conds):
        passes[:, j] = _passes(mat[:, k], lo, hi, nan_ok)
        codes = codes * 2 + passes[:, j]
        if j % 60 == 59:  # before the codes overflow
            codes = pd.factorize(codes)[0]
    shown, distinct = pd.factorize(codes)
    example = np.zeros(len(distinct), np.int64)
    example[shown] = np.arange(len(mat))
    return passes[example], shown


def leaf_conditions(ensemble: Ensemble, inputs: Sequence[str]) -> list[tuple[float, list[tuple[int, float, float, bool]]]]:
    """Per leaf: its value and its merged conditions (input index, lo, hi, nan_ok)."""
    idx = {c: k for k, c in enumerate(inputs)}
    unknown = set(ensemble.features) - set(idx)
    if unknown:
        raise ValueError(f"the model tests {sorted(unknown)}, which are not model inputs")
    return [(value, [(idx[f], *rest) for f, *rest in conds]) for tree in ensemble.trees for value, conds in leaf_paths(tree)]


def _matrix(pdf: pd.DataFrame, inputs: Sequence[str]) -> np.ndarray:
    values = _frame_values(pdf, inputs)
    return np.stack([values[c] for c in inputs], axis=1) if inputs else np.zeros((len(pdf), 0))


def count_patterns(leaves, background: pd.DataFrame, weights: np.ndarray, inputs: Sequence[str]) -> pd.DataFrame:
    """leaf, pattern, weight: which conditions of each leaf background rows pass, and how many rows show it."""
    mat, found = _matrix(background, inputs), []
    for leaf, (_, conds) in enumerate(leaves):
        patterns, shown = _patterns(mat, conds)
        found += [(leaf, p.tobytes(), w) for p, w in zip(patterns, np.bincount(shown, weights, len(patterns)))]
    return pd.DataFrame(found, columns=["leaf", "pattern", "weight"])


def shap_tables(leaves, counts: pd.DataFrame) -> list[tuple]:
    """Per leaf: its value, conditions, background patterns and their shares."""
    out = [(value, conds, np.zeros((0, len(conds)), bool), np.zeros(0)) for value, conds in leaves]
    for leaf, rows in counts.groupby("leaf"):
        value, conds = leaves[leaf]
        patterns = np.array([np.frombuffer(p, bool) for p in rows["pattern"]]).reshape(len(rows), len(conds))
        out[leaf] = value, conds, patterns, (rows["weight"] / rows["weight"].sum()).to_numpy()
    return out


def build_shap_tables(ensemble: Ensemble, background: pd.DataFrame, weights: np.ndarray, inputs: Sequence[str]) -> list[tuple]:
    """shap_tables() of a background in memory."""
    leaves = leaf_conditions(ensemble, inputs)
    return shap_tables(leaves, count_patterns(leaves, background, np.asarray(weights, dtype=float), inputs))


def shap_frame(pdf: pd.DataFrame, tables, inputs: Sequence[str]) -> np.ndarray:
    """Attributions (rows x inputs) of a batch: each leaf's are worked out once per pattern that the batch shows."""
    mat = _matrix(pdf, inputs)
    phi = np.zeros((len(pdf), len(inputs)))
    for value, conds, background, shares in tables:
        own, shown = _patterns(mat, conds)
        only_own, only_other = own[:, None] & ~background, ~own[:, None] & background
        a, b = only_own.sum(axis=2), only_other.sum(axis=2)
        reached = (own[:, None] | background).all(axis=2) * shares
        gain, loss = _shapley_weights(len(conds))
        part = value * (np.einsum("pq,pqj->pj", gain[a, b] * reached, only_own) - np.einsum("pq,pqj->pj", loss[a, b] * reached, only_other))
        for j, (k, *_rest) in enumerate(conds):
            phi[:, k] += part[shown, j]
    return phi


SHAP_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("shap", T.DoubleType()), T.StructField("base_value", T.DoubleType()),
])


def shap_values(rows: DataFrame, ensemble: Ensemble, inputs: Sequence[str], background: DataFrame,
                extra: Sequence[str] = ()) -> DataFrame:
    """Long table (row_id, id, feature, value, shap, base_value[, extra...]) of attributions.

    ``rows`` must carry ``row_id``, ``id`` and the inputs; ``background`` the inputs.
    Executors count which leaf conditions background rows pass; only these counts are collected.
    """
    inputs = list(inputs)
    leaves = leaf_conditions(ensemble, inputs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield count_patterns(leaves, pdf, np.ones(len(pdf)), inputs)

    counts = background.select(*inputs).mapInPandas(count, "leaf int, pattern binary, weight double").groupBy("leaf", "pattern").agg(
        F.sum("weight").alias("weight")).toPandas()
    base_value = score(background, ensemble, []).agg(F.avg("log_odds")).first()[0]
    if base_value is None:
        raise ValueError("background is empty")
    tables = shap_tables(leaves, counts)
    extra = list(extra)
    schema = T.StructType(list(SHAP_SCHEMA.fields) + [rows.schema[e] for e in extra])

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            phi = shap_frame(pdf, tables, inputs)
            vals = _frame_values(pdf, inputs)
            n, p = phi.shape
            out = pd.DataFrame({
                "row_id": np.repeat(pdf["row_id"].to_numpy(), p),
                "id": np.repeat(pdf["id"].to_numpy(), p),
                "feature": np.tile(np.array(inputs, dtype=object), n),
                "value": np.stack([vals[c] for c in inputs], axis=1).reshape(-1),
                "shap": phi.reshape(-1),
                "base_value": np.full(n * p, base_value),
            })
            for e in extra:
                out[e] = np.repeat(pdf[e].to_numpy(), p)
            yield out

    narrow = rows.select("row_id", "id", *inputs, *[e for e in extra if e not in inputs])
    # A table may be stored as a few large row groups, each of which one task reads.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return narrow.repartition(tasks, "row_id").mapInPandas(explain, schema)


# ----------------------------------------------------------------------------- regions


def feature_regions(ensemble: Ensemble, feature: str) -> tuple[np.ndarray, list[float]]:
    """Sorted thresholds of ``feature`` and one representative value per region.

    Region r < L holds (t[r-1], t[r]], region L holds values above the last
    threshold, region L + 1 holds missing values.
    """
    thr = ensemble.thresholds(feature)
    reps = [float(t) for t in thr] + [float(thr[-1]) + 1.0 if len(thr) else 0.0, float("nan")]
    return thr, reps


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


REGION_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("region", T.LongType()),
    T.StructField("region_2", T.LongType()), T.StructField("own_region", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("sum_probability", T.DoubleType()),
    T.StructField("correct", T.LongType()),
])


def region_statistics(rows: DataFrame, ensemble: Ensemble, inputs: Sequence[str],
                      pairs: Sequence[tuple[str, str]] = (), label: str | None = None,
                      joint: bool = False, weight: str | None = None) -> DataFrame:
    """Per (feature, region[, region_2]) the number of rows, the sum of predicted
    probabilities and the number of correct predictions with the feature forced into
    that region.  With ``joint`` also the rows per own region, and per pair of regions the
    rows that are predicted correctly in both (region <= region_2).

    Equal rows are scored once, and tasks add up their rows before anything is shuffled.
    ``weight`` names a column that says how many rows each row stands for.
    """
    inputs = list(inputs)
    tested = [f for f in inputs if f in set(ensemble.features)]
    regions = {f: feature_regions(ensemble, f) for f in {*tested, *(f for p in pairs for f in p)}}
    feats = list(dict.fromkeys([*inputs, *(c for p in pairs for c in p), *ensemble.features]))

    def forced(own: dict[str, np.ndarray], full: np.ndarray, features: Sequence[str]) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
        """Each combination of regions with the log-odds of all rows forced into it."""
        testing = [k for k, t in enumerate(ensemble.trees) if set(features) & set(t.feature)]
        rest = full - ensemble.sum_trees(own, len(full), testing)
        for combination in product(*(range(len(regions[f][1])) for f in features)):
            there = own | {f: np.full(len(full), r) for f, r in zip(features, combination)}
            yield combination, rest + ensemble.sum_trees(there, len(full), testing)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}

        def add(key: tuple, n: float, probability: float, correct: float) -> None:
            sums[key] = sums.get(key, 0.0) + np.array([n, probability, correct])

        for pdf in batches:
            values, n = _frame_values(pdf, feats), pdf["_rows"].to_numpy(float)
            y = pdf[label].to_numpy() if label else np.full(len(pdf), -1)
            mat = np.column_stack([values[f] for f in feats])
            places = ensemble.regions(mat, feats)
            full = ensemble.sum_trees(places, len(mat))
            # Unforced rows, under feature "" (baseline probability and accuracy).
            add(("", -1, -1, -1), n.sum(), n @ _sigmoid(full), n @ ((full > 0) == y))
            for f in tested:
                right = []
                for (r,), log_odds in forced(places, full, [f]):
                    right.append((log_odds > 0) == y)
                    add((f, r, -1, -1), n.sum(), n @ _sigmoid(log_odds), n @ right[-1])
                if joint:
                    own, right = region_of(values[f], regions[f][0]), np.array(right, float)
                    for r, count in enumerate(np.bincount(own, n, len(right))):
                        add((f, -1, -1, r), count, 0.0, 0.0)
                    both = (right * n) @ right.T
                    for r, s in zip(*np.triu_indices(len(right))):
                        add((f, r, s, -1), 0.0, 0.0, both[r, s])
            for pair in pairs:
                for (r, s), log_odds in forced(places, full, pair):
                    add(("\t".join(pair), r, s, -1), n.sum(), n @ _sigmoid(log_odds), 0.0)
        yield pd.DataFrame([(*k, int(round(v[0])), v[1], int(round(v[2]))) for k, v in sums.items()], columns=REGION_SCHEMA.fieldNames())

    kinds = dict(rows.dtypes)
    numbers = [(F.col(f).cast("double") if kinds.get(f) != "string" else F.lit(None).cast("double")).alias(f) for f in feats]
    numbers.append((F.col(weight) if weight else F.lit(1)).alias("_weight"))
    counted = rows.select(*numbers, *([label] if label else [])).groupBy(*feats, *([label] if label else [])).agg(F.sum("_weight").alias("_rows"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counted.repartition(tasks).mapInPandas(run, REGION_SCHEMA).groupBy("feature", "region", "region_2", "own_region").agg(
        F.sum("rows").alias("rows"), F.sum("sum_probability").alias("sum_probability"), F.sum("correct").alias("correct"))


def permutation_drop(own: np.ndarray, both: np.ndarray, baseline: float) -> tuple[float, float]:
    """Mean and standard deviation, over all permutations of a column, of the loss in accuracy.

    ``own`` counts the rows per region of the column, ``both[r, s]`` those predicted correctly
    when forced into r as well as into s.  A permutation gives row i the region of row j, so
    the number of correct rows is a sum of a(i, sigma(i)), where a(i, j) says whether row i is
    correct in j's region.  Its moments (Hoeffding's) need only sums over regions.
    """
    n = own.sum()
    total = own @ np.diag(both)  # all a(i, j)
    by_row, by_column = own @ both @ own, own @ np.diag(both) ** 2  # squared sums over j and over i
    variance = (total - (by_row + by_column) / n + (total / n) ** 2) / max(n - 1, 1)
    return float(baseline - total / n / n), float(np.sqrt(max(variance, 0.0)) / n)


def raised_scores(rows: DataFrame, ensemble: Ensemble, scenarios: dict[str, Sequence[str]], top: float, by: str) -> DataFrame:
    """What raising inputs to ``top`` does to the rows that a model predicts 0.

    Per value of ``by`` and scenario: unsatisfied_rows, won_rows (those predicted 1
    afterwards) and probability_gain (the mean change).  A scenario raises all its inputs
    that lie below ``top``; NULLs stay.  Equal rows are scored once.  Only trees that test
    a raised input are walked again, and all trees are added up in the order of a plain scoring.
    """
    feats = ensemble.features
    inputs = list(dict.fromkeys([*feats, *(c for columns in scenarios.values() for c in columns)]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mat = batch[inputs].to_numpy(float)
            places = ensemble.regions(mat, inputs)
            values = [ensemble.tree_values(k, places, len(mat)) for k in range(len(ensemble.trees))]
            before = sum(values, np.zeros(len(mat)))
            low = before <= 0
            for name, columns in scenarios.items():
                changed, at = mat.copy(), [inputs.index(c) for c in columns]
                changed[:, at] = np.where(mat[:, at] < top, top, mat[:, at])
                there = ensemble.regions(changed, inputs)
                again = [ensemble.tree_values(k, there, len(mat)) if set(columns) & set(t.feature) else values[k]
                         for k, t in enumerate(ensemble.trees)]
                after = sum(again, np.zeros(len(mat)))
                gain = 1 / (1 + np.exp(-after)) - 1 / (1 + np.exp(-before))
                yield pd.DataFrame({by: batch["_group"], "raised": name, "n": batch["n"], "won": after > 0, "gain": gain})[low]

    counted = rows.groupBy(F.col(by).alias("_group"), *[F.col(c).cast("double").alias(c) for c in inputs]).agg(F.count(F.lit(1)).alias("n"))
    scored = counted.mapInPandas(compare, f"{by} long, raised string, n long, won boolean, gain double")
    found = scored.groupBy(by, "raised").agg(
        F.sum("n").alias("unsatisfied_rows"), F.coalesce(F.sum(F.when(F.col("won"), F.col("n"))), F.lit(0)).alias("won_rows"),
        (F.sum(F.col("gain") * F.col("n")) / F.sum("n")).alias("probability_gain"))
    return found.select(by, "raised", "unsatisfied_rows", "won_rows", (F.col("won_rows") / F.col("unsatisfied_rows")).alias("won_share"),
                        "probability_gain")
