"""Stored tree ensembles: load node rows, score rows, and evaluate in batches.

A model is a set of node rows (model_version, tree_id, node_id, feature,
threshold, default_left, left_child, right_child, leaf_value).  Its size is fixed
by the model, not by the data, so it is the one thing besides statistics that is
brought to the driver.  Rows are scored per Arrow batch by a NumPy
evaluator of the trees: every input leaves some leaves of a tree possible, and the leaf
that all of them allow is the row's.  It also serves the operators that score many variants of
each row (partial dependence, permutation importance).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """One tree as parallel arrays indexed by position; ``left``/``right`` are positions."""

    feature: tuple[str | None, ...]
    threshold: np.ndarray
    default_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    is_leaf: np.ndarray


@dataclass(frozen=True)
class Ensemble:
    """A boosted-tree ensemble whose log-odds is the sum of its trees' leaf values."""

    trees: tuple[Tree, ...]

    @property
    def size(self) -> int:
        return sum(len(t.feature) for t in self.trees)

    @property
    def features(self) -> list[str]:
        """Distinct features the ensemble tests, in first-seen order."""
        seen: dict[str, None] = {}
        for t in self.trees:
            for f in t.feature:
                if f is not None:
                    seen.setdefault(f, None)
        return list(seen)

    def renamed(self, mapping: dict[str, str]) -> "Ensemble":
        """The same ensemble reading renamed feature columns."""
        return Ensemble(tuple(
            Tree(tuple(mapping.get(f, f) if f is not None else None for f in t.feature),
                 t.threshold, t.default_left, t.left, t.right, t.value, t.is_leaf)
            for t in self.trees))

    def thresholds(self, feature: str) -> np.ndarray:
        """Sorted distinct thresholds at which ``feature`` is tested; nodes without one test nothing."""
        vals = [t.threshold[i] for t in self.trees for i, f in enumerate(t.feature) if f == feature]
        found = np.unique(np.asarray(vals, dtype=float))
        return found[~np.isnan(found)]

    def log_odds_column(self) -> Column:
        """The ensemble as one Spark expression over the feature columns."""
        total = F.lit(0.0)
        for t in self.trees:
            total = total + _tree_column(t, 0, frozenset())
        return total

    def log_odds(self, columns: dict[str, np.ndarray], n: int) -> np.ndarray:
        """Log-odds of ``n`` rows given feature arrays (NaN = missing)."""
        feats = self.features
        if not feats:
            return np.full(n, float(sum(t.value[0] for t in self.trees)))
        mat = np.empty((n, len(feats)))
        for k, f in enumerate(feats):
            mat[:, k] = np.asarray(columns[f], dtype=float)
        return self.log_odds_matrix(mat, feats)

    def log_odds_matrix(self, mat: np.ndarray, feats: list[str]) -> np.ndarray:
        """Log-odds of the rows of ``mat``, whose columns are the features ``feats``."""
        return self.sum_trees(self.regions(mat, feats), len(mat))

    def regions(self, mat: np.ndarray, feats: list[str]) -> dict[str, np.ndarray]:
        """Between which thresholds the rows of ``mat`` lie, per tested feature; trees see nothing else of them."""
        return {f: region_of(mat[:, feats.index(f)], thresholds) for f, thresholds in self._tables[0].items()}

    def sum_trees(self, regions: dict[str, np.ndarray], n: int, which: Iterable[int] | None = None) -> np.ndarray:
        """What the trees ``which`` (default: all) add to the log-odds of ``n`` rows in these regions."""
        out = np.zeros(n)
        for k in range(len(self.trees)) if which is None else which:
            out += self.tree_values(k, regions, n)
        return out

    def tree_values(self, k: int, regions: dict[str, np.ndarray], n: int) -> np.ndarray:
        """What tree ``k`` adds to the log-odds of ``n`` rows in these regions."""
        out = np.zeros(n)
        for values, masks in self._tables[1][k]:
            leaf = np.full(n, (1 << len(values) - 1) - 1, np.uint64)
            for f, mask in masks:
                leaf &= mask.take(regions[f])
            # At most one bit is left; its place, from 1, is the exponent. A row that ends on a cycle has none and gets 0.
            out += values.take(np.frexp(leaf.astype(float))[1])
        return out

    @cached_property
    def _tables(self) -> tuple[dict[str, np.ndarray], list[list[tuple[np.ndarray, list[tuple[str, np.ndarray]]]]]]:
        """Thresholds per feature, and per tree and 64 leaves their values and which of them each region of a feature allows."""
        thresholds = {f: self.thresholds(f) for f in self.features}
        found = []
        for tree in self.trees:
            leaves, parts = leaf_paths(tree), []
            for start in range(0, len(leaves), 64):
                part = leaves[start:start + 64]
                bits = np.left_shift(np.uint64(1), np.arange(len(part), dtype=np.uint64))
                masks = []
                for f in dict.fromkeys(c[0] for _, conditions in part for c in conditions):
                    lo, hi, missing = np.array([next((c[1:] for c in conditions if c[0] == f), (-np.inf, np.inf, True)) for _, conditions in part], float).T
                    # A region is told by its upper threshold; the last one has none.
                    upper = np.append(thresholds[f], np.inf)[:, None]
                    allowed = np.vstack([(upper > lo) & (upper <= hi), missing.astype(bool)])
                    masks.append((f, (allowed * bits).sum(axis=1, dtype=np.uint64)))
                parts.append((np.array([0.0, *(value for value, _ in part)]), masks))
            found.append(parts)
        return thresholds, found


def region_of(values: np.ndarray, thr: np.ndarray) -> np.ndarray:
    """Region index of each value (missing values get region len(thr) + 1)."""
    values = np.asarray(values, dtype=float)
    reg = np.searchsorted(thr, np.where(np.isnan(values), 0.0, values), side="left")
    return np.where(np.isnan(values), len(thr) + 1, reg)


def leaf_paths(tree: Tree) -> list[tuple[float, list[tuple[str, float, float, bool]]]]:
    """Per leaf: (value, [(feature, lo, hi, nan_passes)]) with conditions merged per feature;
    a non-missing value passes when lo < v <= hi."""
    out = []

    def walk(i: int, conds: dict[str, list], path: frozenset):
        if tree.is_leaf[i]:
            merged = [(f, c[0], c[1], c[2]) for f, c in conds.items()]
            out.append((float(tree.value[i]), merged))
            return
        if i in path:
            return  # a cycle in malformed node rows adds nothing
        f, thr, dl = tree.feature[i], float(tree.threshold[i]), bool(tree.default_left[i])
        for go_left, child in ((True, int(tree.left[i])), (False, int(tree.right[i]))):
            new = {k: list(v) for k, v in conds.items()}
            lo, hi, nan_ok = new.get(f, [-math.inf, math.inf, True])
            if math.isnan(thr):
                # No threshold: every row follows the default direction.
                if go_left != dl:
                    lo, hi, nan_ok = math.inf, -math.inf, False
            elif go_left:
                hi = min(hi, thr)
            else:
                lo = max(lo, thr)
            nan_ok = nan_ok and (dl == go_left)
            new[f] = [lo, hi, nan_ok]
            walk(child, new, path | {i})

    walk(0, {}, frozenset())
    return out


def _tree_column(t: Tree, i: int, path: frozenset) -> Column:
    if t.is_leaf[i]:
        return F.lit(float(t.value[i]))
    if i in path:
        return F.lit(0.0)  # a cycle in malformed node rows adds nothing
    path = path | {i}
    if np.isnan(t.threshold[i]):
        go_left = F.lit(bool(t.default_left[i]))
    else:
        x = F.col(t.feature[i]).cast("double")
        go_left = F.coalesce(x <= F.lit(float(t.threshold[i])), F.lit(bool(t.default_left[i])))
    return F.when(go_left, _tree_column(t, int(t.left[i]), path)) \
        .otherwise(_tree_column(t, int(t.right[i]), path))


def load_ensemble(nodes: DataFrame, version: str) -> Ensemble:
    """Collect one version's node rows (a bounded model) into an :class:`Ensemble`.

    Raises if the version is absent.
    """
    rows = (nodes.where(F.col("model_version") == version)
            .select("tree_id", "node_id", "feature", "threshold", "default_left",
                    "left_child", "right_child", "leaf_value")
            .dropDuplicates(["tree_id", "node_id"])
            .collect())
    if not rows:
        raise ValueError(f"model version {version!r} has no stored trees")
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(int(r["tree_id"]), []).append(r)
    trees = []
    for tree_id in sorted(by_tree):
        nodes_ = sorted(by_tree[tree_id], key=lambda r: r["node_id"])
        pos = {int(r["node_id"]): k for k, r in enumerate(nodes_)}
        if 0 not in pos:
            raise ValueError(f"tree {tree_id} of {version!r} has no root node 0")
        # Root first, so position 0 is the root.
        order = [pos[0]] + [k for k in range(len(nodes_)) if k != pos[0]]
        nodes_ = [nodes_[k] for k in order]
        pos = {int(r["node_id"]): k for k, r in enumerate(nodes_)}
        # Malformed rows are read leniently: a node without a feature is a leaf, a leaf
        # without a value adds 0, and a missing or unknown child leads to an extra leaf
        # worth 0 (the last position), so every walk ends.
        virtual = len(nodes_)

        def child(c):
            return pos.get(int(c), virtual) if c is not None else virtual

        trees.append(Tree(
            feature=tuple(r["feature"] for r in nodes_) + (None,),
            threshold=np.array([r["threshold"] if r["threshold"] is not None else np.nan
                                for r in nodes_] + [np.nan]),
            default_left=np.array([bool(r["default_left"]) for r in nodes_] + [False]),
            left=np.array([child(r["left_child"]) for r in nodes_] + [virtual]),
            right=np.array([child(r["right_child"]) for r in nodes_] + [virtual]),
            value=np.array([r["leaf_value"] if r["leaf_value"] is not None else 0.0
                            for r in nodes_] + [0.0]),
            is_leaf=np.array([r["feature"] is None for r in nodes_] + [True]),
        ))
    return Ensemble(tuple(trees))


def log_odds_udf(ensemble: Ensemble):
    """A pandas UDF computing the ensemble's log-odds from its feature columns."""
    feats = ensemble.features
    ensemble._tables  # built once here, not by every task

    @F.pandas_udf("double")
    def log_odds(*cols: pd.Series) -> pd.Series:
        values = {f: pd.to_numeric(c, errors="coerce").astype(float).to_numpy()
                  for f, c in zip(feats, cols)}
        n = len(cols[0]) if cols else 0
        return pd.Series(ensemble.log_odds(values, n))

    return log_odds(*[F.col(f).cast("double") for f in feats]) if feats else F.lit(
        float(sum(t.value[0] for t in ensemble.trees)))


def score(df: DataFrame, ensemble: Ensemble, keep: list[str] | None = None) -> DataFrame:
    """Add log_odds, probability = 1 / (1 + exp(-log_odds)) and prediction (1 only when
    log_odds > 0) to ``df``; values are read in the table's own units."""
    keep = keep if keep is not None else df.columns
    scored = df.select(*keep, log_odds_udf(ensemble).alias("log_odds"))
    return scored.withColumns({
        "probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds"))),
        "prediction": F.when(F.col("log_odds") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
    })
