"""Hard negatives against a loop over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabinlens.llm import hard_negatives


def expected(rows, anchors, least_percent=80):
    """All pairs scored one by one."""
    out = []
    for a in anchors:
        _, label, vector = rows[a]
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, (_, other, v) in enumerate(rows) if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, t) for t, n, other in scored if other != label and least_percent * -s <= 100 * -t <= 100 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (n, t) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 20, (6, 8))
    vectors = np.floor(centres[rng.integers(0, 6, 600)] + rng.normal(0, spread, (600, 8))).astype(int)
    vectors[100:250] = vectors[100]  # a common vector, with many ties
    vectors[300] = 0
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None, [1] * 8), (701, 1, None), (702, 1, [1, None] * 4), (None, 1, [1] * 8), rows[20]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, label int, vector array<int>, window int")
    found = hard_negatives.mine(table, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, range(0, 600, 20))
    assert hard_negatives.mine(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_tree_leaves_nodes_out():
    rng = np.random.default_rng(6)
    vectors = np.floor(np.repeat(rng.normal(0, 100, (50, 16)), 100, axis=0) + rng.normal(0, 2, (5000, 16)))
    tree = hard_negatives.CoverTree(vectors, np.arange(5000), np.zeros(5000))
    read = []
    tree.points = type("Log", (list,), {"__getitem__": lambda self, k: read.append(k) or list.__getitem__(self, k)})(tree.points)
    ((scores, ids),) = tree.search(vectors[7], np.ones(5000, bool), np.array([-np.inf]), np.array([np.inf]), 5)
    assert scores.tolist() == np.sort(vectors @ vectors[7])[:-6:-1].tolist()
    assert sum(len(list.__getitem__(tree.points, k)) for k in read) < 1000
