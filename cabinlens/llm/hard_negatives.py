"""Hard negatives for contrastive training: rows of another class that score nearly as high as a true match.

Candidates are dealt into blocks, and every anchor is looked up in every block. A block is held as
a cover tree. Vectors get one more component that makes them equally long, so they lie on a sphere.
A node covers its rows within an angle, and a node's rows are covered again at half its radius, level
by level. The angle between an anchor and a node's centre then bounds the inner products of all
rows below it. The search takes the node with the highest bound first, leaves out nodes whose
bounds miss every window of scores still wanted, and computes exact scores at the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace

BLOCK_ROWS = 16_384
"""Candidates of a block, on average."""
LEAF_ROWS = 64
SLACK = 1e-9
"""Angle added to each bound for rounding."""


class CoverTree:
    """Rows under nested balls. Node k has the rows `points[k]` of its own and the nodes `children[k]`."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        lengths = (vectors ** 2).sum(axis=1)
        self.length = float(np.sqrt(lengths.max(initial=0))) or 1.0
        self.sphere = np.column_stack([vectors / self.length, np.sqrt(np.maximum(1 - lengths / self.length ** 2, 0))])
        self.centres, self.angles, self.points, self.children = [], [], [], []
        pending = [(np.arange(len(ids)), None)]
        while pending:
            rows, parent = pending.pop()
            node = len(self.centres)
            if parent is not None:
                self.children[parent].append(node)
            gap = np.linalg.norm(self.sphere[rows] - self.sphere[rows[:1]], axis=1).max(initial=0)
            self.centres.append(rows[0] if len(rows) else 0)
            self.angles.append(2 * np.arcsin(min(gap / 2, 1)) + SLACK)
            self.children.append([])
            if len(rows) <= LEAF_ROWS or gap < 1e-12:
                self.points.append(rows)
                continue
            parts = self._cover(rows, gap / 2)
            self.points.append(np.array([p[0] for p in parts if len(p) == 1], np.int64))
            pending += [(p, node) for p in parts if len(p) > 1]
        self.centres, self.angles = np.array(self.centres), np.array(self.angles)

    def _cover(self, rows: np.ndarray, radius: float) -> list[np.ndarray]:
        """Groups of rows within `radius` of the first row of each."""
        parts = []
        while len(rows):
            # Squared distances on the unit sphere are 2 - 2 cos.
            near = self.sphere[rows[:256]] @ self.sphere[rows].T >= 1 - radius ** 2 / 2
            free = np.ones(len(rows), bool)
            for k in range(len(near)):
                if free[k]:
                    near[k, k] = True
                    part = np.flatnonzero(near[k] & free)
                    free[part] = False
                    parts.append(np.append(rows[k], rows[part[part != k]]))
            rows = rows[free]
        return parts

    def search(self, vector: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores from low to high, (scores, ids) of its first k allowed rows: highest scores, then smallest ids."""
        found = [(np.empty(0), np.empty(0, np.int64)) for _ in low]
        least = low.astype(float)  # what a row must reach to matter in each window
        size = float(np.linalg.norm(vector)) * self.length

        def wanted(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
            return ((highest[:, None] >= least) & (lowest[:, None] <= high)).any(axis=1)

        queue = [(-np.inf, -np.inf, 0)]
        while queue:
            highest, lowest, node = heapq.heappop(queue)
            if not wanted(np.array([lowest]), np.array([-highest]))[0]:
                continue
            points = self.points[node]
            points = points[allowed[points]]
            scores = self.vectors[points] @ vector
            for w, (kept, ids) in enumerate(found):
                at = np.flatnonzero((scores >= least[w]) & (scores <= high[w]))
                if len(at):
                    kept, ids = np.append(kept, scores[at]), np.append(ids, self.ids[points[at]])
                    first = np.lexsort((ids, -kept))[:k]
                    found[w] = kept[first], ids[first]
                    if len(first) == k:
                        least[w] = kept[first[-1]]
            nodes = np.array(self.children[node], np.int64)
            if len(nodes):
                cosines = np.clip(self.vectors[self.centres[nodes]] @ vector / (size or 1), -1, 1)
                between = np.arccos(cosines)
                # Scores are whole numbers, so half of one covers rounding.
                top = size * np.cos(np.maximum(between - self.angles[nodes], 0)) + 0.5
                bottom = size * np.cos(np.minimum(between + self.angles[nodes], np.pi)) - 0.5
                for n in np.flatnonzero(wanted(bottom, top)):
                    heapq.heappush(queue, (-top[n], bottom[n], int(nodes[n])))
        return found


def _matrix(column: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.asarray(column.value_lengths())
    width = max(lengths.max(initial=0), width or 0)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _look_up(candidates: DataFrame, anchors: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """anchor_id, window, id, score: each block's first k candidates per anchor and window of scores.

    Anchors have the columns id, label, vector, low and high (the windows). A block's rows come
    before its anchors, so a task holds one block and one batch of anchors at a time.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, tree = None, [], None
        for batch in batches:
            kind = np.asarray(batch["block"]) * 2 + np.asarray(batch["is_anchor"])
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                if kind[start] // 2 != block:
                    block, rows, tree = kind[start] // 2, [], None
                if kind[start] % 2 == 0:
                    rows.append(part)
                elif rows:
                    if tree is None:
                        table = pa.Table.from_batches(rows).combine_chunks()
                        ids = table["id"].to_numpy()
                        first = np.append(True, ids[1:] != ids[:-1])
                        tree = CoverTree(_matrix(table["vector"].combine_chunks())[first], ids[first], table["label"].to_numpy()[first])
                    yield answer(tree, part)

    def answer(tree: CoverTree, part: pa.RecordBatch) -> pa.RecordBatch:
        vectors, out = _matrix(part["vector"], tree.vectors.shape[1])[:, :tree.vectors.shape[1]], []
        for vector, key, label, low, high in zip(vectors, *(part[c].to_pylist() for c in ("id", "label", "low", "high"))):
            allowed = (tree.labels == label) == same_label
            allowed &= tree.ids != key
            for w, (scores, ids) in enumerate(tree.search(vector, allowed, np.array(low, float), np.array(high, float), k)):
                out += [(key, w, i, int(s)) for s, i in zip(scores.tolist(), ids.tolist())]
        columns = list(zip(*out)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "id", "score"])

    none = F.lit(None).cast("array<double>")
    dealt = candidates.select(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"), "id", "label", "vector",
                              none.alias("low"), none.alias("high"))
    asked = anchors.select(F.explode(F.sequence(*map(F.lit, (0, n_blocks - 1)))).alias("block"), F.lit(True), "id", "label",
                           "vector", "low", "high")
    return dealt.union(asked).repartition(n_blocks, "block").sortWithinPartitions("block", "is_anchor", "id", "label", "vector") \
        .mapInArrow(search, "anchor_id long, window long, id long, score long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first k rows per key, with their rank from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Per anchor and positive, the best-scoring rows of other labels whose scores come close to the positive's.

    `rows` has the columns id (long), label (int) and vector (an array of whole numbers); scores are
    inner products, exact as long as they stay below 2^53. An anchor's positives are the first
    `n_positives` other rows with its label. A negative scores at most as much as its positive and
    at least `least_percent` percent of that. Higher scores come first, then smaller ids. The result
    has the columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null in id, label or vector take no part. Rows that share an id count once, as the one
    with the smallest label and vector. Shorter vectors count as filled up with zeros. An anchor
    without positives or negatives has no rows, and so has an empty table. Other columns are ignored.
    """
    work = Workspace(rows.sparkSession, "negatives")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = work.keep(rows.where(usable).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                                               is_anchor.alias("is_anchor")))
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    anchors = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*").where("is_anchor")

    everything = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    positives = work.keep(_first(_look_up(rows, anchors.withColumns(everything), n_blocks, n_positives, True), ["anchor_id"], n_positives))
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    windows = {"high": F.transform("found", lambda p: p["score"].cast("double")),
               "low": F.transform("found", lambda p: F.ceil(p["score"] * least_percent / 100).cast("double"))}
    negatives = _first(_look_up(rows, anchors.join(scores, "id").withColumns(windows), n_blocks, n_negatives, False),
                       ["anchor_id", "window"], n_negatives)
    matched = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window"))
    return negatives.join(matched, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
