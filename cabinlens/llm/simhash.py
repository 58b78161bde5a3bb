"""Near duplicates by SimHash fingerprints and a self-join of their binary trie.

A fingerprint is a path in a binary trie.  The join walks pairs of trie nodes from the
root, adds up the bits in which the two paths differ, and gives up a pair as soon as the
sum exceeds the allowed distance.  Many fingerprints are first grouped by bits in which near ones
agree, and every group has a trie of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.components import connected_components
from cabinlens.llm.tables import Workspace

SHINGLE = 4
"""Words in a shingle."""
MAX_BITS = 4
"""Fingerprints that differ in at most so many bits are linked."""
BLOCK = 2048
"""Fingerprints in one trie, on average."""
FRONTIER = 1 << 20
"""Node pairs that are expanded at once, which bounds a task's memory."""


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[shingle - 1:])] or [digest(joined, 42)]
    bits = np.zeros(64, np.int64)
    array = np.array(hashes, np.uint64)
    for at in range(0, len(array), 65_536):
        part = array[at:at + 65_536]
        bits += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * bits > len(array)).tolist()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id, kept.

    Rows belong to one component if a chain of links joins their fingerprints; its id is
    the smallest doc_id in it, and one row with that id is kept.  A null text has no
    words; texts without words share fingerprint 0, which is linked like any other.  Null
    ids come after all others.  An empty table gives an empty result.
    """
    return _decide(docs, id_col, text_col, shingle, max_bits, block, F.lit(None).cast("int")).drop("record")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs`, all columns, with one row of each component of near_duplicates()."""
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return _decide(docs, id_col, text_col, shingle, max_bits, BLOCK, record).where("kept").select("record.*")


def _decide(docs, id_col, text_col, shingle, max_bits, block, record) -> DataFrame:
    work = Workspace(docs.sparkSession, "simhash")

    @F.pandas_udf("long")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    rows = work.keep(docs.select(F.col(id_col).alias("doc_id"), record.alias("record"),
                                 marks(F.col(text_col).cast("binary")).alias("mark"))
                     .withColumn("row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row")
    firsts = work.keep(rows.groupBy("mark").agg(F.min(order).alias("first")))
    roots = connected_components(links(firsts.select("mark"), max_bits, block), work)
    found = work.keep(firsts.join(roots, firsts.mark == roots.node, "left")
                      .select("mark", "first", F.coalesce("root", "mark").alias("root")))
    members = found.join(found.groupBy("root").agg(F.min("first").alias("head")), "root").select("mark", "head")
    return rows.join(members, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"), (F.col("head.row") == F.col("row")).alias("kept"), "record")


def links(marks: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `mark` within `max_bits` of each other.

    Fingerprints that many links connect get just enough of them to stay connected.

    The 64 bits are cut into `max_bits` chunks and some more.  However the differing bits fall,
    so many chunks as were added stay equal.  So two near fingerprints meet in a group that has
    some choice of chunks in common, and each group joins a trie of its own.  The chunks' common
    bits are as many as leave `block` fingerprints to a group on average.  A larger group is cut
    into pieces, and each two of them are joined.
    """
    total = marks.count()
    common = (total // block).bit_length()
    equal = next(n for n in count() if n * (64 // max(1, max_bits + n)) >= common)
    chunk = 64 // max(1, max_bits + equal)
    width = -(-common // max(1, equal))
    masks = [sum(((1 << width) - 1) << (chunk * c) for c in chosen) for chosen in combinations(range(max_bits + equal), equal)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    members = marks.select("mark", F.explode(F.lit(signed).cast("array<long>")).alias("mask")).withColumn("bits", F.col("mark").bitwiseAND(F.col("mask")))
    large = members.groupBy("mask", "bits").agg(F.ceil(F.count("*") / (2 * block)).alias("pieces")).where("pieces > 1")
    pieces = F.coalesce("pieces", F.lit(1))
    placed = members.join(large, ["mask", "bits"], "left").select(
        "mark", "mask", "bits", F.pmod(F.xxhash64("mark"), pieces).alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("j"))
    tasks = max(int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * len(masks) // (256 * block))
    pairs = placed.withColumns({"one": F.least("i", "j"), "other": F.greatest("i", "j")}).repartition(tasks, "mask", "bits", "one", "other").groupBy(
        "mask", "bits", "one", "other").agg(F.collect_list(F.when(F.col("i") <= F.col("j"), F.col("mark"))).alias("left"),
                                            F.collect_list(F.when(F.col("i") > F.col("j"), F.col("mark"))).alias("right"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (np.sort(batch.column(c)[k].values.to_numpy().view(np.uint64)) for c in (0, 1))
                u, v = join_tries(a, None if batch.column(2)[k].as_py() else b, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["a", "b"])

    return pairs.where(F.size("left") + F.size("right") > 1).select(
        "left", "right", (F.col("one") == F.col("other")).alias("same")).mapInArrow(join, "a long, b long")


def _trie(marks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth: where each node's sorted fingerprints begin and end, and its first child."""
    starts, levels = np.zeros(1, np.int64), []
    for depth in range(65):
        ends = np.append(starts[1:], len(marks))
        if depth == 64:
            levels.append((starts, ends, np.zeros(len(starts), np.int64)))
            break
        prefix = marks >> np.uint64(63 - depth)
        below = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        levels.append((starts, ends, np.searchsorted(below, starts)))
        starts = below
        if len(starts) == len(marks):
            levels.append((starts, starts + 1, np.zeros(len(starts), np.int64)))
            break
    return levels


def join_tries(a: np.ndarray, b: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct fingerprints of a and b (None: within a), as few as keep them connected."""
    own = b is None
    b = a if own else b
    if not len(a) or not len(b):
        return a[:0], a[:0]
    left, right = _trie(a), _trie(b)
    nodes = a if own else np.concatenate([a, b])
    label = np.arange(len(nodes))
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int8))]
    while stack:
        depth, x, y, bits = stack.pop()
        if len(x) > FRONTIER:
            half = len(x) // 2
            stack += [(depth, x[:half], y[:half], bits[:half]), (depth, x[half:], y[half:], bits[half:])]
            continue
        lx, ly = left[min(depth, len(left) - 1)], right[min(depth, len(right) - 1)]
        sx, sy = lx[0][x], ly[0][y]
        single = (lx[1][x] - sx == 1) & (ly[1][y] - sy == 1)
        i, j = sx[single], sy[single]
        close = np.bitwise_count(a[i] ^ b[j]) <= max_bits
        _unite(label, i[close], j[close] + (0 if own else len(a)))
        x, y, bits = x[~single], y[~single], bits[~single]
        if not len(x):
            continue
        pairs = []
        for kx, cx, bx in _children(a, left, depth, x):
            for ky, cy, by in _children(b, right, depth, y):
                ok = kx & ky
                more = bits[ok] + (bx[ok] != by[ok])
                u, v = cx[ok], cy[ok]
                go = more <= max_bits
                if own:
                    go &= u <= v
                pairs.append((u[go], v[go], more[go].astype(np.int8)))
        u, v, more = (np.concatenate(p) for p in zip(*pairs))
        if len(u):
            stack.append((depth + 1, u, v, more))
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _children(marks, levels, depth, nodes):
    """The first and the second child of each node: (whether it exists, its number, its bit)."""
    if depth + 1 >= len(levels):  # every node below is a leaf: it goes on as its own only child
        starts = levels[-1][0][nodes]
        yield np.ones(len(nodes), bool), nodes, _bit(marks[starts], depth)
        return
    starts, ends, first = levels[depth]
    below = levels[depth + 1]
    child = first[nodes]
    yield np.ones(len(nodes), bool), child, _bit(marks[below[0][child]], depth)
    two = below[1][child] < ends[nodes]
    other = np.where(two, child + 1, child)
    yield two, other, _bit(marks[below[0][other]], depth)


def _bit(marks: np.ndarray, depth: int) -> np.ndarray:
    return (marks >> np.uint64(63 - depth)) & np.uint64(1)


def _unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give nodes that the pairs (i, j) connect one label, the smallest of them."""
    while len(i):
        x, y = label[i], label[j]
        apart = x != y
        if not apart.any():
            return
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
