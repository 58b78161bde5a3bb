"""Finding benchmark passages in training documents with a positional inverted index.

The index is cut by document into segments that are spread over the cluster.  A segment
stores, for each of its words, all positions at which it stands.  A phrase is looked up
from its rarest word: the positions of each further word, moved by its place in the phrase,
are intersected with what is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace
from cabinlens.llm.words import hash_words, plain_words

WINDOW = 10
"""Consecutive words of a benchmark item that make up a phrase."""
SLOP = 2
"""Places by which a word may be moved in a proximity match."""
SEGMENT_WORDS = 1_000_000
"""A segment is closed when it has so many words."""
BLOCK_WORDS = 2_000_000
"""Benchmark words that are sent to the segments at once."""

INDEX = "doc_ids array<long>, starts array<long>, words binary, firsts binary, places binary"
MATCHES = "segment long, nth int, doc_id long, n_words long, spans array<struct<item_id:long,first:long,last:long,exact:boolean>>"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Segments of the index, with the documents in each and where they start."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, words, number = [], [0], [], defaultdict(count().__next__)

        def segment() -> pa.RecordBatch:
            numbers = np.concatenate(words)
            order = np.argsort(numbers, kind="stable").astype("<u4")
            counts = np.bincount(numbers, minlength=len(number))
            hashes = hash_words(list(number))
            by_hash = np.argsort(hashes)
            firsts = np.concatenate([[0], np.cumsum(counts)])
            columns = [hashes[by_hash].astype("<u8"), np.stack([firsts[:-1][by_hash], counts[by_hash]]).astype("<u4"), order]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.int64())),
                 *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                ["doc_ids", "starts", "words", "firsts", "places"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                own = plain_words(text.as_py())
                words.append(np.fromiter(map(number.__getitem__, own), np.int32, len(own)))
                starts.append(starts[-1] + len(own))
                if starts[-1] >= segment_words:
                    yield segment()
                    ids, starts, words, number = [], [0], [], defaultdict(count().__next__)
        if ids:
            yield segment()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(index, INDEX)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  slop: int = SLOP) -> DataFrame:
    """One row per document: doc_id, n_words, spans of (item_id, first, last, exact).

    A span covers the words first .. last of the document, where phrases of `window`
    words of the item stand exactly, or with each word moved by at most `slop` places.
    An item with fewer words is one phrase; one without words, and a null text, has none.
    Repeated documents each get a row.
    """
    work = Workspace(docs.sparkSession, "decontaminate")
    index = work.keep(build_index(docs, id_col, text_col)).withColumn("segment", F.monotonically_increasing_id())
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_WORDS)
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()  # about BLOCK_WORDS words
        part = _search(index, [(r.item_id, r.text) for r in block], window, slop)
        found = part if found is None else found.unionAll(part)
    return found.groupBy("segment", "nth").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans")).drop("segment", "nth")


def _search(index: DataFrame, items: list[tuple[int, bytes]], window: int, slop: int) -> DataFrame:
    phrases: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for item_id, text in items:
        words = hash_words(plain_words(text))
        if len(words):
            size = min(window, len(words))
            ids, rows = phrases.setdefault(size, ([], []))
            rows.append(np.lib.stride_tricks.sliding_window_view(words, size))
            ids += [item_id] * len(rows[-1])
    tables = [(ids, np.concatenate(rows)) for ids, rows in phrases.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, starts, words, firsts, places, segment = (batch.column(c)[k].as_py() for c in range(6))
                spans = look_up(tables, np.array(starts), np.frombuffer(words, "<u8"),
                                np.frombuffer(firsts, "<u4").reshape(2, -1).astype(np.int64),
                                np.frombuffer(places, "<u4").astype(np.int64), slop)
                n = len(ids)
                yield pa.RecordBatch.from_pydict(
                    {"segment": [segment] * n, "nth": range(n), "doc_id": ids, "n_words": np.diff(starts),
                     "spans": [spans.get(i, []) for i in range(n)]}, schema)

    span = pa.struct([("item_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("exact", pa.bool_())])
    schema = pa.schema([("segment", pa.int64()), ("nth", pa.int32()), ("doc_id", pa.int64()),
                        ("n_words", pa.int64()), ("spans", pa.list_(span))])
    return index.mapInArrow(search, MATCHES)


def look_up(tables, starts, words, firsts, places, slop) -> dict[int, list[dict]]:
    """Spans of one segment by the number of their document."""
    # Documents are moved apart, so that no word of a neighbour is near enough for a match.
    places = places + slop * (np.searchsorted(starts, places, "right") - 1)
    starts = starts + slop * np.arange(len(starts))
    hits: dict[tuple[int, int, bool], list[tuple[int, int]]] = {}
    for ids, phrases in tables:
        size = phrases.shape[1]
        at = np.minimum(np.searchsorted(words, phrases), max(0, len(words) - 1))
        there = (words[at] == phrases).all(axis=1) if len(words) else np.zeros(len(phrases), bool)
        for p in np.flatnonzero(there).tolist():
            first, count = firsts[0][at[p]], firsts[1][at[p]]
            rarest, *others = np.argsort(count, kind="stable").tolist()
            begin = places[first[rarest]:first[rarest] + count[rarest]] - rarest
            moved = np.zeros(len(begin), np.int64)
            for c in others:
                own, want = places[first[c]:first[c] + count[c]], begin + c
                right = np.minimum(np.searchsorted(own, want), len(own) - 1)
                off = np.minimum(abs(own[right] - want), abs(own[np.maximum(right - 1, 0)] - want))
                near = off <= slop
                begin, moved = begin[near], np.maximum(moved, off)[near]
                if not len(begin):
                    break
            doc = np.searchsorted(starts, begin + rarest, "right") - 1
            low, high = starts[doc], starts[doc + 1] - slop
            inside = (begin >= low) & (begin + size <= high)
            for d, b, m, ok in zip(doc.tolist(), (begin - low).tolist(), moved.tolist(), inside.tolist()):
                if ok:
                    hits.setdefault((d, ids[p], m == 0), []).append((b, b + size - 1))
    spans: dict[int, list[dict]] = {}
    for (doc, item, exact), found in hits.items():
        merged: list[list[int]] = []
        for b, e in sorted(found):
            if merged and b <= merged[-1][1] + 1:
                merged[-1][1] = max(e, merged[-1][1])
            else:
                merged.append([b, e])
        spans.setdefault(doc, []).extend({"item_id": item, "first": b, "last": e, "exact": exact} for b, e in merged)
    return spans
