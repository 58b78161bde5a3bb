"""Packing tokenised documents into fixed windows, best fit decreasing.

Documents longer than a window are first cut into full windows.  What remains is placed
from the longest to the shortest piece, each into the open window with the least room that
still takes it.  Pieces of one length are interchangeable, so the fit is worked out for
whole runs of equal pieces from their counts per length: the driver sees at most one count
per length, however many documents there are.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace

WINDOW = 2048
END_ID = 1
"""Closes every document."""
CACHE_WORDS = 2_000_000
"""Words whose ids a Python worker remembers at a time."""
RUNS = re.compile(rb"[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
"""The pieces into which the tokenizer cuts an ASCII word before it looks for tokens."""


class WordEncoder:
    """Token ids of whole texts, with each distinct word encoded once.

    New words are put together from runs of letters, digits and other characters where
    they can be: far fewer runs than words are new, and encoding is the costly part.
    Holds for tokenizers that lower-case texts and never join characters across ASCII
    white space or between such runs.
    """

    def __init__(self, tokenizer_file: str, cache_words: int = CACHE_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.cache: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.cache_words = cache_words

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if b"<|" not in text:  # special tokens are told apart by their case
            text = text.lower()
        words, cache = text.split(), self.cache
        try:
            return b"".join([cache[w] for w in words])
        except KeyError:
            if 2 * len(cache) > self.cache_words:  # words that are still in use come back from the older half
                self.older, self.cache = cache, {}
                cache = self.cache
            missing = {w for w in words if w not in cache}
            cache.update((w, self.older[w]) for w in missing if w in self.older)
            # Apostrophes can start an ending ('s, 'll), and "<|" a special token.
            new = {w: RUNS.findall(w) if w.isascii() and b"'" not in w and b"<|" not in w else [w]
                   for w in missing if w not in cache}
            runs = {r for parts in new.values() for r in parts}
            known = {r: cache.get(r) or self.older.get(r) for r in runs}
            unknown = [r for r, ids in known.items() if ids is None]
            known.update(zip(unknown, self._encode(unknown)))
            cache.update(known)
            cache.update((w, b"".join([known[r] for r in parts])) for w, parts in new.items())
            return b"".join([cache[w] for w in words])


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A null or empty text still holds its end token.  Repeated rows are packed like any
    other.  An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "packing")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        seen = np.zeros(window + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or b"") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, task, int(seen[length])))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    pieces = work.keep(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = pieces.join(before.select("length", "task", F.coalesce("before", F.lit(0)).alias("before")), ["length", "task"])
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `window` rows
    runs = docs.sparkSession.createDataFrame(
        best_fit(by_length, window) or [(0,) * 6], "run_length long, first long, n long, each long, window long, room long")
    rank = F.col("before") + F.col("nth")
    nth = rank - F.col("first")
    return ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (rank >= F.col("first"))  # a few runs a length
                       & (rank < F.col("first") + F.col("n"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("window") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.lit(window) - F.col("room") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))


class OpenWindows:
    """Open windows by remaining room, under a segment tree that finds the tightest fit.

    Windows with equal room are interchangeable and kept as ranges of window numbers.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.any = np.zeros(2 * self.size, bool)
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.ranges.setdefault(room, []).append((first, n))
            self._mark(room, True)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to `most` windows with this room, as a range."""
        first, n = self.ranges[room].pop()
        if n > most:
            self.ranges[room].append((first + most, n - most))
        elif not self.ranges[room]:
            self._mark(room, False)
        return first, min(n, most)

    def _mark(self, room: int, there: bool) -> None:
        at = self.size + room
        self.any[at] = there
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least `length` that an open window has."""
        at = self.size + length
        while not self.any[at]:
            while at & 1:  # a right child: go up until there is something on the right
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place `counts[length]` pieces of each length; runs (length, first, n, each, window, room).

    A run puts pieces first .. first + n - 1 of a length, `each` to a window, into
    consecutive windows that had `room` left.
    """
    windows, runs, new = OpenWindows(window), [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = windows.tightest(length)
            each = (room or window) // length
            full, rest = divmod(left, each)
            if room is None:
                room, at, n = window, new, full or 1
                new += n
            else:
                at, n = windows.take(room, full or 1)
            placed = min(left, n * each) if full else rest
            runs.append((length, first, placed, each, at, room))
            windows.add(room - (each if full else rest) * length, at, n)
            first += placed
            left -= placed
    return runs
