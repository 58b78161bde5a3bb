"""Removing long passages that repeat across documents, found by recompression.

Recompression replaces runs of one word, and then again and again pairs of neighbouring
symbols, by new symbols.  Whether two symbols are joined, and the new symbol's name, depend on
the two alone, so a passage gets the same inner symbols wherever it stands, on every machine.  Documents that share no high-level symbol share no long passage.  Where they
share one, the passages around it are compared word by word (by hashes of whole windows).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace
from cabinlens.llm.words import hash_words

WINDOW = 50
"""Words in a repeated passage, at least."""
ROUNDS = 5
"""Rounds of pair compression."""
LONGEST_RUN = 3
"""Equal words in a row that become one symbol, at most; longer runs stay single words."""

LAST = 2**63 - 1
"""Stands for a null id."""

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


def parse(words: np.ndarray, ends: np.ndarray, rounds: int = ROUNDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """After run compression and after each round of pairs: symbols, and the words low .. high - 1 that decide each.

    words: hashes of all words; ends: where each document ends.  Any text that has the
    deciding words of a symbol has that symbol.  Symbols at the edge of a document may
    depend on what is missing there; their range then reaches out of the document.
    """
    n = len(words)
    edge = np.zeros(n + 1, bool)
    edge[ends] = edge[0] = True
    new = np.flatnonzero(edge[:-1] | np.concatenate([[True], words[1:] != words[:-1]]))
    length = np.diff(np.append(new, n))
    inner = np.zeros(n, bool)
    for k in range(1, LONGEST_RUN):
        inner[new[(length > k) & (length <= LONGEST_RUN)] + k] = True
    begin = np.flatnonzero(~inner)
    end = np.append(begin[1:], n)
    names = np.where(end - begin > 1, _mix(words[begin] + (end - begin).astype(np.uint64)), words[begin])
    bounds = np.concatenate([[0], np.flatnonzero(edge)[1:]])
    doc = np.searchsorted(bounds, begin, "right")
    low = np.maximum(begin - LONGEST_RUN, bounds[doc - 1] - 1)
    high = np.minimum(end + LONGEST_RUN, bounds[doc] + 1)
    yield names, low, high
    for k in range(rounds):
        last = np.append(doc[1:] != doc[:-1], True)
        first = np.append(True, last[:-1])
        right = (_mix(names + np.uint64(k)) & np.uint64(1)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & ~last[:-1], False)
        second = np.append(False, pair[:-1])
        # A symbol stays alone because of the neighbour on the side where it looks for a partner.
        low = np.where(right & ~second, np.where(first, bounds[doc - 1] - 1, np.append(low[:1], low[:-1])), low)
        high = np.where(~right & ~pair, np.where(last, bounds[doc] + 1, np.append(high[1:], high[-1:])), high)
        at = np.flatnonzero(pair)
        names = names.copy()
        names[at] = _mix(names[at] * MIX + names[at + 1])
        high[at] = high[at + 1]
        names, low, high, doc = (x[~second] for x in (names, low, high, doc))
        yield names, low, high


def anchors(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows, and for each one symbol that every text with this window has there.

    It is the least symbol of the highest round that the window's own words decide.
    """
    doc = np.searchsorted(ends, np.arange(len(words)), "right")
    starts = np.arange(max(0, len(words) - window + 1))
    starts = starts[doc[starts] == doc[starts + window - 1]]
    least = np.zeros(len(starts), np.uint64)
    if len(starts):
        open_ = np.arange(len(starts))
        for names, low, high in reversed(list(parse(words, ends))):
            a = np.searchsorted(low, starts[open_])
            b = np.searchsorted(high, starts[open_] + window, "right")
            there = b > a
            least[open_[there]] = _least(_mix(names), a[there], b[there])
            open_ = open_[~there]
            if not len(open_):
                break
    return starts, least


def _least(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The minimum of keys[a:b] for each pair of bounds, from minima over powers of two."""
    least = np.empty(len(a), np.uint64)
    level = np.frexp(b - a)[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = level == k
        least[here] = np.minimum(keys[a[here]], keys[b[here] - (1 << k)])
        keys = np.minimum(keys[:-(1 << k)], keys[1 << k:])
    return least


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of words[start:end] for each pair of bounds."""
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.add.accumulate(words * powers[:-1])])
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), INVERSE)]))
    return _mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, text (what is left of it).

    A word goes if a window of `window` words that covers it also starts in a document
    with a smaller id.  `text` holds the kept words joined by one space.  A null text has
    no words; a null id counts as larger than any other.  Texts shorter than a window stay
    whole.

    Neighbouring windows with the same symbol are a block.  Blocks that stand as a whole in
    an earlier document are settled at once.  The other blocks whose symbol occurs in
    several documents are compared window by window; the first copy of every passage is
    among them.
    """
    work = Workspace(docs.sparkSession, "repeats")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"),
                         F.col(text_col).cast("binary").alias("text"))

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, texts in _groups(batches):
            words, ends = _hashed(texts)
            starts, least = anchors(words, ends, window)
            doc = np.searchsorted(ends, starts, "right")
            new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])[:len(starts)])
            n = np.diff(np.append(new, len(starts)))
            first, owner = starts[new], doc[new]
            blocks = span_hashes(words, first, first + n + window - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[new].view(np.int64)), pa.array(blocks.view(np.int64)), pa.array(rows[owner]), pa.array(ids[owner]),
                 pa.array((first - np.concatenate([[0], ends])[owner]).astype(np.int32)), pa.array(n.astype(np.int32))],
                ["symbol", "block", "row", "doc", "start", "n"])

    blocks = work.keep(source.mapInArrow(find_blocks, "symbol long, block long, row long, doc long, start int, n int"))
    repeated = blocks.groupBy("block").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    settled = blocks.join(repeated.select("block", "first"), "block", "left").withColumn("copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))
    shared = blocks.groupBy("symbol").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("symbol")
    settled = work.keep(settled.join(shared, "symbol").select("row", "start", "n", "copy"))  # copies share their symbol, too
    doubtful = settled.where("not copy").groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, texts, first, n in _groups(batches):
            words, ends = _hashed(texts)
            begin = np.concatenate([[0], ends])
            owner = np.repeat(np.arange(len(texts)), [int(x.sum()) for x in n])
            first, n = np.concatenate(first).astype(np.int64), np.concatenate(n).astype(np.int64)
            starts = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            at = starts + begin[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(words, at, at + window).view(np.int64)), pa.array(rows[owner]), pa.array(ids[owner]),
                 pa.array(starts.astype(np.int32))], ["window", "row", "doc", "start"])

    texts = source.repartition("row")  # both joins below read this one shuffle
    seen = texts.join(doubtful, "row").select("row", "doc", "text", "starts", "ns").mapInArrow(
        list_windows, "window long, row long, doc long, start int")
    first = seen.groupBy("window").agg(F.min("doc").alias("first"))
    again = seen.join(first, "window").where("doc > first").select("row", "start", F.lit(1).alias("n"))
    gone = again.unionAll(settled.where("copy").select("row", "start", "n")).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string, text string")
    def cut(texts: pd.Series, starts: pd.Series, ns: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, n in zip(texts, starts, ns):
            words = (text or b"").split()
            total = len(words)
            if first is not None:
                change = np.zeros(total + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + n + window - 1, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            left = b" ".join(words)
            out.append((total, total - len(words), hashlib.sha256(left).hexdigest(), left.decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "text"])

    return texts.join(gone, "row", "left").select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), cut("text", "starts", "ns").alias("cut")).select(
        "doc_id", "cut.*")


def _groups(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[tuple]:
    """Rows of the batches in groups of about `most` bytes of text: row, doc, text and further columns."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(2).to_pylist()]
        bounds = np.cumsum([len(t) for t in texts]) // most
        for k in np.unique(bounds):
            a, b = np.searchsorted(bounds, [k, k + 1])
            yield (batch.column(0).to_numpy()[a:b], batch.column(1).to_numpy()[a:b], texts[a:b],
                   *([x.values.to_numpy() for x in c.slice(a, b - a)] for c in batch.columns[3:]))


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text ends."""
    split = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in split])
    return hash_words([w for words in split for w in words]), ends
