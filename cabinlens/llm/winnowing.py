"""Fingerprints of documents by winnowing: few hashes of a text, chosen so that shared passages are found.

All runs of GRAM characters are hashed. Of every WINDOW hashes in a row the smallest is kept, the
rightmost of equal ones, together with its position. Two texts that share WINDOW + GRAM - 1
characters in a row therefore share a hash, and shorter matches than GRAM are never reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 12
WINDOW = 16
BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all runs of `gram` numbers: polynomials in BASE modulo 2^64, with their bits mixed."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    hashes, size, factor = codes, 1, BASE
    for bit in f"{gram:b}"[1:]:  # a run of twice the size is two runs side by side
        hashes, size, factor = hashes[:-size] * factor + hashes[size:], 2 * size, factor * factor
        if bit == "1":
            hashes, size, factor = hashes[:-1] * BASE + codes[size:], size + 1, factor * BASE
    hashes = (hashes ^ (hashes >> np.uint64(32))) * BASE
    return hashes ^ (hashes >> np.uint64(29))


def smallest_in_windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """Sorted positions of the smallest hash of each window, the rightmost of equal ones."""
    least, at, size = hashes, np.arange(len(hashes)), 1
    while size < window:
        step = min(size, window - size)
        right = least[step:] <= least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        size += step
    return at[np.append(True, at[1:] != at[:-1])]


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes of a text and their positions in code points.

    A text shorter than `gram` has one hash, of all of it; an empty one has none.
    """
    if not text:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    with np.errstate(over="ignore"):
        hashes = gram_hashes(codes, min(gram, len(codes)))
    at = smallest_in_windows(hashes, min(window, len(hashes)))
    return hashes[at], at


def fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",),
                 gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """The columns `keep`, and for each text column its `<column>_fingerprint`: array<struct<hash, position>>.

    Hashes come in the order of the text, and null counts as empty. Equal texts have equal
    fingerprints. A text is read whole, so a task needs memory for several numbers per character of
    its longest text. Repeated rows stay, an empty table gives an empty one, and other columns go.
    """
    fields = [pa.field("hash", pa.int64()), pa.field("position", pa.int64())]

    def column(values: pa.Array) -> pa.Array:
        found = [winnow(t.as_py() or "", gram, window) for t in values]
        stops = np.cumsum([0, *(len(at) for _, at in found)])
        hashes, places = (np.concatenate([f[k] for f in found]).astype(np.int64) for k in (0, 1))
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.StructArray.from_arrays([hashes, places], fields=fields))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # fingerprints can be larger than their texts
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *map(column, part.columns[len(keep):])], names)

    names = [*keep, *(f"{t}_fingerprint" for t in texts)]
    chosen = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.LongType())]))
    form = T.StructType([*docs.select(*keep).schema, *(T.StructField(n, chosen) for n in names[len(keep):])])
    return docs.select(*keep, *texts).mapInArrow(choose, form)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    a, b = (F.transform(x, lambda chosen: chosen["hash"]) for x in (a, b))
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)
