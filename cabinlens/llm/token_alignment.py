"""Which tokens of two tokenizers stand for the same text, and how often over a whole corpus.

The tokens of two tokenizers are cut into groups wherever one of each end at the same byte.
The two tokens that end there are linked. Links are counted like an external sort counts
records that don't fit in memory. Documents are read in runs, and each run is sorted by its
pairs of tokens, second tokenizer first, and cut by the lowest digits of the second token into
compressed parts. Runs and parts are rows of tables, so shared storage and Spark's shuffle hold
what spills. One task merges a part of all runs with a heap, which gives every pair's count and
the highest count of each second token. Its answers go back to the runs in the order in which
their pairs came. A pair is one record of a run, however many documents hold it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabinlens.llm.tables import Workspace

RUN_BYTES = 8_000_000
"""Text of a run: a run ends with the document that takes it past this size."""
PARTS = 64
"""Parts into which the pairs of all runs are cut."""
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Cuts a text into the pieces within which the byte-level vocabulary joins bytes."""
ID_BITS = 24


class ByteTokens:
    """A byte-level BPE vocabulary given as ranks: a line per token, its base64 bytes and its id."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, "rb") as lines:
            ranks = {base64.b64decode(token): int(k) for token, k in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.tokens[k] = token
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece model with byte fallback; it puts a space before each text itself."""

    def __init__(self, file: str):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_file=file)
        pieces = [self.encoder.id_to_piece(k) for k in range(self.encoder.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.encoder.is_byte(k) else p.replace("▁", " ").encode()
                       for k, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.encoder.encode(texts, num_threads=1)


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.sides = first, second
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        # A token is written with what follows it: "," within its group, else the mark that closes its side.
        self.written = [f"{k}{end}" for side, mark in zip(self.sides, "|;") for k in range(len(side.tokens)) for end in (",", mark)]

    def _ids(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both token lists of each text; empty where the tokens don't spell a space and the text."""
        found = []
        for text, *both in zip(texts, *(side.encode([t or "" for t in texts]) for side in self.sides)):
            spelled = text and (" " + text).encode()
            fits = spelled and all(b"".join(map(side.tokens.__getitem__, ids)) == spelled for side, ids in zip(self.sides, both))
            found.append(tuple(both) if fits else ([], []))
        return found

    def align(self, texts: list[str | None]) -> tuple[list[list], np.ndarray]:
        """Per text [first tokens, second tokens, groups, groups as text], and the links of all texts in order.

        A link is (second token << ID_BITS) + first token. Groups are written like "1,2|3;4|5,6".
        """
        found = self._ids(texts)
        ids, ends, last = [], [], []
        for side in (0, 1):
            ids.append(np.fromiter((k for both in found for k in both[side]), np.int64))
            ends.append(self.lengths[side][ids[side]].cumsum())
        size = int(ends[0][-1]) + 1 if len(ends[0]) else 1
        for own, other in (ends, ends[::-1]):
            stops = np.zeros(size, bool)
            stops[other] = True
            last.append(stops[own])
        links = (ids[1][last[1]] << ID_BITS) + ids[0][last[0]]

        # Groups before each token say how many tokens of the other side are written before it.
        before = [np.cumsum(x) - x for x in last]
        closed = [np.append(0, np.flatnonzero(x) + 1) for x in last]
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        codes[np.arange(len(ids[0])) + closed[1][before[0]]] = 2 * ids[0] + last[0]
        codes[np.arange(len(ids[1])) + closed[0][before[1] + 1]] = 2 * (ids[1] + len(self.sides[0].tokens)) + last[1]
        n = [np.array([len(both[side]) for both in found], np.int64) for side in (0, 1)]
        stops = (n[0] + n[1]).cumsum()
        sums = [np.append(0, last[0].cumsum())[x] for x in (n[0].cumsum(), n[0].cumsum() - n[0])]
        rows = []
        for a, b, stop, groups in zip(n[0].tolist(), n[1].tolist(), stops.tolist(), (sums[0] - sums[1]).tolist()):
            text = "".join(map(self.written.__getitem__, codes[stop - a - b:stop].tolist()))
            rows.append([a, b, groups, text[:-1]])
        return rows, links


def _pack(*arrays: np.ndarray) -> bytes:
    import zstandard

    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def _unpack(blob: bytes, *kinds: str) -> list[np.ndarray]:
    """The arrays of _pack(), all of one length."""
    import zstandard

    raw = zstandard.decompress(blob)
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    n, at, out = len(raw) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        out.append(np.frombuffer(raw, kind, n, at))
        at += n * size
    return out


DOC = [("doc_id", pa.int64()), ("n_first", pa.int64()), ("n_second", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
RUN = pa.schema([("run", pa.int64()), ("docs", pa.list_(pa.struct(DOC))), ("links", pa.binary()), ("parts", pa.list_(pa.binary()))])


def _runs(docs: DataFrame, first: str, second: str, id_col: str, text_col: str) -> DataFrame:
    """A row per run: its documents, the place of each link in the run's sorted pairs, and the pairs by part."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(first), PieceTokens(second))
        rows, links, size, run = [], [], 0, TaskContext.get().partitionId() << 32

        def close() -> pa.RecordBatch:
            every = np.concatenate(links)
            second_id = every >> ID_BITS
            pairs, where, counts = np.unique(((second_id % PARTS) << 2 * ID_BITS) + every, return_inverse=True, return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(PARTS + 1) << 2 * ID_BITS)
            parts = [_pack(pairs[a:b], counts[a:b].astype("<i4")) for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_pylist([{"run": run, "docs": rows, "links": _pack(where.astype("<i4")), "parts": parts}], schema=RUN)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found, new = aligner.align(part.column(1).to_pylist())
                for key, (a, b, groups, text) in zip(part.column(0).to_pylist(), found):
                    digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
                    rows.append(dict(zip(dict(DOC), (key, a, b, groups, digest))))
                links.append(new)
                size += part.column(1).nbytes
                if size > RUN_BYTES:
                    yield close()
                    rows, links, size, run = [], [], 0, run + 1
        if rows:
            yield close()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(read, from_arrow_schema(RUN))


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per run of (sorted pairs, counts): each pair's count over all runs, and whether no pair with its second token has more."""
    def records(run: int) -> Iterator[tuple[int, int, int]]:
        pairs, counts = runs[run]
        for start in range(0, len(pairs), 1024):
            yield from zip(pairs[start:start + 1024].tolist(), repeat(run), counts[start:start + 1024].tolist())

    totals, highest = [array("q") for _ in runs], defaultdict(int)
    for pair, same in groupby(heapq.merge(*map(records, range(len(runs)))), key=lambda r: r[0]):
        same = list(same)
        total = sum(n for _, _, n in same)
        for _, run, _ in same:
            totals[run].append(total)
        second = pair >> ID_BITS
        highest[second] = max(highest[second], total)
    totals = [np.array(t, np.int64) for t in totals]
    tops = [np.fromiter((highest[k] for k in (pairs >> ID_BITS).tolist()), np.int64, len(pairs)) for pairs, _ in runs]
    return totals, [t == top for t, top in zip(totals, tops)]


def _merged(runs: DataFrame) -> DataFrame:
    """part, run, answers: for a run's pairs in a part, their counts and whether they are the highest."""
    def merge(group: pa.Table) -> pa.Table:
        found = merge_counts([tuple(_unpack(blob, "<i8", "<i4")) for blob in group["pairs"].to_pylist()])
        return pa.table({"part": group["part"], "run": group["run"], "answers": pa.array([_pack(*both) for both in zip(*found)], pa.binary())})

    parts = runs.select("run", F.posexplode("parts").alias("part", "pairs"))
    return parts.groupBy("part").applyInArrow(merge, "part int, run long, answers binary")


def align(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers cut every document, and how common its links are in all of them.

    `first` is a byte-level vocabulary (see ByteTokens), `second` a sentencepiece model. One row
    per document: doc_id, n_first and n_second (tokens), n_groups, groups_sha256 (of the groups as
    Aligner.align() writes them), n_links, count_sum (the links' counts over all documents, added
    up) and n_best (links that no other link of the same second token outnumbers).

    Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no
    tokens: zeros and an empty digest. Repeated rows count each time. A text is encoded whole,
    so a task needs memory for the longest one. An empty table gives an empty result, and other
    columns are ignored, whatever their names.
    """
    work = Workspace(docs.sparkSession, "alignment")
    runs = work.keep(_runs(docs, first, second, id_col, text_col))
    answers = work.keep(_merged(runs))

    def add_up(run: pa.Table, parts: pa.Table) -> pa.Table:
        rows = pa.Table.from_pylist(run["docs"][0].as_py(), pa.schema(DOC))
        answered = [_unpack(blob, "<i8", "?") for blob in parts.sort_by("part")["answers"].to_pylist()]
        (where,) = _unpack(run["links"][0].as_py(), "<i4")
        stops = rows["n_groups"].to_numpy().cumsum()
        rows = rows.append_column("n_links", rows["n_groups"])  # one at the end of each group
        for name, values in zip(("count_sum", "n_best"), zip(*answered)):
            upto = np.append(0, np.concatenate(values).astype(np.int64)[where].cumsum())
            rows = rows.append_column(name, pa.array(upto[stops] - upto[stops - rows["n_links"].to_numpy()]))
        return rows

    return runs.select("run", "docs", "links").groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(
        add_up, "doc_id long, n_first long, n_second long, n_groups long, groups_sha256 string, n_links long, count_sum long, n_best long")
