"""Scoring texts under a trigram language model of words with deleted interpolation.

Trigram, bigram and unigram maximum-likelihood estimates and the uniform distribution are
mixed.  The weights depend on how often the context was seen, and are learned by
expectation-maximisation on a part of the training texts that the estimates leave out.

Texts are numbered and stored in blocks.  Each block sends its distinct n-grams, with their
counts, to the tasks that add them up over the corpus, and gets the totals back in the same
order.  So no task needs the table of all n-grams, and a block's texts are scored in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace
from cabinlens.llm.words import hash_words

BLOCK_WORDS = 1_500_000
"""Words that a task handles at once."""
GROUP_BYTES = 8_000_000
"""Bytes of text that become Python objects at once."""
END = b" "
"""Stands after each text, and before it as context; no word has a space."""
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

BLOCK = ("block long, deleted boolean, n_words long, n_training long, doc_ids array<long>, held_out array<boolean>,"
         " sizes array<long>, vocabulary binary, ids binary")


def _pack(values: np.ndarray) -> bytes:
    """Integers with the bytes of equal rank side by side, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, about `size` in a block; deleted texts and others are in different blocks."""
    schema = pa.schema([("block", pa.int64()), ("deleted", pa.bool_()), ("n_words", pa.int64()), ("n_training", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                        ("vocabulary", pa.binary()), ("ids", pa.binary())])
    numbers = count(TaskContext.get().partitionId() << 32)

    def empty() -> tuple:
        vocabulary = defaultdict(count().__next__)
        vocabulary[END]
        return vocabulary, [], [], []

    def finish(deleted: bool) -> pa.RecordBatch:
        vocabulary, doc_ids, held, ids = pools[deleted]
        pools[deleted] = empty()
        sizes = [len(x) for x in ids]
        row = (next(numbers), deleted, sum(sizes), sum(n for n, h in zip(sizes, held) if not h), doc_ids, held, sizes,
               _pack(hash_words(list(vocabulary))), _pack(np.concatenate(ids)))
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

    pools = {False: empty(), True: empty()}
    waiting = {False: 0, True: 0}
    for batch in batches:
        for a, b in _slices(batch.column(3)):
            for doc_id, held_out, deleted, text in zip(*(c[a:b].to_pylist() for c in batch.columns)):
                vocabulary, doc_ids, held, ids = pools[deleted]
                words = (text or b"").lower().split()
                words.append(END)
                doc_ids.append(doc_id)
                held.append(held_out)
                ids.append(np.fromiter(map(vocabulary.__getitem__, words), np.uint32, len(words)))
                waiting[deleted] += len(words)
                if waiting[deleted] >= size:
                    waiting[deleted] = 0
                    yield finish(deleted)
    for deleted, n in waiting.items():
        if n:
            yield finish(deleted)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about GROUP_BYTES of text each."""
    group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // GROUP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return zip(cuts, cuts[1:])


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them; takes less memory than np.unique."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], places


class Grams:
    """The n-grams of a block.

    keys: 56-bit hashes of all distinct ones, in order; those of single words are odd.
    """

    def __init__(self, vocabulary: bytes, ids: bytes, sizes: list[int]):
        words, self.ids = _unpack(vocabulary, np.uint64), _unpack(ids, np.uint32)
        self.starts = np.cumsum([0, *sizes[:-1]])
        c = words[self.ids]
        b = np.concatenate([words[:1], c[:-1]])
        a = np.concatenate([words[:1], b[:-1]])
        a[self.starts] = words[0]
        pairs = b * MIX[0] + c * MIX[1]
        every = np.concatenate([words, pairs, a * MIX[2] + pairs * MIX[3]])
        del a, b, c, pairs
        every ^= every >> np.uint64(32)
        every *= MIX[0]
        every >>= np.uint64(8)
        every &= ~np.uint64(1)
        every[:len(words)] |= np.uint64(1)
        self.n_vocabulary = len(words)
        self.keys, self.places = _distinct(every)

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each key occurs at the places that are learned from."""
        words = np.bincount(self.ids, learned, self.n_vocabulary)
        return np.bincount(self.places, np.concatenate([words, learned, learned]), len(self.keys)).astype(np.uint32)

    def seen(self, totals: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each place, the totals of its trigram, the trigram's context, its bigram, that one's context, and its word."""
        n = totals[self.places].astype(float)
        single, (pair, triple) = n[:self.n_vocabulary][self.ids], np.split(n[self.n_vocabulary:], 2)
        before = np.concatenate([n[:1], single[:-1]])
        pair_before = np.concatenate([n[:1], pair[:-1]])
        pair_before[self.starts] = n[0]  # as many texts begin as end
        return triple, pair_before, pair, before, single


def estimates(seen: tuple[np.ndarray, ...], total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Trigram, bigram, unigram and uniform estimates, and the number of the context's weights.

    Contexts seen about equally often (by powers of two) share their weights; where the last
    two words were never seen together, the last one alone counts.
    """
    triple, pair_before, pair, before, single = seen
    parts = np.stack([triple / np.maximum(pair_before, 1), pair / np.maximum(before, 1), single / max(total, 1),
                      np.full(len(single), 1 / (distinct + 1))])
    return parts, np.where(pair_before > 0, 64 + np.frexp(pair_before)[1], np.frexp(before)[1])


def learn_weights(parts: np.ndarray, context: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The four weights of each kind of context, from estimates for deleted words that occur n times."""
    possible = np.ones((128, 4))
    possible[:64, 0] = possible[0, 1] = 0  # no estimate without a context
    weights = possible / possible.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        share = parts * weights[context].T
        share *= n / share.sum(axis=0)
        gained = (np.stack([np.bincount(context, s, 128) for s in share], axis=1) + 0.01) * possible
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def _add_up(group: pa.Table) -> pa.Table:
    """The totals over all blocks, for each block in the order of its keys."""
    keys = [_unpack(x, np.uint64) for x in group["keys"].to_pylist()]
    counts = np.concatenate([_unpack(x, np.uint32) for x in group["counts"].to_pylist()])
    deleted = group["deleted"].to_pylist()
    ends = np.cumsum([len(x) for x in keys])
    found, places = _distinct(np.concatenate(keys))
    kept = np.bincount(places, counts * np.repeat(~np.array(deleted), [len(x) for x in keys]), len(found)).astype(np.int64)
    totals = np.bincount(places, counts, len(found)).astype(np.int64)
    words = [int(np.count_nonzero(x[found % 2 == 1])) for x in (totals, kept)]
    rows = [(_pack(totals[p]), _pack(kept[p]) if d else None) for p, d in zip(np.split(places, ends[:-1]), deleted)]
    once = [[n, *[0] * (len(rows) - 1)] for n in words]
    return pa.table({"block": group["block"], "part": group["part"], "deleted": group["deleted"],
                     "totals": pa.array([r[0] for r in rows], pa.binary()), "kept": pa.array([r[1] for r in rows], pa.binary()),
                     "distinct": pa.array(once[0], pa.int64()), "distinct_kept": pa.array(once[1], pa.int64())})


def _with_totals(block: pa.Table, answers: pa.Table, column: str) -> tuple[dict, Grams, np.ndarray]:
    row = block.to_pylist()[0]
    grams = Grams(row["vocabulary"], row["ids"], row["sizes"])
    return row, grams, np.concatenate([_unpack(x, np.int64) for x in answers.sort_by("part")[column].to_pylist()])


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    `held_out` is true where a document must not be learned from.  Tokens are lower-case
    words and one end per document.  base_score is the log10 probability under smoothed
    word frequencies, score that of the interpolated model.  A null or empty text is one
    end.  Without training documents every word is unknown.
    """
    work = Workspace(docs.sparkSession, "language-model")
    held = F.coalesce(held_out, F.lit(False))
    # A fifth of the training texts is deleted from the estimates that the weights are learned on.
    deleted = ~held & (F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(5)) == 0)
    blocks = work.keep(docs.select(F.col(id_col).cast("long").alias("doc_id"), held.alias("held_out"), deleted.alias("deleted"),
                                   F.col(text_col).cast("binary").alias("text")).mapInArrow(partial(_blocks, size=BLOCK_WORDS), BLOCK))
    sums = blocks.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.col("n_words"), F.col("n_training"), F.when(~F.col("deleted"), F.col("n_training"))))).first()
    n_words, total, total_kept = sums
    n_parts = n_words // BLOCK_WORDS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(k << 56) // n_parts for k in range(1, n_parts)], np.uint64)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                grams = Grams(row["vocabulary"], row["ids"], row["sizes"])
                counts = grams.counts(np.repeat(~np.array(row["held_out"]), row["sizes"]))
                cuts = np.searchsorted(grams.keys, bounds)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(n_parts), pa.int64()), "block": pa.array([row["block"]] * n_parts, pa.int64()),
                    "deleted": pa.array([row["deleted"]] * n_parts), "keys": pa.array(map(_pack, np.split(grams.keys, cuts)), pa.binary()),
                    "counts": pa.array(map(_pack, np.split(counts, cuts)), pa.binary())})

    answers = work.keep(blocks.select("block", "deleted", "held_out", "sizes", "vocabulary", "ids").mapInArrow(
        ask, "part long, block long, deleted boolean, keys binary, counts binary").groupBy("part").applyInArrow(
        _add_up, "block long, part long, deleted boolean, totals binary, kept binary, distinct long, distinct_kept long"))
    distinct, distinct_kept = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "distinct_kept"))).first()

    def compare(block: pa.Table, found: pa.Table) -> pa.Table:
        _, grams, kept = _with_totals(block, found, "kept")
        parts, context = estimates(grams.seen(kept), total_kept, distinct_kept)
        octaves = np.where(parts[:3] > 0, 1 - np.round(np.log2(np.maximum(parts[:3], 2.0**-60))), 0).astype(np.int64)
        codes, n = np.unique(((context * 64 + octaves[0]) * 64 + octaves[1]) * 64 + octaves[2], return_counts=True)
        return pa.table({"code": codes, "n": n})

    def join(chosen: DataFrame, column: str, function, schema: str) -> DataFrame:
        return chosen.groupBy("block").cogroup(answers.where(F.col(column).isNotNull()).select("block", "part", column).groupBy(
            "block")).applyInArrow(function, schema)

    # Estimates are rounded to powers of two here, so there are few rows, however many words.
    rows = join(blocks.where("deleted").select("block", "sizes", "vocabulary", "ids"), "kept", compare, "code long, n long").groupBy(
        "code").agg(F.sum("n").alias("n")).toPandas()
    code = rows.code.to_numpy(np.int64)
    octaves = np.stack([code >> 12 & 63, code >> 6 & 63, code & 63])
    parts = np.vstack([np.where(octaves > 0, 2.0 ** (1 - octaves), 0), np.full(len(code), 1 / (distinct_kept + 1))])
    weights = learn_weights(parts, code >> 18, rows.n.to_numpy(float))

    def judge(block: pa.Table, found: pa.Table) -> pa.Table:
        row, grams, totals = _with_totals(block, found, "totals")
        seen = grams.seen(totals)
        parts, context = estimates(seen, total, distinct)
        logs = np.log10(sum(part * w[context] for part, w in zip(parts, weights.T)))
        base = np.log10(seen[-1] + 0.5) - np.log10(total + 0.5 * (distinct + 1))
        per_text = [np.add.reduceat(x, grams.starts) for x in ((seen[-1] > 0).astype(np.int64), base, logs)]
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                         "n_tokens": pa.array(row["sizes"], pa.int64()), "n_known": per_text[0],
                         "train_tokens": np.full(len(row["sizes"]), total, np.int64), "base_score": per_text[1], "score": per_text[2]})

    return join(blocks.select("block", "doc_ids", "held_out", "sizes", "vocabulary", "ids"), "totals", judge,
                "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
