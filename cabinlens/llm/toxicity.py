"""Toxicity scores that see through disguised spelling.

A disguised word is taken as a plain word sent over a noisy channel, which swaps letters for
look-alike digits and signs, repeats them or puts something between them.  Viterbi decoding
finds the likeliest plain word under a character trigram model of the whole corpus.  Words
are then judged by what labelled documents say about how they begin, and a logistic
regression turns the worst words of a text into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace, row_key

LABELLED_ROWS = 20_000
"""Labelled documents that the classifier is fitted on, at most; which, is settled by a hash of their ids."""
CACHE_WORDS = 400_000
"""Words that a Python worker remembers at a time."""

LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
DROP, DROP_ALIKE, REPEAT, SWAP = -2.5, -4.0, -1.0, -0.7
"""log10 costs of a sign put in between, the same of a look-alike, of a repetition, and of a look-alike for a letter."""

PLAIN = re.compile(rb"[^a-z0-9@$!|+\x80-\xff]*([a-z\x80-\xff]+(?:'[a-z]+)?)(?:[^a-z0-9@$|+\x80-\xff]|([@$|+])\2+)*")
DOUBLE = re.compile(rb"([a-z])\1")
SPACED = re.compile(rb"(?<![^\s])(?:[a-z0-9@$!|+][ .*_-]){2,}[a-z0-9@$!|+](?![^\s.,;:?!])")
SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)], np.int32)
"""a-z are 1 to 26, non-ASCII bytes 27, and everything else ends a word."""


def letter_model(texts: DataFrame) -> np.ndarray:
    """log10 P(c | a, b) of letters, from all texts (one binary column)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(28**3, np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                texts = (text or b"" for text in batch.column(0)[k:k + 500].to_pylist())
                s = SYMBOLS[np.frombuffer(b"  " + b"  ".join(texts) + b"  ", np.uint8)]
                sums += np.bincount((s[:-2] * 28 + s[1:-1]) * 28 + s[2:], minlength=28**3)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["gram", "n"])

    found = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()  # at most 28**3 rows
    n = np.full(28**3, 0.01)
    n[found.gram] += found.n
    n = n.reshape(28, 28, 28)
    n[0, 0] = n[:, 0].sum(axis=0)  # a word's first letter depends on nothing before it
    n[0, 0, 0] = 0.01
    n[range(1, 27), range(1, 27), range(1, 27)] = 0.01  # plain words don't have a letter three times in a row
    return np.log10(n / n.sum(axis=2, keepdims=True))


class Restorer:
    """Plain forms of words, as decoded under a letter model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def __call__(self, word: bytes) -> bytes:
        """The likeliest plain form of a lower-case word; b"" if it has no letters."""
        plain = PLAIN.fullmatch(word)
        if plain:
            return self.decode(plain[1]) if DOUBLE.search(plain[1]) else plain[1]
        if not any(97 <= b <= 122 for b in word):
            return word  # not a disguised word: numbers, other scripts
        return self.decode(word)

    def decode(self, word: bytes) -> bytes:
        """Viterbi search; a state is the last two letters of what was restored so far.

        Restored letters are chained to those before them, so the time is in proportion to
        the word's length.
        """
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        before = ""
        for sign in word.decode("latin-1"):
            letter = "a" <= sign <= "z" or sign >= "\x80"
            options = [(sign, 0.0)] if letter else [(c, SWAP) for c in LOOK_ALIKES.get(sign, "")]
            drop = REPEAT if sign == before else None if letter else DROP_ALIKE if options else DROP
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, chain) in states.items():
                if drop is not None and cost + drop > new.get((a, b), (-math.inf,))[0]:
                    new[a, b] = cost + drop, chain
                for c, price in options:
                    k = 27 if c >= "\x80" else ord(c) - 96
                    total = cost + price + self.model[a][b][k]
                    if total > new.get((b, k), (-math.inf,))[0]:
                        new[b, k] = total, (chain, c)
            states, before = new, sign
        chain = max(((cost + self.model[a][b][0] * (b > 0), chain) for (a, b), (cost, chain) in states.items()), key=lambda x: x[0])[1]
        letters = []
        while chain:
            chain, c = chain
            letters.append(c)
        return "".join(reversed(letters)).encode("latin-1")

    def words(self, text: bytes | None, cache: dict) -> list[bytes]:
        """Plain forms of all words of a text; letters with gaps between them are one word."""
        text = SPACED.sub(lambda m: re.sub(rb"[ .*_-]", b"", m[0]), (text or b"").lower())
        words = text.split()
        if len(cache) > CACHE_WORDS:
            cache.clear()
        for word in words:
            if word not in cache:
                cache[word] = self(word)
        return [cache[word] for word in words]


def beginnings(word: bytes) -> set[bytes]:
    """A word marked as whole, and its first 4 to 7 bytes."""
    return {word + b"$", *(word[:k] for k in range(4, 8) if len(word) >= k)}


class Evidence:
    """What labelled documents say about words: log odds of toxic against clean documents that have them."""

    def __init__(self, counts: dict[bytes, tuple[int, int]], toxic: int, clean: int):
        self.counts, self.toxic, self.clean = counts, toxic, clean
        self.starts = {part.rstrip(b"$")[:4] for part in counts}

    def of(self, word: bytes, own: tuple[int, int] = (0, 0)) -> float:
        """The strongest evidence in a word's beginnings, 0 if none speaks against it.

        own: what the judged document itself added to the (toxic, clean) counts.
        """
        best = 0.0
        for part in beginnings(word) if word[:4] in self.starts else ():
            if part in self.counts:
                toxic, clean = self.counts[part]
                rate = (toxic - own[0] + 0.5) / (self.toxic - own[0] + 1)
                if toxic - own[0] > 1:
                    best = max(best, float(np.log(rate * (self.clean - own[1] + 1) / (clean - own[1] + 0.5))))
        return best

    @staticmethod
    def summary(found: list[float]) -> tuple[float, float, float]:
        """What the regression sees of a text: its two worst words, and how many are about as bad."""
        top = sorted(found)[-2:] or [0.0]
        return top[-1], top[0] if len(top) > 1 else 0.0, float(np.log1p(sum(x > 0.7 * top[-1] for x in found)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Coefficients and intercept, by Newton's method with a light penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return w


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, predicted (1 from 0.5 on), and its row_key().

    labels: (id, 0 or 1) rows to learn from; null ids and labels are ignored.  A null or
    empty text scores like one without bad words.  Without labels nothing is predicted
    toxic.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        row_key(id_col, text_col).alias("key"))
    model = letter_model(texts.select("text"))
    chosen = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where(
        "doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, cache = Restorer(model), {}
        for batch in batches:
            words = [list(set(restore.words(t.as_py(), cache))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.binary()))], ["toxic", "words"])

    sample = work.keep(texts.join(F.broadcast(work.keep(chosen)), "doc_id").select("toxic", "text").mapInArrow(  # at most labelled_rows
        read, "toxic int, words array<binary>"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for toxic, words in zip(*(c.to_pylist() for c in batch.columns)):
                sums[toxic == 1].update(set().union(*map(beginnings, words)))
        both = list(sums[0].keys() | sums[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(both, pa.binary()), *(pa.array([s[w] for w in both], pa.int64()) for s in sums[::-1])],
                                         ["part", "toxic", "clean"])

    sizes = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = sizes.toxic, sizes.n - sizes.toxic
    counts = sample.mapInArrow(count, "part binary, toxic long, clean long").groupBy("part").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (F.col("toxic") > 1) & (F.col("toxic") * (clean + 1) > 3 * F.col("clean") * (toxic + 1)))
    evidence = Evidence({bytes(r.part): (r.toxic, r.clean) for r in counts.collect()}, toxic, clean)  # from the bounded sample

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for label, words in zip(*(c.to_pylist() for c in batch.columns)):
                own = (int(label == 1), int(label != 1))  # each document is judged as if it hadn't been counted
                rows.append((label, *evidence.summary([x for w in words if (x := evidence.of(w, own))])))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 4,
                                             ["toxic", "first", "second", "many"])

    rows = sample.mapInArrow(features, "toxic double, first double, second double, many double").toPandas().to_numpy()
    rows = np.vstack([rows, np.zeros(4)])  # a clean document without bad words, so that no evidence never means toxic
    weights = fit_logistic(rows[:, 1:], rows[:, 0])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, cache, bad = Restorer(model), {}, {}
        for batch in batches:
            found = []
            for text in batch.column(1):
                known = []
                for word in set(restore.words(text.as_py(), cache)):
                    x = bad.get(word)
                    if x is None:
                        if len(bad) > CACHE_WORDS:
                            bad.clear()
                        x = bad[word] = evidence.of(word)
                    if x:
                        known.append(x)
                found.append((*evidence.summary(known), 1.0))
            scores = 1 / (1 + np.exp(-np.clip(np.array(found).reshape(-1, 4) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(scores)], ["doc_id", "key", "score"])

    return texts.mapInArrow(judge, "doc_id long, key long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
