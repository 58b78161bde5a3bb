"""Exact duplicates, near duplicates and repeated passages against brute force."""

import hashlib
import random

import numpy as np
import pytest

from cabinlens.llm import exact_dedup, repeats, simhash
from cabinlens.llm.components import connected_components
from cabinlens.llm.tables import Workspace

SCHEMA = "doc_id long, text string, row string"
LONG = "x" * 5000
ODD = [(1, None, "a"), (2, "", "b"), (7, "same", "c"), (7, "same", "d"), (3, "same", "e"), (None, "same", "f"), (4, LONG, "g"),
       (5, LONG, "h"), (6, LONG + "y", "i"), (8, LONG[:256], "j"), (9, LONG[:256], "k"), (10, "Same", "l")]


def roots(n, links):
    label = list(range(n))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, j in links:
        a, b = find(i), find(j)
        label[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_exact_groups(spark):
    rows = exact_dedup.duplicate_groups(spark.createDataFrame(ODD, SCHEMA), first_digit=8).collect()
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows)
    assert got == sorted([(1, 2, 2, False), (2, 2, 2, True), (7, 7, 4, True), (7, 7, 4, False), (3, 7, 4, False), (0, 7, 4, False),
                          (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True)])
    assert {r.text_sha256 for r in rows if r.doc_id == 10} == {hashlib.sha256(b"Same").hexdigest()}


def test_exact_duplicates_are_dropped_with_all_columns(spark):
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(ODD, SCHEMA))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 7, 9, 10]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("own", [True, False])
def test_trie_join_finds_all_links(own):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 200, dtype=np.uint64)
    near = [base ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)) for _ in range(5)]
    marks = np.unique(np.concatenate([base, *near]))
    links = np.argwhere(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4).tolist()
    if own:
        found = simhash.join_tries(marks, None, 4)
    else:
        links = [(i, j) for i, j in links if (i + j) % 2]
        found = simhash.join_tries(marks[::2], marks[1::2], 4)
    number = {int(m): k for k, m in enumerate(marks)}
    assert roots(len(marks), links) == roots(len(marks), [(number[int(a)], number[int(b)]) for a, b in zip(*found)])


def test_near_duplicates_over_several_blocks(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(60)]
    texts += [t.replace(rng.choice(words), "changed") for t in texts] + [None, "", " \n", "one two"]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block=10).collect()
    marks = np.array([simhash.fingerprint(t.encode() if t else None) for t in texts], np.uint64)
    expected = roots(len(texts), np.argwhere(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4).tolist())
    assert [r.component_id for r in sorted(rows)] == expected
    assert [int(r.fingerprint, 16) for r in sorted(rows)] == marks.tolist()
    assert sum(r.kept for r in rows) == len(set(expected)) < len(texts)


@pytest.mark.parametrize("max_bits,block,spread", [(4, 2, 64), (8, 2, 64), (3, 20, 14), (0, 5, 64), (4, 10_000, 64)])
def test_links_within_groups(spark, max_bits, block, spread):
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 2**spread, 100, dtype=np.uint64)
    for _ in range(max_bits + 1):  # up to max_bits + 1 changed bits
        marks = np.append(marks, marks[-100:] ^ (np.uint64(1) << rng.integers(0, spread, 100).astype(np.uint64)))
    marks = np.unique(marks)
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "mark long")
    found = np.array([tuple(r) for r in simhash.links(table, max_bits, block).collect()], np.int64).reshape(-1, 2).view(np.uint64)
    near = np.argwhere(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= max_bits).tolist()
    assert roots(len(marks), np.searchsorted(marks, found).tolist()) == roots(len(marks), near)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(0, k) for k in range(1, 50)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"))
    assert {r.node: r.root for r in found.collect()} == {**{k: 100 for k in range(100, 161)}, **{k: 0 for k in range(50)}}


def test_repeated_passages(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    passages = [rng.choices(words, k=rng.choice((49, 50, 51, 60, 200))) for _ in range(8)]
    passages += [["a"] * 120, ["a", "b"] * 60, ["a"] * 7 + ["c"] * 30 + ["d"] * 40]
    rows = [(None, None), (3, ""), (3, "x")]
    for _ in range(150):
        parts = [rng.choice(passages)[rng.choice((0, 0, 3)):] if rng.random() < 0.6 else rng.choices(words, k=rng.randint(0, 80))
                 for _ in range(rng.randint(1, 4))]
        rows.append((rng.randint(0, 100) if rng.random() < 0.95 else None, " ".join(w for p in parts for w in p)))

    def windows(text):
        split = (text or "").split()
        return split, [tuple(split[s:s + 50]) for s in range(len(split) - 49)]

    first = {}
    for doc_id, text in rows:
        for w in windows(text)[1]:
            first[w] = min(first.get(w, 1e9), 1e8 if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        split, all_windows = windows(text)
        gone = {s + k for s, w in enumerate(all_windows) if first[w] < (1e8 if doc_id is None else doc_id) for k in range(50)}
        left = " ".join(w for k, w in enumerate(split) if k not in gone)
        expected.append((doc_id, len(split), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert sum(e[2] for e in expected) > 1000
