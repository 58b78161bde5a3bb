"""Language model, toxicity, licenses, contamination, packing, token files and URL rules on small rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabinlens.llm import decontaminate, language_model, licenses, packing, queries, token_files, toxicity, url_filter


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_language_model_counts_and_beats_plain_frequencies(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"The w{k} of" for k in rng.zipf(1.3, 100) % 400) for _ in range(60)] + [None, ""]
    rows = language_model.score(docs(spark, texts), F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()
    split = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for k, words in enumerate(split) if k % 5 != 1 for w in words)
    total = sum(counts.values())
    for row, words in zip(rows, split):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_interpolated_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    texts = [[0, 0, *rng.integers(1, 40, 30).tolist(), 0] for _ in range(50)]  # 0 is the end
    grams = [Counter(tuple(t[k - n + 1:k + 1]) for t in texts for k in range(2, len(t))) for n in (1, 2, 3)]
    context = [Counter(tuple(t[k - n:k]) for t in texts for k in range(2, len(t))) for n in (1, 2)]
    total, distinct = sum(grams[0].values()), len(grams[0])

    def estimates(a, b):
        every = [*range(40), 99]  # 99 stands for all unknown words
        seen = [[grams[2][a, b, c], context[1][a, b], grams[1][b, c], context[0][b,], grams[0][c,]] for c in every]
        return language_model.estimates(tuple(np.array(seen, float).T), total, distinct)

    pairs = [(0, 0), (0, texts[0][2]), *list(context[1])[:20], (99, 5), (5, 99), (99, 99)]
    parts, kinds = zip(*(estimates(*pair) for pair in pairs))
    weights = language_model.learn_weights(np.hstack(parts), np.concatenate(kinds), rng.poisson(1.0, sum(map(len, kinds))))
    for part, kind in zip(parts, kinds):
        assert (part * weights[kind].T).sum() == pytest.approx(1)


def test_phrases_of_rare_words_are_learned(spark):
    rng = np.random.default_rng(2)
    phrases = [[f"p{k}{x}" for x in "abcd"] for k in range(100)]
    texts = [[w for k in rng.integers(0, 100, 30) for w in phrases[k]] for _ in range(50)]
    mixed = [rng.permutation(t).tolist() for t in texts[:10]]
    rows = language_model.score(docs(spark, map(" ".join, texts + texts[:10] + mixed)), F.col("doc_id") >= 50).orderBy("doc_id").collect()
    usual, moved = (sum(r.score for r in rows[k:k + 10]) for k in (50, 60))
    assert usual > moved / 2  # the same words, so only their order tells the texts apart
    assert usual > sum(r.base_score for r in rows[50:60]) / 2


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    texts = [" ".join(f"w{k}" for k in np.random.default_rng(n).zipf(1.5, 50) % 90) for n in range(40)]
    table = docs(spark, texts).coalesce(1)
    found = []
    for size in (language_model.BLOCK_WORDS, 200):
        monkeypatch.setattr(language_model, "BLOCK_WORDS", size)
        found.append([tuple(r) for r in language_model.score(table, F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()])
    assert np.allclose(np.array(found[0], float), np.array(found[1], float))


def test_disguised_toxic_words_are_found(spark):
    # The texts are made up for this test.
    clean = "the people of the town said that the loser of the game was an honest player and the idiom was fine".replace("loser", "winner")
    texts = [clean + f" number{k}" for k in range(80)] + [clean + f" you idiot and loser {k}" for k in range(40)]
    texts += ["you are an 1d10t", "what an i d i o t", "l0ser", "idiiiiot", None, "", clean]
    labels = spark.createDataFrame([(k, int(k >= 80)) for k in range(120)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = [r.predicted for r in toxicity.score(docs(spark, texts), labels).orderBy("doc_id").collect()]
    assert got == [0] * 80 + [1] * 40 + [1, 1, 1, 1, 0, 0, 0]


def test_doubled_letters_long_runs_and_short_spaced_words_are_restored(spark):
    # The texts are made up for this test.
    clean = "the people of the town said that the winner of the game was an honest player and the idiom was fine"
    texts = [clean + f" number{k}" for k in range(80)] + [clean + f" you idiot and oaf {k}" for k in range(40)]
    texts += ["an idiiot", "i" * 100 + "diot", "idiot" + "t" * 5000, "you o a f", "i" + "-" * 90 + "diot", clean]
    labels = spark.createDataFrame([(k, int(k >= 80)) for k in range(120)], "doc_id long, toxic int")
    got = [r.predicted for r in toxicity.score(docs(spark, texts), labels).orderBy("doc_id").collect()]
    assert got == [0] * 80 + [1] * 40 + [1, 1, 1, 1, 1, 0]


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["bsd"]
    changed = notice.replace("with or without ", "with or ").title()
    texts = ["Under the MIT License; see: MIT license!", changed, "GNU General Public", None, "", "mit", "a CC-BY b cc by", notice[:40]]
    rows = licenses.scan(docs(spark, texts)).orderBy("doc_id").collect()
    found = [sorted((s.label, s["first"], s.phrase) for s in r.spans) for r in rows]
    assert found == [[("mit", 2, True), ("mit", 5, True)], [("bsd", 0, False)], [], [], [], [], [("cc-by", 1, True), ("cc-by", 4, True)], []]
    assert [r.n_words for r in rows] == [7, len(changed.split()), 3, 0, 0, 1, 6, len(notice[:40].split())]


def test_only_notices_in_order_and_close_together_count(spark):
    words = licenses.NOTICES["bsd"].split()
    pairs = [" ".join(words[k:k + 2]) for k in range(len(words) - 1)]
    edited = " ".join(words[:8] + ["entirely"] + words[9:])
    texts = [" x ".join(reversed(pairs)), " x y z ".join(pairs), "so " + edited, f"{licenses.NOTICES['bsd']} and again {edited}"]
    rows = licenses.scan(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[s.label for s in r.spans] for r in rows] == [[], [], ["bsd"], ["bsd", "bsd"]]
    assert licenses.scan(docs(spark, texts).limit(0)).count() == 0


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_and_contamination_reports_match_loops(spark, tmp_path):
    rng = random.Random(8)
    bits = ["MIT license", "the GNU general public license", "apache", "license", "cc by", "CC-BY", "é1", "a b c", "d", "mit"]
    texts = [" ".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(60)] + [None, "", "a b c"]
    items = [" ".join(rng.choices(bits, k=n)) for n in (1, 2, 6, 9)] + ["", None]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs(spark, items).toDF("item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    named = queries.license_labels(spark, str(tmp_path)).orderBy("doc_id").collect()
    hit = queries.contamination(spark, str(tmp_path)).orderBy("doc_id").collect()
    for text, row, found in zip(texts, named, hit):
        words = plain(text)
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(at), ",".join(sorted({label for _, label in at})))
        assert (row.first_word, row.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        covered, ids = set(), set()
        for k, item in enumerate(map(plain, items)):
            size = min(len(item), 10)
            windows = {tuple(item[s:s + size]) for s in range(len(item) - size + 1)} if item else set()
            places = [s for s in range(len(words) - size + 1) if tuple(words[s:s + size]) in windows]
            covered |= {p for s in places for p in range(s, s + size)}
            ids |= {str(k)} if places else set()
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (found.n_words, found.n_hit, found.n_items, found.items_sha256, found.contaminated) == (
            len(words), len(covered), len(ids), digest, bool(covered))


def test_benchmark_passages(spark):
    words = [f"w{k}" for k in range(30)]
    item = " ".join(words[:12])
    moved = " ".join(words[:5] + ["new"] + words[5:10])
    texts = ["x " + item.upper() + " y", " ".join(words[:9]), moved, "a short, one!", None, ""]
    benchmark = spark.createDataFrame([(5, item), (6, "short one"), (7, None)], "item_id long, text string")
    rows = decontaminate.find_passages(docs(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[(s.item_id, s["first"], s["last"], s.exact) for s in r.spans] for r in rows] == [
        [(5, 1, 12, True)], [], [(5, 0, 9, False)], [(6, 1, 2, True)], [], []]


def test_moved_words_are_not_taken_from_the_next_document(spark):
    item = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    texts = ["one two three four six", "five one two", "", "three one two three four zero five"]
    rows = decontaminate.find_passages(docs(spark, texts).coalesce(1), item).orderBy("doc_id").collect()
    assert [[(s["first"], s["last"], s.exact) for s in r.spans] for r in rows] == [[], [], [], [(1, 5, False)]]
    assert [r.n_words for r in rows] == [5, 3, 0, 7]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_placing_one_piece_at_a_time(seed):
    rng = np.random.default_rng(seed)
    lengths = sorted(rng.integers(1, 65, 400).tolist(), reverse=True)
    rooms: list[int] = []
    for n in lengths:
        fits = [(room, k) for k, room in enumerate(rooms) if room >= n]
        k = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(64)
        rooms[k] -= n
    runs = packing.best_fit(Counter(lengths), 64)
    used: Counter = Counter()
    for length, _, n, each, first, _ in runs:
        for k in range(n):
            used[first + k // each] += length
    assert sorted(64 - u for u in used.values()) == sorted(rooms)


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, world. It's <|endoftext|> fine", None, "", "word " * 5000, "é ß\tx"] * 2
    rows = packing.pack(docs(spark, texts), path).collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids), 2048))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[k:k + 2048].tobytes()) for k in range(0, len(ids), 2048)]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_token_files_with_documents_over_many_blocks(spark, tmp_path):
    rng, expected = np.random.default_rng(0), []
    for name, size in (("0", 0), ("1", 5000), ("2", 777)):
        ids = rng.integers(1, 50, size).astype("<u2")
        ids[rng.random(size) < 0.02] = 0
        if name == "1":
            ids[-1], ids[:3], ids[1000:1600] = 0, 0, 7
        ids.tofile(tmp_path / f"{name}.bin")
        start = k = 0
        for end in np.flatnonzero(ids == 0).tolist():
            expected.append((name, k, start, end - start, True))
            start, k = end + 1, k + 1
        if start < size:
            expected.append((name, k, start, size - start, False))
    rows = token_files.count_tokens(spark, f"file://{tmp_path}", 0, block_tokens=100).collect()
    assert sorted((r.file[-5], *r[1:]) for r in rows) == expected


def test_longest_url_rule_wins(spark):
    urls = ["https://A.Example.ORG/es/x?q", "http://example.org/en/12", "http://example.org/en/2", "http://org", "nothing", None,
            "http://notexample.org/es/", "ftp://x.net/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notexample.org", "/es/", "org/", "allow"), ("x.net", "/a", None, "allow")]


def test_word_encoder_equals_the_tokenizer():
    encode = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cache_words=200)
    rng = random.Random(1)
    # Made up: random strings of characters that the tokenizer treats in different ways.
    texts = ["".join(rng.choices("abcXYZ019.,'-!?<|>sStTll \t\n\x1c\x85\xa0\u0301\u00e9\u00c9\u0130\u4e2d_$", k=rng.randint(0, 60)))
             for _ in range(3000)]
    for text in [*texts, "a<|endoftext|>b", "<|ENDOFTEXT|> it's IT'S'S we'll"]:
        expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected, text
