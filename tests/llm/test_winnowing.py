"""Winnowing against a loop over all windows, and its guarantee on shared passages."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cabinlens.llm import winnowing


@settings(max_examples=200, deadline=None)
@given(st.text("abé🎉 ", max_size=80), st.integers(1, 9), st.integers(1, 9))
def test_every_window_keeps_its_rightmost_smallest_hash(text, gram, window):
    hashes, at = winnowing.winnow(text, gram, window)
    assert len(set(at.tolist())) == len(at)
    size = min(gram, len(text))
    of_gram = {text[p:p + size]: h for h, p in zip(hashes.tolist(), at.tolist())}
    # Equal passages have equal hashes wherever they stand.
    assert all(of_gram[text[p:p + size]] == h for h, p in zip(hashes.tolist(), at.tolist()))
    every = [int(winnowing.winnow(text[k:k + size], size, 1)[0][0]) for k in range(len(text) - size + 1)] if text else []
    width = min(window, len(every))
    kept = {max(range(s, s + width), key=lambda k: (-every[k], k)) for s in range(len(every) - width + 1)} if every else set()
    assert at.tolist() == sorted(kept)


@given(st.text("abcdefgh", min_size=27, max_size=40), st.text("xyz", max_size=50), st.text("uvw", max_size=50))
def test_shared_passages_are_found(shared, before, after):
    a, b = (set(winnowing.winnow(t)[0].tolist()) for t in (before + shared, shared + after))
    assert a & b


def test_fingerprints_of_a_table(spark):
    texts = [("same text, long enough for windows",) * 2, (None, ""), ("short", "other"), ("x" * 100_000, "x" * 50)]
    docs = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "doc_id long, text string, other string")
    found = winnowing.fingerprints(docs, ["text", "other"]).toDF("doc_id", "own", "other")
    rows = found.withColumn("near", winnowing.likeness("own", "other")).orderBy("doc_id").collect()
    assert [r.near for r in rows] == [1.0, 1.0, 0.0, 1.0]
    assert rows[0].own == rows[0].other and rows[1].own == [] and len(rows[2].own) == 1
    assert winnowing.fingerprints(docs.limit(0)).count() == 0
