"""Token alignment against plain loops over the tokenizers' own encodings."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from cabinlens.llm import token_alignment

# Texts made up for the test: odd spacing, characters outside the vocabularies, and the pieces' own space mark.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "  two  spaces ", "Zoë naïve 東京 🎉 ﬁ", "a▁b", "<|endoftext|> </s> <0x41>",
         "line\nbreak\ttab\r\n", "don't 12345 x" * 300, "\x00 nul", "é ͏ ½"]


def expected(texts, folder):
    """Per text what align() returns, from both tokenizers and a loop over byte positions."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that a byte-level token shows as they are
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    docs = []
    for text in texts:
        groups, goal = [], (" " + (text or "")).encode()
        a = [(k, bytes(byte_of[c] for c in first.id_to_token(k))) for k in first.encode(goal.decode(), add_special_tokens=False).ids]
        pieces = [(k, second.id_to_piece(k)) for k in second.encode(text or "")]
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces]
        if not text or any(b"".join(t for _, t in side) != goal for side in (a, b)):
            docs.append((0, 0, []))
            continue
        sizes, group = (a.copy(), b.copy()), ([], [])
        at = [0, 0]
        while sizes[0] or sizes[1]:
            side = 0 if at[0] <= at[1] and sizes[0] else 1
            token, spelled = sizes[side].pop(0)
            group[side].append(token)
            at[side] += len(spelled)
            if at[0] == at[1]:
                groups.append(group)
                group = ([], [])
        docs.append((len(a), len(b), groups))
    links = Counter((g[1][-1], g[0][-1]) for *_, groups in docs for g in groups)
    top = {}
    for (b, _), n in links.items():
        top[b] = max(top.get(b, 0), n)
    rows = []
    for n_a, n_b, groups in docs:
        pairs = [(g[1][-1], g[0][-1]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((n_a, n_b, len(groups), len(groups), sum(links[p] == top[p[0]] for p in pairs), sum(links[p] for p in pairs),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.mark.parametrize("run_bytes", [token_alignment.RUN_BYTES, 50])
def test_alignment_matches_a_loop_over_bytes(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(token_alignment, "PARTS", 3)
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_links int")
    rows = token_alignment.align(docs, *files).orderBy("doc_id").collect()
    columns = ["n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[c] for c in columns) for r in rows] == expected(TEXTS, folder)
    assert token_alignment.align(docs.limit(0), *files).count() == 0


def test_merged_counts_match_a_counter():
    rng = np.random.default_rng(3)
    runs = [np.unique((rng.integers(0, 5, 60) << token_alignment.ID_BITS) + rng.zipf(1.5, 60) % 50, return_counts=True) for _ in range(7)]
    total = Counter()
    for pairs, counts in runs:
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
    for (pairs, _), counts, best in zip(runs, *token_alignment.merge_counts(runs)):
        assert counts.tolist() == [total[p] for p in pairs.tolist()]
        second = [p >> token_alignment.ID_BITS for p in pairs.tolist()]
        assert best.tolist() == [total[p] == max(n for q, n in total.items() if q >> token_alignment.ID_BITS == b) for p, b in zip(pairs.tolist(), second)]
