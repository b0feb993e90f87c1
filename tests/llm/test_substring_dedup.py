"""Removal of repeated passages against a plain statement of the rule."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spendscope.llm.substring_dedup import remove_repeated_passages
from spendscope.llm.text import window_hashes, word_hashes


def plain(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_matches_plain_statement_with_odd_rows(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") for _ in range(12))
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts += [f"x {passage} y", f"{passage}\nété z", passage.replace(" ", "\t "), texts[0], texts[0]]
    texts += [None, "", " \n ", "a b \x00 \x1f", "same " * 30, "word"]
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _chunk string")
    got = remove_repeated_passages(docs, window=6).collect()
    want = Counter((i, *x) for (i, _, _), x in zip(rows, plain(texts, 6)))
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == want
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0


@pytest.mark.parametrize("fold", [False, True])
def test_equal_words_and_only_those_share_a_hash(fold):
    text = "Ab ab\tAB \x0bab ab b Éa éa " + "long" * 5000 + " end"
    words = text.encode().split()
    keys = [w.lower() if fold else w for w in words]
    hashes = word_hashes(text.encode(), fold)
    assert len(hashes) == len(words)
    assert len(set(hashes.tolist())) == len(set(keys))
    assert len({(k, h) for k, h in zip(keys, hashes.tolist())}) == len(set(keys))


def test_long_text_in_blocks_hashes_like_its_words():
    words = [f"w{i % 977}" for i in range(400_000)]
    hashes = word_hashes(" ".join(words).encode())
    assert len(hashes) == len(words)
    assert hashes[5] == word_hashes(b"w5")[0] == hashes[5 + 977 * 300]
    windows = window_hashes(hashes, 20)
    assert windows[3] == windows[3 + 977 * 200] != windows[4]
