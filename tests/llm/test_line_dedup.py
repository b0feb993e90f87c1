"""Removal of shared lines against a plain statement of the rule."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from spendscope.llm.line_dedup import apply_bitmaps, line_bitmaps

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = [
            x
            for x in lines
            if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or doc == max(held[key(x)], key=lambda d: (d is not None, d))
        ]
        out.append((doc, None if text is None else "\n".join(keep), len(lines), len(lines) - len(keep)))
    return Counter(out)


@pytest.mark.parametrize("share", [1, 20, 1000])  # no line, some or all are handled as frequent ones
def test_matches_plain_statement_with_odd_rows(spark, share):
    rng = random.Random(3)
    pool = [f"shared line {i} {'é' * (i % 5)}" for i in range(12)]
    texts = ["\n".join(rng.choice(pool + ["x", "", " own %d" % rng.random()]) for _ in range(rng.randint(1, 9))) for _ in range(50)]
    texts += [None, "", "\n\n", f"  {pool[1].upper()}\t\n{pool[1]}", "\x1f" + pool[1], pool[2] + "\r\n" + pool[2]]
    texts += ["\n".join(f"line {i % 700} of a very long text" for i in range(20_000))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, pool[3]), (7, texts[7]), (7, pool[4])]
    docs = spark.createDataFrame([(a, b, "extra") for a, b in rows], "doc_id long, text string, _lines string")
    got = apply_bitmaps(docs, line_bitmaps(docs, min_chars=12, min_docs=3, share=share))
    assert got.columns == ["doc_id", "text", "_lines", "n_lines", "n_dropped"]
    assert {r._lines for r in got.collect()} == {"extra"}
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == plain(rows, 12, 3)


def test_bitmap_runs_cover_the_kept_lines(spark):
    docs = spark.createDataFrame([(i, "a\nshared by three\nb\nc\nshared by three") for i in range(3)], "doc_id long, text string")
    found = {r._id: [tuple(x) for x in r.kept_lines] for r in line_bitmaps(docs, min_chars=5).collect()}
    assert found == {0: [(0, 1), (2, 2)], 1: [(0, 1), (2, 2)]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert apply_bitmaps(docs, line_bitmaps(docs)).count() == 0
