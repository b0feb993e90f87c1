"""Benchmark search: edit distances against the textbook table, planted passages, clean documents."""

from __future__ import annotations

import random

import numpy as np

from spendscope.llm.decontamination import drop_contaminated, edit_distance_within, find_benchmark_items


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_distance_matches_textbook_table():
    rng = random.Random(4)
    for _ in range(300):
        pattern = [rng.randrange(4) for _ in range(rng.choice([1, 3, 9, 70]))]
        text = [rng.randrange(4) for _ in range(rng.randint(0, 90))]
        assert edit_distance_within(np.array(pattern), np.array(text, dtype=int))[0] == plain_distance(pattern, text)


def test_finds_planted_items_and_leaves_clean_documents(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcde") for _ in range(4)) for _ in range(n))
    items = [(i, prose(rng.randint(15, 60))) for i in range(30)] + [(30, None), (31, " . "), (32, "tiny item"), (None, prose(20))]
    docs, want = [], set()
    for i in range(120):
        text = prose(rng.randint(0, 80))
        if i % 3 == 0:
            item, passage = items[rng.randrange(30)]
            words = passage.upper().split()
            for _ in range(len(words) // 5 - 1):
                k = rng.randrange(len(words))
                words[k : k + 1] = rng.choice([["new"], [], [words[k], "more"]])
            text += " " + ", ".join(words) + ".\n" + prose(5)
            want.add((i, item))
        docs.append((i, text, "x"))
    docs += [(200, None, "x"), (201, "", "x"), (202, "a Tiny item here", "x"), (203, items[-1][1], "x"), (203, items[-1][1], "x")]
    want |= {(202, 32), (203, None)}
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 600):
        found = find_benchmark_items(docs.drop("item_id"), items, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) + 1
        kept = drop_contaminated(docs, items, block_bytes=block_bytes)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items).count() == 0
    assert drop_contaminated(docs, items).count() == 1
    assert find_benchmark_items(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
