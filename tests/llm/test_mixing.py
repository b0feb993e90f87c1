"""Mixing of sources: targets by hand, words taken near them, stable choices."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendscope.llm import mixing
from spendscope.llm.mixing import cycled_weights, mix_sources


def plain_targets(sizes, weights, share, most):
    """Deal out by weight, hold back what is above a limit, and deal that out again."""
    left, open_, target = share * sum(sizes.values()), set(sizes), {}
    while True:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total >= most * sizes[s]} if total else set()
        if not over:
            return target | {s: left * weights[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over


def test_targets_and_words_taken(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "empty"), (None, "x y", "b"), (5, "one more", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("doc_id", "size")
    weights = cycled_weights(docs, "source", (5.0, 2.0, 1.0))
    by_source = {r.source: r.weight for r in weights.collect()}
    assert by_source == {"a": 5.0, "b": 2.0, "c": 1.0, "empty": 5.0, "é": 2.0, None: 1.0}
    got = mix_sources(docs, weights, id_col="size").collect()
    assert len(got) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len((r.doc.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.doc.source] += r["size"]
        taken[r.doc.source] += r["size"] * r.copies
        largest[r.doc.source] = max(largest[r.doc.source], r["size"])
    want = plain_targets(sizes, by_source, 1.5, 2.0)
    for r in got:
        assert r.source_size == sizes[r.doc.source]
        assert r.target == pytest.approx(want[r.doc.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s]
    again = mix_sources(docs.repartition(5), weights, id_col="size").collect()
    assert sorted((str(r.doc), r.copies) for r in again) == sorted((str(r.doc), r.copies) for r in got)


@pytest.mark.parametrize("limit", [mixing.MAX_BROADCAST_ROWS, 0])
def test_chances_fall_with_length(spark, monkeypatch, limit):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", limit)
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), F.element_at(F.array(*map(F.lit, (1, 15, 255))), (F.col("id") % 3 + 1).cast("int"))).alias("text"))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    for share, full in ((0.4, 0), (1.3, 1), (2.0, 3)):
        mixed = mix_sources(docs, weights, share=share, length_power=0.25)
        short, middle, long = (r.mean for r in mixed.groupBy("size").agg(F.mean("copies").alias("mean")).orderBy("size").collect())
        assert (short + 15 * middle + 255 * long) / 271 == pytest.approx(share, abs=0.001)
        assert [short, middle, long][:full] == [2.0] * full
        if full < 3:
            assert middle / long == pytest.approx(2.0 if share == 0.4 else min(2.0, 2.0 / long), rel=0.06)
        if full == 0:
            assert short / long == pytest.approx(2 ** (7 / 4), rel=0.06)


def test_one_very_long_text(spark):
    docs = spark.createDataFrame([(0, "w " * 1_000_000, "a")] + [(i, "x y z", "a") for i in range(1, 2_000)], "doc_id long, text string, source string")
    got = mix_sources(docs, cycled_weights(docs, "source", (1.0,)), share=1.5).select("doc.doc_id", "size", "copies").collect()
    assert {r.copies for r in got if r.doc_id} == {2} and [r["copies"] for r in got if r.doc_id == 0][0] in (1, 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs, cycled_weights(docs, "source", (1.0,))).count() == 0
