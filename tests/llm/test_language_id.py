"""Language identification: accuracy on held-out documents, calibration, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from spendscope.llm.language_id import best_temperature, identify_languages, ngram_counts, train_language_model
from spendscope.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    train = F.pmod(F.col("doc_id"), F.lit(3)) != 1
    model = train_language_model(docs.filter(train))
    found = identify_languages(docs.filter(~train), model).join(docs.select("doc_id", "lang", "text"), "doc_id")
    found = found.filter("length(text) > 40").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.score for r in found]) > 0.85


def test_odd_rows(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(40)]
    rows += [(50, None, "en"), (51, "12 34 ##", "de"), (52, "and the", None), (None, "und die", "de"), (53, "", "en")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, lang_pred string")
    model = train_language_model(docs)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (50, 51, 53)] == ["und"] * 3 and found[50].score == 0
    assert (found[52].lang_pred, found[None].lang_pred) == ("en", "de")
    nothing = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0


def test_long_text_counts_every_ngram_once():
    text = "abc " * 600_000
    counts = ngram_counts(text)
    assert counts.sum() == 3 * len(text) - 3


def test_temperature_softens_overconfident_scores():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 4000)
    right = rng.random(4000) < 0.8
    scores = np.zeros((4000, 2))
    scores[np.arange(4000), np.where(right, labels, 1 - labels)] = 10
    assert abs(10 / best_temperature(scores, labels) - np.log(4)) < 0.2
