"""Language identification from character n-grams.

A text is described by the TF-IDF weights of its hashed n-grams of one to
three characters.  Their document frequencies come from all documents that may be learnt from; the
classifier, a sparse multinomial logistic regression, is fitted on a bounded
sample of them with follow-the-regularised-leader updates and elastic-net
penalties.  A temperature, set on documents left out of the fit, turns its
scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.text import mix

FEATURES = 1 << 14
UNKNOWN = "und"
#: Labelled documents of each language that the classifier is fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
_BLOCK = 1 << 20

#: ASCII characters as they are read: letters only, anything else as a space.
_LETTERS = np.array([ord(chr(c).lower()) if chr(c).isalpha() else ord(" ") for c in range(128)], dtype=np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in a text."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(text), _BLOCK):
        points = np.frombuffer(text[at : at + _BLOCK + 2].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        points = np.where(points < 128, _LETTERS[np.minimum(points, 127)], points).astype(np.uint64)
        grams = points + np.uint64(1)
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint64(0x110001) + points[size - 1 :] + np.uint64(1)
            counts += np.bincount((mix(grams[:_BLOCK]) >> np.uint64(50)).astype(np.int64), minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def describe(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The features of a text and their TF-IDF weights, of length 1 together."""
        counts = ngram_counts(text)
        found = np.flatnonzero(counts)
        values = np.sqrt(counts[found]) * self.idf[found]
        return found, values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        found, values = self.describe(text)
        chances = softmax(values @ self.weights[found] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], classes: int, rate: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, rounds: int = 3
) -> np.ndarray:
    """Weights of a multinomial logistic regression, most of them 0 where a feature tells little."""
    past, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def current(found: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(past[found]) - l1, 0) * -np.sign(past[found])
        return pull / ((1 + np.sqrt(squares[found])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            found, values = rows[i]
            weights = current(found)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            grown = squares[found] + gradient * gradient
            past[found] += gradient - (np.sqrt(grown) - np.sqrt(squares[found])) / rate * weights
            squares[found] = grown
    return current(slice(None))


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are likeliest."""
    choices = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-300).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Learn the languages of ``docs``; rows with a null text or language teach nothing.

    N-gram frequencies cover all labelled documents.  The classifier sees
    about ``per_language`` documents of each language, chosen by a hash of
    their ids, so that reruns fit the same model.
    """
    labelled = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                found += ngram_counts(text.as_py()) > 0
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"feature": places, "docs": found[places]})

    rows = labelled.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs")).collect()
    held = np.zeros(FEATURES)
    for feature, count in rows:
        held[feature] = count
    model = LanguageModel(languages, np.log((1 + sum(sizes.values())) / (1 + held)) + 0.01, np.zeros((FEATURES, 0)), 1.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.describe(x.as_py()) for x in batch.column(2)]
            features, values = [x.astype(np.int32).tobytes() for x, _ in found], [v.astype(np.float32).tobytes() for _, v in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(features, pa.binary()), pa.array(values, pa.binary())], ["order", "lang", "found", "values"])

    order = F.xxhash64(F.lit(23), "id")
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = labelled.filter(F.pmod(order, F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    sample = chosen.select(order.alias("order"), "lang", "text").mapInArrow(describe, "order long, lang string, found binary, values binary").collect()
    sample.sort()
    rows = [(np.frombuffer(r.found, dtype=np.int32), np.frombuffer(r["values"], dtype=np.float32)) for r in sample]
    labels = [languages.index(r.lang) for r in sample]
    apart = len(rows) // 5
    weights = fit_ftrl(rows[apart:], labels[apart:], len(languages))
    temperature = best_temperature(np.array([v @ weights[f] for f, v in rows[:apart]]), np.array(labels[:apart])) if apart else 1.0
    return LanguageModel(languages, model.idf, weights.astype(np.float32), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (its probability) of every document.

    Texts that are null or have no letter get ``und`` and 0, as does everything
    if the model knows no language.  Rows are judged one by one.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())], schema.names
            )

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(predict, schema)
