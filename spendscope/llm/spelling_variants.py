"""Grouping of word spellings that differ by one letter.

Splitting a word into two chunks finds words one edit away: the edit leaves
one of the chunks as it was, at the same place in the other word or shifted by
one.  Short words share halves with thousands of others, so the damaged half
is split in the same way, and the larger part of the two words has to agree
before they meet.  Pairs found like this are then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.session import shared_dir

#: Latin-1 letters, A-Z in lower case; all else separates words.
_LETTERS = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x >= 0xC0 else 32 for x in range(256))
_HELD = 1 << 19


def letter_runs(text: str) -> list[bytes]:
    """The runs of letters (A-Z, a-z and U+00C0 to U+00FF) of a text in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 5) -> DataFrame:
    """How often each ``word`` of at least ``min_chars`` letters occurs in all texts: ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in letter_runs(text.as_py() or "") if len(w) >= min_chars])
                if len(counts) > _HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _part(word: Column, start: Column, end: Column) -> Column:
    return F.substring(word, start + 1, end - start)


def _chunk_keys(word: Column, length: Column, shift: int) -> Column:
    """What a word one edit away from one of ``length`` letters has in common with it, for each place of the edit.

    ``shift`` is by how many letters ``word`` is longer; with 0, the keys are
    those of the word itself.
    """
    half = F.floor(length / 2).cast("int")
    early, late = F.floor(half / 2).cast("int"), half + F.floor((length - half) / 2).cast("int")
    zero, end = F.lit(0), length + shift
    parts = [
        (_part(word, zero, half), _part(word, half, late)),
        (_part(word, zero, half), _part(word, late + shift, end)),
        (_part(word, zero, early), _part(word, half + shift, end)),
        (_part(word, early + shift, half + shift), _part(word, half + shift, end)),
    ]
    return F.array(*[F.xxhash64(F.lit(i), length, *both) for i, both in enumerate(parts)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by one inserted, deleted or replaced letter.

    ``words`` has the columns ``word`` (no value twice) and ``n``.  Returns
    ``a``, ``n_a``, ``b``, ``n_b``, each pair once.
    """
    word, length = F.col("word"), F.length("word")
    chunks = words.select(F.explode(_chunk_keys(word, length, 0)).alias("key"), word.alias("a"), F.col("n").alias("n_a"))
    grams = F.concat(_chunk_keys(word, length, 0), _chunk_keys(word, length - 1, 1))
    grams = words.select(F.explode(grams).alias("key"), word.alias("b"), F.col("n").alias("n_b"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    pairs = chunks.join(grams, "key").filter(once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its chain of forms ends, for every word that has a ``form``."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = step.select("word", "root")
        if step.filter(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of each word that may be a variant or misspelling of a more frequent one.

    Words are runs of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case, of at least ``min_chars`` letters, found ``min_count`` times or
    more.  Two words are near if one inserted, deleted or replaced letter tells
    them apart.  Returns one row per word: ``word``, ``form`` (its most
    frequent near word, the first in code-point order among equals, if that is at
    least ``ratio`` times as frequent, else null), ``root`` (the last word reached by
    following forms; the word itself without one), ``n`` (its occurrences),
    ``n_near`` (number of near words) and ``form_n`` (occurrences of the form).

    Null and empty texts have no words; repeated rows count each time; other
    columns are ignored.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or chains of forms could be circular")
    shared_dir(docs.sparkSession)
    words = word_counts(docs, text_col, min_chars).filter(F.col("n") >= min_count).checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n"))
    both = both.unionByName(pairs.select(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    most = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("most")
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), most)
    is_form = -F.col("most.less") >= ratio * F.col("n")
    near = near.select(
        "word", "n_near", F.when(is_form, F.col("most.near")).alias("form"), F.when(is_form, -F.col("most.less")).alias("form_n")
    ).checkpoint()
    roots = _last_forms(near.filter(F.col("form").isNotNull()))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
