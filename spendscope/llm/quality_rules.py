"""Quality rules for documents, applied cheapest and most telling first.

A document is kept if it passes every rule, so the order of the rules changes
the work, not the outcome.  The rules are timed on a sample, together with
the share of documents that each rejects, and then run in descending order of
rejections per second; a document's first failure ends its evaluation.

Abusive words differ by language and inflect, so where some documents are
labelled, ``abuse_rule`` learns how such words begin.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.text import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"

_LETTERS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(4, 9)

_SYMBOL_BYTES = np.isin(np.arange(256), list(SYMBOLS.encode()))
_SPACE_BYTES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Measured:
    """A text whose measures are computed when first asked for, and once."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode()

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, dtype=np.uint8)

    @cached_property
    def _words(self) -> np.ndarray:
        return word_hashes(self.data)

    @cached_property
    def n_words(self) -> int:
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return int(np.count_nonzero(((self._bytes & 0xC0) != 0x80) & ~_SPACE_BYTES[self._bytes]))

    @cached_property
    def n_symbols(self) -> int:
        return int(np.count_nonzero(_SYMBOL_BYTES[self._bytes]))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = Counter(line for line in self.data.split(b"\n") if line.split(None, 1))
        return sum(lines.values()) - len(lines)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur more than once in the text."""
        windows = window_hashes(self._words, 3)
        if not len(windows):
            return 0
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = np.concatenate([counts[inverse] > 1, [False, False]])
        repeated[2:] |= repeated[:-2].copy() | repeated[1:-1]
        repeated[1] |= repeated[0]
        return int(np.count_nonzero(repeated))

    @cached_property
    def letter_words(self) -> Counter[str]:
        """Runs of letters in lower case, with how often each occurs."""
        return Counter(_LETTERS.findall(self.text.lower()))


@dataclass(frozen=True)
class Rule:
    """``fails`` says whether a document is to be rejected."""

    name: str
    fails: Callable[[Measured], bool]


#: A text is too short, or repeats itself, whatever else may be said for it.
BASE_RULES = (
    Rule("too few words", lambda t: t.n_words < 50),
    Rule("repeated phrases", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("many symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("odd word length", lambda t: not 2.5 * t.n_words <= t.word_chars <= 12 * t.n_words),
    Rule("repeated lines", lambda t: 10 * t.n_dup_lines > 3 * (1 + t.data.count(b"\n"))),
)


def _level(sizes: list[int], total: int) -> float:
    """The largest number of rows to take from each group so that all together give ``total``; smaller groups are whole."""
    left = total
    for done, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - done) >= left:
            return left / (len(sizes) - done)
        left -= size
    return max(sizes, default=0)


def abusive_beginnings(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang", sample_rows: int = 50_000
) -> frozenset[str]:
    """Word beginnings of four to eight letters that mark abusive texts, learned from labelled documents.

    A beginning counts if at least five abusive documents have it, and ten
    times as many as others.  Two are enough where it is, after smoothing, 90
    times as common in a language's abusive documents as in others, so
    languages with few of them are learned too.  At most about ``sample_rows``
    labelled documents are read, as many from each language and label; those
    with fewer are read whole.  Their ids are few enough to broadcast, and no
    texts are shuffled.  Without a language column all documents are of one.
    An id labelled more than once is abusive if any label says so.  Null labels
    and ids are left out; without abusive documents there is nothing to learn.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg((F.max(F.col(label_col).cast("int")) != 0).alias("_abusive"))
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("")) if lang_col in docs.columns else F.lit("")
    known = docs.select(id_col, lang.alias("_lang")).join(known, id_col)
    sizes = {(r["_lang"], r["_abusive"]): r["count"] for r in known.groupBy("_lang", "_abusive").count().collect()}
    level = _level(list(sizes.values()), sample_rows)
    taken = {key: min(size, level) for key, size in sizes.items()}
    others = sum(n for (_, abusive), n in taken.items() if not abusive)
    if not any(abusive for _, abusive in taken):
        return frozenset()
    groups = [(*key, n / sizes[key], taken.get((key[0], True), 0) / max(others, 1)) for key, n in taken.items()]
    shares = docs.sparkSession.createDataFrame(groups, "_lang string, _abusive boolean, _share double, _odds double")
    chosen = known.join(F.broadcast(shares), ["_lang", "_abusive"]).filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.col("_share") * 1_000_000)
    chosen = chosen.dropDuplicates([id_col])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, Counter[str]] = {}
        for batch in batches:
            for text, *group in zip(batch.column(0), *(x.to_pylist() for x in batch.columns[1:])):
                words = Measured(text.as_py()).letter_words
                seen.setdefault(tuple(group), Counter()).update({word[:n] for word in words for n in _BEGINNINGS if len(word) >= n})
        for (lang, abusive, share, odds), marks in seen.items():
            numbers = np.fromiter(marks.values(), dtype=np.int64, count=len(marks))
            same = lambda value, kind: pa.array([value] * len(marks), kind)
            columns = [pa.array(marks.keys(), pa.string()), same(lang, pa.string()), same(odds, pa.float64())]
            columns += [pa.array(numbers * abusive), pa.array(numbers * (not abusive)), pa.array(numbers * ((1 if abusive else -10) / share))]
            yield pa.RecordBatch.from_arrays(columns, ["mark", "lang", "odds", "abusive", "other", "balance"])

    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "_lang", "_abusive", "_share", "_odds")
    counts = texts.mapInArrow(count, "mark string, lang string, odds double, abusive long, other long, balance double")
    sums = [F.sum(name).alias(name) for name in ("abusive", "other", "balance")]
    by_lang = counts.groupBy("mark", "lang").agg(F.max("odds").alias("odds"), *sums)
    by_mark = by_lang.groupBy("mark").agg(*sums, F.collect_list(F.when(F.col("abusive") >= 2, F.struct("abusive", "odds"))).alias("langs"))
    telling = F.exists("langs", lambda x: x["abusive"] + 3 * x["odds"] >= 90 * x["odds"] * (F.col("other") + 3))
    return frozenset(row.mark for row in by_mark.filter(((F.col("abusive") >= 5) & (F.col("balance") >= 0)) | telling).select("mark").collect())


def abuse_rule(beginnings: frozenset[str]) -> Rule:
    """Rejects texts in which two words or more begin in one of the given ways."""
    sizes = sorted({len(mark) for mark in beginnings})

    def fails(text: Measured) -> bool:
        found = 0
        for word, times in text.letter_words.items() if sizes else ():
            if any(word[:n] in beginnings for n in sizes):
                found += times
                if found >= 2:
                    return True
        return False

    return Rule("abusive words", fails)


def order_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> tuple[Rule, ...]:
    """The rules by rejections per second, highest first, as measured on about ``sample_rows`` documents.

    Every rule judges every document of the sample by itself.  With no
    documents the order stays as given.
    """
    rows = docs.count()
    if not rows:
        return rules

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0):
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += rule.fails(Measured(text.as_py()))
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})

    sample = docs.select(text_col).sample(min(1.0, sample_rows / rows), seed=11)
    found = sample.mapInArrow(measure, "rule long, seconds double, rejected long").groupBy("rule").agg(F.sum("rejected") / F.sum("seconds"))
    gain = {rule: per_second or 0.0 for rule, per_second in found.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def first_failure(text: Measured, rules: tuple[Rule, ...]) -> str | None:
    """Name of the first rule that the text fails; later ones are not evaluated."""
    return next((rule.name for rule in rules if rule.fails(text)), None)


def judge(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text", report: tuple[str, ...] = ()) -> DataFrame:
    """One verdict for each document, the rules taken in the order given.

    Returns the id, the measures named in ``report`` (long, computed for all
    documents), ``rejected_by`` (the first rule failed, or null) and ``kept``.
    A null text is judged as an empty one.  Rows are judged one by one, so
    repeated rows get the same verdict; other columns are ignored.
    """

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures, failed = [[] for _ in report], []
            for value in batch.column(1):
                text = Measured(value.as_py())
                failed.append(first_failure(text, rules))
                for column, name in zip(measures, report):
                    column.append(getattr(text, name))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in measures), pa.array(failed, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x is None for x in failed], pa.bool_())], [f.name for f in schema])

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            *(T.StructField(name, T.LongType()) for name in report),
            T.StructField("rejected_by", T.StringType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(verdicts, schema)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> DataFrame:
    """The documents that pass all rules, with all their columns as they were."""
    place = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [first_failure(Measured(x.as_py()), rules) is None for x in batch.column(place)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)
