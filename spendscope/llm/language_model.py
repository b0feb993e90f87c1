"""Log-probabilities of documents under a language model learnt from the same corpus.

The model mixes two maximum-entropy models over all words.  Both start from the
words' frequencies.  The first has weights for the last word with the next
word's class, for the last word with the next word, and for the last two words
with the next; the second has them for the word before the last (a skip).
Words with the same ending form a class.  Every combination seen in training
has a weight of its own, so what the model knows grows with the corpus.

All weights of a context word and its normalisers depend on nothing but the
words that follow it.  Chunks of documents therefore send what follows each
context word to a bucket chosen by that word; the bucket learns its weights in
several rounds and answers with probabilities.  Weights never leave their
bucket.  A very frequent context word is taken as several, told apart by the
other context word, so no bucket
has to hold all that follows one word.  How much each of the two models counts is chosen on a small part of the
training documents from which no weights are learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.corpus_counts import (
    BUCKET_BYTES,
    CHUNK_BYTES,
    in_chunks,
    parts_of,
    text_bytes,
    texts_of,
    totals_by_chunk,
    totals_of,
)
from spendscope.llm.text import mix, word_endings, word_hashes
from spendscope.session import new_work_dir

SMOOTHING = 0.1
CLASSES = 32
#: Shares of the skip model that are tried.
SHARES = np.arange(9) / 8
#: One in so many training documents serves to choose the share.
_TUNING = 50
#: Occurrences from which a context word is taken as several.
_FREQUENT = 1 << 18
#: Weights are learnt from about so many rows at a time, which bounds the working memory.
_ROWS = 1 << 17
#: Answers are logarithms in steps of this size, two bytes each.
_STEP = 1 / 2000
#: The token that ends a document has class 0 to itself.
_END = mix(np.array([1], dtype=np.uint64)) & ~np.uint64(CLASSES - 1)


def tokens_of(text: bytes) -> np.ndarray:
    """A hash for each word of a text, then one for its end; the low bits are the token's class."""
    words = word_hashes(text, fold_case=True)
    kind = mix(word_endings(text).astype(np.uint64)) % np.uint64(CLASSES - 1) + np.uint64(1)
    return np.concatenate([(words & ~np.uint64(CLASSES - 1)) | kind, _END])


def classes_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(CLASSES - 1)).astype(np.int64)


def _numbered(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each distinct combination of keys (a single key: in its order), and the number of each row's combination."""
    both = keys[0].astype(np.uint64)
    for key in keys[1:]:
        both = mix(both) + key.astype(np.uint64)
    order = np.argsort(both)
    ordered = both[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    number = np.empty(len(both), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _discounted(counts: np.ndarray) -> np.ndarray:
    """Counts less what a combination seen once or twice is expected to owe to chance."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return counts - (once + 1) / (once + 2 * twice + 2)


def follower_chances(context: np.ndarray, other: np.ndarray, words: np.ndarray, prior: np.ndarray, counts: np.ndarray, class_prior: np.ndarray, rounds: int) -> np.ndarray:
    """Probability of each word after its context, by a maximum-entropy model fitted to ``counts``.

    The rows are distinct combinations of a context word, the ``other`` context
    word and the next word, those with count 0 included; ``prior`` is the next
    word's share of all tokens, and ``class_prior`` that of each class.  Weights
    are factors of 1 at least (an exponential prior): each round scales those
    of one kind after the other until the model expects the discounted counts.
    """
    kinds = classes_of(words.astype(np.uint64))
    _, last = _numbered(context)
    pair_at, pair = _numbered(context, words)
    group_at, group = _numbered(context, kinds)
    both_at, both = _numbered(context, other)
    pair_last, pair_group, pair_prior = last[pair_at], group[pair_at], prior[pair_at]
    group_last, group_prior, both_last = last[group_at], class_prior[kinds[group_at]], last[both_at]
    seen = np.bincount(both, weights=counts)
    wanted = [_discounted(x) for x in (np.bincount(group, weights=counts), np.bincount(pair, weights=counts), counts)]
    by_group, by_pair, by_row = (np.ones(len(x)) for x in wanted)

    def state() -> tuple[np.ndarray, ...]:
        """Mass of each pair without the other context word, what that word adds to each row, and normalisers."""
        mass = pair_prior * by_group[pair_group]
        more = mass * (by_pair - 1)
        norm = class_prior.sum() + np.bincount(group_last, weights=group_prior * (by_group - 1)) + np.bincount(pair_last, weights=more)
        mass = mass * by_pair
        extra = mass[pair] * (by_row - 1)
        return mass, more, extra, norm[both_last] + np.bincount(both, weights=extra)

    for _ in range(rounds):
        for level in range(3):
            mass, more, extra, norm = state()
            rate = seen / norm
            if level == 2:
                expected = rate[both] * (mass[pair] + extra)
                by_row = np.maximum(1, by_row * wanted[2] / np.maximum(expected, 1e-300))
                continue
            whole = np.bincount(both_last, weights=rate)
            if level == 1:
                expected = mass * whole[pair_last] + np.bincount(pair, weights=rate[both] * extra)
                by_pair = np.maximum(1, by_pair * wanted[1] / np.maximum(expected, 1e-300))
            else:
                expected = (group_prior * by_group + np.bincount(pair_group, weights=more)) * whole[group_last] + np.bincount(group, weights=rate[both] * extra)
                by_group = np.maximum(1, by_group * wanted[0] / np.maximum(expected, 1e-300))
    mass, _, extra, norm = state()
    return (mass[pair] + extra) / norm[both]


class _Followers:
    """What follows each context word in the documents of a chunk, by bucket: distinct rows, and each token's place among them."""

    def __init__(self, texts: list[np.ndarray], totals: np.ndarray, buckets: int, skip: bool):
        ends = np.cumsum([len(x) for x in texts])
        words = np.concatenate(texts)
        near, far = np.zeros(len(words), dtype=np.uint64), np.zeros(len(words), dtype=np.uint64)
        near[1:], far[2:] = words[:-1], words[:-2]
        often = [np.concatenate([np.zeros(n, dtype=np.int64), totals[:-n]])[: len(totals)] for n in (1, 2)]
        starts = np.concatenate([[0], ends[:-1]])
        seconds = starts[starts + 1 < ends] + 1
        for at, values, counts in ((starts, near, often[0]), (starts, far, often[1]), (seconds, far, often[1])):
            values[at], counts[at] = 0, totals[-1]  # before a text's first word; as frequent as ends are
        context, other, frequency = (far, near, often[1]) if skip else (near, far, often[0])
        part = mix(other) % (1 + frequency // _FREQUENT).astype(np.uint64)
        context = mix(context + part * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1 + skip))
        other = np.zeros_like(other) if skip else other >> np.uint64(40)
        low = np.uint64(0xFFFFFFFF)
        key = (context << np.uint64(32)) | (mix(mix(context + other) + words) & low)
        first, inverse = _numbered(key)
        bucket = ((context[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.bucket, self.first = bucket[order], first[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.place = self.place[inverse]
        self.columns = [x[self.first].astype("<u4") for x in (context, other, words & np.uint64(0xFFFFFF), totals, totals >> 32)]


def _packed(columns: np.ndarray) -> bytes:
    """Rows in order of their first column, compressed: steps of that column, and all bytes grouped by significance."""
    columns = columns.copy()
    columns[0, 1:] -= columns[0, :-1].copy()
    planes = columns.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()
    return columns.shape[1].to_bytes(4, "little") + pa.Codec("zstd").compress(planes, asbytes=True)


def _unpacked(blob: bytes, width: int) -> np.ndarray:
    rows = int.from_bytes(blob[:4], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(blob[4:], 4 * width * rows, asbytes=True), dtype=np.uint8)
    columns = planes.reshape(width, 4, rows).transpose(0, 2, 1).copy().view("<u4")[..., 0]
    columns[0] = np.cumsum(columns[0], dtype=np.uint32)
    return columns


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query inside once it has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = 4) -> DataFrame:
    """Score all documents with a model learnt from those for which ``train`` is true, its weights fitted in ``rounds``.

    Letter case A-Z is ignored; a text's tokens are its words and one end.
    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed token
    frequencies alone) and ``score`` (by the model).  A null text is scored as an
    empty one, whose only token is the end.  ``train`` counts as false where
    it is null; without training documents every token is equally unlikely.
    Repeated rows are separate documents with equal scores.
    """
    spark = docs.sparkSession
    tuning = F.pmod(F.xxhash64(F.lit(5), id_col), F.lit(_TUNING)) == 0
    role = F.when(F.coalesce(train, F.lit(False)), F.when(tuning, 2).otherwise(1)).otherwise(0)
    flagged = docs.select(F.col(id_col), F.col(text_col), role.alias("_train"))
    size = text_bytes(flagged, text_col)
    buckets = parts_of(docs, size, BUCKET_BYTES)
    chunks = in_chunks(flagged, [id_col, text_col, "_train"], text_col, parts_of(docs, size, CHUNK_BYTES))

    def counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = [tokens_of(x) for x in texts_of(table, text_col)]
        weights = np.repeat((table.column("_train").to_numpy() > 0).astype(np.int64), [len(x) for x in texts])
        tokens = np.concatenate(texts)
        return tokens, mix(tokens), weights

    def by_class(tokens: np.ndarray, totals: np.ndarray) -> np.ndarray:
        known, kinds = totals > 0, classes_of(tokens)
        return np.concatenate([np.bincount(kinds[known], weights=w[known], minlength=CLASSES) for w in (totals, np.ones(len(totals)))])

    place = new_work_dir(spark, "token-totals")
    with _shuffles_removed(spark):
        totals_by_chunk(chunks, counted, buckets, tally=by_class).write.parquet(place)
    answers = spark.read.parquet(place)
    figures = answers.select(F.posexplode("_tally").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect()
    sums = np.zeros(2 * CLASSES)
    for at, value in figures:
        sums[at] = value
    in_class, distinct = sums[:CLASSES], sums[CLASSES:]
    all_tokens = int(in_class.sum())
    mass = all_tokens + SMOOTHING * (distinct.sum() + 1)
    class_prior = (in_class + SMOOTHING * (distinct + 1)) / mass

    def known(table: pa.Table, own: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        texts = [tokens_of(x) for x in texts_of(table, text_col)]
        tokens = np.concatenate(texts)
        return texts, totals_of(tokens, mix(tokens), own, buckets)

    def followers(skip: bool) -> DataFrame:
        """The answers of one model's buckets to every chunk."""

        def send(table: pa.Table, own: pa.Table) -> pa.Table:
            texts, totals = known(table, own)
            found = _Followers(texts, totals, buckets, skip)
            learnt = np.repeat(table.column("_train").to_numpy() == 1, [len(x) for x in texts])
            counts = np.bincount(found.place, weights=learnt, minlength=len(found.first)).astype("<u4")
            edges, rows = np.flatnonzero(np.diff(found.bucket, prepend=-1)), np.stack([*found.columns, counts])
            columns = [
                pa.array([table.column("_chunk")[0].as_py()] * len(edges), pa.int64()),
                pa.array((1 + skip) * buckets + found.bucket[edges], pa.int64()),
                pa.array([_packed(rows[:, a:b]) for a, b in zip(edges, [*edges[1:], len(found.bucket)])], pa.binary()),
            ]
            return pa.table(columns, names=["_chunk", "_bucket", "_rows"])

        def learn(table: pa.Table) -> pa.Table:
            blobs = [_unpacked(x.as_py(), 6) for x in table.column("_rows")]
            context, other, words, totals, more, counts = np.concatenate(blobs, axis=1)
            totals = totals + (more.astype(np.int64) << 32)
            words = words | (totals.astype(np.uint64) << np.uint64(24))  # a word's frequency also tells it from others
            steps, part = np.empty(len(words), dtype="<i2"), context % np.uint32(1 + len(words) // _ROWS)
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):  # contexts are independent of each other
                first, number = _numbered(context[own], other[own], words[own])
                at = own[first]
                prior = (totals[at] + SMOOTHING) / mass
                chances = follower_chances(context[at], other[at], words[at], prior, np.bincount(number, weights=counts[own]), class_prior, rounds)
                steps[own] = np.clip(np.rint(np.log10(chances / prior) / _STEP), -32767, 32767)[number]
            parts = np.split(steps, np.cumsum([x.shape[1] for x in blobs])[:-1])
            return table.select(["_chunk", "_bucket"]).append_column("_totals", pa.array([x.tobytes() for x in parts], pa.binary()))

        sent = chunks.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(send, "_chunk long, _bucket long, _rows binary")
        place = new_work_dir(spark, "followers")
        sent.groupBy("_bucket").applyInArrow(learn, "_chunk long, _bucket long, _totals binary").write.parquet(place)
        return spark.read.parquet(place)

    def score(table: pa.Table, own: pa.Table) -> pa.Table:
        number = own.column("_bucket").to_numpy()
        texts, totals = known(table, own.filter(pa.array(number < buckets)))
        gains = []
        for skip in (False, True):
            part = own.filter(pa.array(number // buckets == 1 + skip)).sort_by("_bucket").column("_totals")
            steps = np.frombuffer(b"".join(x.as_py() for x in part), dtype="<i2")
            gains.append(10.0 ** (steps[_Followers(texts, totals, buckets, skip).place] * _STEP))
        starts = np.cumsum([0, *map(len, texts[:-1])])
        base = np.add.reduceat(np.log10((totals + SMOOTHING) / mass), starts)
        by_share = [base + np.add.reduceat(np.log10((1 - x) * gains[0] + x * gains[1]), starts) for x in SHARES]
        columns = [
            table.column(id_col),
            pa.array([len(x) for x in texts], pa.int64()),
            pa.array(np.add.reduceat((totals > 0).astype(np.int64), starts)),
            pa.array([all_tokens] * len(texts), pa.int64()),
            pa.array(base),
            pa.array(np.stack(by_share, axis=1).tolist(), pa.list_(pa.float64())),
            pa.array(table.column("_train").to_numpy() == 2),
        ]
        return pa.table(columns, names=schema.names)

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            *(T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
            T.StructField("base_score", T.DoubleType()),
            T.StructField("_scores", T.ArrayType(T.DoubleType())),
            T.StructField("_tuning", T.BooleanType()),
        ]
    )
    answers = answers.select("_chunk", "_bucket", "_totals")
    place = new_work_dir(spark, "document-scores")
    with _shuffles_removed(spark):
        every = answers.union(followers(skip=False)).union(followers(skip=True))
        chunks.groupBy("_chunk").cogroup(every.groupBy("_chunk")).applyInArrow(score, schema).write.parquet(place)
    scored = spark.read.schema(schema).parquet(place)
    tried = scored.filter("_tuning").select(F.posexplode("_scores").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    best = max(tried.collect(), key=lambda row: (row.value, -row.place), default=None)
    chosen = F.col("_scores")[best.place if best else len(SHARES) // 4]
    return scored.select(id_col, "n_tokens", "n_known", "train_tokens", "base_score", chosen.alias("score"))
