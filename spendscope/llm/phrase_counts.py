"""Frequent phrases of a corpus by dynamic itemset counting.

The corpus is stored in a few shards that are scanned in turn, over and over.
Words are counted from the first shard on.  As soon as both phrases that a
longer one consists of (all words but the last, all but the first) have
been seen often enough, the longer one is counted too, from the next shard on,
and until every shard has been scanned once since.  So phrases of all lengths
are counted in the same scans, and few that are rare are counted at all.

What is frequent so far reaches the scans as a table of a fixed size that holds,
for each hash, the scan from which on it may be used.  Where hashes share a
place, some phrases are counted that need not be; none is missed, and counts are
exact, since a phrase's first scan depends on nothing but the phrase.

Phrases are 64-bit hashes while they are counted.  Scans send them in
packed arrays to buckets by hash range, where running totals are kept.  The chunk in
which a phrase became frequent spells it out in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.corpus_counts import BUCKET_BYTES, parts_of, text_bytes
from spendscope.llm.text import mix, word_hashes
from spendscope.session import new_work_dir

CHUNK_BYTES = 8 << 20
#: Places of the table that tells scans what is frequent, one byte each: as many as the text has bytes, within these powers of two.
_LEAST_BITS, _MOST_BITS = 16, 25
_NEVER = 255

_ENDS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case, a line feed for all that ends a piece of text, a space between words.
_PLAIN = bytes(10 if x in _ENDS else 32 if x == 9 else x + 32 if 65 <= x <= 90 else x for x in range(256))


class _Chunk:
    """The words of the texts of one group, as hashes, and which of them follow each other in one piece of text."""

    def __init__(self, texts: list[bytes], group: str):
        self._text = b"\n".join(texts).translate(_PLAIN)
        seed = np.frombuffer(blake2b(group.encode(), digest_size=8).digest(), np.uint64)[0]
        self.words = mix(word_hashes(self._text) ^ seed)
        data = np.frombuffer(self._text, np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        self._starts, self._ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(data == 10, dtype=np.int32)[self._starts]

    def longer(self, phrases: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words that start at each word, from those one word shorter."""
        return mix(phrases[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[size - 1 :])

    def spelled(self, at: int, size: int) -> str:
        return " ".join(self._text[a:b].decode() for a, b in zip(self._starts[at : at + size], self._ends[at : at + size]))


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, list[bytes]]]]:
    """Texts by group, for each run of rows of one chunk."""
    now, texts = None, {}
    for batch in batches:
        for chunk, group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.large_binary())):
            if chunk != now:
                if texts:
                    yield now, texts
                now, texts = chunk, {}
            texts.setdefault(group, []).append(text.as_py())
    if texts:
        yield now, texts


def _started(chunk: _Chunk, usable: np.ndarray, bits: int, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the hashes of phrases that may be frequent, and the scan from which on each is counted."""
    place = lambda hashes: (hashes >> np.uint64(64 - bits)).astype(np.int64)
    phrases, first = chunk.words, np.zeros(len(chunk.words), dtype=np.uint8)
    yield 1, phrases, first
    for size in range(2, max_words + 1):
        ready, live = first.copy(), np.flatnonzero(first != _NEVER)
        ready[live] = np.maximum(first[live], usable[place(phrases[live])])
        first = np.maximum(ready[:-1], ready[1:])
        first[chunk.pieces[: len(first)] != chunk.pieces[size - 1 :]] = _NEVER
        if not (first != _NEVER).any():
            return
        phrases = chunk.longer(phrases, size)
        keep = first != _NEVER
        yield size, phrases[keep], first[keep]


def _packed(values: np.ndarray) -> bytes:
    """Counts as bytes by significance: small ones compress to almost nothing."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def frequent_phrases(
    docs: DataFrame,
    group_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    min_count: int = 30,
    max_words: int = 4,
    shards: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more in the texts of a group.

    A-Z count as lower case.  Texts are cut at ``.,;:!?`` and line ends;
    words are what spaces and tabs separate.  Returns two tables: ``group``,
    ``phrase`` (words joined by one space), ``size`` (its words) and ``n``
    (all occurrences, overlaps included); and ``group`` with ``words``, the
    number of words of all its texts.  The group of rows without one is ``und``.

    Null and empty texts have no words; a group without words may lack a row.
    Repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    place = new_work_dir(spark, "phrases")
    size = text_bytes(docs, text_col)
    chunks, buckets = max(1, -(-size // CHUNK_BYTES)), parts_of(docs, size, BUCKET_BYTES)
    bits = min(_MOST_BITS, max(_LEAST_BITS, size.bit_length()))

    chunk = F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks))
    texts = docs.filter(F.col(text_col).isNotNull()).select(
        chunk.alias("_chunk"), F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text")
    )
    texts = texts.withColumn("_shard", F.pmod(F.col("_chunk"), F.lit(shards))).repartition("_chunk").sortWithinPartitions("_shard", "_chunk")
    texts.write.partitionBy("_shard").parquet(f"{place}/texts")
    texts = spark.read.schema("_chunk long, group string, text string, _shard int").parquet(f"{place}/texts")

    columns = "_bucket long, _cohort long, _chunk long, items binary, counts binary"

    def scan(step: int, usable) -> DataFrame:
        """The phrases counted in this step, by bucket and cohort: first scan, times two, and one more for the longest, which nothing builds on."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.frombuffer(usable.value, np.uint8)
            for number, groups in _by_chunk(batches):
                cohorts: dict[int, list[np.ndarray]] = {}
                for group, own in groups.items():
                    for length, phrases, first in _started(_Chunk(own, group), table, bits, max_words):
                        for start in range(max(0, step - shards + 1), step + 1):
                            chosen = phrases[first == start]
                            if len(chosen):
                                cohorts.setdefault(2 * start + (length == max_words), []).append(chosen)
                for cohort, parts in cohorts.items():
                    items, counts = np.unique(np.concatenate(parts), return_counts=True)
                    bucket = ((items >> np.uint64(64 - bits)) * np.uint64(buckets)) >> np.uint64(bits)
                    edges = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
                    ends = [*edges[1:], len(items)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "_bucket": pa.array(bucket[edges].astype(np.int64)),
                            "_cohort": pa.array([cohort] * len(edges), pa.int64()),
                            "_chunk": pa.array([number] * len(edges), pa.int64()),
                            "items": pa.array([items[a:b].tobytes() for a, b in zip(edges, ends)], pa.binary()),
                            "counts": pa.array([_packed(counts[a:b]) for a, b in zip(edges, ends)], pa.binary()),
                        }
                    )

        shard = texts.filter(F.col("_shard") == step % shards).select("_chunk", "group", "text")
        return shard.mapInArrow(count, columns)

    def add_up(step: int):
        """Running totals of a bucket's cohort (one row without a chunk); where each newly frequent phrase was found; places of frequent phrases."""

        def merge(table: pa.Table) -> pa.Table:
            bucket, cohort = (table.column(i)[0].as_py() for i in (0, 1))
            chunk = np.array([-1 if x is None else x for x in table.column("_chunk").to_pylist()])
            parts = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("items")]
            counts = np.concatenate([_unpacked(x.as_py()) for x in table.column("counts")])
            origin = np.repeat(chunk, [len(x) for x in parts])
            items = np.concatenate(parts)
            order = np.argsort(items, kind="stable")
            items, counts, origin = items[order], counts[order], origin[order]
            edges = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]])) if len(items) else np.empty(0, np.int64)
            totals = np.add.reduceat(counts, edges) if len(edges) else counts
            before = np.add.reduceat(np.where(origin < 0, counts, 0), edges) if len(edges) else counts
            where = np.maximum.reduceat(origin, edges) if len(edges) else origin
            items, often = items[edges], totals >= min_count
            new = often & (before < min_count)
            low, high = (-(-(b << bits) // buckets) for b in (bucket, bucket + 1))
            marks = np.zeros(high - low, dtype=bool)
            if cohort % 2 == 0:
                marks[(items[new] >> np.uint64(64 - bits)).astype(np.int64) - low] = True
            done = step == cohort // 2 + shards - 1
            kept = often if done else np.ones(len(items), dtype=bool)
            rows = [(bucket, cohort, None, items[kept].tobytes(), _packed(totals[kept]), np.packbits(marks).tobytes() if marks.any() else None)]
            order = np.argsort(where[new], kind="stable")
            found, source = items[new][order], where[new][order]
            edges = np.flatnonzero(np.diff(source, prepend=-1))
            rows += [(bucket, cohort, int(source[a]), found[a:b].tobytes(), None, None) for a, b in zip(edges, [*edges[1:], len(found)])]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=["_bucket", "_cohort", "_chunk", "items", "counts", "marks"])

        return merge

    usable, latest, step, results = np.full(1 << bits, _NEVER, dtype=np.uint8), 0, 0, []
    while step < latest + shards:
        shared = spark.sparkContext.broadcast(usable.tobytes())
        counted = scan(step, shared)
        if results:
            running = results[-1].filter(F.col("_chunk").isNull() & (F.floor(F.col("_cohort") / 2) + shards > step))
            counted = counted.unionByName(running.select(counted.columns))
        merged = counted.groupBy("_bucket", "_cohort").applyInArrow(add_up(step), f"{columns}, marks binary")
        merged.write.parquet(f"{place}/counts/{step}")
        results.append(spark.read.schema(f"{columns}, marks binary").parquet(f"{place}/counts/{step}"))
        shared.destroy()
        step += 1
        # One bit for each place of the table at most, for every cohort that is still counted.
        for row in results[-1].filter(F.col("marks").isNotNull()).select("_bucket", "marks").collect():
            low, high = (-(-(b << bits) // buckets) for b in (row[0], row[0] + 1))
            own = usable[low:high]
            new = np.unpackbits(np.frombuffer(row[1], np.uint8), count=high - low).astype(bool) & (own == _NEVER)
            if new.any():
                own[new], latest = step, step

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, counts in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(items.as_py(), np.int64)), pa.array(_unpacked(counts.as_py()))], ["item", "n"]
                )

    def spell(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        wanted = np.unique(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in wanted.column("items"))]))
        rows = []
        for _, groups in _by_chunk(texts.select(["_chunk", "group", "text"]).to_batches()):
            for group, own in groups.items():
                chunk = _Chunk(own, group)
                rows.append((None, group, None, 0, len(chunk.words)))
                phrases = chunk.words
                for length in range(1, max_words + 1):
                    if length > 1:
                        if len(phrases) < 2:
                            break
                        phrases = chunk.longer(phrases, length)
                    whole = chunk.pieces[: len(phrases)] == chunk.pieces[length - 1 :]
                    at = np.flatnonzero(whole & np.isin(phrases, wanted))
                    items, first = np.unique(phrases[at], return_index=True)
                    rows += [(i, group, chunk.spelled(a, length), length, None) for i, a in zip(items.view(np.int64).tolist(), at[first].tolist())]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds)], names=["item", "group", "phrase", "size", "words"])

    requests = totals = None
    for number, result in enumerate(results):
        own = result.filter(F.col("_chunk").isNotNull()).select("_chunk", "items")
        done = result.filter(F.col("_chunk").isNull() & (F.floor(F.col("_cohort") / 2) + shards - 1 == number)).select("items", "counts")
        requests = own if requests is None else requests.unionByName(own)
        totals = done if totals is None else totals.unionByName(done)
    spelled = texts.groupBy("_chunk").cogroup(requests.groupBy("_chunk"))
    spelled.applyInArrow(spell, "item long, group string, phrase string, size long, words long").write.parquet(f"{place}/spelled")
    spelled = spark.read.parquet(f"{place}/spelled")
    counts = totals.mapInArrow(unpack, "item long, n long")
    phrases = spelled.filter(F.col("item").isNotNull()).join(counts, "item").select("group", "phrase", "size", "n")
    return phrases, spelled.filter(F.col("size") == 0).groupBy("group").agg(F.sum("words").alias("words"))
