"""How often each hashed item of a text occurs in the whole corpus.

Items (windows, shingles or words) outnumber documents by hundreds, so they
are not moved as rows.  Documents are dealt into chunks of a few megabytes.
Each chunk sends its distinct items, already counted, as packed arrays to
buckets chosen by hash; a bucket adds the counts up and answers every chunk
with totals in the order in which the items came.  An item found everywhere
therefore reaches its bucket once for each chunk, not once for each document,
and no task holds more than one chunk or one bucket.  The number of chunks and
buckets follows the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

#: From the documents of a chunk: the items, for each a second hash that picks its bucket, and what it counts for (None: 1).
Items = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray | None]]
#: From the distinct items of a bucket and their counts: figures that can be added up over all buckets.
Tally = Callable[[np.ndarray, np.ndarray], np.ndarray]


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def parts_of(docs: DataFrame, size: int, part_bytes: int) -> int:
    """Number of parts of about ``part_bytes``, one for each shuffle partition at least."""
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes))


def in_chunks(docs: DataFrame, columns: list[str], text: str, chunks: int) -> DataFrame:
    """The given columns with ``_chunk``, dealt by a hash of all of them."""
    return docs.select(F.pmod(F.xxhash64(*columns), F.lit(chunks)).alias("_chunk"), *columns)


def texts_of(table: pa.Table, text: str) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a chunk; a null text is empty."""
    for value in table.column(text).cast(pa.large_binary()):
        yield value.as_py() or b""


def _distinct(items: np.ndarray, spread: np.ndarray, weights: np.ndarray | None, buckets: int):
    """Distinct items by bucket, then value, with counts and buckets; also their order among all by value, and each item's place there."""
    values, first, inverse = np.unique(items, return_index=True, return_inverse=True)
    counts = np.bincount(inverse, weights=weights, minlength=len(values)).astype(np.int64)
    bucket = (spread[first] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return values[order], counts[order], bucket[order], order, inverse


def _planes(values: np.ndarray) -> bytes:
    """Counts as bytes grouped by significance, as many for each count as the largest needs; their number comes first."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<i8").ravel()


def totals_by_chunk(chunks: DataFrame, items: Items, buckets: int, width: int = 8, tally: Tally | None = None) -> DataFrame:
    """Corpus-wide counts of the items of every chunk: ``_chunk``, ``_bucket``, ``_totals``.

    With ``tally``, the array ``_tally`` holds its figures on one row of each
    bucket and is null on the others.

    ``width`` is the number of bytes sent for each item.  With 8, two items of
    a bucket are confused with a chance of 2**-64, whatever the size of the
    corpus, since the bucket comes from another hash.  With 4, about one item
    in two thousand gets a total that is too high, never one too low.
    """
    kind = f"<u{width}"

    def send(table: pa.Table) -> pa.Table:
        values, counts, bucket, _, _ = _distinct(*items(table), buckets)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = [*edges[1:], len(bucket)]
        return pa.table(
            {
                "_chunk": pa.array([table.column("_chunk")[0].as_py()] * len(edges), pa.int64()),
                "_bucket": pa.array(bucket[edges], pa.int64()),
                "_items": pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(edges, ends)], pa.binary()),
                "_counts": pa.array([_planes(counts[a:b]) for a, b in zip(edges, ends)], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(x.as_py(), dtype=kind) for x in table.column("_items")]
        counts = np.concatenate([_from_planes(x.as_py()) for x in table.column("_counts")])
        values, inverse = np.unique(np.concatenate(blobs), return_inverse=True)
        totals = np.bincount(inverse, weights=counts).astype(np.int64)
        answers = np.split(totals[inverse], np.cumsum([len(x) for x in blobs])[:-1])
        figures = [tally(values, totals).tolist() if tally else None] + [None] * (len(blobs) - 1)
        return (
            table.select(["_chunk", "_bucket"])
            .append_column("_totals", pa.array([_planes(x) for x in answers], pa.binary()))
            .append_column("_tally", pa.array(figures, pa.list_(pa.float64())))
        )

    sent = chunks.groupBy("_chunk").applyInArrow(send, "_chunk long, _bucket long, _items binary, _counts binary")
    return sent.groupBy("_bucket").applyInArrow(add_up, "_chunk long, _bucket long, _totals binary, _tally array<double>")


def totals_of(items: np.ndarray, spread: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The corpus-wide count of each item of a chunk, from the buckets' answers to that chunk."""
    if not len(items):
        return np.empty(0, dtype=np.int64)
    _, _, _, order, inverse = _distinct(items, spread, None, buckets)
    by_bucket = answers.sort_by("_bucket").column("_totals")
    totals = np.empty(len(order), dtype=np.int64)
    totals[order] = np.concatenate([_from_planes(x.as_py()) for x in by_bucket])
    return totals[inverse]
