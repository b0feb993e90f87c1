"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark
counts the hashes over the whole corpus.  Where windows found more than once
overlap, they merge into one removal interval as long as can be.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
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
from spendscope.llm.text import window_hashes, word_hashes


def covered(repeated: np.ndarray, window: int) -> np.ndarray:
    """The maximal word intervals (start, end) covered by the windows marked in ``repeated``."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return np.empty((0, 2), dtype=np.int64)
    breaks = np.flatnonzero(np.diff(starts) > window)
    return np.stack([starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]] + window], axis=1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that starts anywhere else too.

    Returns one row per document: the id, ``text`` (kept words joined by one
    space), ``n_words`` before removal, ``n_removed`` and ``removed`` (disjoint
    word intervals, end exclusive).  All occurrences go, the first included,
    and windows are judged on the input.  A null text counts as empty: no
    words, an empty ``text``.  Texts shorter than the window are kept whole.
    Rows with the same id are documents of their own, so exact copies remove
    each other.  Other columns of ``docs`` are ignored.
    """
    size = text_bytes(docs, text_col)
    buckets = parts_of(docs, size, BUCKET_BYTES)
    chunks = in_chunks(docs, [id_col, text_col], text_col, parts_of(docs, size, CHUNK_BYTES))

    def windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
        words = [word_hashes(x) for x in texts_of(table, text_col)]
        return *(np.concatenate([window_hashes(x, window, family) for x in words]) for family in (0, 1)), None

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        totals = totals_of(*windows(table)[:2], answers, buckets)
        kept, n_words, removed, at = [], [], [], 0
        for text in texts_of(table, text_col):
            words = text.split()
            n = max(0, len(words) - window + 1)
            spans = covered(totals[at : at + n] > 1, window).tolist()
            at += n
            n_words.append(len(words))
            for start, end in reversed(spans):
                del words[start:end]
            kept.append(b" ".join(words).decode())
            removed.append([{"start": a, "end": b} for a, b in spans])
        return pa.table(
            {
                id_col: table.column(id_col),
                "text": pa.array(kept, pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array([sum(x["end"] - x["start"] for x in s) for s in removed], pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            }
        )

    answers = totals_by_chunk(chunks, windows, buckets)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("removed", T.ArrayType(span)),
        ]
    )
    return chunks.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(cut, schema)
