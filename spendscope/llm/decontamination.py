"""Search for benchmark items in documents, allowing for edited words.

An item of n words may differ in up to k = n / 5 - 1 words.  Split into k + 1
pieces, at least one of them must then appear unchanged (the pigeonhole
principle), so only places where a piece begins word for word are looked at.
There, Myers' bit-parallel algorithm computes the word edit distance of the
whole item.  Letter case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from spendscope.llm.text import window_hashes, word_hashes

PIECE_WORDS = 5
#: Benchmark text that is searched for in one pass; more is taken in several.
BLOCK_BYTES = 8 << 20
_PUNCTUATION = b".,;:!?\"'()[]"


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode().translate(None, _PUNCTUATION), fold_case=True)


def edit_distance_within(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any stretch of ``text``, and where the first such stretch ends."""
    m = len(pattern)
    top, mask = 1 << (m - 1), (1 << m) - 1
    places: dict[int, int] = {}
    for i, word in enumerate(pattern.tolist()):
        places[word] = places.get(word, 0) | (1 << i)
    plus, minus, distance = mask, 0, m
    best, end = m, 0
    for at, word in enumerate(text.tolist(), 1):
        same = places.get(word, 0)
        vertical = same | minus
        horizontal = (((same & plus) + plus) ^ plus) | same
        up, down = minus | (~(horizontal | plus) & mask), plus & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & mask, (down << 1) & mask
        plus, minus = down | (~(vertical | up) & mask), up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


class Benchmark:
    """Items ready to be searched for: their words, and where each piece belongs."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.items = [(key, words, max(0, len(words) // PIECE_WORDS - 1)) for key, words in ((k, _words(t)) for k, t in items) if len(words)]
        #: Word count of a piece's beginning: the hashes of all such beginnings, sorted, with item and place in it.
        self.starts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        found: dict[int, list[tuple[int, int, int]]] = {}
        for number, (_, words, budget) in enumerate(self.items):
            size = min(PIECE_WORDS, len(words))
            hashes = window_hashes(words, size)
            for piece in range(budget + 1):
                place = piece * len(words) // (budget + 1)
                found.setdefault(size, []).append((int(hashes[place]), number, place))
        for size, rows in found.items():
            rows.sort()
            self.starts[size] = tuple(np.array(x, dtype=kind) for x, kind in zip(zip(*rows), (np.uint64, np.int64, np.int64)))

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """Item number, edit distance and last word (exclusive) of the best match of each item found in a text."""
        words = _words(text)
        places: dict[int, set[int]] = {}
        for size, (starts, numbers, offsets) in self.starts.items():
            hashes = window_hashes(words, size)
            low = np.searchsorted(starts, hashes)
            hits = np.flatnonzero(starts[np.minimum(low, len(starts) - 1)] == hashes)
            for at, first in zip(hits.tolist(), low[hits].tolist()):
                while first < len(starts) and starts[first] == hashes[at]:
                    places.setdefault(int(numbers[first]), set()).add(at - int(offsets[first]))
                    first += 1
        for number, begins in places.items():
            _, pattern, budget = self.items[number]
            best, last, reach = (budget + 1, 0), None, 0
            for begin in sorted(begins):
                if last is not None and begin == last:
                    continue
                last, reach = begin, max(0, begin - budget)
                distance, end = edit_distance_within(pattern, words[reach : max(0, begin + len(pattern) + budget)])
                best = min(best, (distance, reach + end))
                if not distance:
                    break
            if best[0] <= budget:
                yield number, *best


def _blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[Benchmark]:
    """The benchmark in blocks that fit in every task; one item is never split."""
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    part = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks))
    for number in range(blocks):
        yield Benchmark([tuple(r) for r in items.filter(part == number).select(id_col, text_col).collect()])


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row for each document and benchmark item found in it; clean documents have none.

    Returns the document's id, the item's id, ``distance`` (edited words),
    ``item_words`` and ``end_word`` (where the match ends, in words of the
    document without punctuation).  Items without words match nothing, items
    of under ten words match word for word only, and null or empty documents
    hold nothing.  Repeated rows are searched like any other.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField(item_id_col, items.schema[item_id_col].dataType),
            *(T.StructField(name, T.LongType()) for name in ("distance", "item_words", "end_word")),
        ]
    )

    def search(benchmark: Benchmark):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for place, text in enumerate(batch.column(1)):
                    for number, distance, end in benchmark.matches(text.as_py()):
                        key, words, _ = benchmark.items[number]
                        rows.append((place, key, distance, len(words), end))
                at, keys, *numbers = zip(*rows) if rows else [()] * 5
                columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(keys, pa_type), *(pa.array(x, pa.int64()) for x in numbers)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return found

    pa_type = to_arrow_type(schema[item_id_col].dataType)
    narrow, result = docs.select(id_col, text_col), None
    for benchmark in _blocks(items, item_id_col, item_text_col, block_bytes):
        part = narrow.mapInArrow(search(benchmark), schema)
        result = part if result is None else result.unionByName(part)
    return result


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns as they were."""
    place = docs.columns.index(text_col)

    def without(benchmark: Benchmark):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = [next(benchmark.matches(x.as_py()), None) is None for x in batch.column(place)]
                yield batch.filter(pa.array(good, pa.bool_()))

        return clean

    for benchmark in _blocks(items, item_id_col, item_text_col, block_bytes):
        docs = docs.mapInArrow(without(benchmark), docs.schema)
    return docs
