"""Each line of each file once, remembered as intervals of line numbers.

Files arrive nearly whole, so what has been seen of one is a few intervals,
however many lines it has: the state of a stream grows with its files, where a
key for every line would grow with the data.  The state store has to be the
RocksDB one, as ``spendscope.session.build_session`` sets it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Lines of a file that one task looks after; the parts of a large file are spread.
PART_LINES = 1_000_000


def outside(numbers: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which numbers lie in none of the sorted intervals ``seen`` (rows of start and end, end exclusive)."""
    before = np.searchsorted(seen[:, 0], numbers, side="right") - 1
    return (before < 0) | (numbers >= np.concatenate([seen[:, 1], [0]])[before])


def with_numbers(seen: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The intervals with these numbers, none of which they hold, added; neighbours are joined."""
    every = np.concatenate([seen, np.stack([numbers, numbers + 1], axis=1)])
    every = every[np.argsort(every[:, 0])]
    first = np.concatenate([[True], every[1:, 0] > every[:-1, 1]])
    last = np.concatenate([first[1:], [True]])
    return np.stack([every[first, 0], every[last, 1]], axis=1)


class _NewLines(StatefulProcessor):
    def __init__(self, columns: list[str]):
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "intervals binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self._seen.get() if self._seen.exists() else (b"",)
        seen = np.frombuffer(bytes(stored[0]), dtype=np.int64).reshape(-1, 2)
        for lines in rows:
            lines = lines[~lines["line_no"].duplicated().to_numpy()]
            numbers = lines["line_no"].to_numpy(dtype=np.int64)
            new = outside(numbers, seen)
            if new.any():
                seen = with_numbers(seen, numbers[new])
                yield lines[new].assign(source_file=key[0])[self._columns]  # rows come without their key
        self._seen.update((seen.tobytes(),))

    def close(self) -> None:
        pass


def first_arrivals(lines: DataFrame) -> DataFrame:
    """The lines of a stream whose (source_file, line_no) has not come before, with all their columns."""
    parts = lines.withColumn("_part", F.floor(F.col("line_no") / PART_LINES)).groupBy("source_file", "_part")
    return parts.transformWithStateInPandas(_NewLines(lines.columns), lines.schema, "Append", "None")
