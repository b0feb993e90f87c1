"""Packed counts: every size comes back exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm import corpus_counts
from spendscope.llm.corpus_counts import totals_by_chunk, totals_of


@pytest.mark.parametrize("values", [[], [0], [1, 2, 255], [256, 3], [2**32 - 1, 2**32, 7], [2**52, 0, 2**40 + 1]])
def test_counts_are_packed_exactly(values):
    values = np.array(values, dtype=np.int64)
    assert corpus_counts._from_planes(corpus_counts._planes(values)).tolist() == values.tolist()


def test_totals_beyond_32_bits(spark):
    chunks = spark.range(6).selectExpr("id % 3 AS _chunk", "id AS item")

    def items(table: pa.Table):
        own = table.column("item").to_numpy().astype(np.uint64) // np.uint64(3)
        return own, own, np.full(len(own), 2**31 + 1)

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = items(table)
        return pa.table({"item": own[0].astype(np.int64), "total": totals_of(own[0], own[1], answers, 2)})

    answers = totals_by_chunk(chunks, items, 2)
    found = chunks.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(read, "item long, total long").collect()
    assert {(r.item, r.total) for r in found} == {(0, 3 * (2**31 + 1)), (1, 3 * (2**31 + 1))}
