"""Merging drops into the state of orders: copies of a line need not be found first."""

from __future__ import annotations
from spendscope.plans import loads
from spendscope.session import SPLIT_BYTES, session_for_large_shuffles


def test_large_tables_are_read_in_small_parts(spark):
    assert int(session_for_large_shuffles(spark).conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) == SPLIT_BYTES
