"""The history of purchase orders over successive drops."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from spendscope.operators.history import STATE_COLUMNS, loaded_lines, order_history
from spendscope.plans import loads

LINES = (
    "PO_ID string, loaded_at timestamp, source_file string, line_no int, Supplier string, Order_Date date, Delivery_Date date, "
    "Item_Category string, Order_Status string, Quantity double, Unit_Price double, Negotiated_Price double, Defective_Units double, Compliance string"
)


def _line(po, day, file, number, status):
    return (po, dt.datetime(2024, 1, day), file, number, "Acme", None, None, "Tools", status, 1.0, 2.0, 2.0, 0.0, None)


def test_only_changes_give_versions_and_a_state_can_return(spark):
    # Order lines made up for the test.
    rows = [
        _line("A", 1, "f1", 2, "Pending"),
        _line("A", 1, "f1", 9, "Shipped"),  # same load: the later line counts
        _line("A", 2, "f2", 2, "Shipped"),  # no change
        _line("A", 3, "f3", 2, None),
        _line("A", 4, "f4", 2, None),  # nulls are equal
        _line("A", 5, "f5", 2, "Shipped"),
        _line("a", 5, "f5", 3, "Pending"),
        _line(None, 5, "f5", 4, "Pending"),
    ]
    rows += rows[2:4]
    history = order_history(loaded_lines(spark.createDataFrame(rows, LINES)))
    got = sorted((r.PO_ID, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.Order_Status) for r in history.collect())
    assert got == [("A", 1, 1, 3, "Shipped"), ("A", 2, 3, 5, None), ("A", 3, 5, None, "Shipped"), ("a", 1, 5, None, "Pending")]


def _by_walking(rows):
    """The history, by going through each order's lines in Python."""
    orders = {}
    for r in sorted((r for r in rows if r.PO_ID is not None), key=lambda r: (r.loaded_at, r.source_file, r.line_no)):
        orders.setdefault(r.PO_ID, {})[r.loaded_at] = tuple(r[c] for c in STATE_COLUMNS)
    out = []
    for po, loads_of in orders.items():
        kept = []
        for at, state in loads_of.items():
            if not kept or kept[-1][1] != state:
                kept.append((at, state))
        ends = [at for at, _ in kept[1:]] + [None]
        out += [(po, n, at, end, *state) for n, ((at, state), end) in enumerate(zip(kept, ends), 1)]
    return sorted(out, key=repr)


def test_adding_drops_in_parts_gives_the_whole_history(spark, sf0001, scratch):
    lines, files = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("po_lines_csv", "po_files"))
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    some, folder = os.path.join(scratch, "some"), os.path.join(scratch, "history")
    lines.filter(F.col("source_file").isin(names[::2])).write.parquet(os.path.join(some, "po_lines_csv.parquet"))
    files.write.parquet(os.path.join(some, "po_files.parquet"))
    want = _by_walking(loads.build_features(spark, sf0001).collect())
    assert 0 < loads.po_state_history(spark, some, folder).count() < len(want)
    for _ in range(2):
        assert sorted(map(tuple, loads.po_state_history(spark, sf0001, folder).collect()), key=repr) == want
    last = loads.po_state_history(spark, sf0001, folder).filter("valid_to IS NULL").select("PO_ID", *STATE_COLUMNS)
    current = loads.upsert_latest_po_state(spark, sf0001).select("PO_ID", *STATE_COLUMNS)
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(map(tuple, current.collect()), key=repr)


def test_history_of_a_single_run_takes_the_stored_lines_as_they_are(spark, sf0001, scratch):
    history = loads.po_state_history(spark, sf0001, scratch)
    assert "max_by" not in history._jdf.queryExecution().executedPlan().toString()
