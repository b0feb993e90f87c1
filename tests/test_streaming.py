"""Streaming jobs over hand-made drops: restarts, re-deliveries, late lines, rejected files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from spendscope.operators import ingest
from spendscope.operators.features import default_context
from spendscope.operators.kpis import kpi_headline
from spendscope.schema import PROCESSED_LINE_COLUMNS, RAW_LINES_SCHEMA
from spendscope.sources import processed
from spendscope.streaming import pipeline
from tests.helpers import assert_rows_equal

FILES = "file_name string, received_at timestamp, header array<string>, delimiter string, encoding string, byte_size bigint"
FULL = ["PO_ID", "Supplier", "Order_Date", "Delivery_Date", "Item_Category", "Order_Status", "Quantity",
        "Unit_Price", "Negotiated_Price", "Defective_Units", "Compliance"]


def _line(po, f, n, loaded, order="2023-01-02", status="Delivered", qty="2", supplier="Acme"):
    # made-up order lines for the test
    return (po, supplier, order, "2023-01-09", "Tools", status, qty, "10", "8", "NA", "Yes", "b1", None, f, n, loaded)


def _manifest(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [("a.csv", t, FULL, ",", "utf-8", 10), ("b.csv", t, FULL, ",", "utf-8", 10),
         ("bad.csv", t, FULL[:-1], ",", "utf-8", 10)],
        FILES,
    )


def _drops():
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    first = [_line("P1", "a.csv", 2, t1), _line("P2", "a.csv", 3, t1, status="Pending"),
             _line("P2", "a.csv", 3, t1, status="Pending")]  # a line read twice
    second = [_line("P1", "b.csv", 2, t2, status="DELIVERED", qty="5"),
              _line("P3", "b.csv", 3, t2, order="2021-06-30"),  # arrives years after its order date
              _line("P9", "bad.csv", 2, t2)]  # its file lacks a required column
    again = [_line("P1", "a.csv", 2, t1), _line("P4", "b.csv", 4, t3, qty="x")]  # a re-delivered line
    return [first, second, again]


def _run_rounds(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(_drops()):
        spark.createDataFrame(rows, RAW_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"drop-{i}"))
        stream = pipeline.line_drops(spark, os.path.join(landing, "drop-*", "*.parquet"))
        start(stream).awaitTermination()


def _batch_lines(spark):
    all_rows = [r for rows in _drops() for r in rows]
    return ingest.build_features(spark.createDataFrame(all_rows, RAW_LINES_SCHEMA), _manifest(spark))


def test_ingest_restarts_without_loss_or_duplicates(spark, scratch):
    files = _manifest(spark)
    table, ck = os.path.join(scratch, "processed"), os.path.join(scratch, "ck")
    _run_rounds(spark, scratch, lambda s: pipeline.ingest_processed(s, files, table, ck))
    got = spark.read.parquet(table).select(*PROCESSED_LINE_COLUMNS)
    assert got.count() == 5  # a.csv 2, 3 and b.csv 2, 3, 4
    assert_rows_equal([tuple(r) for r in got.collect()],
                      [tuple(r) for r in _batch_lines(spark).select(*PROCESSED_LINE_COLUMNS).collect()])


def test_running_kpis_equal_batch_kpis(spark, scratch):
    files = _manifest(spark)
    out, ck = os.path.join(scratch, "kpis"), os.path.join(scratch, "ck")
    _run_rounds(spark, scratch, lambda s: pipeline.publish_versions(
        pipeline.running_kpis(pipeline.enriched_lines(s, files)), out, ck))
    got = processed.read_latest(spark, out)
    want = kpi_headline(default_context(_batch_lines(spark)))
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_running_data_quality_counts_each_line_once(spark, scratch):
    files = _manifest(spark)
    out, ck = os.path.join(scratch, "dq"), os.path.join(scratch, "ck")
    _run_rounds(spark, scratch, lambda s: pipeline.publish_versions(pipeline.running_data_quality(s, files), out, ck))
    r = processed.read_latest(spark, out).first()
    assert r.total_rows == 5
    assert r.duplicate_po_id_rate == 0.2  # P1 appears on two distinct lines
    assert r.missing_defective_units_rate == 1.0


def test_reports_leave_out_copies_of_received_lines(spark, scratch):
    files, batch = _manifest(spark), _batch_lines(spark)
    for report in (pipeline.running_monthly_trend, pipeline.running_supplier_spend):
        out, ck = os.path.join(scratch, report.__name__), os.path.join(scratch, f"ck-{report.__name__}")
        _run_rounds(spark, os.path.join(scratch, f"in-{report.__name__}"), lambda s: pipeline.publish_versions(
            report(pipeline.received_lines(s, files), with_copies=True), out, ck))
        assert_rows_equal([tuple(r) for r in processed.read_latest(spark, out).collect()], [tuple(r) for r in report(batch).collect()])


def test_headers_are_checked_as_files_arrive(spark, scratch):
    manifest = _manifest(spark).collect()
    landing = os.path.join(scratch, "manifest")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "headers"), os.path.join(scratch, "ck")
    for i, row in enumerate(manifest):
        spark.createDataFrame([row], pipeline.MANIFEST_SCHEMA).write.parquet(os.path.join(landing, f"m-{i}"))
        stream = pipeline.manifest_drops(spark, os.path.join(landing, "m-*", "*.parquet"))
        pipeline.validate_arriving_files(stream, out, ck).awaitTermination()
    got = {r.file_name: (list(r.missing_columns), r.accepted) for r in spark.read.parquet(out).collect()}
    assert got == {"a.csv": ([], True), "b.csv": ([], True), "bad.csv": (["Compliance"], False)}


def test_lines_wait_until_the_manifest_lists_their_file(spark, scratch):
    files, landing, gate = _manifest(spark), os.path.join(scratch, "landing"), os.path.join(scratch, "gate")
    table, ck = os.path.join(scratch, "processed"), os.path.join(scratch, "ck")
    for i, rows in enumerate(_drops()):
        spark.createDataFrame(rows, RAW_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"drop-{i}"))
    counts = []
    for known in (files.filter("file_name = 'a.csv'"), files.filter("file_name = 'a.csv'"), files, files):
        lines = pipeline.line_drops(spark, os.path.join(landing, "drop-*", "*.parquet"))
        pipeline.admit_lines(lines, known, gate).awaitTermination()
        pipeline.ingest_processed(pipeline.admitted_drops(spark, gate), None, table, ck).awaitTermination()
        counts.append(spark.read.parquet(table).count())
    assert counts == [2, 2, 5, 5]
    assert_rows_equal([tuple(r) for r in spark.read.parquet(table).select(*PROCESSED_LINE_COLUMNS).collect()],
                      [tuple(r) for r in _batch_lines(spark).select(*PROCESSED_LINE_COLUMNS).collect()])


def test_the_gate_reads_lines_once_unless_some_wait(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(line_no):
        read.add(1)
        return True

    rows = [r for rows in _drops() for r in rows]
    lines = spark.createDataFrame(rows, RAW_LINES_SCHEMA).filter(counted("line_no"))
    pipeline._sort_by_listing(lines, _manifest(spark), scratch)
    assert read.value == len(rows)
    assert spark.read.parquet(*processed.complete_folders(spark, f"{scratch}/admitted")).count() == len(rows) - 1  # bad.csv
    assert processed.complete_folders(spark, f"{scratch}/waiting") == []
