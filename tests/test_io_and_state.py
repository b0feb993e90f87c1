"""CSV drops in and out, versioned processed tables and the current-state merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendscope.operators.ingest import build_features
from spendscope.plans import loads
from spendscope.schema import PROCESSED_LINE_COLUMNS, PROCESSED_LINES_SCHEMA
from spendscope.sources import processed

HEADER = "PO_ID,Supplier,Order_Date,Delivery_Date,Item_Category,Order_Status,Quantity,Unit_Price,Negotiated_Price,Defective_Units,Compliance"


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_versions_ignore_incomplete_builds(spark, scratch):
    table = os.path.join(scratch, "table")
    assert processed.latest_complete_version(spark, table) is None
    first = processed.write_version(spark.range(3), table)
    # A build stopped midway leaves a newer version folder without _SUCCESS.
    os.makedirs(os.path.join(table, "v-999999999999999-partial"))
    assert processed.latest_complete_version(spark, table) == first
    assert processed.read_latest(spark, table).count() == 3


def test_load_prepared_reuses_a_complete_table(spark, sf0001, scratch):
    target = os.path.join(scratch, "processed")
    first = loads.load_prepared(spark, sf0001, target)
    n = first.count()
    versions = [p for p in os.listdir(target) if p.startswith("v-")]
    again = loads.load_prepared(spark, sf0001, target)
    assert again.count() == n
    assert [p for p in os.listdir(target) if p.startswith("v-")] == versions
    loads.load_prepared(spark, sf0001, target, refresh=True)
    assert len([p for p in os.listdir(target) if p.startswith("v-")]) == len(versions) + 1
    keys = again.groupBy("source_file", "line_no").count().filter("count > 1").count()
    assert keys == 0
    rejected = loads.rejected_files(spark, target).collect()
    assert all(not r.accepted and len(r.missing_columns) > 0 for r in rejected)
    names = {r.file_name for r in rejected}
    assert again.filter(again.source_file.isin(list(names) or [""])).count() == 0


LINE = "PO_ID string, loaded_at timestamp, source_file string, line_no int, Order_Status string"


def test_csv_file_to_features_in_one_call(spark, scratch):
    path = os.path.join(scratch, "semi.csv")
    # made-up order lines for the test, semicolon-delimited
    _write(path, HEADER.replace(",", ";") + "\nPO-9;Acme;2023-01-02;2023-01-05;Tools;DELIVERED;4;10;8;1;yes\n")
    r = loads.load_and_prepare(spark, path, delimiter=";").first()
    assert (r.Lead_Time_Days, r.Total_Spend, r.Savings, r.Defect_Rate) == (3, 32.0, 8.0, 0.25)
    assert r.Is_Compliant and r.Is_Delivered


def test_tables_can_be_queried_with_sql(spark, sf0001):
    from spendscope.sources.tables import register_tables

    names = register_tables(spark, sf0001)
    assert "procurement" in names
    n = spark.sql("SELECT count(*) AS n FROM procurement").first().n
    assert n == spark.read.parquet(os.path.join(sf0001, "procurement.parquet")).count()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_header_check_is_exact_and_null_safe(spark):
    from spendscope.operators.ingest import validate_file_headers

    full = ["PO_ID", "Supplier", "Order_Date", "Delivery_Date", "Item_Category", "Order_Status", "Quantity",
            "Unit_Price", "Negotiated_Price", "Defective_Units", "Compliance"]
    rows = [
        ("ok.csv", full + ["Currency"]),
        ("reordered.csv", list(reversed(full))),
        ("lower.csv", ["po_id"] + full[1:]),
        ("spaced.csv", full[:1] + [" Supplier"] + full[2:]),
        ("null_entry.csv", full[:-1] + [None]),
    ]
    df = spark.createDataFrame(rows, "file_name string, header array<string>")
    got = {r.file_name: (list(r.missing_columns), r.accepted) for r in validate_file_headers(df).collect()}
    assert got["ok.csv"] == ([], True) and got["reordered.csv"] == ([], True)
    assert got["lower.csv"] == (["PO_ID"], False)
    assert got["spaced.csv"] == (["Supplier"], False)
    assert got["null_entry.csv"] == (["Compliance"], False)


def test_processed_build_lists_every_rejected_file(spark, sf001, scratch):
    target = os.path.join(scratch, "processed-sf001")
    rows = loads.build_processed_table(spark, sf001, target)
    rejected = {r.file_name: list(r.missing_columns) for r in loads.rejected_files(spark, target).collect()}
    checks = loads.validate_file_headers(spark, sf001).filter("NOT accepted").collect()
    assert rejected == {r.file_name: list(r.missing_columns) for r in checks}
    assert len(rejected) > 0
    assert rows.filter(rows.source_file.isin(list(rejected))).count() == 0
    assert rows.groupBy("source_file", "line_no").count().filter("count > 1").count() == 0


def test_processed_table_is_read_by_month(spark, sf0001, scratch):
    lines, files = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("po_lines_csv", "po_files"))
    features = build_features(lines, files).select(*PROCESSED_LINE_COLUMNS)
    assert [(f.name, f.dataType) for f in features.schema] == [(f.name, f.dataType) for f in PROCESSED_LINES_SCHEMA]
    version = processed.write_lines_by_month(features, scratch)
    day = processed.read_lines(spark, version).agg(F.min("Order_Date")).first()[0] + dt.timedelta(days=70)
    month = processed.read_lines(spark, version, day, day)
    folders = {os.path.basename(os.path.dirname(f)) for f in month.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert folders == {f"order_month={day.replace(day=1)}"}
    assert "PartitionFilters: [isnotnull(order_month" in month._jdf.queryExecution().toString()
    in_month = features.filter(F.trunc("Order_Date", "MM") == F.lit(day.replace(day=1)))
    assert sorted(map(str, month.collect())) == sorted(map(str, in_month.collect()))
    assert sorted(map(str, processed.read_lines(spark, version).collect())) == sorted(map(str, features.collect()))
    flat = processed.write_version(features, scratch)
    assert processed.read_lines(spark, flat, day, day).count() == features.count()
    empty = processed.write_lines_by_month(features.limit(0), scratch)
    assert processed.read_lines(spark, empty, day).count() == 0
