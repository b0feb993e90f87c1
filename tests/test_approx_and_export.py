"""Approximate reports within their stated bounds; exports that read back as the rows."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from spendscope.operators.features import delivered
from spendscope.plans import reports
from spendscope.schema import PROCESSED_COLUMNS


def test_supplier_orders_estimate_within_five_percent(spark, sf001):
    approx = {r.Supplier: r for r in reports.supplier_orders_approx(spark, sf001).collect()}
    rows = delivered(reports.features(spark, sf001)).filter(F.col("Supplier").isNotNull())
    exact = {r.Supplier: r for r in rows.groupBy("Supplier").agg(
        F.count_distinct("PO_ID").alias("c"), F.coalesce(F.sum("Total_Spend"), F.lit(0.0)).alias("s")).collect()}
    assert set(approx) == set(exact)
    for sup, r in exact.items():
        assert abs(approx[sup].approx_orders - r.c) <= max(1, 0.05 * r.c)
        assert abs(approx[sup].total_spend - r.s) <= 1e-6 * max(1.0, abs(r.s))


def test_duplicate_rate_estimate_within_two_points(spark, sf001):
    a = reports.duplicate_rate_approx(spark, sf001).first()
    e = reports.dq_summary_sql(spark, sf001).first()
    assert a.total_rows == e.total_rows
    assert abs(a.duplicate_po_id_rate - e.duplicate_po_id_rate) <= 0.02
    assert a.missing_supplier_rate == e.missing_supplier_rate


def test_approximate_median_is_a_middle_value(spark, sf001):
    approx = {r.Supplier: r.approx_median_lead_days for r in reports.lead_time_median_approx(spark, sf001).collect()}
    proc = spark.read.parquet(os.path.join(sf001, "procurement.parquet"))
    leads = (
        proc.filter((F.lower("Order_Status") == "delivered") & F.col("Order_Date").isNotNull()
                    & F.col("Delivery_Date").isNotNull())
        .select("Supplier", F.date_diff(F.col("Delivery_Date").cast("date"), F.col("Order_Date").cast("date")).alias("l"))
        .groupBy("Supplier").agg(F.collect_list("l").alias("ls"))
        .collect()
    )
    assert len(leads) == len(approx)
    for r in leads:
        m, n = approx[r.Supplier], len(r.ls)
        below = sum(1 for v in r.ls if v < m)
        at_or_below = sum(1 for v in r.ls if v <= m)
        assert below <= 0.51 * n and at_or_below >= 0.49 * n


def test_view_export_reads_back_as_the_returned_rows(spark, sf001, scratch):
    kpis = reports.saved_view_kpis(spark, sf001)
    view_id = kpis.filter("n_analysis > 0").orderBy("view_id").first().view_id
    out = os.path.join(scratch, "view-export")
    rows = reports.export_filtered_rows(spark, sf001, view_id=view_id, out_dir=out)
    schema = rows.schema
    back = spark.read.option("header", True).option("escape", '"').schema(schema).csv(out)
    assert back.columns == PROCESSED_COLUMNS
    got = sorted(map(tuple, back.collect()), key=repr)
    want = sorted(map(tuple, rows.collect()), key=repr)
    assert len(got) == len(want) > 0
    assert got == want


def test_every_view_export_counts_rows(spark, sf001, scratch):
    out = os.path.join(scratch, "all-views")
    result = {r.view_id: r for r in reports.saved_view_exports(spark, sf001, out_dir=out).collect()}
    folders = {int(p.split("=")[1]) for p in os.listdir(out) if p.startswith("view_id=")}
    assert folders == {v for v, r in result.items() if r.written}
    for v, r in result.items():
        assert r.written == (r.rows_written > 0)
        if r.written:
            n = spark.read.option("header", True).csv(os.path.join(out, f"view_id={v}")).count()
            assert n == r.rows_written


def test_view_exports_are_compressed_csv_files_with_a_header(spark, sf001, scratch):
    out = os.path.join(scratch, "all-views")
    reports.saved_view_exports(spark, sf001, out_dir=out)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(out) for name in names if name.startswith("part-")]
    texts = [gzip.open(path, "rt", encoding="utf-8", newline="").read() for path in files]
    assert texts and all(text.split("\n", 1)[0] == ",".join(PROCESSED_COLUMNS) for text in texts)
    assert sum(map(os.path.getsize, files)) < 0.5 * sum(len(text) for text in texts)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
