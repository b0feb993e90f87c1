"""The dashboard of a selection over the stored processed table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spendscope.__main__ import main
from spendscope.operators import kpis, quality, suppliers
from spendscope.operators.filters import ViewFilter, analysis_set, base_filter
from spendscope.plans import loads
from spendscope.plans.dashboard import processed_dashboard
from spendscope.schema import RAW_LINES_SCHEMA, REQUIRED_COLUMNS
from spendscope.sources import processed

SELECTION = ViewFilter(statuses=["Delivered", "Pending"], start_date=dt.date(2022, 1, 1))


def _values(df):
    return {(r.panel, r.subject, r.metric): r.value for r in df.collect()}


def test_panels_match_the_reports_on_the_stored_rows(spark, sf0001, scratch):
    table, export = os.path.join(scratch, "table"), os.path.join(scratch, "export")
    got = _values(processed_dashboard(spark, sf0001, SELECTION, table, export))
    stored = processed.read_latest(spark, table)
    base, analysis = base_filter(stored, SELECTION), analysis_set(stored, SELECTION)
    for panel, subject, report in [
        ("kpi_headline", None, kpis.kpi_headline(base)),
        ("dq_summary", None, quality.dq_summary(base)),
        ("missing_by_column", "column_name", quality.missing_by_column(base)),
        ("monthly_trend", "month", kpis.monthly_trend(analysis)),
        ("top_lead_time", "Supplier", suppliers.top_lead_time(analysis)),
    ]:
        want = {("" if subject is None else str(r[subject]), c): r[c] for r in report.collect() for c in report.columns if c != subject}
        assert {k[1:]: v for k, v in got.items() if k[0] == panel} == {k: v if v is None else pytest.approx(v) for k, v in want.items()}
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(export).count() == analysis.count() > 0


def test_infinite_amounts_that_cancel_out_rank_last(spark, scratch):
    # Order lines made up for the test.
    raw = {"Supplier": "Mixed", "Order_Date": "2024-01-02", "Delivery_Date": "2024-01-05", "Item_Category": "Tools", "Order_Status": "Delivered",
           "Quantity": "1", "Unit_Price": "2", "Negotiated_Price": "inf", "Defective_Units": "0", "Compliance": "Yes", "Buyer": None, "Notes": None}
    lines = [raw, raw | {"Negotiated_Price": "-inf"}, raw | {"Supplier": "Plain", "Negotiated_Price": "2"}]
    rows = [{"PO_ID": f"P{i}", **line, "source_file": "f", "line_no": i + 2, "loaded_at": dt.datetime(2024, 2, 1)} for i, line in enumerate(lines)]
    spark.createDataFrame([tuple(r[f] for f in RAW_LINES_SCHEMA.names) for r in rows], RAW_LINES_SCHEMA).write.parquet(f"{scratch}/po_lines_csv.parquet")
    spark.createDataFrame([("f", REQUIRED_COLUMNS)], "file_name string, header array<string>").write.parquet(f"{scratch}/po_files.parquet")
    rows = [r for r in processed_dashboard(spark, scratch).collect() if r.panel == "top_spend"]
    assert [(r.subject, r.value) for r in rows] == [("Plain", 2.0), ("Mixed", None)]


def test_selection_comes_from_the_command_line(spark, sf0001, scratch):
    table, out = os.path.join(scratch, "table"), os.path.join(scratch, "out")
    loads.load_prepared(spark, sf0001, table)
    args = ["processed_dashboard", sf0001, "--status", "Delivered", "--status", "Pending", "--start-date", "2022-01-01", "--table-dir", table, "--out", out]
    assert main(args) == 0
    assert len(processed.complete_folders(spark, table)) == 1
    assert _values(spark.read.parquet(out)).keys() == _values(processed_dashboard(spark, sf0001, SELECTION, table)).keys()
    with pytest.raises(SystemExit):
        main(["kpi_headline", sf0001, "--status", "Delivered"])
