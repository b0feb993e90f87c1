"""Command line: run one job over a tables folder.

    python -m spendscope JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed.  ``--out`` writes the whole
result into a new folder (it must not exist yet).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from spendscope.operators.filters import ViewFilter
from spendscope.plans import dashboard, loads, reports
from spendscope.session import build_session

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (
            reports,
            [
                "base_filter", "delivered_rows", "filter_options", "date_bounds", "kpi_headline", "top_lead_time",
                "monthly_trend", "suppliers_to_investigate", "worst_supplier_insight", "spend_by_category",
                "monthly_quality_trend", "supplier_category_spend", "dq_summary", "missing_by_column", "row_count",
                "notebook_data_quality", "top_spend", "top_savings", "worst_lead", "supplier_metrics",
                "lead_compliance_corr", "category_savings_rate", "supplier_scorecard", "worst_lead_min5",
                "executive_summary", "executive_summary_scorecard", "supplier_orders_approx", "pareto_cut",
                "pareto_summary", "pareto_curve", "spend_savings_monthly", "lead_time_sql", "lead_time_median_approx",
                "compliance_defects", "supplier_rank_monthly", "dq_summary_sql", "duplicate_po_ids",
                "duplicate_rate_approx", "saved_view_kpis", "saved_view_top_suppliers", "saved_view_monthly_trend",
                "saved_view_data_quality", "saved_view_scorecard", "spend_subtotals", "lead_time_rolling",
            ],
        ),
        (
            loads,
            [
                "validate_file_headers", "read_raw_lines", "coerce_raw_types", "build_features", "coercion_failures",
                "file_load_audit", "po_state_history", "undelivered_orders", "orders_to_chase", "quarantine_lines",
                "spend_development", "consolidated_scorecard",
            ],
        ),
        (dashboard, ["dashboard_refresh", "notebook_report", "processed_dashboard", "processed_notebook"]),
    )
    for name in names
}
JOBS["pareto"] = reports.pareto_table
JOBS["procurement_features"] = reports.procurement_features_job

#: Jobs that report on one saved view.
ONE_VIEW = ("base_filter", "delivered_rows", "dashboard_refresh")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="spendscope", description="Run one procurement analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder with procurement, saved_views, po_lines_csv, po_files")
    parser.add_argument("--out", help="write the result into this new folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    parser.add_argument("--view-id", type=int, help=f"saved view to report on ({', '.join(ONE_VIEW)})")
    chosen = parser.add_argument_group("selection of processed_dashboard", "without a list, every value is selected")
    chosen.add_argument("--supplier", action="append", help="supplier to select (repeatable)")
    chosen.add_argument("--category", action="append", help="item category to select (repeatable)")
    chosen.add_argument("--status", action="append", help="order status to select (repeatable)")
    chosen.add_argument("--start-date", type=dt.date.fromisoformat, help="first order date")
    chosen.add_argument("--end-date", type=dt.date.fromisoformat, help="last order date")
    chosen.add_argument("--all-lines", action="store_true", help="analyse undelivered lines too")
    chosen.add_argument("--table-dir", help="stored processed table; built there when absent")
    chosen.add_argument("--export-dir", help="new folder for the selected lines as CSV")
    args = parser.parse_args(argv)
    if args.view_id is not None and args.job not in ONE_VIEW:
        parser.error(f"{args.job} does not take a saved view")
    selection = ViewFilter(args.supplier, args.category, args.status, args.start_date, args.end_date, not args.all_lines)
    if args.job != "processed_dashboard" and (selection != ViewFilter() or args.table_dir or args.export_dir):
        parser.error(f"{args.job} does not take a selection")

    spark = build_session(args.master)
    options = {} if args.view_id is None else {"view_id": args.view_id}
    if args.job == "processed_dashboard":
        options = {"selection": selection, "table_dir": args.table_dir, "export_dir": args.export_dir}
    df = JOBS[args.job](spark, args.tables_dir, **options)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
