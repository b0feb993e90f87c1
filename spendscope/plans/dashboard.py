"""Whole-dashboard refresh and whole-notebook run as single jobs.

A refresh computes every panel of the dashboard for one filter selection:
headline KPIs, the three charts (top suppliers by spend and by lead time,
monthly trend), the investigation table, the CSV export and the
data-quality panel.  The notebook run computes the ad-hoc analysis over the
whole table: data quality, supplier deep-dive, correlation, executive
summaries, scorecard and Pareto analysis.

Panels are returned together in one long table (section, subject, metric,
value) so a single action materialises them all.  The dashboard checkpoints
its filtered lines once and shares them between panels, as the dashboard
shares its filtered frame between widgets.  The notebook run instead
checkpoints its small intermediate results (one row per supplier, one per
category) and derives every supplier panel, the summaries and the Pareto
analysis from them, so the lines are read three times in all.

``processed_dashboard`` reports on the stored processed table instead, for a
selection that the caller makes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions import nan_to_null
from spendscope.operators import filters, kpis, pareto, quality, suppliers
from spendscope.operators.features import delivered, procurement_features
from spendscope.plans.loads import load_prepared
from spendscope.plans.reports import saved_view_filter
from spendscope.schema import PROCESSED_COLUMNS
from spendscope.session import new_work_dir, shared_dir
from spendscope.sources.csv_files import export_csv
from spendscope.sources.tables import read_procurement

PANEL_COLUMNS = ["section", "subject", "metric", "value"]


def _long(df: DataFrame, section: str, subject: Column | None, metrics: list[str]) -> DataFrame:
    """Wide rows to (section, subject, metric, value) rows."""
    subj = subject if subject is not None else F.lit(None).cast("string")
    stacked = df.select(
        subj.cast("string").alias("subject"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("m"),
    )
    return stacked.select(F.lit(section).alias("section"), "subject", "m.metric", "m.value")


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, view_id: int | None = None, export_dir: str | None = None
) -> DataFrame:
    """Every dashboard panel for a saved view's selection (the first view when none is named)."""
    shared_dir(spark)
    view = saved_view_filter(spark, tables_dir, view_id)
    raw = filters.raw_order_date_prefilter(read_procurement(spark, tables_dir), view)
    base = filters.base_filter(procurement_features(raw), view).checkpoint()
    analysis = delivered(base) if view.delivered_only else base
    stats = suppliers.supplier_stats(analysis).checkpoint()

    exported = export_csv(analysis, export_dir or new_work_dir(spark, "dashboard-export"))
    export_panel = analysis.agg(F.count("*").alias("rows")).select(
        F.col("rows"), F.lit(1.0 if exported else 0.0).alias("written")
    )

    # KPIs, data-quality figures and per-column NULL counts in one pass.
    in_analysis = kpis.is_delivered_row() if view.delivered_only else F.lit(True)
    figures = base.agg(*kpis.kpi_columns(in_analysis), *quality.dq_summary_columns(), *quality.null_count_columns())

    panels = [
        _long(figures, "kpi", None,
              ["total_spend", "total_savings", "avg_lead_time", "compliance_pct", "delivered_pct", "defect_pct"]),
        _long(suppliers.top_spend(analysis, stats=stats), "top_spend", F.col("Supplier"), ["total_spend"]),
        _long(suppliers.top_lead_time(analysis, stats=stats), "top_lead_time", F.col("Supplier"), ["avg_lead_time"]),
        _long(kpis.monthly_trend(analysis), "monthly_trend", F.col("month"), ["total_spend", "total_savings"]),
        _long(kpis.spend_by_category(analysis), "spend_by_category", F.col("Item_Category"), ["total_spend"]),
        _long(suppliers.suppliers_to_investigate(analysis, stats=stats), "investigate", F.col("Supplier"),
              ["avg_lead_time", "orders", "spend", "compliance_pct", "defect_pct"]),
        _long(export_panel, "export", None, ["rows", "written"]),
        _long(figures, "data_quality", None,
              ["total_rows", "missing_pct_avg", "duplicate_pct", "rows_with_missing_pct"]),
        _long(quality.missing_from_counts(figures, rows_col="total_rows"), "missing_by_column", F.col("column_name"), ["missing_pct"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def _panel(df: DataFrame, panel: str, subject: str | None = None) -> DataFrame:
    """A panel's rows in long form: every column but the subject is a metric, NaN is NULL."""
    named = df.select(F.lit("").alias("_subject") if subject is None else F.col(subject).cast("string").alias("_subject"), *[c for c in df.columns if c != subject])
    metrics = [F.struct(F.lit(c).alias("metric"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in named.columns[1:]]
    return named.select(F.lit(panel).alias("panel"), F.col("_subject").alias("subject"), F.inline(F.array(*metrics)))


def processed_dashboard(
    spark: SparkSession,
    tables_dir: str,
    selection: filters.ViewFilter = filters.ViewFilter(),
    table_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """The dashboard of a selection, reported from the processed table at ``table_dir``.

    The table is built first where none is complete.  The selected lines are
    written as CSV to ``export_dir``.  Each panel scans only its own columns of
    the selected months in the stored table; the supplier panels share one aggregation.
    """
    stored = load_prepared(spark, tables_dir, table_dir, start=selection.start_date, end=selection.end_date)
    base = filters.base_filter(stored, selection)
    analysis = filters.analysis_set(stored, selection)
    export_csv(analysis, export_dir or new_work_dir(spark, "dashboard-export"))

    stats = suppliers.supplier_stats(analysis)
    # Infinite amounts can add up to NaN, which Spark would rank first.
    numbers = {c: nan_to_null(F.col(c)) for c, kind in stats.dtypes if kind == "double"}
    stats = stats.withColumns(numbers).checkpoint()
    panels = [
        _panel(kpis.kpi_headline(base, selection.delivered_only), "kpi_headline"),
        _panel(suppliers.top_spend(analysis, stats=stats), "top_spend", "Supplier"),
        _panel(suppliers.top_lead_time(analysis, stats=stats), "top_lead_time", "Supplier"),
        _panel(kpis.monthly_trend(analysis), "monthly_trend", "month"),
        _panel(suppliers.suppliers_to_investigate(analysis, stats=stats), "suppliers_to_investigate", "Supplier"),
        _panel(quality.dq_summary(base), "dq_summary"),
        _panel(quality.missing_by_column(base), "missing_by_column", "column_name"),
    ]
    return reduce(DataFrame.unionByName, panels)


def notebook_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad-hoc analysis end to end over the whole processed table."""
    shared_dir(spark)
    features = procurement_features(read_procurement(spark, tables_dir))
    rows = delivered(features)
    stats = suppliers.supplier_stats(rows).checkpoint()
    rates = suppliers.category_savings_rate(rows).checkpoint()
    table = pareto.pareto(rows, spend=stats)

    dq = quality.notebook_data_quality(features).select(
        F.lit("data_quality").alias("section"),
        F.col("column_name").alias("subject"),
        F.col("measure").alias("metric"),
        "value",
    )
    findings = suppliers.executive_summary(rows, stats=stats, rates=rates).select(
        F.lit("executive_summary").alias("section"), F.col("subject"), F.col("metric"), "value"
    )
    card_findings = suppliers.executive_summary_scorecard(rows, stats=stats, rates=rates).select(
        F.lit("executive_summary_scorecard").alias("section"), F.col("subject"), F.col("metric"), "value"
    )
    panels = [
        dq,
        _long(suppliers.top_spend(rows, stats=stats), "top_spend", F.col("Supplier"), ["total_spend"]),
        _long(suppliers.top_savings(rows, stats=stats), "top_savings", F.col("Supplier"), ["total_savings"]),
        _long(suppliers.worst_lead(rows, stats=stats), "worst_lead", F.col("Supplier"), ["avg_lead_time", "orders"]),
        _long(suppliers.lead_compliance_corr(rows, stats=stats), "correlation", None, ["corr"]),
        _long(rates, "category_savings_rate", F.col("Item_Category"),
              ["savings", "list_spend", "savings_rate"]),
        findings,
        card_findings,
        _long(suppliers.supplier_scorecard(rows, stats=stats), "scorecard", F.col("Supplier"),
              ["orders", "total_spend", "total_savings", "avg_lead_time", "compliance_rate", "defect_rate"]),
        _long(pareto.pareto_summary(table), "pareto_summary", None,
              ["n_total", "n_80", "pct_suppliers", "spend_80", "total_spend", "share_covered"]),
        _long(pareto.pareto_curve(table), "pareto_curve", F.col("Supplier"), ["position", "total_spend", "cum_share"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def processed_notebook(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The ad-hoc analysis, reported from the processed table at ``table_dir`` (built first where none is complete).

    Supplier and category figures are computed once and shared by the sections
    that need them, so the stored table is read three times in all.
    """
    shared_dir(spark)
    stored = load_prepared(spark, tables_dir, table_dir).select(*PROCESSED_COLUMNS)
    rows = delivered(stored)
    numbered = lambda df: df.withColumns({c: nan_to_null(F.col(c)) for c, kind in df.dtypes if kind == "double"}).checkpoint()
    stats, rates = numbered(suppliers.supplier_stats(rows)), numbered(suppliers.category_savings_rate(rows))
    table = pareto.pareto_of_any_amounts(stats)
    listed = {
        "notebook_data_quality": quality.notebook_data_quality(stored).select(F.col("column_name").alias("subject"), F.col("measure").alias("metric"), "value"),
        "executive_summary": suppliers.executive_summary(rows, stats=stats, rates=rates),
        "executive_summary_scorecard": suppliers.executive_summary_scorecard(rows, stats=stats, rates=rates),
    }
    named = lambda df, section: df.select(
        F.lit(section).alias("section"), F.coalesce("subject", F.lit("")).alias("subject"), "metric", nan_to_null(F.col("value").cast("double")).alias("value")
    )
    by_supplier = {
        "top_spend": suppliers.top_spend(rows, stats=stats),
        "top_savings": suppliers.top_savings(rows, stats=stats),
        "worst_lead": suppliers.worst_lead(rows, stats=stats),
        "supplier_metrics": suppliers.supplier_metrics(rows, stats=stats),
        "supplier_scorecard": suppliers.supplier_scorecard(rows, stats=stats),
        "pareto_cut": pareto.pareto_cut(table),
        "pareto": table.drop("position"),
        "pareto_curve": pareto.pareto_curve(table).drop("position"),
    }
    overall = {"lead_compliance_corr": suppliers.lead_compliance_corr(rows, stats=stats), "pareto_summary": pareto.pareto_summary(table)}
    sections = [named(df, section) for section, df in listed.items()]
    sections += [_panel(df, section, "Supplier").withColumnRenamed("panel", "section") for section, df in by_supplier.items()]
    sections += [_panel(df, section).withColumnRenamed("panel", "section") for section, df in overall.items()]
    return reduce(DataFrame.unionByName, sections)
