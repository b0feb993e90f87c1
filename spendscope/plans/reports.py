"""Report jobs over the typed warehouse lines (``procurement``) and saved views.

Each job takes a SparkSession and a tables folder and returns a lazy
DataFrame.  Three inputs recur:

* the processed lines (``procurement_features``), whole table;
* the dashboard's default context: lines whose supplier, category, status
  and order date are all present (what an untouched dashboard shows);
* delivered lines: delivered status and a delivery date.

Dashboard charts read the delivered lines of the default context; the
notebook reports read the delivered lines of the whole table; the SQL
reports read the raw warehouse rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import filters, ingest, kpis, pareto, quality, spellings, suppliers, views, warehouse
from spendscope.operators.features import default_context, delivered, procurement_features
from spendscope.session import new_work_dir
from spendscope.sources.csv_files import export_csv
from spendscope.sources.tables import read_po_files, read_po_lines, read_procurement, read_saved_views


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed columns of every warehouse line."""
    return procurement_features(read_procurement(spark, tables_dir))


def _context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed lines of the dashboard's default context (all four filter columns present)."""
    return default_context(features(spark, tables_dir))


def _dashboard_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines of the default context: the input of the dashboard charts."""
    return delivered(_context(spark, tables_dir))


def _notebook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines of the whole table: the input of the notebook reports."""
    return delivered(features(spark, tables_dir))


# Filter context of one saved view ------------------------------------------


def saved_view_filter(spark: SparkSession, tables_dir: str, view_id: int | None) -> filters.ViewFilter:
    """Selection of saved view ``view_id``, or of the view with the smallest id."""
    saved = read_saved_views(spark, tables_dir)
    return views.view_filter(saved, view_id if view_id is not None else views.first_view_id(saved))


def _view_features(spark: SparkSession, tables_dir: str, view: filters.ViewFilter) -> DataFrame:
    """Processed lines of one selection, its date range already applied to the raw timestamps."""
    raw = filters.raw_order_date_prefilter(read_procurement(spark, tables_dir), view)
    return procurement_features(raw)


def base_filter(spark: SparkSession, tables_dir: str, view_id: int | None = None) -> DataFrame:
    """Lines of a saved view's filter context (the first view when none is named)."""
    view = saved_view_filter(spark, tables_dir, view_id)
    return filters.base_filter(_view_features(spark, tables_dir, view), view)


def delivered_rows(spark: SparkSession, tables_dir: str, view_id: int | None = None) -> DataFrame:
    """A saved view's analysis set: its filter context, delivered lines only if it asks."""
    view = saved_view_filter(spark, tables_dir, view_id)
    return filters.analysis_set(_view_features(spark, tables_dir, view), view)


def export_filtered_rows(
    spark: SparkSession, tables_dir: str, view_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write a saved view's analysis set as CSV with a header; return the rows written."""
    rows = delivered_rows(spark, tables_dir, view_id)
    export_csv(rows, out_dir or new_work_dir(spark, "export"))
    return rows


# Dashboard -------------------------------------------------------------------


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable supplier, category and status values of the dashboard filters."""
    return filters.filter_options(read_procurement(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest order date, the default range of the date filter."""
    return filters.date_bounds(features(spark, tables_dir))


def kpi_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs of the default context: spend, savings, lead time, compliance, delivered and defect rates."""
    return kpis.kpi_headline(_context(spark, tables_dir))


def top_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest suppliers by average lead time, as the dashboard charts them."""
    return suppliers.top_lead_time(_dashboard_rows(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and savings per order month on the dashboard's delivered lines."""
    return kpis.monthly_trend(_dashboard_rows(spark, tables_dir))


def suppliers_to_investigate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten suppliers with the highest rounded lead time, with orders, spend, compliance and defects."""
    return suppliers.suppliers_to_investigate(_dashboard_rows(spark, tables_dir))


def worst_supplier_insight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one supplier the dashboard names as slowest, with its lead time and order count."""
    return suppliers.worst_supplier_insight(_dashboard_rows(spark, tables_dir))


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per item category on the dashboard's delivered lines."""
    return kpis.spend_by_category(_dashboard_rows(spark, tables_dir))


def monthly_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, lead time, compliance and defect rate per order month on the dashboard's delivered lines."""
    return kpis.monthly_quality_trend(_dashboard_rows(spark, tables_dir))


def supplier_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per supplier and category, with each category's share of the supplier's spend."""
    return kpis.supplier_category_spend(_dashboard_rows(spark, tables_dir))


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality figures of the default context: rows, missing rate, duplicate ids, rows with gaps."""
    return quality.dq_summary(_context(spark, tables_dir))


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing percent per column of the default context, columns with any gap only."""
    return quality.missing_by_column(_context(spark, tables_dir))


# Notebook --------------------------------------------------------------------


def procurement_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed columns of every warehouse line."""
    return features(spark, tables_dir)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the processed warehouse table."""
    return quality.row_count(features(spark, tables_dir))


def notebook_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing percent per column, rows with gaps and duplicate-id percent of the whole table."""
    return quality.notebook_data_quality(features(spark, tables_dir))


def top_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten suppliers with the largest delivered spend."""
    return suppliers.top_spend(_notebook_rows(spark, tables_dir))


def top_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten suppliers with the largest negotiated savings on delivered lines."""
    return suppliers.top_savings(_notebook_rows(spark, tables_dir))


def worst_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest suppliers on delivered lines, with their distinct order counts."""
    return suppliers.worst_lead(_notebook_rows(spark, tables_dir))


def supplier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead time and compliance rate of suppliers with at least five delivered orders."""
    return suppliers.supplier_metrics(_notebook_rows(spark, tables_dir))


def lead_compliance_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation across suppliers between average lead time and compliance rate."""
    return suppliers.lead_compliance_corr(_notebook_rows(spark, tables_dir))


def category_savings_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings over list spend per item category on delivered lines."""
    return suppliers.category_savings_rate(_notebook_rows(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, spend, savings, lead time, compliance and defect rate of every supplier."""
    return suppliers.supplier_scorecard(_notebook_rows(spark, tables_dir))


def worst_lead_min5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slowest supplier among those with at least five delivered orders."""
    return suppliers.worst_lead_min5(_notebook_rows(spark, tables_dir))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-spend supplier, slowest supplier with five or more orders, best savings-rate category."""
    return suppliers.executive_summary(_notebook_rows(spark, tables_dir))


def executive_summary_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same findings read off the rounded scorecard, without an order minimum."""
    return suppliers.executive_summary_scorecard(_notebook_rows(spark, tables_dir))


def supplier_orders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact delivered spend and an approximate distinct order count per supplier."""
    return suppliers.supplier_orders_approx(_notebook_rows(spark, tables_dir))


def pareto_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers by delivered spend with their share and cumulative share (80/20 analysis)."""
    return pareto.pareto(_notebook_rows(spark, tables_dir))


def pareto_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading suppliers that together reach 80 percent of delivered spend."""
    return pareto.pareto_cut(pareto_table(spark, tables_dir))


def pareto_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers in total, suppliers covering 80 percent of spend, and the spend they cover."""
    return pareto.pareto_summary(pareto_table(spark, tables_dir))


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, spend and cumulative share of the twenty largest suppliers."""
    return pareto.pareto_curve(pareto_table(spark, tables_dir))


# Warehouse SQL reports -------------------------------------------------------


def spend_savings_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, savings and savings rate per order month, supplier and category over all lines."""
    return warehouse.spend_savings_monthly(read_procurement(spark, tables_dir))


def lead_time_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median lead time per supplier, negative lead times included."""
    return warehouse.lead_time_sql(read_procurement(spark, tables_dir))


def lead_time_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median lead time per supplier over a moving year, with the median of the year before."""
    return warehouse.lead_time_rolling(read_procurement(spark, tables_dir))


def spend_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, savings and orders by month, supplier and category, with all subtotals."""
    return warehouse.spend_subtotals(read_procurement(spark, tables_dir))


def lead_time_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and approximate median lead time per supplier, for very many suppliers."""
    return warehouse.lead_time_median_approx(read_procurement(spark, tables_dir))


def compliance_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, compliance and mean defect rate per supplier over delivered lines with both dates."""
    return warehouse.compliance_defects(features(spark, tables_dir))


def supplier_rank_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month, suppliers in the top ten by spend or savings, with both ranks."""
    return warehouse.supplier_rank_monthly(read_procurement(spark, tables_dir))


def dq_summary_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, duplicate-id rate and four missing rates of the raw warehouse table."""
    return quality.dq_summary_sql(read_procurement(spark, tables_dir))


def duplicate_po_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-order ids on more than one line, with line counts and distinct rows."""
    return quality.duplicate_po_ids(read_procurement(spark, tables_dir))


def duplicate_rate_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse quality row with an approximate duplicate-id rate."""
    return quality.duplicate_rate_approx(read_procurement(spark, tables_dir))


# Every saved view in one run -------------------------------------------------


def saved_view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs and row counts of every saved view."""
    return views.saved_view_kpis(features(spark, tables_dir), read_saved_views(spark, tables_dir))


def saved_view_top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved view's ten largest-spend and ten slowest suppliers."""
    return views.saved_view_top_suppliers(features(spark, tables_dir), read_saved_views(spark, tables_dir))


def saved_view_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and savings per month for every saved view."""
    return views.saved_view_monthly_trend(features(spark, tables_dir), read_saved_views(spark, tables_dir))


def saved_view_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier scorecard of every saved view."""
    return views.saved_view_scorecard(features(spark, tables_dir), read_saved_views(spark, tables_dir))


def saved_view_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality figures of every saved view's filter context."""
    return views.saved_view_data_quality(features(spark, tables_dir), read_saved_views(spark, tables_dir))


def saved_view_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every non-empty view's analysis set to ``<out_dir>/view_id=<id>/``; rows written per view."""
    return views.export_views(
        features(spark, tables_dir), read_saved_views(spark, tables_dir), out_dir or new_work_dir(spark, "exports")
    )


# Supplier follow-up ---------------------------------------------------------


def core_supplier_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suppliers that make up 80 percent of spend, month by month."""
    rows = _notebook_rows(spark, tables_dir)
    return suppliers.monthly_monitoring(rows, pareto.pareto_cut(pareto_table(spark, tables_dir)))


def lead_time_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier's lead time by item category, against what others need for the same."""
    return suppliers.lead_time_drivers(_notebook_rows(spark, tables_dir))


def supplier_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of every supplier name in the warehouse and the received lines."""
    received = ingest.read_raw_lines(read_po_lines(spark, tables_dir), read_po_files(spark, tables_dir))
    return spellings.supplier_spellings(read_procurement(spark, tables_dir).select("Supplier").unionByName(received.select("Supplier")))
