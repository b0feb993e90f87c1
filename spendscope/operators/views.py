"""Reports for every saved dashboard view in one run.

A line belongs to each view whose selection it passes, so per-view figures
are a join of lines with views on the filter predicate, followed by sums that
each task begins on its own lines.  Views with short selection lists are
broadcast behind a check of their number and size, in several chunks where
there are many.  A long list (a view of a million suppliers, say) is never
broadcast nor looked through for each line: an index from value to views finds
the view by an equality join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import safe_divide
from spendscope.operators.features import default_context
from spendscope.operators.filters import ViewFilter, view_condition
from spendscope.operators.kpis import is_delivered_row
from spendscope.schema import PROCESSED_COLUMNS
from spendscope.sources.csv_files import csv_writer

# Largest number of views, and of selected values over all their lists,
# broadcast in one join.
MAX_BROADCAST_VIEWS = 10_000
MAX_BROADCAST_VALUES = 1_000_000
# Longest selection list that is looked through for each line.
MAX_LISTED_VALUES = 1_000
# Files that one task of an export writes at the same time.
MAX_OPEN_EXPORTS = 100

# The selection lists of a view and the columns they select on.
_LISTS = {"suppliers": "Supplier", "categories": "Item_Category", "statuses": "Order_Status"}

_VIEW_COLS = ["view_id", "suppliers", "categories", "statuses", "start_date", "end_date", "delivered_only"]


def view_filter(views: DataFrame, view_id: int) -> ViewFilter:
    """The selection of one saved view, read as query parameters."""
    rows = views.filter(F.col("view_id") == view_id).select(*_VIEW_COLS).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"saved view {view_id} not found")
    r = rows[0]
    return ViewFilter(
        suppliers=r["suppliers"],
        categories=r["categories"],
        statuses=r["statuses"],
        start_date=r["start_date"],
        end_date=r["end_date"],
        delivered_only=bool(r["delivered_only"]),
    )


def first_view_id(views: DataFrame) -> int:
    """The smallest saved view id (the default view of single-view jobs)."""
    value = views.agg(F.min("view_id")).first()[0]
    if value is None:
        raise ValueError("no saved views")
    return int(value)


def _view_chunks(views: DataFrame) -> list[DataFrame]:
    """Split the views into broadcast chunks of bounded rows and bounded selected values.

    The bound is checked on the data (one small aggregate): when either
    the view count or the total length of the selection lists is over its
    limit, views are spread over enough hash chunks to bring each chunk
    near the limits.
    """
    views = views.select(*_VIEW_COLS)
    values = sum(F.coalesce(F.size(c), F.lit(0)) for c in ("suppliers", "categories", "statuses"))
    stats = views.agg(F.count("*").alias("n"), F.coalesce(F.sum(values), F.lit(0)).alias("v")).first()
    k = max(math.ceil(stats["n"] / MAX_BROADCAST_VIEWS), math.ceil(stats["v"] / MAX_BROADCAST_VALUES), 1)
    if k == 1:
        return [views]
    keyed = views.withColumn("_chunk", F.pmod(F.xxhash64("view_id"), F.lit(k)))
    return [keyed.filter(F.col("_chunk") == i).drop("_chunk") for i in range(k)]


def _match_broadcast(lines: DataFrame, views: DataFrame, same_view: Column | None = None) -> DataFrame:
    """Pairs (line, view) found by the filter predicate, with the views broadcast in chunks of bounded size."""
    selected = view_condition("l.", "v.") if same_view is None else same_view & view_condition("l.", "v.")
    parts = [
        lines.alias("l").join(F.broadcast(chunk.alias("v")), selected).select("l.*", "v.view_id", "v.delivered_only")
        for chunk in _view_chunks(views)
    ]
    return reduce(DataFrame.unionByName, parts)


def _match_long_lists(lines: DataFrame, views: DataFrame, long_lists: list[str]) -> DataFrame:
    """Pairs (line, view) for views whose ``long_lists`` are long: equality joins on their values, then the rest of the predicate."""

    def index(name: str) -> DataFrame:
        return views.select(F.col("view_id").alias("_view"), F.explode(name).alias(_LISTS[name])).distinct()

    found = lines.join(index(long_lists[0]), _LISTS[long_lists[0]])
    for name in long_lists[1:]:
        found = found.join(index(name), ["_view", _LISTS[name]], "left_semi")
    rest = views.withColumns({name: F.lit(None).cast("array<string>") for name in long_lists})
    matched = _match_broadcast(found, rest, F.col("l._view") == F.col("v.view_id"))
    return matched.select(*lines.columns, "view_id", "delivered_only")


def match_views(lines: DataFrame, views: DataFrame) -> DataFrame:
    """Pairs (line, view) for every view whose selection the line passes.

    Adds ``view_id`` and ``delivered_only`` of the view to each line.
    """
    too_long = [F.when(F.size(name) > MAX_LISTED_VALUES, F.lit(name)) for name in _LISTS]
    views = views.select(*_VIEW_COLS, F.concat_ws(",", *too_long).alias("_long"))
    # The lists that are long in some view: seven combinations at most.
    combinations = {row["_long"] for row in views.filter("_long != ''").select("_long").distinct().collect()}
    parts = [_match_broadcast(lines, views.filter("_long = ''"))]
    parts += [_match_long_lists(lines, views.filter(F.col("_long") == names), names.split(",")) for names in sorted(combinations)]
    return reduce(DataFrame.unionByName, parts)


def _stat_aggs(scope: Column) -> list[Column]:
    """Additive statistics of the rows in ``scope`` (sums and counts)."""

    def w(c: str) -> Column:
        return F.when(scope, F.col(c))

    return [
        F.count_if(scope).alias("n"),
        F.sum(w("Total_Spend")).alias("spend"),
        F.sum(w("Savings")).alias("savings"),
        F.sum(w("Lead_Time_Days").cast("double")).alias("lead_sum"),
        F.count(w("Lead_Time_Days")).alias("lead_n"),
        F.count_if(scope & F.col("Is_Compliant")).alias("compliant"),
        F.sum(w("Defect_Rate")).alias("defect_sum"),
        F.count(w("Defect_Rate")).alias("defect_n"),
        F.count(w("PO_ID")).alias("id_n"),
    ]


def _in_analysis() -> Column:
    """Whether a line paired with a view is in that view's analysis set: delivered lines or all, per the view."""
    return ~F.col("delivered_only") | is_delivered_row()


def _view_totals(features: DataFrame, views: DataFrame, *keys: Column) -> DataFrame:
    """Statistics per view (and key), straight from its lines: each task sends one row per view and key."""
    return (
        match_views(default_context(features), views)
        .groupBy("view_id", *keys)
        .agg(F.count("*").alias("n_base"), F.count_if(F.col("Is_Delivered")).alias("flag_n"), *_stat_aggs(_in_analysis()))
    )


def _lines_of_repeated_ids(context: DataFrame) -> DataFrame:
    """Lines whose PO_ID is on two lines or more; only these can repeat inside a view."""
    ids = context.filter(F.col("PO_ID").isNotNull()).groupBy("PO_ID").count().filter(F.col("count") > 1).select("PO_ID")
    return context.join(ids, "PO_ID", "left_semi")


def saved_view_kpis(features: DataFrame, views: DataFrame) -> DataFrame:
    """Headline KPIs and base / analysis row counts for every saved view."""
    per_view = _view_totals(features, views)
    all_views = views.select("view_id").join(per_view, "view_id", "left")
    zero = F.lit(0)
    n_base = F.coalesce(F.col("n_base"), zero).cast("long")
    n_an = F.coalesce(F.col("n"), zero).cast("long")
    return all_views.select(
        "view_id",
        n_base.alias("n_base"),
        n_an.alias("n_analysis"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.col("savings"), F.lit(0.0)).alias("total_savings"),
        safe_divide(F.col("lead_sum"), F.col("lead_n").cast("double")).alias("avg_lead_time"),
        (safe_divide(F.col("compliant").cast("double"), n_an.cast("double")) * 100.0).alias("compliance_pct"),
        (safe_divide(F.col("flag_n").cast("double"), n_base.cast("double")) * 100.0).alias("delivered_pct"),
        (safe_divide(F.col("defect_sum"), F.col("defect_n").cast("double")) * 100.0).alias("defect_pct"),
    ).orderBy("view_id")


def saved_view_top_suppliers(features: DataFrame, views: DataFrame, n: int = 10) -> DataFrame:
    """Per view, its n suppliers with the largest spend and with the longest average lead time.

    Both rankings come from one per-(view, supplier) aggregation, stacked
    as (view, metric) rows; ``row_number() <= n`` per (view, metric) lets
    Spark keep each task's own best n before the shuffle, so a view never
    gathers all of its suppliers in one task.
    """
    per_supplier = _view_totals(features, views, F.col("Supplier")).filter(F.col("n") > 0)
    spend = F.coalesce(F.col("spend"), F.lit(0.0))
    lead = safe_divide(F.col("lead_sum"), F.col("lead_n").cast("double"))
    stacked = per_supplier.select(
        "view_id",
        "Supplier",
        F.explode(
            F.array(
                F.struct(F.lit("spend").alias("metric"), spend.alias("value")),
                F.struct(F.lit("lead_time").alias("metric"), lead.alias("value")),
            )
        ).alias("m"),
    ).select("view_id", "m.metric", "Supplier", "m.value")
    w = Window.partitionBy("view_id", "metric").orderBy(F.col("value").desc_nulls_last(), F.col("Supplier"))
    top = stacked.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
    return top.orderBy("view_id", "metric", F.col("value").desc_nulls_last(), "Supplier")


def saved_view_scorecard(features: DataFrame, views: DataFrame) -> DataFrame:
    """Per view and supplier of its analysis set: orders, spend, savings, lead time, compliance, defects.

    The supplier scorecard of every view in one run, rounded as the
    scorecard is.  Distinct orders are the lines with an id minus the repeats of ids inside
    the (view, supplier); only ids on two or more lines anywhere can repeat,
    so only their lines are carried at id level through the join with the views.
    """
    per_supplier = _view_totals(features, views, F.col("Supplier")).filter(F.col("n") > 0)
    repeats = (
        match_views(_lines_of_repeated_ids(default_context(features)), views)
        .filter(_in_analysis())
        .groupBy("view_id", "Supplier", "PO_ID")
        .count()
        .groupBy("view_id", "Supplier")
        .agg(F.sum(F.col("count") - 1).alias("id_repeats"))
    )
    card = per_supplier.join(repeats, ["view_id", "Supplier"], "left")

    def mean(total: str, count: str) -> Column:
        return safe_divide(F.col(total), F.col(count).cast("double"))

    return card.select(
        "view_id",
        "Supplier",
        (F.col("id_n") - F.coalesce(F.col("id_repeats"), F.lit(0))).cast("long").alias("orders"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.col("savings"), F.lit(0.0)).alias("total_savings"),
        F.round(mean("lead_sum", "lead_n"), 1).alias("avg_lead_time"),
        F.round(safe_divide(F.col("compliant") * 100.0, F.col("n").cast("double")), 1).alias("compliance_rate"),
        F.round(mean("defect_sum", "defect_n") * 100.0, 2).alias("defect_rate"),
    ).orderBy("view_id", F.col("total_spend").desc(), "Supplier")


def saved_view_monthly_trend(features: DataFrame, views: DataFrame) -> DataFrame:
    """Per view and order month, spend and savings of its analysis set."""
    return (
        _view_totals(features, views, F.trunc("Order_Date", "MM").alias("month"))
        .filter(F.col("n") > 0)
        .select(
            "view_id",
            "month",
            F.coalesce("spend", F.lit(0.0)).alias("total_spend"),
            F.coalesce("savings", F.lit(0.0)).alias("total_savings"),
        )
        .orderBy("view_id", "month")
    )


def saved_view_data_quality(features: DataFrame, views: DataFrame, columns: list[str] = PROCESSED_COLUMNS) -> DataFrame:
    """Dashboard data-quality figures of every view's filter context.

    A view's repeated PO_IDs are its rows minus its
    distinct ids (NULL counting as one id); only ids that occur on two or
    more lines anywhere can repeat inside a view, so only their lines are
    carried at PO_ID level through the join with the views.
    """
    null_cells = F.lit(0)
    any_null = F.lit(False)
    for c in columns:
        null_cells = null_cells + F.col(c).isNull().cast("int")
        any_null = any_null | F.col(c).isNull()
    context = default_context(features)
    counted = context.select(*_LISTS.values(), "Order_Date", "PO_ID", null_cells.alias("_null_cells"), any_null.alias("_any_null"))
    per_view = (
        match_views(counted, views)
        .groupBy("view_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum("_null_cells").alias("null_cells"),
            F.count_if("_any_null").alias("rows_with_null"),
            F.count_if(F.col("PO_ID").isNull()).alias("null_ids"),
        )
    )
    repeats = (
        match_views(_lines_of_repeated_ids(context), views)
        .groupBy("view_id", "PO_ID")
        .count()
        .groupBy("view_id")
        .agg(F.sum(F.col("count") - 1).alias("id_repeats"))
    )
    all_views = views.select("view_id").join(per_view, "view_id", "left").join(repeats, "view_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    null_repeats = F.greatest(F.coalesce(F.col("null_ids"), F.lit(0)) - 1, F.lit(0))
    repeated = F.coalesce(F.col("id_repeats"), F.lit(0)) + null_repeats

    def pct0(num: Column, den: Column) -> Column:
        return F.coalesce(safe_divide(num.cast("double"), den.cast("double")) * 100.0, F.lit(0.0))

    return all_views.select(
        "view_id",
        rows.alias("total_rows"),
        pct0(F.col("null_cells"), rows * len(columns)).alias("missing_pct_avg"),
        pct0(repeated, rows).alias("duplicate_pct"),
        pct0(F.col("rows_with_null"), rows).alias("rows_with_missing_pct"),
    ).orderBy("view_id")


def analysis_lines_of_views(features: DataFrame, views: DataFrame) -> DataFrame:
    """Every view's analysis-set lines, tagged with view_id (a line may appear for several views)."""
    return match_views(default_context(features), views).filter(_in_analysis()).select("view_id", *PROCESSED_COLUMNS)


def export_views(features: DataFrame, views: DataFrame, out_dir: str) -> DataFrame:
    """Write every view's analysis set as CSV with a header under ``out_dir/view_id=<id>/``.

    One write job covers all views (partitioned by view_id), so views with
    no rows get no folder.  Returns rows_written and written per view.

    A line is written once for every view that selects it, so the files are
    compressed (gzip, which CSV readers open as they are).  Each task keeps a file
    open for every view it meets, up to ``MAX_OPEN_EXPORTS``; only lines of further
    views are sorted by view first.
    """
    lines = analysis_lines_of_views(features, views)
    conf, option = lines.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(option)
    conf.set(option, MAX_OPEN_EXPORTS)
    try:
        csv_writer(lines).option("compression", "gzip").partitionBy("view_id").csv(out_dir)
    finally:
        conf.set(option, before)
    counts = saved_view_kpis(features, views).select("view_id", F.col("n_analysis").alias("rows_written"))
    return counts.select("view_id", "rows_written", (F.col("rows_written") > 0).alias("written"))
