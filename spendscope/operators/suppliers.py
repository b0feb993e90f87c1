"""Supplier and category reports: top-k charts, scorecard, investigation table,
correlation and executive summaries.

Every report starts from one per-supplier aggregation (``supplier_stats``).
Catalyst drops the aggregates a report does not select, and a report that
reads the same statistics twice (the executive summaries) reuses the one
shuffle.  Top-k selections compile to ``TakeOrderedAndProject``: each task
keeps its own best k rows and only those reach the final merge.

A caller running several of these reports on the same lines can compute
``supplier_stats`` once, persist it and pass it as ``stats``.

Ties: the reports break ties on the supplier (or category) name so results
are deterministic; which of several tied groups is kept is otherwise open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import nan_to_null, pct, percent_true, safe_divide, sum_or_zero

SUPPLIER = "Supplier"


def supplier_stats(analysis: DataFrame, key: str = SUPPLIER) -> DataFrame:
    """Per non-null supplier: lines, distinct orders, spend, savings, lead time, compliance, defects.

    The distinct order count is planned by Spark as a two-level aggregate
    keyed first by (supplier, PO_ID), which spreads a dominant supplier's
    lines over all partitions before the per-supplier merge.
    """
    return (
        analysis.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("PO_ID").alias("orders"),
            sum_or_zero(F.col("Total_Spend")).alias("total_spend"),
            sum_or_zero(F.col("Savings")).alias("total_savings"),
            F.avg("Lead_Time_Days").alias("avg_lead"),
            F.avg(F.col("Is_Compliant").cast("double")).alias("compliance_rate"),
            percent_true(F.col("Is_Compliant")).alias("compliance_pct"),
            F.avg("Defect_Rate").alias("defect_mean"),
        )
    )


def _stats(analysis: DataFrame, stats: DataFrame | None) -> DataFrame:
    """Precomputed ``supplier_stats`` when given (to share one aggregation), else computed."""
    return stats if stats is not None else supplier_stats(analysis)


def _top(df: DataFrame, metric: str, n: int, key: str = SUPPLIER) -> DataFrame:
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc()).limit(n)


def top_spend(analysis: DataFrame, n: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The n suppliers with the largest spend."""
    stats = _stats(analysis, stats).select(SUPPLIER, "total_spend")
    return _top(stats, "total_spend", n)


def top_savings(analysis: DataFrame, n: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The n suppliers with the largest negotiated savings (may be negative)."""
    stats = _stats(analysis, stats).select(SUPPLIER, "total_savings")
    return _top(stats, "total_savings", n)


def top_lead_time(analysis: DataFrame, n: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The n suppliers with the longest unrounded average lead time, as charted."""
    stats = _stats(analysis, stats).select(SUPPLIER, F.col("avg_lead").alias("avg_lead_time"))
    return _top(stats, "avg_lead_time", n)


def worst_lead(analysis: DataFrame, n: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The n suppliers with the longest average lead time, rounded after the cut, with order counts."""
    stats = _stats(analysis, stats).select(SUPPLIER, "avg_lead", "orders")
    top = _top(stats, "avg_lead", n)
    return top.select(SUPPLIER, F.round("avg_lead", 1).alias("avg_lead_time"), "orders")


def investigation_table(analysis: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per supplier, the rounded figures of the dashboard's investigation table.

    Percentages are scaled before rounding; rounding is half away from zero.
    """
    stats = _stats(analysis, stats)
    return stats.select(
        SUPPLIER,
        F.round("avg_lead", 1).alias("avg_lead_time"),
        "orders",
        F.round("total_spend", 0).alias("spend"),
        F.round("compliance_pct", 1).alias("compliance_pct"),
        F.round(pct(F.col("defect_mean")), 2).alias("defect_pct"),
    )


def suppliers_to_investigate(analysis: DataFrame, n: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The n suppliers with the highest rounded average lead time, ranked on the rounded value."""
    return _top(investigation_table(analysis, stats), "avg_lead_time", n)


def worst_supplier_insight(analysis: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The one supplier named as slowest: highest rounded lead time, with its order count."""
    table = investigation_table(analysis, stats).select(SUPPLIER, "avg_lead_time", "orders")
    return _top(table, "avg_lead_time", 1)


def supplier_metrics(analysis: DataFrame, min_orders: int = 5, stats: DataFrame | None = None) -> DataFrame:
    """Suppliers with at least ``min_orders`` distinct orders: lead time and compliance rate."""
    stats = _stats(analysis, stats)
    return stats.filter(F.col("orders") >= min_orders).select(
        SUPPLIER,
        F.col("avg_lead").alias("avg_lead_time"),
        "compliance_rate",
        "orders",
        pct(F.col("compliance_rate")).alias("compliance_rate_pct"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-null.

    NULL with fewer than two pairs or a constant variable (Spark's own
    ``corr`` raises on a zero variance under ANSI mode); clamped to [-1, 1]
    against rounding error.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    var_x, var_y = F.var_pop(xs), F.var_pop(ys)
    # Merged partial variances of a constant can be slightly above 0, so the values themselves are compared.
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    ok = (F.count_if(both) >= 2) & varies & (var_x > 0) & (var_y > 0)
    r = safe_divide(F.covar_pop(xs, ys), F.sqrt(var_x * var_y))
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def lead_compliance_corr(analysis: DataFrame, min_orders: int = 5, stats: DataFrame | None = None) -> DataFrame:
    """Correlation across suppliers between average lead time and compliance rate."""
    metrics = supplier_metrics(analysis, min_orders, stats)
    return metrics.agg(pearson(F.col("avg_lead_time"), F.col("compliance_rate")).alias("corr"))


def category_savings_rate(analysis: DataFrame) -> DataFrame:
    """Per category: savings, list spend and their ratio (a ratio of sums)."""
    agg = (
        analysis.filter(F.col("Item_Category").isNotNull())
        .groupBy("Item_Category")
        .agg(
            sum_or_zero(F.col("Savings")).alias("savings"),
            sum_or_zero(F.col("List_Spend")).alias("list_spend"),
        )
    )
    return agg.select(
        "Item_Category",
        "savings",
        "list_spend",
        safe_divide(F.col("savings"), F.col("list_spend")).alias("savings_rate"),
    ).orderBy(F.col("savings_rate").desc_nulls_last(), F.col("Item_Category"))


def supplier_scorecard(analysis: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Every supplier's orders, spend, savings, lead time, compliance and defect rate, by spend."""
    stats = _stats(analysis, stats)
    return stats.select(
        SUPPLIER,
        "orders",
        "total_spend",
        "total_savings",
        F.round("avg_lead", 1).alias("avg_lead_time"),
        F.round("compliance_pct", 1).alias("compliance_rate"),
        F.round(pct(F.col("defect_mean")), 2).alias("defect_rate"),
    ).orderBy(F.col("total_spend").desc(), F.col(SUPPLIER))


def worst_lead_min5(analysis: DataFrame, min_orders: int = 5, stats: DataFrame | None = None) -> DataFrame:
    """The slowest supplier among those with at least ``min_orders`` orders."""
    stats = _stats(analysis, stats).filter(
        (F.col("orders") >= min_orders) & F.col("avg_lead").isNotNull()
    )
    return _top(stats.select(SUPPLIER, "avg_lead", "orders"), "avg_lead", 1)


def _finding(df: DataFrame, metric: str, subject: str, value: Column, order: str) -> DataFrame:
    """One (metric, subject, value) row: the best candidate by ``order``, if any."""
    best = df.filter(F.col(order).isNotNull()).orderBy(F.col(order).desc(), F.col(subject)).limit(1)
    return best.select(
        F.lit(metric).alias("metric"),
        F.col(subject).alias("subject"),
        value.cast("double").alias("value"),
    )


def best_category(analysis: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """The category with the best savings rate, value in percent (``rates`` may be precomputed)."""
    rates = category_savings_rate(analysis) if rates is None else rates
    return _finding(
        rates, "best_savings_rate_category", "Item_Category", pct(F.col("savings_rate")), "savings_rate"
    )


def executive_summary(
    analysis: DataFrame, min_orders: int = 5, stats: DataFrame | None = None, rates: DataFrame | None = None
) -> DataFrame:
    """Highest-spend supplier, slowest supplier with enough orders, best savings-rate category."""
    stats = _stats(analysis, stats)
    spend = _finding(stats, "highest_spend_supplier", SUPPLIER, F.col("total_spend"), "total_spend")
    eligible = stats.filter(F.col("orders") >= min_orders)
    lead = _finding(eligible, "worst_lead_supplier", SUPPLIER, F.col("avg_lead"), "avg_lead")
    return spend.unionByName(lead).unionByName(best_category(analysis, rates))


def executive_summary_scorecard(
    analysis: DataFrame, stats: DataFrame | None = None, rates: DataFrame | None = None
) -> DataFrame:
    """The same findings read off the scorecard: the slowest supplier on rounded lead time, no order minimum."""
    card = supplier_scorecard(analysis, stats)
    spend = _finding(card, "highest_spend_supplier", SUPPLIER, F.col("total_spend"), "total_spend")
    lead = _finding(card, "worst_lead_supplier", SUPPLIER, F.col("avg_lead_time"), "avg_lead_time")
    return spend.unionByName(lead).unionByName(best_category(analysis, rates))


# Relative standard deviation of the approximate distinct order count.
ORDERS_RSD = 0.01


def supplier_orders_approx(analysis: DataFrame, rsd: float = ORDERS_RSD) -> DataFrame:
    """Per supplier: exact spend and a HyperLogLog++ estimate of its distinct orders.

    The sketch has a fixed size per supplier, so no (supplier, PO_ID)
    expansion is shuffled; at small counts it is exact.
    """
    return (
        analysis.filter(F.col(SUPPLIER).isNotNull())
        .groupBy(SUPPLIER)
        .agg(
            sum_or_zero(F.col("Total_Spend")).alias("total_spend"),
            F.approx_count_distinct("PO_ID", rsd).alias("approx_orders"),
        )
        .orderBy(F.col("total_spend").desc(), SUPPLIER)
    )


# Base-2 logarithm of the number of buckets in a stored sketch: a standard error of about 0.8 %.
SKETCH_SIZE = 14


def order_sketches(lines: DataFrame) -> DataFrame:
    """A sketch of the distinct orders that each supplier delivered; sketches of several drops can be put together."""
    rows = lines.filter(F.col(SUPPLIER).isNotNull() & F.col("PO_ID").isNotNull())
    return rows.groupBy(SUPPLIER).agg(F.hll_sketch_agg("PO_ID", SKETCH_SIZE).alias("orders"))


def orders_from_sketches(sketches: DataFrame) -> DataFrame:
    """About how many distinct orders each supplier delivered in all drops together."""
    return sketches.groupBy(SUPPLIER).agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"))


def lead_time_drivers(analysis: DataFrame) -> DataFrame:
    """Per supplier and category: mean lead time, and that of all other suppliers' lines of the category.

    Lines are summed once per supplier and category; the totals of categories
    and suppliers come from those sums.
    """
    rows = analysis.filter(F.col(SUPPLIER).isNotNull() & F.col("Item_Category").isNotNull() & F.col("Lead_Time_Days").isNotNull())
    own = rows.groupBy(SUPPLIER, "Item_Category").agg(F.count("*").alias("lines"), F.sum("Lead_Time_Days").alias("days"))
    category = own.groupBy("Item_Category").agg(F.sum("lines").alias("all_lines"), F.sum("days").alias("all_days"))
    supplier = own.groupBy(SUPPLIER).agg((F.sum("days") / F.sum("lines")).alias("supplier_avg_lead_time"))
    mean = F.col("days") / F.col("lines")
    others = safe_divide((F.col("all_days") - F.col("days")).cast("double"), (F.col("all_lines") - F.col("lines")).cast("double"))
    return own.join(category, "Item_Category").join(supplier, SUPPLIER).select(
        SUPPLIER,
        "Item_Category",
        "lines",
        mean.alias("avg_lead_time"),
        others.alias("others_avg_lead_time"),
        (mean - others).alias("gap_days"),
        "supplier_avg_lead_time",
    )


def monthly_monitoring(analysis: DataFrame, chosen: DataFrame) -> DataFrame:
    """Orders, spend, lead time, compliance and defects of the ``chosen`` suppliers in each order month."""
    rows = analysis.filter(F.col("Order_Date").isNotNull()).join(chosen.select(SUPPLIER), SUPPLIER, "left_semi")
    return rows.groupBy(SUPPLIER, F.trunc("Order_Date", "MM").alias("month")).agg(
        F.count_distinct("PO_ID").alias("orders"),
        sum_or_zero(F.col("Total_Spend")).alias("total_spend"),
        F.avg("Lead_Time_Days").alias("avg_lead_time"),
        percent_true(F.col("Is_Compliant")).alias("compliance_pct"),
        pct(F.avg("Defect_Rate")).alias("defect_pct"),
    )


def consolidated_scorecard(analysis: DataFrame, spellings: DataFrame) -> DataFrame:
    """The unrounded scorecard of every supplier, its spellings taken together.

    ``spellings`` names the ``supplier_key`` and ``preferred`` spelling of each
    ``Supplier`` text; lines without a supplier are left out.  Figures are added up
    for each spelling before spellings are joined, so the lines of a large supplier
    never meet in one task.  Orders are the sum over spellings, less what an order
    found under several spellings of one supplier counts too often.
    """
    lines = analysis.filter(F.col(SUPPLIER).isNotNull())
    keys = spellings.select(SUPPLIER, "supplier_key", "preferred")
    ids = lines.filter(F.col("PO_ID").isNotNull()).select(SUPPLIER, "PO_ID").distinct()
    repeated = ids.groupBy("PO_ID").agg(F.count("*").alias("n")).filter("n > 1")
    again = ids.join(repeated, "PO_ID", "left_semi").join(keys, SUPPLIER).groupBy("supplier_key", "PO_ID").agg((F.count("*") - 1).alias("n"))
    again = again.groupBy("supplier_key").agg(F.sum("n").alias("again"))
    sums = lines.groupBy(SUPPLIER).agg(
        F.sum("Total_Spend").alias("spend"),
        F.sum("Savings").alias("savings"),
        F.sum("Lead_Time_Days").alias("days"),
        F.count("Lead_Time_Days").alias("deliveries"),
        F.count_if("Is_Compliant").alias("compliant"),
        F.count("Is_Compliant").alias("judged"),
        F.sum("Defect_Rate").alias("defects"),
        F.count("Defect_Rate").alias("inspected"),
    )
    orders = ids.groupBy(SUPPLIER).agg(F.count("*").alias("ids"))
    merged = sums.join(orders, SUPPLIER, "left").join(keys, SUPPLIER).groupBy("supplier_key").agg(
        F.max("preferred").alias(SUPPLIER),
        F.count("*").alias("spellings"),
        F.coalesce(F.sum("ids"), F.lit(0)).alias("ids"),
        nan_to_null(sum_or_zero(F.col("spend"))).alias("total_spend"),
        nan_to_null(sum_or_zero(F.col("savings"))).alias("total_savings"),
        safe_divide(F.sum("days").cast("double"), F.sum("deliveries")).alias("avg_lead_time"),
        safe_divide(F.sum("compliant") * 100.0, F.sum("judged")).alias("compliance_rate"),
        pct(safe_divide(F.sum("defects"), F.sum("inspected"))).alias("defect_rate"),
    )
    distinct = (F.col("ids") - F.coalesce("again", F.lit(0))).alias("orders")
    figures = ["total_spend", "total_savings", "avg_lead_time", "compliance_rate", "defect_rate"]
    return merged.join(again, "supplier_key", "left").select("supplier_key", SUPPLIER, "spellings", distinct, *figures)
