"""Headline KPIs, monthly trend and category spend of the dashboard.

All of them are single aggregations: Spark computes partial aggregates in
every task and merges them after one small shuffle (or none, for the
one-row KPIs), so a supplier or month holding a large share of the lines
never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import pct, safe_divide, sum_or_zero


def is_delivered_row() -> Column:
    """Delivered rows: delivered status and a delivery date."""
    return F.col("Is_Delivered") & F.col("Delivery_Date").isNotNull()


def kpi_columns(in_analysis: Column) -> list[Column]:
    """The six headline KPIs over a base set, with ``in_analysis`` marking its analysis rows.

    Both populations come from one scan: the delivered rate is taken over
    the whole base set, the other figures over the analysis rows only.
    """
    a = in_analysis
    n_a = F.count_if(a)
    return [
        sum_or_zero(F.when(a, F.col("Total_Spend"))).alias("total_spend"),
        sum_or_zero(F.when(a, F.col("Savings"))).alias("total_savings"),
        F.avg(F.when(a, F.col("Lead_Time_Days"))).alias("avg_lead_time"),
        pct(safe_divide(F.count_if(a & F.col("Is_Compliant")).cast("double"), n_a.cast("double"))).alias(
            "compliance_pct"
        ),
        pct(F.avg(F.col("Is_Delivered").cast("double"))).alias("delivered_pct"),
        pct(F.avg(F.when(a, F.col("Defect_Rate")))).alias("defect_pct"),
    ]


def kpi_headline(base: DataFrame, delivered_only: bool = True) -> DataFrame:
    """One row of headline KPIs of a filter context ``base``, also when it is empty."""
    in_analysis = is_delivered_row() if delivered_only else F.lit(True)
    return base.agg(*kpi_columns(in_analysis))


def monthly_trend(analysis: DataFrame) -> DataFrame:
    """Spend and savings per order month (first day of the month), ascending."""
    month = F.trunc("Order_Date", "MM").alias("month")
    return (
        analysis.filter(F.col("Order_Date").isNotNull())
        .groupBy(month)
        .agg(
            sum_or_zero(F.col("Total_Spend")).alias("total_spend"),
            sum_or_zero(F.col("Savings")).alias("total_savings"),
        )
        .orderBy("month")
    )


def spend_by_category(analysis: DataFrame) -> DataFrame:
    """Total spend per item category, largest first."""
    return (
        analysis.groupBy("Item_Category")
        .agg(sum_or_zero(F.col("Total_Spend")).alias("total_spend"))
        .orderBy(F.col("total_spend").desc(), F.col("Item_Category").asc_nulls_last())
    )


def monthly_quality_trend(analysis: DataFrame) -> DataFrame:
    """Per order month: lines, average lead time, compliance % and mean defect %.

    The quality counterpart of the spend trend, so a drop in compliance or a
    rise in lead time can be dated.  One aggregation keyed by month.
    """
    month = F.trunc("Order_Date", "MM").alias("month")
    return (
        analysis.filter(F.col("Order_Date").isNotNull())
        .groupBy(month)
        .agg(
            F.count("*").alias("lines"),
            F.avg("Lead_Time_Days").alias("avg_lead_time"),
            pct(F.avg(F.col("Is_Compliant").cast("double"))).alias("compliance_pct"),
            pct(F.avg("Defect_Rate")).alias("defect_pct"),
        )
        .orderBy("month")
    )


def supplier_category_spend(analysis: DataFrame) -> DataFrame:
    """Spend per (supplier, category) and the category's share of the supplier's spend.

    The share window is partitioned by supplier over already aggregated
    (supplier, category) rows, so even a dominant supplier contributes only
    one row per category to it.
    """
    per_pair = (
        analysis.filter(F.col("Supplier").isNotNull() & F.col("Item_Category").isNotNull())
        .groupBy("Supplier", "Item_Category")
        .agg(sum_or_zero(F.col("Total_Spend")).alias("total_spend"))
    )
    supplier_total = F.sum("total_spend").over(Window.partitionBy("Supplier"))
    return per_pair.select(
        "Supplier",
        "Item_Category",
        "total_spend",
        safe_divide(F.col("total_spend"), supplier_total).alias("share_of_supplier"),
    ).orderBy("Supplier", F.col("total_spend").desc(), "Item_Category")
