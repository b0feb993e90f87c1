"""Reports over the typed warehouse lines as a SQL analyst states them.

Unlike the dashboard reports, these keep NULL group keys as groups of their
own, apply no status or context filter beyond their own WHERE clause, and
average negative lead times in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import pct, safe_divide
from spendscope.operators.running import rank_desc

# Relative error bound of the approximate median (1 / accuracy).
MEDIAN_ACCURACY = 10_000


def _month_of(ts: str) -> Column:
    return F.trunc(F.col(ts).cast("date"), "MM")


def _line_money(df: DataFrame) -> DataFrame:
    q, unit, neg = F.col("Quantity"), F.col("Unit_Price"), F.col("Negotiated_Price")
    return df.select(
        "PO_ID",
        _month_of("Order_Date").alias("month"),
        "Supplier",
        "Item_Category",
        (q * neg).alias("spend"),
        ((unit - neg) * q).alias("savings"),
        (q * unit).alias("list_spend"),
    )


def spend_savings_monthly(procurement: DataFrame) -> DataFrame:
    """Spend, savings and savings rate per (order month, supplier, category); NULLs are groups.

    The rate divides the two sums, each over the rows where its own product
    is defined, and is NULL on a zero or NULL denominator.
    """
    agg = (
        _line_money(procurement)
        .groupBy("month", "Supplier", "Item_Category")
        .agg(
            F.sum("spend").alias("total_spend"),
            F.sum("savings").alias("total_savings"),
            F.sum("list_spend").alias("list_spend"),
        )
    )
    return agg.select(
        "month",
        "Supplier",
        "Item_Category",
        "total_spend",
        "total_savings",
        safe_divide(F.col("total_savings"), F.col("list_spend")).alias("savings_rate"),
    ).orderBy(
        F.col("month").asc_nulls_last(),
        F.col("Supplier").asc_nulls_last(),
        F.col("Item_Category").asc_nulls_last(),
    )


def spend_subtotals(procurement: DataFrame) -> DataFrame:
    """Spend, savings and orders by month, supplier and category, with every subtotal and the grand total.

    ``level`` names the grouped columns, so a NULL month, supplier or category is
    told apart from a subtotal over all of them.  Orders are the lines with an id
    minus the repeats of ids; only lines whose id is on two lines or more can
    repeat, so only these are carried through all eight levels one by one.
    """
    keys = ["month", "Supplier", "Item_Category"]
    lines = _line_money(procurement)
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in keys]).alias("level")
    sums = lines.cube(*keys).agg(
        level,
        F.count("PO_ID").alias("ids"),
        F.sum("spend").alias("total_spend"),
        F.sum("savings").alias("total_savings"),
        F.sum("list_spend").alias("list_spend"),
    )
    ids = lines.filter(F.col("PO_ID").isNotNull()).groupBy("PO_ID").count().filter("count > 1")
    repeated = lines.select(*keys, "PO_ID").join(ids.select("PO_ID"), "PO_ID", "left_semi")
    repeats = repeated.cube(*keys).agg(level, (F.count("PO_ID") - F.count_distinct("PO_ID")).alias("repeats"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("level", *keys)]
    joined = sums.alias("s").join(repeats.alias("r"), same, "left").select("s.*", "r.repeats")
    return joined.select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"),
        *keys,
        (F.col("ids") - F.coalesce("repeats", F.lit(0))).alias("orders"),
        "total_spend",
        "total_savings",
        safe_divide(F.col("total_savings"), F.col("list_spend")).alias("savings_rate"),
    )


def delivered_with_dates(procurement: DataFrame) -> DataFrame:
    """Warehouse rows with status 'delivered' (any case, untrimmed) and both dates."""
    return procurement.filter(
        (F.lower(F.col("Order_Status")) == F.lit("delivered"))
        & F.col("Order_Date").isNotNull()
        & F.col("Delivery_Date").isNotNull()
    )


def _signed_lead(df: DataFrame) -> DataFrame:
    lead = F.date_diff(F.col("Delivery_Date").cast("date"), F.col("Order_Date").cast("date"))
    return delivered_with_dates(df).select("Supplier", _month_of("Order_Date").alias("month"), lead.alias("lead"))


def lead_time_sql(procurement: DataFrame) -> DataFrame:
    """Average and exact median lead time per supplier, negative lead times included.

    Lead times are whole days, so the exact median's per-group value counts
    stay small even for a supplier holding a large share of the lines.
    """
    return (
        _signed_lead(procurement)
        .groupBy("Supplier")
        .agg(
            F.avg("lead").alias("avg_lead_time_days"),
            F.median("lead").cast("double").alias("median_lead_time_days"),
        )
        .orderBy(F.col("avg_lead_time_days").desc_nulls_last(), F.col("Supplier").asc_nulls_last())
    )


def lead_time_rolling(procurement: DataFrame, months: int = 12) -> DataFrame:
    """Mean and exact median lead time per supplier over the ``months`` up to each of its order months.

    ``previous_median_days`` is the median over as many months before those.
    Lines are first counted per supplier, month and number of days; only
    these counts are carried to the later months that they belong to.
    """
    days = _signed_lead(procurement).groupBy("Supplier", "month", "lead").agg(F.count("*").alias("n"))
    later = days.withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(2 * months - 1))))
    now = F.col("after") < months
    in_period, before = F.when(now, F.col("lead")), F.when(~now, F.col("lead"))
    lines = F.sum(F.when(now, F.col("n")))
    periods = later.groupBy("Supplier", F.add_months("month", F.col("after")).alias("month")).agg(
        F.min("after").alias("nearest"),
        lines.alias("lines"),
        (F.sum(in_period * F.col("n")) / lines).alias("avg_lead_time_days"),
        F.percentile(in_period, 0.5, F.col("n")).alias("median_lead_time_days"),
        F.percentile(before, 0.5, F.col("n")).alias("previous_median_days"),
    )
    return periods.filter("nearest = 0").drop("nearest")


def lead_time_median_approx(procurement: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Average and approximate median lead time per supplier (bounded-memory quantile sketch)."""
    return (
        _signed_lead(procurement)
        .groupBy("Supplier")
        .agg(
            F.avg("lead").alias("avg_lead_time_days"),
            F.percentile_approx("lead", 0.5, accuracy).cast("double").alias("approx_median_lead_days"),
        )
        .orderBy(F.col("avg_lead_time_days").desc_nulls_last(), F.col("Supplier").asc_nulls_last())
    )


def compliance_defects(features: DataFrame) -> DataFrame:
    """Per supplier (NULL a group): lines, compliance % and mean defect % of delivered lines with both dates."""
    rows = features.filter(
        (F.lower(F.col("Order_Status")) == F.lit("delivered"))
        & F.col("Order_Date").isNotNull()
        & F.col("Delivery_Date").isNotNull()
    )
    return (
        rows.groupBy("Supplier")
        .agg(
            F.count("*").alias("lines"),
            pct(F.avg(F.col("Is_Compliant").cast("double"))).alias("compliance_pct"),
            pct(F.avg("Defect_Rate")).alias("defect_pct"),
        )
        .orderBy(F.col("Supplier").asc_nulls_last())
    )


def supplier_month_totals(procurement: DataFrame) -> DataFrame:
    """Spend and savings per (order month, supplier), NULLs as groups."""
    return (
        _line_money(procurement)
        .groupBy("month", "Supplier")
        .agg(F.sum("spend").alias("spend"), F.sum("savings").alias("savings"))
    )


def supplier_rank_monthly(procurement: DataFrame, n: int = 10) -> DataFrame:
    """Per order month, suppliers in the top ``n`` by spend or by savings, with both ranks.

    Ranks are SQL RANK (ties share a rank, so a month may list more than
    ``n``); NULL values rank after all others.  Both ranks are computed by
    ``rank_desc`` from per-(month, value) counts and a range-partitioned
    running total, so no month's groups are sorted in one task and no
    pairs of groups are formed, whatever the number of ties.
    """
    totals = supplier_month_totals(procurement)
    ranked = rank_desc(totals, "month", {"spend": "spend_rank", "savings": "savings_rank"})
    return ranked.filter((F.col("spend_rank") <= n) | (F.col("savings_rank") <= n)).select(
        "month", "Supplier", "spend", "savings", "spend_rank", "savings_rank"
    ).orderBy(F.col("month").desc_nulls_last(), "spend_rank", "savings_rank", F.col("Supplier").asc_nulls_last())
