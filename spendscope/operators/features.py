"""Derived order-line features: lead time, spend, savings, rates and flags.

Every derivation is a row-wise projection, so the feature step never
shuffles: it is fused into the scan's whole-stage code-generated stage and
works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import nan_to_null, safe_divide
from spendscope.schema import DERIVED_COLUMNS, PROCESSED_COLUMNS


def _flag_equals_lower(c: str, value: str) -> Column:
    """True exactly when lower-cased, untrimmed text equals ``value``; never NULL."""
    return F.coalesce(F.lower(F.col(c)) == F.lit(value), F.lit(False))


def derived_columns() -> dict[str, Column]:
    """Expressions of the derived columns over typed order-line columns.

    Defective_Units must already be filled with 0 where missing.
    """
    q, unit, neg = F.col("Quantity"), F.col("Unit_Price"), F.col("Negotiated_Price")
    lead = F.date_diff(F.col("Delivery_Date"), F.col("Order_Date"))
    total = nan_to_null(q * neg)
    listed = nan_to_null(q * unit)
    savings = nan_to_null((unit - neg) * q)
    return {
        "Lead_Time_Days": F.when(lead >= 0, lead).cast("int"),
        "Total_Spend": total,
        "List_Spend": listed,
        "Savings": savings,
        "Savings_Rate": safe_divide(savings, listed),
        "Defect_Rate": safe_divide(F.col("Defective_Units"), q),
        "Is_Compliant": _flag_equals_lower("Compliance", "yes"),
        "Is_Delivered": _flag_equals_lower("Order_Status", "delivered"),
    }


def add_features(typed: DataFrame) -> DataFrame:
    """Append the derived columns to typed order lines, all input columns kept.

    Missing Defective_Units are counted as 0 before the defect rate is taken.
    """
    filled = typed.withColumn(
        "Defective_Units", F.coalesce(F.col("Defective_Units"), F.lit(0.0))
    )
    exprs = derived_columns()
    return filled.select("*", *[exprs[c].alias(c) for c in DERIVED_COLUMNS])


def procurement_features(procurement: DataFrame) -> DataFrame:
    """Processed columns of the typed warehouse lines (19 columns).

    Order and delivery timestamps become calendar dates (time of day
    dropped) so that lead times count day boundaries.
    """
    typed = procurement.select(
        "PO_ID",
        "Supplier",
        F.col("Order_Date").cast("date").alias("Order_Date"),
        F.col("Delivery_Date").cast("date").alias("Delivery_Date"),
        "Item_Category",
        "Order_Status",
        nan_to_null(F.col("Quantity").cast("double")).alias("Quantity"),
        nan_to_null(F.col("Unit_Price").cast("double")).alias("Unit_Price"),
        nan_to_null(F.col("Negotiated_Price").cast("double")).alias("Negotiated_Price"),
        nan_to_null(F.col("Defective_Units").cast("double")).alias("Defective_Units"),
        "Compliance",
    )
    return add_features(typed).select(*PROCESSED_COLUMNS)


def delivered(df: DataFrame) -> DataFrame:
    """Delivered rows: status says delivered and a delivery date is present."""
    return df.filter(F.col("Is_Delivered") & F.col("Delivery_Date").isNotNull())


def default_context(df: DataFrame) -> DataFrame:
    """The dashboard's default selection: all four filter columns non-null."""
    return df.filter(
        F.col("Supplier").isNotNull()
        & F.col("Item_Category").isNotNull()
        & F.col("Order_Status").isNotNull()
        & F.col("Order_Date").isNotNull()
    )
