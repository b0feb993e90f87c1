"""Reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendscope.operators import quality, suppliers, warehouse

COLUMNS = (
    "PO_ID string, Supplier string, Item_Category string, Order_Status string, Order_Date timestamp_ntz, Delivery_Date timestamp_ntz, "
    "Quantity double, Unit_Price double, Negotiated_Price double, Defective_Units double, Compliance string"
)


def _orders(spark):
    # Order lines made up for the test: supplier, month, quantity, list price, agreed price.
    rows = [("A", 1, 10.0, 5.0, 4.0), ("A", 1, 2.0, 10.0, 10.0), ("B", 1, 10.0, 6.0, 5.0), ("B", 2, 1.0, 0.0, 0.0), (None, 2, 3.0, 2.0, 1.0)]
    day = lambda m, d: dt.datetime(2024, m, d)
    return spark.createDataFrame(
        [(f"P{i}", s, "Tools", "Delivered", day(m, 3), day(m, 9), q, u, n, 0.0, "Yes") for i, (s, m, q, u, n) in enumerate(rows)], COLUMNS
    )


def test_monthly_spend_and_savings(spark):
    got = {(r.month.month, r.Supplier): (r.total_spend, r.total_savings, r.savings_rate) for r in warehouse.spend_savings_monthly(_orders(spark)).collect()}
    assert got == {(1, "A"): (60.0, 10.0, 10 / 70), (1, "B"): (50.0, 10.0, 10 / 60), (2, "B"): (0.0, 0.0, None), (2, None): (3.0, 3.0, 0.5)}


def test_monthly_ranks_share_places_on_ties(spark):
    got = {(r.month.month, r.Supplier): (r.spend_rank, r.savings_rank) for r in warehouse.supplier_rank_monthly(_orders(spark)).collect()}
    assert got == {(1, "A"): (1, 1), (1, "B"): (2, 1), (2, None): (1, 1), (2, "B"): (2, 2)}


def test_constant_rate_has_no_correlation(spark):
    rows = spark.range(300, numPartitions=8).select((F.col("id") % 17).cast("double").alias("lead"), F.lit(0.7).alias("rate"))
    assert rows.agg(suppliers.pearson(F.col("lead"), F.col("rate"))).first()[0] is None


def test_percentages_are_scaled_before_rounding(spark):
    lines = spark.range(400).select(
        F.lit("A").alias("Supplier"), F.col("id").cast("string").alias("PO_ID"), F.lit(1.0).alias("Total_Spend"), F.lit(0.0).alias("Savings"),
        F.lit(3).alias("Lead_Time_Days"), (F.col("id") < 57).alias("Is_Compliant"), F.lit(0.0).alias("Defect_Rate"),
    )
    assert suppliers.supplier_scorecard(lines).first().compliance_rate == 14.3
    assert suppliers.investigation_table(lines).first().compliance_pct == 14.3
    counts = spark.createDataFrame([(800, 29)], "rows long, Supplier__nulls long")
    assert quality.missing_from_counts(counts, ["Supplier"]).first().missing_pct == 3.63


def test_lead_times_against_other_suppliers(spark):
    rows = [("A", "Tools", 2), ("A", "Tools", 4), ("B", "Tools", 9), ("A", "Paint", 1), ("B", None, 5), (None, "Tools", 5), ("B", "Tools", None)]
    got = suppliers.lead_time_drivers(spark.createDataFrame(rows, "Supplier string, Item_Category string, Lead_Time_Days int")).collect()
    assert {tuple(r) for r in got} == {("A", "Tools", 2, 3.0, 9.0, -6.0, 7 / 3), ("A", "Paint", 1, 1.0, None, None, 7 / 3), ("B", "Tools", 1, 9.0, 3.0, 6.0, 9.0)}
