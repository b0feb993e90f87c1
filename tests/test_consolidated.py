"""Reports over both sources, and the analysis over the stored table, on rows worked out by hand."""

from __future__ import annotations

import math
import os

from spendscope.operators import pareto, suppliers
from spendscope.plans import dashboard, loads

COLUMNS = "Supplier string, PO_ID string, Total_Spend double, Savings double, Lead_Time_Days int, Is_Compliant boolean, Defect_Rate double"


def test_consolidated_scorecard_counts_both_sources(spark, sf0001):
    card = loads.consolidated_scorecard(spark, sf0001).collect()
    assert len({r.supplier_key for r in card}) == len(card) and any(r.spellings > 1 for r in card)
    received = loads.maintain_supplier_scorecard(spark, sf0001)
    assert sum(r.orders for r in card) > received.agg({"orders": "sum"}).first()[0]


def test_shares_around_an_infinite_spend(spark):
    spend = [("a", 30.0), ("b", 50.0), ("c", None), ("d", 20.0)]
    table = pareto.pareto_of_any_amounts(spark.createDataFrame(spend, "Supplier string, total_spend double"))
    got = [(r.Supplier, r.spend_share, r.cum_share) for r in table.orderBy("position").collect()]
    assert got == [("b", 0.5, 0.5), ("a", 0.3, 0.8), ("d", 0.2, 1.0), ("c", None, None)]
    table = pareto.pareto_of_any_amounts(spark.createDataFrame([("a", 30.0), ("b", math.inf)], "Supplier string, total_spend double"))
    assert [(r.Supplier, r.spend_share, r.cum_share) for r in table.orderBy("position").collect()] == [("b", None, None), ("a", 0.0, 0.0)]


def test_notebook_over_the_stored_table(spark, sf0001, scratch):
    place = os.path.join(scratch, "processed")
    report = dashboard.processed_notebook(spark, sf0001, place).collect()
    assert len({(r.section, r.subject, r.metric) for r in report}) == len(report)
    assert len({r.section for r in report}) == 13
    value = {(r.section, r.subject, r.metric): r.value for r in report}
    stored = [r for r in loads.load_prepared(spark, sf0001, place).collect() if r.Is_Delivered and r.Delivery_Date and r.Supplier is not None]
    for name in {r.Supplier for r in stored}:
        own = [r for r in stored if r.Supplier == name]
        assert value["supplier_scorecard", name, "orders"] == len({r.PO_ID for r in own if r.PO_ID is not None})
        spend = sum(r.Total_Spend for r in own if r.Total_Spend is not None)
        got = value["pareto", name, "total_spend"]
        assert (got is None and math.isnan(spend)) or math.isclose(got, spend, rel_tol=1e-9)
