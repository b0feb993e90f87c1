"""Reports on small hand-made processed lines, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spendscope.operators import kpis, pareto, quality, suppliers, warehouse
from spendscope.operators.running import running_total

SCHEMA = (
    "PO_ID string, Supplier string, Order_Date date, Delivery_Date date, Item_Category string, "
    "Order_Status string, Quantity double, Unit_Price double, Negotiated_Price double, "
    "Defective_Units double, Compliance string, Lead_Time_Days int, Total_Spend double, "
    "List_Spend double, Savings double, Savings_Rate double, Defect_Rate double, "
    "Is_Compliant boolean, Is_Delivered boolean"
)

D = dt.date(2023, 3, 1)


def line(po, sup, spend, lead=1, compliant=True, cat="C", savings=1.0, listed=10.0, defect=0.0):
    return (po, sup, D, D, cat, "Delivered", 1.0, 1.0, 1.0, 0.0, "Yes", lead, spend, listed, savings,
            None, defect, compliant, True)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_all_null_spend_sums_to_zero(spark):
    df = frame(spark, [line("1", "A", None), line("2", "A", None), line("3", "B", 5.0)])
    got = {r.Supplier: r.total_spend for r in suppliers.top_spend(df).collect()}
    assert got == {"A": 0.0, "B": 5.0}


def test_null_supplier_is_not_a_group(spark):
    df = frame(spark, [line("1", None, 7.0), line("2", "A", 1.0)])
    assert [r.Supplier for r in suppliers.supplier_scorecard(df).collect()] == ["A"]


def test_min_orders_counts_distinct_po_ids(spark):
    rows = []
    for sup, n in (("four", 4), ("five", 5), ("six", 6)):
        rows += [line(f"{sup}-{i}", sup, 1.0) for i in range(n)]
        rows.append(line(f"{sup}-0", sup, 1.0))  # a repeated PO_ID does not count twice
    rows.append(line(None, "four", 1.0))  # nor does a missing one
    got = {r.Supplier: r.orders for r in suppliers.supplier_metrics(frame(spark, rows)).collect()}
    assert got == {"five": 5, "six": 6}


@pytest.mark.parametrize("n_suppliers", [0, 1, 3])
def test_correlation_needs_two_varying_suppliers(spark, n_suppliers):
    rows = []
    for s in range(n_suppliers):
        rows += [line(f"{s}-{i}", f"S{s}", 1.0, lead=s + i, compliant=(i % (s + 2) == 0)) for i in range(5)]
    got = suppliers.lead_compliance_corr(frame(spark, rows)).first()["corr"]
    if n_suppliers < 2:
        assert got is None
    else:
        import numpy as np

        stats = {}
        for r in rows:
            stats.setdefault(r[1], []).append((r[11], r[17]))
        x = [sum(a for a, _ in v) / len(v) for v in stats.values()]
        y = [sum(1.0 for _, b in v if b) / len(v) for v in stats.values()]
        assert got == pytest.approx(float(np.corrcoef(x, y)[0, 1]))


def test_correlation_of_constant_column_is_null(spark):
    rows = [line(f"{s}-{i}", f"S{s}", 1.0, lead=s * 3 + i) for s in range(3) for i in range(5)]
    assert suppliers.lead_compliance_corr(frame(spark, rows)).first()["corr"] is None


def test_pareto_threshold_hit_exactly_includes_next_supplier(spark):
    spends = {"A": 50.0, "B": 30.0, "C": 15.0, "D": 5.0}
    df = frame(spark, [line(s, s, v) for s, v in spends.items()])
    table = pareto.pareto(df)
    got = {r.Supplier: (r.position, r.cum_share) for r in table.collect()}
    assert got["A"] == (1, pytest.approx(0.5)) and got["B"] == (2, pytest.approx(0.8))
    cut = {r.Supplier for r in pareto.pareto_cut(table).collect()}
    assert cut == {"A", "B", "C"}
    s = pareto.pareto_summary(table).first()
    assert (s.n_total, s.n_80) == (4, 3) and s.spend_80 == pytest.approx(95.0)
    assert s.share_covered == pytest.approx(0.95) and s.pct_suppliers == pytest.approx(75.0)


def test_pareto_one_supplier_zero_total_and_empty(spark):
    one = pareto.pareto(frame(spark, [line("1", "A", 3.0)]))
    assert [(r.position, r.cum_share) for r in one.collect()] == [(1, 1.0)]
    zero = pareto.pareto(frame(spark, [line("1", "A", 0.0), line("2", "B", 0.0)]))
    assert {(r.spend_share, r.cum_share) for r in zero.collect()} == {(None, None)}
    assert pareto.pareto_cut(zero).count() == 1
    assert pareto.pareto_summary(zero).first().share_covered is None
    empty = pareto.pareto(frame(spark, []))
    assert empty.count() == 0 and pareto.pareto_summary(empty).count() == 0 and pareto.pareto_cut(empty).count() == 0


def test_running_total_matches_brute_force_across_partitions(spark):
    rng = random.Random(7)
    rows = [(f"k{i:04d}", rng.choice([None, rng.uniform(-5, 100), float(rng.randint(0, 3))])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    got = running_total(df, [F.col("v").desc_nulls_last(), F.col("k")], "v", "run", "pos").collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    want, acc, seen = {}, 0.0, False
    for i, (k, v) in enumerate(ordered, start=1):
        if v is not None:
            acc, seen = acc + v, True
        want[k] = (i, acc if seen else None)
    assert len(got) == 500
    for r in got:
        pos, run = want[r.k]
        assert r.pos == pos
        assert (r.run is None and run is None) or r.run == pytest.approx(run)


def test_rank_ties_keep_every_tied_supplier(spark):
    schema = ("PO_ID string, Supplier string, Order_Date timestamp_ntz, Item_Category string, "
              "Quantity double, Unit_Price double, Negotiated_Price double")
    ts = dt.datetime(2023, 5, 3)
    rows = [(str(i), f"S{i:02d}", ts, "C", 1.0, 2.0, 1.0 if i < 9 else 0.5) for i in range(14)]
    rows.append(("x", None, ts, "C", None, None, None))
    out = warehouse.supplier_rank_monthly(spark.createDataFrame(rows, schema)).collect()
    spend_ranks = sorted(r.spend_rank for r in out)
    # nine suppliers share rank 1 on spend, five share rank 10; all are listed
    assert spend_ranks.count(1) == 9 and spend_ranks.count(10) == 5
    # the NULL supplier has no spend or savings: it ranks after all of them, at 15
    assert len(out) == 14 and all(r.Supplier is not None for r in out)


def test_quality_figures_on_empty_input(spark):
    empty = frame(spark, [])
    r = quality.dq_summary(empty).first()
    assert (r.total_rows, r.missing_pct_avg, r.duplicate_pct, r.rows_with_missing_pct) == (0, 0.0, 0.0, 0.0)
    assert quality.missing_by_column(empty).count() == 0
    nb = {(r.measure, r.value) for r in quality.notebook_data_quality(empty).collect()}
    assert nb == {("rows_with_missing_pct", 0.0), ("duplicate_po_id_pct", 0.0)}
    k = kpis.kpi_headline(empty).first()
    assert k.total_spend == 0.0 and k.avg_lead_time is None and k.delivered_pct is None


def test_duplicate_pct_counts_null_ids_as_one_value(spark):
    rows = [line(None, "A", 1.0), line(None, "A", 2.0), line("1", "A", 1.0), line("1", "A", 1.0)]
    r = quality.dq_summary(frame(spark, rows)).first()
    assert r.duplicate_pct == pytest.approx(50.0)


def test_delivered_rate_uses_base_rows_not_analysis_rows(spark):
    rows = [line("1", "A", 1.0), line("2", "A", 1.0)]
    no_date = list(line("3", "A", 1.0))
    no_date[3] = None  # delivered status without a delivery date
    pending = list(line("4", "A", 1.0))
    pending[5], pending[18] = "Pending", False
    k = kpis.kpi_headline(frame(spark, rows + [tuple(no_date), tuple(pending)])).first()
    assert k.delivered_pct == pytest.approx(75.0)
    assert k.total_spend == pytest.approx(2.0)


def test_rank_desc_matches_sql_rank(spark):
    from pyspark.sql import Window

    from spendscope.operators.running import rank_desc

    rng = random.Random(11)
    rows = []
    for i in range(400):
        g = rng.choice([None, "m1", "m2", "m3"])
        v = rng.choice([None, 0.0, 1.0, 2.5, float(rng.randint(0, 40))])
        rows.append((i, g, v))
    rows += [(1000 + i, "m4", 7.0) for i in range(60)]  # one value shared by a whole group
    df = spark.createDataFrame(rows, "id int, g string, v double").withColumn("w", -F.col("v")).repartition(7)
    got = {r.id: (r.r, r.q) for r in rank_desc(df, "g", {"v": "r", "w": "q"}).collect()}
    by_g = Window.partitionBy("g")
    want_df = df.select(
        "id",
        F.rank().over(by_g.orderBy(F.col("v").desc_nulls_last())).alias("r"),
        F.rank().over(by_g.orderBy(F.col("w").desc_nulls_last())).alias("q"),
    )
    want = {r.id: (r.r, r.q) for r in want_df.collect()}
    assert got == want


def test_rank_desc_on_empty_and_all_null_input(spark):
    from spendscope.operators.running import rank_desc

    empty = spark.createDataFrame([], "id int, g string, v double")
    assert rank_desc(empty, "g", {"v": "r"}).count() == 0
    nulls = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, None)], "id int, g string, v double")
    got = {r.id: r.r for r in rank_desc(nulls, "g", {"v": "r"}).collect()}
    assert got == {1: 1, 2: 1, 3: 1}


def test_monthly_ranks_of_an_empty_table(spark):
    schema = ("PO_ID string, Supplier string, Order_Date timestamp_ntz, Item_Category string, "
              "Quantity double, Unit_Price double, Negotiated_Price double")
    assert warehouse.supplier_rank_monthly(spark.createDataFrame([], schema)).count() == 0


def test_rounded_and_unrounded_lead_time_rankings(spark):
    # B averages 10.04 days and A 10.01: equal once rounded to one decimal.
    rows = [line(f"a{i}", "A", 1.0, lead=10) for i in range(99)] + [line("a99", "A", 1.0, lead=11)]
    rows += [line(f"b{i}", "B", 1.0, lead=10) for i in range(24)] + [line("b24", "B", 1.0, lead=11)]
    df = frame(spark, rows)
    inv = suppliers.suppliers_to_investigate(df, n=1).collect()
    assert [(r.Supplier, r.avg_lead_time) for r in inv] == [("A", 10.0)]  # tie on 10.0, name decides
    worst = suppliers.worst_lead(df, n=1).collect()
    assert [(r.Supplier, r.avg_lead_time) for r in worst] == [("B", 10.0)]  # ranked before rounding
