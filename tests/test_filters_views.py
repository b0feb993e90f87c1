"""Filter selections: single selection and every saved view at once agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendscope.operators import filters, views

SCHEMA = (
    "PO_ID string, Supplier string, Order_Date date, Delivery_Date date, Item_Category string, "
    "Order_Status string, Quantity double, Unit_Price double, Negotiated_Price double, "
    "Defective_Units double, Compliance string, Lead_Time_Days int, Total_Spend double, "
    "List_Spend double, Savings double, Savings_Rate double, Defect_Rate double, "
    "Is_Compliant boolean, Is_Delivered boolean"
)
VIEWS = (
    "view_id bigint, owner string, view_name string, suppliers array<string>, categories array<string>, "
    "statuses array<string>, start_date date, end_date date, delivered_only boolean"
)


def _line(po, sup, cat, status, day, delivered_on):
    d = dt.date(2023, 1, day) if day else None
    dd = dt.date(2023, 2, delivered_on) if delivered_on else None
    is_deliv = (status or "").lower() == "delivered"
    return (po, sup, d, dd, cat, status, 1.0, 2.0, 1.0, 0.0, "Yes", 3, 1.0, 2.0, 1.0, 0.5, 0.0, True, is_deliv)


LINES = [
    _line("1", "Acme", "Tools", "Delivered", 5, 1),
    _line("2", "acme", "Tools", "Delivered", 6, 1),
    _line("3", "Acme", "Paper", "Pending", 7, None),
    _line("4", "Acme", "Tools", "Delivered", 8, None),
    _line("5", None, "Tools", "Delivered", 9, 1),
    _line("6", "Bolt", None, "Delivered", 10, 1),
    _line("7", "Bolt", "Tools", "Delivered", None, 1),
    _line("8", "Bolt", "Tools", " Delivered", 20, 2),
]

SAVED = [
    (1, "u", "all", None, None, None, None, None, True),
    (2, "u", "nothing", [], None, None, None, None, True),
    (3, "u", "acme exact", ["Acme"], ["Tools"], None, dt.date(2023, 1, 1), dt.date(2023, 1, 31), False),
    (4, "u", "inverted", None, None, None, dt.date(2023, 2, 1), dt.date(2023, 1, 1), False),
    (5, "u", "absent", ["Nobody"], None, None, None, None, True),
    (6, "u", "to the 7th", None, None, ["Delivered", "Pending"], None, dt.date(2023, 1, 7), False),
]


def test_single_selection_semantics(spark):
    df = spark.createDataFrame(LINES, SCHEMA)

    def ids(view):
        return sorted(r.PO_ID for r in filters.analysis_set(df, view).collect())

    assert ids(filters.ViewFilter()) == ["1", "2"]  # " Delivered" is not delivered
    assert ids(filters.ViewFilter(delivered_only=False)) == ["1", "2", "3", "4", "8"]
    assert ids(filters.ViewFilter(suppliers=[])) == []
    assert ids(filters.ViewFilter(suppliers=["Acme"], delivered_only=False)) == ["1", "3", "4"]
    assert ids(filters.ViewFilter(start_date=dt.date(2023, 2, 1), end_date=dt.date(2023, 1, 1))) == []


def test_every_view_matches_its_own_selection(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    saved = spark.createDataFrame(SAVED, VIEWS)
    per_view = views.analysis_lines_of_views(df, saved)
    kpis = {r.view_id: r for r in views.saved_view_kpis(df, saved).collect()}
    assert sorted(kpis) == [1, 2, 3, 4, 5, 6]
    for row in SAVED:
        vid = row[0]
        view = views.view_filter(saved, vid)
        want = sorted(r.PO_ID for r in filters.analysis_set(df, view).collect())
        got = sorted(r.PO_ID for r in per_view.filter(F.col("view_id") == vid).collect())
        assert got == want, vid
        assert kpis[vid].n_analysis == len(want)
        assert kpis[vid].n_base == filters.base_filter(df, view).count()
    assert kpis[2].total_spend == 0.0 and kpis[2].delivered_pct is None


def test_view_data_quality_of_empty_view_is_zero(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    saved = spark.createDataFrame(SAVED, VIEWS)
    dq = {r.view_id: r for r in views.saved_view_data_quality(df, saved).collect()}
    assert (dq[2].total_rows, dq[2].missing_pct_avg, dq[2].duplicate_pct) == (0, 0.0, 0.0)
    assert dq[1].total_rows == 5


def test_large_view_tables_are_broadcast_in_bounded_chunks(spark, monkeypatch):
    df = spark.createDataFrame(LINES, SCHEMA)
    saved = spark.createDataFrame(SAVED, VIEWS)
    whole = sorted(tuple(r) for r in views.saved_view_kpis(df, saved).collect())
    monkeypatch.setattr(views, "MAX_BROADCAST_VIEWS", 2)
    chunked = sorted(tuple(r) for r in views.saved_view_kpis(df, saved).collect())
    assert chunked == whole
    monkeypatch.setattr(views, "MAX_BROADCAST_VIEWS", 10_000)
    monkeypatch.setattr(views, "MAX_BROADCAST_VALUES", 3)
    assert len(views._view_chunks(saved)) > 1
    by_values = sorted(tuple(r) for r in views.saved_view_kpis(df, saved).collect())
    assert by_values == whole


def test_views_with_long_lists_are_found_by_equality(spark, monkeypatch):
    df = spark.createDataFrame(LINES, SCHEMA)
    more = [
        (7, "u", "repeats in lists", ["Acme", "Bolt", "Acme", None], ["Tools", "Tools", "Paper"], None, None, None, False),
        (8, "u", "long categories", None, ["Tools", "Paper", "Desks"], ["Delivered"], dt.date(2023, 1, 6), None, False),
        (9, "u", "all long", ["Acme", "Bolt"], ["Tools", "Paper"], ["Delivered", "Pending"], None, dt.date(2023, 1, 7), True),
    ]
    saved = spark.createDataFrame(SAVED + more, VIEWS)
    reports = (views.saved_view_kpis, views.saved_view_scorecard, views.saved_view_data_quality, views.analysis_lines_of_views)
    listed = [sorted(map(str, report(df, saved).collect())) for report in reports]
    for longest in (1, 0):
        monkeypatch.setattr(views, "MAX_LISTED_VALUES", longest)
        assert [sorted(map(str, report(df, saved).collect())) for report in reports] == listed


def test_list_over_the_limit(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    many = spark.range(views.MAX_LISTED_VALUES + 1).agg(F.collect_list(F.concat(F.lit("Supplier "), F.col("id"))).alias("many")).first().many
    saved = spark.createDataFrame([(1, "u", "many", [*many, "Acme"], None, None, None, None, False)], VIEWS)
    matched = views.match_views(df, saved)
    assert sorted(r.PO_ID for r in matched.collect()) == ["1", "3", "4"]
    assert matched.columns == [*df.columns, "view_id", "delivered_only"]


def test_raw_date_prefilter_ignores_time_zones(spark):
    ts = [dt.datetime(2023, 1, 1, 0, 0), dt.datetime(2023, 1, 31, 23, 59), dt.datetime(2023, 2, 1), dt.datetime(2022, 12, 31, 23)]
    df = spark.createDataFrame([(t,) for t in ts], "Order_Date timestamp_ntz")
    view = filters.ViewFilter(start_date=dt.date(2023, 1, 1), end_date=dt.date(2023, 1, 31))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r.Order_Date for r in filters.raw_order_date_prefilter(df, view).collect())
            assert got == ts[:2], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_view_quality_equals_single_selection_quality(spark):
    from spendscope.operators import quality

    rows = list(LINES) + [
        _line("1", "Acme", "Tools", "Delivered", 12, 1),  # same id as line 1, same view
        _line("3", "Bolt", "Tools", "Delivered", 13, 1),  # same id as line 3, another supplier
        _line(None, "Acme", "Tools", "Delivered", 14, 1),
        _line(None, "Acme", "Tools", "Pending", 15, None),
        _line(None, "Bolt", "Tools", "Delivered", 16, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    saved = spark.createDataFrame(SAVED, VIEWS)
    got = {r.view_id: r for r in views.saved_view_data_quality(df, saved).collect()}
    for row in SAVED:
        view = views.view_filter(saved, row[0])
        want = quality.dq_summary(filters.base_filter(df, view)).first()
        g = got[row[0]]
        assert g.total_rows == want.total_rows
        for m in ("missing_pct_avg", "duplicate_pct", "rows_with_missing_pct"):
            assert abs(g[m] - want[m]) < 1e-9, (row[0], m)


def test_view_scorecard_equals_single_selection_scorecard(spark):
    from spendscope.operators import suppliers

    rows = list(LINES) + [
        _line("1", "Acme", "Tools", "Delivered", 12, 1),
        _line("1", "Acme", "Tools", "Delivered", 13, 2),
        _line("3", "Bolt", "Tools", "Delivered", 13, 1),
        _line(None, "Acme", "Tools", "Delivered", 14, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    saved = spark.createDataFrame(SAVED, VIEWS)
    got = {(r.view_id, r.Supplier): r for r in views.saved_view_scorecard(df, saved).collect()}
    want = {}
    for row in SAVED:
        view = views.view_filter(saved, row[0])
        for r in suppliers.supplier_scorecard(filters.analysis_set(df, view)).collect():
            want[(row[0], r.Supplier)] = r
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.orders == w.orders, key
        for m in ("total_spend", "total_savings", "avg_lead_time", "compliance_rate", "defect_rate"):
            assert (g[m] is None and w[m] is None) or abs(g[m] - w[m]) < 1e-9, (key, m)
