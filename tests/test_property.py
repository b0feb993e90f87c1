"""Generated warehouse lines: features and headline KPIs equal a pandas statement of the definitions."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendscope.operators.features import default_context, procurement_features
from spendscope.operators.kpis import kpi_headline
from tests.helpers import assert_rows_equal

SCHEMA = (
    "PO_ID string, Supplier string, Order_Date timestamp_ntz, Delivery_Date timestamp_ntz, "
    "Item_Category string, Order_Status string, Quantity double, Unit_Price double, "
    "Negotiated_Price double, Defective_Units double, Compliance string"
)

_day = st.one_of(st.none(), st.integers(0, 60).map(lambda d: dt.datetime(2023, 1, 1) + dt.timedelta(days=d, hours=d % 5)))
_num = st.one_of(st.none(), st.just(0.0), st.floats(-5, 500, allow_nan=False).map(lambda x: round(x, 2)))
_row = st.tuples(
    st.one_of(st.none(), st.sampled_from(["P1", "P2", "P3"])),
    st.one_of(st.none(), st.sampled_from(["Acme", "acme", "Bolt"])),
    _day,
    _day,
    st.one_of(st.none(), st.sampled_from(["Tools", "MRO"])),
    st.one_of(st.none(), st.sampled_from(["Delivered", "DELIVERED", " Delivered", "Pending"])),
    _num,
    _num,
    _num,
    _num,
    st.one_of(st.none(), st.sampled_from(["Yes", "YES", " yes", "No"])),
)


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    r = a / b
    return None if math.isnan(r) else r


def _mul(a, b):
    return None if a is None or b is None else a * b


def _pandas_features(rows: list[tuple]) -> list[tuple]:
    """The processed columns, stated row by row in plain Python."""
    out = []
    for po, sup, od, dd, cat, status, q, unit, neg, defects, comp in rows:
        od_d = od.date() if od else None
        dd_d = dd.date() if dd else None
        lead = (dd_d - od_d).days if od_d and dd_d else None
        lead = lead if lead is not None and lead >= 0 else None
        defects = 0.0 if defects is None else defects
        total, listed = _mul(q, neg), _mul(q, unit)
        savings = _mul(None if unit is None or neg is None else unit - neg, q)
        out.append((
            po, sup, od_d, dd_d, cat, status, q, unit, neg, defects, comp, lead, total, listed, savings,
            _div(savings, listed), _div(defects, q),
            comp is not None and comp.lower() == "yes", status is not None and status.lower() == "delivered",
        ))
    return out


def _pandas_kpis(features: list[tuple]) -> tuple:
    cols = ["PO_ID", "Supplier", "Order_Date", "Delivery_Date", "Item_Category", "Order_Status", "Quantity",
            "Unit_Price", "Negotiated_Price", "Defective_Units", "Compliance", "Lead_Time_Days", "Total_Spend",
            "List_Spend", "Savings", "Savings_Rate", "Defect_Rate", "Is_Compliant", "Is_Delivered"]
    df = pd.DataFrame(features, columns=cols)
    base = df.dropna(subset=["Supplier", "Item_Category", "Order_Status", "Order_Date"])
    a = base[base["Is_Delivered"] & base["Delivery_Date"].notna()]

    def mean(s):
        s = s.dropna()
        return float(s.mean()) if len(s) else None

    return (
        float(a["Total_Spend"].sum(skipna=True)) if len(a) else 0.0,
        float(a["Savings"].sum(skipna=True)) if len(a) else 0.0,
        mean(a["Lead_Time_Days"].astype("float")),
        100.0 * float(a["Is_Compliant"].mean()) if len(a) else None,
        100.0 * float(base["Is_Delivered"].mean()) if len(base) else None,
        None if mean(a["Defect_Rate"].astype("float")) is None else 100.0 * mean(a["Defect_Rate"].astype("float")),
    )


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, max_size=25))
def test_features_and_kpis_match_a_plain_statement(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    features = procurement_features(df)
    want = _pandas_features(rows)
    assert_rows_equal([tuple(r) for r in features.collect()], want)
    got_kpis = tuple(kpi_headline(default_context(features)).first())
    assert_rows_equal([got_kpis], [_pandas_kpis(want)])
