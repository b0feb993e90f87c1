"""Text to typed values: missing-value tokens, strict dates, plain decimal numbers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from spendscope.functions import null_if_missing_token, parse_decimal, parse_iso_date


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_missing_value_tokens_match_exactly(spark):
    values = ["NA", "null", "None", "n/a", "N/A", "NULL", "", "NaN", "#N/A", "-", " NA", "na", "x"]
    out = [r[0] for r in _one_col(spark, values).select(null_if_missing_token("s")).collect()]
    assert out[:9] == [None] * 9
    assert out[9:] == ["-", " NA", "na", "x"]


def test_dates_must_be_exact_iso_calendar_days(spark):
    values = ["2023-01-02", "2024-02-29", "2023-02-30", "0000-00-00", "01/03/2023", "14/05/2023",
              "2023-01-05 10:00:00", " 2023-01-02", "2023/01/02", "2023-1-2", "TBD", None]
    out = [r[0] for r in _one_col(spark, values).select(parse_iso_date("s")).collect()]
    assert out[0] == dt.date(2023, 1, 2)
    assert out[1] == dt.date(2024, 2, 29)
    assert out[2:] == [None] * 10


def test_numbers_accept_plain_decimals_and_infinity_only(spark):
    good = {"12": 12.0, "12.0": 12.0, " 7 ": 7.0, "1e2": 100.0, "-5": -5.0, "1E3": 1000.0, ".5": 0.5, "+3": 3.0}
    bad = ["1,200", "123,45", "123.45 €", "12d", "3f", "0x10", "nan", "x", "twelve", "-", "1e", None]
    df = _one_col(spark, list(good) + bad + ["inf", "-Infinity", "INF"])
    out = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert out[: len(good)] == list(good.values())
    assert out[len(good): len(good) + len(bad)] == [None] * len(bad)
    tail = out[-3:]
    assert tail[0] == math.inf and tail[1] == -math.inf and tail[2] == math.inf


def test_parsing_stays_inside_code_generation(spark):
    df = _one_col(spark, ["1"]).select(parse_decimal("s").alias("n"), parse_iso_date(F.col("s")).alias("d"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
