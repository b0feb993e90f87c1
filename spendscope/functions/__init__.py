"""Column-level expressions: text parsing and null-safe arithmetic."""

from spendscope.functions.arithmetic import (
    distinct_with_null,
    nan_to_null,
    pct,
    percent_true,
    safe_divide,
    share_true,
    sum_or_zero,
)
from spendscope.functions.parsing import null_if_missing_token, parse_decimal, parse_iso_date

__all__ = [
    "distinct_with_null",
    "nan_to_null",
    "null_if_missing_token",
    "parse_decimal",
    "parse_iso_date",
    "pct",
    "percent_true",
    "safe_divide",
    "share_true",
    "sum_or_zero",
]
