"""Column expressions that turn raw CSV text into typed values.

All parsing is expressed with built-in Spark functions so that it runs inside
whole-stage code generation; nothing here calls back into Python per row.
Unparseable values become NULL, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.schema import MISSING_VALUE_TOKENS

# A calendar date written exactly as yyyy-MM-dd with a year from 0001.
_ISO_DATE = r"^(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}\z"

# A plain decimal number: optional sign, digits with an optional decimal
# point (or a leading point), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Infinity spelled inf / infinity (compared lower-cased), with an optional sign.
_INFINITY = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def null_if_missing_token(c: Column | str) -> Column:
    """NULL when the text equals a missing-value token exactly, else the text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_iso_date(c: Column | str) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` naming a real day, else NULL.

    ``2023-02-30``, ``14/05/2023``, values with a time part or surrounding
    spaces are all NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: Column | str) -> Column:
    """DOUBLE for a trimmed decimal number or an infinity, else NULL.

    Spark's own cast also accepts Java suffixes such as ``12d`` and the text
    ``nan``; the pattern guard rejects those so that only plain numbers pass.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    inf = F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(F.lower(t).isin(_INFINITY), inf)
        .otherwise(F.lit(None).cast("double"))
    )
