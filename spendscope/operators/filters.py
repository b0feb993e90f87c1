"""Dashboard filter context: supplier, category and status selections and a date range.

A selection of ``None`` means "no restriction", but rows with a NULL in a
filtered column are still dropped, exactly as the dashboard's default
selection (every non-null value) does.  An empty selection selects nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.features import delivered


@dataclass(frozen=True)
class ViewFilter:
    """One dashboard filter selection (a saved view or an interactive choice)."""

    suppliers: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    delivered_only: bool = True


def _selection(column: str, values: Sequence[str] | None) -> Column:
    c = F.col(column)
    if values is None:
        return c.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return c.isNotNull() & c.isin(list(values))


def filter_condition(view: ViewFilter) -> Column:
    """Row predicate of a selection over processed order lines."""
    cond = (
        _selection("Supplier", view.suppliers)
        & _selection("Item_Category", view.categories)
        & _selection("Order_Status", view.statuses)
        & F.col("Order_Date").isNotNull()
    )
    if view.start_date is not None:
        cond = cond & (F.col("Order_Date") >= F.lit(view.start_date))
    if view.end_date is not None:
        cond = cond & (F.col("Order_Date") <= F.lit(view.end_date))
    return cond


def base_filter(df: DataFrame, view: ViewFilter) -> DataFrame:
    """Rows of the selection's filter context, repeats kept."""
    return df.filter(filter_condition(view))


def analysis_set(df: DataFrame, view: ViewFilter) -> DataFrame:
    """The filter context, restricted to delivered rows when the selection asks for it."""
    base = base_filter(df, view)
    return delivered(base) if view.delivered_only else base


def raw_order_date_prefilter(procurement: DataFrame, view: ViewFilter) -> DataFrame:
    """Apply a selection's date range to the raw order timestamps.

    ``date(ts) >= start`` is ``ts >= start 00:00`` and ``date(ts) <= end``
    is ``ts < (end + 1 day) 00:00``; stated on the raw column, the range is
    pushed into the Parquet scan and skips row groups.  The exact date
    predicate is still applied afterwards, so this only prunes.
    """
    cond = F.col("Order_Date").isNotNull()
    # A DATE cast to TIMESTAMP_NTZ is its midnight, whatever the time zones.
    if view.start_date is not None:
        cond = cond & (F.col("Order_Date") >= F.lit(view.start_date).cast("timestamp_ntz"))
    if view.end_date is not None:
        after = F.lit(view.end_date + dt.timedelta(days=1)).cast("timestamp_ntz")
        cond = cond & (F.col("Order_Date") < after)
    return procurement.filter(cond)


def view_condition(line_prefix: str = "", view_prefix: str = "v.") -> Column:
    """Predicate matching a line to a saved view row inside a join.

    View columns: suppliers, categories, statuses (arrays; NULL = all),
    start_date, end_date (NULL = open).  Comparisons are exact.
    """

    def member(col: str, lst: str) -> Column:
        value = F.col(f"{line_prefix}{col}")
        values = F.col(f"{view_prefix}{lst}")
        return value.isNotNull() & (values.isNull() | F.coalesce(F.array_contains(values, value), F.lit(False)))

    order_date = F.col(f"{line_prefix}Order_Date")
    start = F.col(f"{view_prefix}start_date")
    end = F.col(f"{view_prefix}end_date")
    return (
        member("Supplier", "suppliers")
        & member("Item_Category", "categories")
        & member("Order_Status", "statuses")
        & order_date.isNotNull()
        & (start.isNull() | (order_date >= start))
        & (end.isNull() | (order_date <= end))
    )


def filter_options(df: DataFrame) -> DataFrame:
    """Selectable values of the supplier, category and status filters.

    The three columns are stacked into (dimension, value) and de-duplicated
    in a single aggregation, so the table is scanned once.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
                    for name in ("Supplier", "Item_Category", "Order_Status")
                ]
            )
        ).alias("o")
    ).select("o.*")
    return stacked.filter(F.col("value").isNotNull()).distinct()


def date_bounds(df: DataFrame) -> DataFrame:
    """Earliest and latest order date: the default range of the date filter."""
    return df.agg(
        F.min("Order_Date").alias("min_order_date"),
        F.max("Order_Date").alias("max_order_date"),
    )
