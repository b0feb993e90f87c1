"""Data-quality figures: row counts, missing values and repeated purchase-order ids.

Each report is one aggregation over the table (per-column null counts are
computed side by side in the same pass) and, where a long form is wanted,
an unpivot of that single result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import distinct_with_null, safe_divide
from spendscope.schema import PROCESSED_COLUMNS

# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.005


def _rate(count: Column, total: Column) -> Column:
    return safe_divide(count.cast("double"), total.cast("double"))


def _missing_rates(total: Column) -> list[Column]:
    names = {
        "Supplier": "missing_supplier_rate",
        "Order_Date": "missing_order_date_rate",
        "Delivery_Date": "missing_delivery_date_rate",
        "Defective_Units": "missing_defective_units_rate",
    }
    return [_rate(F.count_if(F.col(c).isNull()), total).alias(alias) for c, alias in names.items()]


def dq_summary_sql(procurement: DataFrame) -> DataFrame:
    """Row count, duplicate PO_ID rate (each NULL id a duplicate) and four missing rates."""
    total = F.count("*")
    return procurement.agg(
        total.alias("total_rows"),
        _rate(total - F.count_distinct("PO_ID"), total).alias("duplicate_po_id_rate"),
        *_missing_rates(total),
    )


def duplicate_rate_approx(procurement: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """As ``dq_summary_sql`` with the distinct id count from a HyperLogLog++ sketch."""
    total = F.count("*")
    return procurement.agg(
        total.alias("total_rows"),
        _rate(total - F.approx_count_distinct("PO_ID", rsd), total).alias("duplicate_po_id_rate"),
        *_missing_rates(total),
    )


def duplicate_po_ids(procurement: DataFrame) -> DataFrame:
    """PO_IDs on two or more lines, with their line count and number of distinct whole rows.

    Lines are first counted per PO_ID (combined inside each task, so only
    one row per id and task is shuffled); only the rows of ids that repeat
    are then shuffled whole to count their distinct rows.  The repeated ids
    are joined back by broadcast when adaptive execution measures them under
    the broadcast threshold, by a shuffle join otherwise.
    """
    ids = procurement.filter(F.col("PO_ID").isNotNull())
    repeated = ids.groupBy("PO_ID").agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") >= 2)
    rows = ids.join(repeated.select("PO_ID"), "PO_ID", "left_semi")
    distinct_rows = rows.groupBy(*procurement.columns).count().groupBy("PO_ID").agg(
        F.count("*").alias("distinct_lines")
    )
    return (
        repeated.join(distinct_rows, "PO_ID")
        .select("PO_ID", "occurrences", "distinct_lines")
        .orderBy(F.col("occurrences").desc(), "PO_ID")
    )


def null_count_columns(columns: list[str] = PROCESSED_COLUMNS) -> list[Column]:
    """Aggregate expressions: NULL count of each column (named ``<column>__nulls``)."""
    return [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns]


def _any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def _null_cells(columns: list[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def _pct_or_zero(count: Column, total: Column) -> Column:
    return F.coalesce(_rate(count * 100.0, total), F.lit(0.0))


def dq_summary_columns(columns: list[str] = PROCESSED_COLUMNS) -> list[Column]:
    """Aggregate expressions of the dashboard data-quality figures (all 0 on empty input)."""
    total = F.count("*")
    return [
        total.alias("total_rows"),
        _pct_or_zero(F.sum(_null_cells(columns)), total * len(columns)).alias("missing_pct_avg"),
        _pct_or_zero(total - distinct_with_null(F.col("PO_ID")), total).alias("duplicate_pct"),
        _pct_or_zero(F.count_if(_any_null(columns)), total).alias("rows_with_missing_pct"),
    ]


def dq_summary(base: DataFrame, columns: list[str] = PROCESSED_COLUMNS) -> DataFrame:
    """Dashboard data-quality figures of a filter context (all 0 when it is empty)."""
    return base.agg(*dq_summary_columns(columns))


def _unpivot_null_pct(one_row: DataFrame, columns: list[str], rows_col: str = "rows") -> DataFrame:
    """Long form (column_name, missing_pct rounded to 2) of a one-row null-count result."""
    stacked = one_row.select(
        F.col(rows_col).alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"))
                    for c in columns
                ]
            )
        ).alias("m"),
    )
    return stacked.select(
        "m.column_name",
        F.round(_rate(F.col("m.nulls") * 100.0, F.col("rows")), 2).alias("missing_pct"),
    )


def missing_from_counts(
    one_row: DataFrame, columns: list[str] = PROCESSED_COLUMNS, rows_col: str = "rows"
) -> DataFrame:
    """Long-form missing percentages (above 0.00 after rounding) from a one-row result holding
    the row count ``rows_col`` and the ``null_count_columns``."""
    long = _unpivot_null_pct(one_row, columns, rows_col)
    return long.filter(F.col("missing_pct") > 0).orderBy(F.col("missing_pct").desc(), "column_name")


def missing_by_column(base: DataFrame, columns: list[str] = PROCESSED_COLUMNS) -> DataFrame:
    """Missing percent per column, only columns above 0.00 after rounding, largest first."""
    one = base.agg(F.count("*").alias("rows"), *null_count_columns(columns))
    return missing_from_counts(one, columns)


def row_count(features: DataFrame) -> DataFrame:
    """Number of rows and of columns of the processed table."""
    return features.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(features.columns)).cast("int").alias("n_columns")
    )


def notebook_data_quality(features: DataFrame, columns: list[str] = PROCESSED_COLUMNS) -> DataFrame:
    """Missing percent per column, rows with any missing value and duplicate PO_ID percent, in one pass."""
    total = F.count("*")
    one = features.agg(
        total.alias("rows"),
        *null_count_columns(columns),
        F.count_if(_any_null(columns)).alias("any_missing"),
        (total - distinct_with_null(F.col("PO_ID"))).alias("repeated_ids"),
    )
    per_column = _unpivot_null_pct(one, columns).filter(F.col("missing_pct") > 0).select(
        F.lit("missing_pct").alias("measure"),
        "column_name",
        F.col("missing_pct").alias("value"),
    )
    overall = one.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("rows_with_missing_pct").alias("measure"),
                    F.round(_pct_or_zero(F.col("any_missing"), F.col("rows")), 2).alias("value"),
                ),
                F.struct(
                    F.lit("duplicate_po_id_pct").alias("measure"),
                    F.round(_pct_or_zero(F.col("repeated_ids"), F.col("rows")), 2).alias("value"),
                ),
            )
        ).alias("m")
    ).select("m.measure", F.lit(None).cast("string").alias("column_name"), "m.value")
    return per_column.unionByName(overall)
