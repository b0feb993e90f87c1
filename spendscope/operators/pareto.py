"""Pareto (80/20) analysis of delivered spend by supplier.

Suppliers are ordered by spend (descending, name as tie-break); each gets
its share of the total and the running cumulative share.  The running share
is computed by ``running_total`` (range-partitioned, no single-task
window), which also yields the grand total from its per-partition sums;
the 80 % cut is a scalar subquery, so no join with a one-row table is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import nan_to_null, safe_divide, sum_or_zero
from spendscope.operators.running import running_total

THRESHOLD = 0.80


def supplier_spend(analysis: DataFrame) -> DataFrame:
    """Spend per non-null supplier (0 when no line has a spend)."""
    return (
        analysis.filter(F.col("Supplier").isNotNull())
        .groupBy("Supplier")
        .agg(sum_or_zero(F.col("Total_Spend")).alias("total_spend"))
    )


def pareto(analysis: DataFrame, spend: DataFrame | None = None) -> DataFrame:
    """Suppliers by spend with spend_share, cum_share and 1-based position.

    ``spend`` may carry precomputed (Supplier, total_spend) rows, e.g. from
    persisted supplier statistics, to avoid another pass over the lines.
    """
    spend = supplier_spend(analysis) if spend is None else spend.select("Supplier", "total_spend")
    ranked = running_total(
        spend,
        order=[F.col("total_spend").desc(), F.col("Supplier").asc()],
        value="total_spend",
        total_col="_running",
        position_col="position",
        grand_total_col="_grand",
    )
    grand_total = F.col("_grand")
    return ranked.select(
        "Supplier",
        "total_spend",
        safe_divide(F.col("total_spend"), grand_total).alias("spend_share"),
        safe_divide(F.col("_running"), grand_total).alias("cum_share"),
        "position",
    )


def pareto_of_any_amounts(spend: DataFrame) -> DataFrame:
    """As :func:`pareto`, for suppliers whose spend may be infinite or null.

    A supplier without a share has no cumulative share either; those after it
    go on from the shares before.
    """
    total = spend.agg(nan_to_null(F.sum("total_spend"))).scalar()
    shares = spend.select("Supplier", "total_spend", safe_divide(F.col("total_spend"), total).alias("spend_share"))
    order = [F.col("total_spend").desc_nulls_last(), F.col("Supplier").asc()]
    ranked = running_total(shares, order, "spend_share", "_running", "position")
    cum_share = F.when(F.col("spend_share").isNotNull(), F.col("_running"))
    return ranked.select("Supplier", "total_spend", "spend_share", cum_share.alias("cum_share"), "position")


def _n_80(table: DataFrame, threshold: float) -> F.Column:
    return table.agg((F.count_if(F.col("cum_share") <= threshold) + 1).alias("n_80")).scalar()


def pareto_cut(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Leading suppliers up to and including the first one past the threshold."""
    cut = table.filter(F.col("position") <= _n_80(table, threshold))
    return cut.select("Supplier", "total_spend", "cum_share").orderBy(F.col("cum_share").asc_nulls_last())


def pareto_summary(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row: suppliers, suppliers covering the threshold, their share and spend (none if empty)."""
    n_80 = _n_80(table, threshold)
    spend_80 = table.filter(F.col("position") <= n_80).agg(sum_or_zero(F.col("total_spend"))).scalar()
    agg = table.agg(F.count("*").alias("n_total"), F.sum("total_spend").alias("total_spend"))
    return agg.filter(F.col("n_total") > 0).select(
        F.col("n_total").cast("long").alias("n_total"),
        n_80.cast("long").alias("n_80"),
        (n_80 * 100.0 / F.col("n_total")).alias("pct_suppliers"),
        spend_80.alias("spend_80"),
        "total_spend",
        safe_divide(spend_80, F.col("total_spend")).alias("share_covered"),
    )


def pareto_curve(table: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` suppliers of the Pareto order, for the chart."""
    return (
        table.filter(F.col("position") <= n)
        .select("position", "Supplier", "total_spend", "cum_share")
        .orderBy("position")
    )
