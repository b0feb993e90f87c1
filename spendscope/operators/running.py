"""Running totals in a global order without funnelling rows into one task.

A window with an ORDER BY but no PARTITION BY moves every row to a single
partition.  Instead the rows are range-partitioned and sorted by the order
key, the sorted result is checkpointed to the shared folder (which freezes
the partition boundaries, so every later pass sees the same partitions),
each partition's total is computed, and the running total of each row is
its partition's offset plus its running total inside the partition.  Only
the per-partition totals, one row per partition, are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import shared_dir

_PART = "_part"


def running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    total_col: str,
    position_col: str,
    grand_total_col: str | None = None,
) -> DataFrame:
    """Add ``total_col`` (sum of ``value`` over this row and all before it) and a
    1-based ``position_col`` in the global order ``order``; with
    ``grand_total_col``, also the sum of ``value`` over all rows (taken from
    the per-partition totals, so no second pass over the input).

    ``order`` must be a total order (end it with a unique key) so that the
    result does not depend on how rows are split into partitions.  NULL
    values add nothing; a row whose running total covers only NULLs gets
    NULL, as SQL's windowed SUM does.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    parts = ordered.withColumn(_PART, F.spark_partition_id())

    # One row per partition: bounded by the partition count, not the data.
    stats = parts.groupBy(_PART).agg(
        F.sum(value).alias("_psum"), F.count(value).alias("_pvals"), F.count("*").alias("_prows")
    )
    # Both windows sum in partition order, so every evaluation adds the same
    # floating-point figures in the same order and gets the same totals.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = stats.select(
        _PART,
        F.coalesce(F.sum("_psum").over(before), F.lit(0.0)).alias("_off_sum"),
        F.coalesce(F.sum("_pvals").over(before), F.lit(0)).alias("_off_vals"),
        F.coalesce(F.sum("_prows").over(before), F.lit(0)).alias("_off_rows"),
        F.sum("_psum").over(everything).alias("_grand"),
    )

    local = Window.partitionBy(_PART).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = parts.select(
        "*",
        F.sum(value).over(upto).alias("_lsum"),
        F.count(value).over(upto).alias("_lvals"),
        F.row_number().over(local).alias("_lrow"),
    )
    joined = with_local.join(F.broadcast(offsets), _PART)
    seen_values = F.col("_off_vals") + F.col("_lvals")
    running = F.when(seen_values > 0, F.col("_off_sum") + F.coalesce(F.col("_lsum"), F.lit(0.0)))
    extra = [F.col("_grand").alias(grand_total_col)] if grand_total_col else []
    return joined.select(
        *df.columns,
        running.alias(total_col),
        (F.col("_off_rows") + F.col("_lrow")).cast("long").alias(position_col),
        *extra,
    )


def rank_desc(df: DataFrame, group: str, values: dict[str, str]) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY group ORDER BY value DESC NULLS LAST)`` for several
    value columns at once, computed without gathering a group in one task.

    ``values`` maps each value column to the name of its rank column.  A
    row's rank is 1 plus the number of rows of its group with a larger value;
    rows with a NULL value share the rank after all non-NULL ones.  The counts
    come from one row per distinct (value column, group, value), stacked for
    all value columns: one running total of those counts in (column, group,
    value descending) order, by ``running_total``, gives the rows before each
    value; subtracting the rows before its group (the group's smallest such
    figure) leaves the rows of the group above it.  A group holding many
    rows or many tied values is split like any other range of the order.
    NULL groups are a group of their own.

    The input is checkpointed first: ranks are joined back on the values,
    and floating-point sums recomputed by another job may differ in the last
    bit, so both uses must read the same stored values.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    stacked = None
    for i, value in enumerate(values):
        part = (
            df.filter(F.col(value).isNotNull())
            .groupBy(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
            .agg(F.count("*").alias("_cnt"))
            .withColumn("_m", F.lit(i))
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    ordered = running_total(
        stacked,
        order=[F.col("_m").asc(), F.col("_g").asc_nulls_first(), F.col("_v").desc()],
        value="_cnt",
        total_col="_run",
        position_col="_pos",
    ).select("_m", "_g", "_v", "_cnt", (F.col("_run") - F.col("_cnt")).alias("_before"))
    per_group = ordered.groupBy(F.col("_m").alias("_pm"), F.col("_g").alias("_pg")).agg(
        F.min("_before").alias("_group_before"), F.sum("_cnt").alias("_group_values")
    )
    above = ordered.join(per_group, (F.col("_m") == F.col("_pm")) & F.col("_g").eqNullSafe(F.col("_pg"))).select(
        "_m", "_g", "_v", (F.col("_before") - F.col("_group_before") + 1).cast("int").alias("_rank_value")
    )
    out = df
    for i, (value, rank_col) in enumerate(values.items()):
        hits = above.filter(F.col("_m") == i).select(
            F.col("_g").alias(f"_g{i}"), F.col("_v").alias(f"_v{i}"), F.col("_rank_value").alias(f"_r{i}")
        )
        nulls = per_group.filter(F.col("_pm") == i).select(
            F.col("_pg").alias(f"_ng{i}"), (F.col("_group_values") + 1).cast("int").alias(f"_n{i}")
        )
        cols = out.columns
        joined = out.join(
            hits,
            F.col(group).eqNullSafe(F.col(f"_g{i}")) & (F.col(value).cast("double") == F.col(f"_v{i}")),
            "left",
        ).join(nulls, F.col(group).eqNullSafe(F.col(f"_ng{i}")), "left")
        rank = F.when(F.col(value).isNotNull(), F.col(f"_r{i}")).otherwise(F.coalesce(F.col(f"_n{i}"), F.lit(1)))
        out = joined.select(*cols, rank.alias(rank_col))
    return out
