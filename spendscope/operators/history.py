"""The successive states of every purchase order and when each one held.

Only the last line of an order in each load counts: the one with the greatest
``source_file``, then the greatest ``line_no``.  Those lines are kept whole in
``loaded_lines`` form, so drops may arrive again or out of order and still give
the same history.  An order has at most one counted line for each load, which
bounds the rows that the window of ``order_history`` sees for any one PO_ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.schema import REQUIRED_COLUMNS

#: The columns that make up the state of an order.
STATE_COLUMNS = [c for c in REQUIRED_COLUMNS if c != "PO_ID"]


def loaded_lines(lines: DataFrame) -> DataFrame:
    """The counted line of every non-null PO_ID in each load: its state and where it came from."""
    kept = ["source_file", "line_no", *STATE_COLUMNS]
    last = F.max_by(F.struct(*kept), F.struct("source_file", "line_no")).alias("_row")
    picked = lines.filter(F.col("PO_ID").isNotNull()).groupBy("PO_ID", "loaded_at").agg(last)
    return picked.select("PO_ID", "loaded_at", "_row.*")


def order_history(loaded: DataFrame) -> DataFrame:
    """One row per state of each order, numbered from 1, with the time from which and until which it held.

    Lines that repeat the state before them (nulls being equal) add nothing; a
    state that returns later is a new version.  The last version has no end.
    """
    by_load = Window.partitionBy("PO_ID").orderBy("loaded_at")
    state = F.struct(*STATE_COLUMNS)
    changes = loaded.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(by_load))).filter("_changed")
    return changes.select(
        "PO_ID",
        F.row_number().over(by_load).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_load).alias("valid_to"),
        *STATE_COLUMNS,
    )
