"""Batch jobs over the received CSV drops: header checks, typed lines, the
processed table, the per-file audit and the current-state merge.

Each job takes a SparkSession and a tables folder holding ``po_lines_csv``
(the raw lines of every received file) and ``po_files`` (the manifest).
Jobs that write take a target folder; without one they write into a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import ingest, latest, ledger, spellings, suppliers
from spendscope.operators.features import add_features, delivered, procurement_features
from spendscope.operators.history import loaded_lines, order_history
from spendscope.operators.latest import RECENCY, latest_per_po
from spendscope.schema import PROCESSED_LINE_COLUMNS
from spendscope.session import new_work_dir, session_for_large_shuffles, shared_dir
from spendscope.sources import po_state, processed
from spendscope.sources.csv_files import read_csv_drop, read_received_files
from spendscope.sources.tables import read_po_files, read_po_lines, read_procurement

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw lines and the manifest of a tables folder, in a session for jobs over all lines."""
    spark = session_for_large_shuffles(spark)
    return read_po_lines(spark, tables_dir), read_po_files(spark, tables_dir)


def validate_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: missing required columns and acceptance."""
    return ingest.validate_file_headers(read_po_files(spark, tables_dir))


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as text, each (source_file, line_no) once, tokens nulled."""
    return ingest.read_raw_lines(*_inputs(spark, tables_dir))


def coerce_raw_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines with dates and numbers parsed."""
    return ingest.coerce_raw_types(*_inputs(spark, tables_dir))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed lines with lead time, spend, savings, rates and flags."""
    return ingest.build_features(*_inputs(spark, tables_dir))


def coercion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column, values present as text that did not parse."""
    return ingest.coercion_failures(*_inputs(spark, tables_dir))


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: reads, repeats, acceptance, lines loaded and lines with failures."""
    return ingest.file_load_audit(*_inputs(spark, tables_dir))


def load_and_prepare(
    spark: SparkSession, csv_path: str, delimiter: str = ",", encoding: str = "utf-8"
) -> DataFrame:
    """Read received CSV file(s) as text, check the header, type the values and derive the features.

    Raises ValueError naming missing required columns.  Lines carry their
    file name as ``source_file``; extra columns are kept.
    """
    return add_features(ingest.coerce_types(read_csv_drop(spark, csv_path, delimiter, encoding)))


def report_rejected(po_files: DataFrame, sample: int = 20) -> DataFrame:
    """Files rejected by the header check, with their missing columns; logs a sample."""
    rejected = ingest.validate_file_headers(po_files).filter(~F.col("accepted"))
    for row in rejected.take(sample):
        log.warning("rejected %s: missing %s", row["file_name"], list(row["missing_columns"]))
    return rejected


REJECTED_SUFFIX = "_rejected_files"


def write_processed_table(po_lines: DataFrame, po_files: DataFrame, table_dir: str) -> str:
    """Validate headers, read, type, derive and write a new version of the processed table.

    The header check runs first and its rejected files (with their missing
    columns) are written beside the table, in ``<table_dir>_rejected_files``,
    as a version of their own.  Lines of rejected files are left out; the job
    itself still succeeds.  Returns the path of the written table version.
    """
    rejected = report_rejected(po_files)
    processed.write_version(rejected, table_dir.rstrip("/") + REJECTED_SUFFIX)
    return processed.write_lines_by_month(ingest.build_features(po_lines, po_files), table_dir)


def load_received_files(spark: SparkSession, folder: str, po_files: DataFrame, table_dir: str) -> DataFrame:
    """Load a folder of received CSV files into the processed table at ``table_dir``; returns the rows as written.

    Headers are checked in the manifest before any file is opened, so only
    accepted files are read.  Rejected ones are listed as ``write_processed_table`` does.
    """
    accepted = po_files.join(ingest.accepted_files(po_files).withColumnRenamed("source_file", "file_name"), "file_name", "left_semi")
    return processed.read_lines(spark, write_processed_table(read_received_files(spark, folder, accepted), po_files, table_dir))


def rejected_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The files rejected by the newest build of the processed table at ``table_dir``."""
    return processed.read_latest(spark, table_dir.rstrip("/") + REJECTED_SUFFIX)


def load_prepared_table(
    spark: SparkSession,
    po_lines: DataFrame,
    po_files: DataFrame,
    table_dir: str,
    refresh: bool = False,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """The processed table at ``table_dir``, built first only when absent, incomplete or refreshed.

    With ``start`` or ``end``, only the order months from that of ``start`` to that of ``end``.
    """
    version = None if refresh else processed.latest_complete_version(spark, table_dir)
    return processed.read_lines(spark, version or write_processed_table(po_lines, po_files, table_dir), start, end)


def build_processed_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the processed table from the drops and return the rows as written."""
    target = table_dir or new_work_dir(spark, "processed")
    return processed.read_lines(spark, write_processed_table(*_inputs(spark, tables_dir), target))


def load_prepared(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str | None = None,
    refresh: bool = False,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return the processed table (or some order months of it), reusing a complete one at ``table_dir`` when present."""
    target = table_dir or new_work_dir(spark, "processed")
    return load_prepared_table(spark, *_inputs(spark, tables_dir), target, refresh, start, end)


def _unmerged_files(po_lines: DataFrame, po_files: DataFrame, merged: list[str]) -> DataFrame:
    """The accepted files with lines that none of the tables ``merged`` names."""
    new = po_lines.select("source_file").distinct().join(ingest.accepted_files(po_files), "source_file", "left_semi")
    if merged:
        new = new.join(po_lines.sparkSession.read.parquet(*merged), "source_file", "left_anti")
    return new.checkpoint()


def _entries(po_files: DataFrame, files: DataFrame) -> DataFrame:
    """The manifest entries of some files.

    Spark knows the size of the manifest but not that of a checkpoint, so lines joined
    with these entries need no shuffle, unlike lines joined with ``files`` itself.
    """
    return po_files.join(files.select(F.col("source_file").alias("file_name")), "file_name", "left_semi")


def merge_new_drops(po_lines: DataFrame, po_files: DataFrame, state_dir: str, add: Callable[[DataFrame, str], str] = po_state.add_drop) -> None:
    """Merge the lines of accepted files that the state at ``state_dir`` has not seen yet.

    ``add`` writes the processed lines of the new files into the state; lines that
    were read twice come twice, and it has to keep one of them.  The
    names of merged files are recorded once their rows are written; after a
    stop in between, the same files are merged again, which changes nothing.
    """
    spark = po_lines.sparkSession
    shared_dir(spark)
    merged = f"{state_dir.rstrip('/')}/merged_files"
    new = _unmerged_files(po_lines, po_files, processed.complete_folders(spark, merged))
    if new.isEmpty():
        return
    rows = ingest.received_features(po_lines, _entries(po_files, new))
    add(rows.select(*PROCESSED_LINE_COLUMNS), state_dir)
    processed.write_version(new, merged)


def upsert_latest_po_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the drops that are new to the state folder; returns one current row per PO_ID.

    A run reads and writes only lines of files that earlier runs on the same
    folder have not merged.  Latest-wins merging is associative, so drops merged
    one at a time or all at once end in the same table.
    """
    work = state_dir or new_work_dir(spark, "po-state")
    lines, files = _inputs(spark, tables_dir)
    merge_new_drops(lines, files, work)
    current = po_state.read_current(spark, work)
    if current is None:
        return latest_per_po(ingest.build_features(lines, files).select(*PROCESSED_LINE_COLUMNS))
    return current


def po_state_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every state that each purchase order had in successive drops, and from when to when it held.

    The folder keeps one line per order and load.  A run adds the lines of
    files that earlier runs on it have not merged, and writes nothing else.
    """
    work = history_dir or new_work_dir(spark, "po-history")
    lines, files = _inputs(spark, tables_dir)
    merge_new_drops(lines, files, work, lambda new, folder: processed.write_version(loaded_lines(new), folder))
    parts = processed.complete_folders(spark, work)
    stored = spark.read.parquet(*parts) if parts else ingest.build_features(lines, files)
    # An interrupted run can have stored some lines twice, and one load can span several runs; one run alone stores each once.
    return order_history(stored if len(parts) == 1 else loaded_lines(stored))


def _latest_load(lines: DataFrame, files: DataFrame) -> Column:
    """The date (UTC) of the latest load of an accepted file."""
    loaded = ingest.accepted_lines(lines, files).agg(F.max("loaded_at").alias("at"))
    in_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("at").cast("timestamp_ntz"))
    return loaded.select(in_utc.cast("date")).scalar()


def undelivered_orders(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Orders still open after all drops, per supplier and status, as of the latest load."""
    as_of = _latest_load(*_inputs(spark, tables_dir))
    return latest.undelivered_orders(upsert_latest_po_state(spark, tables_dir, state_dir), as_of)


def orders_to_chase(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every order still open after all drops, with its age against the lead times of its supplier."""
    as_of = _latest_load(*_inputs(spark, tables_dir))
    return latest.orders_to_chase(upsert_latest_po_state(spark, tables_dir, state_dir), as_of)


def quarantine_lines(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the lines that can't be loaded whole to a table of their own, with the reason; returns them as written."""
    faulty = ingest.quarantine_lines(*_inputs(spark, tables_dir))
    return spark.read.parquet(processed.write_version(faulty, table_dir or new_work_dir(spark, "quarantine")))


def consolidated_scorecard(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One scorecard over the warehouse lines and the received orders, with a supplier's spellings taken together."""
    lines, files = _inputs(spark, tables_dir)
    warehouse = read_procurement(lines.sparkSession, tables_dir)
    names = warehouse.select("Supplier").unionByName(ingest.read_raw_lines(lines, files).select("Supplier"))
    columns = ["Supplier", "PO_ID", "Total_Spend", "Savings", "Lead_Time_Days", "Is_Compliant", "Defect_Rate"]
    orders = delivered(upsert_latest_po_state(spark, tables_dir, state_dir)).select(*columns)
    rows = delivered(procurement_features(warehouse)).select(*columns).unionByName(orders)
    return suppliers.consolidated_scorecard(rows, spellings.supplier_spellings(names))


def _committed(spark: SparkSession, store: str, part: str) -> list[str]:
    """Folders of one part, such as ``state`` or ``files``, of every update that is on record."""
    records = processed.complete_folders(spark, f"{store.rstrip('/')}/updates")
    names = [row.name for row in spark.read.parquet(*records).collect()] if records else []
    return [f"{store.rstrip('/')}/{name}/{part}" for name in names]


def update_scorecard(po_lines: DataFrame, po_files: DataFrame, store: str) -> None:
    """Bring the supplier figures at ``store`` up to date with the files that it has not seen yet.

    An update stores the new states of the orders in those files and, for
    each supplier, what they add to its figures, less what the same orders'
    earlier states had added.  Lines of earlier files are not read again.  An
    update counts once its name is on record, which is the last step: after a
    stop anywhere before, the same files are taken again and the unfinished
    update is ignored.  One process at a time may update a store.
    """
    spark = po_lines.sparkSession
    shared_dir(spark)
    new = _unmerged_files(po_lines, po_files, _committed(spark, store, "files"))
    if new.isEmpty():
        return
    columns = ["PO_ID", *RECENCY, *ledger.ORDER_COLUMNS]
    rows = ingest.build_features(po_lines, _entries(po_files, new)).select(*columns).checkpoint()
    fresh = latest_per_po(rows).checkpoint()
    name = f"update-{uuid.uuid4().hex}"
    place = f"{store.rstrip('/')}/{name}"
    current, moves = fresh, fresh.withColumn("sign", F.lit(1))
    if stored := _committed(spark, store, "state"):
        before = latest_per_po(spark.read.parquet(*stored).join(fresh.select("PO_ID"), "PO_ID", "left_semi").select(*columns)).checkpoint()
        current = latest_per_po(before.unionByName(fresh))
        moves = current.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))
    current.write.parquet(f"{place}/state")
    ledger.supplier_ledger(moves).write.parquet(f"{place}/ledger")
    ledger.lead_time_ledger(moves).write.parquet(f"{place}/lead_times")
    suppliers.order_sketches(delivered(rows)).write.parquet(f"{place}/orders")
    new.write.parquet(f"{place}/files")
    processed.write_version(spark.createDataFrame([(name,)], "name string"), f"{store.rstrip('/')}/updates")


def _maintained(spark: SparkSession, tables_dir: str, store: str | None, part: str, schema: str) -> DataFrame:
    """One part of the supplier figures at ``store``, brought up to date first."""
    store = store or new_work_dir(spark, "suppliers")
    update_scorecard(read_po_lines(spark, tables_dir), read_po_files(spark, tables_dir), store)
    stored = _committed(spark, store, part)
    return spark.read.parquet(*stored) if stored else spark.createDataFrame([], schema)


def maintain_supplier_scorecard(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The scorecard of every supplier over the latest state of all received orders, kept in ``store`` between runs.

    A run reads only the lines of files that are new to the store and the
    stored states of the orders in them; the figures come from the stored sums.
    """
    return ledger.scorecard(_maintained(spark, tables_dir, store, "ledger", "Supplier string, measure string, scale int, amount decimal(38,0)"))


def maintain_lead_times(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Mean and exact median lead time of every supplier over the latest state of all received orders.

    They come from numbers of deliveries by days, kept in the same ``store`` and corrected in the same way as the scorecard.
    """
    return ledger.lead_times(_maintained(spark, tables_dir, store, "lead_times", "Supplier string, days int, deliveries long"))


def orders_delivered_approx(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """About how many distinct orders each supplier delivered in any received line, from one stored sketch for each drop."""
    return suppliers.orders_from_sketches(_maintained(spark, tables_dir, store, "orders", "Supplier string, orders binary"))


def spend_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, spend and savings of each order month as they were known at the end of each load month."""
    return ledger.spend_development(ingest.build_features(*_inputs(spark, tables_dir)))
