"""Structured Streaming over arriving CSV drops.

Manifest entries of received files can be streamed on their own:
``validate_arriving_files`` publishes each file's header check as it arrives.

Drops land as Parquet files of raw lines (the ``po_lines_csv`` layout) in a
landing folder, oldest load first.  Every job here reads them with the file
stream source, keeps only lines of files whose header passed the check (a
stream-static semi-join with the manifest), takes each line once by its
(source_file, line_no), and then:

* appends enriched lines to the processed table (exactly-once file sink);
* keeps running aggregates (KPIs, monthly trend, supplier spend, data
  quality) in the state store and publishes each micro-batch's result as a
  new complete version of a result table;
* merges each micro-batch into the current-state table by PO_ID.

Progress lives in the checkpoint folder, so a stopped job resumes where it
left off without losing or repeating lines.  Late lines (old order dates)
are ordinary input: no watermark ever drops a line for being late.

Lines can arrive before the manifest lists their file.  ``admit_lines`` stands
before the other jobs: it passes on the lines of accepted files and keeps those of
unlisted files waiting; each start first passes on what has been listed since.
The manifest is read when a query starts, so jobs started per arrival
(``available_now=True``, the default) see all files received so far.

Line de-duplication keeps every (source_file, line_no) key it has seen, since
nothing is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.operators.features import add_features, default_context, delivered
from spendscope.operators.ingest import LINE_KEY, accepted_files, clean_tokens, coerce_types, validate_file_headers
from spendscope.operators.kpis import is_delivered_row, kpi_columns
from spendscope.functions import safe_divide, sum_or_zero
from spendscope.schema import PROCESSED_LINE_COLUMNS, RAW_LINES_SCHEMA
from spendscope.sources import po_state, processed
from spendscope.streaming.line_intervals import first_arrivals


MANIFEST_SCHEMA = (
    "file_name string, received_at timestamp, header array<string>, delimiter string, encoding string, byte_size bigint"
)


def manifest_drops(spark: SparkSession, landing_glob: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming DataFrame of manifest rows (one per received file) from the files matching ``landing_glob``."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_glob)


def validate_arriving_files(
    manifest: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving file's header check (missing required columns, accepted) to ``table_dir``.

    The check is a row-wise projection, so the stream needs no state; the
    file sink writes every manifest row's result exactly once.
    """
    out = validate_file_headers(manifest)
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    return _run(writer, available_now)


def line_drops(spark: SparkSession, landing_glob: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming DataFrame of raw lines from the drop files matching ``landing_glob``."""
    reader = spark.readStream.schema(RAW_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_glob)


def _sort_by_listing(lines: DataFrame, po_files: DataFrame, gate_dir: str) -> None:
    """Pass on lines of accepted files, keep those of unlisted files waiting, leave out rejected ones.

    Waiting lines are counted while the others are written, so the lines are read
    a second time only where some have to wait.
    """
    listed = validate_file_headers(po_files).groupBy(F.col("file_name").alias("source_file")).agg(F.bool_or("accepted").alias("_accepted"))
    counts = Observation()
    judged = lines.join(listed, "source_file", "left").observe(counts, F.count_if(F.col("_accepted").isNull()).alias("waiting"))
    processed.write_version(judged.filter("_accepted").select(*lines.columns), f"{gate_dir}/admitted")
    if counts.get["waiting"]:
        processed.write_version(lines.join(listed, "source_file", "left_anti"), f"{gate_dir}/waiting")


def admit_lines(lines: DataFrame, po_files: DataFrame, gate_dir: str, available_now: bool = True) -> StreamingQuery:
    """Pass lines on to ``admitted_drops`` as soon as the manifest lists their file.

    Lines that were waiting are looked at again at every start.  A stop at any
    point can pass lines on twice, never lose them; the jobs behind it take
    every line once.
    """
    spark = lines.sparkSession
    seen = processed.complete_folders(spark, f"{gate_dir}/looked_at")
    done = {r.path for r in spark.read.parquet(*seen).collect()} if seen else set()
    waiting = [p for p in processed.complete_folders(spark, f"{gate_dir}/waiting") if p not in done]
    if waiting:
        _sort_by_listing(spark.read.schema(RAW_LINES_SCHEMA).parquet(*waiting), po_files, gate_dir)
        processed.write_version(spark.createDataFrame([(p,) for p in waiting], "path string"), f"{gate_dir}/looked_at")

    writer = lines.writeStream.option("checkpointLocation", f"{gate_dir}/progress").foreachBatch(
        lambda batch, _: _sort_by_listing(batch, po_files, gate_dir)
    )
    return _run(writer, available_now)


def admitted_drops(spark: SparkSession, gate_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of the lines that ``admit_lines`` has passed on."""
    return line_drops(spark, f"{gate_dir}/admitted/v-*/*.parquet", files_per_batch)


def _accepted(lines: DataFrame, po_files: DataFrame | None) -> DataFrame:
    """Lines of the files that the manifest accepts.

    The manifest is read once, when the stream starts.  Lines from
    ``admitted_drops`` have been checked against the current one: pass None
    for them, or those of files listed later would be lost.
    """
    return lines if po_files is None else lines.join(accepted_files(po_files), "source_file", "left_semi")


def accepted_unique_lines(lines: DataFrame, po_files: DataFrame | None = None, by_interval: bool = False) -> DataFrame:
    """Lines of accepted files, each (source_file, line_no) once, missing-value tokens nulled.

    ``by_interval`` remembers intervals of line numbers instead of every line,
    which keeps the state small; it needs the RocksDB state store.
    """
    accepted = _accepted(lines, po_files)
    return clean_tokens(first_arrivals(accepted) if by_interval else accepted.dropDuplicates(LINE_KEY))


def _enriched(cleaned: DataFrame) -> DataFrame:
    return add_features(coerce_types(cleaned)).select(*PROCESSED_LINE_COLUMNS)


def enriched_lines(lines: DataFrame, po_files: DataFrame | None = None, by_interval: bool = False) -> DataFrame:
    """Accepted, unique lines, typed and with the derived columns (processed layout)."""
    return _enriched(accepted_unique_lines(lines, po_files, by_interval))


def received_lines(lines: DataFrame, po_files: DataFrame | None = None) -> DataFrame:
    """The same lines as often as they arrive, which needs no state.

    For ``merge_latest_state``, which copies of a line do not change, and for
    reports that leave out copies themselves (``with_copies``).
    """
    return _enriched(clean_tokens(_accepted(lines, po_files)))


def _counted(rows: DataFrame, with_copies: bool, *columns: str | Column) -> DataFrame:
    """These columns of the rows that a report counts, each line once.

    Copies of a line are alike, so a report counts all of them or none. Leaving them
    out here means to move and remember only the lines and columns that count.
    """
    return rows.select(*LINE_KEY, *columns).dropDuplicates(LINE_KEY) if with_copies else rows.select(*columns)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_processed(
    lines: DataFrame, po_files: DataFrame | None, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, by_interval: bool = False,
) -> StreamingQuery:
    """Append enriched lines to the processed table at ``table_dir`` (exactly once)."""
    out = enriched_lines(lines, po_files, by_interval)
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    return _run(writer, available_now)


def publish_versions(
    result: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, writing each result as a new table version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        processed.write_version(batch, result_dir)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    return _run(writer, available_now)


def running_kpis(enriched: DataFrame) -> DataFrame:
    """Headline KPIs over the default context of the enriched stream (one row)."""
    return default_context(enriched).groupBy().agg(*kpi_columns(is_delivered_row()))


def running_monthly_trend(enriched: DataFrame, with_copies: bool = False) -> DataFrame:
    """Spend and savings per order month of delivered lines in the default context.

    Pass ``with_copies`` for lines that can come more than once, as from ``received_lines``.
    """
    month = F.trunc("Order_Date", "MM").alias("month")
    rows = _counted(delivered(default_context(enriched)), with_copies, month, "Total_Spend", "Savings")
    return rows.groupBy("month").agg(
        sum_or_zero(F.col("Total_Spend")).alias("total_spend"),
        sum_or_zero(F.col("Savings")).alias("total_savings"),
    )


def running_supplier_spend(enriched: DataFrame, with_copies: bool = False) -> DataFrame:
    """Delivered line count, spend and savings per non-null supplier.

    Pass ``with_copies`` for lines that can come more than once, as from ``received_lines``.
    """
    named = delivered(enriched).filter(F.col("Supplier").isNotNull())
    rows = _counted(named, with_copies, "Supplier", "Total_Spend", "Savings")
    return rows.groupBy("Supplier").agg(
        F.count("*").alias("lines"),
        sum_or_zero(F.col("Total_Spend")).alias("total_spend"),
        sum_or_zero(F.col("Savings")).alias("total_savings"),
    )


_DQ_COLUMNS = {
    "Supplier": "missing_supplier_rate",
    "Order_Date": "missing_order_date_rate",
    "Delivery_Date": "missing_delivery_date_rate",
    "Defective_Units": "missing_defective_units_rate",
}


def running_data_quality(lines: DataFrame, po_files: DataFrame | None = None) -> DataFrame:
    """Row count, duplicate PO_ID rate and missing rates of the typed lines (one row).

    Two de-duplicated branches feed one aggregate: unique lines (for the
    counts) and first sightings of each PO_ID (for the distinct count).
    """
    typed = coerce_types(accepted_unique_lines(lines, po_files))
    line_rows = typed.select(
        F.lit(1).alias("line"),
        F.lit(0).alias("first_id"),
        *[F.col(c).isNull().cast("int").alias(c) for c in _DQ_COLUMNS],
    )
    ids = clean_tokens(_accepted(lines, po_files)).filter(F.col("PO_ID").isNotNull()).dropDuplicates(["PO_ID"])
    id_rows = ids.select(
        F.lit(0).alias("line"), F.lit(1).alias("first_id"), *[F.lit(0).alias(c) for c in _DQ_COLUMNS]
    )
    totals = line_rows.unionByName(id_rows).groupBy().agg(
        F.sum("line").cast("long").alias("total_rows"),
        F.sum("first_id").alias("ids"),
        *[F.sum(c).alias(c) for c in _DQ_COLUMNS],
    )
    total = F.col("total_rows").cast("double")
    return totals.select(
        "total_rows",
        safe_divide(F.col("total_rows") - F.col("ids"), total).alias("duplicate_po_id_rate"),
        *[safe_divide(F.col(c).cast("double"), total).alias(alias) for c, alias in _DQ_COLUMNS.items()],
    )


def merge_latest_state(
    enriched: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every micro-batch into the state at ``state_dir`` by PO_ID (latest load wins).

    Copies of a line change nothing, so ``received_lines`` will do, without state.
    Each merge writes only the batch's own current rows; read the table with
    ``sources.po_state.read_current``.  Re-running a batch after a failure
    merges the same lines again, which changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        po_state.add_drop(batch.select(*PROCESSED_LINE_COLUMNS), state_dir)

    writer = enriched.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _run(writer, available_now)
