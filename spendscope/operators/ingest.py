"""From received CSV drops to typed order lines.

The manifest (one row per received file, with its header) decides which
files may be used; their lines are de-duplicated on (source_file, line_no),
cleaned of missing-value tokens and coerced to typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import null_if_missing_token, parse_decimal, parse_iso_date
from spendscope.operators.features import add_features
from spendscope.schema import (
    DATE_COLUMNS,
    EXTRA_TEXT_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_LINE_COLUMNS,
    REQUIRED_COLUMNS,
    TYPED_COLUMNS,
)

LINE_KEY = ["source_file", "line_no"]


def validate_file_headers(po_files: DataFrame) -> DataFrame:
    """Per received file, the required columns its header lacks.

    A name counts as present only when a header entry equals it exactly.
    Returns ``file_name, missing_columns, accepted``; a row-wise projection.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    # array_contains is NULL (not false) for a header holding a NULL entry.
    missing = F.filter(
        required, lambda name: ~F.coalesce(F.array_contains(F.col("header"), name), F.lit(False))
    )
    return po_files.select(
        "file_name",
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def accepted_files(po_files: DataFrame) -> DataFrame:
    """Names of the files whose header carries every required column."""
    return (
        validate_file_headers(po_files)
        .filter("accepted")
        .select(F.col("file_name").alias("source_file"))
    )


def clean_tokens(lines: DataFrame) -> DataFrame:
    """Turn missing-value tokens into NULL in the business and free-text columns."""
    text_cols = set(REQUIRED_COLUMNS + EXTRA_TEXT_COLUMNS)
    return lines.select(
        *[
            null_if_missing_token(c).alias(c) if c in text_cols else F.col(c)
            for c in RAW_LINE_COLUMNS
        ]
    )


def accepted_lines(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Lines of accepted files only; lines of rejected or unlisted files are dropped.

    A left-semi join against the manifest: Spark broadcasts the accepted-file
    list when its measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise.
    """
    return po_lines.join(accepted_files(po_files), "source_file", "left_semi")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once (both are never NULL).

    Lines read twice are exact copies, so keeping any one of them is exact.
    Lines are dealt by key before they are compared: comparing them where they are
    read as well would sort all lines of a file split, which take many times the
    memory of the compressed split.
    """
    return lines.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def read_raw_lines(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Accepted raw lines, each (source_file, line_no) once, tokens nulled."""
    return clean_tokens(unique_lines(accepted_lines(po_lines, po_files)))


def coerce_types(raw: DataFrame) -> DataFrame:
    """Parse dates (strict yyyy-MM-dd) and numbers; unparseable values become NULL."""
    return raw.select(
        *[
            parse_iso_date(c).alias(c)
            if c in DATE_COLUMNS
            else parse_decimal(c).alias(c)
            if c in NUMERIC_COLUMNS
            else F.col(c)
            for c in raw.columns
        ]
    )


def coerce_raw_types(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Typed order lines of the accepted files."""
    return coerce_types(read_raw_lines(po_lines, po_files))


def build_features(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Typed order lines of the accepted files with the derived columns appended."""
    return add_features(coerce_raw_types(po_lines, po_files))


def received_features(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """The lines of ``build_features`` as often as they were read, for results that copies of a line do not change.

    Leaving out copies takes a shuffle of all lines, which is saved here.
    """
    return add_features(coerce_types(clean_tokens(accepted_lines(po_lines, po_files))))


def quarantine_lines(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Every received line that is not loaded, or loaded with a value lost, as received, with the reason.

    ``reason`` is ``unlisted_file``, ``rejected_file`` (``faulty_columns`` are the
    required columns its header lacks) or ``unreadable_value`` (the columns whose
    text is no date or number).  Missing values are no reason.  Lines are judged
    before copies are left out, so that only faulty ones are shuffled.
    """
    headers = validate_file_headers(po_files).withColumnRenamed("file_name", "source_file")
    read = {c: null_if_missing_token(c) for c in TYPED_COLUMNS}
    parsed = {c: parse_iso_date(read[c]) if c in DATE_COLUMNS else parse_decimal(read[c]) for c in TYPED_COLUMNS}
    lost = F.array_compact(F.array(*[F.when(read[c].isNotNull() & parsed[c].isNull(), F.lit(c)) for c in TYPED_COLUMNS]))
    judged = po_lines.join(headers, "source_file", "left").withColumn("_lost", lost)
    reason = (
        F.when(F.col("accepted").isNull(), "unlisted_file")
        .when(~F.col("accepted"), "rejected_file")
        .when(F.size("_lost") > 0, "unreadable_value")
    )
    faulty = F.when(F.col("accepted"), F.col("_lost")).otherwise(F.coalesce("missing_columns", F.array().cast("array<string>")))
    text = [c for c in RAW_LINE_COLUMNS if c not in (*LINE_KEY, "loaded_at")]
    named = judged.select(*LINE_KEY, reason.alias("reason"), faulty.alias("faulty_columns"), *text, "loaded_at")
    return unique_lines(named.filter("reason IS NOT NULL"))


def _failure_flags(raw: DataFrame) -> list:
    """Per typed column, (present, failed) boolean expressions over token-cleaned text."""
    flags = []
    for c in TYPED_COLUMNS:
        parsed = parse_iso_date(c) if c in DATE_COLUMNS else parse_decimal(c)
        present = F.col(c).isNotNull()
        flags.append((c, present, present & parsed.isNull()))
    return flags


def coercion_failures(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Per typed column: values present as text, values that failed to parse, and their share.

    One pass: both counts of all six columns come from a single aggregate,
    then the one-row result is unpivoted.
    """
    raw = read_raw_lines(po_lines, po_files)
    aggs = []
    for c, present, failed in _failure_flags(raw):
        aggs.append(F.count_if(present).alias(f"{c}__present"))
        aggs.append(F.count_if(failed).alias(f"{c}__failed"))
    one = raw.agg(*aggs)
    stacked = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__present").alias("present"),
                        F.col(f"{c}__failed").alias("failed"),
                    )
                    for c in TYPED_COLUMNS
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.select(
        "column_name",
        "present",
        "failed",
        F.round(
            F.when(F.col("present") > 0, F.col("failed") * 100.0 / F.col("present")), 2
        ).alias("failed_pct"),
    )


def file_load_audit(po_lines: DataFrame, po_files: DataFrame) -> DataFrame:
    """Per received file: lines read, repeated reads, acceptance, lines loaded, lines with failures.

    Lines are first reduced to one row per (source_file, line_no) carrying
    the read count and a failure flag, then rolled up per file; partial
    aggregation keeps a file holding a large share of lines from landing in
    one task. Files without lines get zeros.
    """
    cleaned = clean_tokens(po_lines)
    any_failure = F.lit(False)
    for _, _, failed in _failure_flags(cleaned):
        any_failure = any_failure | failed
    per_line = cleaned.groupBy(*LINE_KEY).agg(
        F.count("*").alias("reads"), F.max(any_failure.cast("int")).alias("failure")
    )
    per_file = per_line.groupBy("source_file").agg(
        F.sum("reads").alias("lines_read"),
        F.count("*").alias("distinct_lines"),
        F.sum("failure").alias("failed_lines"),
    )
    headers = validate_file_headers(po_files)
    joined = headers.join(
        per_file, headers["file_name"] == per_file["source_file"], "left"
    )
    lines_read = F.coalesce(F.col("lines_read"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    accepted = F.col("accepted")
    return joined.select(
        "file_name",
        lines_read.alias("lines_read"),
        distinct.alias("distinct_lines"),
        (lines_read - distinct).alias("repeated_reads"),
        accepted.alias("accepted"),
        F.when(accepted, distinct).otherwise(F.lit(0)).cast("long").alias("lines_loaded"),
        F.when(accepted, F.coalesce(F.col("failed_lines"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("lines_with_failure"),
    )
