"""Readers for the tables a procurement analytics job consumes.

A *tables folder* holds one Parquet dataset per table (``<name>.parquet``,
a file or a folder of part files).  Readers only declare the scan; Catalyst
prunes columns and pushes filters down into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources.processed import path_exists

# Tables of the procurement domain.
PO_LINES = "po_lines_csv"  # raw order lines from received CSV drops
PO_FILES = "po_files"  # manifest of received files and their headers
PROCUREMENT = "procurement"  # typed warehouse copy of order lines
SAVED_VIEWS = "saved_views"  # dashboard filter selections saved by users


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_procurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed warehouse order lines (dates are local date-times)."""
    return read_table(spark, tables_dir, PROCUREMENT)


def read_po_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines as loaded from the CSV drops, every field text."""
    return read_table(spark, tables_dir, PO_LINES)


def read_po_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the received CSV files."""
    return read_table(spark, tables_dir, PO_FILES)


def read_saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard filter selections saved by users."""
    return read_table(spark, tables_dir, SAVED_VIEWS)


def register_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = (PROCUREMENT, SAVED_VIEWS, PO_LINES, PO_FILES)) -> list[str]:
    """Register the tables of a folder as temporary views for ``spark.sql``.

    Only tables present in the folder are registered; returns their names.
    """
    registered = []
    for name in names:
        if path_exists(spark, table_path(tables_dir, name)):
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered
