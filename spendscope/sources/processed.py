"""The processed order-line table: versioned writes, complete-only reads.

A processed table lives in a folder of versions.  Each build writes a new
version folder whose name sorts after every earlier one; Spark's job commit
writes ``_SUCCESS`` into it only after every file is in place.  Readers take
the newest version that has ``_SUCCESS``, so they never see a partly written
table, a build that was stopped midway is simply ignored, and replacing the
table is a single step from the reader's point of view.  Older versions
are left in place for the owner of the folder to expire.

Processed order lines are stored by order month, so that a report on some
months reads only their folders.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from spendscope.operators.features import add_features
from spendscope.schema import PROCESSED_LINE_COLUMNS, PROCESSED_LINES_SCHEMA, RAW_LINE_COLUMNS

_VERSION_PREFIX = "v-"
_SUCCESS = "_SUCCESS"
_MONTH = "order_month"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of all complete versions of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    paths = [f"{table_dir.rstrip('/')}/{name}" for name in names if name.startswith(_VERSION_PREFIX)]
    return [path for path in paths if path_exists(spark, f"{path}/{_SUCCESS}")]


def latest_complete_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a processed table, or None."""
    return next(reversed(complete_folders(spark, table_dir)), None)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns its path."""
    name = f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a processed table.

    Pass ``schema`` for tables written with ``partition_by``, so partition
    values keep their type instead of being inferred from folder names.
    """
    path = latest_complete_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete table under {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_lines_by_month(lines: DataFrame, table_dir: str) -> str:
    """Write processed order lines as a new version with a folder for each order month; returns its path.

    Lines of a month are brought together first, so that it has few files; Spark
    splits a month with very many lines over several tasks.  Derived columns are
    worked out behind that shuffle, so they are not moved.  Lines without an order
    date have a folder of their own.
    """
    monthly = lines.select(*RAW_LINE_COLUMNS, F.trunc("Order_Date", "MM").alias(_MONTH)).hint("rebalance", _MONTH)
    return write_version(add_features(monthly).select(*PROCESSED_LINE_COLUMNS, _MONTH), table_dir, [_MONTH])


def read_lines(spark: SparkSession, version: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The processed order lines of a table version, from the month of ``start`` to the month of ``end``.

    Folders of other months are not read.  Lines without an order date come
    only where neither date is given.  Versions without month folders, as written
    by earlier releases, are read whole.
    """
    schema = StructType([*PROCESSED_LINES_SCHEMA, StructField(_MONTH, DateType())])
    lines = spark.read.schema(schema).parquet(version)
    fs, root = _fs(spark, version)
    if any(s.getPath().getName().startswith(f"{_MONTH}=") for s in fs.listStatus(root)):
        if start is not None:
            lines = lines.filter(F.col(_MONTH) >= F.lit(start.replace(day=1)))
        if end is not None:
            lines = lines.filter(F.col(_MONTH) <= F.lit(end))
    return lines.select(*PROCESSED_LINE_COLUMNS)
