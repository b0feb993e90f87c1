"""Session helpers: recommended settings and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, streaming progress,
versioned tables) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder, so nothing on a cluster ever lands on a machine-local
disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Parts that a large shuffle is dealt into before Spark joins small ones.  Up to this number (Spark's
#: default for spark.shuffle.sort.bypassMergeThreshold), rows are dealt out without holding them in memory.
MOST_SHARES = 200
#: Part of a file that one task reads; a task that sorts what it reads holds some 25 times as much.
SPLIT_BYTES = 16 << 20


def build_session(master: str | None = None, app_name: str = "spendscope", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE with skew-join handling, UTC session time, no web UI, checkpoint
    files removed once no longer referenced, RocksDB streaming state.  The
    master is left to ``spark-submit`` (or Spark's local default) unless
    given.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without one gets a fresh temporary folder;
    a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="spendscope-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def _own_session(spark: SparkSession, **conf: str) -> SparkSession:
    """A session on the same cluster with the settings of ``spark``, changed by ``conf``."""
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def session_for_large_shuffles(spark: SparkSession) -> SparkSession:
    """A session on the same cluster for jobs that compare or sort all lines of tables of any size.

    With a fixed number of shuffle partitions, what one task holds grows with the
    tables.  Here shuffles are dealt finely, and Spark joins small partitions up to
    its advisory size, so that larger tables give more tasks and not larger ones.
    Tables are read in small parts for the same reason.
    """
    finest = max(MOST_SHARES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _own_session(
        spark,
        **{
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(finest),
            "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        },
    )


def session_for_small_files(spark: SparkSession) -> SparkSession:
    """A session on the same cluster for jobs over thousands of small files, such as received drops.

    By default Spark lists every folder in a task of its own and counts each file as
    4 MB, so that a task gets few large files or very many small ones.  Here a few
    tasks list all folders, and files are dealt out by their size, several shares to a core.
    """
    cores = spark.sparkContext.defaultParallelism
    return _own_session(
        spark,
        **{
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.files.minPartitionNum": str(3 * cores),
        },
    )
