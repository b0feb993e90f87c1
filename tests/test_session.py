"""The shared folder comes from the session; only a local session without one gets its own."""

from __future__ import annotations

import pytest

from spendscope.plans import loads
from spendscope.session import session_for_small_files, shared_dir


class _Context:
    def __init__(self, master: str, current: str | None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path: str) -> None:
        self.current = path


class _Conf:
    def __init__(self, value: str | None):
        self.value = value

    def get(self, key: str, default=None):
        return self.value if self.value is not None else default


class _Session:
    def __init__(self, master: str, current: str | None = None, configured: str | None = None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(configured)


def test_folder_set_on_the_context_is_used():
    assert shared_dir(_Session("yarn", current="hdfs://nn/ckpt/abc")) == "hdfs://nn/ckpt/abc"


def test_configured_folder_is_applied():
    session = _Session("yarn", configured="hdfs://nn/ckpt")
    assert shared_dir(session) == "hdfs://nn/ckpt"
    assert session.sparkContext.current == "hdfs://nn/ckpt"


def test_local_session_without_setting_gets_a_private_folder():
    session = _Session("local[2]")
    path = shared_dir(session)
    assert path and session.sparkContext.current == path


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_real_session_has_a_folder(spark):
    assert shared_dir(spark)


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    folders = max(40, 3 * cores)
    spark.range(folders).selectExpr("id", "id AS f").repartition(4, "f").write.partitionBy("f").parquet(str(tmp_path / "t"))
    own = session_for_small_files(spark)
    spark.sparkContext.setJobGroup("listing", "list folders")
    try:
        rows = own.read.schema("id long").parquet(*[str(tmp_path / "t" / f"f={i}") for i in range(folders)])
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
        assert [tracker.getStageInfo(s).numTasks for s in stages] == [2 * cores]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == folders
    assert rows.rdd.getNumPartitions() > cores  # by default, one share to a core
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")


def test_more_lines_make_more_tasks_and_not_larger_ones(spark, sf0001):
    small = spark.newSession()
    small.conf.set("spark.sql.shuffle.partitions", "2")
    small.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    small.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    assert loads.build_features(small, sf0001).rdd.getNumPartitions() > 8
    assert small.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
