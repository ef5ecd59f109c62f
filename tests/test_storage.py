"""Where jobs keep their intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from matchday.storage import checkpoint_dir, new_work_path


class _FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _FakeContext:
    def __init__(self, master, found=None):
        self.master = master
        self.found = found

    def getCheckpointDir(self):
        return self.found

    def setCheckpointDir(self, path):
        self.found = path


def test_cluster_without_checkpoint_folder_is_refused():
    spark = SimpleNamespace(sparkContext=_FakeContext("yarn"), conf=_FakeConf({}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(spark)


def test_setting_is_read_from_the_session():
    spark = SimpleNamespace(
        sparkContext=_FakeContext("yarn"), conf=_FakeConf({"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    )
    assert checkpoint_dir(spark) == "hdfs:///shared/ckpt"
    first, second = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert first.startswith("hdfs:///shared/ckpt/matchday/job-") and first != second


def test_local_session_gets_a_folder(spark):
    assert checkpoint_dir(spark)
