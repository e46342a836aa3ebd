"""Where checkpoints and written tables go."""

from __future__ import annotations

import pytest

from adpulse import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = _Conf(conf)
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, conf=None):
        self.sparkContext = _Context(master, conf or {})
        self.conf = _Conf({})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_dir(_Session("yarn"))


def test_configured_folder_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert session.checkpoint_dir(s) == "hdfs:///shared/ckpt"


def test_local_session_gets_its_own_folder():
    s = _Session("local[2]")
    path = session.checkpoint_dir(s)
    assert path and "adpulse-checkpoints-" in path


def test_work_dirs_are_new_and_under_the_checkpoint_folder(spark):
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    base = spark.sparkContext.getCheckpointDir()
    assert a != b and a.startswith(base.rstrip("/"))
