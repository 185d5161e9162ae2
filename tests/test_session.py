"""The shared work folder: taken from the session, with a private fallback for local sessions only."""

from __future__ import annotations

from topuplens import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self.applicationId = "app-test"
        self._conf = conf
        self.checkpoint_dirs = []

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.checkpoint_dirs.append(path)


class _Session:
    """Stand-in exposing only what the helper reads (made up for the test)."""

    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master, _Conf(values))


def test_uses_the_configured_folder():
    fake = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert session.shared_work_root(fake) == "hdfs://shared/work"


def test_local_session_without_setting_gets_one_private_folder():
    fake = _Session("local[2]", {})
    first = session.shared_work_root(fake)
    assert session.shared_work_root(fake) == first
    assert fake.sparkContext.checkpoint_dirs == [first + "/rdd"]


def test_cluster_session_without_setting_is_refused():
    import pytest
    fake = _Session("yarn", {})
    with pytest.raises(RuntimeError):
        session.shared_work_root(fake)


def test_fresh_folders_are_distinct(spark):
    assert session.fresh_work_dir(spark, "a") != session.fresh_work_dir(spark, "a")
