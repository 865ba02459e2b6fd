"""Where jobs write: the session's shared checkpoint folder, created privately only when none is set."""

from __future__ import annotations

import pytest

from tessera.session import scratch_path, shared_root


class _Context:
    def __init__(self, current=None, master="local[2]"):
        self.current = current
        self.master = master

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"file:{path}/run"


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in with just the parts of a session that the folder helpers read."""

    def __init__(self, current=None, conf=None, master="local[2]"):
        self.sparkContext = _Context(current, master)
        self.conf = _Conf(conf or {})


def test_uses_the_session_folder_when_set():
    assert shared_root(_Session("hdfs:///shared/ckpt/abc")) == "hdfs:///shared/ckpt/abc"


def test_registers_the_configured_folder():
    session = _Session(conf={"spark.checkpoint.dir": "s3a://bucket/ckpt"})
    assert shared_root(session) == "file:s3a://bucket/ckpt/run"


def test_creates_a_private_folder_only_when_nothing_is_set():
    session = _Session()
    root = shared_root(session)
    assert root.startswith("file:") and "tessera-" in root
    assert shared_root(session) == root


def test_a_cluster_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_Session(master="spark://cluster:7077"))


def test_scratch_paths_are_fresh():
    session = _Session("file:/shared/run")
    a, b = scratch_path(session, "job"), scratch_path(session, "job")
    assert a != b and a.startswith("file:/shared/run/job-")
