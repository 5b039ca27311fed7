"""The shared working folder: taken from the session, a private temporary
folder only for a local session without one, refused on a cluster."""

from __future__ import annotations

import pytest

from platecheck.sources import landing


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    def __init__(self, master, configured=None):
        self.master = master
        self._configured = configured
        self._dir = None

    def getConf(self):
        return _Conf({"spark.checkpoint.dir": self._configured} if self._configured else {})

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path + "/uuid"


class _Session:
    def __init__(self, master, configured=None):
        self.conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})
        self.sparkContext = _Context(master, configured)


def test_configured_folder_is_used():
    assert landing.shared_dir(_Session("yarn", "hdfs://shared/ckpt/")) == "hdfs://shared/ckpt"


def test_local_session_without_folder_gets_a_private_one():
    session = _Session("local[4]")
    first = landing.shared_dir(session)
    assert first.endswith("/uuid") and landing.shared_dir(session) == first


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        landing.shared_dir(_Session("yarn"))


def test_new_locations_are_fresh():
    session = _Session("yarn", "hdfs://shared/ckpt")
    a, b = landing.new_location(session, "x"), landing.new_location(session, "x")
    assert a != b and a.startswith("hdfs://shared/ckpt/platecheck/x-")
