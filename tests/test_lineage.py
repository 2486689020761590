"""Test checkpoint directory selection using mock sessions with fake addresses."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from editpulse.lineage import get_shared_root


def session(master, config):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=config)


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_root(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session(master, {}))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_root(session("local[2]", {})).startswith(str(tmp_path))
