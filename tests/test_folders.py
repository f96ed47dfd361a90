"""Tests that clusters store intermediate results in the configured directory, never a local one."""

from unittest.mock import Mock

import pytest

from tailback.sources.folders import get_shared_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn", None))


def test_local_mode_sets_default_checkpoint_dir():
    spark = session("local[2]", None)
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
