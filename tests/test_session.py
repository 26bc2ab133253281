"""Tests for resolving the shared directory for intermediate data and running actions concurrently."""

from unittest.mock import Mock

import pytest

from backboard.session import run_concurrently, get_shared_folder


def session_stub(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(session_stub("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(session_stub("local[2]")).startswith(str(tmp_path))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub("yarn"))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
