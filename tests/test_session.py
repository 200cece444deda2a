"""Tests for checkpoint and scratch directories and temporary settings. The cluster addresses are placeholders."""

from unittest.mock import Mock

import pytest

from tillbook.session import create_scratch_dir, get_checkpoint_dir, temporary_settings


def _mock_session(master: str, settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    assert (
        get_checkpoint_dir(
            _mock_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_session(master, {}))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = _mock_session("local[2]", {})
    checkpoint_dir = get_checkpoint_dir(session)
    assert checkpoint_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark).startswith(get_checkpoint_dir(spark))
    assert create_scratch_dir(spark) != create_scratch_dir(spark)


def test_settings_are_restored_after_an_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(InterruptedError), temporary_settings(spark, overrides):
        raise InterruptedError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_settings
