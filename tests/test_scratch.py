"""Tests for the storage location and safe cleanup of intermediate tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from eventlake.session import object_store_settings, session_settings
from eventlake.sources import files
from eventlake.sources.scratch import (
    OwnFolder,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=spark_context
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(mock_cluster_session("hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_own_folder_does_not_remove_outside_paths(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    with OwnFolder(spark, str(tmp_path), "own") as folder:
        folder.store(spark.range(1))
        for path in (str(tmp_path), f"{folder.path}-next", f"{folder.path}/../foreign"):
            with pytest.raises(ValueError):
                folder.remove(path)
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "foreign")]


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    before_scope_df = materialize(spark.range(1))
    with scratch_scope(spark):
        in_scope_df = materialize(spark.range(2))
    after_scope_df = materialize(spark.range(3))
    assert not any(files.exists(spark, path) for path in in_scope_df.inputFiles())
    assert (before_scope_df.count(), after_scope_df.count()) == (1, 3)


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "endpoint, tls",
    [("http://s3.test", "false"), ("https://s3.test", "true"), ("s3.test", "true")],
)
def test_tls_is_disabled_only_for_http_endpoint(endpoint, tls):
    assert (
        object_store_settings(endpoint)["spark.hadoop.fs.s3a.connection.ssl.enabled"]
        == tls
    )
