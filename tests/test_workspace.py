"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from marginbook.session import run_concurrently
from marginbook.sources.workspace import (
    keeping_only_result,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def get_scratch_file_path(spark):
    (uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    return Path(urlparse(uri).path)


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark):
    assert get_scratch_file_path(spark).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_path = get_scratch_file_path(spark)
    with scratch_scope():
        scoped_paths = [
            get_scratch_file_path(spark),
            *run_concurrently(spark, lambda: get_scratch_file_path(spark)),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


def test_deletes_intermediate_tables_and_retains_result_until_scope_exit(spark):
    intermediate_paths = []
    with scratch_scope():
        result_df = keeping_only_result(
            lambda: intermediate_paths.append(get_scratch_file_path(spark))
            or spark.read.parquet(str(intermediate_paths[0]))
        )()
        assert not intermediate_paths[0].exists()
        assert result_df.count() == 3
    assert not any(Path(urlparse(uri).path).exists() for uri in result_df.inputFiles())


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
