"""Working folders and intermediate tables, kept where the cluster's `spark.checkpoint.dir` points."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marginbook.sources.files import ScratchFolder, SharedPath, generate_unique_name

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode only, since executors
    on a cluster could not access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marginbook-"))
    return SharedPath(spark, sc.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, location: str | None, prefix: str
) -> SharedPath:
    """Return a job's output path: `location` if given, otherwise a unique path under the shared folder."""
    if location:
        return SharedPath(spark, str(location))
    return get_shared_folder(spark) / generate_unique_name(prefix)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs.

    DataFrames backed by those tables must not be used afterwards.
    """
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using `spark` if given.

    Unlike a cache, the table survives executor loss, truncates lineage, supports column pruning and gives
    the optimizer accurate size statistics. It lasts until its `scratch_scope` or the application ends.
    """
    spark = spark or rows.sparkSession
    folder = ScratchFolder(get_shared_folder(spark))
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    path = (folder.path / "rows").uri
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keeping_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to `materialize` its result and then delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, build(*args, **kwargs))

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize `rows` and collect min/max metrics during the write, avoiding a separate Spark job.

    Only min and max aggregates are safe, because a retried task is observed twice.
    """
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(f"_{i}") for i, metric in enumerate(metrics))
        )
    )
    return materialized, [observation.get.get(f"_{i}") for i in range(len(metrics))]
