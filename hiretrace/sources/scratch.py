"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result used by several steps is written once and read back. Unlike a cached DataFrame, it survives
executor loss, supports column pruning, and gives Spark accurate size statistics for choosing a join
strategy. The run's subdirectory is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hiretrace.sources.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scope.get() or _get_run_folder(spark)}/{name}-{uuid4().hex[:12]}"


def materialize(table: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    path = new_scratch_path(table.sparkSession, name)
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in the block on exit. Required for long-running jobs."""
    scope_dir = Folder(spark, _get_run_folder(spark)).make_temporary(
        f"scope-{uuid4().hex}"
    )
    token = _scope.set(str(scope_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise the files remain until garbage collection triggers their cleanup, and a job with
    several large steps needs enough disk space for all of them at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = str(
            Folder(spark, checkpoint_dir).make_temporary(f"hiretrace-{uuid4().hex}")
        )
    return _run_folders[run_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
