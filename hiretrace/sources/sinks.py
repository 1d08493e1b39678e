"""Crash-safe table overwrites: a failure at any point leaves the old or the new version intact.

A new version is staged under ``_versions/<name>/`` next to its target and then committed by rename,
which also lets a job overwrite a table it is reading. The previous version is retained there as
``replaced-<time>``. Old versions are never deleted; retention is up to the table owner.

Requires a file system with atomic renames and at most one concurrent writer per target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hiretrace.sources.files import Folder
from hiretrace.sources.scratch import new_scratch_path


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a scratch path for a dry run."""
    return output or new_scratch_path(spark, "output")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it to ``path`` if the block succeeds."""
    commit_pending_version(spark, path)
    versions_dir = _get_versions_folder(Folder(spark, path))
    staging_dir = versions_dir / f"staged-{uuid4().hex}"
    yield str(staging_dir)
    staging_dir.move_to(versions_dir / "ready")
    commit_pending_version(spark, path)


def commit_pending_version(spark: SparkSession, path: str) -> None:
    """Commit any fully written pending version, including one left by an interrupted run."""
    target = Folder(spark, path)
    versions_dir = _get_versions_folder(target)
    pending_dir = versions_dir / "ready"
    if pending_dir.exists():
        if target.exists():
            target.move_to(
                versions_dir / f"replaced-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
        pending_dir.move_to(target)


def has_committed_version(spark: SparkSession, path: str) -> bool:
    """Finish any interrupted commit, then return whether a committed version exists at ``path``."""
    commit_pending_version(spark, path)
    return Folder(spark, path).exists()


def find_readable_version(spark: SparkSession, path: str) -> str | None:
    """Return the committed path, else the pending path from an interrupted commit, else ``None``."""
    target = Folder(spark, path)
    return next(
        (
            str(candidate)
            for candidate in (target, _get_versions_folder(target) / "ready")
            if candidate.exists()
        ),
        None,
    )


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    with replacing(table.sparkSession, path) as staging_path:
        table.write.parquet(staging_path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], path: str) -> None:
    """Overwrite a directory of named tables in one commit, so all come from the same run."""
    with replacing(next(iter(tables.values())).sparkSession, path) as staging_path:
        for name, table in tables.items():
            table.write.parquet(f"{staging_path}/{name}")


def overwrite_partitions(
    table: DataFrame, path: str, partition_column: str, values: Iterable[str]
) -> DataFrame:
    """Overwrite only the partitions for ``values`` and return the written rows.

    Unlike Spark's dynamic partition overwrite, this truncates a listed partition when the input has
    no rows for it. The values must be safe to use in directory names without escaping.
    """
    spark = table.sparkSession
    partitions = [f"{partition_column}={value}" for value in values]
    if not partitions:
        return table.limit(0)
    temp_dir = (Folder(spark, path) / "_versions").make_temporary(
        f"staged-{uuid4().hex}"
    )
    table.write.partitionBy(partition_column).parquet(f"{temp_dir}/rows")
    for partition in partitions:
        partition_dir = temp_dir / f"rows/{partition}"
        with replacing(spark, f"{path}/{partition}") as staging_path:
            if partition_dir.exists():
                partition_dir.move_to(Folder(spark, staging_path))
            else:
                table.drop(partition_column).limit(0).write.parquet(staging_path)
    temp_dir.remove()
    reader = spark.read.schema(table.schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{partition}" for partition in partitions))


def _get_versions_folder(target: Folder) -> Folder:
    return target.parent / f"_versions/{target.name}"
