"""Parquet tables bucketed by a join key, so that joins on that key do not shuffle them.

Spark reads bucketing metadata only from its catalog, so a table is registered temporarily while it
is written or opened. The bucket count is encoded in the directory name, so no metastore is
needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hiretrace.sources.files import Folder

_PREFIX, _MARK = "buckets=", "bucketed"


def write_bucketed_table(table: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a new table bucketed and sorted by ``key``, with one file per non-empty bucket."""
    writer = table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temp_table_name(table.sparkSession) as table_name:
        table_dir = Folder(table.sparkSession, path) / f"{_PREFIX}{buckets}"
        writer.saveAsTable(
            table_name, "parquet", path=table_dir.uri, compression="zstd"
        )
    # Empty buckets produce no files, so store the schema separately.
    table.limit(0).write.parquet(f"{path}/columns")


def read_bucketed_table(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed_table`."""
    root = Folder(spark, path)
    schema_ddl = spark.read.parquet(f"{path}/columns").schema.toDDL()
    (table_dir,) = (
        root / name for name in root.child_names() if name.startswith(_PREFIX)
    )
    location = table_dir.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
            f" INTO {int(table_dir.name.removeprefix(_PREFIX))} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).withMetadata(key, {_MARK: True})


def is_bucketed(table: DataFrame, key: str) -> bool:
    """Return whether the key column has the metadata set by :func:`read_bucketed_table`."""
    return _MARK in table.schema[key].metadata


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"hiretrace_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
