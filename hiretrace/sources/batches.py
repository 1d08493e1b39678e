"""Append-only Parquet tables with idempotent batch writes, for jobs that must be safe to retry.

Each batch is committed with an atomic rename, and each batch ID is written only once. A retried
batch therefore adds no duplicates and can read the table as it was before its first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hiretrace.sources.files import Folder


class AppendTable:
    """An append-only table stored as plain Parquet and partitioned by ``batch``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        names = Folder(self.spark, self.path).child_names()
        ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        table_dir = Folder(self.spark, self.path)
        if not (batch_dir := table_dir / f"batch={batch_id}").exists():
            staging_dir = table_dir / f"_staged-{uuid4().hex}"
            df.write.partitionBy(*self.partition_by).parquet(str(staging_dir))
            staging_dir.move_to(batch_dir)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` partition column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        if not selected_ids:
            return self.spark.createDataFrame([], f"{self.schema}, batch bigint").limit(
                0
            )
        partition_paths = (f"{self.path}/batch={batch_id}" for batch_id in selected_ids)
        return reader.option("basePath", self.path).parquet(*partition_paths)
