"""Report archive partitioned by run, so that adding a run does not rewrite the others."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.sources.files import Folder
from hiretrace.sources.sinks import has_committed_version, replacing, write_table
from hiretrace.sources.tables import RUN_ARCHIVE

_RUN_PARTITION_COLUMN = "run"
_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class RunStore:
    """A table with the ``run_archive`` schema, partitioned by ``run_at`` as ``run=<microseconds>``."""

    spark: SparkSession
    path: str

    def prepare(self, seed_df: DataFrame) -> None:
        """Initialize the archive from ``seed_df``, or partition an existing unpartitioned one."""
        if has_committed_version(self.spark, self.path):
            names = Folder(self.spark, self.path).child_names()
            if all(
                name.startswith((f"{_RUN_PARTITION_COLUMN}=", "_", "."))
                for name in names
            ):
                return
            seed_df = self.read()
        partitioned_df = seed_df.withColumn(
            _RUN_PARTITION_COLUMN, F.unix_micros("run_at")
        ).hint("rebalance", _RUN_PARTITION_COLUMN)
        with replacing(self.spark, self.path) as staging_path:
            partitioned_df.write.parquet(
                staging_path, partitionBy=_RUN_PARTITION_COLUMN
            )

    def replace_run(self, df: DataFrame, run_at: datetime) -> None:
        """Atomically overwrite the partition for ``run_at`` with ``df``."""
        run_df = df.withColumn("run_at", F.lit(run_at)).select(*RUN_ARCHIVE.columns)
        write_table(
            run_df,
            f"{self.path}/{_RUN_PARTITION_COLUMN}={(run_at - _EPOCH) // timedelta(microseconds=1)}",
        )

    def read(self) -> DataFrame:
        """Read all archived runs."""
        archive_df = self.spark.read.schema(RUN_ARCHIVE.schema).parquet(self.path)
        return archive_df.select(*RUN_ARCHIVE.columns)
