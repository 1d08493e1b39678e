"""Shared streaming components for reading the fetch log and deduplicating across batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hiretrace.functions.dates import utc_date
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.files import Folder
from hiretrace.sources.scratch import scratch_scope
from hiretrace.sources.sinks import resolve_output_path
from hiretrace.sources.tables import FETCH_LOG
from hiretrace.streaming.state import CompactedTable

# High enough to saturate a large cluster, low enough that a backlog is committed incrementally.
FILES_PER_BATCH = 10_000
_CHECKPOINT = "_checkpoint"


class FetchStream(ABC):
    """Base class for jobs that ingest new ``fetch_log`` files into tables under ``output``."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.path = resolve_output_path(spark, output)

    @abstractmethod
    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs from the stream."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as a restart may replay the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its stored tables."""

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, poll_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``poll_interval`` (e.g. '1 minute') it stops once caught up."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.absorb(batch, batch_id)

        # Without the checkpoint, batch IDs reset and the tables would skip new batches as replays.
        entries = Folder(self.spark, self.path).child_names()
        if entries and _CHECKPOINT not in entries:
            raise ValueError(
                f"{self.path} is not empty, but holds no checkpoint of a stream"
            )
        trigger = (
            {"processingTime": poll_interval}
            if poll_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(
                FETCH_LOG.read_stream(self.spark, self.data_dir, files_per_batch)
            )
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.path}/{_CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process all available files and return the result."""
        self.start(files_per_batch).awaitTermination()
        return self.result()


class FetchJournal(CompactedTable):
    """Deduplicated fetch history by day, limited to the columns a job needs in later batches."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        schema = f"fetch_id bigint, fetched_at timestamp, {columns}, fetch_day date"
        super().__init__(spark, path, schema, "fetch_day")

    def record(self, fetches: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the fetches not seen in earlier batches. The input must be distinct.

        Duplicates share a ``fetch_day``, so only the days present in the input are scanned.
        """
        new_fetches = fetches.withColumn("fetch_day", fetch_day())
        if self.has_batches(batch_id):
            new_fetches = new_fetches.join(
                self.rows(batch_id).filter(build_fetch_day_filter(new_fetches)),
                "fetch_id",
                "anti",
            )
        # Sort by day so that later reads can skip the row groups of other days.
        return self.add(new_fetches.sortWithinPartitions("fetch_day"), batch_id)

    def around(
        self, batch_id: int, lookup_keys: DataFrame, day_offsets: Iterable[int] = (0,)
    ) -> DataFrame:
        """Return this batch's fetches plus those from earlier batches that match ``lookup_keys``.

        Earlier batches are filtered to this batch's fetch days, shifted by each of ``day_offsets``.
        """
        new_fetches = self._changes.read([batch_id])
        if not self.has_batches(batch_id):
            return new_fetches
        history = self.rows(batch_id).filter(
            build_fetch_day_filter(new_fetches, day_offsets)
        )
        return new_fetches.unionByName(
            skew_safe_join(history, lookup_keys, lookup_keys.columns, "semi")
        )


def fetch_day() -> Column:
    """Return the UTC date of ``fetched_at`` as ``fetch_day``."""
    return utc_date("fetched_at").alias("fetch_day")


def collect_fetch_days(fetches: DataFrame) -> list[date]:
    """Collect the distinct ``fetch_day`` values. Dates are low-cardinality, so this is safe."""
    return sorted(
        row.fetch_day for row in fetches.select("fetch_day").distinct().collect()
    )


def build_fetch_day_filter(fetches: DataFrame, offsets: Iterable[int] = (0,)) -> Column:
    """Build a Parquet pushdown filter for the days in ``fetches``, shifted by each offset."""
    days = collect_fetch_days(fetches)
    return F.col("fetch_day").isin(
        sorted({day + timedelta(offset) for offset in offsets for day in days})
    )
