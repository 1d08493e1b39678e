"""Streaming state tables, stored as per-micro-batch deltas and compacted periodically.

Every 8th batch compacts the last 8 into one, every 64th the last 64, and so on. Both the number of
directories read and the number of rewrites per row therefore grow logarithmically with the batch
count. Compacted batches are partitioned, so a small batch reads only the partitions it touches.
Batches superseded by a compaction are no longer read, and the table's owner may expire them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.batches import AppendTable

FOLD_EVERY = 8

# Number of hash partitions in an upsert table.
BUCKETS = 1024


class CompactedTable:
    """A table that is appended to in batches and partitioned by one column on compaction."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._folded = AppendTable(spark, f"{path}/folded", schema, [partition])

    def has_batches(self, before: int | None = None) -> bool:
        """Return whether any batch has been written, optionally before a given batch ID."""
        return any(self._live_batches(0, before))

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch idempotently, compact if due, and return the batch's stored rows."""
        self._changes.append(df, batch_id)
        if (start_id := _get_compaction_start(batch_id)) < batch_id:
            compacted = self._compact(self.rows(batch_id + 1, start_id)).drop("batch")
            self._folded.append(
                compacted.hint("rebalance", *self._folded.partition_by), batch_id
            )
        return self._changes.read([batch_id])

    def rows(self, before: int | None = None, start_id: int = 0) -> DataFrame:
        """Read batches in ``[start_id, before)``. Compacted rows carry their range's last ``batch``."""
        compacted_ids, delta_ids = self._live_batches(start_id, before)
        if not compacted_ids:
            return self._changes.read(delta_ids)
        df = self._folded.read(compacted_ids)
        return df.unionByName(self._changes.read(delta_ids)) if delta_ids else df

    def _compact(self, df: DataFrame) -> DataFrame:
        return df

    def _live_batches(
        self, start_id: int, before: int | None
    ) -> tuple[list[int], list[int]]:
        """Return the compacted and delta batch IDs that together cover the range exactly once."""
        compactions = set(self._folded.batch_ids(before))
        pending_ids = sorted(
            i for i in {*compactions, *self._changes.batch_ids(before)} if i >= start_id
        )
        compacted_ids, delta_ids = [], []
        while pending_ids:
            if (latest_id := pending_ids.pop()) in compactions:
                compacted_ids.append(latest_id)
                pending_ids = [
                    i for i in pending_ids if i < _get_compaction_start(latest_id)
                ]
            else:
                delta_ids.append(latest_id)
        return compacted_ids, delta_ids


class UpsertTable(CompactedTable):
    """A merge-on-read table with one row per key, which avoids a full rewrite on every batch.

    An upsert writes only its own rows, at most one per key. ``combine`` merges a key's rows from
    multiple batches into one; it can use their ``batch`` column and must give the same result
    however the batches are grouped. ``spread_by`` is the key column used for hash partitioning and
    lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        spread_by: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, f"{schema}, bucket int", "bucket")
        self._spread_by = spread_by
        self._combine = combine

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df`` under ``batch_id`` and return the batch's stored rows."""
        return self.add(df.withColumn("bucket", self._bucket()), batch_id).drop(
            "batch", "bucket"
        )

    def read(
        self, before: int | None = None, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state before a given batch.

        ``lookup_keys`` must contain ``spread_by`` and may contain other key columns. It is used to
        prune partitions and to filter rows before they are merged.
        """
        df = self.rows(before)
        num_batches = sum(map(len, self._live_batches(0, before)))
        columns = df.drop("batch", "bucket").columns
        if lookup_keys is not None and num_batches:
            buckets = [
                bucket
                for (bucket,) in lookup_keys.select(self._bucket()).distinct().collect()
            ]
            bucket_filter = F.expr(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")
            df = skew_safe_join(
                df.filter(bucket_filter), lookup_keys, lookup_keys.columns, "semi"
            )
        return (self._combine(df) if num_batches > 1 else df).select(*columns)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._spread_by), F.lit(BUCKETS)).cast("int")

    def _compact(self, df: DataFrame) -> DataFrame:
        return self._combine(df).withColumn("bucket", self._bucket())


class RetractableTable(UpsertTable):
    """A last-write-wins upsert table that supports retracting rows with tombstones."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(
            spark, path, f"{schema}, withdrawn boolean", keys[0], self._latest
        )
        self.keys = list(keys)

    def correct(self, df: DataFrame, existing: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``existing`` with ``df``, writing only the differences."""
        if self.has_batches(batch_id):
            value_columns = [name for name in existing.columns if name not in self.keys]
            new = df.select(*self.keys, F.struct(*value_columns).alias("new"))
            old = existing.select(*self.keys, F.struct(*value_columns).alias("old"))
            differences = new.join(old, self.keys, "full").filter("NOT new <=> old")
            df = differences.select(
                *self.keys, "new.*", F.isnull("new").alias("withdrawn")
            )
        self.upsert(df, batch_id)

    def read(
        self, before: int | None = None, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state before a given batch, excluding retracted rows."""
        return (
            super()
            .read(before, lookup_keys)
            .filter("withdrawn IS NOT TRUE")
            .drop("withdrawn")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        # Keep tombstones, because an older compacted batch may still contain the retracted row.
        latest = df.groupBy(*self.keys).agg(
            F.max_by(F.struct("*"), "batch").alias("latest")
        )
        return latest.select("latest.*")


def _get_compaction_start(batch_id: int) -> int:
    """Return the first batch ID to compact after this batch, or ``batch_id`` if none is due."""
    span = 1
    while (batch_id + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return batch_id + 1 - span
