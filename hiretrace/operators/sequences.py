"""Skew-safe window functions for groups that may be too large for one task.

A standard window sorts each group in one task, and a single host or page can account for a third of
the crawl. This module splits each group into consecutive *blocks*. Windows run within each block,
and only each block's first and last rows are combined across the group's blocks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """A window partitioned by ``keys`` and strictly ordered by ``order``.

    By default, blocks are evenly sized range partitions, which also splits a burst on a hot key;
    computing them evaluates the input's last stage twice. A custom ``block`` must be non-null and
    non-decreasing in the sort order. Blocks affect only how the work is split, never the result.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: Column | None = None

    def neighbours(
        self,
        df: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add lag (``previous``) and lead (``following``) columns, given as ``{output: input}``."""
        shifts = [
            (name, F.lag(column), "_first") for name, column in (previous or {}).items()
        ]
        shifts += [
            (name, F.lead(column), "_last")
            for name, column in (following or {}).items()
        ]
        block_window = self._window("_block")
        boundary_window = self._window(
            F.when(~F.col("_first") & ~F.col("_last"), F.col("_block"))
        )
        return (
            self._with_blocks(df)
            .withColumns({name: shift.over(block_window) for name, shift, _ in shifts})
            .withColumns(
                {
                    name: F.when(
                        F.col(boundary), shift.over(boundary_window)
                    ).otherwise(F.col(name))
                    for name, shift, boundary in shifts
                }
            )
            .drop("_block", "_first", "_last")
        )

    def running_total(self, df: DataFrame, name: str, amount: Column) -> DataFrame:
        """Add each group's cumulative sum of a non-null ``amount``, including the current row."""
        running_window = self._window("_block").rowsBetween(
            Window.unboundedPreceding, 0
        )
        boundary_window = self._window(F.when(~F.col("_last"), F.col("_block")))
        prior_total = F.sum(name).over(
            boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        block_offset = F.max("_carried").over(Window.partitionBy(*self.keys, "_block"))
        return (
            self._with_blocks(df)
            .withColumn(name, F.sum(amount).over(running_window))
            .withColumn("_carried", F.when(F.col("_last"), prior_total))
            .withColumn(name, F.col(name) + F.coalesce(block_offset, F.lit(0)))
            .drop("_block", "_first", "_last", "_carried")
        )

    def next_known(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Add a backfill of ``column``: the group's first non-null value at or after each row."""

        # Sort descending, because Spark evaluates a frame cheaply when it grows at the end.
        def reverse_window(partition_col: Column | str, frame_end: int) -> WindowSpec:
            window = Window.partitionBy(*self.keys, partition_col).orderBy(
                *map(F.desc, self.order)
            )
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        boundary_window = reverse_window(F.when(~F.col("_first"), F.col("_block")), -1)
        later_block_value = F.last(name, ignorenulls=True).over(boundary_window)
        fill_value = F.max("_carried").over(Window.partitionBy(*self.keys, "_block"))
        return (
            self._with_blocks(df)
            .withColumn(
                name, F.last(column, ignorenulls=True).over(reverse_window("_block", 0))
            )
            .withColumn("_carried", F.when(F.col("_first"), later_block_value))
            .withColumn(name, F.coalesce(name, fill_value))
            .drop("_block", "_first", "_last", "_carried")
        )

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(df, name, F.lit(1))

    def _window(self, partition_col: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        block_window = self._window("_block")
        if self.block is None:
            df = assign_range_buckets(df, "_block", *self.keys, *self.order)
        else:
            df = df.withColumn("_block", self.block)
        return df.withColumns(
            {
                "_first": F.lag("_block").over(block_window).isNull(),
                "_last": F.lead("_block").over(block_window).isNull(),
            }
        )


def fetch_order_window(*keys: str, tie_break: str = "fetch_id") -> BlockedWindow:
    """Return a window over fetches, partitioned by ``keys`` and ordered by request time."""
    return BlockedWindow(keys, ("fetched_at", tie_break))


def number_rows(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Add a gapless, 1-based global row number using range partitions. The input is read twice."""
    return BlockedWindow((), order).row_number(df, name)


def assign_range_buckets(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Split the rows into evenly sized range partitions, and add each row's partition ID."""
    return df.repartitionByRange(*order).withColumn(name, F.spark_partition_id())
