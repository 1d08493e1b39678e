"""Distributed prefix sums (running totals) within groups of any size.

A window partitioned by group would send the whole group to one task. Instead, every row has a
``block``: a struct of its ``group`` and a ``number`` that is non-decreasing in the sort order.
Windows run within blocks, and only the per-block totals are combined across a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

# Blocks with at most this many rows are never worth splitting.
SMALL_BLOCK = 512


def block(group: Column, number: Column) -> Column:
    """Build the ``block`` column. Null is a valid group or number, and sorts last."""
    return F.struct(group.alias("group"), number.alias("number")).alias("block")


def split_skewed_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Split each block larger than one task's share of the rows into even ranges by ``order``.

    A block number derived from row values cannot separate identical rows, such as those with a null
    id, so a unique tag breaks ties. Tied rows are ordered arbitrarily; all others keep their order.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_sizes = df.groupBy("block").count()
    rows_per_task = block_sizes.agg(F.sum("count") / num_partitions).scalar()
    skewed_blocks = block_sizes.filter(
        F.col("count") > F.greatest(rows_per_task, F.lit(SMALL_BLOCK))
    ).select("block")
    if skewed_blocks.isEmpty():
        return df

    # Tags and ranges are nondeterministic, so materialize them to keep task retries consistent.
    skewed_blocks = materialize(skewed_blocks, "crowded")
    skewed_rows = skew_safe_join(df, skewed_blocks, "block", "semi")
    tagged = materialize(
        skewed_rows.withColumn("tag", F.monotonically_increasing_id()), "tagged"
    )
    partitioned = tagged.repartitionByRange(num_partitions, "block", *order, "tag")
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()).drop("tag"), "ranges"
    )
    df = (
        skew_safe_join(df, skewed_blocks, "block", "anti")
        .withColumn("range", F.lit(0))
        .unionByName(partitioned)
    )
    number = F.struct(
        F.isnull("block.number").alias("is_last"), "block.number", "range"
    )
    return df.withColumn("block", block(F.col("block.group"), number)).drop("range")


def block_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Sum ``amount`` over each block's preceding blocks (``earlier``) and its group (``total``)."""
    group_window = Window.partitionBy("block.group")
    running_total = F.sum("amount").over(
        group_window.orderBy(F.asc_nulls_last("block.number"))
    )
    block_totals = df.groupBy("block").agg(F.sum(amount).alias("amount"))
    return block_totals.select(
        "block",
        (running_total - F.col("amount")).alias("earlier"),
        F.sum("amount").over(group_window).alias("total"),
    )


def with_offsets(
    df: DataFrame, offsets: DataFrame, amount: Column, *order: Column | str
) -> DataFrame:
    """Add the :func:`block_offsets` columns and each row's exclusive prefix sum as ``offset``."""
    preceding_rows = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_offset = F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))
    # Taking ``block`` from the offsets side lets the window reuse the join's shuffle.
    return offsets.join(df, "block").withColumn(
        "offset", F.col("earlier") + local_offset
    )
