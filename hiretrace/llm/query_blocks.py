"""Cross join query blocks with index segments in a single scan of the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default broadcast threshold for queries, and the maximum query bytes held by one join task.
BROADCAST_BYTES = 2**25


def cross_join_query_blocks(
    segments: DataFrame,
    segment_hash: Column,
    blocks: DataFrame,
    total_bytes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Cross join ``segments`` with the numbered ``blocks``, whose combined size is ``total_bytes``.

    Up to ``broadcast_bytes``, the blocks are broadcast to the tasks that scan the index. Above it,
    segments are bucketed by ``segment_hash`` (``lane``) and blocks by number (``band``), and a
    sort-merge join pairs every lane with every band, so no query passes through the driver.
    """
    segment_buckets = int(
        segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_buckets = total_bytes // BROADCAST_BYTES + 1
    join_hint = "merge"
    if total_bytes <= broadcast_bytes:
        segment_buckets = 1
        block_buckets = 1
        join_hint = "broadcast"

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    segments = segments.withColumns(
        {
            "lane": F.pmod(segment_hash, F.lit(segment_buckets)),
            "band": explode_buckets(block_buckets),
        }
    )
    blocks = blocks.withColumns(
        {
            "lane": explode_buckets(segment_buckets),
            "band": F.expr(f"int(block % {block_buckets})"),
        }
    )
    return segments.join(blocks.hint(join_hint), ["lane", "band"])
