"""Map-side filtering of wide rows by key, using a Bloom filter.

A semi-join against many keys would shuffle the rows, which for the fetch log means all of its HTML.
A blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007) has a bounded size, so it can be broadcast regardless of the number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each block is one Spark bitmap, and each key sets PROBES bits in its block.
BLOCK_BITS, PROBES = 2**15, 3

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16

# Caps the broadcast at 256 MB (134 million keys). Beyond that, the false positive rate rises.
MAX_BLOCKS = 2**16


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return the rows of ``df`` whose ``key_col`` is in ``keys``, plus a few false positives.

    There are no false negatives, and rows with the same key are kept or dropped together. Null is
    treated as a regular key. ``keys`` may contain duplicates; it is read twice and should be
    materialized.
    """
    return split_by_bloom_filter(df, keys, key_col, max_blocks)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass :func:`apply_bloom_filter` and the unmatched rows.

    The keys of unmatched rows are guaranteed not to be in ``keys``.
    """
    num_blocks = min(keys.count() * BITS_PER_KEY // BLOCK_BITS + 1, max_blocks)
    key_hash = F.col("_key_hash")
    block_id = F.pmod(key_hash, F.lit(num_blocks))
    bit_positions = [
        F.pmod(F.xxhash64(key_hash, F.lit(n)), F.lit(BLOCK_BITS)) for n in range(PROBES)
    ]

    bitmaps = (
        keys.select(F.xxhash64(key_col).alias("_key_hash"))
        .select(
            block_id.alias("_block"), F.explode(F.array(*bit_positions)).alias("bit")
        )
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )
    join_conditions = [
        block_id == F.col("_block"),
        *(_is_bit_set(F.col("_bitmap"), pos) for pos in bit_positions),
    ]
    hashed = df.withColumn("_key_hash", F.xxhash64(key_col))
    matched, unmatched = (
        hashed.join(F.broadcast(bitmaps), join_conditions, how)
        for how in ("semi", "anti")
    )
    return matched.drop("_key_hash"), unmatched.drop("_key_hash")


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)
    return (
        F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
        == 1
    )
