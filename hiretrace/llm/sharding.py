"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards
claim their most preferred free slot round-robin (Eisenbud et al., "Maglev: A Fast and Reliable
Software Network Load Balancer", 2016). Slot counts differ by at most one between shards, and adding
or removing a shard moves few documents between the others. The table size is independent of the
data, so the table is broadcast and assigning a document takes one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import count, cycle, islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.llm.corpus import text_or_empty
from hiretrace.llm.prefix_sums import block, block_offsets, with_offsets
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import replacing

TABLE_SIZE = 65_537

# Upper bound on the size of the broadcast lookup table.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(num_shards: int, table_size: int = TABLE_SIZE) -> list[int]:
    """Return the zero-based shard id of each slot. Keep ``table_size`` fixed when resharding."""
    if not 1 <= num_shards <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"need 1 <= shards <= table_size <= {MAX_TABLE_SIZE}, and a prime size"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in range(num_shards)]
    )
    for shard, permutation in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame, num_shards: int, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add a ``shard`` column to ``docs``, replacing any existing column of that name.

    The shard depends only on ``doc_id``, so it is stable across text edits and duplicate rows are
    co-located. Rows with a null id are hashed by their text, of any length, with null treated as
    empty. No shuffle is needed, and empty input produces empty output.
    """
    # Embed the table in the plan as a single literal to avoid running Python on the executors.
    table_literal = F.lit(
        ",".join(map(str, build_lookup_table(num_shards, table_size)))
    )
    slots = F.posexplode(F.split(table_literal, ",").cast("array<int>")).alias(
        "slot", "owner"
    )
    lookup = docs.sparkSession.range(1, numPartitions=1).select(slots)

    shard_key = F.coalesce(F.col("doc_id").cast("string"), text_or_empty())
    slot = F.pmod(F.xxhash64(shard_key), F.lit(table_size)).cast("int").alias("slot")
    rows = docs.drop("shard").select(F.struct("*").alias("row"), slot)
    return rows.join(F.broadcast(lookup), "slot").select(
        "row.*", F.col("owner").alias("shard")
    )


def with_stored_positions(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` column that follows the order in which Spark wrote the rows.

    Only per-file row counts are shuffled. A DataFrame that is not file-backed is materialized
    first. A file name contains the task number and the file's index within that task. Both overflow
    their zero padding in large tables, so a lexicographic sort would put ``part-100000`` too early.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_positions(materialize(docs, "ordered"))
    rows = docs.drop("position").select(
        F.struct("*"), metadata["file_path"], metadata["row_index"]
    )
    rows = rows.toDF("row", "file", "at")
    file_name = F.substring_index("file", "/", -1)
    task_id = F.regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("bigint")
    files = rows.groupBy("file").agg((F.max("at") + 1).alias("size"))
    files = materialize(files.select("*", block(F.lit(0), task_id)), "files")
    size = F.col("size")
    offsets = with_offsets(
        files, block_offsets(files, size), size, F.length(file_name), "file"
    )
    # Safe to broadcast: one row per file, like the file index Spark already keeps for the scan.
    joined = rows.join(F.broadcast(offsets.select("file", "offset")), "file")
    return joined.select("row.*", F.expr("offset + at AS position"))


def write_shards(sharded: DataFrame, path: str, order: str | None = None) -> DataFrame:
    """Overwrite ``path`` with Parquet partitioned by ``shard``, and return the written data.

    A shard of any size is written by as many tasks as needed. If ``order`` names a column, each
    shard's rows are sorted by it in ascending order, both within and across files.
    """
    partitioned = (
        sharded.orderBy("shard", order) if order else sharded.hint("rebalance", "shard")
    )
    with replacing(sharded.sparkSession, path) as staging_path:
        partitioned.write.parquet(staging_path, partitionBy="shard", compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return a shard's slot preference order. The size is prime, so any stride visits all slots."""
    digest = hashlib.sha256(f"shard-{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return (slot % table_size for slot in count(offset, stride))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
