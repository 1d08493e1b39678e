"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most k bits differ in at most k blocks, however their bits are
split (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). For every
choice of k free blocks, fingerprints are joined on the remaining blocks, and the Hamming distance
of each candidate pair is verified. There are no false negatives, and identical fingerprints are
deduplicated before comparison.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hiretrace.llm.corpus import (
    KEY_TYPE,
    document_key,
    drop_duplicate_documents,
    text_bytes,
)
from hiretrace.operators.graphs import find_component_roots
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

SHINGLE_SEED = 42
ALL_BITS = -1

# Number of blocks in a join key. At a distance of 2, a key has at least 38 bits.
KEY_BLOCKS = 3

# Maximum bucket size for generating candidate pairs. Larger buckets are split on their free bits.
BUCKET_SIZE = 64

# Matches up to 1 MiB of text, extended to the end of its last word.
_PORTION = re.compile(rb".{1,1048576}+\S*+", re.DOTALL)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the ``document`` key for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the lowest id in the connected component, and ``representative`` is that document's key.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows each
    produce an output row. A null id is chosen only if its component has no other id. Very long
    texts are hashed in chunks, other columns are ignored, and empty input produces empty output.
    """
    fingerprinted = materialize(fingerprints(docs, shingle_words), "fingerprints")
    min_document = F.min_by(
        "document", F.struct(F.isnull("document.doc_id"), "document")
    )
    distinct = fingerprinted.groupBy("fingerprint").agg(min_document.alias("document"))
    distinct = materialize(distinct, "distinct-fingerprints")

    roots = find_component_roots(
        find_near_duplicate_pairs(distinct.select("fingerprint"), max_distance)
    )
    members = skew_safe_join(
        distinct, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(min_document.alias("representative"))
    groups = skew_safe_join(members, representatives, "root").select(
        "fingerprint", "representative"
    )
    return skew_safe_join(fingerprinted, groups, "fingerprint").select(
        "document.doc_id",
        "fingerprint",
        F.col("representative.doc_id").alias("component_id"),
        "representative",
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the representative row of each group found by :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_representative = (F.col("document") == F.col("representative")).alias("stays")
    duplicates = (
        groups.groupBy("document", is_representative)
        .count()
        .filter("not stays or count > 1")
    )
    return drop_duplicate_documents(
        docs, materialize(duplicates.drop("count"), "copies")
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``document`` key and 64-bit SimHash ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return docs.select(document_key(), text_bytes()).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        f"document {KEY_TYPE}, fingerprint bigint",
    )


def find_near_duplicate_pairs(
    distinct: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each pair has ``source`` < ``target`` and may appear more than once. The members of a bucket
    differ only in its free bits, so the pigeonhole principle applies recursively to those bits, and
    splitting terminates once few enough remain.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of bucket_size"
        )
    entries = distinct.select(
        "fingerprint", F.lit(ALL_BITS).cast("bigint").alias("free")
    )
    oversized_masks, pairs = [ALL_BITS], []
    while oversized_masks:
        # The number of possible masks depends only on the parameters and grows tenfold per level.
        observation = Observation()
        is_oversized = F.col("members") > bucket_size
        masks = F.collect_set(F.when(is_oversized, F.col("free"))).alias("masks")
        candidates = _refine_buckets(entries, oversized_masks, max_distance)
        candidates = materialize(candidates.observe(observation, masks), "buckets")
        pairs.append(
            _verify_candidate_pairs(candidates.filter(~is_oversized), max_distance)
        )
        entries = candidates.filter(is_oversized)
        oversized_masks = observation.get["masks"]
    return reduce(DataFrame.union, pairs)


def _refine_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each entry to the sub-buckets of its mask and keep those with multiple ``members``."""
    submasks_json = json.dumps(
        {mask: sorted(_free_block_masks(mask, max_distance)) for mask in masks}
    )
    submasks = F.from_json(F.lit(submasks_json), "map<string, array<bigint>>")[
        F.col("free").cast("string")
    ]
    bucketed = entries.select("fingerprint", F.explode(submasks).alias("free"))
    if len(masks) > 1:
        # Overlapping masks can produce the same submask.
        bucketed = bucketed.distinct()
    bucketed = bucketed.withColumn("key", F.col("fingerprint").bitwiseOR(F.col("free")))
    sizes = bucketed.groupBy("free", "key").agg(F.count("*").alias("members"))
    return skew_safe_join(
        bucketed, sizes.filter("members > 1"), ["free", "key"], "inner"
    )


def _free_block_masks(mask: int, max_distance: int) -> set[int]:
    """Split a mask's bits into blocks and return a mask for each combination of free blocks."""
    bits = [1 << i if i < 63 else -(1 << i) for i in range(64) if mask >> i & 1]
    num_blocks = min(max_distance + KEY_BLOCKS, len(bits))
    blocks = [sum(bits[start::num_blocks]) for start in range(num_blocks)]
    return {sum(free_blocks) for free_blocks in combinations(blocks, max_distance)}


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    source = entries.select("free", "key", F.col("fingerprint").alias("source"))
    target = entries.select("free", "key", F.col("fingerprint").alias("target"))
    is_match = F.expr("source < target") & (
        F.expr("bit_count(source ^ target)") <= max_distance
    )
    return (
        source.join(target, ["free", "key"]).filter(is_match).select("source", "target")
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [_fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(values, pa.int64())
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits that are set in more than half of the shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
        num_shingles = num_shingles + len(hashes)
    return int(
        np.packbits(bit_counts > num_shingles // 2, bitorder="little").view("<i8")[0]
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles chunk by chunk. A non-blank text under ``size`` words is a single shingle."""
    words, is_short = [], True
    for chunk in _PORTION.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk[0].lower().split()
        is_short &= len(words) < size
        yield map(
            b" ".join, zip(*(islice(words, shift, None) for shift in range(size)))
        )
    if is_short and words:
        yield [b" ".join(words)]
