"""Deduplicate lines shared by many documents, such as menus, notices and licences.

Line hashes are counted once. Those that occur in multiple documents are sharded, and within each
shard a minimal perfect hash indexes three arrays: a fingerprint to reject false matches, the
document count, and the ID of the document that retains the line. This takes 20.4 bytes per shared
line. Documents then probe the arrays, so individual lines are never joined or shuffled as text.

Shards for the most frequent lines are *resident*: they are size-bounded, broadcast and probed
map-side. If there are more lines, unmatched hashes are shuffled to the remaining (remote) shards.
Those shards have no hot keys, and only documents that lose a line to them are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hiretrace.llm.arrays import run_bounds, struct_column, rebatch_by_text_size
from hiretrace.llm.corpus import KEY_TYPE, document_key, text_bytes
from hiretrace.llm.frequent import compute_frequency_cutoff
from hiretrace.llm.perfect_hash import PerfectHash
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sieve import split_by_bloom_filter
from hiretrace.sources.scratch import materialize, releasing_shuffles

# Target lines per shard, and maximum lines across all resident shards (43 MB).
SHARD_LINES, RESIDENT_LINES = 2**18, 2**21

SLICE_BYTES = 2**22

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ARRAYS = {"words": "<u8", "fingerprints": "<u8", "counts": "<u4", "keepers": "<i8"}
_SHARD_TYPE = (
    f"struct<level_words:array<bigint>, {', '.join(f'{n}:binary' for n in _ARRAYS)}>"
)


@dataclass(frozen=True)
class SharedLineTable:
    """Lookup table of lines with at least ``min_length`` code points found in multiple documents.

    ``shards`` maps each ``shard`` ID to its ``arrays``. The ``resident`` shards are numbered from
    0, followed by the ``remote`` shards. Empty shards have no row.
    """

    shards: DataFrame
    resident: int
    remote: int
    min_length: int


def remove_shared_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    resident_lines: int = RESIDENT_LINES,
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Only the document with the largest ID retains such a line. Texts are split on line feeds, and
    lines are compared by 128-bit hash after ASCII whitespace trimming and ASCII lowercasing. Lines
    shorter than ``min_length`` code points are always retained. Each output row has ``doc_id``,
    ``n_lines``, the zero-based ``dropped`` line numbers and the remaining ``text``.
    ``resident_lines`` limits the broadcast size and does not affect results.

    Null or empty text counts as one empty line, and a text with every line dropped becomes empty.
    Rows with the same ID count as one document and retain or drop a line together, so duplicate
    rows do not inflate line frequencies. Null IDs sort lowest. A very long text needs a few times
    its size in memory. Other columns are ignored, and empty input gives empty output.
    """
    return drop_lines(
        docs, build_line_table(docs, min_length, resident_lines), min_documents
    )


def build_line_table(
    docs: DataFrame, min_length: int = 20, resident_lines: int = RESIDENT_LINES
) -> SharedLineTable:
    """Compute each line's document frequency and build the sharded table of shared lines."""
    spark = docs.sparkSession
    hashes = docs.select(F.col("doc_id").cast("bigint"), text_bytes()).mapInArrow(
        partial(_line_hashes, min_length=min_length),
        "doc_id bigint, high bigint, low bigint",
    )
    shared = hashes.groupBy("high", "low").agg(
        F.count_distinct(F.struct("doc_id")).alias("count"),
        F.max("doc_id").alias("keeper"),
    )
    with releasing_shuffles(spark):
        shared = materialize(shared.filter("count > 1"), "shared_lines")

    is_resident, n_hot, n_cold = compute_frequency_cutoff(
        shared, F.col("count"), resident_lines
    )
    n_resident = math.ceil(n_hot / SHARD_LINES)
    n_remote = math.ceil(n_cold / SHARD_LINES)
    # Every line in the corpus may probe the remote shards, so create enough for all tasks.
    n_remote = n_remote and max(
        n_remote, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shard_id = F.when(is_resident, F.pmod("high", F.lit(n_resident or 1)))
    shard_id = shard_id.otherwise(F.pmod("high", F.lit(n_remote or 1)) + n_resident)
    shards = shared.withColumn("shard", shard_id).groupBy("shard")
    shards = shards.applyInArrow(_build_shard, f"shard bigint, arrays {_SHARD_TYPE}")
    return SharedLineTable(
        materialize(shards, "line_shards"), n_resident, n_remote, min_length
    )


def drop_lines(
    docs: DataFrame, table: SharedLineTable, min_documents: int = 3
) -> DataFrame:
    """Run :func:`remove_shared_lines` with a prebuilt table, reusable for any ``min_documents``."""
    resident = (
        table.shards.filter(F.col("shard") < table.resident).toArrow().to_pylist()
    )
    shards_bc = docs.sparkSession.sparkContext.broadcast(
        {r["shard"]: r["arrays"] for r in resident}
    )
    prober = _LineTableProber(
        shards_bc, table.resident, table.remote, table.min_length, min_documents
    )

    rows = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    empty_hits = F.array().cast("array<int>")
    with_hits = rows.withColumn("hits", empty_hits)
    if table.remote:
        keyed = rows.select("*", document_key())
        hits = materialize(_probe_remote_shards(keyed, table, prober), "line_hits")
        candidates, unmatched = split_by_bloom_filter(
            keyed, hits.select("document.doc_id"), "doc_id"
        )
        with_hits = skew_safe_join(candidates, hits, "document").unionByName(
            unmatched, allowMissingColumns=True
        )
        with_hits = with_hits.select(
            "doc_id", "text", F.coalesce("hits", empty_hits).alias("hits")
        )
    schema = "doc_id bigint, n_lines bigint, dropped array<int>, text binary"
    return with_hits.mapInArrow(prober.clean, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _probe_remote_shards(
    keyed: DataFrame, table: SharedLineTable, prober: _LineTableProber
) -> DataFrame:
    """Probe the remote shards and return the line numbers to drop from each ``document``."""
    hit_schema = f"document {KEY_TYPE}, line int"
    probes = keyed.mapInArrow(
        prober.misses, f"{hit_schema}, shard bigint, high bigint, low bigint"
    )
    shards = table.shards.filter(F.col("shard") >= table.resident)
    combined = probes.unionByName(shards, allowMissingColumns=True).repartition("shard")
    combined = combined.sortWithinPartitions("shard", F.isnull("arrays"))
    hits = combined.mapInArrow(prober.answer, hit_schema)
    return hits.groupBy("document").agg(F.collect_set("line").alias("hits"))


class _HashedLines(NamedTuple):
    """Row index, line number and hash of each line that meets the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int) -> _HashedLines:
        counts = []
        line_numbers = []
        digests = bytearray()
        for text in texts.to_pylist():
            start = len(line_numbers)
            for line_number, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key[: 4 * min_length].translate(None, _CONTINUATION_BYTES))
                    >= min_length
                ):
                    line_numbers.append(line_number)
                    digests += xxh3_128_digest(key)
            counts.append(len(line_numbers) - start)
        keys = np.frombuffer(digests, np.int64).reshape(-1, 2)
        return cls(
            np.repeat(np.arange(len(texts)), counts),
            np.array(line_numbers, np.int32),
            keys,
        )


class _Shard:
    """A deserialized shard that supports lookups by line hash."""

    def __init__(self, serialized: Mapping):
        words, self._fingerprints, self._counts, self._keepers = (
            np.frombuffer(serialized[name], dtype) for name, dtype in _ARRAYS.items()
        )
        self._hash = PerfectHash(words, serialized["level_words"])

    def must_go(
        self, keys: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines that meet ``min_documents`` and are kept by another document."""
        keys = keys.view(np.uint64)
        slots = self._hash.slots(keys)
        is_keeper = self._keepers[slots] == doc_ids.fill_null(0).to_numpy()
        is_keeper &= doc_ids.is_valid().to_numpy(zero_copy_only=False)
        is_match = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return is_match & (self._counts[slots] >= min_documents) & ~is_keeper


@dataclass(frozen=True)
class _LineTableProber:
    """``mapInArrow`` functions that probe a :class:`SharedLineTable`."""

    shared: Broadcast
    resident: int
    remote: int
    min_length: int
    min_documents: int

    def clean(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop lines flagged by the resident shards or listed in ``hits``."""
        for batch, lines, to_drop in self._probe_resident(batches):
            texts, dropped = batch["text"].to_pylist(), batch["hits"].to_pylist()
            n_lines = [text.count(b"\n") + 1 for text in texts]
            for row, number in zip(
                lines.rows[to_drop].tolist(), lines.numbers[to_drop].tolist()
            ):
                dropped[row].append(number)
            for row, line_numbers in enumerate(map(set, dropped)):
                if line_numbers:
                    numbered = enumerate(texts[row].split(b"\n"))
                    texts[row] = b"\n".join(
                        line for n, line in numbered if n not in line_numbers
                    )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_lines": n_lines,
                    "dropped": pa.array(map(sorted, dropped), pa.list_(pa.int32())),
                    "text": texts,
                }
            )

    def misses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a remote probe for each line that the resident shards do not drop."""
        for batch, lines, to_drop in self._probe_resident(batches):
            rows, line_numbers, keys = (column[~to_drop] for column in lines)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(rows),
                    "line": line_numbers,
                    "shard": keys[:, 0] % self.remote + self.resident,
                    "high": keys[:, 0],
                    "low": keys[:, 1],
                }
            )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the probes for lines to drop. Each shard's arrays must precede its probes."""
        loaded_id = shard = None
        for batch in batches:
            bounds = run_bounds(batch["shard"].to_numpy())
            for start, end in zip(bounds, bounds[1:]):
                shard_id = batch["shard"][start].as_py()
                arrays = batch["arrays"][start].as_py()
                if arrays:
                    loaded_id = shard_id
                    shard = _Shard(arrays)
                    start = start + 1
                if shard_id == loaded_id:
                    probes = batch.slice(start, end - start)
                    keys = np.column_stack([probes["high"], probes["low"]])
                    doc_ids = probes["document"].field("doc_id")
                    to_drop = shard.must_go(keys, doc_ids, self.min_documents)
                    yield probes.select(["document", "line"]).filter(to_drop)

    def _probe_resident(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _HashedLines, np.ndarray]]:
        shards = {
            shard_id: _Shard(arrays) for shard_id, arrays in self.shared.value.items()
        }
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            lines = _HashedLines.of(batch["text"], self.min_length)
            shard_ids = lines.keys[:, 0] % (self.resident or 1)
            to_drop = np.zeros(len(lines.rows), bool)
            for shard_id, shard in shards.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                doc_ids = batch["doc_id"].take(lines.rows[indices])
                to_drop[indices] = shard.must_go(
                    lines.keys[indices], doc_ids, self.min_documents
                )
            yield batch, lines, to_drop


def _line_hashes(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        rows, _, keys = _HashedLines.of(batch["text"], min_length)
        yield pa.record_batch(
            [batch["doc_id"].take(rows), *keys.T], ["doc_id", "high", "low"]
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = np.column_stack([lines["high"], lines["low"]]).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(lines["count"], np.iinfo(_ARRAYS["counts"]).max)
    columns = (
        perfect_hash.words,
        keys[order, 1],
        counts[order],
        lines["keeper"].to_numpy()[order],
    )
    arrays = {
        name: [c.astype(dtype).tobytes()]
        for (name, dtype), c in zip(_ARRAYS.items(), columns)
    }
    arrays = struct_column(level_words=[perfect_hash.level_words], **arrays)
    return pa.table({"shard": lines["shard"][:1], "arrays": arrays})
