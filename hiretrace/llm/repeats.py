"""Exact substring deduplication across documents using suffix arrays.

The suffixes of all texts are partitioned into buckets so that those with a common prefix are
co-located (:mod:`~hiretrace.llm.excerpts`). Each bucket builds a suffix array
(:mod:`~hiretrace.llm.suffix_sort`), in which duplicates are adjacent, and emits removal marks that
are joined back to the documents. Matches are always verified byte for byte, never by hash alone.

Identical excerpts are deduplicated map-side, and hot anchors that occur in many different contexts
are split into individual windows, so no single passage can skew a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.llm.arrays import (
    flatten,
    list_column,
    lengths_to_offsets,
    run_bounds,
    struct_column,
    rebatch_by_text_size,
)
from hiretrace.llm.corpus import text_bytes
from hiretrace.llm.excerpts import MARK_FIELDS, Excerpts, HashPartition, removed_ranges
from hiretrace.llm.frequent import collect_most_frequent
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize, releasing_shuffles

# Bytes of text split into excerpts at a time, and bytes of input text per bucket.
SLICE_BYTES, BUCKET_BYTES = 2**21, 2**21

# A task processes its buckets sequentially, so their number does not affect its memory usage.
BUCKETS_PER_TASK, MAX_TASKS = 2, 100_000

# Maximum number of routes a slice is partitioned into. Beyond this its payloads would be too small
# to compress, so they are shuffled to a range of buckets first and repartitioned from there.
FAN_OUT = 4096

# Number of excerpts a bucket buffers before it deduplicates them and continues reading.
GATHERED_EXCERPTS = 2**18

# An anchor is hot if it occurs in at least ``HOT_EXCERPTS`` distinct excerpts in a ``SAMPLE_SHARE``
# sample of the texts. This only affects how windows are partitioned, never which are removed. At
# most ``MAX_HOT_ANCHORS`` anchors are broadcast.
SAMPLE_SHARE = 0.01
HOT_EXCERPTS = 64
MAX_HOT_ANCHORS = 2**19

_MARKS_SCHEMA = ", ".join(f"{name} bigint" for name in MARK_FIELDS)
_PARCELS_SCHEMA = "route bigint, content binary, origin binary, marks binary"

# A batch of excerpts, plus previously found removal marks that are shuffled along with it.
Payload = tuple[Excerpts, np.ndarray]


def remove_repeats(docs: DataFrame, min_length: int = 50, passes: int = 2) -> DataFrame:
    """Remove substrings that already occur in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes of each
    document. A byte is removed if it lies in a window of ``min_length`` UTF-8 bytes that also
    occurs in a document with a lower id. Matching uses the original input, so the first occurrence
    is always retained, as are repeats within a single document. ``kept`` is binary because a range
    can end inside a multi-byte character.

    Buckets are processed in ``passes`` passes. Each pass rescans the texts but takes only its
    fraction of the shuffle disk space, which for a single pass is about 2.5 times the text size.
    A pass over more than ``FAN_OUT`` buckets needs a second shuffle of the same size.

    Null text is treated as empty. Rows with the same id and text count as one document. Different
    texts with the same id are not deduplicated against each other, and null ids sort last. Very
    long texts are searched in full, other columns are ignored, and empty input produces empty
    output.
    """
    if min_length < 16 or passes < 1:
        raise ValueError("min_length must be at least 16, and passes at least 1")
    spark = docs.sparkSession
    texts = _distinct_texts(docs)
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    parallelism = spark.sparkContext.defaultParallelism
    buckets = max(math.ceil((total_bytes or 1) / BUCKET_BYTES / passes), parallelism)
    num_tasks = min(max(math.ceil(buckets / BUCKETS_PER_TASK), parallelism), MAX_TASKS)
    hot_anchors = spark.sparkContext.broadcast(_find_hot_anchors(texts, min_length))

    def find_marks(pass_index: int) -> DataFrame:
        rows = texts
        read = partial(_extract_excerpts, length=min_length, share=(pass_index, passes))
        for width in _route_widths(buckets):
            mapper = partial(
                _pack_by_route, read=read, buckets=buckets, width=width, hot=hot_anchors
            )
            # Salt the key to spread a route that covers ``width`` buckets over as many tasks.
            salted_key = F.col("route") * width + F.spark_partition_id() % width
            payloads = rows.mapInArrow(mapper, _PARCELS_SCHEMA)
            payloads = payloads.repartitionById(
                num_tasks, (salted_key % num_tasks).cast("int")
            )
            rows = payloads.sortWithinPartitions("route")
            read = partial(_read_shuffled_payloads, length=min_length)
        reducer = partial(_reduce_buckets, length=min_length, hot=hot_anchors)
        with releasing_shuffles(spark):
            return materialize(rows.mapInArrow(reducer, _MARKS_SCHEMA), "marks")

    marks = reduce(DataFrame.union, map(find_marks, range(passes)))
    marks_by_text = marks.groupBy("rank", "variant").agg(
        F.flatten(F.collect_list(F.array("start", "count", "echo"))).alias("marks")
    )
    return texts.join(marks_by_text, ["rank", "variant"], "left").mapInArrow(
        partial(_apply_marks, length=min_length),
        "doc_id bigint, n_bytes bigint,"
        " removed array<struct<start:bigint, end:bigint>>, kept binary",
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``; add a sort ``rank`` and a ``variant`` within it."""
    doc_id = F.col("doc_id").cast("bigint")
    rank = F.coalesce(doc_id, F.lit(2**63 - 1)).alias("rank")
    texts = docs.select(doc_id.alias("doc_id"), rank, text_bytes())
    # Ids are almost always unique, in which case this is empty and Spark eliminates both joins.
    duplicate_ids = materialize(
        texts.groupBy("rank").count().filter("count > 1").select("rank"), "ids"
    )
    unique = skew_safe_join(texts, duplicate_ids, "rank", "anti").withColumn(
        "variant", F.lit(0).cast("bigint")
    )
    variants = skew_safe_join(texts, duplicate_ids, "rank", "semi").distinct()
    return unique.unionByName(
        variants.withColumn("variant", F.xxhash64("doc_id", "text"))
    )


def _find_hot_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Return the sorted keys of anchors shared by enough distinct excerpts to cause skew."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts, _ in _extract_excerpts(batches, length, (0, 1)):
            yield pa.record_batch(
                {"anchor": excerpts.collapse()[0].keys(np.empty(0, np.int64))}
            )

    anchors = texts.sample(SAMPLE_SHARE, seed=0).mapInArrow(
        extract_anchors, "anchor bigint"
    )
    hot = anchors.groupBy("anchor").count().filter(F.col("count") >= HOT_EXCERPTS)
    top_anchors = collect_most_frequent(
        materialize(hot, "anchors"), F.col("count"), MAX_HOT_ANCHORS
    )
    return np.sort(top_anchors["anchor"].to_numpy())


def _route_widths(buckets: int) -> list[int]:
    """Return the number of buckets covered by one route at each shuffle stage."""
    num_shuffles = max(1, math.ceil(math.log(buckets, FAN_OUT)))
    fan_out = math.ceil(buckets ** (1 / num_shuffles))
    return [fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], length: int, share: HashPartition
) -> Iterator[Payload]:
    """Yield a partition's excerpts in chunks of bounded size, regardless of text length."""
    empty_marks = np.empty((len(MARK_FIELDS), 0), np.int64)
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        data, offsets = flatten(batch["text"])
        for start in range(0, len(data), 2 * SLICE_BYTES):
            chunk = data[start : start + 2 * SLICE_BYTES + length - 1]
            consumed_bytes = np.maximum(start - offsets[:-1], 0)
            texts = np.column_stack([batch["rank"], batch["variant"], consumed_bytes])
            bounds = np.clip(offsets - start, 0, len(chunk))
            yield Excerpts.cut(chunk, bounds, texts, length, share), empty_marks


def _pack_by_route(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[Payload]],
    buckets: int,
    width: int,
    hot: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch of excerpts from ``read`` and serialize one payload per route."""
    for excerpts, prior_marks in read(batches):
        distinct, duplicate_marks = excerpts.collapse()
        marks = [prior_marks, duplicate_marks]
        if (split := distinct.split_hot(hot.value)) is not distinct:
            distinct, duplicate_marks = split.collapse()
            marks.append(duplicate_marks)
        if not len(distinct):
            continue
        routes = distinct.keys(hot.value) % buckets // width
        sorted_keys = np.sort(routes << 32 | np.arange(len(distinct)))
        bounds = run_bounds(sorted_keys >> 32)
        packed = [
            distinct.take(sorted_keys[a:b] & 0xFFFFFFFF).pack()
            for a, b in pairwise(bounds)
        ]
        mark_chunks = np.array_split(
            np.hstack(marks).astype("<i8"), len(packed), axis=1
        )
        yield pa.record_batch(
            {
                "route": sorted_keys[bounds[:-1]] >> 32,
                "content": [content for content, _ in packed],
                "origin": [origin for _, origin in packed],
                "marks": [chunk.tobytes() for chunk in mark_chunks],
            }
        )


def _unpack_payloads(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[int, Payload]]:
    """Deserialize each row into its route and payload."""
    for record in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        marks = np.frombuffer(record["marks"], "<i8").reshape(len(MARK_FIELDS), -1)
        yield record["route"], (
            Excerpts.unpack(length, record["content"], record["origin"]),
            marks,
        )


def _coalesce_payloads(payloads: Iterator[tuple[int, Payload]]) -> Iterator[Payload]:
    """Merge small payloads into batches of about ``GATHERED_EXCERPTS`` excerpts."""
    for _, (excerpts, marks) in payloads:
        excerpt_chunks = [excerpts]
        mark_chunks = [marks]
        num_buffered = len(excerpts)
        for _, (excerpts, marks) in payloads:
            excerpt_chunks.append(excerpts)
            mark_chunks.append(marks)
            if (num_buffered := num_buffered + len(excerpts)) >= GATHERED_EXCERPTS:
                break
        yield Excerpts.joined(excerpt_chunks), np.hstack(mark_chunks)


def _read_shuffled_payloads(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Payload]:
    return _coalesce_payloads(_unpack_payloads(batches, length))


def _reduce_buckets(
    batches: Iterator[pa.RecordBatch], length: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(marks: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(dict(zip(MARK_FIELDS, marks)))

    for _, bucket in groupby(_unpack_payloads(batches, length), itemgetter(0)):
        accumulated = None
        for excerpts, prior_marks in _coalesce_payloads(bucket):
            yield to_record_batch(prior_marks)
            if accumulated:
                excerpts, duplicate_marks = Excerpts.joined(
                    [accumulated, excerpts]
                ).collapse()
                yield to_record_batch(duplicate_marks)
            accumulated = excerpts
        yield to_record_batch(np.hstack(list(accumulated.repeats(hot.value))))


def _apply_marks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    empty_spans = np.empty((2, 0), np.int64)
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        texts, removed_spans, deduped_texts = batch["text"].to_pylist(), [], []
        for text, marks in zip(texts, batch["marks"]):
            spans = empty_spans
            if marks.is_valid:
                spans = removed_ranges(
                    len(text), marks.values.to_numpy().reshape(-1, 3).T, length
                )
            starts, ends = spans.tolist()
            removed_spans.append(spans)
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            )
        starts, ends = np.hstack(removed_spans)
        offsets = lengths_to_offsets([spans.shape[1] for spans in removed_spans])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "removed": list_column(offsets, struct_column(start=starts, end=ends)),
                "kept": deduped_texts,
            }
        )
