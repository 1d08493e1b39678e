"""Benchmark decontamination using a positional inverted index of the corpus.

The index is partitioned by document: each row is a segment covering a few megabytes of text, with
its own terms and postings (the positions at which each term occurs). The postings of a frequent
term are therefore distributed across all segments, and building the index needs no shuffle.

Phrase search starts from the rarest term. Its postings, minus its offset in the phrase, give the
candidate start positions, which are intersected with the other terms' postings, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.llm.arrays import (
    TERM_SEPARATORS,
    list_column,
    lengths_to_offsets,
    chunk_ranges,
    ranges,
    split_words,
    struct_column,
    rebatch_by_text_size,
    iter_word_chunks,
)
from hiretrace.llm.corpus import KEY_TYPE, document_key, drop_documents, text_bytes
from hiretrace.llm.query_blocks import BROADCAST_BYTES, cross_join_query_blocks
from hiretrace.sources.scratch import new_scratch_path, scratch_scope
from hiretrace.sources.sinks import replacing

SEGMENT_BYTES = 2**22

# Approximate bytes of text per block when the executors pack the benchmark's windows.
BLOCK_BYTES = 2**19

# Number of candidate start positions held in memory at a time.
CANDIDATES = 2**20

# ``postings`` holds 32-bit word positions in the segment, grouped by term and ascending per term.
INDEX_SCHEMA = (
    f"documents array<{KEY_TYPE}>, word_counts array<bigint>,"
    " terms array<binary>, frequencies array<int>, postings binary"
)
# ``windows`` holds the 32-bit fields of :class:`_Phrases` in row-major order.
_BLOCK_SCHEMA = (
    "block bigint, vocabulary array<binary>, item_ids array<string>, windows binary"
)
_MATCHES_SCHEMA = (
    f"document {KEY_TYPE}, n_words bigint,"
    " matches array<struct<start:bigint, end:bigint, item_id:string>>"
)


class _Phrases(NamedTuple):
    """The windows of one benchmark block, encoded as indices into its items and vocabulary."""

    items: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of ``docs``, lowercasing ASCII letters, and write the index to ``path``.

    A very long text is tokenized and sorted in chunks, but its postings stay in one segment.
    """
    segments = docs.select(document_key(), text_bytes()).mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes), INDEX_SCHEMA
    )
    # By default Parquet would buffer 100 of these large rows before checking the row group size.
    parquet_options = {
        "parquet.block.size": 2**24,
        "parquet.page.size.row.check.min": 1,
    }
    with replacing(docs.sparkSession, path) as staging_path:
        segments.write.options(**parquet_options).parquet(
            staging_path, compression="zstd"
        )
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored index so it can be reused for another benchmark."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the benchmark's windows in the index, returning one row per indexed document.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
    matches where its words appear in order with at most ``slop`` intervening words: 0 gives exact
    phrase search, higher values proximity search. ``matches`` holds the word ranges
    ``[start, end)`` covered by each ``item_id``, ``n_hit`` the number of covered words out of
    ``n_words``, and ``item_ids`` the matching items, sorted as strings.

    Null and blank documents and items have no words, and very long ones are searched in full. Rows
    with the same id and text count as one document. Items with the same id count as one item, and
    a null id is treated as the empty string. Other columns are ignored. An empty benchmark yields
    no matches, and an empty index yields no rows.

    The index is scanned once. ``broadcast_bytes`` only affects the join strategy.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, text_bytes())
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0]
        or 0
    )
    block_id = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(total_bytes // block_bytes + 1)
    )
    # Block 0 emits a row for every document, so add an empty item to guarantee that it exists.
    placeholder = index.sparkSession.range(1, numPartitions=1).selectExpr(
        "''", "binary('')", "id"
    )
    blocks = (
        items.withColumn("block", block_id)
        .union(placeholder)
        .distinct()
        .groupBy("block")
    )
    blocks = blocks.applyInArrow(
        lambda items: _pack_query_block(items, window), _BLOCK_SCHEMA
    )

    # Upper bound: at most every second byte starts a word, whose window is packed as 32-bit ints.
    packed_bytes = 2 * (window + 4) * total_bytes
    segment_hash = F.hash("documents")
    pairs = cross_join_query_blocks(
        index, segment_hash, blocks, packed_bytes, broadcast_bytes
    )
    results = pairs.mapInArrow(
        partial(_search_segments, window=window, slop=slop), _MATCHES_SCHEMA
    )
    matches = F.sort_array(F.array_distinct(F.flatten(F.collect_set("matches"))))
    return (
        results.groupBy("document", "n_words")
        .agg(matches.alias("matches"))
        .select(
            "document.doc_id",
            "n_words",
            _count_covered_words("matches").alias("n_hit"),
            F.sort_array(F.array_distinct("matches.item_id")).alias("item_ids"),
            "matches",
            "document",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark window, preserving all columns."""
    spark = docs.sparkSession
    hits_path = new_scratch_path(spark, "contaminated")
    with scratch_scope(spark):
        index = build_index(docs, new_scratch_path(spark, "index"))
        hits = (
            search_index(index, benchmark, window, slop)
            .filter("n_hit > 0")
            .select("document")
        )
        hits.write.parquet(hits_path)
    return drop_documents(docs, spark.read.schema(hits.schema).parquet(hits_path))


def _count_covered_words(matches: str) -> Column:
    """Count the words in the union of the ranges, which must be sorted by start."""
    return F.expr(f"""
        aggregate({matches}, named_struct('words', 0L, 'reach', 0L), (done, next) -> named_struct(
            'words', done.words + greatest(0L, next.end - greatest(next.start, done.reach)),
            'reach', greatest(done.reach, next.end))).words
    """)


def _single_row_list(values: pa.Array) -> pa.Array:
    return list_column([0, len(values)], values)


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, segment_bytes):
        word_counts = np.zeros(len(batch), np.int64)
        chunks = []
        for words, offsets in iter_word_chunks(
            batch["text"], segment_bytes, TERM_SEPARATORS
        ):
            word_counts += np.diff(offsets)
            chunks.append(words.dictionary_encode())
        terms, frequencies, postings = _build_inverted_index(chunks)
        yield pa.record_batch(
            {
                "documents": _single_row_list(batch["document"]),
                "word_counts": _single_row_list(pa.array(word_counts)),
                "terms": _single_row_list(terms.cast(pa.binary())),
                "frequencies": _single_row_list(pa.array(frequencies, pa.int32())),
                "postings": pa.array([postings.tobytes()]),
            }
        )


def _build_inverted_index(
    chunks: list[pa.DictionaryArray],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Build terms, frequencies and postings from consecutive word chunks, sorted one at a time."""
    vocabularies = [chunk.dictionary for chunk in chunks]
    merged = (
        pa.chunked_array(vocabularies, pa.large_binary())
        .combine_chunks()
        .dictionary_encode()
    )
    chunk_term_ids = np.split(
        merged.indices.to_numpy(), np.cumsum([len(v) for v in vocabularies])
    )
    chunk_counts = [np.bincount(chunk.indices.to_numpy()) for chunk in chunks]
    frequencies = np.zeros(len(merged.dictionary), np.int64)
    for term_ids, counts in zip(chunk_term_ids, chunk_counts):
        frequencies[term_ids] += counts

    cursors = lengths_to_offsets(frequencies)
    postings = np.empty(frequencies.sum(), "<u4")
    chunk_start = 0
    for chunk, term_ids, counts in zip(chunks, chunk_term_ids, chunk_counts):
        keys = chunk.indices.to_numpy().astype(
            np.int64
        ) << 32 | chunk_start + np.arange(len(chunk))
        postings[ranges(cursors[term_ids], counts)] = np.sort(keys)
        cursors[term_ids] += counts
        chunk_start += len(chunk)
    return merged.dictionary, frequencies, postings


def _pack_query_block(items: pa.Table, window: int) -> pa.Table:
    """Pack each item's distinct windows, padding short ones by repeating the last word."""
    words, offsets = split_words(items["text"].combine_chunks(), TERM_SEPARATORS)
    encoded = words.dictionary_encode()
    word_counts = np.diff(offsets)
    window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    lengths = np.minimum(word_counts, window)[item_indices]
    positions = ranges(offsets[:-1], window_counts)[:, None] + _word_offsets(
        lengths, window
    )
    rows = np.column_stack(
        [item_indices, lengths, encoded.indices.to_numpy()[positions]]
    )
    return pa.table(
        {
            "block": items["block"][:1],
            "vocabulary": _single_row_list(encoded.dictionary.cast(pa.binary())),
            "item_ids": _single_row_list(items["item_id"].combine_chunks()),
            "windows": [np.unique(rows.astype("<i4"), axis=0).tobytes()],
        }
    )


def _word_offsets(lengths: np.ndarray, window: int) -> np.ndarray:
    return np.minimum(np.arange(window), lengths[:, None] - 1)


def _search_segments(
    batches: Iterator[pa.RecordBatch], window: int, slop: int
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        rows = np.frombuffer(pair["windows"].as_buffer(), "<i4").reshape(-1, window + 2)
        phrases = _Phrases(rows[:, 0], rows[:, 1], rows[:, 2:])
        word_counts = pair["word_counts"].values
        doc_offsets = lengths_to_offsets(word_counts.to_numpy())
        postings = _Postings(pair, pair["vocabulary"].values)
        spans = [
            _merge_overlapping_ranges(*hits)
            for hits in _find_phrase_matches(postings, phrases, doc_offsets, slop)
        ]
        items, starts, ends = _merge_overlapping_ranges(
            *np.hstack([np.empty((3, 0), np.int64), *spans])
        )
        order = np.argsort(starts, kind="stable")
        match_offsets = np.searchsorted(starts[order], doc_offsets)
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(match_offsets))
        matches = struct_column(
            start=starts[order] - doc_starts,
            end=ends[order] - doc_starts,
            item_id=pair["item_ids"].values.take(items[order]),
        )
        result = pa.record_batch(
            {
                "document": pair["documents"].values,
                "n_words": word_counts,
                "matches": list_column(match_offsets, matches),
            }
        )
        yield (
            result.filter(np.diff(match_offsets) > 0)
            if pair["block"].as_py()
            else result
        )


class _Postings:
    """A segment's postings for the given terms, as one sorted array of (term, position) keys."""

    def __init__(self, segment: pa.StructScalar, terms: pa.Array):
        segment_freqs = np.append(segment["frequencies"].values.to_numpy(), 0)
        indices = pc.index_in(terms, segment["terms"].values.cast(terms.type))
        indices = indices.fill_null(len(segment_freqs) - 1).to_numpy()
        self.frequencies = segment_freqs[indices]
        positions = np.frombuffer(segment["postings"].as_buffer(), "<u4")
        positions = positions[
            ranges(lengths_to_offsets(segment_freqs)[indices], self.frequencies)
        ]
        term_ids = np.repeat(np.arange(len(terms)), self.frequencies)
        self._firsts = lengths_to_offsets(self.frequencies)
        self._keys = np.append(term_ids << 32 | positions, len(terms) << 32)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated postings of ``terms``."""
        return (
            self._keys[ranges(self._firsts[terms], self.frequencies[terms])]
            & 0xFFFFFFFF
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_positions``; past the segment end if none."""
        base = terms.astype(np.int64) << 32
        indices = np.searchsorted(
            self._keys, base + np.clip(min_positions, 0, 0xFFFFFFFF)
        )
        return self._keys[indices] - base


def _find_phrase_matches(
    postings: _Postings, phrases: _Phrases, doc_offsets: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the item, start and end of every phrase match in a segment, in chunks."""
    frequencies = postings.frequencies[phrases.words]
    eligible = np.flatnonzero(frequencies.all(axis=1))
    words = phrases.words[eligible]
    lengths = phrases.lengths[eligible]
    frequency_order = np.argsort(frequencies[eligible], axis=1)
    terms = np.take_along_axis(words, frequency_order, axis=1).T
    offsets = np.take_along_axis(
        _word_offsets(lengths, len(terms)), frequency_order, axis=1
    ).T
    candidate_counts = postings.frequencies[terms[0]]

    for lo, hi in chunk_ranges(candidate_counts, CANDIDATES):
        phrase_idx = np.repeat(np.arange(lo, hi), candidate_counts[lo:hi])
        start = postings.positions(terms[0, lo:hi]) - offsets[0, phrase_idx]
        for term, offset in zip(terms[1:], offsets[1:]):
            expected = start + offset[phrase_idx]
            within_slop = (
                postings.next_position(term[phrase_idx], expected - slop)
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        # Intervening words before the rarest term shift the start earlier. From each possible
        # start, greedily taking each word's earliest position gives the shortest match.
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        is_start = postings.next_position(words[phrase_idx, 0], start) == start
        phrase_idx = phrase_idx[is_start]
        start = start[is_start]
        end, length = start + 1, lengths[phrase_idx]
        for word_idx in range(1, len(terms)):
            next_pos = postings.next_position(words[phrase_idx, word_idx], end)
            end = np.where(word_idx < length, next_pos + 1, end)
        document_end = doc_offsets[np.searchsorted(doc_offsets, start, side="right")]
        is_match = end <= np.minimum(start + length + slop, document_end)
        yield phrases.items[eligible[phrase_idx[is_match]]], start[is_match], end[
            is_match
        ]


def _merge_overlapping_ranges(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping ranges per item and return three rows: items, starts and ends."""
    order = np.lexsort((starts, items))
    base = items[order].astype(np.int64) << 32
    starts = base + starts[order]
    max_ends = np.maximum.accumulate(base + ends[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    base = base[is_boundary[:-1]]
    return np.stack(
        [base >> 32, starts[is_boundary[:-1]] - base, max_ends[is_boundary[1:]] - base]
    )
