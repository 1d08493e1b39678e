"""Split texts into excerpts that co-locate identical windows, and detect duplicate windows.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer: the substring of about half its length with the lowest hash, so identical windows have
identical anchors (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). Adjacent windows usually share an anchor and are shuffled as one *excerpt*,
which takes a tenth of the bytes of separate windows. Every window is in exactly one excerpt.

Results are encoded as *marks*. A mark covers ``count`` windows from ``start`` in one text. They are
duplicates if ``echo`` is 0, and otherwise inherit the duplicate status of the windows at a relative
offset of ``echo`` bytes in the same text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from hiretrace.llm.arrays import (
    sliding_64bit_view,
    lengths_to_offsets,
    chunk_ranges,
    ranges,
    run_bounds,
)
from hiretrace.llm.suffix_sort import sort_suffixes

MARK_FIELDS = ("rank", "variant", "start", "count", "echo")

# A hash partition of the anchors: (zero-based partition index, number of partitions).
HashPartition = tuple[int, int]

# Batch sizes for finding anchors (in windows) and sorting suffixes (in excerpts), chosen to keep
# the arrays in the CPU cache.
WINDOWS_AT_ONCE, EXCERPTS_AT_ONCE = 2**15, 2**11

_MULTIPLIERS = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
)
_LOW_HALF = np.uint64(2**32 - 1)
_HIGH_HALF = np.uint64(2**64 - 2**32)


@dataclass(frozen=True)
class Excerpts:
    """A batch of excerpts for windows of ``length`` bytes.

    Each row of ``content`` holds the bytes around an anchor, zeroed outside the excerpt's windows,
    followed by the column of its first window and the window count. Each row of ``origin`` holds
    the text's rank and variant, and the byte offset of the first column within that text.
    """

    length: int
    content: np.ndarray
    origin: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        text_origins: np.ndarray,
        length: int,
        share: HashPartition,
    ) -> Excerpts:
        """Split flattened texts into excerpts, given the origin of each text's first byte.

        Only excerpts whose anchors fall in the hash partition ``share`` are built.
        """
        max_offset = _max_anchor_offset(length)
        padded = np.pad(data, (max_offset, length + max_offset + 2))
        batches = [
            _anchored_runs(padded[max_offset:], offsets, batch_start, length, share)
            for batch_start in range(0, len(data), WINDOWS_AT_ONCE)
        ]
        text_idx, start, count, anchor = np.hstack(
            [np.empty((4, 0), np.int64), *batches]
        )
        rows = sliding_window_view(padded, length + max_offset + 2)[anchor]
        origin = text_origins.take(text_idx, 0)
        origin[:, 2] += anchor - max_offset - offsets[text_idx]
        return cls(
            length,
            _mask_excerpt_rows(rows, start - anchor + max_offset, count, length),
            origin,
        )

    @classmethod
    def unpack(cls, length: int, content: bytes, origin: bytes) -> Excerpts:
        """Deserialize the output of :meth:`pack`."""
        rows = np.frombuffer(zstandard.decompress(content), np.uint8)
        byte_planes = np.frombuffer(zstandard.decompress(origin), np.uint8).reshape(
            24, -1
        )
        origin_rows = np.ascontiguousarray(byte_planes.T).view("<i8")
        return cls(length, rows.reshape(len(origin_rows), -1), origin_rows)

    @classmethod
    def joined(cls, batches: Sequence[Excerpts]) -> Excerpts:
        """Concatenate one or more batches of excerpts."""
        content, origin = zip(*((batch.content, batch.origin) for batch in batches))
        return cls(batches[0].length, np.concatenate(content), np.concatenate(origin))

    def __len__(self) -> int:
        return len(self.origin)

    def take(self, indices: np.ndarray) -> Excerpts:
        """Return the excerpts at the given indices."""
        return Excerpts(
            self.length, self.content.take(indices, 0), self.origin.take(indices, 0)
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Compress ``content`` and ``origin``, byte-shuffling the latter for better compression."""
        byte_planes = self.origin.astype("<i8", copy=False).view(np.uint8).T
        compress = zstandard.ZstdCompressor(level=1).compress
        return compress(self.content.ravel()), compress(byte_planes.ravel())

    def keys(self, hot_anchors: np.ndarray) -> np.ndarray:
        """Return keys that group identical windows: the anchor hash, or the content hash if hot."""
        keys = _row_hashes(self.content, _max_anchor_offset(self.length), self.length)
        hot_rows = np.flatnonzero(_isin_sorted(keys, hot_anchors))
        keys[hot_rows] = _row_hashes(
            self.content.take(hot_rows, 0), 0, self.content.shape[1]
        )
        return keys

    def split_hot(self, hot_anchors: np.ndarray) -> Excerpts:
        """Split excerpts with a hot anchor into one excerpt per window, each keyed separately."""
        is_hot = _isin_sorted(
            _row_hashes(self.content, _max_anchor_offset(self.length), self.length),
            hot_anchors,
        )
        if not is_hot.any():
            return self
        hot = self.take(np.flatnonzero(is_hot))
        row, column = hot._windows()
        content = _mask_excerpt_rows(
            hot.content.take(row, 0), column, np.ones_like(column), self.length
        )
        per_window = Excerpts(self.length, content, hot.origin.take(row, 0))
        return Excerpts.joined([self.take(np.flatnonzero(~is_hot)), per_window])

    def collapse(self) -> tuple[Excerpts, np.ndarray]:
        """Deduplicate excerpts, keeping the lowest rank, and also return marks for dropped ones."""
        binary_rows = pa.Array.from_buffers(
            pa.binary(self.content.shape[1]),
            len(self),
            [None, pa.py_buffer(self.content)],
        )
        group_ids = binary_rows.dictionary_encode().indices.to_numpy()
        rank, variant, position = self.origin.T
        min_rank = np.full(len(self), np.iinfo(np.int64).max)
        np.minimum.at(min_rank, group_ids, rank)
        is_duplicate = rank > min_rank[group_ids]
        canonical_by_group = np.full(len(self), len(self))
        np.minimum.at(
            canonical_by_group, group_ids[~is_duplicate], np.flatnonzero(~is_duplicate)
        )
        canonical_row = canonical_by_group[group_ids]
        ref_offset = np.where(is_duplicate, 0, position[canonical_row] - position)
        is_resolved = is_duplicate | (variant == variant[canonical_row]) & (
            ref_offset != 0
        )
        resolved = self.take(np.flatnonzero(is_resolved))
        marks = _build_marks(
            resolved.origin, *resolved.content[:, -2:].T, ref_offset[is_resolved]
        )
        return self.take(np.flatnonzero(~is_resolved)), marks

    def repeats(self, hot_anchors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield marks for the windows that also occur in a lower-ranked excerpt."""
        deduped, marks = self._contested(hot_anchors)[0].collapse()
        yield marks
        candidates, sizes = deduped._contested(hot_anchors)
        bounds = lengths_to_offsets(sizes)
        for start, end in chunk_ranges(sizes, EXCERPTS_AT_ONCE):
            batch = candidates.take(np.arange(bounds[start], bounds[end]))
            yield batch._sorted_repeats(
                np.repeat(np.arange(end - start), sizes[start:end])
            )

    def _contested(self, hot_anchors: np.ndarray) -> tuple[Excerpts, np.ndarray]:
        rows, sizes = _multi_rank_groups(self.keys(hot_anchors), self.origin[:, 0])
        return self.take(rows), sizes

    def _sorted_repeats(self, group_ids: np.ndarray) -> np.ndarray:
        """Sort each group's suffixes and mark the windows that match one of lower rank."""
        width, (row, column) = self.content.shape[1], self._windows()
        # Identical windows have the same anchor offset, so they start in the same column.
        candidates, sizes = _multi_rank_groups(
            group_ids[row] * width + column, self.origin[row, 0]
        )
        starts = (row * width + column)[candidates]
        bounds = lengths_to_offsets(sizes)
        suffixes, lcp = sort_suffixes(self.content.ravel(), starts, bounds, self.length)
        rank = self.origin[suffixes // width, 0]
        is_run_start = lcp < self.length
        min_rank = np.minimum.reduceat(rank, np.flatnonzero(is_run_start))
        row, column = np.divmod(
            np.sort(suffixes[rank > min_rank[np.cumsum(is_run_start) - 1]]), width
        )
        return _build_marks(
            self.origin.take(row, 0), column, np.ones_like(row), np.zeros_like(row)
        )

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start column of every window."""
        start_col, count = self.content[:, -2:].T.astype(np.int64)
        return np.repeat(np.arange(len(self)), count), ranges(start_col, count)


def removed_ranges(text_size: int, marks: np.ndarray, length: int) -> np.ndarray:
    """Return a text's duplicate spans as rows (start, end), given mark rows (start, count, echo).

    In addition to the marks, this uses one flag per byte of text and a fixed amount of memory.
    """
    is_duplicate = np.zeros(text_size + 2, bool)
    is_ref = marks[2] != 0
    flags = is_duplicate[1:]
    ref_marks = marks[:, is_ref]
    num_flagged = 0
    for windows, _ in _marked_windows(marks[:, ~is_ref]):
        flags[windows] = True
    while num_flagged < (num_flagged := np.count_nonzero(flags)):
        for windows, ref_offset in _marked_windows(ref_marks):
            flags[windows[flags[windows + ref_offset]]] = True
    edges = np.flatnonzero(is_duplicate[:-1] != flags)
    starts = edges[::2]
    ends = edges[1::2] + length - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


def _marked_windows(marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and ``echo`` offsets of the marked windows, in bounded-size batches."""
    start, count, ref_offset = marks
    bounds = lengths_to_offsets(count)
    for batch_start in range(0, bounds[-1], WINDOWS_AT_ONCE):
        window_idx = np.arange(
            batch_start, min(batch_start + WINDOWS_AT_ONCE, bounds[-1])
        )
        mark_idx = np.searchsorted(bounds, window_idx, side="right") - 1
        yield start[mark_idx] + window_idx - bounds[mark_idx], ref_offset[mark_idx]


def _max_anchor_offset(length: int) -> int:
    """Return the maximum anchor offset in a window, capped so columns and counts fit in a byte."""
    return min(length // 2, 254)


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, base: int, length: int, share: HashPartition
) -> np.ndarray:
    """Return rows (text, start, count, anchor) for same-anchor runs in the batch at ``base``."""
    max_offset = _max_anchor_offset(length)
    num_windows = min(WINDOWS_AT_ONCE, offsets[-1] - base)
    words = sliding_64bit_view(data)[base : base + num_windows + length - 8].copy()
    minimizers = _hash_words(
        [
            words[i : i + num_windows + max_offset]
            for i in _word_starts(0, length - max_offset)
        ]
    )
    minimizers = minimizers & _HIGH_HALF | np.arange(len(minimizers), dtype=np.uint64)
    span = 1
    while step := min(span, max_offset + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    # Also split runs at text boundaries, and where windows start to extend past the end of a text.
    text_bounds = (
        offsets[slice(*np.searchsorted(offsets, [base, base + num_windows + length]))]
        - base
    )
    is_boundary = np.ones(num_windows + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[
        np.clip(np.append(text_bounds, text_bounds - length + 1), 0, num_windows)
    ] = True
    bounds = np.flatnonzero(is_boundary)
    start = bounds[:-1] + base
    minimizers = minimizers[bounds[:-1]]
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    partition_id, num_partitions = share
    keep = (start + length <= offsets[text_idx + 1]) & (
        (minimizers >> 32) % num_partitions == partition_id
    )
    anchor = (minimizers & _LOW_HALF).astype(np.int64) + base
    return np.stack([text_idx, start, np.diff(bounds), anchor]).take(
        np.flatnonzero(keep), 1
    )


def _mask_excerpt_rows(
    rows: np.ndarray, start_col: np.ndarray, count: np.ndarray, length: int
) -> np.ndarray:
    """Zero the bytes outside each row's windows and store its start column and count, in place."""
    prefix_masks = np.tri(rows.shape[1] + 1, rows.shape[1], -1, np.uint8) * 255
    rows &= prefix_masks.take(start_col + count + length - 1, 0)
    rows &= (~prefix_masks).take(start_col, 0)
    rows[:, -2], rows[:, -1] = start_col, count
    return rows


def _word_starts(start: int, end: int) -> list[int]:
    return sorted({*range(start, end - 7, 8), end - 8})


def _hash_words(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(words[0]), np.uint64)
    for word, multiplier in zip(words, cycle(_MULTIPLIERS)):
        hashes += word
        hashes *= np.uint64(multiplier)
    return hashes


def _row_hashes(rows: np.ndarray, start: int, end: int) -> np.ndarray:
    words = [rows[:, i : i + 8].view("<u8")[:, 0] for i in _word_starts(start, end)]
    hashes = _hash_words([word ^ word >> 32 for word in words])
    return (hashes ^ hashes >> 32).view(np.int64)


def _isin_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(keys), bool)
    return sorted_values.take(np.searchsorted(sorted_values, keys), mode="clip") == keys


def _multi_rank_groups(
    keys: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices, grouped by key, and group sizes for keys with multiple distinct ranks."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    ranks = ranks[order]
    rank_changes = lengths_to_offsets(ranks[1:] != ranks[:-1])
    multi_rank = np.flatnonzero(
        rank_changes[bounds[1:] - 1] > rank_changes[bounds[:-1]]
    )
    sizes = np.diff(bounds)[multi_rank]
    return order[ranges(bounds[multi_rank], sizes)], sizes


def _build_marks(
    origin: np.ndarray, column: np.ndarray, count: np.ndarray, ref_offset: np.ndarray
) -> np.ndarray:
    """Build an array with one row per field in ``MARK_FIELDS``, merging contiguous marks."""
    rank, variant, position = origin.T
    marks = np.stack([rank, variant, position + column, count, ref_offset])
    is_run_start = np.ones(len(origin), bool)
    is_run_start[1:] = np.diff(marks[[0, 1, 4]]).any(axis=0) | (
        np.diff(marks[2]) != count[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    counts = np.add.reduceat(marks[3], run_starts)
    marks = marks.take(run_starts, 1)
    marks[3] = counts
    return marks
