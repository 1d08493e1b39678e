"""Suffix array construction using merge sort and polynomial prefix hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Comparisons are vectorized
across each merge level. The final order is verified against the raw bytes, and the sort is retried
with a different base if a hash collision corrupted it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hiretrace.llm.arrays import ranges


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of all prefixes of a byte array."""

    def __init__(self, data: np.ndarray, base: int):
        self._data = data
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def common_extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Return hash-based LCP lengths of the suffixes at ``a`` and ``b``, capped at ``limit``."""
        sums = self._sums
        prefix_a = sums[a]
        prefix_b = sums[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        lcp = np.zeros(len(a), np.int64)
        search_size = limit + 1
        while step := search_size // 2:
            probe_length = lcp + step
            # Cross-multiply by the other side's power to avoid modular division.
            hash_a = (sums.take(a + probe_length) - prefix_a) * power_b
            hash_b = (sums.take(b + probe_length) - prefix_b) * power_a
            lcp += (hash_a == hash_b) * step
            search_size -= step
        return lcp

    def is_less(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Return whether the first ``depth`` bytes at ``a`` sort before those at ``b``."""
        lcp = self.common_extension(a, b, depth - 1)
        return self._data.take(a + lcp) < self._data.take(b + lcp)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bounds: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. ``bounds`` divides ``starts`` into segments
    that are sorted independently. Returns the suffix array and the LCP array, which holds each
    entry's common prefix length with the previous entry in its segment.
    """
    prefixes = sliding_window_view(data, depth)
    for base in bases or _generate_hash_bases():
        suffixes = _merge_sort(PrefixHashes(data, base), starts, bounds, depth)
        sorted_prefixes = prefixes[suffixes]
        lcp = np.zeros(len(suffixes), np.int64)
        lcp[1:] = (sorted_prefixes[1:] != sorted_prefixes[:-1]).argmax(axis=1)
        previous_bytes = data[np.roll(suffixes, 1) + lcp]
        current_bytes = data[suffixes + lcp]
        lcp[previous_bytes == current_bytes] = depth
        is_out_of_order = previous_bytes > current_bytes
        lcp[bounds[:-1]], is_out_of_order[bounds[:-1]] = 0, False
        if not is_out_of_order.any():
            return suffixes, lcp
    raise ValueError("the hashes collided under every base")


def _generate_hash_bases() -> Iterator[int]:
    return (
        int(np.random.default_rng(seed).integers(2**63)) * 2 + 1 for seed in count()
    )


def _merge_sort(
    hashes: PrefixHashes, starts: np.ndarray, bounds: np.ndarray, depth: int
) -> np.ndarray:
    suffixes = starts.copy()
    segment_starts = bounds[:-1]
    sizes = np.diff(bounds)
    width = 1
    while (needs_merge := sizes > width).any():
        segment_starts = segment_starts[needs_merge]
        sizes = sizes[needs_merge]
        indices = ranges(segment_starts, sizes)
        pair_offsets = (indices - np.repeat(segment_starts, sizes)) & (2 * width - 1)
        suffixes[indices] = _merge_runs(
            hashes, suffixes[indices], pair_offsets, width, depth
        )
        width *= 2
    return suffixes


def _merge_runs(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    pair_offsets: np.ndarray,
    width: int,
    depth: int,
) -> np.ndarray:
    """Merge pairs of sorted runs of length ``width``.

    ``pair_offsets`` holds each entry's offset within its pair of runs.
    """
    is_left = pair_offsets < width
    right_indices = np.flatnonzero(~is_left)
    left_starts = right_indices - pair_offsets[right_indices]
    # Binary search the left run for the insertion point of each right-run entry.
    low = left_starts.copy()
    high = left_starts + width
    pending = np.arange(len(right_indices))
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        is_before = hashes.is_less(
            suffixes[right_indices[pending]], suffixes[middle], depth
        )
        high[pending[is_before]] = middle[is_before]
        low[pending[~is_before]] = middle[~is_before] + 1
        pending = pending[low[pending] < high[pending]]
    merged = np.empty_like(suffixes)
    is_free = np.ones(len(suffixes), bool)
    targets = low + pair_offsets[right_indices] - width
    merged[targets], is_free[targets] = suffixes[right_indices], False
    merged[is_free] = suffixes[is_left]
    return merged
