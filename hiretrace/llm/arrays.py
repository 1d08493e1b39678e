"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Search terms are runs of ASCII alphanumeric and non-ASCII characters.
TERM_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of adjacent bounds. The bounds must cover all values."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that exceed ``target_size`` by less than their last item."""
    return pairwise(run_bounds(lengths_to_offsets(sizes)[:-1] // target_size).tolist())


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each, to bound memory usage."""
    for batch in batches:
        _, offsets = flatten(batch["text"])
        for start, end in chunk_ranges(np.diff(offsets) + 1, target_bytes):
            yield batch.slice(start, end - start)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of the texts, which must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings between adjacent offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_64bit_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the 64-bit integer starting at each byte except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts and the word offsets of each text."""
    data, offsets = flatten(texts)
    lowered = data.tobytes().lower()
    is_word_byte = bytes(byte not in separators for byte in range(256))
    word_mask = np.frombuffer(b"\0" + lowered.translate(is_word_byte) + b"\0", bool)
    prev_in_word = word_mask[:-1]
    next_in_word = word_mask[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    words = to_binary_array(
        lowered.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, offsets)


def iter_word_chunks(
    texts: pa.Array, target_bytes: int, separators: bytes = WHITE_SPACE
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Apply :func:`split_words` in chunks of about ``target_bytes``, even within a single text.

    Every chunk has offsets for all texts, and words are never split across chunks.
    """
    data, offsets = flatten(texts)
    separator_pattern = re.compile(b"[%s]|\\Z" % re.escape(separators))
    start = 0
    while start < len(data):
        end = min(start + target_bytes, len(data))
        end = separator_pattern.search(
            data.data, end, offsets[np.searchsorted(offsets, end)]
        ).start()
        yield split_words(
            to_binary_array(data, np.clip(offsets, start, end)), separators
        )
        start = end


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def list_column(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """Build a column with one list for each pair of adjacent offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
