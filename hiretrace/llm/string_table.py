"""A compact, exact hash table from short byte strings to positive integers, probed in batches.

The table is a single open-addressing array with a load factor of at most 0.5, so it is cheap to
broadcast and needs no rebuilding on the executors. Each row holds a string's key and its value,
and a value of 0 marks an empty slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from hiretrace.llm.arrays import sliding_64bit_view, flatten, splitmix64_mix

# A key is three 64-bit words: up to 23 bytes of data, with the length stored in the last byte.
KEY_WORDS = 3
KEY_BYTES = 8 * KEY_WORDS - 1

# Bitmasks that select a string's bytes, indexed by key word and string length.
_KEY_MASKS = (
    (np.tri(KEY_BYTES + 2, 8 * KEY_WORDS, -1, np.uint8) * 255).view("<u8").T.copy()
)
_KEY_MASKS[:, KEY_BYTES + 1] = 0
_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def build_table(strings: pa.Array, values: np.ndarray) -> np.ndarray:
    """Build a hash table that maps distinct strings of up to ``KEY_BYTES`` bytes to ``values``."""
    keys = _keys(strings)
    table = np.zeros(
        (2 << max(len(values) - 1, 0).bit_length(), KEY_WORDS + 1), np.uint64
    )
    rows = np.column_stack([*keys, values.astype(np.uint64)])
    slots = _home_slots(keys, len(table))
    while len(rows):
        unique_slots, first_indices = np.unique(slots, return_index=True)
        inserted = first_indices[table[unique_slots, -1] == 0]
        table[slots[inserted]] = rows[inserted]
        rows = np.delete(rows, inserted, axis=0)
        slots = (np.delete(slots, inserted) + 1) % len(table)
    return table


def look_up(table: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Return the value of each string, or 0 if it is not in the table."""
    keys, values = _keys(strings), np.zeros(len(strings), np.int64)
    pending = np.arange(len(strings))
    slots = _home_slots(keys, len(table))
    while len(pending):
        *stored_keys, stored_values = table.take(slots, axis=0).T
        is_match = np.logical_and.reduce([a == b for a, b in zip(stored_keys, keys)])
        values[pending] = stored_values * is_match
        collisions = np.flatnonzero(~is_match & (stored_values > 0))
        pending = pending[collisions]
        slots = (slots[collisions] + 1) % len(table)
        keys = [word[collisions] for word in keys]
    return values


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's full contents, regardless of length."""
    hashes = np.zeros(len(strings), np.uint64)
    for word in _keys(strings):
        hashes = splitmix64_mix(hashes + word)
    oversized = np.flatnonzero(np.diff(flatten(strings)[1]) > KEY_BYTES)
    hashes[oversized] = [
        xxh64_intdigest(string) for string in strings.take(oversized).to_pylist()
    ]
    return hashes


def _keys(strings: pa.Array) -> list[np.ndarray]:
    """Encode strings as 64-bit key words. Oversized strings get a sentinel that never matches."""
    data, offsets = flatten(strings)
    words = sliding_64bit_view(np.pad(data, (0, 8 * KEY_WORDS)))
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    keys = [
        words[8 * i :][starts] & masks[lengths] for i, masks in enumerate(_KEY_MASKS)
    ]
    keys[-1] |= lengths.astype(np.uint64) << 56
    return keys


def _home_slots(keys: list[np.ndarray], num_slots: int) -> np.ndarray:
    hashes = sum(word * multiplier for word, multiplier in zip(keys, _MULTIPLIERS))
    return (hashes >> (65 - num_slots.bit_length())).view(np.int64)
