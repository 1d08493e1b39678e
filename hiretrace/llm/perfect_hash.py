"""Minimal perfect hashing for 128-bit keys: maps ``n`` keys to the slots 0 to ``n - 1``.

Implements the multi-level bit arrays (BBHash) of Limasset, Rizk, Chikhi and Peterlongo, "Fast and
scalable minimal perfect hashing for massive key sets", 2017. At each level, collision-free keys set
their bit and colliding keys fall through to the next level. A key's slot is the rank of its bit,
i.e. the number of set bits before it. This takes about 3.3 bits per key; keys are not stored.
"""

from __future__ import annotations

import numpy as np

from hiretrace.llm.arrays import lengths_to_offsets, splitmix64_mix

# Bits allocated in a level for each key that reaches it.
BITS_PER_KEY = 2


class PerfectHash:
    """Minimal perfect hash, stored as the 64-bit ``words`` of all levels and their sizes."""

    def __init__(self, words: np.ndarray, level_words: list[int]):
        self.words, self.level_words = words, level_words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct keys, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            num_bits = 64 * (BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            if not is_unique.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(bits) for bits in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_words in enumerate(self.level_words):
            positions = _bit_positions(keys[pending], level, 64 * num_words)
            word_idx = level_offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = self.words[word_idx] & mask > 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + num_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        splitmix64_mix(keys[:, 0] ^ splitmix64_mix(keys[:, 1] + level)) % num_bits
    ).view(np.int64)
