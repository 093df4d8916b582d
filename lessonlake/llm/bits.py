"""A packed bit vector that supports rank and select queries without unpacking."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, packed: bytes | np.ndarray) -> None:
        """Initialize from `packed`, which holds eight bits per byte, least significant bit first."""
        packed = bytes(packed)
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        preceding_bits = self._words[word_idx] << (64 - (positions & 63)).astype(
            np.uint64
        )
        return self._ones_before[word_idx] + np.bitwise_count(preceding_bits)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._words)) - self._ones_before
        )
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._words[word_idx] if bit else ~self._words[word_idx]
        rank_in_word = ranks - prefix_counts[word_idx]
        bit_offset = np.zeros(len(word_idx), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset[
                np.bitwise_count(bits << 64 - step - bit_offset) <= rank_in_word
            ] += step
        return 64 * word_idx + bit_offset.astype(np.int64)
