"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): an integer sequence stored as bit planes.

The first plane holds each value's most significant bit. The values are then stably sorted by that bit, the next
plane holds their second bit, and so on. Mapping a position down the planes with rank, or back up with select,
reads, counts and locates values in one step per plane, without decoding the sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lessonlake.llm.bits import BitVector


class WaveletMatrix:
    """A sequence of `size` integers stored as bit-packed `planes`."""

    def __init__(self, planes: Sequence[bytes], size: int) -> None:
        self.planes, self.size = planes, size
        self._bits = [BitVector(plane) for plane in planes]
        self._zeros = [
            size - int(bits.rank(np.array([size]))[0]) for bits in self._bits
        ]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned integers, with one plane per bit of the largest value."""
        planes = []
        for level in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & 1 << level != 0
            planes.append(np.packbits(is_set, bitorder="little").tobytes())
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        return cls(planes, len(values))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for bits, num_zeros in zip(self._bits, self._zeros, strict=True):
            bit = bits.get(positions)
            ones_before = bits.rank(positions)
            positions = np.where(bit, num_zeros + ones_before, positions - ones_before)
            values = values << 1 | bit
        return values

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `value` before each position."""
        leaf_positions = self._descend(value, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of `value` for each zero-based n in `ranks`."""
        positions = self._descend(value, np.zeros(1, np.int64)) + ranks
        for level, (bits, num_zeros) in enumerate(
            zip(self._bits[::-1], self._zeros[::-1], strict=True)
        ):
            positions = (
                bits.select(1, positions - num_zeros)
                if value >> level & 1
                else bits.select(0, positions)
            )
        return positions

    def values(self) -> np.ndarray:
        """Decode all values by inverting the stable sorts. Much faster than `access` for the full sequence."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, (plane, num_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1], strict=True)
        ):
            is_set = np.unpackbits(
                np.frombuffer(plane, np.uint8), count=self.size, bitorder="little"
            ).view(bool)
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~is_set)] = values[:num_zeros]
            unsorted[np.flatnonzero(is_set)] = values[num_zeros:] | 1 << level
            values = unsorted
        return values

    def _descend(self, value: int, positions: np.ndarray) -> np.ndarray:
        levels = reversed(range(len(self.planes)))
        for level, bits, num_zeros in zip(levels, self._bits, self._zeros, strict=True):
            positions = (
                num_zeros + bits.rank(positions)
                if value >> level & 1
                else positions - bits.rank(positions)
            )
        return positions
