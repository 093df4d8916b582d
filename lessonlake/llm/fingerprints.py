"""Document fingerprints using b-bit one-permutation MinHash.

Each shingle is hashed once, and the hash determines its bin (Li, Owen and Zhang, 2012). Empty bins are filled
from non-empty ones by optimal densification (Shrivastava, 2017). Only the low bits of each bin are stored, and
similarity estimates are corrected for the resulting random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from lessonlake.llm.arrays import mix64, parent_indices, to_list_array
from lessonlake.llm.texts import SHINGLE_WORDS, SLICE_BYTES, Texts, shingles

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with `bins` bins of `bits` bits each, over shingles of `shingle_words` lower-cased words.

    A fingerprint depends only on its text, so it needs no shuffle and can be compared across runs.
    Null texts and texts without words share one fingerprint, which is dissimilar to all others.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins <= 0
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a text's fingerprint, packed into an `array<bigint>`."""

        @arrow_udf("array<bigint>")
        def one_permutation_minhash(texts: pa.Array) -> pa.Array:
            chunks = [
                self._packed(self._densified(chunk))
                for chunk in Texts.of(texts).parts(SLICE_BYTES)
            ]
            packed_words = np.concatenate([np.zeros(0, np.int64), *chunks])
            return to_list_array(
                packed_words, np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
            )

        return one_permutation_minhash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for power in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << power)
                )
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        similarity = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(similarity < 0, 0.0).otherwise(similarity)

    def _densified(self, texts: Texts) -> np.ndarray:
        """Return one row of per-bin minimum hashes per text, filling empty bins from the first non-empty probe."""
        hashes, sizes = shingles(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY)
        np.minimum.at(
            min_hashes, parent_indices(sizes) * self.bins + self._bin(hashes), hashes
        )
        min_hashes = min_hashes.reshape(-1, self.bins)

        dense = min_hashes.copy()
        rows, empty_bins = np.nonzero((min_hashes == _EMPTY) & (sizes > 0)[:, None])
        attempt = 0
        while len(rows):
            attempt += 1
            probes = self._bin(mix64(np.arange(self.bins) + attempt * self.bins))
            dense[rows, empty_bins] = probed_hashes = min_hashes[
                rows, probes[empty_bins]
            ]
            rows = rows[probed_hashes == _EMPTY]
            empty_bins = empty_bins[probed_hashes == _EMPTY]
        return dense

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)

    def _packed(self, dense: np.ndarray) -> np.ndarray:
        # Salt by bin so collisions stay independent when densification copies one hash into several bins.
        low_bits = (
            mix64(dense + np.arange(self.bins, dtype=np.uint64)) & (1 << self.bits) - 1
        )
        shifted = low_bits.reshape(-1, 64 // self.bits) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(shifted, axis=1).view(np.int64)


def to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a lower-case hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
