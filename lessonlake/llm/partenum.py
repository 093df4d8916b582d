"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006).

Two sets of similar size with a high Jaccard similarity differ in few elements. The element domain is
partitioned into groups, and each group into parts. A signature hashes the set's projection onto a subset of one
group's parts, and all subsets that omit `TOLERATED_DIFFERENCES` parts are enumerated. Two sets therefore share a
signature in every group where they differ by at most `TOLERATED_DIFFERENCES` elements, and there are enough
groups that similar sets always have at least one such group.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np

from lessonlake.llm.arrays import mix64, sizes_to_offsets, concat_ranges

NUM_PARTS = 3
TOLERATED_DIFFERENCES = 1

_SUBSETS = list(combinations(range(NUM_PARTS), NUM_PARTS - TOLERATED_DIFFERENCES))
# Minimum number of a group's signatures that still match, indexed by the number of differing elements.
_SURVIVING_SIGNATURES = np.array(
    [
        comb(NUM_PARTS - diffs, TOLERATED_DIFFERENCES - diffs)
        for diffs in range(TOLERATED_DIFFERENCES + 1)
    ]
    + [0]
)


@dataclass(frozen=True)
class Signers:
    """Assignments of sets (`owner`) to size bands (`band`), with the number of signatures each can prune (`spare`)."""

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray


class PartEnum:
    """The signature scheme for a given Jaccard similarity threshold."""

    def __init__(self, threshold: Fraction) -> None:
        self._shared = threshold.numerator
        self._whole = threshold.denominator
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                int(max(Fraction(3, 2), 1 / threshold) * (upper_bounds[-1] + 1))
            )
        self._largest = np.array(upper_bounds)
        # Use 25% more groups than needed to guarantee one shared signature, so that some signatures can be pruned.
        self._groups = (
            5
            * self._max_difference(2 * self._largest)
            // (4 * (TOLERATED_DIFFERENCES + 1))
            + 4
        )

    def signers(self, sizes: np.ndarray) -> Signers:
        """Assign each non-empty set to its own size band, and also to the next if it could have a match there.

        A pair is matched in the band of its larger set. Similar sets share more than `spare` signatures, so each
        can prune its last `spare` under a global ordering and still keep the first shared one (prefix filtering).
        """
        base_band = np.searchsorted(self._largest, sizes)
        max_match_size = sizes * self._whole // self._shared
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(max_match_size > self._largest[base_band])
        set_idx = np.concatenate([non_empty, cross_band])
        band = np.concatenate([base_band[non_empty], base_band[cross_band] + 1])
        num_groups = self._groups[band]
        max_distance = self._max_difference(
            sizes[set_idx] + np.minimum(max_match_size[set_idx], self._largest[band])
        )
        # In the worst case, the differing elements are spread evenly across the groups.
        diffs, remainder = np.divmod(max_distance, num_groups)
        return Signers(
            set_idx,
            band,
            remainder * _SURVIVING_SIGNATURES[diffs + 1]
            + (num_groups - remainder) * _SURVIVING_SIGNATURES[diffs]
            - 1,
        )

    def signatures(
        self, elements: np.ndarray, sizes: np.ndarray, assignments: Signers
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of sets of 64-bit hashes, ordered by band assignment, and the count per assignment."""
        num_groups = self._groups[assignments.band]
        counts = sizes[assignments.owner]
        elements = elements[
            concat_ranges(sizes_to_offsets(sizes)[assignments.owner], counts)
        ]
        part_offsets = NUM_PARTS * sizes_to_offsets(num_groups)
        part_idx = (elements >> 32).view(np.int64) * np.repeat(
            NUM_PARTS * num_groups, counts
        ) >> 32
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes, part_idx + np.repeat(part_offsets[:-1], counts), elements
        )

        group_salts = mix64(concat_ranges(assignments.band << 32, num_groups))
        signatures = np.empty((len(group_salts), len(_SUBSETS)), np.uint64)
        for subset_idx, subset in enumerate(_SUBSETS):
            signatures[:, subset_idx] = mix64(
                sum(
                    (part_hashes[part::NUM_PARTS] for part in subset),
                    group_salts + subset_idx,
                )
            )
        return signatures.ravel(), len(_SUBSETS) * num_groups

    def signatures_per_band(
        self, sizes: np.ndarray, set_counts: np.ndarray
    ) -> np.ndarray:
        """Count the signatures in each band, given `set_counts[i]` sets of size `sizes[i]`."""
        assignments = self.signers(sizes)
        return (
            len(_SUBSETS)
            * self._groups
            * np.bincount(
                assignments.band, set_counts[assignments.owner], len(self._groups)
            )
        )

    def _max_difference(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the sum of their sizes."""
        return (
            combined_size * (self._whole - self._shared) // (self._whole + self._shared)
        )
