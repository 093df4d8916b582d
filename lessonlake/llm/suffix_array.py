"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. The first phase sorts suffixes into groups with
equal Lyndon prefixes, in descending group order; the second sorts within each group, in ascending suffix order.
Both phases batch as many consecutive independent groups as possible, so the work can be vectorized with numpy.
"""

from __future__ import annotations

import numpy as np

from lessonlake.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

_LOOKAHEAD = 256


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte string, in lexicographic order."""
    # Add sentinels: the leading 0 gives every suffix a previous smaller suffix, and the trailing 1 ends the text.
    symbols = np.concatenate([np.uint16([0]), data + np.uint16(2), np.uint16([1])])
    groups = _LyndonGroups(symbols)
    groups.refine_descending()
    return _order_groups(groups)[2:] - 1


class _LyndonGroups:
    """Suffixes grouped by the part of their Lyndon prefix that is known so far.

    `order` lists the suffixes by group and `slot` is its inverse permutation. A group's id is its first slot.
    The known prefix of suffix `i` ends at `end[i]`. `previous[i]` is the nearest unprocessed suffix to its left,
    which is its previous smaller suffix by the time `i` is appended to it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        positions = np.arange(len(symbols))
        self.order = np.argsort(symbols, kind="stable")
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.group = sizes_to_offsets(np.bincount(symbols))[symbols]
        self.size = np.bincount(self.group, minlength=len(symbols))
        self.previous = positions - 1
        self.end = positions + 1

    def refine_descending(self) -> None:
        """Append each group's prefix to that of its members' previous smaller suffixes, highest group first."""
        high, lookahead = len(self.order), _LOOKAHEAD
        while high > 2:
            low = self._lowest_finished(high, lookahead)
            members = self.order[low:high]
            children = members[self.group[self.previous[members]] < low]
            while len(children):
                parents = self.previous[children]
                successors = self.end[children]
                self._split_off(parents, self.group[children])
                self.end[parents], self.previous[successors] = successors, parents
                children = successors[self.group[successors] >= low]
            high, lookahead = low, 2 * (high - low) + _LOOKAHEAD

    def _lowest_finished(self, high: int, lookahead: int) -> int:
        """Return the slot from which all groups below `high` have complete prefixes, scanning about `lookahead` slots."""
        boundary_group = self.group[self.order[max(high - lookahead, 1)]]
        low = boundary_group + self.size[boundary_group]
        if low == high:
            return boundary_group
        members = self.order[low:high]
        parent_groups = self.group[self.previous[members]]
        max_unfinished_group = parent_groups[parent_groups < self.group[members]].max()
        return max(low, max_unfinished_group + self.size[max_unfinished_group])

    def _split_off(self, parents: np.ndarray, child_groups: np.ndarray) -> None:
        """Move `parents` to the end of their groups, creating one new group per appended prefix."""
        keys = self.group[parents] << 32 | child_groups
        sort_idx = keys.argsort()
        parents, keys = parents[sort_idx], keys[sort_idx]
        starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self.size[old_groups] -= moved_counts
        boundaries = (old_groups + self.size[old_groups]).repeat(moved_counts)
        target_slots = (
            boundaries + np.arange(len(parents)) - starts.repeat(moved_counts)
        )

        starts, sizes = find_runs(keys)
        self.group[parents] = target_slots[starts].repeat(sizes)
        self.size[target_slots[starts]] = sizes

        source_slots = self.slot[parents]
        target_suffixes = self.order[target_slots]
        freed_slots = source_slots[source_slots < boundaries]
        displaced = target_suffixes[self.group[target_suffixes] < boundaries]
        self.order[freed_slots], self.slot[displaced] = displaced, freed_slots
        self.order[target_slots], self.slot[parents] = parents, target_slots


def _order_groups(groups: _LyndonGroups) -> np.ndarray:
    """Sort each group's members by the smaller suffix that follows their shared Lyndon prefix."""
    order = groups.order
    group = groups.group
    num_suffixes = len(groups.order)
    pending = np.flatnonzero(groups.size[group] > 1)
    order[groups.slot[pending]] = -1
    pending = pending[np.argsort(groups.end[pending], kind="stable")]
    dependent_counts = np.bincount(groups.end[pending], minlength=num_suffixes)
    dependent_offsets = sizes_to_offsets(dependent_counts)
    next_free_slot = np.arange(num_suffixes)

    num_processed, lookahead = 0, _LOOKAHEAD
    while num_processed < num_suffixes:
        resolved = order[num_processed : num_processed + lookahead]
        resolved = resolved[: (resolved < 0).argmax() or len(resolved)]
        ready = pending[
            concat_ranges(dependent_offsets[resolved], dependent_counts[resolved])
        ]
        keys = group[ready] << 32 | np.arange(len(ready))
        keys.sort()
        starts, sizes = find_runs(keys >> 32)
        target_groups = keys[starts] >> 32
        order[concat_ranges(next_free_slot[target_groups], sizes)] = ready[
            keys & 0xFFFFFFFF
        ]
        next_free_slot[target_groups] += sizes
        num_processed = num_processed + len(resolved)
        lookahead = 2 * len(resolved) + _LOOKAHEAD
    return order
