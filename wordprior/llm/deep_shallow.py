"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Multikey quicksort sorts the suffixes to a shallow depth, which resolves most of them. The remaining
groups have long common prefixes, which a blind trie skips instead of partitioning on them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wordprior.llm.batches import (
    sliding_uint64,
    expand_indices,
    sizes_to_offsets,
    find_run_bounds,
)

SHALLOW_DEPTH = 16


class _SuffixGroups(NamedTuple):
    """Suffix array ranges whose members share a known common prefix of ``depth`` bytes."""

    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def where(self, mask: np.ndarray) -> _SuffixGroups:
        return _SuffixGroups(*(column[mask] for column in self))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes; none may be shorter.

    Returns the sorted start offsets and the boundaries of runs with identical prefixes.
    """
    suffixes = starts.copy()
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[[0, -1]] = True
    shallow_depth = min(shallow_depth, depth) // 8 * 8
    _multikey_quicksort(data, suffixes, is_boundary, shallow_depth)
    _blind_trie_sort(data, suffixes, is_boundary, shallow_depth, depth)
    return suffixes, np.flatnonzero(is_boundary)


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, is_boundary: np.ndarray, max_depth: int
) -> None:
    """Three-way partition each group around a pivot, advancing the equal partition eight bytes."""
    keys_at = sliding_uint64(data).byteswap()
    groups = _find_unsorted_groups(is_boundary, 0)
    while len((groups := groups.where(groups.depth < max_depth)).first):
        group_ids, positions = expand_indices(groups.size)
        indices = groups.first[group_ids] + positions
        keys = keys_at[suffixes[indices] + groups.depth[group_ids]]
        pivots = keys_at[suffixes[groups.first + groups.size // 2] + groups.depth][
            group_ids
        ]
        side = (keys >= pivots).view(np.uint8) + (keys > pivots)
        first, size, parent, side = _partition_groups(
            suffixes, is_boundary, indices, group_ids, side
        )
        groups = _SuffixGroups(
            first, size, groups.depth[parent] + 8 * (side == 1)
        ).where(size > 1)


def _blind_trie_sort(
    data: np.ndarray,
    suffixes: np.ndarray,
    is_boundary: np.ndarray,
    start_depth: int,
    max_depth: int,
) -> None:
    """Sort each group by building a blind trie top-down; its leaves give the sorted order.

    A node stores no text, only the depth of the first mismatch among its suffixes, and branches on
    the byte at that depth. Suffixes that are equal up to ``max_depth`` share a leaf.
    """
    groups = _find_unsorted_groups(is_boundary, start_depth)
    while len((groups := groups.where(groups.depth < max_depth)).first):
        group_ids, positions = expand_indices(groups.size)
        indices = groups.first[group_ids] + positions
        group_starts = sizes_to_offsets(groups.size)[:-1]
        min_depth = groups.depth.min()
        windows = np.lib.stride_tricks.sliding_window_view(data, max_depth - min_depth)
        rows = windows[suffixes[indices] + min_depth]
        mismatches = np.ones((len(rows), max_depth - min_depth + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
        lcp = min_depth + mismatches.argmax(axis=1)
        lcp[group_starts] = max_depth
        branch_depth = np.minimum.reduceat(lcp, group_starts)
        branching = np.flatnonzero(branch_depth[group_ids] < max_depth)
        indices = indices[branching]
        group_ids = group_ids[branching]
        byte = data[suffixes[indices] + branch_depth[group_ids]]
        first, size, parent, _ = _partition_groups(
            suffixes, is_boundary, indices, group_ids, byte
        )
        groups = _SuffixGroups(first, size, branch_depth[parent] + 1).where(size > 1)


def _find_unsorted_groups(is_boundary: np.ndarray, depth: int) -> _SuffixGroups:
    bounds = np.flatnonzero(is_boundary)
    sizes = np.diff(bounds)
    return _SuffixGroups(bounds[:-1], sizes, np.full(len(sizes), depth)).where(
        sizes > 1
    )


def _partition_groups(
    suffixes: np.ndarray,
    is_boundary: np.ndarray,
    indices: np.ndarray,
    group_ids: np.ndarray,
    keys: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Partition groups by one-byte ``keys``; return each partition's start, size, group and key."""
    sort_keys = group_ids << 8 | keys
    order = np.argsort(sort_keys, kind="stable")
    suffixes[indices], sort_keys = suffixes[indices[order]], sort_keys[order]
    bounds = find_run_bounds(sort_keys)
    first = indices[bounds[:-1]]
    partition_keys = sort_keys[bounds[:-1]]
    is_boundary[first] = True
    return first, np.diff(bounds), partition_keys >> 8, partition_keys & 0xFF
