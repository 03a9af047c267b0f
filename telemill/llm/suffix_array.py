"""Linear-time suffix array construction by grouping, and repeated window detection.

The construction follows Baier, "Linear-time suffix sorting: a new approach for suffix array
construction" (CPM 2016). It requires neither recursion nor relabeling of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the sortable `symbols` in lexicographic order."""
    _, ranks, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    # A group's id is its first index in the suffix array. Index 0 is reserved for the empty suffix.
    group_starts = np.cumsum(counts) - counts + 1
    group_ids = [*group_starts[ranks].tolist(), 0]
    prev_smaller = _group_by_lyndon_prefix(group_ids)
    return np.array(_sort_within_groups(group_ids, prev_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(group_ids: list[int]) -> list[int]:
    """Refine `group_ids` in place until each group's suffixes share their longest Lyndon prefix.

    Groups are processed in descending order. Each member's parent is the nearest preceding suffix
    in a lower group. The parent's prefix is extended by the member's, which moves the parent to the
    end of its own group. Returns these previous-smaller pointers, with -1 where there is none.
    """
    members: dict[int, list[int]] = defaultdict(list)
    group_sizes = [0] * len(group_ids)
    for position, group_id in enumerate(group_ids):
        members[group_id].append(position)
        group_sizes[group_id] += 1
    prev_smaller = [-1] * len(group_ids)

    for group_id in range(len(group_ids) - 1, 0, -1):
        if not group_sizes[group_id]:
            continue
        child_counts: dict[int, int] = {}
        for position in members.pop(group_id):
            if group_ids[position] == group_id:
                parent = position - 1
                # Index -1 refers to the empty suffix, which acts as a sentinel.
                while group_ids[parent] >= group_id:
                    parent = prev_smaller[parent]
                prev_smaller[position] = parent
                if parent >= 0:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        for old_group_id, parents in _group_parents_by_child_count(
            child_counts, group_ids
        ):
            group_sizes[old_group_id] -= len(parents)
            new_group_id = old_group_id + group_sizes[old_group_id]
            group_sizes[new_group_id] = len(parents)
            members[new_group_id] = parents
            for position in parents:
                group_ids[position] = new_group_id
    return prev_smaller


def _group_parents_by_child_count(
    child_counts: dict[int, int], group_ids: list[int]
) -> Iterable[tuple[int, list[int]]]:
    """Bucket parents by child count and group, returning `(group_id, parents)` pairs.

    Parents with more children come first, so they are assigned the higher group ids.
    """
    if len(child_counts) == 1:
        (parent,) = child_counts
        return [(group_ids[parent], [parent])]
    buckets: list[dict[int, list[int]]] = [
        {} for _ in range(max(child_counts.values(), default=0))
    ]
    for parent, count in child_counts.items():
        buckets[-count].setdefault(group_ids[parent], []).append(parent)
    return [entry for bucket in buckets for entry in bucket.items()]


def _sort_within_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort each group's members by the suffix that follows their shared prefix."""
    suffix_array = [len(group_ids) - 1] * len(group_ids)
    next_free_slot = list(range(len(group_ids)))
    is_placed = [False] * len(group_ids)
    for suffix_start in suffix_array:
        position = suffix_start - 1
        while position >= 0 and not is_placed[position]:
            suffix_array[next_free_slot[group_ids[position]]] = position
            next_free_slot[group_ids[position]] += 1
            is_placed[position] = True
            position = prev_smaller[position]
    return suffix_array


def mark_repeated_windows(
    data: np.ndarray, weights: np.ndarray, window_length: int, block_size: int
) -> np.ndarray:
    """Return a mask of the start offsets of repeated `window_length`-symbol windows in `data`.

    A window is repeated if the weights of all its occurrences sum to at least two. `weights[start]`
    is the occurrence count of the window at `start`. A weight of zero excludes the window, and is
    required for windows that extend past the end. Identical windows must start a multiple of
    `block_size` apart, and `window_length` must be at least two blocks.

    The suffix array is built over blocks, so it is `block_size` times shorter than the data. Its
    LCP intervals group windows that contain the same full blocks. The remaining symbols at each
    end are then compared one shift at a time, inducing each sort order from the previous one.
    """
    data = np.pad(data, (block_size, -len(data) % block_size + 2 * block_size))
    weights = np.pad(weights, (block_size, len(data) - len(weights) - block_size))
    num_full_blocks = (window_length - block_size + 1) // block_size
    remainder_length = window_length - num_full_blocks * block_size

    symbols = np.unique(
        data.view(f"V{block_size * data.itemsize}"), return_inverse=True
    )[1]
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[
        (suffixes > 0) & (suffixes * block_size + window_length <= len(data))
    ]
    interval_ids = _label_lcp_intervals(symbols, suffixes, num_full_blocks)

    starts = suffixes * block_size
    edge_symbols = data[
        starts[:, None]
        + np.r_[1 - block_size : 0, num_full_blocks * block_size : window_length]
    ]
    order = np.arange(len(starts))
    is_repeated = np.zeros(len(data), bool)
    for shift in range(block_size):
        column = block_size - 1 - shift
        if shift:
            order = order[np.argsort(edge_symbols[order, column], kind="stable")]
        rows = order[weights[starts[order] - shift] > 0]
        remainders = edge_symbols[rows, column : column + remainder_length]
        is_run_start = np.diff(interval_ids[rows], prepend=-1) != 0
        is_run_start[1:] |= (remainders[1:] != remainders[:-1]).any(axis=1)
        run_ids = np.cumsum(is_run_start)
        window_starts = starts[rows] - shift
        is_repeated[window_starts] = (
            np.bincount(run_ids, weights[window_starts])[run_ids] > 1
        )
    return is_repeated[block_size:]


def _label_lcp_intervals(
    symbols: np.ndarray, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign an id to each run of sorted suffixes sharing their first `prefix_length` symbols."""
    is_run_start = np.zeros(len(suffixes), bool)
    for offset in range(prefix_length):
        is_run_start[1:] |= np.diff(symbols[suffixes + offset]) != 0
    return np.cumsum(is_run_start)
