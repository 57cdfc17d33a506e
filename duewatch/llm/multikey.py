"""Multikey quicksort (Bentley and Sedgewick, 1997) for substrings of a shared buffer."""

from __future__ import annotations

import numpy as np

from duewatch.llm.batches import LEADING_BYTE_MASKS

# String bytes per sort key. One extra trailing byte encodes how many bytes are used and whether more follow.
KEY_BYTES = 7


def rank_strings(
    uint64_view: np.ndarray, starts: np.ndarray, stops: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return each string's zero-based rank, ordered by group and then by bytes. Equal strings in a group share a rank.

    Strings are read from the `sliding_uint64_view` of their buffer.
    Each unsorted partition is split three ways around its pivot key, and only the middle one advances to the next key.
    All partitions are split in the same pass so that the work is vectorized.
    """
    ranks = np.zeros(len(starts), np.int64)
    # Randomize the order so that any string in a partition is an unbiased pivot.
    ids = np.random.default_rng(0).permutation(len(starts))
    _, partitions, sizes = np.unique(
        groups[ids], return_inverse=True, return_counts=True
    )
    rank_offsets = np.cumsum(sizes) - sizes
    is_sorted = sizes < 2
    positions = starts.copy()
    keys = _build_sort_keys(uint64_view, positions[ids], stops[ids])
    while True:
        is_ranked = is_sorted[partitions]
        ranks[ids[is_ranked]] = rank_offsets[partitions[is_ranked]]
        pending = np.flatnonzero(~is_ranked)
        if not len(pending):
            return ranks
        ids = ids[pending]
        keys = keys[pending]
        partitions = (np.cumsum(~is_sorted) - 1)[partitions[pending]]
        rank_offsets = rank_offsets[~is_sorted]

        pivots = np.empty(len(rank_offsets), np.uint64)
        pivots[partitions] = keys
        pivot = pivots[partitions]
        partitions = 3 * partitions + (keys >= pivot) + (keys > pivot)
        sizes = np.bincount(partitions, minlength=3 * len(rank_offsets)).reshape(-1, 3)
        rank_offsets = (
            rank_offsets[:, None] + np.cumsum(sizes, axis=1) - sizes
        ).ravel()
        is_sorted = (sizes < 2).ravel()
        is_sorted[1::3] |= pivots & np.uint64(0xFF) <= KEY_BYTES

        ties = np.flatnonzero((keys == pivot) & ~is_sorted[partitions])
        tied_ids = ids[ties]
        positions[tied_ids] += KEY_BYTES
        keys[ties] = _build_sort_keys(uint64_view, positions[tied_ids], stops[tied_ids])


def _build_sort_keys(
    uint64_view: np.ndarray, positions: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    remaining = np.minimum(stops - positions, KEY_BYTES + 1)
    return uint64_view[positions] & LEADING_BYTE_MASKS[
        np.minimum(remaining, KEY_BYTES)
    ] | remaining.astype(np.uint64)
