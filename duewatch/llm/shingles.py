"""Hashed word shingle sets, bitmap signatures, and pairwise Jaccard comparison within a tile."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from duewatch.llm.batches import (
    combine_hashes,
    concat_ranges,
    find_run_starts,
    hash_words,
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = hash_words(texts)
    padded_counts = words.counts + width
    starts = np.cumsum(padded_counts) - padded_counts
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    hashes = combine_hashes(
        padded[shift : len(padded) - width + 1 + shift] for shift in range(width)
    )
    for start, count in zip(starts.tolist(), words.counts.tolist(), strict=True):
        sorted_hashes = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        yield sorted_hashes[find_run_starts(sorted_hashes)]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap signature with one to two bits per shingle (Sandes et al., 2020).

    Each bit is the parity of the number of shingles that hash to it.
    """
    n_bits = max(64, 1 << len(shingles).bit_length())
    bit_positions = (shingles >> np.uint64(8) & np.uint64(n_bits - 1)).view(np.int64)
    return np.packbits(np.bincount(bit_positions, minlength=n_bits) & 1).tobytes()


def meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether the Jaccard similarity (intersection over union) is at least `threshold_pct` percent."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def find_candidate_pairs(tile: Sequence[dict], threshold_pct: int) -> np.ndarray:
    """Return an upper-triangular mask of the pairs that are assigned to this tile and pass the bitmap filter.

    Each bit that differs between two bitmaps implies a shingle unique to one set, giving an upper bound on overlap.
    """
    size, is_home, chunk = (
        np.array([doc[name] for doc in tile]) for name in ("size", "home", "chunk")
    )
    n_words = min(len(doc["bitmap"]) for doc in tile) // 8
    xor_folded = [
        np.bitwise_xor.reduce(
            np.frombuffer(doc["bitmap"], np.uint64).reshape(-1, n_words)
        )
        for doc in tile
    ]
    bitmaps = np.stack(xor_folded)
    hamming_distances = np.zeros((len(tile), len(tile)), np.int64)
    for row in range(len(tile) - 1):
        hamming_distances[row, row + 1 :] = np.bitwise_count(
            bitmaps[row + 1 :] ^ bitmaps[row]
        ).sum(axis=1)
    max_overlap = np.minimum(
        (size[:, None] + size - hamming_distances) // 2, np.minimum(size[:, None], size)
    )
    assigned_to_tile = (is_home[:, None] | is_home) & (
        (chunk[:, None] != chunk) | (tile[0]["row"] == tile[0]["column"])
    )
    return np.triu(
        assigned_to_tile
        & meets_jaccard_threshold(max_overlap, size[:, None], size, threshold_pct),
        1,
    )


def verify_links(
    tile: Sequence[dict], width: int, threshold_pct: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (doc id, minimum id of its connected component within the tile, link count) for each linked document."""
    pairs = find_candidate_pairs(tile, threshold_pct)
    # Two documents may share several blocks. Compare them only in the block with the smallest leader.
    earlier_blocks = defaultdict(list)
    for index, doc in enumerate(tile):
        for leader in doc["earlier_leaders"]:
            earlier_blocks[leader].append(index)
    for members in earlier_blocks.values():
        pairs[np.ix_(members, members)] = False
    paired_indices = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    if not len(paired_indices):
        return
    tile, pairs = [tile[index] for index in paired_indices], pairs[
        np.ix_(paired_indices, paired_indices)
    ]

    doc_shingles = list(
        shingle_sets(
            pa.array([doc["text"] for doc in tile], pa.binary()).view(pa.string()),
            width,
        )
    )
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    ids, copy_counts = (
        np.array([doc[name] for doc in tile]) for name in ("doc_id", "copies")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for row in np.flatnonzero(pairs.any(axis=1)):
        candidates = np.flatnonzero(pairs[row])
        overlaps = _intersection_sizes(
            doc_shingles[row], [doc_shingles[candidate] for candidate in candidates]
        )
        matches = candidates[
            meets_jaccard_threshold(
                overlaps, sizes[row], sizes[candidates], threshold_pct
            )
        ]
        link_counts[row] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    yield from zip(
        ids[link_counts > 0].tolist(),
        roots[link_counts > 0].tolist(),
        link_counts[link_counts > 0].tolist(),
        strict=True,
    )


def _intersection_sizes(
    shingles: np.ndarray, other_sets: Sequence[np.ndarray]
) -> np.ndarray:
    concatenated = np.concatenate(other_sets)
    is_match = (
        shingles.take(np.searchsorted(shingles, concatenated), mode="clip")
        == concatenated
    )
    return np.add.reduceat(
        is_match, np.cumsum([0, *map(len, other_sets[:-1])]), dtype=np.int64
    )
