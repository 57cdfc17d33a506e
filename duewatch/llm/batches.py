"""Array helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
LEADING_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (8 - count)) for count in range(9)], np.uint64
)
# A table with up to so many entries per key is faster than sorting the keys.
LOOKUP_TABLE_SIZE_FACTOR = 8
SEARCH_CHUNK_SIZE = 1024


class WordHashes(NamedTuple):
    """The hashes of the words of several texts in a row, and the number of words of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose `text` comes to about `size` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, stop in iter_runs(ends // size):
            yield batch.slice(start, stop - start)


def concat_text_bytes(
    texts: pa.Array, separator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """The texts in one buffer, each followed by the separator, and where each starts and the last ends."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return separator.join([*parts, b""]), np.cumsum(
        [0, *[len(part) + len(separator) for part in parts]]
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """For every position of `data` and its end, the next eight bytes as a big-endian number."""
    return np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=1)


def hash_words(texts: pa.Array) -> WordHashes:
    """Lower-case A to Z, split at ASCII white space and hash each word to 64 bits."""
    data, offsets = concat_text_bytes(texts, b" ")
    data = data.lower()
    letters = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(
        np.diff((letters != 0x20) & (letters - 0x09 > 0x0D - 0x09), prepend=False)
    )
    starts = edges[::2].copy()
    eights = sliding_uint64_view(data)
    lengths = edges[1::2] - starts

    def leading(at: np.ndarray, count: np.ndarray) -> np.ndarray:
        # Hashing reads the raw bytes, and NumPy leaves a large result in the byte order of its operand.
        return eights[at].astype(np.uint64) & LEADING_BYTE_MASKS.take(
            count, mode="clip"
        )

    hashes = combine_hashes([lengths, leading(starts, lengths)])
    # Nearly all words end within three steps of eight bytes. The rest are hashed one by one.
    longer = np.flatnonzero(lengths > 8)
    for done in (8, 16):
        hashes[longer] = combine_hashes(
            [hashes[longer], leading(starts[longer] + done, lengths[longer] - done)]
        )
        longer = longer[lengths[longer] > done + 8]
    hashes[longer] = [
        xxhash.xxh3_64_intdigest(data[start:stop])
        for start, stop in edges.reshape(-1, 2)[longer]
    ]
    return WordHashes(
        combine_hashes([hashes]), np.diff(np.searchsorted(starts, offsets))
    )


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position of several equally long 64-bit arrays. Their order matters."""
    first, *rest = parts
    result = first.view(np.uint64) * GOLDEN
    for part in rest:
        result ^= result >> np.uint64(32)
        result *= SCRAMBLE
        result += part.view(np.uint64)
    result ^= result >> np.uint64(29)
    result *= GOLDEN
    return result


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the position before, and position 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def iter_runs(key: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of each run of equal values."""
    return pairwise([*find_run_starts(key).tolist(), len(key)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)` in a row."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lookup_indexes(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index among distinct sorted integers from 0 of each wanted integer from -1 up, or -1.

    A narrow range is looked up in a table. A wide one is searched in order, which spares the cache.
    """
    if len(ascending) and ascending[-1] < LOOKUP_TABLE_SIZE_FACTOR * len(wanted):
        # The last entry answers for -1 and for everything beyond the range.
        table = np.full(ascending[-1] + 2, -1, np.int32)
        table[ascending] = np.arange(len(ascending))
        return table[np.minimum(wanted, len(table) - 1)].astype(np.int64)
    positions = np.full(len(wanted), -1)
    if len(ascending):
        order = np.flatnonzero(wanted >= 0)
        order = order[stable_argsort(wanted[order])]
        found = _chunked_searchsorted(ascending, ordered := wanted[order])
        positions[order] = (found + 1) * (
            ascending.take(found, mode="clip") == ordered
        ) - 1
    return positions


def _chunked_searchsorted(ascending: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """`np.searchsorted` for sorted values. Each stretch of them is only looked for between its own ends."""
    found = np.empty(len(ordered), np.int64)
    ends = [
        *np.searchsorted(ascending, ordered[::SEARCH_CHUNK_SIZE]).tolist(),
        len(ascending),
    ]
    for number, (low, high) in enumerate(pairwise(ends)):
        stretch = slice(number * SEARCH_CHUNK_SIZE, (number + 1) * SEARCH_CHUNK_SIZE)
        found[stretch] = ascending[low:high].searchsorted(ordered[stretch]) + low
    return found


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable sort order of integers from 0. Where a key leaves room for its index, a plain sort is much faster."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    order = np.arange(len(keys))
    order |= keys << bits
    order.sort()
    order &= (1 << bits) - 1
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of integers from 0, ascending, and each key's index among them."""
    if (greatest := keys.max(initial=0)) < LOOKUP_TABLE_SIZE_FACTOR * len(keys):
        present = np.zeros(greatest + 1, bool)
        present[keys] = True
        values = np.flatnonzero(present)
        return values, lookup_indexes(values, keys)
    order = stable_argsort(keys)
    ordered = keys[order]
    indexes = np.empty_like(order)
    is_new = np.ones(len(keys), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    indexes[order] = np.cumsum(is_new) - 1
    return ordered[np.flatnonzero(is_new)], indexes
