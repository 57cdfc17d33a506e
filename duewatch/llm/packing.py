"""Compress integer and binary columns so that many records fit in a single Spark row."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

LOW_BYTES_MASK = np.uint64((1 << 24) - 1)


def pack(records: pa.RecordBatch, starts: np.ndarray) -> list[tuple[bytes, ...]]:
    """Compress 64-bit integer and binary columns into blocks, split at the row offsets in `starts`."""
    parts = []
    for column in records.columns:
        if pa.types.is_integer(column.type):
            parts.append(_pack_runs(column.to_numpy(), starts))
        else:
            runs = pa.ListArray.from_arrays(np.append(starts, len(column)), column)
            concatenated = (
                pc.binary_join(runs.slice(run, 1), b"")[0] for run in range(len(runs))
            )
            parts.append(
                _pack_runs(pc.binary_length(column).to_numpy().astype(np.int64), starts)
            )
            parts.append(
                [zstandard.compress(strings.as_buffer()) for strings in concatenated]
            )
    return list(zip(*parts, strict=True))


def unpack(block: Sequence[bytes], schema: pa.Schema) -> pa.RecordBatch:
    parts = iter(block)
    columns = []
    codec = zstandard.ZstdDecompressor()
    for field in schema:
        values = unpack_numbers(next(parts), codec)
        if pa.types.is_integer(field.type):
            columns.append(
                pa.Array.from_buffers(
                    pa.int64(), len(values), [None, pa.py_buffer(values)]
                )
            )
        else:
            buffers = np.cumsum(np.append(0, values), dtype=np.int32), codec.decompress(
                next(parts)
            )
            columns.append(
                pa.Array.from_buffers(
                    pa.binary(), len(values), [None, *map(pa.py_buffer, buffers)]
                )
            )
    return pa.record_batch(columns, schema=schema)


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress 64-bit values with frame-of-reference encoding, assuming most are close to the minimum.

    The three low bytes of the deltas are encoded as separate byte planes. Larger deltas are appended at full width.
    """
    return _pack_runs(values, np.zeros(1, np.int64))[0]


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Encode each run as in `pack_numbers`. Runs are short, so they share the array operations and the compressor."""
    values, bounds = values.view(np.uint64), np.append(starts, len(values))
    min_values = (
        np.minimum.reduceat(values, starts)
        if len(values)
        else np.zeros(len(starts), np.uint64)
    )
    deltas = np.repeat(min_values, np.diff(bounds))
    np.subtract(values, deltas, out=deltas)
    outlier_indexes = np.flatnonzero(deltas >= LOW_BYTES_MASK)
    outliers = deltas[outlier_indexes]
    clipped_deltas = deltas.astype(np.uint32)
    clipped_deltas[outlier_indexes] = LOW_BYTES_MASK
    planes = [
        memoryview((clipped_deltas >> shift).astype(np.uint8)) for shift in (0, 8, 16)
    ]

    headers = np.column_stack([np.diff(bounds).astype(np.uint64), min_values])
    outlier_ranges = pairwise(np.searchsorted(outlier_indexes, bounds).tolist())
    codec = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters.from_level(1)
    )
    packed = []
    for header, (start, stop), (lo, hi) in zip(
        headers, pairwise(bounds.tolist()), outlier_ranges, strict=True
    ):
        stream = codec.compressobj(3 * (stop - start) + 8 * (hi - lo))
        parts = [header.tobytes()]
        for plane in planes:
            parts += [
                stream.compress(plane[start:stop]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        packed.append(
            b"".join(
                [*parts, stream.compress(outliers[lo:hi].tobytes()), stream.flush()]
            )
        )
    return packed


def unpack_numbers(
    packed: bytes, codec: zstandard.ZstdDecompressor | None = None
) -> np.ndarray:
    count, min_value = np.frombuffer(packed, np.uint64, 2).tolist()
    data = (codec or zstandard.ZstdDecompressor()).decompress(
        packed[16:], max_output_size=(3 + 8) * count + 1
    )
    low, middle, high = np.frombuffer(data, np.uint8, 3 * count).reshape(3, count)
    clipped_deltas = high.astype(np.uint32)
    for plane in (middle, low):
        clipped_deltas <<= 8
        clipped_deltas |= plane
    values = clipped_deltas.astype(np.uint64)
    if len(data) > 3 * count:
        values[np.flatnonzero(clipped_deltas == int(LOW_BYTES_MASK))] = np.frombuffer(
            data[3 * count :], np.uint64
        )
    values += np.uint64(min_value)
    return values.view(np.int64)
