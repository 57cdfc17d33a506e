"""Deduplicate repeated substrings in a corpus with a distributed suffix array, keeping the first occurrence.

A window is any `length` consecutive bytes of a document, and is a duplicate if the same bytes occur earlier (Lee et
al., 2022). Shuffling one suffix per byte would cost `length` times the corpus size, so the suffix array is sparse
(Grabowski and Raniszewski, 2015): each window is indexed by the suffix starting at its anchor, or minimizer, the short
substring with the smallest hash. Identical windows have identical anchors, and adjacent windows usually share one, so
they are shuffled together as a single run.

1. Anchored suffixes are range-partitioned by prefix using sampled bounds. Ties are broken by position, which spreads
   a heavily duplicated passage across many buckets.
2. Each bucket sorts its suffixes with multikey quicksort, and also sorts the windows of suffixes that share a prefix.
3. Only a bucket's first and last prefixes can also appear in another bucket. Their windows are compared across bucket
   boundaries.

Hashes are only used to select anchors. Every removal is based on a byte comparison, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.evaluation import with_value
from duewatch.llm.batches import (
    LEADING_BYTE_MASKS,
    combine_hashes,
    concat_text_bytes,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
    sliding_uint64_view,
)
from duewatch.llm.buckets import Batches, partition_into_buckets, map_buckets
from duewatch.llm.corpus import (
    broadcast,
    select_texts_with_id,
    empty_if_null,
    stage_to_scratch,
)
from duewatch.llm.multikey import rank_strings
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism

# A run of consecutive windows beginning at `start`. `text` holds their bytes, with their anchor at offset `anchor`.
RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "anchor": pa.int64(),
        "text": pa.binary(),
    }
)
# A duplicate byte range or, if `window` is set, a candidate that may have an earlier occurrence in another bucket.
FINDING_SCHEMA = "doc_id long, start long, stop long, window binary"

ANCHOR_BYTES = 24
SAMPLES_PER_BUCKET = 128
MAX_BUCKETS = 1 << 20
CHUNK_BYTES = 2 << 20
SCAN_BYTES = 1 << 16
WINDOWS_PER_BATCH = 1 << 18


def remove_repeats(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = 150_000
) -> DataFrame:
    """Remove duplicate substrings, returning one row per input row.

    The output has `doc_id`, `n_bytes`, the removed `spans`, the remaining bytes as `kept`, and their decoded `text`.
    Spans are the maximal UTF-8 byte ranges covered by duplicate windows. Occurrences are ordered by id, then start
    offset. Windows may overlap but never cross documents. `text` also drops characters that a span partly covers.

    Null text is treated as empty, and a text that is shorter than `length` or has a null id is unchanged. Rows with
    the same id are treated as one document, so they are not deduplicated against each other. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    spans = stage_to_scratch(
        repeated_spans(docs, length, bucket_suffixes), "repeated-spans"
    )
    joined = skew_join(
        docs.select("doc_id", empty_if_null("text").cast("binary").alias("data")),
        spans,
        ["doc_id"],
        "left",
    )
    starts, stops = (
        F.coalesce(name, F.array().cast("array<long>")) for name in ("starts", "stops")
    )
    n_bytes = F.length("data").cast("long")

    def extract_retained_segments(data: Column) -> Column:
        gap_starts = F.array_prepend(stops, F.lit(0).cast("long"))
        gap_stops = F.array_append(starts, n_bytes)
        return F.zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    segments = with_value(F.col("data"), extract_retained_segments)
    valid_utf8_segments = F.transform(
        segments, lambda segment: F.trim(F.make_valid_utf8(segment), F.lit("�"))
    )
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans"),
        F.array_join(segments, "").cast("binary").alias("kept"),
        F.array_join(
            F.when(F.isnull("starts"), segments).otherwise(valid_utf8_segments), ""
        ).alias("text"),
    )


def repeated_spans(docs: DataFrame, length: int, bucket_suffixes: int) -> DataFrame:
    """Return the sorted `starts` and `stops` of the merged duplicate spans for each document that has any."""
    if length < 4:
        raise ValueError("A repeat must be at least 4 bytes long")
    texts = ensure_parallelism(select_texts_with_id(docs))
    range_bounds = _sample_range_bounds(texts, length, bucket_suffixes)
    get_bounds = broadcast(docs.sparkSession, range_bounds)

    def assign_buckets(batches: Batches) -> Batches:
        bounds = get_bounds()
        for suffixes, keys in _anchored_suffixes(batches, length):
            yield suffixes.append_column(
                "bucket", pa.array(np.searchsorted(bounds, keys))
            )

    blocks = partition_into_buckets(
        texts, assign_buckets, RUN_SCHEMA, len(range_bounds) + 1
    )
    findings = stage_to_scratch(
        map_buckets(
            blocks, partial(_find_bucket_repeats, length), RUN_SCHEMA, FINDING_SCHEMA
        ),
        "repeats",
    )
    # Each bucket emits a given `window` value once, so each partition has at most one row per bucket.
    occurrence_rank = F.rank().over(
        Window.partitionBy("window").orderBy("doc_id", "start")
    )
    cross_bucket_duplicates = (
        findings.dropna(subset="window")
        .withColumn("order", occurrence_rank)
        .filter(F.col("order") > 1)
        .drop("order")
    )
    duplicates = findings.filter(F.isnull("window")).union(cross_bucket_duplicates)

    endpoints = duplicates.groupBy("doc_id").agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "stop")]
    )
    # Merge intervals: with starts and stops sorted independently, a start opens a span iff it exceeds the previous stop.
    return endpoints.select(
        "doc_id",
        F.filter(
            "start",
            lambda start, i: F.coalesce(start > F.get("stop", i - 1), F.lit(True)),
        ).alias("starts"),
        F.filter(
            "stop",
            lambda stop, i: F.coalesce(stop < F.get("start", i + 1), F.lit(True)),
        ).alias("stops"),
    )


def _anchor_bytes(length: int) -> int:
    return min(ANCHOR_BYTES, length // 4)


def _sample_range_bounds(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> np.ndarray:
    """Return up to `MAX_BUCKETS` sorted keys that range-partition the suffixes into buckets of similar size."""

    def sample_keys(batches: Batches) -> Batches:
        for suffixes, keys in _anchored_suffixes(batches, length):
            uniform_hashes = (
                combine_hashes(
                    [suffixes["doc_id"].to_numpy(), suffixes["start"].to_numpy()]
                )
                / 2.0**64
            )
            sampled_keys = keys[uniform_hashes * bucket_suffixes < SAMPLES_PER_BUCKET]
            yield pa.record_batch({"key": pa.array(sampled_keys.tolist(), pa.binary())})

    keys = stage_to_scratch(
        texts.mapInArrow(sample_keys, "key binary"), "suffix-sample"
    )
    n_samples = keys.count()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    step = max(
        min(SAMPLES_PER_BUCKET, n_samples // parallelism), n_samples // MAX_BUCKETS + 1
    )
    sorted_keys = keys.orderBy("key").withColumn(
        "row", F.monotonically_increasing_id() % (1 << 33)
    )
    bounds = sorted_keys.filter(F.col("row") % step == step - 1).toArrow()["key"]
    return np.sort(np.array(bounds.to_pylist(), f"S{_anchor_bytes(length) + 16}"))


def _anchored_suffixes(
    batches: Batches, length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield `RUN_SCHEMA` batches that cover every window once, with their sort keys (anchor bytes, doc id, start)."""
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        data, offsets = concat_text_bytes(chunk["text"])
        words = sliding_uint64_view(data)
        doc_bounds = np.append(offsets, offsets - length + 1)
        for low in range(0, len(data) - length + 1, SCAN_BYTES):
            high = min(low + SCAN_BYTES, len(data) - length + 1)
            anchors = low + _find_minimizers(words[low : high + length - 1], length)
            starts = np.union1d(
                low + find_run_starts(anchors),
                doc_bounds[(doc_bounds >= low) & (doc_bounds < high)],
            )
            stops = np.append(starts[1:], high) + length - 1
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            within_doc = stops <= offsets[doc_indices + 1]
            starts, stops, doc_indices = (
                starts[within_doc],
                stops[within_doc],
                doc_indices[within_doc],
            )

            anchors = anchors[starts - low]
            positions = np.stack(
                [
                    chunk["doc_id"].to_numpy()[doc_indices],
                    starts - offsets[doc_indices],
                ],
                axis=1,
            )
            prefixes = np.frombuffer(data, np.uint8)[
                anchors[:, None] + np.arange(_anchor_bytes(length))
            ]
            keys = np.hstack([prefixes, positions.astype(">i8").view(np.uint8)])
            run_texts = [
                data[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
            ]
            suffixes = pa.record_batch(
                [*positions.T, anchors - starts, run_texts], schema=RUN_SCHEMA
            )
            yield suffixes, keys.view(f"S{keys.shape[1]}").ravel()


def _find_minimizers(words: np.ndarray, length: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash substring of each window in `words`."""
    anchor_size, words = _anchor_bytes(length), words.astype(np.uint64)
    count = len(words) - anchor_size + 1
    hashes = combine_hashes(
        words[offset : offset + count]
        & LEADING_BYTE_MASKS[min(8, anchor_size - offset)]
        for offset in range(0, anchor_size, 8)
    )
    minima = hashes & LEADING_BYTE_MASKS[4] | np.arange(count, dtype=np.uint64)
    n_covered = 1
    n_candidates = length - anchor_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return (minima & ~LEADING_BYTE_MASKS[4]).view(np.int64)


def _find_bucket_repeats(length: int, _: int, blocks: Batches) -> Batches:
    suffixes = pa.concat_batches(list(blocks))
    doc_id, start, anchor = (
        suffixes[name].to_numpy() for name in ("doc_id", "start", "anchor")
    )
    _, offsets, data = suffixes["text"].buffers()
    offsets, data = (
        np.frombuffer(offsets, np.int32, len(start) + 1).astype(np.int64),
        data.to_pybytes(),
    )
    words = sliding_uint64_view(data)
    run_starts = offsets[:-1]
    run_stops = offsets[1:]
    position_ranks = _corpus_order(doc_id, start + anchor)

    def build_findings(
        runs: np.ndarray,
        buffer_starts: np.ndarray,
        buffer_stops: np.ndarray,
        windows: list | None = None,
    ) -> pa.RecordBatch:
        shift = start[runs] - run_starts[runs]
        window_bytes = (
            pa.nulls(len(runs), pa.binary())
            if windows is None
            else pa.array(windows, pa.binary())
        )
        return pa.record_batch(
            {
                "doc_id": doc_id[runs],
                "start": buffer_starts + shift,
                "stop": buffer_stops + shift,
                "window": window_bytes,
            }
        )

    prefix_ranks = rank_strings(
        words,
        run_starts + anchor,
        run_starts + anchor + _anchor_bytes(length),
        np.zeros_like(run_starts),
    )
    on_boundary = (prefix_ranks == 0) | (prefix_ranks == prefix_ranks.max())

    def filter_candidates(runs: np.ndarray) -> np.ndarray:
        return runs[
            on_boundary[runs]
            | (np.bincount(prefix_ranks[runs])[prefix_ranks[runs]] > 1)
        ]

    # A run identical to an earlier one is entirely duplicated, so its windows don't need sorting.
    candidates = filter_candidates(np.arange(len(run_starts)))
    ranks = rank_strings(
        words, run_starts[candidates], run_stops[candidates], prefix_ranks[candidates]
    )
    is_duplicate_run = _has_earlier_occurrence(ranks, position_ranks[candidates])
    yield build_findings(
        candidates[is_duplicate_run],
        run_starts[candidates[is_duplicate_run]],
        run_stops[candidates[is_duplicate_run]],
    )
    candidates = filter_candidates(candidates[~is_duplicate_run])

    # Identical windows have the same anchor offset, so windows can be sorted in batches split by that offset.
    is_duplicate_window = np.zeros(len(data) + 1, bool)
    n_windows = run_stops[candidates] - run_starts[candidates] - length + 1
    n_batches = min(length, n_windows.sum() // WINDOWS_PER_BATCH + 1)
    for batch_index in range(n_batches):
        first_offsets = (anchor[candidates] - batch_index) % n_batches
        counts = (n_windows - first_offsets + n_batches - 1) // n_batches
        runs = np.repeat(candidates, counts)
        offsets_in_run = np.repeat(first_offsets, counts) + n_batches * concat_ranges(
            np.zeros_like(counts), counts
        )
        window_starts = run_starts[runs] + offsets_in_run
        ranks = rank_strings(
            words,
            window_starts,
            window_starts + length,
            prefix_ranks[runs] * length + anchor[runs] - offsets_in_run,
        )
        is_duplicate_window[window_starts] = _has_earlier_occurrence(
            ranks, position_ranks[runs]
        )
        needs_boundary_check = on_boundary[runs] & ~is_duplicate_window[window_starts]
        runs, window_starts = (
            runs[needs_boundary_check],
            window_starts[needs_boundary_check],
        )
        yield build_findings(
            runs,
            window_starts,
            window_starts + length,
            [data[offset : offset + length] for offset in window_starts.tolist()],
        )

    window_starts, after_last_starts = (
        np.flatnonzero(np.diff(is_duplicate_window, prepend=False)).reshape(-1, 2).T
    )
    yield build_findings(
        np.searchsorted(run_starts, window_starts, side="right") - 1,
        window_starts,
        after_last_starts + length - 1,
    )


def _corpus_order(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rank positions by (`doc_id`, `start`), giving equal positions the same rank."""
    order = np.lexsort((start, doc_id))
    group_starts = find_run_starts(doc_id[order], start[order])
    position_ranks = np.empty_like(order)
    position_ranks[order] = np.repeat(
        group_starts, np.diff(group_starts, append=len(order))
    )
    return position_ranks


def _has_earlier_occurrence(
    string_ranks: np.ndarray, position_ranks: np.ndarray
) -> np.ndarray:
    earliest = np.full(len(string_ranks), np.iinfo(np.int64).max)
    np.minimum.at(earliest, string_ranks, position_ranks)
    return position_ranks > earliest[string_ranks]
