"""Detect approximate matches of benchmark passages in documents using a q-gram filter (Rasmussen et al., 2006).

By the q-gram lemma, a text within `k` edits of a passage of `m` characters shares at least `m - q + 1 - k * q` of its
q-grams, all on `k + 1` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, and
only passages that reach this threshold within a band are aligned. A passage may start at any character of its item,
and the filter has no false negatives.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and requires one scan of the documents,
which are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    concat_ranges,
    find_run_starts,
    iter_runs,
    iter_text_chunks,
)
from duewatch.llm.corpus import (
    broadcast,
    select_texts_with_id,
    stage_to_scratch,
    exclude_doc_ids,
)
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism
from duewatch.operators.unions import union_all
from duewatch.sources.tables import empty_table

MATCH = "doc_id bigint, item_id bigint, passage_start bigint, passage_chars bigint, edits bigint"

BLOCK_SECTIONS = 8192
MAX_SLOT_BITS = 24
CHUNK_BYTES = 2 << 20
SCAN_CHARS = 1 << 16
HITS_AT_ONCE = 1 << 20
BANDS_AT_ONCE = 128
SPACE = ord(" ")


@dataclass(frozen=True)
class MatchRules:
    """Matching thresholds. Matching is case-insensitive and treats each run of non-alphanumerics as one space.

    passage_chars: the minimum passage length. A passage is any substring of an item from this length to just under
        twice it. A longer match always contains a matching passage. A shorter item is treated as a single passage.
    edit_percent: the maximum edit distance for a match, as a percentage of the passage length.
    min_chars: the minimum item length. Shorter items, such as "yes", are skipped to avoid false positives.
    q: the q-gram length. Affects performance only, not results.
    """

    passage_chars: int = 80
    edit_percent: int = 8
    min_chars: int = 32
    q: int = 9

    def __post_init__(self) -> None:
        lengths = np.arange(
            min(self.min_chars, self.passage_chars), 2 * self.passage_chars
        )
        if self.least_hits(lengths).min() < 1:
            raise ValueError(
                "These edits could destroy every q-gram of a passage; choose a smaller q"
            )

    @property
    def longest(self) -> int:
        return 2 * self.passage_chars - 1

    def budget(self, length: np.ndarray) -> np.ndarray:
        return length * self.edit_percent // 100

    def least_hits(self, length: np.ndarray) -> np.ndarray:
        return length - self.q + 1 - self.q * self.budget(length)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matched span of a benchmark item, with the `MATCH` schema.

    Matching passages that overlap or are adjacent in the item are merged into one span. Its start and length are
    measured in normalized characters, and `edits` is the minimum edit distance among its passages.

    Texts are never truncated. On both sides, null or empty texts and rows with a null id produce no matches.
    Duplicate rows count once, extra columns are ignored, and an empty input gives an empty result.
    """
    texts = ensure_parallelism(select_texts_with_id(docs))
    match_dfs = [empty_table(docs.sparkSession, MATCH)]
    norm_table = build_normalization_table()
    for sections in batched(
        _iter_sections(benchmark, rules, norm_table), BLOCK_SECTIONS
    ):
        match_dfs.append(
            _find_matches(texts, PassageIndex(sections, rules, norm_table))
        )
    return _merge_matches(union_all(*match_dfs))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `matched_chars` and `top_item` for each input row.

    `top_item` is the item with the most matched characters, with ties broken by lowest id.
    See `find_passages` for how nulls and duplicates are handled.
    """
    per_item = (
        find_passages(docs, benchmark, rules)
        .groupBy("doc_id", "item_id")
        .agg(F.sum("passage_chars").alias("n"))
    )
    per_doc = per_item.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.sum("n").alias("matched_chars"),
        F.min_by("item_id", F.struct(-F.col("n"), "item_id")).alias("top_item"),
    )
    return skew_join(docs.select("doc_id"), per_doc, ["doc_id"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("matched_chars").alias("matched_chars"),
        "top_item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents matched by `find_passages`, preserving all columns."""
    contaminated_ids = find_passages(docs, benchmark, rules).select("doc_id").distinct()
    return exclude_doc_ids(docs, contaminated_ids)


def build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    alnum_points = np.flatnonzero(np.strings.isalnum(characters))
    table = np.full(len(characters), SPACE, np.uint32)
    table[alnum_points] = [
        ord(chr(point).lower()[0]) for point in alnum_points.tolist()
    ]
    return table


def normalize_texts(
    texts: Sequence[str], norm_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized code points and their offsets: each text's start, then the last one's end."""
    points = norm_table[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    offsets = np.cumsum([0, *map(len, texts)])
    is_extra_space = np.zeros(len(points) + 1, bool)
    is_extra_space[1:-1] = (points[1:] == SPACE) & (points[:-1] == SPACE)
    is_extra_space[offsets] = False
    return points[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class PassageIndex:
    """Hash index of the q-grams in a block of sections. Collisions only add candidates, so no match is missed."""

    def __init__(
        self,
        sections: Sequence[tuple[int, int, np.ndarray]],
        rules: MatchRules,
        norm_table: np.ndarray,
    ) -> None:
        item_ids, item_offsets, texts = zip(*sections, strict=True)
        self.rules, self.folding = rules, norm_table
        self.items = np.array(item_ids)
        self.item_offsets = np.array(item_offsets)
        self.points = np.concatenate(texts)
        self.lengths = np.array([len(text) for text in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.shortest, longest = np.minimum(
            self.lengths, rules.passage_chars
        ), np.minimum(self.lengths, rules.longest)
        self.least_hits = np.array(
            [
                rules.least_hits(np.arange(low, high + 1)).min()
                for low, high in zip(self.shortest, longest, strict=True)
            ]
        )
        self.max_edits = int(rules.budget(longest).max())
        # Hits are counted per strip of diagonals. A band is two adjacent strips, so every match fits in one band.
        self.strip = self.max_edits + 1

        gram_counts = self.lengths - rules.q + 1
        self.slot_bits = min(MAX_SLOT_BITS, len(self.points).bit_length() + 5)
        positions = concat_ranges(self.starts, gram_counts)
        slots = self._slots(self.points)[positions]
        order = np.argsort(slots)
        self.gram_section = np.repeat(np.arange(len(texts)), gram_counts)[order]
        self.gram_offset = positions[order] - self.starts[self.gram_section]
        slot_counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.occupied = slot_counts > 0
        self.slot_starts = np.cumsum(np.append(0, slot_counts), dtype=np.int32)

    def search(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches with the `MATCH` schema. Matches for the same document and item may repeat or overlap."""
        texts = [
            text.decode(errors="replace")
            for text in docs["text"].cast(pa.large_binary()).to_pylist()
        ]
        points, offsets = normalize_texts(texts, self.folding)
        # Scan windows overlap by the maximum match length, so every match is fully contained in one window.
        window_size = SCAN_CHARS + int(self.lengths.max()) + self.max_edits
        bands = [
            self._bands(points, offsets, start, start + window_size)
            for start in range(0, len(points), SCAN_CHARS)
        ]
        bands = np.concatenate([np.empty((3, 0), np.int64), *bands], axis=1)
        for start in range(0, bands.shape[1], BANDS_AT_ONCE):
            doc, section, diagonal = bands[:, start : start + BANDS_AT_ONCE]
            run_ends = self._run_ends(
                points, offsets[doc], offsets[doc + 1], section, diagonal
            )
            band, match_start, match_end, edits = self._align(
                run_ends, section, *self._likely_starts(run_ends, section)
            )
            band_offset = band * run_ends.shape[1]
            prev_max_end = np.maximum.accumulate(
                np.append(-1, band_offset + match_end)
            )[:-1]
            group_starts = np.flatnonzero(band_offset + match_start > prev_max_end)
            doc = doc[band[group_starts]]
            section = section[band[group_starts]]
            match_start = match_start[group_starts]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].to_numpy()[doc],
                    "item_id": self.items[section],
                    "passage_start": self.item_offsets[section] + match_start,
                    "passage_chars": np.maximum.reduceat(match_end, group_starts)
                    - match_start,
                    "edits": np.minimum.reduceat(edits, group_starts),
                }
            )

    def _slots(self, points: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position."""
        gram_count = max(0, len(points) - self.rules.q + 1)
        hashes = np.zeros(gram_count, np.uint32)
        for shift in range(self.rules.q):
            hashes += points[shift : shift + gram_count]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self.slot_bits)

    def _hits(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (text position, indexed q-gram) pairs that share a hash slot, in batches of bounded size."""
        slots = self._slots(points)
        positions = np.flatnonzero(self.occupied[slots])
        offsets = self.slot_starts[slots[positions]]
        counts = self.slot_starts[slots[positions] + 1] - offsets
        for start, stop in iter_runs(np.cumsum(counts) // HITS_AT_ONCE):
            yield np.repeat(positions[start:stop], counts[start:stop]), concat_ranges(
                offsets[start:stop], counts[start:stop]
            )

    def _bands(
        self, points: np.ndarray, offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the document, section and first diagonal of each band in the window that meets the hit threshold."""
        origin = start - int(self.lengths.max())
        shape = len(offsets), len(self.lengths), (stop - origin) // self.strip + 2
        strip_keys = np.empty(0, np.int64)
        counts = np.empty(0)
        for position, gram in self._hits(points[start:stop]):
            doc = np.searchsorted(offsets, start + position, side="right") - 1
            diagonal = start + position - self.gram_offset[gram]
            keys = np.ravel_multi_index(
                (doc, self.gram_section[gram], (diagonal - origin) // self.strip), shape
            )
            keys, hits = np.unique(keys, return_counts=True)
            if len(strip_keys):
                keys, inverse = np.unique(
                    np.append(strip_keys, keys), return_inverse=True
                )
                hits = np.bincount(inverse, np.append(counts, hits))
            strip_keys, counts = keys, hits
        counts[:-1] += counts[1:] * (strip_keys[1:] == strip_keys[:-1] + 1)
        is_candidate = counts >= self.least_hits.min()
        doc, section, strip = np.unravel_index(strip_keys[is_candidate], shape)
        return np.stack([doc, section, origin + strip * self.strip])[
            :, counts[is_candidate] >= self.least_hits[section]
        ]

    def _run_ends(
        self,
        points: np.ndarray,
        text_start: np.ndarray,
        text_end: np.ndarray,
        section: np.ndarray,
        first: np.ndarray,
    ) -> np.ndarray:
        """Return the position of the next mismatch, indexed by band, section position and diagonal near `first`."""
        width = 2 * self.strip + self.max_edits
        rows = np.arange(self.lengths[section].max() + 1, dtype=np.int32)
        pattern = self.points.take(self.starts[section, None] + rows, mode="clip")
        positions = (first - self.max_edits)[:, None] + np.arange(len(rows) + width - 1)
        in_bounds = (positions >= text_start[:, None]) & (positions < text_end[:, None])
        text = np.where(in_bounds, points.take(positions, mode="clip"), 0)
        is_mismatch = (
            np.lib.stride_tricks.sliding_window_view(text, width, axis=1)
            != pattern[:, :, None]
        )
        is_mismatch[rows >= self.lengths[section, None]] = True
        ends = np.where(is_mismatch, rows[:, None], rows[-1])
        for row in rows[-2::-1]:
            np.minimum(ends[:, row], ends[:, row + 1], out=ends[:, row])
        return ends

    def _likely_starts(
        self, run_ends: np.ndarray, section: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands and start positions of candidate passages that meet the shared q-gram threshold."""
        rules = self.rules
        rows = np.arange(run_ends.shape[1])
        is_hit = run_ends.max(axis=2) - rows >= rules.q
        prefix_sum = np.cumsum(is_hit, axis=1) - is_hit
        # Among passages with the same start and edit budget, the shortest matches if any does.
        lengths = np.arange(rules.passage_chars, rules.longest + 1)
        is_candidate = np.zeros_like(is_hit)
        for length in (
            self.shortest[section, None],
            *lengths[find_run_starts(rules.budget(lengths))[1:]],
        ):
            stop = rows[None] + length
            hits = (
                np.take_along_axis(
                    prefix_sum, np.minimum(stop - rules.q + 1, rows[-1]), axis=1
                )
                - prefix_sum
            )
            is_candidate |= (stop <= self.lengths[section, None]) & (
                hits >= rules.least_hits(length)
            )
        return np.nonzero(is_candidate)

    def _align(
        self,
        run_ends: np.ndarray,
        section: np.ndarray,
        band: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return the band, start, furthest stop and minimum edit distance of each candidate that matches.

        Candidates are aligned together, one edit per iteration. `frontier[s, d]` is the furthest section position
        that candidate `s` reaches on diagonal `d`.
        """
        _, height, width = run_ends.shape
        flat_offsets = band[:, None] * height * width + np.arange(width)
        min_length = self.shortest[section[band]]
        end = self.lengths[section[band], None]
        frontier = start[:, None]
        stop = np.zeros_like(start)
        min_edits = np.full_like(start, -1)
        for edits in range(self.max_edits + 1):
            match_ends = run_ends.take(flat_offsets + frontier * width)
            length = np.minimum(match_ends.max(axis=1) - start, self.rules.longest)
            is_match = (length >= min_length) & (edits <= self.rules.budget(length))
            stop[is_match] = (start + length)[is_match]
            min_edits[is_match & (min_edits < 0)] = edits
            frontier = np.minimum(match_ends + 1, end)
            frontier[:, :-1] = np.maximum(frontier[:, :-1], frontier[:, 1:])
            np.maximum(frontier[:, 1:], match_ends[:, :-1], out=frontier[:, 1:])
        return np.stack([band, start, stop, min_edits])[:, min_edits >= 0]


def _iter_sections(
    benchmark: DataFrame, rules: MatchRules, norm_table: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each section's item id, offset and normalized code points, collecting one benchmark partition at a time.

    Sections of a long item overlap by the maximum passage length, so every passage is fully contained in one section.
    """
    for item_id, text in benchmark.select("item_id", "text").dropna().toLocalIterator():
        points = normalize_texts([f" {text} "], norm_table)[0][1:-1]
        if len(points) >= rules.min_chars:
            for offset in range(0, max(1, len(points) - rules.longest), rules.longest):
                yield item_id, offset, points[offset : offset + 2 * rules.longest]


def _find_matches(texts: DataFrame, index: PassageIndex) -> DataFrame:
    load_index = broadcast(texts.sparkSession, index)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index = load_index()
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            yield from local_index.search(chunk)

    return stage_to_scratch(
        texts.mapInArrow(search_partition, MATCH).distinct(), "benchmark-matches"
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each document and item, across bands, sections and blocks."""
    start = F.col("passage_start")
    stop = F.col("passage_start") + F.col("passage_chars")
    window = Window.partitionBy("doc_id", "item_id").orderBy(start)
    prev_max_end = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("after_gap", start > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "item_id", "stretch")
        .agg(
            F.min(start).alias("passage_start"),
            (F.max(stop) - F.min(start)).alias("passage_chars"),
            F.min("edits").alias("edits"),
        )
        .drop("stretch")
    )
