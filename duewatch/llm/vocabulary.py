"""Corpus token counts for language models.

A text is tokenized into words (lowercasing A-Z only) followed by one end-of-text token. Each token is identified by
a 63-bit hash. By Zipf's law, a bounded head of the vocabulary covers nearly all token occurrences, so the head is
broadcast and the long tail is joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import WordHashes, hash_words, iter_text_chunks
from duewatch.llm.buckets import Batches, coalesce_batches
from duewatch.llm.corpus import broadcast, select_texts_with_id, stage_to_scratch
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism

# Token hashes are always negative, which distinguishes them from head ranks. END also serves as start-of-text padding.
END = -1
HEAD_WORDS = 1 << 19
CHUNK_BYTES = 1 << 20


def hash_tokens(texts: pa.Array) -> WordHashes:
    words = hash_words(texts)
    hashes = (words.hashes | np.uint64(1 << 63)).view(np.int64)
    return WordHashes(np.insert(hashes, np.cumsum(words.counts), END), words.counts + 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct `token` with its `count` in the corpus."""

    def count_batches(batches: Batches) -> Batches:
        chunks = iter_text_chunks(batches, CHUNK_BYTES)
        for batch in coalesce_batches(
            pa.record_batch({"token": hash_tokens(chunk["text"]).hashes})
            for chunk in chunks
        ):
            yield pa.record_batch(
                list(np.unique(batch["token"], return_counts=True)), ["token", "count"]
            )

    partial_counts = ensure_parallelism(select_texts_with_id(docs)).mapInArrow(
        count_batches, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class VocabularyHead:
    """The most frequent tokens of a vocabulary, plus the full vocabulary's count-of-counts histogram.

    A token's rank is its index in `tokens` and `counts`.
    """

    tokens: np.ndarray
    counts: np.ndarray
    count_of_counts: dict[int, int]

    @classmethod
    def of(cls, vocabulary: DataFrame, max_size: int = HEAD_WORDS) -> VocabularyHead:
        """Build a head of at most `max_size` tokens.

        Only the head and the histogram are collected. For n tokens, there are fewer than sqrt(2n) distinct counts.
        """
        histogram = dict(
            vocabulary.groupBy(F.col("count").alias("times")).count().collect()
        )
        counts_desc = sorted(histogram, reverse=True)
        cutoff_index = np.searchsorted(
            np.cumsum([histogram[count] for count in counts_desc]),
            max_size,
            side="right",
        )
        head = vocabulary.where(
            F.col("count") > [*counts_desc, 0][cutoff_index]
        ).toArrow()
        head = head.sort_by([("count", "descending"), ("token", "ascending")])
        return cls(head["token"].to_numpy(), head["count"].to_numpy(), histogram)

    @cached_property
    def _index(self) -> tuple[np.ndarray, pd.Index, np.ndarray]:
        """Hash index: the rank of each slot's most frequent token, the few colliding tokens, and their ranks."""
        ranks = np.arange(len(self.tokens), dtype=np.int32)
        slots = np.zeros(2 << len(ranks).bit_length(), np.int32)
        slots[_hash_slot(self.tokens[::-1], slots)] = ranks[::-1]
        overflow_ranks = np.flatnonzero(slots[_hash_slot(self.tokens, slots)] != ranks)
        return (
            slots,
            pd.Index(self.tokens[overflow_ranks]),
            np.append(overflow_ranks, -1),
        )

    @property
    def n_tokens(self) -> int:
        return sum(count * n_types for count, n_types in self.count_of_counts.items())

    @property
    def n_distinct(self) -> int:
        return sum(self.count_of_counts.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token codes (rank if in the head, otherwise hash) and the token count per text."""
        tokens = hash_tokens(texts)
        if not len(self.tokens):
            return tokens
        slots, overflow_tokens, overflow_ranks = self._index
        codes = slots.take(_hash_slot(tokens.hashes, slots)).astype(np.int64)
        misses = np.flatnonzero(self.tokens.take(codes) != tokens.hashes)
        ranks = overflow_ranks[overflow_tokens.get_indexer(tokens.hashes[misses])]
        codes[misses] = np.where(ranks >= 0, ranks, tokens.hashes[misses])
        return codes, tokens.counts


def _hash_slot(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return hashes >> 32 & len(slots) - 1


def unigram_scores(
    docs: DataFrame, vocabulary: DataFrame, head: VocabularyHead, smoothing: float = 0.1
) -> DataFrame:
    """Score documents with a baseline unigram model using additive smoothing.

    Returns `n_tokens`, `n_known` and `base_score` (the log10 probability) for each `doc_id`.
    """
    get_head = broadcast(docs.sparkSession, head)

    def score_head_tokens(batches: Batches) -> Batches:
        local_head = get_head()
        log_counts = np.append(np.log10(local_head.counts + smoothing), 0.0)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            codes, lengths = local_head.encode(chunk["text"])
            end_offsets = np.cumsum(lengths)
            rare_indices = np.flatnonzero(codes < 0)
            log_sums = np.bincount(
                np.repeat(np.arange(len(lengths)), lengths),
                log_counts[np.maximum(codes, -1)],
            )
            rare_tokens = pa.ListArray.from_arrays(
                np.append(0, np.searchsorted(rare_indices, end_offsets)),
                codes[rare_indices],
            )
            columns = [
                chunk["doc_id"],
                lengths.astype(np.int64),
                log_sums.astype(np.float64),
                rare_tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "logs", "rare"])

    schema = "doc_id long, n_tokens long, logs double, rare array<long>"
    partial_sums = stage_to_scratch(
        ensure_parallelism(select_texts_with_id(docs)).mapInArrow(
            score_head_tokens, schema
        ),
        "unigram-sums",
    )
    head_terms = partial_sums.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare")).alias("n_known"),
        "logs",
    )
    rare_counts = skew_join(
        partial_sums.select("doc_id", F.explode("rare").alias("token")),
        vocabulary,
        ["token"],
        "left",
    )
    count = F.zeroifnull("count")
    terms = head_terms.union(
        rare_counts.select(
            "doc_id", F.lit(0), F.least(count, F.lit(1)), F.log10(count + smoothing)
        )
    )
    log_normalizer = float(np.log10(head.n_tokens + smoothing * (head.n_distinct + 1)))
    return terms.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (F.sum("logs") - F.sum("n_tokens") * log_normalizer).alias("base_score"),
    )
