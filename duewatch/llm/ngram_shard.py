"""A Katz model shard: the n-grams for a subset of context tokens, stored as a trie of sorted arrays."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd

from duewatch.llm.batches import GOLDEN, combine_hashes, distinct, lookup_indexes
from duewatch.llm.packing import pack_numbers, unpack_numbers
from duewatch.llm.vocabulary import VocabularyHead

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(count_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the amount reserved for unseen events from each count up to `MAX_DISCOUNTED_COUNT + 1`.

    By convention, a count is not discounted if its estimate falls outside (0, count], which can happen on sparse data.
    """
    n = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    discounts = np.zeros(len(n))
    correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discounts[count] = count * (1 - ratio) if 0 < ratio <= 1 else 0
    return discounts


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata shared with every task.

    N-grams are sharded by their second-to-last token, so backoff needs no cross-shard lookups. To limit skew, the
    n-grams of a hot token (more than `lane_tokens` occurrences) are salted across several shards by their last token.
    `given_up` holds the result of `good_turing_discounts` for each context length, starting at 0.
    """

    order: int
    shards: int
    lane_tokens: int
    head: VocabularyHead
    given_up: Sequence[np.ndarray] = ()

    @cached_property
    def _lanes_by_rank(self) -> np.ndarray:
        return np.append(
            -(
                -self.head.counts[self.head.counts > self.lane_tokens]
                // self.lane_tokens
            ),
            1,
        )

    def lanes(self, tokens: np.ndarray) -> np.ndarray:
        return self._lanes_by_rank[
            np.minimum(tokens.view(np.uint64), len(self._lanes_by_rank) - 1).view(
                np.int64
            )
        ]

    def shard_of(self, tokens: np.ndarray, previous: np.ndarray) -> np.ndarray:
        base, salt = (
            (codes.view(np.uint64) * GOLDEN >> np.uint64(33)).view(np.int64)
            for codes in (previous, tokens)
        )
        shard = (base * self.shards >> 31) + (
            salt * np.minimum(self.lanes(previous), self.shards) >> 31
        )
        shard[np.flatnonzero(shard >= self.shards)] -= self.shards
        return shard

    def freed(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.given_up[length].take(counts, mode="clip")

    def unigram_masses(self) -> tuple[float, float]:
        """Return the count shared by all out-of-vocabulary tokens (1 if nothing is discounted) and the total count."""
        counts, frequencies = (
            np.array(list(self.head.count_of_counts.items()), np.int64).reshape(-1, 2).T
        )
        total_discount = float(self.freed(0, counts) @ frequencies)
        return total_discount or 1.0, self.head.n_tokens + (not total_discount)


@dataclass
class TrieLevel:
    """The contexts of one length and the n-grams that extend them.

    With `t` tokens in the shard, a context is encoded as `t * shorter context + earliest token` and an n-gram as
    `t * context + last token`, where contexts and tokens are represented by their indexes.
    """

    contexts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


@dataclass
class ContextSums:
    """Per-context aggregates over one shard's n-grams at one trie level.

    key, parent: hash keys of the context and the next shorter context, consistent across shards.
    lower: sum of the discounted counts of the same last tokens following the shorter context.
    """

    key: np.ndarray
    parent: np.ndarray
    is_split: np.ndarray
    total: np.ndarray
    freed: np.ndarray
    lower: np.ndarray | None = None

    @property
    def denominator(self) -> np.ndarray:
        """The total count, plus 1 for contexts with no discount so that unseen tokens have nonzero probability."""
        return self.total + (self.freed == 0)


@dataclass
class Shard:
    """A shard's token codes in ascending order, with one trie level per context length starting at 1."""

    tokens: np.ndarray
    levels: list[TrieLevel]

    @classmethod
    def of(cls, columns: Sequence[np.ndarray], counts: np.ndarray) -> Shard:
        """Aggregate highest-order n-gram counts into all orders. `columns` is ordered from last token to first."""
        # The last element is a sentinel slot for all tokens outside the vocabulary head.
        is_present = np.zeros(
            max(column.max(initial=0) for column in columns) + 2, bool
        )
        for column in columns:
            is_present[np.maximum(column, -1)] = True
        rare_tokens = np.sort(
            pd.unique(np.concatenate([column[column < 0] for column in columns]))
        )
        tokens = np.append(rare_tokens, np.flatnonzero(is_present[:-1]))
        indexes = _token_indexes(tokens, columns)
        levels, context, last_token = [], 0, next(indexes)
        for context_token in indexes:
            contexts, context = distinct(context * len(tokens) + context_token)
            ngrams, ngram = distinct(context * len(tokens) + last_token)
            levels.append(
                TrieLevel(contexts, ngrams, np.bincount(ngram, counts).astype(np.int64))
            )
        return cls(tokens, levels)

    @classmethod
    def unpacked(cls, buffers: Sequence[bytes]) -> Shard:
        tokens, *arrays = map(unpack_numbers, buffers)
        levels = [
            TrieLevel(contexts.cumsum(), ngrams.cumsum(), counts)
            for contexts, ngrams, counts in batched(arrays, 3)
        ]
        return cls(tokens, levels)

    def packed(self) -> list[bytes]:
        arrays = [self.tokens]
        for level in self.levels:
            arrays += [
                np.diff(level.contexts, prepend=0),
                np.diff(level.grams, prepend=0),
                level.counts,
            ]
        return [pack_numbers(array) for array in arrays]

    def sums(self, layout: ModelLayout) -> Iterator[ContextSums]:
        keys = np.zeros(1, np.int64)
        is_split = layout.lanes(self.tokens) > 1
        for length, level in enumerate(self.levels, start=1):
            parent, first_token = self._halves(level.contexts)
            parent_keys = keys[parent]
            is_split = is_split[parent if length > 1 else first_token]
            keys = context_keys(parent_keys, self.tokens[first_token])
            context = level.grams // len(self.tokens)
            total, discount = (
                np.bincount(context, x)
                for x in (level.counts, layout.freed(length, level.counts))
            )
            yield ContextSums(keys, parent_keys, is_split, total, discount)

    def weights(self, layout: ModelLayout) -> Iterator[tuple[ContextSums, np.ndarray]]:
        """Yield each level's sums and log10 backoff weights. A weight is NaN if this shard has only partial sums.

        This affects the contexts of hot tokens, and one-token contexts followed by a token outside the vocabulary head.
        """
        in_head = self.tokens >= 0
        counts = np.zeros(len(self.tokens), np.int64)
        counts[in_head] = layout.head.counts[self.tokens[in_head]]
        lower = TrieLevel(np.zeros(1, np.int64), np.arange(len(self.tokens)), counts)
        lower_denominator = np.array([layout.unigram_masses()[1]])
        for length, (level, sums) in enumerate(
            zip(self.levels, self.sums(layout), strict=True), start=1
        ):
            context, last_token = self._halves(level.grams)
            parent = level.contexts // len(self.tokens)
            counts = lower.counts[
                lookup_indexes(
                    lower.grams, parent[context] * len(self.tokens) + last_token
                )
            ]
            sums.lower = np.bincount(context, counts - layout.freed(length - 1, counts))
            backoff_mass = (
                sums.denominator - sums.total + sums.freed
            ) / sums.denominator
            weights = np.log10(
                backoff_mass / (1 - sums.lower / lower_denominator[parent])
            )
            weights[sums.is_split] = np.nan
            if length == 1:
                weights[context[~in_head[last_token]]] = np.nan
            yield sums, weights
            lower, lower_denominator = level, sums.denominator

    def rare_bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context key and last token of each bigram whose last token is outside the vocabulary head."""
        context, last_token = self._halves(self.levels[0].grams)
        is_rare = self.tokens[last_token] < 0
        first_codes = self.tokens[self.levels[0].contexts[context[is_rare]]]
        return (
            context_keys(np.zeros_like(first_codes), first_codes),
            self.tokens[last_token[is_rare]],
        )

    def _halves(self, encoded_pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        contexts = encoded_pairs // len(self.tokens)
        return contexts, encoded_pairs - contexts * len(self.tokens)


def _token_indexes(
    tokens: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each column's indexes into the sorted `tokens`, with -1 for missing codes. Rank codes need no hashing."""
    n_rare = np.searchsorted(tokens, 0)
    by_hash = pd.Index(tokens[:n_rare])
    by_rank = np.full(tokens.max(initial=0) + 2, -1, np.int32)
    by_rank[tokens[n_rare:]] = np.arange(n_rare, len(tokens))
    for codes in columns:
        indexes = by_rank.take(codes, mode="clip").astype(np.int64)
        rare_rows = np.flatnonzero(codes < 0)
        indexes[rare_rows] = by_hash.get_indexer(codes[rare_rows])
        yield indexes


def context_keys(shorter: np.ndarray, earliest: np.ndarray) -> np.ndarray:
    """Hash contexts to positive keys so that they never collide with the negative codes of rare tokens."""
    return (
        combine_hashes([earliest + 1, shorter]) >> np.uint64(1) | np.uint64(1)
    ).view(np.int64)


class _QueryBatch(NamedTuple):
    """A batch of n-grams to score: token codes in reverse order, plus indexes of the last token and each context."""

    codes: Sequence[np.ndarray]
    last: np.ndarray
    is_split: np.ndarray
    contexts: list[np.ndarray]
    deferred: list[list[np.ndarray]]


class Evaluator:
    """Evaluates Katz backoff on one shard. `split_denominators` maps split context keys to their denominators."""

    def __init__(
        self,
        shard: Shard,
        weights: Sequence[np.ndarray],
        split_denominators: pd.Series,
        layout: ModelLayout,
    ):
        self.shard = shard
        self.weights = weights
        self.layout = layout
        _, self.unigram_total = layout.unigram_masses()
        self.denominators = []
        for sums in shard.sums(layout):
            split_indexes = np.flatnonzero(sums.is_split)
            self.denominators.append(sums.denominator)
            self.denominators[-1][split_indexes] = split_denominators.loc[
                sums.key[split_indexes]
            ]

    def evaluate(
        self, columns: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log10 probability of each n-gram's last token, excluding factors stored only in the shared tables.

        Also returns two arrays describing those deferred factors: the n-gram's row index and the factor's lookup key.
        """
        last_token, *history = _token_indexes(self.shard.tokens, columns)
        batch = _QueryBatch(
            columns,
            last_token,
            self.layout.lanes(columns[1]) > 1,
            [np.zeros_like(last_token)],
            [],
        )
        for level, context_token in zip(self.shard.levels, history, strict=True):
            batch.contexts.append(
                self._extended(level.contexts, batch.contexts[-1], context_token)
            )
        scores = self._probability(batch, len(history), np.arange(len(last_token)))
        return scores, *np.concatenate(batch.deferred, axis=1)

    def _probability(
        self, batch: _QueryBatch, length: int, rows: np.ndarray
    ) -> np.ndarray:
        if length == 0:
            return self._unigram(batch, rows)
        level = self.shard.levels[length - 1]
        context = batch.contexts[length][rows]
        ngram = self._extended(level.grams, context, batch.last[rows])
        seen = np.flatnonzero(ngram >= 0)
        unseen = np.flatnonzero(ngram < 0)
        scores = np.empty(len(rows))
        counts = level.counts[ngram[seen]]
        discounted = counts - self.layout.freed(length, counts)
        scores[seen] = np.log10(
            discounted / self.denominators[length - 1][context[seen]]
        )
        scores[unseen] = self._weight(batch, length, rows[unseen]) + self._probability(
            batch, length - 1, rows[unseen]
        )
        return scores

    def _weight(self, batch: _QueryBatch, length: int, rows: np.ndarray) -> np.ndarray:
        weights = np.append(self.weights[length - 1], 0.0)[batch.contexts[length][rows]]
        is_deferred = np.isnan(weights) | batch.is_split[rows]
        deferred = rows[is_deferred]
        keys = reduce(
            context_keys,
            [codes[deferred] for codes in batch.codes[1 : length + 1]],
            np.zeros_like(deferred),
        )
        batch.deferred.append([deferred, keys])
        return np.where(is_deferred, 0.0, weights)

    def _unigram(self, batch: _QueryBatch, rows: np.ndarray) -> np.ndarray:
        tokens = batch.codes[0][rows]
        scores = np.zeros(len(rows))
        counts = self.layout.head.counts[tokens[tokens >= 0]]
        scores[tokens >= 0] = np.log10(
            (counts - self.layout.freed(0, counts)) / self.unigram_total
        )
        batch.deferred.append([rows[tokens < 0], tokens[tokens < 0]])
        return scores

    def _extended(
        self, pairs: np.ndarray, context: np.ndarray, token: np.ndarray
    ) -> np.ndarray:
        """Return the index of each (context, token) in `pairs`, or -1 if the context, token or pair is unknown."""
        return lookup_indexes(
            pairs,
            np.where(
                (context >= 0) & (token >= 0),
                context * len(self.shard.tokens) + token,
                -1,
            ),
        )
