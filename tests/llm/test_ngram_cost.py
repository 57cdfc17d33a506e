"""Test that the language model's array operations are exact and avoid redundant setup. All words are synthetic."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard

from duewatch.llm.batches import distinct, lookup_indexes
from duewatch.llm.buckets import _pack_blocks, iter_rows
from duewatch.llm.ngram_shard import Shard
from duewatch.llm.packing import unpack
from duewatch.llm.vocabulary import VocabularyHead, hash_tokens


def test_column_blocks_reuse_one_compressor(monkeypatch):
    numbers = np.arange(3000)
    records = pa.record_batch(
        {"value": np.where(numbers % 7, numbers, -numbers), "bucket": numbers % 300}
    )
    monkeypatch.setattr(
        zstandard,
        "ZstdCompressor",
        compressor_spy := Mock(wraps=zstandard.ZstdCompressor),
    )
    blocks = {
        row["bucket"]: row["block"]
        for row in iter_rows(_pack_blocks(iter, 1, [records]))
    }
    assert compressor_spy.call_count == 1 and list(blocks) == list(range(300))
    for bucket, block in blocks.items():
        assert (
            unpack(block, pa.schema({"value": pa.int64()}))["value"]
            == records["value"][bucket::300]
        )


def test_most_head_tokens_skip_hash_table_lookup(monkeypatch):
    texts = pa.array([" ".join(f"w{number}" for number in range(5000))])
    hashes = hash_tokens(texts).hashes
    head = VocabularyHead(hashes[:4900], np.ones(4900, np.int64), {1: len(hashes)})
    probed_keys = []
    original_get_indexer = pd.Index.get_indexer
    monkeypatch.setattr(
        pd.Index,
        "get_indexer",
        lambda index, keys: probed_keys.extend(keys)
        or original_get_indexer(index, keys),
    )
    codes, _ = head.encode(texts)
    shard = Shard.of([codes[1:], codes[:-1]], np.ones(5000, np.int64))
    assert codes.tolist() == [
        *range(4900),
        *hashes[4900:],
    ] and shard.tokens.tolist() == sorted(codes)
    assert len(probed_keys) < len(codes) / 4


@pytest.mark.parametrize("span", [1, 100, 10**6, 2**62])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_distinct_and_lookup_are_exact_for_narrow_and_wide_ranges(size, span):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, span, size)
    values, indexes = distinct(keys)
    assert (
        values.tolist() == sorted(set(keys))
        and values[indexes].tolist() == keys.tolist()
    )
    lookup_keys = np.r_[keys, rng.integers(0, span, size), -1, span]
    index_by_value = {value: n for n, value in enumerate(values)}
    assert lookup_indexes(values, lookup_keys).tolist() == [
        index_by_value.get(key, -1) for key in lookup_keys
    ]
