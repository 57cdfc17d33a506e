import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm.batches import sliding_uint64_view
from duewatch.llm.buckets import FAN_OUT_CONF
from duewatch.llm.corpus import read_corpus
from duewatch.llm.multikey import rank_strings
from duewatch.llm.packing import pack_numbers, unpack_numbers
from duewatch.llm.queries import repeated_passages
from duewatch.llm.repeats import remove_repeats
from duewatch.session import settings
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def brute_force_repeats(rows, length):
    """Return the byte count, duplicate spans and retained bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removed)
        ]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_removed in zip(data, removed, strict=True)
                if not is_removed
            ),
        )
    return results


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_repeats(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        100,
    )
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("length", [13, 100])
def test_many_buckets_and_edge_cases_match_brute_force(spark, length):
    rng = random.Random(length)
    passage = generate_text(1, 40)
    long_text = generate_text(2, 25_000)
    overlapping_texts = [
        f"{generate_text(n, 5)} {passage[rng.randrange(60) : -rng.randrange(1, 60)]} {generate_text(-n, 5)}"
        for n in range(3, 150)
    ]
    low_entropy_texts = [
        "".join(rng.choices("ab\0", [30, 1, 1], k=400)) for _ in range(10)
    ]
    edge_cases = [
        passage[: length - 1],
        passage[:length],
        passage[1 : length + 1],
        "x" * 3000,
        "éñ😀" * 90,
    ]
    texts = [
        *overlapping_texts,
        *low_entropy_texts,
        *edge_cases,
        None,
        "",
        long_text,
        long_text[60_000:] + "!",
    ]
    ids = rng.sample(range(-(10**12), 10**12), len(texts))
    rows = [*zip(ids, texts, strict=True), (ids[-2], long_text)]
    expected = brute_force_repeats(rows, length) | {
        None: (len(passage), [], passage.encode())
    }
    with settings(spark, {FAN_OUT_CONF: "8"}):
        result = remove_repeats(
            documents(spark, [*rows, (None, passage)]), length, bucket_suffixes=100
        ).toArrow()
    assert result.num_rows == len(rows) + 1
    for row in result.to_pylist():
        assert (row["n_bytes"], row["spans"], row["kept"]) == expected[row["doc_id"]]


def test_text_drops_multibyte_characters_split_by_span(spark):
    result = remove_repeats(
        documents(spark, [(1, "abcdefgé"), (2, "-abcdefgè!")]), length=8
    )
    assert collect_sorted_rows(result, "doc_id", "kept", "text") == [
        (1, "abcdefgé".encode(), "abcdefgé"),
        (2, b"-\xa8!", "-!"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


@given(
    st.lists(st.tuples(st.integers(0, 2), st.text("a\0b", max_size=20)), max_size=40)
)
def test_multikey_quicksort_orders_by_group_and_bytes(items):
    offsets = np.cumsum([0, *[len(text) for _, text in items]])
    words = sliding_uint64_view("".join(text for _, text in items).encode())
    groups = np.array([group for group, _ in items], int)
    assert rank_strings(words, offsets[:-1], offsets[1:], groups).tolist() == [
        sorted(items).index(item) for item in items
    ]


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2**24 + 1)))
def test_pack_numbers_round_trip(numbers):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers
