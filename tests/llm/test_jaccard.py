import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm import sql
from duewatch.llm.jaccard import jaccard_components
from duewatch.llm.queries import near_duplicate_components
from duewatch.llm.shingles import bitmap, find_candidate_pairs
from tests.llm.support import query_corpus, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_clusters(rows, width, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }
    shingles.pop(None, None)
    component, degree = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            degree[a], degree[b] = degree[a] + 1, degree[b] + 1
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in shingles
    )


def generate_near_duplicates(seed, n_words, count):
    """Edit and sometimes truncate earlier copies so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    copies = [generate_text(seed, n_words).split()]
    for i in range(count):
        words = list(rng.choice(copies))
        words[rng.randrange(len(words))] = f"new{i}"
        copies.append(words[: len(words) - rng.choice([0, 0, 3])])
    return [" ".join(words) for words in copies]


def test_components_match_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_components(spark, sample_dir),
        query_corpus(sample_dir, sql.NEAR_DUPLICATE_COMPONENTS),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_small_tiles_and_edge_cases_match_brute_force(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = generate_text(3, 60_000)
    boundary_texts = [" ".join(words[:count]) for count in (23, 20, 17)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb ",
        "a b c",
        "É b",
        "é b",
        long_text,
        f"{long_text} more",
        long_text[:200_000],
    ]
    texts = [
        *generate_near_duplicates(1, 90, 60),
        *generate_near_duplicates(2, 40, 20),
        *[generate_text(4, 30)] * 50,
        *boundary_texts,
        *edge_cases,
    ]
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    rows = [*zip(ids, texts, strict=True), (ids[0], texts[0]), (None, texts[0])]
    assert collect_sorted_rows(
        jaccard_components(documents(spark, rows), 4, 85, tile_docs=8)
    ) == brute_force_clusters(rows, 4, 85)


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


@given(
    st.integers(0, 2**32), st.integers(1, 400), st.integers(0, 60), st.integers(0, 60)
)
def test_bitmap_filter_has_no_false_negatives(seed, shared, only_first, only_second):
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, only_first + shared + only_second, np.uint64
    )
    tile_fields = {"home": True, "chunk": 0, "row": 0, "column": 0}
    tile = [
        {"size": len(shingles), "bitmap": bitmap(shingles), **tile_fields}
        for shingles in (hashes[: only_first + shared], hashes[only_first:])
    ]
    assert find_candidate_pairs(tile, 100 * shared // len(hashes))[0, 1]


def test_bitmap_filter_prunes_unrelated_sets():
    sets = np.random.default_rng(0).integers(0, 2**64, (50, 200), np.uint64)
    tile = [
        {
            "size": 200,
            "bitmap": bitmap(row),
            "home": True,
            "chunk": 0,
            "row": 0,
            "column": 0,
        }
        for row in sets
    ]
    assert not find_candidate_pairs(tile, 80).any()
