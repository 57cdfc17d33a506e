"""All benchmark items in these tests are synthetic."""

import random
import re

import numpy as np
import pytest

from duewatch.llm import contamination
from duewatch.llm.contamination import (
    MatchRules,
    drop_contaminated,
    find_passages,
    flag_contamination,
)
from duewatch.llm.corpus import SCHEMAS, read_corpus
from duewatch.llm.queries import benchmark_contamination
from duewatch.sources.tables import from_rows
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, computing every DP cell."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.minimum(row + 1, np.append(len(passage), row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def find_quoted_spans(item, text):
    """Return (start, length, minimum edits) for each quoted span, using a full DP table per item offset."""
    min_length = min(80, len(item))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    mismatches = np.array(list(item))[:, None] != np.array(list(text))
    table = np.zeros((len(item) - min_length + 1, len(offsets)), np.int16)
    passages = []
    spans = []
    for length in range(1, min(159, len(item)) + 1):
        previous = table[: len(item) - length + 1]
        table = previous + 1
        table[:, 1:] = np.minimum(
            table[:, 1:], previous[:, :-1] + mismatches[length - 1 :][: len(previous)]
        )
        table = np.minimum.accumulate(table - offsets, axis=1) + offsets
        min_edits = table.min(axis=1).tolist()
        if 100 * min(min_edits) > 8 * 159:
            break
        if length >= min_length:
            passages += [
                (pos, pos + length, edits)
                for pos, edits in enumerate(min_edits)
                if 100 * edits <= 8 * length
            ]
    for start, stop, edits in sorted(passages):
        if spans and start <= spans[-1][1]:
            start, prev_stop, prev_edits = spans.pop()
            stop, edits = max(stop, prev_stop), min(edits, prev_edits)
        spans.append((start, stop, edits))
    return [(start, stop - start, edits) for start, stop, edits in spans]


def normalize_text(text):
    return re.sub(r"\W+", " ", text.lower())


def apply_random_edits(text, edits, rng):
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def items(spark, rows):
    return with_conflicting_columns(from_rows(spark, rows, SCHEMAS["benchmark"]))


@pytest.mark.parametrize("q", [4, 9])
def test_qgram_filter_has_no_false_negatives(spark, monkeypatch, q):
    monkeypatch.setattr(contamination, "BLOCK_SECTIONS", 5)
    monkeypatch.setattr(contamination, "SCAN_CHARS", 500)
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", 50)
    rng = random.Random(q)
    benchmark = [
        generate_text(1, 7),
        generate_text(2, 20),
        generate_text(3, 45),
        "ha " * 20,
        generate_text(4, 62),
    ]
    quotes = [
        apply_random_edits(item, edits, rng)
        for item in benchmark
        for edits in range(0, len(item) // 7)
    ]
    texts = [
        f"{generate_text(n + 9, n % 3 * 9)}{quote}{generate_text(-n - 9, n % 2 * 9)}"
        for n, quote in enumerate(quotes)
    ]
    expected = []
    for item_id, item in enumerate(benchmark):
        for doc_id, text in enumerate(texts):
            expected += [
                (doc_id, item_id, *row)
                for row in find_quoted_spans(
                    normalize_text(item).strip(), normalize_text(text)
                )
            ]
    matches = find_passages(
        documents(spark, list(enumerate(texts))),
        items(spark, list(enumerate(benchmark))),
        MatchRules(q=q),
    )
    assert collect_sorted_rows(matches) == sorted(expected) and 0 < len(
        {row[0] for row in expected}
    ) < len(texts)


@pytest.mark.parametrize("n_words", [22, 120])
def test_finds_quote_at_any_item_offset(spark, n_words):
    item = normalize_text(generate_text(1, n_words)).strip()
    starts = range(len(item) - 79)
    quotes = [
        (
            pos,
            f"{generate_text(pos + 9, 9)} 0{item[pos : pos + 80]}0 {generate_text(-pos - 9, 9)}",
        )
        for pos in starts
    ]
    matches = collect_sorted_rows(
        find_passages(documents(spark, quotes), items(spark, [(1, item)]))
    )
    assert [row[0] for row in matches] == list(starts)
    assert all(
        start <= pos and pos + 80 <= start + length and edits == 0
        for pos, _, start, length, edits in matches
    )


def test_edit_budget_scales_with_passage_length(spark):
    item = normalize_text(generate_text(1, 30)).replace(" ", "")[:100]
    within_budget, over_budget = (
        item[:45] + "0" * edits + item[45 + edits :] for edits in (8, 9)
    )
    assert all(
        substring_edit_distance(item[pos : pos + 80], within_budget) > 6
        for pos in range(21)
    )
    matches = find_passages(
        documents(spark, [(1, within_budget), (2, over_budget)]),
        items(spark, [(7, item)]),
    )
    assert collect_sorted_rows(matches) == [(1, 7, 0, 100, 8)]


def test_handles_edge_case_rows(spark):
    item = "Élan " + generate_text(1, 11)
    short_item = "Yes, it is."
    benchmark = items(
        spark,
        [
            (7, item),
            (7, item),
            (5, item),
            (8, None),
            (9, ""),
            (10, short_item),
            (None, generate_text(2, 30)),
        ],
    )
    clean = [
        (None, item),
        (1, None),
        (2, ""),
        (3, short_item + generate_text(2, 30)),
        (4, item[:40]),
        (5, item[40:]),
    ]
    contaminated = [
        (6, item.upper().replace(" ", "!!\n")),
        (7, f"{generate_text(3, 100_000)} {item}"),
        (8, item),
        (8, item),
    ]
    docs = documents(spark, clean + contaminated)
    assert collect_sorted_rows(
        flag_contamination(docs, benchmark),
        "doc_id",
        "contaminated",
        "n_items",
        "top_item",
    ) == [
        *[(doc_id, False, 0, None) for doc_id, _ in clean],
        *[(doc_id, True, 2, 5) for doc_id, _ in contaminated],
    ]
    assert_same_rows(drop_contaminated(docs, benchmark), documents(spark, clean))
    assert_same_rows(drop_contaminated(docs, items(spark, [])), docs)
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()


def test_flags_all_verbatim_matches_in_sample(spark, sample_dir):
    benchmark = [
        text
        for (text,) in collect_sorted_rows(
            read_corpus(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    verbatim = {
        (doc_id,) for doc_id, text in texts if any(item in text for item in benchmark)
    }
    flagged = set(
        collect_sorted_rows(
            benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= len(verbatim) + 1


def test_rejects_q_that_would_miss_matches():
    with pytest.raises(ValueError, match="smaller q"):
        MatchRules(q=13)
