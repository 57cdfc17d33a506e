import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duewatch.llm import sql
from duewatch.llm.corpus import read_corpus
from duewatch.llm.languages import DEFAULT_PROFILES
from duewatch.llm.quality import (
    QualityRules,
    fit_profiles,
    filter_by_quality,
    score_quality,
)
from duewatch.llm.queries import quality_verdicts
from tests.llm.support import query_corpus, documents, get_executed_plan, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_sql(spark, sample_dir):
    assert_same_rows(
        quality_verdicts(spark, sample_dir).select(*COUNT_COLUMNS),
        query_corpus(sample_dir, sql.QUALITY_COUNTS),
    )


def test_counts_for_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a b",
        "a a a a",
        "x y z q x y z",
        "#é\n \n#é\n \n#é \n😀 <",
    ]
    rows = [*enumerate(texts), (3, "a b"), (None, "one")]
    assert collect_sorted_rows(
        score_quality(documents(spark, rows)), *COUNT_COLUMNS[:-1], "kept"
    ) == [
        (None, 1, 3, 0, 0, 0, False),
        (0, 0, 0, 0, 0, 0, False),
        (1, 0, 0, 0, 0, 0, False),
        (2, 0, 0, 0, 0, 0, False),
        (3, 2, 2, 0, 0, 0, False),
        (3, 2, 2, 0, 0, 0, False),
        (4, 4, 4, 0, 0, 4, False),
        (5, 7, 7, 0, 0, 6, False),
        (6, 4, 9, 4, 1, 0, False),
    ]
    assert score_quality(documents(spark, [])).isEmpty()


def test_filter_keeps_prose_and_drops_low_quality_text(spark):
    words = generate_text(1, 300).split()
    clean = [
        generate_text(2, 50),
        generate_text(3, 300),
        generate_text(4, 100_000),
        f"{generate_text(5, 25)} {generate_text(6, 50)} {generate_text(5, 25)}",
    ]
    # Each text is constructed to fail a quality rule.
    low_quality = [
        generate_text(2, 49),
        f"{generate_text(5, 25)} {generate_text(6, 49)} {generate_text(5, 25)}",
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in generate_text(7, 3000).split() if len(word) > 5),
        " ".join(map(str, range(300))),
        generate_text(8, 20_000) + " buy it now" * 10_000,
    ]
    docs = documents(spark, list(enumerate(clean + low_quality)))
    assert_same_rows(filter_by_quality(docs), docs.filter(F.col("doc_id") < len(clean)))


def test_word_distance_matches_jensen_shannon_distance(spark):
    text = generate_text(9, 200)
    profile = DEFAULT_PROFILES[0]
    counts = Counter(word.lower().rstrip(".") for word in text.split())
    observed_freqs = [counts[word] / 200 for word in profile.word_shares]
    pairs = [
        *zip(observed_freqs, profile.word_shares.values(), strict=True),
        (1 - sum(observed_freqs), 1 - sum(profile.word_shares.values())),
    ]
    divergence = (
        sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x) / 2
    )
    result = score_quality(documents(spark, [(1, text)])).first()
    assert (result.language, result.word_distance) == (
        "en",
        pytest.approx(math.sqrt(divergence)),
    )


@pytest.mark.parametrize("fitted", [False, True])
def test_quality_predictions_match_labels(spark, sample_dir, large_sample_dir, fitted):
    training_docs = filter_by_quality(read_corpus(spark, sample_dir, "documents"))
    profiles = (
        fit_profiles(training_docs, ["de", "en", "es", "fr", "it"])
        if fitted
        else DEFAULT_PROFILES
    )
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet").filter(
        "doc_id < 2000"
    )
    docs = read_corpus(spark, large_sample_dir, "documents").filter("doc_id < 2000")
    scored = score_quality(docs, QualityRules(profiles=profiles)).join(labels, "doc_id")
    is_correct = [
        kept == bool(label)
        for failed, kept, label in collect_sorted_rows(
            scored, "base_failed", "kept", "quality"
        )
        if not failed
    ]
    assert len(profiles) == 4 and sum(is_correct) / len(is_correct) > 0.99


def test_filter_tokenizes_once_without_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        filter_by_quality(read_corpus(spark, sample_dir, "documents"))
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
