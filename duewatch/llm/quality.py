"""Quality rules that compare a document's character and word distributions with those of ordinary prose.

Low-quality text rarely matches a language's profile: all-caps text and markup skew the character classes, and menus
and keyword lists lack common words. Scoring uses only built-in row-level expressions, so it runs as a single scan
without a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.evaluation import evaluate_once, with_value
from duewatch.llm.corpus import (
    WORD_PATTERN,
    empty_if_null,
    stage_to_scratch,
    extract_words,
)
from duewatch.llm.languages import (
    CHARACTER_CLASSES,
    CLASS_NAMES,
    DEFAULT_PROFILES,
    LanguageProfile,
)
from duewatch.operators.ranks import top_k_per_key

SYMBOLS = "#*$%&|<>"
TRAILING_MARKS = ("", ".", ",")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    min_words: minimum word count. Shorter documents fail because their histograms are unreliable.
    max_repeat_percent: maximum percentage of words covered by trigrams that repeat within the document.
    max_class_distance, max_word_distance: maximum Jensen-Shannon distances (0 to 1) between a very long document
        and its closest profile. The limits are relaxed for shorter documents to allow for sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    max_word_distance: float = 0.3
    profiles: Sequence[LanguageProfile] = DEFAULT_PROFILES


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, counts, `base_failed`, `kept`, the closest `language` and both distances for each input row.

    `base_failed` flags documents that are too short or too repetitive. The `lang` column is not trusted: a document
    may match any profile, and ties are broken alphabetically. Null or empty text fails with zero counts and null
    language and distances. Each row is scored independently and without truncation, so null IDs, duplicate rows,
    extra columns and long texts need no special handling. Empty input produces an empty result.
    """
    return _with_verdicts(docs, F.struct("doc_id"), rules).select("doc.*", "verdict.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, preserving all input columns."""
    scored_df = _with_verdicts(docs, F.struct("*"), rules).select(
        "doc", evaluate_once(F.col("verdict.kept")).alias("kept")
    )
    return scored_df.filter("kept").select("doc.*")


def fit_profiles(
    reference_docs: DataFrame, languages: Sequence[str], top_k: int = 20
) -> list[LanguageProfile]:
    """Fit profiles on all `reference_docs` whose `lang` is in `languages`. Languages with no words are skipped."""
    texts = reference_docs.filter(F.col("lang").isin(*languages)).select(
        "lang", empty_if_null("text").alias("text")
    )
    stripped_df = texts.withColumn("rest", _strip_lowercase(F.col("text")))
    class_counts = stripped_df.select(
        "lang", F.posexplode(_class_counts(F.length("text"), F.col("rest")))
    )
    class_totals = (
        class_counts.groupBy("lang", "pos").agg(F.sum("col").alias("count")).collect()
    )
    token_counts = stage_to_scratch(
        texts.select("lang", F.explode(extract_words(F.lower("text"))).alias("word"))
        .groupBy("lang", "word")
        .count(),
        "words",
    )
    by_normalized_word = token_counts.groupBy(
        "lang", F.regexp_extract("word", r"^(\p{L}+)[.,]?$", 1).alias("word")
    )
    word_counts = by_normalized_word.agg(F.sum("count").alias("count")).filter(
        F.col("word") != ""
    )
    top_words = (
        top_k_per_key(word_counts, ["lang"], [F.desc("count"), "word"], top_k, "rank")
        .orderBy("rank")
        .collect()
    )

    def build_profile(language: str, n_words: int) -> LanguageProfile:
        by_class = {
            CLASS_NAMES[row.pos]: row["count"]
            for row in class_totals
            if row.lang == language
        }
        class_shares = {
            name: count / sum(by_class.values()) for name, count in by_class.items()
        }
        word_shares = {
            row.word: row["count"] / n_words
            for row in top_words
            if row.lang == language
        }
        return LanguageProfile(language, class_shares, word_shares)

    return [
        build_profile(*row)
        for row in token_counts.groupBy("lang").sum("count").orderBy("lang").collect()
    ]


def js_distance(counts: Column, expected_probs: Column, total: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a histogram of `total` items and an expected distribution."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / total
        terms = [
            F.when(p > 0, p * F.log2(2 * p / (observed + expected))).otherwise(0.0)
            for p in (observed, expected)
        ]
        return (terms[0] + terms[1]) / 2

    return F.sqrt(
        F.greatest(
            _array_sum(F.zip_with(counts, expected_probs, divergence_term)), F.lit(0.0)
        )
    )


def _with_verdicts(docs: DataFrame, doc: Column, rules: QualityRules) -> DataFrame:
    """Return `doc` and `verdict` struct columns. Staged projections compute each intermediate column only once."""
    vocabulary = sorted(
        {word for profile in rules.profiles for word in profile.word_shares}
    )
    codes = {word: chr(ord("!") + index) for index, word in enumerate(vocabulary)}
    text, words, non_lowercase, lines = map(F.col, ("text", "words", "rest", "lines"))
    words_df = docs.select(
        doc.alias("doc"),
        empty_if_null("text").alias("text"),
        extract_words("text").alias("words"),
    )
    features_df = words_df.select(
        "doc",
        F.length(text).alias("n_chars"),
        F.size(words).cast("long").alias("n_words"),
        _strip_lowercase(text).alias("rest"),
        _sorted_windows(words).alias("windows"),
        _encode_common_words(words, codes).alias("common"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.col("n_chars")
        - _count_matching(non_lowercase, r"\x20\x09-\x0D"),
        "n_symbols": _count_matching(non_lowercase, SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    class_counts = _class_counts(F.col("n_chars"), non_lowercase)
    metrics_df = features_df.select(
        "doc",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        with_value(
            class_counts, lambda histogram: _closest_profile(histogram, rules, codes)
        ).alias("fit"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    passed = ~base_failed & ~F.coalesce("fit.rejected", F.lit(True))
    fit_columns = [
        f"fit.{name}" for name in ("language", "class_distance", "word_distance")
    ]
    verdict = F.struct(
        *counts, base_failed.alias("base_failed"), passed.alias("kept"), *fit_columns
    )
    return metrics_df.select("doc", verdict.alias("verdict"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _strip_lowercase(text: Column) -> Column:
    """Remove lowercase letters. About a fifth of the text remains, which makes later character counts cheap."""
    return F.regexp_replace(text, f"[{CHARACTER_CLASSES['small_letter']}]+", "")


def _count_matching(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _class_counts(n_chars: Column, stripped: Column) -> Column:
    _, *classes = CHARACTER_CLASSES.values()
    n_symbols = F.length(F.regexp_replace(stripped, f"[{''.join(classes)}]+", ""))
    return F.array(
        n_chars - F.length(stripped),
        *[_count_matching(stripped, chars) for chars in classes],
        n_symbols,
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    count = F.size(words) - 2
    shifted = [
        F.slice(words, shift, count).alias(f"word{shift}") for shift in (1, 2, 3)
    ]
    return F.when(
        count > 0,
        F.sort_array(
            F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("start"))
        ),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(trigram: Column, index: Column) -> Column:
        first, second, third = [
            trigram[f"word{n}"] == F.get(trigrams, index + 1)[f"word{n}"]
            for n in (1, 2, 3)
        ]
        return third & second & first

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *[
                F.get(trigrams, index + step)["start"] + offset
                for step in (0, 1)
                for offset in (0, 1, 2)
            ]
        )

    repeats = F.array_compact(
        F.transform(
            trigrams, lambda trigram, index: F.when(equals_next(trigram, index), index)
        )
    )
    return F.coalesce(
        F.array_size(
            F.array_distinct(F.flatten(F.transform(repeats, get_word_positions)))
        ),
        F.lit(0),
    )


def _encode_common_words(words: Column, codes: Mapping[str, str]) -> Column:
    """Encode the text's common words as a string of one character each, so that counting a word is a byte search."""
    variants = {
        form + suffix
        for word in codes
        for form in (word, word.title())
        for suffix in TRAILING_MARKS
    }
    common_words = F.filter(words, lambda word: word.isin(*sorted(variants)))
    code_map = F.from_json(F.lit(json.dumps(codes)), "map<string, string>")
    punctuation = F.lit("".join(TRAILING_MARKS))
    return F.array_join(
        F.transform(
            common_words, lambda word: code_map[F.lower(F.rtrim(word, punctuation))]
        ),
        "",
    )


def _closest_profile(
    class_counts: Column, rules: QualityRules, codes: Mapping[str, str]
) -> Column:
    """Return the closest profile by word distance, preferring those within the limits. Null if there are no words."""
    n_words = F.col("n_words")
    encoded = F.col("common")
    profile_records = [
        {
            "language": profile.language,
            "codes": [codes[word] for word in profile.word_shares],
            "words": [
                *profile.word_shares.values(),
                1 - sum(profile.word_shares.values()),
            ],
            "classes": [profile.class_shares[name] for name in CLASS_NAMES],
        }
        for profile in rules.profiles
    ]
    schema = "array<struct<language string, codes array<string>, words array<double>, classes array<double>>>"

    def score_profile(profile: Column) -> Column:
        word_counts = F.transform(
            profile["codes"],
            lambda code: F.length(encoded) - F.length(F.replace(encoded, code)),
        )
        word_histogram = with_value(
            word_counts,
            lambda counts: F.concat(counts, F.array(n_words - _array_sum(counts))),
        )
        return F.struct(
            js_distance(word_histogram, profile["words"], n_words).alias(
                "word_distance"
            ),
            profile["language"].alias("language"),
            js_distance(class_counts, profile["classes"], F.col("n_chars")).alias(
                "class_distance"
            ),
            _adjusted_distance_limit(
                rules.max_word_distance, F.size(profile["words"]), n_words
            ).alias("word_limit"),
        )

    def to_sort_key(fit: Column) -> Column:
        class_limit = _adjusted_distance_limit(
            rules.max_class_distance, F.size(class_counts), n_words
        )
        rejected = (fit["class_distance"] > class_limit) | (
            fit["word_distance"] > fit["word_limit"]
        )
        sort_fields = [
            fit[name].alias(name)
            for name in ("word_distance", "language", "class_distance")
        ]
        return F.struct(rejected.alias("rejected"), *sort_fields)

    fits = F.transform(
        F.transform(
            F.from_json(F.lit(json.dumps(profile_records)), schema), score_profile
        ),
        to_sort_key,
    )
    return F.when(n_words > 0, F.array_min(fits))


def _adjusted_distance_limit(
    base_limit: float, n_bins: Column, n_words: Column
) -> Column:
    """Relax a limit by the divergence expected from sampling noise. All letters of a word count as one sample."""
    return F.sqrt(base_limit**2 + (n_bins - 1) / (8 * math.log(2)) / n_words)
