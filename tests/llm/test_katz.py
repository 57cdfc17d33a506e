import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from duewatch.llm import sql
from duewatch.llm.buckets import FAN_OUT_CONF
from duewatch.llm.katz import KatzModel, fit_katz, katz_scores
from duewatch.llm.ngram_shard import good_turing_discounts
from duewatch.llm.queries import language_model_scores
from duewatch.llm.vocabulary import unigram_scores
from duewatch.session import settings
from tests.llm.support import query_corpus, documents
from tests.support import assert_same_rows, collect_sorted_rows


def ngrams(text, order):
    tokens = [b""] * (order - 1) + (text or "").encode().lower().split() + [b""]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts, order):
    """Return a function that computes P(token | context) directly from the definition of Katz backoff."""
    next_token_counts = defaultdict(Counter)
    discounts = {}
    for size in range(1, order + 1):
        counts = Counter(gram for text in texts for gram in ngrams(text, size))
        discounts[size - 1] = good_turing_discounts(Counter(counts.values()))
        for gram, count in counts.items():
            next_token_counts[gram[:-1]][gram[-1]] = count

    @cache
    def discounted_probs(context):
        discounted_counts = {
            token: count - discounts[len(context)][min(count, 6)]
            for token, count in next_token_counts[context].items()
        }
        total = next_token_counts[context].total()
        total += sum(discounted_counts.values()) == total
        return {token: count / total for token, count in discounted_counts.items()}

    @cache
    def backoff_weight(context):
        return (1 - sum(discounted_probs(context).values())) / (
            1
            - sum(
                probability(context[1:], token) for token in discounted_probs(context)
            )
        )

    def probability(context, token):
        if token in discounted_probs(context):
            return discounted_probs(context)[token]
        return (
            backoff_weight(context) * probability(context[1:], token)
            if context
            else 1 - sum(discounted_probs(()).values())
        )

    return probability


def generate_markov_text(seed, n_words):
    """Generate Zipf-distributed words, about half of which are determined by the previous word."""
    rng, words = random.Random(seed), [1]
    while len(words) < n_words:
        words.append(
            words[-1] * 7 % 40 + 1
            if rng.random() < 0.5
            else int(rng.paretovariate(0.45))
        )
    return " ".join(f"W{word}" if rng.random() < 0.1 else f"w{word}" for word in words)


def test_good_turing_discounts():
    counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = good_turing_discounts(counts)
    assert (
        discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
        and discounts[6] == 0
    )
    assert sum(discounts[count] * n for count, n in counts.items()) == pytest.approx(
        counts[1]
    )
    assert (
        not good_turing_discounts({}).any() and not good_turing_discounts({1: 5}).any()
    )


@pytest.mark.parametrize(
    "order, head_words, shard_tokens", [(2, 10**6, 10**6), (3, 25, 300), (4, 0, 3000)]
)
def test_scores_match_reference_and_probabilities_sum_to_one(
    spark, tmp_path, order, head_words, shard_tokens
):
    training = [
        *[generate_markov_text(seed, 60) for seed in range(100)],
        generate_markov_text(0, 60),
        "again and " * 1500,
        None,
        "",
        "É",
    ]
    vocabulary = sorted(
        {word for text in training for word in (text or "").replace("W", "w").split()}
    )
    texts = [
        *training,
        *[generate_markov_text(seed, 40) for seed in range(200, 230)],
        generate_markov_text(999, 30_000),
        "é never seen",
        " \t",
    ]
    with settings(spark, {FAN_OUT_CONF: "8"}):
        fit_katz(
            documents(spark, [*enumerate(training), (None, "no id")]),
            f"{tmp_path}/m",
            order,
            shard_tokens,
            head_words,
        )
        model = KatzModel.load(spark, f"{tmp_path}/m")
        docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
        scores = dict(collect_sorted_rows(katz_scores(docs, model)))

    probability = build_reference_model(training, order)
    expected = {
        n: sum(math.log10(probability(g[:-1], g[-1])) for g in ngrams(text, order))
        for n, text in enumerate(texts)
    }
    assert model.layout.given_up[:, 1].all() and scores == pytest.approx(
        expected | {0: 2 * expected[0]}, rel=1e-9
    )
    for gram in ngrams(f"{training[0][:30]} again and unseen", order):
        tokens = [word.encode() for word in (*vocabulary, "", "unseen")]
        assert sum(probability(gram[:-1], token) for token in tokens) == pytest.approx(
            1, abs=1e-12
        )

    known_counts = dict(
        collect_sorted_rows(
            unigram_scores(docs, model.table("tokens"), model.layout.head),
            "doc_id",
            "n_known",
        )
    )
    assert known_counts[len(texts) - 2] == 1 and known_counts[1] == 61


def test_handles_empty_input(spark, tmp_path):
    model = fit_katz(documents(spark, []), f"{tmp_path}/model")
    assert collect_sorted_rows(
        katz_scores(documents(spark, [(1, "any words")]), model)
    ) == [(1, 0.0)]
    assert katz_scores(documents(spark, []), model).isEmpty()


def test_model_outperforms_baseline_on_held_out_text(spark, tmp_path):
    model = fit_katz(
        documents(
            spark, [(seed, generate_markov_text(seed, 200)) for seed in range(200)]
        ),
        f"{tmp_path}/model",
    )
    held_out = documents(spark, [(1, generate_markov_text(1000, 2000))])
    baseline = (
        unigram_scores(held_out, model.table("tokens"), model.layout.head)
        .first()
        .base_score
    )
    assert katz_scores(held_out, model).first().score > 0.85 * baseline


def test_baseline_matches_sql(spark, sample_dir):
    result = language_model_scores(spark, sample_dir)
    held_out = [
        doc_id
        for (doc_id,) in collect_sorted_rows(result, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    assert_same_rows(
        result.drop("score", "perplexity"),
        query_corpus(sample_dir, sql.UNIGRAM_BASELINE, held_out=held_out),
    )
