"""Test models on held-out data, against brute-force results, and for temporal data leakage."""

import json
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from duewatch.catalog import JOBS
from duewatch.defaults import AS_OF, MONTH_START
from duewatch.functions.scoring import DEFAULT_RULE, with_scores
from duewatch.plans.feature_store.sql import LABELLED_FEATURE_HISTORY
from duewatch.plans.models.logistic import Input, fit_logistic
from duewatch.plans.models.missed_payments import MODEL_QUALITY
from duewatch.plans.models.registry import load_scorer
from duewatch.plans.models.segments import SHARE_COLUMNS
from duewatch.sources.store import Store
from duewatch.sources.tables import read_table
from tests.awkward_bank import generate_edge_case_tables
from tests.feeds import FileFeed, split_into_batches
from tests.support import (
    assert_same_rows,
    day,
    query,
    collect_sorted_rows,
    write_tables,
)


def area_under_curve(labels, scores):
    labels = labels.astype(bool)
    ranks = scores.astype(float).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_fit_logistic_recovers_known_weights(spark):
    features_df = spark.range(0, 20_000, numPartitions=4).select(
        (F.randn(1) * 10 + 5).alias("x"), F.lit(3).alias("constant")
    )
    training_df = features_df.withColumn(
        "label", F.rand(99) < 1 / (1 + F.exp(1 - 0.2 * (F.col("x") - 5)))
    )
    model = fit_logistic("test", training_df, [Input("x"), Input("constant")], "label")
    assert [term.weight for term in model.terms] == [pytest.approx(0.2, abs=0.01), 0]
    assert model.intercept == pytest.approx(-1, abs=0.1)


def test_missed_payment_model_outperforms_failure_count_baseline(
    spark, large_sample_dir, tmp_path
):
    scores_df = JOBS["missed_payment_model"](
        spark, large_sample_dir, store_dir=str(tmp_path)
    )
    pdf = scores_df.join(
        JOBS["features_as_of"](spark, large_sample_dir), "customer_id"
    ).toPandas()
    auc = area_under_curve(pdf.missed_payment, pdf.risk_probability)
    assert (
        auc > area_under_curve(pdf.missed_payment, pdf.failed_autodebits_count_7d) + 0.1
    )
    assert pdf.risk_probability.mean() == pytest.approx(
        pdf.missed_payment.mean(), abs=0.05
    )
    assert Store(spark, str(tmp_path)).read(MODEL_QUALITY).first()[
        "auc"
    ] == pytest.approx(auc, abs=0.001)


def test_missed_payment_model_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    for name, time_col in (
        ("bank_transactions", "txn_timestamp"),
        ("customer_features_offline", "feature_timestamp"),
    ):
        tables[name] = [row for row in reversed(tables[name]) if row[time_col] <= AS_OF]
    with_future_df, past_only_df = [
        JOBS["missed_payment_model"](spark, path)
        for path in (awkward_dir, write_tables(tmp_path, **tables))
    ]
    assert collect_sorted_rows(
        with_future_df.drop("missed_payment")
    ) == collect_sorted_rows(past_only_df.drop("missed_payment"))
    assert len(set(collect_sorted_rows(past_only_df, "risk_probability"))) > 5


def test_streaming_scores_outperform_failure_count_baseline(spark, large_sample_dir):
    history_df = read_table(spark, large_sample_dir, "customer_features_offline")
    scores_df = JOBS["stream_model_scoring"](spark, large_sample_dir).join(
        history_df, ["customer_id", "feature_timestamp"]
    )
    pdf = (
        scores_df.select(
            "missed_payment", "risk_probability", "failed_autodebits_count_7d"
        )
        .fillna(0)
        .toPandas()
    )
    baseline_auc = area_under_curve(pdf.missed_payment, pdf.failed_autodebits_count_7d)
    assert (
        area_under_curve(pdf.missed_payment, pdf.risk_probability) > baseline_auc + 0.1
    )


def test_streaming_scores_match_batch_scores_after_restart(
    spark, awkward_dir, tmp_path
):
    feed = FileFeed(tmp_path)
    for batch in split_into_batches(
        awkward_dir, "customer_features_offline", "customer_id", count=2
    ):
        feed.deliver(batch)
        streamed_df = JOBS["stream_model_scoring"](
            spark, awkward_dir, run=feed.run
        ).drop("missed_payment")
    features_sql = "FROM customer_features_offline WHERE feature_timestamp >= '2024-03-01' AND concat(*COLUMNS('_7d')) <> ''"
    model = load_scorer(Store(spark, feed.run.store_dir), "model_scoring")
    batch_df = with_scores(
        spark.createDataFrame(query(awkward_dir, features_sql)).fillna(0), model
    )
    assert_same_rows(streamed_df, batch_df.select(*streamed_df.columns))


def test_factor_contributions_reconstruct_score(spark, awkward_dir):
    for row in JOBS["model_top_factors"](spark, awkward_dir).collect():
        values = [factor["value"] for factor in json.loads(row.top_shap_factors)]
        assert len(values) == 3 and values == sorted(values, key=abs, reverse=True)
        log_odds = row.base_log_odds + sum(values) + row.other_log_odds
        assert row.risk_probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_refitted_weights_match_ridge_solution_and_load_as_scorer(
    spark, awkward_dir, tmp_path
):
    examples = query(awkward_dir, LABELLED_FEATURE_HISTORY).to_pandas()
    design_matrix = np.c_[
        np.ones(len(examples)),
        examples[list(DEFAULT_RULE.features)].astype(float).fillna(0),
    ]
    expected = np.linalg.lstsq(
        np.r_[design_matrix, np.eye(5)[1:]], np.r_[examples.missed_payment, np.zeros(4)]
    )[0]
    weights_df = JOBS["refit_score_weights"](
        spark, awkward_dir, store_dir=str(tmp_path)
    )
    assert dict(collect_sorted_rows(weights_df, "term", "weight")) == pytest.approx(
        dict(zip(("intercept", *DEFAULT_RULE.features), expected, strict=True))
    )
    assert set(collect_sorted_rows(weights_df, "example_count")) == {(len(examples),)}

    scores_df = JOBS["score_customers"](
        spark,
        awkward_dir,
        scorer=load_scorer(Store(spark, str(tmp_path)), "refit-rule"),
    )
    assert dict(collect_sorted_rows(scores_df, "customer_id", "risk_probability"))[
        "c10"
    ] == pytest.approx(expected[0])


def test_outcome_model_outperforms_risk_score_baseline(spark, large_sample_dir):
    predictions_df = JOBS["intervention_outcome_model"](spark, large_sample_dir).dropna(
        subset="recovered"
    )
    pdf = predictions_df.join(
        read_table(spark, large_sample_dir, "interventions"), "intervention_id"
    ).toPandas()
    baseline_auc = area_under_curve(
        pdf.recovered, -pdf.risk_score_at_trigger.astype(float).fillna(0.5)
    )
    assert (
        area_under_curve(pdf.recovered, pdf.recovery_probability) > baseline_auc + 0.03
    )


def test_outcome_model_ignores_outcomes_after_cutoff(spark, tmp_path):
    def predict_recovery(subdir, outcome):
        tables = generate_edge_case_tables()
        tables["interventions"].append(
            {
                "intervention_id": "new",
                "intervention_type": "unseen",
                "triggered_at": AS_OF,
            }
        )
        for row in tables["interventions"]:
            if (row.get("resolved_at") or AS_OF) >= MONTH_START:
                row["outcome"] = outcome
        predictions_df = JOBS["intervention_outcome_model"](
            spark, write_tables(tmp_path / subdir, **tables)
        )
        return dict(
            collect_sorted_rows(
                predictions_df, "intervention_id", "recovery_probability"
            )
        )

    probabilities = predict_recovery("one", "recovered")
    assert probabilities == predict_recovery("other", "defaulted")
    assert "new" in probabilities and all(
        0 < probability < 1 for probability in probabilities.values()
    )


def test_uplift_selects_best_action_despite_selection_bias(spark, tmp_path):
    rand, interventions = random.Random(7).random, []
    for i in range(3000):
        risk = rand()
        paused = rand() < risk
        recovered = rand() < 1 / (1 + math.exp(6 * (risk - 0.5) - paused))
        interventions.append(
            {
                "intervention_id": str(i),
                "risk_score_at_trigger": Decimal(f"{risk:.4f}"),
                "intervention_type": "pause" if paused else "reminder",
                "channel": "sms",
                "outcome": "recovered" if recovered else "defaulted",
                "triggered_at": day(1),
                "resolved_at": day(2),
            }
        )
    unadjusted_rates = {
        action: np.mean(
            [
                row["outcome"] == "recovered"
                for row in interventions
                if row["intervention_type"] == action
            ]
        )
        for action in ("pause", "reminder")
    }
    assert unadjusted_rates["pause"] < unadjusted_rates["reminder"]

    risks = {"at risk": Decimal("0.6"), "safe": Decimal("0.2")}
    scores = [
        {
            "customer_id": customer_id,
            "score_timestamp": day(3),
            "risk_probability": risk,
        }
        for customer_id, risk in risks.items()
    ]
    data_dir = write_tables(
        tmp_path, interventions=interventions, risk_scores=scores, bank_customers=scores
    )
    (recommendation,) = JOBS["intervention_uplift"](spark, data_dir).collect()
    assert (recommendation.customer_id, recommendation.intervention_type) == (
        "at risk",
        "pause",
    )
    assert recommendation.recovery_probability == pytest.approx(0.60, abs=0.05)
    assert recommendation.uplift == pytest.approx(0.12, abs=0.04)


def test_segment_clusters_are_compact_and_non_empty(spark, large_sample_dir):
    pdf = JOBS["customer_behaviour_segments"](spark, large_sample_dir).toPandas()
    points = pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = pdf.groupby("segment")[list(SHARE_COLUMNS)].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(pdf.segment)) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def past_cases(intervention_type, count, recovery_rate):
    common_fields = {
        "triggered_at": day(1),
        "resolved_at": day(2),
        "channel": "sms",
        "risk_score_at_trigger": Decimal("0.6"),
    }
    outcomes = [
        "recovered" if i < count * recovery_rate else "defaulted" for i in range(count)
    ]
    return [
        {
            "intervention_id": f"{intervention_type}-{i}",
            "intervention_type": intervention_type,
            "outcome": outcome,
            **common_fields,
        }
        for i, outcome in enumerate(outcomes)
    ]


@pytest.mark.parametrize(
    "record, best",
    [
        ({"usual": (59_519, 0.3), "rare": (480, 0.95), "tried once": (1, 1)}, "rare"),
        (
            {f"action {n:03}": (20, 0.9 if n == 77 else 0.3) for n in range(120)},
            "action 077",
        ),
        (
            {**{f"action {n}": (40, 0.3) for n in range(130)}, "hashed": (30, 1)},
            "hashed",
        ),
        ({}, None),
    ],
    ids=[
        "a rare action",
        "many equal actions",
        "more actions than levels",
        "no record",
    ],
)
def test_uplift_considers_every_action(spark, tmp_path, record, best):
    interventions = [
        row for action, stats in record.items() for row in past_cases(action, *stats)
    ]
    scores = [
        {
            "customer_id": customer_id,
            "score_timestamp": day(3),
            "risk_probability": Decimal("0.6"),
        }
        for customer_id in "ab"
    ]
    data_dir = write_tables(
        tmp_path, interventions=interventions, risk_scores=scores, bank_customers=scores
    )
    assert collect_sorted_rows(
        JOBS["intervention_uplift"](spark, data_dir), "intervention_type"
    ) == [(best,), (best,)]


def test_training_window_is_configurable(spark, awkward_dir):
    short_row, long_row = (
        JOBS["model_top_factors"](spark, awkward_dir, training_weeks=weeks).first()
        for weeks in (2, 9)
    )
    assert short_row.model_version != long_row.model_version
