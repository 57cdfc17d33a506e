"""Models trained on past outreach to predict recovery probability and recommend the most effective action."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duewatch.defaults import AS_OF, MONTH_START
from duewatch.functions.scoring import WATCH_THRESHOLD
from duewatch.functions.text import ascii_lower
from duewatch.functions.times import instant
from duewatch.operators.joins import skew_join
from duewatch.operators.lineage import cached
from duewatch.plans.feature_store.retrieval import (
    get_features_as_of,
    join_features_point_in_time,
)
from duewatch.plans.feature_store.views import FeatureService
from duewatch.plans.models.logistic import (
    Input,
    LogisticModel,
    fit_logistic,
    hash_bucket,
    build_categorical_inputs,
    build_log_inputs,
)
from duewatch.plans.models.missed_payments import bureau_score
from duewatch.plans.models.registry import save_scorer
from duewatch.plans.outreach.planning import find_at_risk_customers
from duewatch.sources.store import Store
from duewatch.sources.tables import read_table, read_tables

ACTION_COLUMNS = ("intervention_type", "channel")
CASE_INPUTS = (
    Input("excess_risk"),
    Input("bureau_score"),
    Input("on_preferred_channel"),
)
FINANCIAL_STRESS_SERVICE = FeatureService(
    ("weighted_lending_risk_7d", "failed_autodebits_count_7d", "salary_delay_days")
)


def build_labelled_cases(interventions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer attributes and the `recovered` label, which is null unless the outcome is recovered or defaulted."""
    outcome = F.col("outcome")
    return skew_join(
        interventions, _select_customer_attributes(customers), ["customer_id"], "left"
    ).withColumns(
        {
            "channel": ascii_lower("channel"),
            "excess_risk": _excess_risk("risk_score_at_trigger"),
            "on_preferred_channel": _on_preferred_channel(),
            "recovered": F.when(
                outcome.isin("recovered", "defaulted"), outcome == "recovered"
            ),
        }
    )


def filter_closed_before(cases: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the cases whose outcome was known before the cutoff."""
    is_closed = (F.col("triggered_at") < instant(cutoff)) & (
        F.col("resolved_at") < instant(cutoff)
    )
    return cases.filter(is_closed & F.col("recovered").isNotNull())


def select_best_actions(
    candidates: DataFrame, past_cases: DataFrame, model: LogisticModel
) -> DataFrame:
    """Return each candidate's best action by predicted recovery, with its uplift over the historical action mix.

    All historical actions are considered. If there are none, each candidate still gets a row with a null action.
    """
    probability = F.col("recovery_probability")
    return (
        candidates.select(
            "*", F.inline_outer(_build_candidate_actions(past_cases, model))
        )
        .withColumn("on_preferred_channel", _on_preferred_channel())
        .withColumn("recovery_probability", model.probability())
        .groupBy("customer_id", "risk_probability")
        .agg(
            F.max(F.struct(probability, "past_cases", *ACTION_COLUMNS)).alias("best"),
            (F.sum(probability * F.col("past_cases")) / F.sum("past_cases")).alias(
                "usual_recovery_probability"
            ),
        )
        .select(
            "customer_id",
            "risk_probability",
            "best.intervention_type",
            "best.channel",
            "best.recovery_probability",
            "usual_recovery_probability",
            (
                F.col("best.recovery_probability") - F.col("usual_recovery_probability")
            ).alias("uplift"),
            "best.past_cases",
            F.lit(model.version).alias("model_version"),
        )
    )


def _build_candidate_actions(past_cases: DataFrame, model: LogisticModel) -> Column:
    """Return historical actions as an array literal, keeping the most frequent of those that share model weights.

    This bounds the array size by the model's categorical levels, even if the actions are free text.
    """

    def encode_level(column: str) -> Column:
        levels = [
            term.input.level
            for term in model.terms
            if term.input.column == column and term.input.level is not None
        ]
        return F.struct(
            F.when(F.col(column).isin(levels), F.col(column)),
            hash_bucket(F.col(column)),
        )

    action_counts = (
        past_cases.dropna(subset=list(ACTION_COLUMNS)).groupBy(*ACTION_COLUMNS).count()
    )
    most_frequent = F.max(F.struct("count", *ACTION_COLUMNS))
    groups = action_counts.groupBy(*map(encode_level, ACTION_COLUMNS)).agg(
        most_frequent.alias("top"), F.sum("count").alias("n")
    )
    actions = groups.select(
        *[f"top.{name}" for name in ACTION_COLUMNS], F.col("n").alias("past_cases")
    ).orderBy(*ACTION_COLUMNS)
    return F.from_json(
        F.lit(json.dumps([row.asDict() for row in actions.collect()])),
        ArrayType(actions.schema),
    )


def _select_customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "preferred_channel", bureau_score())


def _excess_risk(probability_col: str) -> Column:
    return F.col(probability_col).cast("double") - WATCH_THRESHOLD


def _on_preferred_channel() -> Column:
    return ascii_lower("channel") == ascii_lower("preferred_channel")


def _build_action_inputs(cases: DataFrame) -> list[Input]:
    return [
        model_input
        for column in ACTION_COLUMNS
        for model_input in build_categorical_inputs(cases, column)
    ]


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_cases(
        read_table(spark, data_dir, "interventions"),
        read_table(spark, data_dir, "bank_customers"),
    )


def intervention_outcome_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = MONTH_START,
    store_dir: str | None = None,
) -> DataFrame:
    """Train on interventions closed before `cutoff` and predict recovery for those triggered at or after it."""
    cases = _read_cases(spark, data_dir)
    with cached(filter_closed_before(cases, cutoff)) as closed_cases:
        model = fit_logistic(
            "recovery",
            closed_cases,
            [*CASE_INPUTS, *_build_action_inputs(closed_cases)],
            "recovered",
        )
    save_scorer(Store(spark, store_dir), model.name, model)
    holdout_cases = cases.filter(F.col("triggered_at") >= instant(cutoff))
    return holdout_cases.select(
        "intervention_id",
        "recovered",
        model.probability().alias("recovery_probability"),
    )


def intervention_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Recommend the intervention type and channel that maximize each at-risk customer's recovery probability.

    Past actions weren't randomly assigned, so the model controls for the risk score, customer attributes and
    point-in-time financial stress features, and includes action-by-risk interaction terms. Unobserved
    confounders can still bias it, so validate a new policy with a trial.
    """
    customers, scores = read_tables(spark, data_dir, "bank_customers", "risk_scores")
    history = read_table(spark, data_dir, "customer_features_offline")
    at_risk = find_at_risk_customers(
        _select_customer_attributes(customers), scores, as_of
    ).withColumn("excess_risk", _excess_risk("risk_probability"))
    candidates = get_features_as_of(at_risk, history, FINANCIAL_STRESS_SERVICE, as_of)
    closed_cases = filter_closed_before(_read_cases(spark, data_dir), as_of)
    with cached(
        join_features_point_in_time(
            closed_cases, "triggered_at", history, FINANCIAL_STRESS_SERVICE
        )
    ) as past_cases:
        action_inputs = _build_action_inputs(past_cases)
        risk_interactions = [
            replace(action_input, times="excess_risk") for action_input in action_inputs
        ]
        inputs = [
            *CASE_INPUTS,
            *build_log_inputs(*FINANCIAL_STRESS_SERVICE.features),
            *action_inputs,
            *risk_interactions,
        ]
        model = fit_logistic("uplift", past_cases, inputs, "recovered")
        save_scorer(Store(spark, store_dir), model.name, model)
        return select_best_actions(candidates, past_cases, model)
