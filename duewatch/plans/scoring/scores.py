"""Batch scoring of customer tables and feature histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF
from duewatch.functions.scoring import (
    DEFAULT_RULE,
    SCORE_COLUMNS,
    Scorer,
    top_factors,
    with_scores,
)
from duewatch.functions.times import instant
from duewatch.plans.feature_store.retrieval import (
    to_keys_df,
    get_features_at_history_times,
    get_online_features,
    get_serving_features,
)
from duewatch.plans.feature_store.views import (
    RISK_MODEL_SERVICE,
    SCORING_SERVICE,
    FeatureService,
)
from duewatch.plans.features.nightly import salary_delay_days
from duewatch.plans.features.rolling import compute_vectors_as_of
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.sources.store import Snapshot, Store, Table
from duewatch.sources.tables import read_table

SCORE_HISTORY = Table("score_history", key=("customer_id", "score_timestamp"))


def build_feature_service(scorer: Scorer, *extra_features: str) -> FeatureService:
    """Build a service with only `extra_features` and the scorer's features, to avoid shuffling unused columns."""
    return FeatureService(tuple(dict.fromkeys([*extra_features, *scorer.features])))


def build_score_log_rows(
    features: DataFrame, scorer: Scorer = DEFAULT_RULE
) -> DataFrame:
    """Score feature rows and add the top factors, as names and as JSON with values. Requires `score_timestamp`."""
    return explain_scores(with_scores(features, scorer), scorer)


def explain_scores(
    scored: DataFrame, scorer: Scorer, *extra_columns: Column | str
) -> DataFrame:
    """Build the `build_score_log_rows` output from already scored rows, with `extra_columns` appended."""
    return scored.withColumn("factors", top_factors(scorer.contributions())).select(
        "customer_id",
        "score_timestamp",
        *SCORE_COLUMNS,
        F.array_join("factors.feature", ",").alias("top_factors"),
        F.lit(scorer.version).alias("model_version"),
        F.to_json("factors").alias("factor_contributions"),
        *extra_columns,
    )


def score_keys(
    keys: DataFrame | Sequence[str], snapshot: Snapshot, scorer: Scorer = DEFAULT_RULE
) -> DataFrame:
    """Return scores and all features for a list or DataFrame of customer keys, using only the online tables."""
    features = get_online_features(
        to_keys_df(snapshot.spark, keys), snapshot, RISK_MODEL_SERVICE
    )
    return with_scores(features, scorer).select(
        "customer_id", *SCORE_COLUMNS, *RISK_MODEL_SERVICE.features
    )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: str | None = None,
    keys: Sequence[str] = (),
    store_dir: str | None = None,
    scorer: Scorer = DEFAULT_RULE,
) -> DataFrame:
    """Score customers on their latest stored features, returning probability, credit score, tier and features used.

    `customers` overrides the customer table location, and `keys` lists specific customers to score instead. Features
    are read from the online tables at `store_dir` if given, otherwise directly from the offline history.
    """
    entities = (
        to_keys_df(spark, keys)
        if keys
        else read_table(spark, data_dir, "bank_customers", customers)
    )
    service = build_feature_service(scorer, *SCORING_SERVICE.features)
    features = get_serving_features(
        spark, data_dir, entities.select("customer_id"), service, store_dir
    )
    return with_scores(features, scorer).select(
        "customer_id", *SCORE_COLUMNS, *SCORING_SERVICE.features
    )


def risk_scores_from_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    scorer: Scorer = DEFAULT_RULE,
) -> DataFrame:
    """Compute risk scores at `as_of` directly from transactions and customers, bypassing the feature store.

    The `scorer` may read the seven rolling features and `salary_delay_days`.
    """
    customers = read_table(spark, data_dir, "bank_customers")
    salary_delays = customers.select(
        "customer_id", salary_delay_days(instant(as_of)).alias("salary_delay_days")
    )
    features = compute_vectors_as_of(
        salary_delays, read_enriched(spark, data_dir), as_of
    )
    return with_scores(features, scorer).select("customer_id", *SCORE_COLUMNS)


def score_history_with_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scorer: Scorer = DEFAULT_RULE,
) -> DataFrame:
    """Rescore the full feature history and upsert each score with its top factors and model version."""
    history = read_table(spark, data_dir, "customer_features_offline")
    features = get_features_at_history_times(
        history, "score_timestamp", build_feature_service(scorer)
    )
    with Store(spark, store_dir).transaction() as tx:
        scores = tx.upsert(SCORE_HISTORY, build_score_log_rows(features, scorer))
    return scores.drop("factor_contributions")
