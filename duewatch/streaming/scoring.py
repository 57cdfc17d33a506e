"""Streaming scoring: risk tier alerts from transactions, and model inference on feature vectors."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.defaults import MONTH_START
from duewatch.functions.scoring import (
    DEFAULT_RULE,
    SCORE_COLUMNS,
    STABLE,
    Scorer,
    is_tier_escalation,
    with_scores,
)
from duewatch.functions.times import as_utc, instant
from duewatch.operators.joins import filter_by_keys
from duewatch.operators.latest import earliest_per_key, latest_per_key
from duewatch.operators.lineage import cached
from duewatch.operators.unions import union_all
from duewatch.plans.accounts.payments import LABEL_PERIOD, with_missed_payment
from duewatch.plans.feature_store.views import HISTORY_KEY, TRANSACTION_VIEW
from duewatch.plans.features import rolling
from duewatch.plans.features.nightly import salary_delay_days
from duewatch.plans.models.missed_payments import fit_vector_model
from duewatch.plans.models.registry import has_scorer, load_scorer, save_scorer
from duewatch.plans.scoring.tiers import with_previous_tier
from duewatch.plans.transactions.enrichment import with_merchant_risk
from duewatch.plans.transactions.messages import FEATURE_FIELDS, TYPED_FIELDS
from duewatch.sources.store import Table, Transaction
from duewatch.streaming.features import load_lookup_snapshot
from duewatch.streaming.ledger import INSTANT, Ledger, get_start_times, rows_since
from duewatch.streaming.runner import Run, StreamJob

ALERT_LEDGER = Table(
    "alert_contributions", time="timestamp_ms", weekly=True, sorted_by="customer_id"
)
CURRENT_TIERS = Table("current_tiers", key=("customer_id",), sorted_by="customer_id")

# De-escalations are stored too, because they are needed to find the tier before a correction. Only escalations alert.
TIER_CHANGES = Table(
    "tier_changes",
    key=("customer_id", "timestamp_ms"),
    view=lambda df: df.filter(~F.col("withdrawn")),
    time="timestamp_ms",
    weekly=True,
    sorted_by="customer_id",
)
ALERTS = replace(
    TIER_CHANGES,
    view=lambda df: df.filter(~F.col("withdrawn") & is_tier_escalation()).drop(
        "withdrawn"
    ),
)

MODEL_SCORES = Table("model_score_history", time="feature_timestamp", weekly=True)


def update_alerts(
    tx: Transaction, enriched: DataFrame, customers: DataFrame, scorer: Scorer
) -> DataFrame:
    """Rescore each customer from their earliest transaction in the batch and retract invalidated tier changes."""
    appended = tx.append(ALERT_LEDGER, rolling.contributions(enriched))
    ledger = Ledger(tx, ALERT_LEDGER, appended)
    start_times = get_start_times(appended)
    salary_days = filter_by_keys(
        customers.select("customer_id", "expected_salary_day"),
        appended.select("customer_id"),
    )
    start_states = start_times.join(salary_days, "customer_id", "left")

    is_first_batch = not tx.has(TIER_CHANGES)
    if is_first_batch:
        start_states = start_states.withColumn("opening_tier", F.lit(STABLE))
    else:
        stale_changes = rows_since(tx, TIER_CHANGES, start_times).drop("start_ms")
        start_states = with_initial_tier(
            start_states,
            stale_changes,
            tx.lookup(CURRENT_TIERS, appended.select("customer_id")),
        )

    with cached(start_states), cached(
        _compute_scores(ledger.sums_since(start_states), scorer), now=True
    ) as scores:
        changes = _detect_tier_changes(scores)
        if not is_first_batch:
            retractions = stale_changes.withColumn("withdrawn", F.lit(True))
            changes = earliest_per_key(
                union_all(changes, retractions), INSTANT, ["withdrawn"]
            )
        upserted = tx.upsert(TIER_CHANGES, changes)
        tx.upsert(
            CURRENT_TIERS, _get_latest_tiers(start_states, TIER_CHANGES.view(upserted))
        )
    return ALERTS.view(upserted)


def with_initial_tier(
    start_states: DataFrame, stale_changes: DataFrame, current_tiers: DataFrame
) -> DataFrame:
    """Add the tier just before `start_ms`: the next stored change's `previous_tier`, or else the current tier."""
    previous_tiers = stale_changes.groupBy("customer_id").agg(
        F.min_by("previous_tier", "timestamp_ms").alias("previous_tier")
    )
    joined = start_states.join(previous_tiers, "customer_id", "left").join(
        current_tiers, "customer_id", "left"
    )
    return joined.select(
        *start_states.columns,
        F.coalesce("previous_tier", "risk_tier", F.lit(STABLE)).alias("opening_tier"),
    )


def _compute_scores(rolling_sums: DataFrame, scorer: Scorer) -> DataFrame:
    arrivals = rolling_sums.filter(~F.col("is_expiry"))
    salary_delay = salary_delay_days(F.timestamp_millis("timestamp_ms")).alias(
        "salary_delay_days"
    )
    features = arrivals.select(
        *INSTANT, "opening_tier", *rolling.feature_columns(), salary_delay
    )
    return with_scores(features, scorer).select(
        *INSTANT, "opening_tier", "risk_probability", "risk_tier"
    )


def _detect_tier_changes(scores: DataFrame) -> DataFrame:
    return (
        with_previous_tier(scores, "timestamp_ms", F.col("opening_tier"))
        .filter(F.col("risk_tier") != F.col("previous_tier"))
        .select(
            *INSTANT,
            "risk_probability",
            "risk_tier",
            "previous_tier",
            F.lit(False).alias("withdrawn"),
        )
    )


def _get_latest_tiers(start_states: DataFrame, changes: DataFrame) -> DataFrame:
    initial_tiers = start_states.select(
        "customer_id", F.col("opening_tier").alias("risk_tier")
    )
    tiers = union_all(initial_tiers, changes.select(*INSTANT, "risk_tier"))
    return latest_per_key(tiers, ["customer_id"], ["timestamp_ms"]).drop("timestamp_ms")


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    lookup: str | None = None,
    scorer: Scorer = DEFAULT_RULE,
) -> DataFrame:
    """Score customers from the transaction stream and alert on tier escalations, correcting alerts for late data.

    The `scorer` may read the seven rolling features and `salary_delay_days`.
    """
    job = StreamJob(spark, data_dir, "risk_alerts", run)
    merchant_risk = load_lookup_snapshot(job, lookup)

    def process_batch(tx: Transaction, batch: DataFrame) -> DataFrame:
        return update_alerts(
            tx,
            with_merchant_risk(batch, merchant_risk),
            job.table("bank_customers"),
            scorer,
        )

    job.each_batch(
        job.source("bank_transactions").select(*FEATURE_FIELDS, *TYPED_FIELDS),
        process_batch,
    )
    return job.store.read(ALERTS)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    serve_from: datetime = MONTH_START,
) -> DataFrame:
    """Score the feature vector stream with a trained missed-payment model. Results match batch scoring.

    The first run trains on the vectors whose labels were known by `serve_from`; a restart reloads that model.
    Returns the logged scores joined with their ground-truth labels.
    """
    job = StreamJob(spark, data_dir, "model_scoring", run)
    transactions = job.table("bank_transactions")
    if not has_scorer(job.store, job.name):
        history = job.table("customer_features_offline")
        save_scorer(
            job.store,
            job.name,
            fit_vector_model(history, transactions, as_utc(serve_from) - LABEL_PERIOD),
        )
    model = load_scorer(job.store, job.name)

    should_score = TRANSACTION_VIEW.has_values() & (
        F.col("feature_timestamp") >= instant(serve_from)
    )
    scores = with_scores(
        job.source("customer_features_offline").filter(should_score), model
    )
    score_log = scores.select(
        *HISTORY_KEY, *SCORE_COLUMNS, F.lit(model.version).alias("model_version")
    )
    job.each_batch(score_log, lambda tx, batch: tx.append(MODEL_SCORES, batch))
    labelled = with_missed_payment(
        job.store.read(MODEL_SCORES), "feature_timestamp", transactions
    )
    return labelled.select(*HISTORY_KEY, "missed_payment", *SCORE_COLUMNS)
