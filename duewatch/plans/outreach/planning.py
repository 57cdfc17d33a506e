"""Outreach planning: tier escalation triggers, regional worklists and coverage gaps."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF
from duewatch.functions.scoring import (
    CRITICAL,
    STABLE,
    WATCH_THRESHOLD,
    is_tier_escalation,
)
from duewatch.functions.text import or_unknown, stable_id
from duewatch.functions.times import instant, add_duration
from duewatch.operators.joins import asof_join, skew_join
from duewatch.operators.lineage import checkpoint_if_large
from duewatch.operators.ranks import top_k_per_key
from duewatch.plans.scoring.portfolio import get_latest_probabilities
from duewatch.plans.scoring.tiers import tiered, with_previous_tier
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_tables

DEFAULT_CHANNEL = "app"
WORKLIST_SIZE = 100

# A critical score is covered by a contact in the week before it or the three days after it.
COVERAGE_LOOKBACK = timedelta(days=7)
COVERAGE_LOOKAHEAD = timedelta(days=3)

RAISED_INTERVENTIONS = Table("raised_interventions", key=("intervention_id",))


def build_intervention_records(
    escalations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one intervention per tier escalation. IDs derive from customer and timestamp, so reruns are idempotent."""
    channels = customers.select("customer_id", "preferred_channel")
    return skew_join(escalations, channels, ["customer_id"], "left").select(
        "customer_id",
        F.col("score_timestamp").alias("triggered_at"),
        stable_id(F.col("customer_id"), F.unix_micros("score_timestamp")).alias(
            "intervention_id"
        ),
        "previous_tier",
        "risk_tier",
        F.col("risk_probability").cast("decimal(5,4)").alias("risk_score_at_trigger"),
        _channel(),
        F.lit("sent").alias("status"),
    )


def find_at_risk_customers(
    customers: DataFrame, scores: DataFrame, as_of: datetime
) -> DataFrame:
    """Return customers whose latest risk probability at `as_of` is at least the watch threshold, with that score."""
    latest_scores = get_latest_probabilities(
        scores.filter(F.col("score_timestamp") <= instant(as_of))
    )
    return customers.join(
        latest_scores.filter(
            F.col("risk_probability") >= F.lit(Decimal(str(WATCH_THRESHOLD)))
        ),
        "customer_id",
    )


def open_cases(interventions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the IDs of customers with a triggered but unresolved intervention at `as_of`."""
    is_unresolved = F.col("resolved_at").isNull() | (
        F.col("resolved_at") > instant(as_of)
    )
    return (
        interventions.filter((F.col("triggered_at") <= instant(as_of)) & is_unresolved)
        .select("customer_id")
        .distinct()
    )


def build_worklist(
    customers: DataFrame,
    scores: DataFrame,
    interventions: DataFrame,
    as_of: datetime,
    size: int,
) -> DataFrame:
    """Return each region's `size` highest-risk customers without an open case, breaking ties by most recent score."""
    candidates = (
        find_at_risk_customers(customers, scores, as_of)
        .join(open_cases(interventions, as_of), "customer_id", "left_anti")
        .select(
            or_unknown("region"),
            "customer_id",
            "risk_probability",
            "score_timestamp",
            _channel(),
        )
    )
    sort_order = [F.desc("risk_probability"), F.desc("score_timestamp"), "customer_id"]
    return top_k_per_key(candidates, ["region"], sort_order, size, "list_rank").select(
        "region",
        "list_rank",
        "customer_id",
        "risk_probability",
        "score_timestamp",
        "channel",
    )


def filter_delivered_interventions(interventions: DataFrame) -> DataFrame:
    """Return interventions presumed delivered: those with a customer and trigger time that aren't marked failed."""
    return interventions.dropna(subset=["customer_id", "triggered_at"]).filter(
        ~F.col("status").eqNullSafe("failed")
    )


def find_uncovered_scores(scores: DataFrame, interventions: DataFrame) -> DataFrame:
    """Return critical scores with no contact in their coverage window, checking the latest contact up to its end."""
    critical_scores = scores.filter(F.col("risk_tier") == CRITICAL).select(
        "customer_id", "score_timestamp", "risk_probability"
    )
    contacts = filter_delivered_interventions(interventions)
    contact_time = F.col("triggered_at")
    last_contact = F.col("last_contact_at")
    coverage_end = add_duration("score_timestamp", COVERAGE_LOOKAHEAD)
    joined = asof_join(
        critical_scores,
        contacts,
        ["customer_id"],
        coverage_end,
        contact_time,
        {"last_contact_at": contact_time},
    )
    return joined.filter(
        last_contact.isNull()
        | (last_contact < add_duration("score_timestamp", -COVERAGE_LOOKBACK))
    )


def _channel() -> Column:
    return F.coalesce("preferred_channel", F.lit(DEFAULT_CHANNEL)).alias("channel")


def intervention_triggers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert an intervention record for each risk tier escalation, skipping records that already exist."""
    scores, customers = read_tables(spark, data_dir, "risk_scores", "bank_customers")
    escalations = with_previous_tier(
        tiered(scores), "score_timestamp", F.lit(STABLE)
    ).filter(is_tier_escalation())
    store = Store(spark, store_dir)
    with store.transaction() as tx:
        tx.insert_missing(
            RAISED_INTERVENTIONS,
            build_intervention_records(
                checkpoint_if_large(escalations, "rises"), customers
            ),
        )
    return store.read(RAISED_INTERVENTIONS)


def outreach_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    size: int = WORKLIST_SIZE,
) -> DataFrame:
    """List each region's highest-risk customers who have no open intervention."""
    return build_worklist(
        *read_tables(spark, data_dir, "bank_customers", "risk_scores", "interventions"),
        as_of,
        size,
    )


def missed_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find critical scores with no outreach in their coverage window."""
    return find_uncovered_scores(
        *read_tables(spark, data_dir, "risk_scores", "interventions")
    )
