"""Early-warning lead times, and outreach effectiveness compared with uncontacted controls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.numbers import floor_div
from duewatch.functions.scoring import STABLE
from duewatch.functions.text import or_unknown
from duewatch.functions.times import to_micros, add_duration, week_start
from duewatch.operators.joins import asof_join
from duewatch.operators.lineage import checkpoint_if_large
from duewatch.operators.unions import union_all
from duewatch.plans.accounts.payments import missed_payments
from duewatch.plans.scoring.tiers import tiered, with_previous_tier
from duewatch.sources.tables import read_tables

QUIET_PERIOD = timedelta(days=30)


def find_missed_payment_onsets(
    transactions: DataFrame, quiet: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Return the timestamps (`missed_at`) at which a customer missed a payment after missing none within `quiet`.

    Only the first missed payment in a time bucket of length `quiet` can be an onset, so the data is
    pre-aggregated to one row per customer and bucket.
    """
    bucket = floor_div(F.unix_micros("txn_timestamp"), to_micros(quiet))
    grouped = missed_payments(transactions).groupBy("customer_id", bucket)
    buckets = grouped.agg(
        F.min("txn_timestamp").alias("missed_at"), F.max("txn_timestamp").alias("last")
    )
    previous_missed_at = F.lag("last").over(
        Window.partitionBy("customer_id").orderBy("missed_at")
    )
    is_onset = previous_missed_at.isNull() | (
        previous_missed_at < add_duration("missed_at", -quiet)
    )
    return (
        buckets.withColumn("is_onset", is_onset)
        .filter("is_onset")
        .select("customer_id", "missed_at")
    )


def compute_lead_times(
    onsets: DataFrame, scores: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Return each onset's prior tier, the lead time since it rose above stable, and the first contact in between."""
    tiers = with_previous_tier(
        tiered(scores).drop("risk_probability"), "score_timestamp", F.lit(None)
    )
    tier_changes = checkpoint_if_large(
        tiers.filter(~F.col("risk_tier").eqNullSafe(F.col("previous_tier"))),
        "tier-changes",
    )
    was_stable = F.coalesce("previous_tier", F.lit(STABLE)) == STABLE
    asof_columns = {
        "tier_before": F.col("risk_tier"),
        "warned_at": F.when(was_stable, F.col("score_timestamp")),
    }
    lookup_time = F.unix_micros("missed_at") - 1
    with_warnings = asof_join(
        onsets,
        tier_changes,
        ["customer_id"],
        lookup_time,
        F.unix_micros("score_timestamp"),
        asof_columns,
    )
    with_warnings = with_warnings.withColumn(
        "warned_at", F.when(F.col("tier_before") != STABLE, F.col("warned_at"))
    )

    # Negate the timestamps for a forward as-of join, which matches the first contact at or after the warning.
    negated_times = (-F.unix_micros("warned_at"), -F.unix_micros("triggered_at"))
    contact_time = F.col("contact")
    with_contacts = asof_join(
        checkpoint_if_large(with_warnings, "warnings"),
        interventions,
        ["customer_id"],
        *negated_times,
        {"contact": F.col("triggered_at")},
    )
    lead_micros = F.unix_micros("missed_at") - F.unix_micros("warned_at")
    return with_contacts.select(
        *with_warnings.columns,
        (lead_micros / to_micros(timedelta(hours=1))).alias("lead_hours"),
        F.when(contact_time < F.col("missed_at"), contact_time).alias("contacted_at"),
    )


def build_weekly_cases(
    scores: DataFrame, interventions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one case per customer and week (`monday`), excluding weeks with an incomplete outcome window.

    Each case has the previous week's risk `band`, the week's first `intervention_type` (or null), and whether
    a payment was `missed` in the following two weeks.
    """
    score = F.struct(
        "score_timestamp", F.floor(F.col("risk_probability") * 10).alias("band")
    )
    prior_week_scores = scores.dropna(subset="risk_probability").select(
        "customer_id",
        F.date_add(week_start("score_timestamp"), 7).alias("monday"),
        score.alias("score"),
    )
    contact = F.struct(
        "triggered_at", "intervention_id", or_unknown("intervention_type")
    )
    contacts = interventions.select(
        "customer_id",
        week_start("triggered_at").alias("monday"),
        contact.alias("contact"),
    )
    case_weeks = F.explode(
        F.array(*[F.date_sub(week_start("txn_timestamp"), days) for days in (7, 14)])
    )
    missed_labels = missed_payments(transactions).select(
        "customer_id", case_weeks.alias("monday"), F.lit(1).alias("missed")
    )
    last_labelled_week = transactions.agg(
        F.date_sub(week_start(F.max("txn_timestamp")), 21)
    ).scalar()
    return (
        union_all(prior_week_scores, contacts, missed_labels)
        .groupBy("customer_id", "monday")
        .agg(
            F.max("score")["band"].alias("band"),
            F.min("contact")["intervention_type"].alias("intervention_type"),
            (F.count("missed") > 0).alias("missed"),
        )
        .filter(F.col("band").isNotNull() & (F.col("monday") <= last_labelled_week))
    )


def compare_with_controls(cases: DataFrame) -> DataFrame:
    """Compare each intervention type's missed-payment rate with uncontacted controls matched on week and risk band."""
    group_size = F.col("size")
    control_rate = F.col("rate")
    groups = cases.groupBy("monday", "band", "intervention_type").agg(
        F.count("*").alias("size"), F.count_if("missed").alias("missed")
    )
    control_rate_agg = F.max(
        F.when(F.isnull("intervention_type"), F.col("missed") / group_size)
    )
    matched_count = F.sum(F.when(control_rate.isNotNull(), group_size).otherwise(0))
    return (
        groups.withColumn(
            "rate", control_rate_agg.over(Window.partitionBy("monday", "band"))
        )
        .dropna(subset="intervention_type")
        .groupBy("intervention_type")
        .agg(
            F.sum(group_size).alias("case_count"),
            matched_count.alias("matched_count"),
            F.try_divide(
                F.sum(F.when(control_rate.isNotNull(), F.col("missed"))), matched_count
            ).alias("missed_rate"),
            F.try_divide(F.sum(control_rate * group_size), matched_count).alias(
                "control_rate"
            ),
        )
        .withColumn("risk_ratio", F.try_divide("missed_rate", "control_rate"))
    )


def early_warning_lead_time(
    spark: SparkSession, data_dir: str, *, quiet: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Report how long the customer was flagged before each missed-payment onset, and whether outreach preceded it."""
    transactions, *history = read_tables(
        spark, data_dir, "bank_transactions", "risk_scores", "interventions"
    )
    return compute_lead_times(find_missed_payment_onsets(transactions, quiet), *history)


def outreach_vs_uncontacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subsequent missed-payment rates of contacted and uncontacted customers in the same risk band."""
    tables = read_tables(
        spark, data_dir, "risk_scores", "interventions", "bank_transactions"
    )
    return compare_with_controls(build_weekly_cases(*tables))
