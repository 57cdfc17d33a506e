"""Outcome reports for past outreach."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.behaviour import is_failed_autodebit, is_lending
from duewatch.functions.numbers import floor_div, zero_if_null
from duewatch.functions.text import or_unknown
from duewatch.functions.times import WEEK, to_micros
from duewatch.operators.joins import skew_join
from duewatch.operators.lineage import checkpoint_if_large
from duewatch.operators.ranks import value_at_rank, with_ranks
from duewatch.operators.scan import prefix_scan, total
from duewatch.operators.unions import union_all
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.sources.tables import read_table

ACTION_COLUMNS = ["intervention_type", "channel"]


def build_outcome_report(interventions: DataFrame) -> DataFrame:
    """Compute outcome counts and the exact median time to resolution per intervention type and channel."""
    duration = F.unix_micros("resolved_at") - F.unix_micros("triggered_at")
    cases = interventions.select(
        *map(or_unknown, ACTION_COLUMNS), "outcome", duration.alias("duration")
    )
    outcome = F.col("outcome")
    counts = cases.groupBy(*ACTION_COLUMNS).agg(
        F.count("*").alias("intervention_count"),
        F.count_if(outcome.isNull()).alias("open_count"),
        F.count_if(outcome == "recovered").alias("recovered_count"),
        F.count_if(outcome == "defaulted").alias("defaulted_count"),
        F.try_divide(F.count_if(outcome == "recovered"), F.count(outcome)).alias(
            "recovery_rate"
        ),
    )
    lower, upper = (
        value_at_rank("duration", floor_div(F.col("rank_count") + offset, 2))
        for offset in (1, 2)
    )
    medians = (
        with_ranks(
            cases.drop("outcome").filter(F.col("duration") >= 0),
            ACTION_COLUMNS,
            "duration",
            F.lit(1),
        )
        .groupBy(*ACTION_COLUMNS)
        .agg(
            ((lower + upper) / (2 * to_micros(timedelta(hours=1)))).alias(
                "median_hours"
            )
        )
    )
    return counts.join(medians, ACTION_COLUMNS, "left")


def count_signals_before_after(
    interventions: DataFrame, enriched: DataFrame, period: timedelta = WEEK
) -> DataFrame:
    """Count transactions, failed auto-debits and lending payments in the `period` before and after each intervention.

    Counts are differences of the customer's running totals at three window boundaries, which avoids join fan-out
    when interventions overlap. Only the customer's time buckets that contain a boundary are sorted.
    """
    contacts = interventions.dropna(subset=["customer_id", "triggered_at"])
    boundaries = contacts.withColumn("mark", F.explode(F.lit([-1, 0, 1]))).select(
        "intervention_id",
        "customer_id",
        "mark",
        (
            F.unix_micros("triggered_at")
            + F.col("mark").cast("long") * to_micros(period)
        ).alias("time"),
    )
    signals = {
        "txn_count": F.lit(1),
        "failed": is_failed_autodebit().cast("int"),
        "lending": is_lending().cast("int"),
    }
    events = enriched.withColumns(signals).select(
        "customer_id", F.unix_micros("txn_timestamp").alias("time"), *signals
    )
    bucket = floor_div(F.col("time"), to_micros(period))
    required_buckets = checkpoint_if_large(
        boundaries.select("customer_id", bucket.alias("period")).distinct(),
        "contact-periods",
    )
    events = skew_join(
        events.withColumn("period", bucket),
        required_buckets,
        ["customer_id", "period"],
        "left_semi",
    )
    running_totals = prefix_scan(
        union_all(boundaries, events),
        ["customer_id"],
        ["time"],
        {name: total(F.col(name)) for name in signals},
    )

    def running_total_at(name: str, boundary: int) -> Column:
        return zero_if_null(F.max(F.when(F.col("mark") == boundary, F.col(name))))

    counts = []
    for name in signals:
        counts.append(
            (running_total_at(name, 0) - running_total_at(name, -1)).alias(
                f"{name}_before"
            )
        )
        counts.append(
            (running_total_at(name, 1) - running_total_at(name, 0)).alias(
                f"{name}_after"
            )
        )
    return (
        running_totals.filter(F.col("mark").isNotNull())
        .groupBy("intervention_id", "customer_id")
        .agg(*counts)
    )


def intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outreach outcomes and time to resolution per intervention type and channel."""
    return build_outcome_report(read_table(spark, data_dir, "interventions"))


def intervention_before_after(
    spark: SparkSession, data_dir: str, *, period: timedelta = WEEK
) -> DataFrame:
    """Compare each contacted customer's stress signals in the week before and the week after the intervention."""
    return count_signals_before_after(
        read_table(spark, data_dir, "interventions"),
        read_enriched(spark, data_dir),
        period,
    )
