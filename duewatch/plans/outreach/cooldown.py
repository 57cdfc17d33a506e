"""Contact cooldown, which prevents consecutive critical scores from triggering repeated messages.

Each contact depends on the previous one, which a window function can't express, so contacts are computed
iteratively. A task never holds more than `SCORES_PER_BUCKET` scores per customer and cooldown period.
The first iteration resolves all typical customers. Later ones process only high-volume customers, splitting the
remaining time into buckets of one cooldown period. Each bucket has at most one contact, usually near its start.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.numbers import floor_div
from duewatch.functions.scoring import CRITICAL
from duewatch.functions.times import WEEK, to_micros
from duewatch.operators.joins import asof_join, skew_join
from duewatch.operators.lineage import checkpoint_to_scratch
from duewatch.operators.ranks import top_k_per_key
from duewatch.operators.unions import union_all
from duewatch.sources.tables import read_table

SCORES_PER_BUCKET = 500
MAX_TIME_SENTINEL = 2**63 - 1


def plan_contacts(
    scores: DataFrame, wait: timedelta = WEEK, stretch_size: int = SCORES_PER_BUCKET
) -> DataFrame:
    """Return the critical scores that trigger a contact, each with the number of scores its cooldown suppresses."""
    if wait <= timedelta(0):
        raise ValueError("The waiting period must be positive")
    critical_scores = scores.filter(F.col("risk_tier") == CRITICAL).select(
        "customer_id",
        F.unix_micros("score_timestamp").alias("time"),
        "risk_probability",
    )
    contacts = apply_cooldown(
        critical_scores.drop("risk_probability"), to_micros(wait), stretch_size
    )
    joined = asof_join(
        critical_scores,
        contacts,
        ["customer_id"],
        F.col("time"),
        F.col("time"),
        {"contact": F.col("time")},
    )
    return (
        joined.groupBy("customer_id", "contact")
        .agg(
            F.min_by("risk_probability", "time").alias("risk_probability"),
            F.count("*").alias("score_count"),
        )
        .select(
            "customer_id",
            F.timestamp_micros("contact").alias("contact_at"),
            F.row_number()
            .over(Window.partitionBy("customer_id").orderBy("contact"))
            .alias("contact_number"),
            "risk_probability",
            (F.col("score_count") - 1).alias("suppressed_count"),
        )
    )


def apply_cooldown(
    score_times: DataFrame, wait: int, stretch_size: int = SCORES_PER_BUCKET
) -> DataFrame:
    """Select each customer's first `time`, then repeatedly the earliest one at least `wait` after the last selected.

    Every iteration finds at least one more contact for each unfinished customer.
    """
    results = []
    pending = score_times.withColumn("stretch_end", F.lit(MAX_TIME_SENTINEL))
    while True:
        results.append(
            checkpoint_to_scratch(
                _advance_contact_chain(pending, wait, stretch_size), "contacts"
            )
        )
        unfinished = results[-1].filter("stuck").select("customer_id", "free_at")
        if unfinished.isEmpty():
            return union_all(*results).select(
                "customer_id", F.explode("contacts").alias("time")
            )
        elapsed = F.col("time") - F.col("free_at")
        pending = (
            skew_join(score_times, unfinished, ["customer_id"])
            .filter(elapsed >= 0)
            .withColumn(
                "stretch_end", F.col("free_at") + (floor_div(elapsed, wait) + 1) * wait
            )
        )


def _advance_contact_chain(
    pending: DataFrame, wait: int, stretch_size: int
) -> DataFrame:
    """Select contacts by scanning the first `stretch_size` scores of each bucket.

    The scan stops and sets `stuck` when the next contact could be among a bucket's truncated scores.
    """
    earliest_scores = top_k_per_key(
        pending, ["customer_id", "stretch_end"], ["time"], stretch_size, "rank"
    )
    unseen_until = F.when(
        F.col("rank") == stretch_size, F.col("stretch_end")
    ).otherwise(-MAX_TIME_SENTINEL)

    def build_state(
        contacts: Column, cooldown_end: Column, is_blocked: Column
    ) -> Column:
        return F.struct(
            contacts.alias("contacts"),
            cooldown_end.alias("free_at"),
            is_blocked.alias("stuck"),
        )

    def update_state(state: Column, score: Column) -> Column:
        is_contact = score["time"] >= state["free_at"]
        contacts = F.when(
            is_contact, F.array_append(state["contacts"], score["time"])
        ).otherwise(state["contacts"])
        cooldown_end = F.when(is_contact, score["time"] + wait).otherwise(
            state["free_at"]
        )
        return F.when(state["stuck"], state).otherwise(
            build_state(contacts, cooldown_end, cooldown_end < score["unseen_until"])
        )

    sorted_scores = F.sort_array(
        F.collect_list(F.struct("time", unseen_until.alias("unseen_until")))
    )
    initial_state = build_state(
        F.array().cast("array<long>"), F.lit(-MAX_TIME_SENTINEL), F.lit(False)
    )
    states = earliest_scores.groupBy("customer_id").agg(
        F.aggregate(sorted_scores, initial_state, update_state).alias("walk")
    )
    return states.select("customer_id", "walk.*")


def intervention_cooldown(
    spark: SparkSession, data_dir: str, *, wait: timedelta = WEEK
) -> DataFrame:
    """Plan outreach on critical scores so that no customer is contacted twice within the cooldown period."""
    return plan_contacts(read_table(spark, data_dir, "risk_scores"), wait)
