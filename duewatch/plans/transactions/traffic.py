"""Operational statistics for the stream: message lateness, hot keys and active customers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.behaviour import is_settled
from duewatch.functions.times import WEEK, to_millis, utc_date, week_start
from duewatch.operators.hot_keys import sketch_merge_salt
from duewatch.operators.lineage import checkpoint_if_large
from duewatch.operators.scan import running_max, prefix_scan
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.plans.transactions.messages import (
    filter_valid_messages,
    validate_messages,
)
from duewatch.sources.tables import read_table

CANDIDATE_DELAYS = {
    "over_5s": timedelta(seconds=5),
    "over_60s": timedelta(seconds=60),
    "over_1h": timedelta(hours=1),
    "over_7d": WEEK,
}

# 2**14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

# Tracking 3,000 ids bounds each count's error at 0.09% of the weekly total. A 0.9% threshold therefore
# reports every id with a share of at least 1% and none under 0.8%, so at most 125 ids can qualify.
MAX_TRACKED_IDS = 3000
HEAVY_HITTER_MIN_SHARE = 0.009
MAX_HEAVY_HITTERS = 125


def compute_lateness_profile(
    decoded: DataFrame, delays: Mapping[str, timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count, per arrival date, the messages that lag the running maximum event time by more than each delay."""
    arrivals = decoded.select(
        "log_offset",
        utc_date("received_at").alias("received_date"),
        F.unix_millis("txn_timestamp").alias("time_ms"),
    )
    lag_ms = F.col("clock_ms") - F.col("time_ms")
    return (
        prefix_scan(
            checkpoint_if_large(arrivals, "arrivals"),
            [],
            ["log_offset"],
            {"clock_ms": running_max(F.col("time_ms"))},
        )
        .groupBy("received_date")
        .agg(
            F.count("*").alias("message_count"),
            *[
                F.count_if(lag_ms > to_millis(delay)).alias(name)
                for name, delay in delays.items()
            ],
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )


def estimate_active_customers(enriched: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct paying customers per risk category from daily HLL sketches."""
    day = utc_date("txn_timestamp").alias("txn_date")
    category = F.col("merchant_risk_category").alias("risk_category")
    daily_sketches = (
        enriched.filter(is_settled() & F.col("customer_id").isNotNull())
        .groupBy(day, category, sketch_merge_salt())
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
        .groupBy("txn_date", "risk_category")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    window_7d = (
        Window.partitionBy("risk_category")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(1 - WEEK.days, 0)
    )
    return daily_sketches.select(
        "txn_date",
        "risk_category",
        "txn_count",
        F.hll_sketch_estimate("sketch").alias("customers_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_7d)).alias(
            "customers_7d"
        ),
    )


def find_heavy_hitters(transactions: DataFrame) -> DataFrame:
    """Find customers and merchants with about 1% or more of a week's transactions. Only sketches are shuffled."""
    ids_by_kind = F.create_map(
        F.lit("customer"), F.col("customer_id"), F.lit("merchant"), F.col("merchant_id")
    )
    partial_sketch = F.expr(f"approx_top_k_accumulate(id, {MAX_TRACKED_IDS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})")
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {MAX_HEAVY_HITTERS})"))
    return (
        transactions.select(
            week_start("txn_timestamp").alias("week_start"),
            F.explode(ids_by_kind).alias("key_kind", "id"),
        )
        .filter(F.col("id").isNotNull())
        .groupBy("week_start", "key_kind", sketch_merge_salt())
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("week_start", "key_kind")
        .agg(F.sum("rows").alias("week_txn_count"), merged_sketch.alias("sketch"))
        .select("*", top_k.alias("key_value", "estimated_count"))
        .filter(
            F.col("estimated_count") >= F.col("week_txn_count") * HEAVY_HITTER_MIN_SHARE
        )
        .select(
            "week_start", "key_kind", "key_value", "week_txn_count", "estimated_count"
        )
    )


def txn_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages whose lateness exceeds each candidate delay, to help choose a watermark."""
    return compute_lateness_profile(
        filter_valid_messages(
            validate_messages(read_table(spark, data_dir, "txn_messages"))
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers who spend in each merchant risk category, per day and trailing week."""
    return estimate_active_customers(read_enriched(spark, data_dir))


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and merchant hot keys that dominate weekly traffic and therefore the rolling state."""
    return find_heavy_hitters(read_table(spark, data_dir, "bank_transactions"))
