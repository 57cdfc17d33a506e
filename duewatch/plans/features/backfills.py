"""Jobs that compute, audit and repair rolling feature vectors from booked transactions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF
from duewatch.functions.numbers import ceil_div, floor_div
from duewatch.functions.times import (
    DAY,
    WEEK,
    instant,
    to_micros,
    start_of_day,
    to_millis,
)
from duewatch.operators.joins import skew_join
from duewatch.operators.lineage import checkpoint_if_large
from duewatch.plans.feature_store.history import (
    REPAIR,
    SNAPSHOT,
    with_feature_timestamp,
    write_history,
)
from duewatch.plans.feature_store.views import TRANSACTION_VIEW
from duewatch.plans.features import rolling
from duewatch.plans.transactions.enrichment import (
    deduplicate_by_millisecond,
    read_enriched,
)
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_table

WATERMARK_DELAY = timedelta(seconds=60)

TRANSACTION_VECTORS = Table("rolling_features_by_transaction")
DAILY_SNAPSHOTS = Table("daily_feature_snapshots", time="feature_timestamp")
REPAIRED_VECTORS = Table(
    "repaired_feature_history", key=("customer_id", "timestamp_ms")
)


def compute_daily_snapshots(contributions: DataFrame) -> DataFrame:
    """Compute each customer's feature vector at every midnight with a non-empty rolling window.

    Window events are pre-aggregated by the first midnight they affect, leaving at most one row per customer per day.
    """
    timestamp_ms = F.col("timestamp_ms")
    day_ms = to_millis(DAY)
    # The window includes transactions exactly a week old, so an expiry at midnight takes effect the next midnight.
    first_day = F.when(
        F.col("is_expiry"), floor_div(timestamp_ms, day_ms) + 1
    ).otherwise(ceil_div(timestamp_ms, day_ms))
    running_window = Window.partitionBy("customer_id").orderBy("first_day")
    days = F.sequence("first_day", F.col("next_day") - 1).alias("days")
    snapshot_time = F.timestamp_millis(F.col("day") * day_ms).alias("feature_timestamp")
    return (
        rolling.build_window_events(contributions)
        .groupBy("customer_id", first_day.alias("first_day"))
        .agg(*rolling.sum_aggregates())
        .withColumns(
            {name: F.sum(name).over(running_window) for name in rolling.SUM_COLUMNS}
        )
        .withColumn("next_day", F.lead("first_day").over(running_window))
        .filter(F.col("txn_count") > 0)
        .select("customer_id", days, *rolling.feature_columns())
        .withColumn("day", F.explode("days"))
        .select("customer_id", snapshot_time, *rolling.ROLLING_FEATURES)
    )


def audit_vectors(history: DataFrame, contributions: DataFrame) -> DataFrame:
    """Recompute each stored rolling vector and count its `mismatches`. A stored null counts as a mismatch."""
    stored = history.filter(TRANSACTION_VIEW.has_values()).select(
        "customer_id",
        "feature_timestamp",
        F.unix_millis("feature_timestamp").alias("timestamp_ms"),
        F.struct(*rolling.ROLLING_FEATURES).alias("stored"),
    )
    mismatches = sum(
        (~F.col(name).eqNullSafe(F.col("stored")[name])).cast("int")
        for name in rolling.ROLLING_FEATURES
    )
    return rolling.with_rolling_features(stored, contributions).select(
        "customer_id",
        "feature_timestamp",
        *rolling.ROLLING_FEATURES,
        mismatches.alias("mismatches"),
    )


def recompute_late_vectors(
    enriched: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Recompute the vectors whose window contains a transaction ingested more than `delay` after its event time.

    A late row affects vectors up to one window ahead, and those look one window back, so only the customer's three
    window-sized periods around it are sorted and summed. That subset is computed once, so that detecting
    and splitting hot keys doesn't rescan all transactions.
    """
    is_late = F.unix_micros("created_at") - F.unix_micros("txn_timestamp") > to_micros(
        delay
    )
    period = floor_div(F.unix_millis("txn_timestamp"), to_millis(WEEK))
    nearby_periods = F.explode(F.sequence(period - 1, period + 1)).alias("period")
    required_periods = (
        enriched.filter(is_late).select("customer_id", nearby_periods).distinct()
    )
    contributions = rolling.contributions(
        enriched, period.alias("period"), is_late.alias("is_late")
    )
    per_timestamp = (
        skew_join(
            contributions,
            checkpoint_if_large(required_periods, "late-periods"),
            ["customer_id", "period"],
            "left_semi",
        )
        .groupBy("customer_id", "timestamp_ms")
        .agg(F.count_if("is_late").alias("late_txn_count"), *rolling.sum_aggregates())
    )
    sum_cols = ("late_txn_count", *rolling.SUM_COLUMNS)
    return (
        rolling.compute_window_sums(
            rolling.build_window_events(
                checkpoint_if_large(per_timestamp, "late-instants"), sums=sum_cols
            ),
            sum_cols,
        )
        .filter(~F.col("is_expiry") & (F.col("late_txn_count") > 0))
        .select(
            "customer_id", "timestamp_ms", "late_txn_count", *rolling.feature_columns()
        )
    )


def features_as_of(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute every customer's seven rolling features at `as_of`."""
    customers = read_table(spark, data_dir, "bank_customers").select("customer_id")
    return rolling.compute_vectors_as_of(
        customers, read_enriched(spark, data_dir), as_of
    )


def rolling_features_backfill(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill the trailing 7-day vector at every booked transaction; a rerun overwrites the table."""
    with Store(spark, store_dir).transaction() as tx:
        vectors = tx.replace(
            TRANSACTION_VECTORS,
            rolling.compute_transaction_vectors(read_enriched(spark, data_dir)),
        )
    return vectors


def feature_timeline(
    spark: SparkSession, data_dir: str, *, collapse_same_ms: bool = False
) -> DataFrame:
    """Recompute the vector at every arrival and expiry event, so that inactive customers' features decay to zero.

    `collapse_same_ms` deduplicates to the last transaction per customer and millisecond, as the streaming job does.
    """
    enriched = read_enriched(spark, data_dir)
    if collapse_same_ms:
        enriched = deduplicate_by_millisecond(enriched)
    return rolling.build_timeline(rolling.contributions(enriched))


def daily_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    night: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Snapshot the rolling features at every midnight, or recompute and overwrite only the given `night`."""
    enriched = read_enriched(spark, data_dir)
    with Store(spark, store_dir).transaction() as tx:
        if night is None:
            snapshots = tx.replace(
                DAILY_SNAPSHOTS,
                compute_daily_snapshots(rolling.contributions(enriched)),
            )
        else:
            night = start_of_day(night)
            candidates = compute_daily_snapshots(
                rolling.contributions(enriched.filter(rolling.in_window(night)))
            )
            recomputed = candidates.filter(F.col("feature_timestamp") == instant(night))
            snapshots = tx.replace_days(
                DAILY_SNAPSHOTS, recomputed, night.date(), night.date()
            )
        write_history(tx, TRANSACTION_VIEW, snapshots, SNAPSHOT)
    return snapshots


def stored_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every stored rolling vector from the transactions and report mismatches."""
    history = read_table(spark, data_dir, "customer_features_offline")
    return audit_vectors(history, rolling.contributions(read_enriched(spark, data_dir)))


def late_txn_feature_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    delay: timedelta = WATERMARK_DELAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Recompute and upsert only the vectors affected by transactions that arrived after the watermark."""
    with Store(spark, store_dir).transaction() as tx:
        repaired = tx.upsert(
            REPAIRED_VECTORS,
            recompute_late_vectors(read_enriched(spark, data_dir), delay),
        )
        write_history(tx, TRANSACTION_VIEW, with_feature_timestamp(repaired), REPAIR)
    return repaired
