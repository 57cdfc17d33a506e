"""The seven rolling features over each customer's trailing seven-day window.

Each feature is a sum, or a ratio of two sums, of per-transaction contributions. A contribution is added at
its event time and subtracted one window later, so a single running total gives the feature vector at any
timestamp. The cost per vector is independent of the number of transactions in the window. Batch and
streaming jobs sum the same contributions, which keeps their results consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.behaviour import (
    DEFAULT_CATEGORY_CODES,
    MerchantCategoryCodes,
    is_atm,
    is_discretionary,
    is_failed_autodebit,
    is_lending,
)
from duewatch.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, zero_if_null
from duewatch.functions.times import WEEK, from_millis, instant, to_millis
from duewatch.operators.scan import running_max_exclusive, prefix_scan, total
from duewatch.operators.sizing import repartition_for_explode
from duewatch.operators.unions import union_all

ARRIVAL, EXPIRY = "arrival", "expiry"

# Sentinel for a null timestamp, which sorts first.
MIN_TIME_SENTINEL = -(2**63)

SUM_TYPES = {
    "discretionary_spend": MONEY_TOTAL_TYPE,
    "atm_count": "long",
    "lending_count": "long",
    "lending_risk": MONEY_TYPE,
    "failed_count": "long",
    "txn_count": "long",
    "amount": MONEY_TOTAL_TYPE,
}
SUM_COLUMNS = tuple(SUM_TYPES)

ROLLING_FEATURES = (
    "discretionary_spend_7d",
    "atm_withdrawals_count_7d",
    "lending_app_txn_count_7d",
    "weighted_lending_risk_7d",
    "failed_autodebits_count_7d",
    "total_txn_count_7d",
    "avg_txn_amount_7d",
)


def contributions(
    enriched: DataFrame,
    *passthrough_cols: Column | str,
    codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES,
) -> DataFrame:
    """Return each customer transaction's contribution to `SUM_COLUMNS`, with `timestamp_ms` and `passthrough_cols`."""
    return enriched.filter(F.col("customer_id").isNotNull()).select(
        *passthrough_cols,
        "customer_id",
        F.unix_millis("txn_timestamp").alias("timestamp_ms"),
        F.when(is_discretionary(codes), F.col("amount"))
        .otherwise(0)
        .alias("discretionary_spend"),
        is_atm(codes).cast("int").alias("atm_count"),
        is_lending(codes).cast("int").alias("lending_count"),
        F.when(is_lending(codes), F.col("merchant_risk_score"))
        .otherwise(0)
        .cast("decimal(3,2)")
        .alias("lending_risk"),
        is_failed_autodebit().cast("int").alias("failed_count"),
        F.lit(1).alias("txn_count"),
        "amount",
    )


def sum_aggregates() -> list[Column]:
    """Return a sum aggregate for each of `SUM_COLUMNS`, aliased to the same name."""
    return [
        F.sum(name).cast(sum_type).alias(name) for name, sum_type in SUM_TYPES.items()
    ]


def cast_sum_columns(df: DataFrame) -> DataFrame:
    """Cast `SUM_COLUMNS` to their storage types."""
    return df.withColumns(
        {name: F.col(name).cast(sum_type) for name, sum_type in SUM_TYPES.items()}
    )


def negate_contributions(df: DataFrame) -> DataFrame:
    """Negate `SUM_COLUMNS` to retract the contributions in `df`."""
    return df.withColumns({name: -F.col(name) for name in SUM_COLUMNS})


def feature_columns() -> list[Column]:
    """Derive `ROLLING_FEATURES` from the window's `SUM_COLUMNS`. An empty window yields zeros."""
    totals = {
        name: zero_if_null(name).cast(sum_type) for name, sum_type in SUM_TYPES.items()
    }
    # `avg` would round to six places first, and rounding twice can be off by a cent.
    avg_amount = F.round(F.try_divide(totals["amount"], totals["txn_count"]), 2)
    return [
        totals["discretionary_spend"].alias("discretionary_spend_7d"),
        totals["atm_count"].alias("atm_withdrawals_count_7d"),
        totals["lending_count"].alias("lending_app_txn_count_7d"),
        totals["lending_risk"].alias("weighted_lending_risk_7d"),
        totals["failed_count"].alias("failed_autodebits_count_7d"),
        totals["txn_count"].alias("total_txn_count_7d"),
        zero_if_null(avg_amount).cast(MONEY_TYPE).alias("avg_txn_amount_7d"),
    ]


def in_window(end: datetime, duration: timedelta = WEEK) -> Column:
    """Test whether `txn_timestamp` is in [end - duration, end] at millisecond precision. Allows predicate pushdown."""
    start = from_millis(to_millis(end) - to_millis(duration))
    end_exclusive = from_millis(to_millis(end) + 1)
    return (F.col("txn_timestamp") >= instant(start)) & (
        F.col("txn_timestamp") < instant(end_exclusive)
    )


def build_window_events(
    txn_contributions: DataFrame,
    window: timedelta = WEEK,
    sums: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Explode each contribution into an arrival event and a negated expiry event one window later."""
    is_expiry = F.col("is_expiry")
    return txn_contributions.withColumn(
        "is_expiry", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumns(
        {
            "timestamp_ms": F.col("timestamp_ms")
            + F.when(is_expiry, to_millis(window)).otherwise(0),
            **{
                name: F.when(is_expiry, -F.col(name)).otherwise(F.col(name))
                for name in sums
            },
        }
    )


def compute_window_sums(
    events: DataFrame,
    sums: Sequence[str] = SUM_COLUMNS,
    guide: DataFrame | None = None,
    grouped: DataFrame | None = None,
) -> DataFrame:
    """Replace each event's `sums` columns with the customer's window totals as of that event.

    Within a millisecond, arrivals sort before expiries, so an arrival at T covers [T - window, T] and an expiry at
    T covers (T - window, T]. If `events` is pre-aggregated, pass the raw events as the prefix scan's `guide`.

    If the raw events are also passed as `grouped`, partitioned by customer, only hot keys are pre-aggregated.
    Raw events with the same kind and timestamp get identical totals, so they are deduplicated by keeping the first.
    """
    sort_key = F.col("timestamp_ms") * 2 + F.col("is_expiry").cast("long")
    aggregations = {name: total(F.col(name)) for name in sums}
    guide = (events if guide is None else guide).select(
        "customer_id", sort_key.alias("_tick")
    )
    events = events.withColumn("_tick", sort_key)
    if grouped is None:
        return prefix_scan(
            events, ["customer_id"], ["_tick"], aggregations, guide=guide
        ).drop("_tick")

    event_time = F.coalesce("timestamp_ms", F.lit(MIN_TIME_SENTINEL))
    is_expiry = F.col("is_expiry")
    aggregations |= {
        "_arrived": running_max_exclusive(F.when(~is_expiry, event_time)),
        "_expired": running_max_exclusive(F.when(is_expiry, event_time)),
    }
    is_duplicate = (
        F.when(is_expiry, F.col("_expired"))
        .otherwise(F.col("_arrived"))
        .eqNullSafe(event_time)
    )
    totals = prefix_scan(
        events,
        ["customer_id"],
        ["_tick"],
        aggregations,
        guide=guide,
        grouped=grouped.withColumn("_tick", sort_key),
    )
    return totals.filter(~is_duplicate).drop("_tick", "_arrived", "_expired")


def compute_vectors_as_of(
    customers: DataFrame,
    enriched: DataFrame,
    as_of: datetime,
    window: timedelta = WEEK,
    codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES,
) -> DataFrame:
    """Add `timestamp_ms` and the feature vector at `as_of` to every row of `customers`."""
    totals = (
        contributions(enriched.filter(in_window(as_of, window)), codes=codes)
        .groupBy("customer_id")
        .agg(*sum_aggregates())
    )
    return customers.join(totals, "customer_id", "left").select(
        *customers.columns,
        F.lit(to_millis(as_of)).cast("long").alias("timestamp_ms"),
        *feature_columns(),
    )


def compute_transaction_vectors(
    enriched: DataFrame,
    window: timedelta = WEEK,
    codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES,
) -> DataFrame:
    """Compute the feature vector at each transaction, counting all the customer's transactions in that millisecond."""
    events = build_window_events(contributions(enriched, "txn_id", codes=codes), window)
    is_arrival = ~F.col("is_expiry")
    totals = compute_window_sums(
        events.withColumn("txn_id", F.when(is_arrival, F.col("txn_id")))
    )
    return totals.filter(is_arrival).select(
        "txn_id", "customer_id", "timestamp_ms", *feature_columns()
    )


def with_rolling_features(
    spine: DataFrame, txn_contributions: DataFrame, window: timedelta = WEEK
) -> DataFrame:
    """Add the point-in-time feature vector for each `spine` row's `customer_id` and `timestamp_ms`."""
    spine_events = spine.withColumns(
        {"is_expiry": F.lit(False), "_is_probe": F.lit(True)}
    )
    totals = compute_window_sums(
        union_all(spine_events, build_window_events(txn_contributions, window))
    )
    return totals.filter("_is_probe").select(*spine.columns, *feature_columns())


def timeline_columns() -> list[Column | str]:
    """Return the customer, timestamp, `kind` and feature columns to select from `compute_window_sums` output."""
    kind = F.when(F.col("is_expiry"), EXPIRY).otherwise(ARRIVAL).alias("kind")
    return ["customer_id", "timestamp_ms", kind, *feature_columns()]


def build_timeline(txn_contributions: DataFrame, window: timedelta = WEEK) -> DataFrame:
    """Compute the feature vector at every timestamp where it changes. Each customer's last vector is all zeros.

    Except for hot keys, contributions are shuffled once, before each is exploded into two events.
    """
    txn_contributions = txn_contributions.select(
        "customer_id", "timestamp_ms", *SUM_COLUMNS
    )
    sums_by_timestamp = txn_contributions.groupBy("customer_id", "timestamp_ms").agg(
        *sum_aggregates()
    )
    partitioned_events = build_window_events(
        repartition_for_explode(txn_contributions, ["customer_id"]), window
    )
    totals = compute_window_sums(
        build_window_events(sums_by_timestamp, window),
        guide=build_window_events(txn_contributions, window),
        grouped=partitioned_events,
    )
    return totals.select(*timeline_columns())
