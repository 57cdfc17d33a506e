"""The three slowly changing features computed by the nightly batch job."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF, MONTH_LAST_DAY, MONTH_START
from duewatch.functions.behaviour import (
    DEFAULT_CATEGORY_CODES,
    MerchantCategoryCodes,
    is_discretionary,
    is_utility_payment,
)
from duewatch.functions.numbers import clamp_non_negative, money_ratio, zero_if_null
from duewatch.functions.times import TimeGrid, instant, month_start, utc_date
from duewatch.operators.unions import union_all
from duewatch.plans.feature_store.history import NIGHTLY, write_history
from duewatch.plans.feature_store.views import NIGHTLY_VIEW
from duewatch.sources.store import Store
from duewatch.sources.tables import read_table

log = logging.getLogger(__name__)

UTILITY_DUE_DAY = 5
TREND_DAYS = 7
PREVIEW_ROWS = 5


def salary_delay_days(timestamp: Column) -> Column:
    """Return the number of days past the customer's `expected_salary_day` in the month of `timestamp`.

    Based on the calendar only: it doesn't check whether a salary was received, and it resets every month.
    """
    return clamp_non_negative(
        F.dayofmonth(utc_date(timestamp)) - F.col("expected_salary_day").cast("long")
    ).try_cast("int")


def compute_nightly_features(
    customers: DataFrame,
    transactions: DataFrame,
    first_night: datetime,
    last_night: datetime,
    due_day: int = UTILITY_DUE_DAY,
    trend_days: int = TREND_DAYS,
    codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES,
) -> DataFrame:
    """Compute point-in-time correct features, with one row per customer and night.

    utility_payment_avg_delay_days: average days past `due_day` of each month's first utility payment.
    discretionary_spend_trend: ratio of discretionary spend in the last `trend_days` to that of the previous period.
    """
    grid = TimeGrid(first_night, last_night)
    slot = grid.each_slot().alias("slot")
    spine = customers.select(
        "customer_id", "expected_salary_day", F.lit(True).alias("asked"), slot
    )
    combined = union_all(
        spine, _aggregate_nightly_inputs(transactions, grid, due_day, trend_days, codes)
    )

    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    cumulative_window = customer_window.rangeBetween(Window.unboundedPreceding, 0)
    mean_delay = F.sum("utility_delay").over(cumulative_window).cast(
        "decimal(12,0)"
    ) / F.count("utility_delay").over(cumulative_window)
    recent_spend = zero_if_null(
        F.sum("spend").over(customer_window.rangeBetween(1 - trend_days, 0))
    )
    previous_spend = F.sum("spend").over(
        customer_window.rangeBetween(1 - 2 * trend_days, -trend_days)
    )
    feature_timestamp = grid.time_of(F.col("slot"))
    return (
        combined.withColumns(
            {
                "mean_delay": mean_delay,
                "recent": recent_spend,
                "earlier": previous_spend,
            }
        )
        .filter("asked")
        .select(
            "customer_id",
            feature_timestamp.alias("feature_timestamp"),
            salary_delay_days(feature_timestamp).alias("salary_delay_days"),
            F.round("mean_delay", 1)
            .cast("decimal(5,1)")
            .alias("utility_payment_avg_delay_days"),
            money_ratio(F.col("recent"), F.col("earlier")).alias(
                "discretionary_spend_trend"
            ),
        )
    )


def _aggregate_nightly_inputs(
    transactions: DataFrame,
    grid: TimeGrid,
    due_day: int,
    trend_days: int,
    codes: MerchantCategoryCodes,
) -> DataFrame:
    """Aggregate daily discretionary `spend` and monthly `utility_delay`, each at the first slot it is available.

    Both come from a single scan and aggregation, yielding at most one row per day and one per month for each customer.
    """
    txn_timestamp = F.col("txn_timestamp")
    is_bill = F.col("is_bill")
    is_spend = is_discretionary(codes) & (
        grid.slot_from(txn_timestamp) > -2 * trend_days
    )
    periods = F.create_map(
        F.lit(False),
        F.when(is_spend, grid.slot_from(txn_timestamp)),
        F.lit(True),
        F.when(is_utility_payment(codes), F.unix_date(month_start(txn_timestamp))),
    )
    days_late = clamp_non_negative(F.dayofmonth(utc_date("first_time")) - due_day)
    return (
        transactions.filter(
            (txn_timestamp <= instant(grid.end))
            & (is_spend | is_utility_payment(codes))
        )
        .select(
            "customer_id",
            "txn_timestamp",
            "amount",
            F.explode(periods).alias("is_bill", "period"),
        )
        .dropna(subset=["customer_id", "period"])
        .groupBy("customer_id", "is_bill", "period")
        .agg(F.min(txn_timestamp).alias("first_time"), F.sum("amount").alias("amount"))
        .select(
            "customer_id",
            grid.slot_from("first_time").alias("slot"),
            F.when(~is_bill, F.col("amount")).alias("spend"),
            F.when(is_bill, days_late).alias("utility_delay"),
        )
    )


def nightly_batch_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute salary delay, utility payment delay and spending trend for every customer and write them to the store.

    Rows are written to the feature history and overwritten on rerun. Logs the customer count and a five-row preview.
    """
    stored_features = nightly_features_backfill(
        spark, data_dir, first_night=as_of, last_night=as_of, store_dir=store_dir
    )
    log.info(
        "Computed the nightly features of %d customers as of %s",
        stored_features.count(),
        as_of,
    )
    for row in stored_features.orderBy("customer_id").take(PREVIEW_ROWS):
        log.info("%s", row.asDict())
    return stored_features


def nightly_features_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_night: datetime = MONTH_START,
    last_night: datetime = MONTH_LAST_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill a range of nights in one pass, overwriting only those nights in the feature history."""
    customers = read_table(spark, data_dir, "bank_customers")
    features = compute_nightly_features(
        customers,
        read_table(spark, data_dir, "bank_transactions"),
        first_night,
        last_night,
    )
    with Store(spark, store_dir).transaction() as tx:
        stored_features = write_history(tx, NIGHTLY_VIEW, features, NIGHTLY)
    return stored_features.drop("writer")
