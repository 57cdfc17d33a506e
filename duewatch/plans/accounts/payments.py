"""Salary delays, failed auto-debit recovery and missed-payment labels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.defaults import MONTH_START, QUARTER_START
from duewatch.functions.behaviour import (
    is_failed_autodebit,
    is_paid_autodebit,
    is_salary,
)
from duewatch.functions.numbers import clamp_non_negative
from duewatch.functions.times import first_of_month, to_micros, add_duration, utc_date
from duewatch.operators.joins import asof_join
from duewatch.operators.lineage import checkpoint_if_large
from duewatch.operators.scan import last_non_null, prefix_scan, total
from duewatch.sources.tables import read_table

# A salary payment matches a due date if it is at most 3 days early or 24 days late.
SALARY_EARLY_DAYS = 3
SALARY_LATE_DAYS = 24

RECOVERY_PERIOD = timedelta(days=30)
LABEL_PERIOD = timedelta(days=14)


def compute_salary_arrivals(
    customers: DataFrame,
    transactions: DataFrame,
    first_month: datetime,
    last_month: datetime,
) -> DataFrame:
    """Return the salary due date, payment date and delay for each customer and month."""
    start = F.lit(first_of_month(first_month))
    end = F.lit(first_of_month(last_month))
    day = utc_date("txn_timestamp")
    due = F.col("due_date")
    in_range = day.between(
        F.date_sub(start, SALARY_EARLY_DAYS),
        F.date_add(F.last_day(end), SALARY_LATE_DAYS),
    )
    # The collected set is bounded by the number of days in the date range, so it stays small for any customer.
    paydays = (
        transactions.filter(is_salary() & in_range)
        .groupBy("customer_id")
        .agg(F.collect_set(day).alias("paydays"))
    )
    matching = F.filter(
        "paydays",
        lambda payday: F.datediff(payday, due).between(
            -SALARY_EARLY_DAYS, SALARY_LATE_DAYS
        ),
    )
    return (
        customers.filter(F.col("expected_salary_day").between(1, 31))
        .join(paydays, "customer_id", "left")
        .withColumn(
            "month", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
        )
        .withColumn(
            "due_date",
            F.least(
                F.date_add("month", F.col("expected_salary_day") - 1),
                F.last_day("month"),
            ),
        )
        .select("customer_id", "due_date", F.array_min(matching).alias("paid_date"))
        .withColumn("delay_days", clamp_non_negative(F.datediff("paid_date", due)))
    )


def find_autodebit_recoveries(
    transactions: DataFrame, period: timedelta = RECOVERY_PERIOD
) -> DataFrame:
    """For each failed auto-debit, find the mandate's next success within `period` and count the failures in between.

    A mandate is a (customer, merchant) pair. Its auto-debits are scanned in reverse chronological order, giving
    each failure a running count of later failures. Failures at or after the next success are then subtracted
    or, if there is no success within `period`, those after the period ends.
    """
    running_counts = prefix_scan(
        checkpoint_if_large(_build_mandate_events(transactions, period), "mandates"),
        ["customer_id", "merchant_id"],
        ["countdown"],
        {
            "failures_ahead": total(F.col("failures_ahead")),
            "failures_beyond": total(F.col("failures_beyond")),
        },
        {
            "success": last_non_null(
                F.when(F.col("is_success"), F.struct("txn_timestamp", "failures_ahead"))
            )
        },
    )
    is_recovered = F.col("success.txn_timestamp") <= add_duration(
        "txn_timestamp", period
    )
    excluded_failures = F.when(is_recovered, F.col("success.failures_ahead")).otherwise(
        F.col("failures_beyond")
    )
    return running_counts.filter(F.col("txn_id").isNotNull()).select(
        "txn_id",
        "customer_id",
        "merchant_id",
        F.col("txn_timestamp").alias("failed_at"),
        F.when(is_recovered, F.col("success.txn_timestamp")).alias("recovered_at"),
        (F.col("failures_ahead") - excluded_failures).alias("further_failures"),
    )


def _build_mandate_events(transactions: DataFrame, period: timedelta) -> DataFrame:
    """Explode auto-debits into scan events with a reverse chronological sort key, `countdown`.

    Each auto-debit emits an `enters` event one microsecond before its timestamp, so only strictly earlier debits
    count it. A failure also emits a `leaves` event `period` before that, where it falls outside their lookahead
    window, and an `asks` event at its own timestamp, which probes the running totals for its result.
    """
    is_failed = is_failed_autodebit()
    roles = F.when(is_failed, F.lit(["enters", "leaves", "asks"])).otherwise(
        F.lit(["enters"])
    )
    is_entry, is_exit, is_probe = (
        F.col("role") == role for role in ("enters", "leaves", "asks")
    )
    offset_micros = (
        F.when(is_entry, 1).when(is_exit, to_micros(period) + 1).otherwise(0)
    )
    return (
        transactions.filter(
            (is_failed | is_paid_autodebit()) & F.col("customer_id").isNotNull()
        )
        .withColumn("role", F.explode(roles))
        .filter(is_probe | F.col("merchant_id").isNotNull())
        .select(
            "customer_id",
            "merchant_id",
            "txn_timestamp",
            F.when(is_probe, F.col("txn_id")).alias("txn_id"),
            (offset_micros - F.unix_micros("txn_timestamp")).alias("countdown"),
            (is_entry & ~is_failed).alias("is_success"),
            (is_entry & is_failed).cast("int").alias("failures_ahead"),
            is_exit.cast("int").alias("failures_beyond"),
        )
    )


def missed_payments(transactions: DataFrame) -> DataFrame:
    """Return the customer ID and timestamp of each missed payment (failed auto-debit)."""
    failed_debits = transactions.filter(
        is_failed_autodebit() & F.col("customer_id").isNotNull()
    )
    return failed_debits.select("customer_id", "txn_timestamp")


def with_missed_payment(
    df: DataFrame,
    time_col: str,
    transactions: DataFrame,
    period: timedelta = LABEL_PERIOD,
) -> DataFrame:
    """Add a `missed_payment` label: whether the customer missed a payment in (time_col, time_col + period]."""
    joined = asof_join(
        df,
        checkpoint_if_large(missed_payments(transactions), "missed-payments"),
        ["customer_id"],
        probe_time=add_duration(time_col, period),
        history_time=F.col("txn_timestamp"),
        values={"last_missed_at": F.col("txn_timestamp")},
    )
    has_missed_payment = F.coalesce(
        F.col("last_missed_at") > F.col(time_col), F.lit(False)
    )
    return joined.select(*df.columns, has_missed_payment.alias("missed_payment"))


def salary_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: datetime = QUARTER_START,
    last_month: datetime = MONTH_START,
) -> DataFrame:
    """Measure each month's actual salary delay, which the calendar-based nightly feature doesn't capture."""
    customers = read_table(spark, data_dir, "bank_customers")
    return compute_salary_arrivals(
        customers,
        read_table(spark, data_dir, "bank_transactions"),
        first_month,
        last_month,
    )


def failed_autodebit_recovery(
    spark: SparkSession, data_dir: str, *, period: timedelta = RECOVERY_PERIOD
) -> DataFrame:
    """Match each failed auto-debit to its recovery payment, if any."""
    return find_autodebit_recoveries(
        read_table(spark, data_dir, "bank_transactions"), period
    )
