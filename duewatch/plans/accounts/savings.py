"""7-day savings change, computed from the balance report feed. Falling savings are an early sign of financial stress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, percent_change
from duewatch.functions.times import WEEK, TimeGrid, to_millis
from duewatch.operators.joins import skew_join
from duewatch.operators.latest import latest_per_key
from duewatch.operators.scan import last_non_null, prefix_scan
from duewatch.operators.unions import union_all
from duewatch.sources.tables import read_table

PCT_CHANGE_COLUMN = "savings_balance_pct_change_7d"


def savings_reports(updates: DataFrame) -> DataFrame:
    """Return savings balance reports with a non-null account, balance and timestamp (in epoch milliseconds)."""
    return (
        updates.filter(F.col("account_type") == "savings")
        .dropna(subset=["account_id", "balance", "updated_at"])
        .select(
            "customer_id",
            "account_id",
            F.unix_millis("updated_at").alias("timestamp_ms"),
            "log_offset",
            "balance",
        )
    )


def get_customer_savings_reports(updates: DataFrame) -> DataFrame:
    """Return the `savings_reports` rows with a non-null customer ID."""
    return savings_reports(updates).filter(F.col("customer_id").isNotNull())


def compute_change_per_report(reports: DataFrame) -> DataFrame:
    """Compare each account's balance at each timestamp with its latest balance from at least a week earlier."""
    deduplicated = latest_per_key(
        reports, ["account_id", "timestamp_ms"], ["log_offset"]
    )
    # Add a copy of each balance shifted forward by a week, which is when it becomes a baseline for comparison.
    is_shifted = F.col("is_echo")
    exploded = deduplicated.withColumn(
        "is_echo", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn(
        "timestamp_ms",
        F.col("timestamp_ms") + F.when(is_shifted, to_millis(WEEK)).otherwise(0),
    )
    running_aggs = {
        "previous_balance": last_non_null(F.when(is_shifted, F.col("balance")))
    }
    return (
        prefix_scan(
            exploded.drop("log_offset"),
            ["account_id"],
            ["timestamp_ms"],
            running_aggs,
            guide=reports,
        )
        .filter(~is_shifted)
        .select(
            "account_id",
            "timestamp_ms",
            "customer_id",
            "balance",
            "previous_balance",
            _balance_pct_change("balance"),
        )
    )


def reports_that_matter(reports: DataFrame) -> DataFrame:
    """Prune reports that can no longer affect a customer's savings change.

    A customer's latest report time never decreases. Among an account's reports from at least a week before that
    time, only the most recent can still serve as a baseline.
    """
    baseline_ms = F.col("newest_ms") - to_millis(WEEK)
    clamped = _with_latest_report_time(reports).withColumn(
        "instant", F.greatest("timestamp_ms", baseline_ms)
    )
    retained = latest_per_key(
        clamped,
        ["customer_id", "account_id", "instant"],
        ["timestamp_ms", "log_offset"],
    )
    return retained.select(*reports.columns)


def compute_change_per_customer(reports: DataFrame) -> DataFrame:
    """Compare each customer's total savings as of their latest report with the total a week earlier."""
    report = F.struct("timestamp_ms", "log_offset", "balance")
    is_baseline = F.col("timestamp_ms") <= F.col("newest_ms") - to_millis(WEEK)
    return (
        _with_latest_report_time(reports)
        .groupBy("customer_id", "account_id")
        .agg(
            F.max(report).alias("now"),
            F.max(F.when(is_baseline, report)).alias("before"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("now.timestamp_ms").alias("timestamp_ms"),
            F.sum("now.balance").cast(MONEY_TOTAL_TYPE).alias("savings_balance"),
            F.sum("before.balance").cast(MONEY_TOTAL_TYPE).alias("previous_balance"),
        )
        .select("*", _balance_pct_change("savings_balance"))
    )


def compute_nightly_change(
    customers: DataFrame, reports: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Compute each customer's 7-day change in total savings at each timestamp of a daily grid."""
    slot = F.greatest(
        grid.slot_from(F.timestamp_millis("timestamp_ms")), F.lit(-WEEK.days)
    )
    bucketed = reports.withColumn("slot", slot).filter(F.col("slot") < grid.size)
    closing_balances = latest_per_key(
        bucketed, ["customer_id", "account_id", "slot"], ["timestamp_ms", "log_offset"]
    )
    previous_balance = F.lag("balance").over(
        Window.partitionBy("customer_id", "account_id").orderBy("slot")
    )
    deltas = (
        closing_balances.withColumn(
            "move", F.col("balance") - zero_if_null(previous_balance)
        )
        .groupBy("customer_id", "slot")
        .agg(F.sum("move").cast(MONEY_TOTAL_TYPE).alias("move"))
    )
    probes = customers.select(
        "customer_id", F.lit(True).alias("asked"), grid.each_slot().alias("slot")
    )

    def total_savings_as_of(days_ago: int) -> Column:
        window = (
            Window.partitionBy("customer_id")
            .orderBy("slot")
            .rangeBetween(Window.unboundedPreceding, -days_ago)
        )
        return F.sum("move").over(window).cast(MONEY_TOTAL_TYPE)

    return (
        union_all(probes, deltas)
        .withColumns(
            {
                "balance": total_savings_as_of(0),
                "previous_balance": total_savings_as_of(WEEK.days),
            }
        )
        .filter("asked")
        .select(
            "customer_id",
            grid.time_of(F.col("slot")).alias("feature_timestamp"),
            _balance_pct_change("balance"),
        )
    )


def _with_latest_report_time(reports: DataFrame) -> DataFrame:
    latest_times = reports.groupBy("customer_id").agg(
        F.max("timestamp_ms").alias("newest_ms")
    )
    return skew_join(reports, latest_times, ["customer_id"])


def _balance_pct_change(balance_col: str) -> Column:
    return percent_change(F.col(balance_col), F.col("previous_balance")).alias(
        PCT_CHANGE_COLUMN
    )


def savings_balance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day percentage change of each savings balance at every reported update."""
    return compute_change_per_report(
        savings_reports(read_table(spark, data_dir, "account_updates"))
    )
