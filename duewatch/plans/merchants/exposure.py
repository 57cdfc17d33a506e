"""Spend exposure by merchant category code (MCC) and customer impact analysis for lookup changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF
from duewatch.functions.behaviour import MCC_COLUMN, is_lending, is_settled
from duewatch.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, zero_if_null
from duewatch.functions.text import or_unknown
from duewatch.functions.times import month_start
from duewatch.plans.features.rolling import in_window
from duewatch.plans.merchants.lookup import apply_updates
from duewatch.plans.transactions.enrichment import with_merchant_risk
from duewatch.sources.tables import read_table


def compute_mcc_exposure(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute settled spend, exact distinct customer count and share of monthly spend per month and MCC."""
    mcc_totals = (
        transactions.filter(is_settled())
        .groupBy(
            month_start("txn_timestamp").alias("month_start"), or_unknown(MCC_COLUMN)
        )
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("spend"),
        )
    )
    # MCCs have only four digits, so each monthly window partition is small after aggregation.
    with_month_spend = mcc_totals.withColumn(
        "month_spend", F.sum("spend").over(Window.partitionBy("month_start"))
    )
    return with_merchant_risk(with_month_spend, lookup).select(
        "month_start",
        F.col(MCC_COLUMN).alias("mcc"),
        "listed",
        F.col("merchant_risk_category").alias("risk_category"),
        "txn_count",
        "customer_count",
        "spend",
        F.try_divide(
            F.col("spend").cast("double"), F.col("month_spend").cast("double")
        ).alias("spend_share"),
    )


def compute_change_impact(
    transactions: DataFrame,
    old_lookup: DataFrame,
    new_lookup: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Find customers whose two lending features at `as_of` differ between the lookups, in a single pass."""
    payments = transactions.filter(
        in_window(as_of) & is_settled() & F.col("customer_id").isNotNull()
    )
    for column_name, lookup in (("old_risk", old_lookup), ("new_risk", new_lookup)):
        lending_risk = F.when(is_lending(), F.col("merchant_risk_score"))
        payments = with_merchant_risk(payments, lookup).select(
            *payments.columns, lending_risk.alias(column_name)
        )
    return (
        payments.filter(F.coalesce("old_risk", "new_risk").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("old_risk").alias("old_lending_count"),
            F.count("new_risk").alias("new_lending_count"),
            zero_if_null(F.sum("old_risk")).cast(MONEY_TYPE).alias("old_weighted_risk"),
            zero_if_null(F.sum("new_risk")).cast(MONEY_TYPE).alias("new_weighted_risk"),
        )
        .filter(
            "old_lending_count != new_lending_count OR old_weighted_risk != new_weighted_risk"
        )
    )


def merchant_code_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly spend and customer counts per MCC, including codes missing from the lookup."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    return compute_mcc_exposure(
        transactions, read_table(spark, data_dir, "merchant_risk_scores")
    )


def lookup_change_impact(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the customers whose lending features would change if the merchant risk updates were published."""
    lookup = read_table(spark, data_dir, "merchant_risk_scores")
    updated_lookup = apply_updates(
        lookup, read_table(spark, data_dir, "merchant_risk_updates")
    )
    return compute_change_impact(
        read_table(spark, data_dir, "bank_transactions"), lookup, updated_lookup, as_of
    )
