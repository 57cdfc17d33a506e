"""Enrich transactions with merchant risk and behaviour flags."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions import behaviour
from duewatch.functions.behaviour import (
    MCC_COLUMN,
    DEFAULT_CATEGORY_CODES,
    MerchantCategoryCodes,
)
from duewatch.operators.joins import skew_join
from duewatch.sources.tables import read_table

# Defaults for transactions whose merchant category code is null or missing from the lookup table.
DEFAULT_RISK_SCORE = Decimal("0.50")
DEFAULT_RISK_CATEGORY = "medium"


def with_merchant_risk(transactions: DataFrame, risk_lookup: DataFrame) -> DataFrame:
    """Add `merchant_risk_score`, `merchant_risk_category` and `listed`, preserving the row count. Supports streaming."""
    risk_by_mcc = risk_lookup.select(
        F.col("mcc").alias(MCC_COLUMN),
        F.struct("risk_score", "risk_category").alias("_risk"),
    )
    return skew_join(transactions, risk_by_mcc, [MCC_COLUMN], "left").select(
        *transactions.columns,
        F.coalesce("_risk.risk_score", F.lit(DEFAULT_RISK_SCORE))
        .cast("decimal(3,2)")
        .alias("merchant_risk_score"),
        F.coalesce("_risk.risk_category", F.lit(DEFAULT_RISK_CATEGORY)).alias(
            "merchant_risk_category"
        ),
        F.col("_risk").isNotNull().alias("listed"),
    )


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read booked transactions and enrich them with merchant risk."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    return with_merchant_risk(
        transactions, read_table(spark, data_dir, "merchant_risk_scores")
    )


def classify_transactions(
    enriched_txns: DataFrame, codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES
) -> DataFrame:
    """Compute the five behaviour flags for enriched transactions. The flags are not mutually exclusive."""
    return enriched_txns.select(
        "txn_id",
        "customer_id",
        "txn_timestamp",
        "amount",
        MCC_COLUMN,
        "merchant_risk_score",
        "merchant_risk_category",
        behaviour.is_settled().alias("is_settled"),
        behaviour.is_discretionary(codes).alias("is_discretionary"),
        behaviour.is_atm(codes).alias("is_atm"),
        behaviour.is_lending(codes).alias("is_lending"),
        behaviour.is_failed_autodebit().alias("is_failed_autodebit"),
    )


def deduplicate_by_millisecond(transactions: DataFrame) -> DataFrame:
    """Keep the latest row by `created_at` per customer and `timestamp_ms`, counting duplicates in `dropped_count`."""
    value_cols = [name for name in transactions.columns if name != "customer_id"]
    latest_row = F.max_by(
        F.struct(*value_cols), F.struct("created_at", "txn_timestamp", "txn_id")
    )
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.unix_millis("txn_timestamp").alias("timestamp_ms"))
        .agg(latest_row.alias("kept"), (F.count("*") - 1).alias("dropped_count"))
        .select("customer_id", "timestamp_ms", "kept.*", "dropped_count")
    )


def txn_enrich_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched transaction table with merchant risk and the five flags used by the rolling features."""
    return classify_transactions(read_enriched(spark, data_dir))


def txn_collapse_same_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions by customer and millisecond, matching the streaming feature job."""
    required_cols = ("customer_id", "txn_id", "amount", "txn_timestamp", "created_at")
    deduplicated_txns = deduplicate_by_millisecond(
        read_table(spark, data_dir, "bank_transactions").select(*required_cols)
    )
    return deduplicated_txns.select(
        "customer_id", "timestamp_ms", "txn_id", "amount", "dropped_count"
    )
