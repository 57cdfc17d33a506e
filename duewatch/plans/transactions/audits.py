"""Data quality checks for load completeness, transaction integrity and topic-to-table reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from duewatch.functions.times import utc_date
from duewatch.operators.joins import skew_join
from duewatch.operators.latest import latest_per_key
from duewatch.operators.scan import lag_struct, prefix_scan
from duewatch.operators.unions import union_all
from duewatch.plans.transactions.messages import (
    filter_valid_messages,
    validate_messages,
)
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_table, read_tables

CUSTOMER_TABLES = (
    "bank_customers",
    "bank_accounts",
    "bank_transactions",
    "account_updates",
    "customer_features_offline",
    "risk_scores",
    "interventions",
)

# Transactions that match on all of these columns are duplicate postings of the same payment.
POSTING_COLUMNS = (
    "customer_id",
    "account_id",
    "merchant_id",
    "direction",
    "amount",
    "txn_timestamp",
)
RECONCILED_COLUMNS = ("customer_id", "amount", "status", "txn_timestamp")

# Matching rows are stored too, so that this table and the daily summary share a single join.
DISCREPANCIES = Table(
    "txn_discrepancies", view=lambda df: df.filter(F.col("verdict") != "same")
)


def count_customer_keys(
    tables: Mapping[str, DataFrame], master_table: str
) -> DataFrame:
    """Count rows, distinct customer keys and keys missing from `master_table` per table. All tables share one shuffle."""
    tagged_keys = [
        df.select("customer_id", F.lit(name).alias("source"))
        for name, df in tables.items()
    ]
    customer_counts = (
        union_all(*tagged_keys)
        .groupBy("customer_id")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in tables])
    )
    has_id = F.col("customer_id").isNotNull()

    def summarize_table(name: str) -> Column:
        row_count = F.col(name)
        return F.struct(
            F.lit(name).alias("table_name"),
            zero_if_null(F.sum(row_count)).alias("row_count"),
            F.count_if(has_id & (row_count > 0)).alias("customer_count"),
            zero_if_null(F.sum(F.when(~has_id, row_count))).alias("null_customer_rows"),
            F.count_if(has_id & (row_count > 0) & (F.col(master_table) == 0)).alias(
                "unknown_customers"
            ),
        )

    return customer_counts.agg(
        F.array(*map(summarize_table, tables)).alias("tables")
    ).select(F.inline("tables"))


def find_rule_violations(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per transaction and violated rule. Each group of rules reads only the columns it needs."""
    account_owners = accounts.select(
        "account_id",
        F.col("customer_id").alias("owner"),
        F.lit(True).alias("known_account"),
    )
    postings = transactions.select(
        "txn_id", "customer_id", "account_id", "direction", "status", "amount"
    )
    posting_violations = _evaluate_rules(
        skew_join(postings, account_owners, ["account_id"], "left"),
        no_account=F.col("known_account").isNull(),
        owner_mismatch=F.col("owner") != F.col("customer_id"),
        bad_direction=~F.col("direction").isin("debit", "credit"),
        no_status=F.col("status").isNull(),
        non_positive_amount=F.col("amount") <= 0,
    )

    txn_keys = transactions.select("txn_id", "customer_id")
    orphan_txns = skew_join(
        txn_keys, customers.select("customer_id"), ["customer_id"], "left_anti"
    )

    payments = transactions.select("txn_id", *POSTING_COLUMNS)
    with_previous_posting = prefix_scan(
        payments, POSTING_COLUMNS, ["txn_id"], {"twin": lag_struct("txn_id")}
    )
    return union_all(
        posting_violations,
        _evaluate_rules(orphan_txns, no_customer=F.lit(True)),
        _evaluate_rules(
            with_previous_posting, double_posting=F.col("twin").isNotNull()
        ),
    )


def _evaluate_rules(df: DataFrame, **rules: Column) -> DataFrame:
    violated_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return df.select(
        "txn_id", F.explode(violated_rules).alias("rule_name"), "customer_id"
    ).dropna(subset="rule_name")


def reconcile(decoded_messages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the match status and both sides' values for every `txn_id` in the topic or the table.

    Only the latest message per id is compared.
    """
    compared_values = F.struct(*RECONCILED_COLUMNS)
    messages = decoded_messages.filter(F.col("txn_id").isNotNull()).select(
        "txn_id", "log_offset", compared_values.alias("in_topic")
    )
    latest_messages = latest_per_key(messages, ["txn_id"], ["log_offset"])
    topic_values = F.col("in_topic")
    table_values = F.col("in_table")
    match_status = (
        F.when(table_values.isNull(), "only_topic")
        .when(topic_values.isNull(), "only_table")
        .when(table_values == topic_values, "same")
        .otherwise("differs")
    )
    return latest_messages.join(
        transactions.select("txn_id", compared_values.alias("in_table")),
        "txn_id",
        "full",
    ).select(
        "txn_id",
        utc_date(F.coalesce("in_table.txn_timestamp", "in_topic.txn_timestamp")).alias(
            "txn_date"
        ),
        match_status.alias("verdict"),
        "in_table",
        "in_topic",
    )


def source_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a load by counting rows and distinct customer keys in every table that references customers."""
    return count_customer_keys(
        {name: read_table(spark, data_dir, name) for name in CUSTOMER_TABLES},
        "bank_customers",
    )


def txn_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List booked transactions that violate referential integrity or would silently distort the features."""
    return find_rule_violations(
        *read_tables(
            spark, data_dir, "bank_transactions", "bank_customers", "bank_accounts"
        )
    )


def topic_table_reconciliation(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Reconcile the transaction topic with booked transactions by day, and store the missing or mismatched ids."""
    messages, transactions = read_tables(
        spark, data_dir, "txn_messages", "bank_transactions"
    )
    decoded_messages = filter_valid_messages(
        validate_messages(messages, ("txn_id", "customer_id", "status"))
    )
    with Store(spark, store_dir).transaction() as tx:
        reconciled_txns = tx.replace(
            DISCREPANCIES, reconcile(decoded_messages, transactions)
        )
    return reconciled_txns.groupBy("txn_date", "verdict").agg(
        F.count("*").alias("txn_count"),
        zero_if_null(F.sum("in_table.amount"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("table_amount"),
        zero_if_null(F.sum("in_topic.amount"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("topic_amount"),
    )
