"""Account ownership and running balances computed from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.json_text import to_json_message
from duewatch.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from duewatch.operators.joins import skew_join
from duewatch.operators.scan import last_non_null, prefix_scan, total
from duewatch.operators.unions import union_all
from duewatch.sources.sinks import send_to_kafka
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_table, read_tables

TOPIC = "account_updates"
PAYLOAD_FIELDS = ("account_id", "customer_id", "account_type", "balance", "currency")

BALANCE_MESSAGES = Table(
    "account_update_messages",
    view=lambda df: df.select("topic", "msg_key", "msg_value"),
)


def join_account_owners(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the owner's name to each account, dropping accounts with no matching customer."""
    account_details = accounts.select(
        "account_id", "customer_id", "account_type", "balance", "currency"
    )
    return skew_join(
        account_details, customers.select("customer_id", "name"), ["customer_id"]
    ).select("account_id", "customer_id", "name", "account_type", "balance", "currency")


def compute_running_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each account's running `balance` (all transactions) and `settled_balance` (successful ones only).

    Each account is unioned in as an opening row with a null timestamp, so it sorts first. This supplies the
    opening balance and the owner in the same shuffle, avoiding a join.
    """
    signed_amount = F.when(F.col("direction") == "debit", -F.col("amount")).otherwise(
        F.col("amount")
    )
    deltas = transactions.filter(F.col("account_id").isNotNull()).select(
        "account_id",
        F.col("txn_timestamp").alias("updated_at"),
        "txn_id",
        signed_amount.alias("balance"),
        F.when(F.col("status") == "success", signed_amount).alias("settled_balance"),
    )
    opening_balances = accounts.select(
        "account_id",
        F.struct("customer_id", "account_type", "currency").alias("account"),
        zero_if_null("balance").alias("balance"),
        zero_if_null("balance").alias("settled_balance"),
    )
    running_aggs = {
        "account": last_non_null(F.col("account")),
        "balance": total(F.col("balance")),
        "settled_balance": total(F.col("settled_balance")),
    }
    ledger = prefix_scan(
        union_all(deltas, opening_balances),
        ["account_id"],
        ["updated_at", "txn_id"],
        running_aggs,
    )
    return ledger.filter(
        F.col("txn_id").isNotNull() & F.col("account").isNotNull()
    ).select(
        "txn_id",
        "account_id",
        "account.*",
        "updated_at",
        F.col("balance").cast(MONEY_TOTAL_TYPE),
        F.col("settled_balance").cast(MONEY_TOTAL_TYPE),
    )


def with_update_messages(balances: DataFrame) -> DataFrame:
    """Add Kafka message columns that encode each balance as JSON, keyed by customer ID."""
    return balances.withColumns(
        {
            "topic": F.lit(TOPIC),
            "msg_key": F.col("customer_id"),
            "msg_value": to_json_message(PAYLOAD_FIELDS, "updated_at"),
        }
    )


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their accounts and opening balances."""
    return join_account_owners(
        *read_tables(spark, data_dir, "bank_customers", "bank_accounts")
    )


def account_running_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    kafka_brokers: str | None = None,
) -> DataFrame:
    """Apply transactions to opening balances and publish one account update per transaction."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    balances = compute_running_balances(
        accounts, read_table(spark, data_dir, "bank_transactions")
    )
    with Store(spark, store_dir).transaction() as tx:
        updates = tx.replace(BALANCE_MESSAGES, with_update_messages(balances))
    if kafka_brokers:
        send_to_kafka(updates, kafka_brokers)
    return updates.select(*balances.columns).drop("currency")
