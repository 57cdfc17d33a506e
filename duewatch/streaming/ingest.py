"""Streaming ingestion for the bank's tables: booked transactions, their merchant risk and account balances.

Each micro-batch writes only its own rows. Each table defines a conflict resolution rule that is independent of
arrival order, and the store applies that rule when it reads or compacts segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.behaviour import MCC_COLUMN
from duewatch.operators.joins import filter_by_keys, skew_join
from duewatch.operators.lineage import cached
from duewatch.plans.merchants.lookup import read_lookup, with_point_in_time_risk
from duewatch.plans.transactions.messages import (
    PAYLOAD_FIELDS,
    filter_valid_messages,
    rejection_reason,
    parse_messages,
    rejected,
)
from duewatch.sources.store import Table, Transaction
from duewatch.sources.tables import conform_to_schema
from duewatch.streaming.runner import Run, StreamJob

DESCRIPTIVE_FIELDS = (
    "currency",
    "merchant_id",
    MCC_COLUMN,
    "merchant_name",
    "channel",
    "description",
)

ACCOUNT_ROW = """
    account_id string, customer_id string, account_type string, currency string,
    balance decimal(15,2), updated_at timestamp, log_offset bigint"""


def merge_bookings(rows: DataFrame) -> DataFrame:
    """Deduplicate by `txn_id`, keeping the last message's fields and the first message's `created_at`.

    Rows seeded from the booked table have null offsets.
    """
    payload_columns = [name for name in PAYLOAD_FIELDS[1:] if name in rows.columns]
    latest_fields = F.max_by(
        F.struct(*payload_columns, "log_offset"), F.struct("log_offset")
    )
    first_seen = F.min(F.struct("first_offset", "created_at"))
    return (
        rows.groupBy("txn_id")
        .agg(latest_fields.alias("fields"), first_seen.alias("origin"))
        .select("txn_id", "fields.*", "origin.*")
    )


def merge_balances(rows: DataFrame) -> DataFrame:
    """Return the latest reported balance per account, preserving the owner, type and currency of `known` accounts."""
    recency = F.struct(F.col("log_offset").isNotNull(), "updated_at", "log_offset")
    attributes = F.max_by(
        F.struct("customer_id", "account_type", "currency", "known"),
        F.struct("known", recency),
    )
    latest_state = F.max_by(F.struct("balance", "updated_at", "log_offset"), recency)
    return (
        rows.groupBy("account_id")
        .agg(attributes.alias("identity"), latest_state.alias("state"))
        .select("account_id", "identity.*", "state.*")
    )


BOOKED = Table(
    "bank_transactions",
    key=("txn_id",),
    resolve=merge_bookings,
    view=lambda rows: rows.drop("first_offset"),
)
INGEST_QUARANTINE = Table("ingest_quarantine")
ENRICHED = Table("enriched_transactions")
ACCOUNTS = Table(
    "bank_accounts",
    key=("account_id",),
    resolve=merge_balances,
    view=lambda rows: rows.drop("known"),
)


@contextmanager
def screen_bookings(
    parsed: DataFrame, customers: DataFrame, accounts: DataFrame
) -> Iterator[DataFrame]:
    """Check the booked table's not-null and foreign key constraints and yield messages with a `reason` (null if valid).

    Only distinct keys are looked up. The messages themselves are shuffled only if the set of unknown keys is very large.
    """
    violations = {
        f"no_{name}": F.col(name).isNull()
        for name in ("txn_id", "txn_type", "direction")
    }
    validated = parsed
    foreign_keys = parsed.unpivot([], ["customer_id", "account_id"], "field", "id")
    with ExitStack() as stack:
        distinct_keys = stack.enter_context(
            cached(foreign_keys.dropna().distinct(), now=True)
        )
        for entity, reference_table in (("customer", customers), ("account", accounts)):
            key, violation = f"{entity}_id", f"unknown_{entity}"
            keys = distinct_keys.filter(F.col("field") == key).select(
                F.col("id").alias(key)
            )
            matched_keys = filter_by_keys(
                reference_table.select(key), keys, are_distinct=True
            )
            unknown_keys = keys.join(matched_keys, key, "left_anti").withColumn(
                violation, F.lit(True)
            )
            validated = skew_join(
                validated,
                stack.enter_context(cached(unknown_keys, now=True)),
                [key],
                "left",
            )
            violations[violation] = F.col(violation)
        yield validated.withColumn("reason", rejection_reason(violations))


def stream_txn_ingest(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Validate messages from the transaction topic and upsert them by id into a copy of the booked table.

    The stored table has all columns; the returned DataFrame omits `DESCRIPTIVE_FIELDS`.
    """
    job = StreamJob(spark, data_dir, "txn_ingest", run)
    null_offset = F.lit(None).cast("long")
    job.seed(
        BOOKED,
        job.table("bank_transactions").withColumns(
            {"log_offset": null_offset, "first_offset": null_offset}
        ),
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> DataFrame:
        reference_tables = job.table("bank_customers"), job.table("bank_accounts")
        with cached(parse_messages(batch)) as parsed, screen_bookings(
            parsed, *reference_tables
        ) as validated:
            tx.append(INGEST_QUARANTINE, rejected(validated))
            first_seen_columns = {
                "created_at": F.col("received_at"),
                "first_offset": F.col("log_offset"),
            }
            return tx.upsert(
                BOOKED,
                merge_bookings(
                    filter_valid_messages(validated).withColumns(first_seen_columns)
                ),
            )

    job.each_batch(job.source("txn_messages"), process_batch)
    return job.store.snapshot().read_without(BOOKED, *DESCRIPTIVE_FIELDS)


def stream_enrich_live_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    lookup: str | None = None,
    lookup_updates: str | None = None,
) -> DataFrame:
    """Enrich streamed transactions with the merchant risk as of each transaction's timestamp.

    The lookup and its updates are reloaded for every micro-batch, so changes take effect without a restart.
    """
    job = StreamJob(spark, data_dir, "enrich_live_lookup", run)

    def process_batch(tx: Transaction, batch: DataFrame) -> DataFrame:
        risk_lookup = read_lookup(spark, data_dir, lookup, job.store)
        updates = job.table("merchant_risk_updates", lookup_updates)
        return tx.append(ENRICHED, with_point_in_time_risk(batch, risk_lookup, updates))

    job.each_batch(job.source("bank_transactions"), process_batch)
    risk_columns = ("merchant_risk_score", "merchant_risk_category", "update_seq")
    return job.store.read(ENRICHED).select(
        "txn_id", MCC_COLUMN, "txn_timestamp", *risk_columns
    )


def stream_account_balances(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Upsert the balance feed into a copy of the accounts table, ignoring stale and duplicate updates."""
    job = StreamJob(spark, data_dir, "account_balances", run)
    job.seed(
        ACCOUNTS,
        conform_to_schema(job.table("bank_accounts"), ACCOUNT_ROW).withColumn(
            "known", F.lit(True)
        ),
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> DataFrame:
        updates = batch.dropna(subset=["account_id", "balance", "updated_at"])
        return tx.upsert(
            ACCOUNTS, merge_balances(updates.withColumn("known", F.lit(False)))
        )

    job.each_batch(job.source("account_updates"), process_batch)
    return job.store.read(ACCOUNTS)
