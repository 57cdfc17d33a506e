"""Decode, validate, quarantine and encode messages in the transaction topic's wire format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.evaluation import evaluate_once
from duewatch.functions.json_text import (
    strip_number_markers,
    is_number,
    parse_object,
    to_json_message,
    quote_numbers,
)
from duewatch.functions.numbers import MONEY_TYPE, parse_decimal
from duewatch.functions.times import from_epoch_seconds, parse_zoned_iso
from duewatch.operators.sizing import ensure_parallelism
from duewatch.sources.sinks import send_to_kafka
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_table

TOPIC = "transactions"
MESSAGE_COLUMNS = ("log_offset", "msg_key", "msg_value", "received_at")

# The fields of a transaction message, in serialization order.
PAYLOAD_FIELDS = (
    "txn_id",
    "customer_id",
    "account_id",
    "txn_type",
    "amount",
    "currency",
    "merchant_id",
    "merchant_category_code",
    "merchant_name",
    "direction",
    "status",
    "channel",
    "description",
    "txn_timestamp",
)

# Parsing dominates the cost of reading the topic, so jobs request only the text fields they need.
TYPED_FIELDS = ("amount", "txn_timestamp")
TEXT_FIELDS = tuple(name for name in PAYLOAD_FIELDS if name not in TYPED_FIELDS)
FEATURE_FIELDS = (
    "customer_id",
    "txn_type",
    "merchant_category_code",
    "direction",
    "status",
)

QUARANTINE = Table("txn_quarantine", key=("log_offset",))
OUTGOING_MESSAGES = Table("txn_messages")


def parse_messages(
    messages: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Add `well_formed`, `amount`, `txn_timestamp` and the `text_fields` to each message. Unparseable fields are null.

    Amounts may be numbers or numeric strings. Timestamps may be numeric epoch seconds or zoned ISO-8601 strings.
    """
    schema = ", ".join(f"{name} string" for name in (*text_fields, *TYPED_FIELDS))
    parsed_json = parse_object(quote_numbers("msg_value"), schema)
    document = F.col("_document")
    raw_timestamp = document["txn_timestamp"]
    epoch_timestamp = from_epoch_seconds(
        parse_decimal(strip_number_markers(raw_timestamp), "decimal(38,26)")
    )
    typed_struct = F.struct(
        document.isNotNull().alias("well_formed"),
        parse_decimal(strip_number_markers(document["amount"]), MONEY_TYPE).alias(
            "amount"
        ),
        F.when(is_number(raw_timestamp), epoch_timestamp)
        .otherwise(parse_zoned_iso(raw_timestamp))
        .alias("txn_timestamp"),
    )
    text_cols = [
        strip_number_markers(document[name]).alias(name) for name in text_fields
    ]
    return (
        ensure_parallelism(messages)
        .select(*MESSAGE_COLUMNS, evaluate_once(parsed_json).alias("_document"))
        .select(
            *MESSAGE_COLUMNS, *text_cols, evaluate_once(typed_struct).alias("_typed")
        )
        .select(*MESSAGE_COLUMNS, *text_fields, "_typed.*")
    )


def rejection_reason(extra_checks: Mapping[str, Column]) -> Column:
    """Return the first rejection reason that applies to a parsed message, or null if it is valid.

    `extra_checks` maps reasons to failure conditions, applied after the syntax checks and before the value checks.
    """
    checks = {
        "empty": F.coalesce(F.trim("msg_value"), F.lit("")) == "",
        "malformed": ~F.col("well_formed"),
        **extra_checks,
        "bad_amount": F.col("amount").isNull(),
        "bad_timestamp": F.col("txn_timestamp").isNull(),
    }
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in checks.items()]
    )


def validate_messages(
    messages: DataFrame, text_fields: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Parse messages and add a rejection `reason`, which is null if the message is valid for feature computation."""
    reason = rejection_reason({"no_customer": F.col("customer_id").isNull()})
    return parse_messages(messages, text_fields).withColumn("reason", reason)


def clear_valid_raw_text(validated: DataFrame) -> DataFrame:
    """Null out `msg_value` for valid messages to make the batch cheaper to cache. Only rejected messages need it."""
    return validated.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the parsed fields of messages that passed validation."""
    payload_cols = [name for name in PAYLOAD_FIELDS if name in validated.columns]
    return validated.filter(F.col("reason").isNull()).select(
        "log_offset", *payload_cols, "received_at"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, each with its rejection `reason`."""
    return validated.dropna(subset="reason").select(
        "log_offset", "reason", "msg_key", "msg_value", "received_at"
    )


def read_quarantined_messages(store: Store, table: Table = QUARANTINE) -> DataFrame:
    """Read quarantined messages with the source topic's schema so they can be repaired and replayed."""
    return store.read(table).select(*MESSAGE_COLUMNS)


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Serialize each transaction as a JSON message keyed by customer. Values round-trip exactly."""
    return transactions.select(
        "txn_id",
        F.lit(TOPIC).alias("topic"),
        F.col("customer_id").alias("msg_key"),
        to_json_message(PAYLOAD_FIELDS[:-1], "txn_timestamp").alias("msg_value"),
    )


def txn_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw transaction messages into typed rows, skipping invalid messages without failing the job."""
    return filter_valid_messages(
        validate_messages(read_table(spark, data_dir, "txn_messages"), TEXT_FIELDS)
    ).drop("received_at")


def txn_rejects(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that are invalid for feature computation, with their rejection reason and raw payload."""
    store = Store(spark, store_dir)
    with store.transaction() as tx:
        tx.upsert(
            QUARANTINE,
            rejected(validate_messages(read_table(spark, data_dir, "txn_messages"))),
        )
    return store.read(QUARANTINE)


def txn_encode_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    kafka_brokers: str | None = None,
) -> DataFrame:
    """Republish booked transactions as keyed JSON messages, for replays and backfills."""
    transactions = ensure_parallelism(read_table(spark, data_dir, "bank_transactions"))
    with Store(spark, store_dir).transaction() as tx:
        messages = tx.replace(OUTGOING_MESSAGES, encode_messages(transactions))
    if kafka_brokers:
        send_to_kafka(messages, kafka_brokers)
    return messages
