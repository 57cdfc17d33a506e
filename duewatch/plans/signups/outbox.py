"""Transactional outbox: write events atomically with their source rows, then route, replay and reconcile them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.evaluation import evaluate_once
from duewatch.functions.json_text import parse_object
from duewatch.functions.text import stable_id
from duewatch.functions.times import format_utc
from duewatch.operators.lineage import cached
from duewatch.operators.sizing import ensure_parallelism
from duewatch.operators.unions import union_all
from duewatch.plans.signups.changes import (
    SIGNUPS,
    read_signup_changes,
    to_replica_upserts,
    replica_table,
)
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_table

# Consumers of the outbox topics depend on these values.
TOPIC_PREFIX = "outbox.event."
CUSTOMER_AGGREGATE_TYPE = "Customer"
CREATED = "CustomerCreated"
UPDATED = "CustomerUpdated"

SIGNUP_CUSTOMERS = replica_table("signup_customers")
OUTBOX_EVENTS = Table("outbox_events", key=("id",))


def build_outbox_events(changes: DataFrame) -> DataFrame:
    """Build an outbox event for each create and update, with a deterministic id derived from the message digest."""

    def build_payload(*fields: str, time_col: str) -> Column:
        return F.to_json(
            F.struct(*fields, format_utc(time_col).alias(time_col)),
            {"ignoreNullFields": "false"},
        )

    is_create = F.col("op") == "c"
    created_payload = build_payload("id", "name", "email", time_col="created_at")
    updated_payload = build_payload("id", "email", time_col="updated_at")
    return (
        changes.filter(F.col("op").isin("c", "u"))
        .select("log_offset", "digest", "op", *SIGNUPS.values(F.col("after")))
        .select(
            "log_offset",
            stable_id(F.hex("digest")).alias("id"),
            F.lit(CUSTOMER_AGGREGATE_TYPE).alias("aggregatetype"),
            F.col("id").cast("string").alias("aggregateid"),
            F.when(is_create, CREATED).otherwise(UPDATED).alias("type"),
            F.when(is_create, created_payload)
            .otherwise(updated_payload)
            .alias("payload"),
            "email",
            F.when(is_create, F.col("created_at"))
            .otherwise(F.col("updated_at"))
            .alias("event_time"),
        )
    )


def with_payload_fields(outbox: DataFrame) -> DataFrame:
    """Add `payload_id`, `name` and `email` from the payload's top-level fields.

    A value is null if its field is missing or the payload is not a JSON object.
    """
    fields = evaluate_once(
        parse_object("payload", "id string, name string, email string")
    ).alias("_fields")
    return outbox.select("*", fields).select(
        *outbox.columns,
        F.col("_fields.id").try_cast("long").alias("payload_id"),
        "_fields.name",
        "_fields.email",
    )


def route_events(outbox: DataFrame) -> DataFrame:
    """Assign each event a topic by aggregate type, with its aggregate id as the message key. Supports streaming."""
    return with_payload_fields(outbox).select(
        "id",
        F.concat(F.lit(TOPIC_PREFIX), "aggregatetype").alias("topic"),
        F.col("aggregateid").alias("msg_key"),
        "type",
        "payload",
        "created_at",
        "payload_id",
        "name",
        "email",
    )


def replay_customers(outbox: DataFrame) -> DataFrame:
    """Replay outbox events into each customer's current state, keeping the latest non-null value of each field."""
    event_order = F.struct("created_at", F.col("type") == UPDATED, "id")

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), event_order)).alias(name)

    return (
        _parse_customer_events(outbox)
        .groupBy("aggregateid")
        .agg(
            last_non_null("name"),
            last_non_null("email"),
            F.bool_or(F.col("type") == CREATED).alias("has_creation"),
            F.count("*").alias("event_count"),
            F.max("created_at").alias("last_event_at"),
        )
    )


def find_unmatched_events(changes: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return count mismatches between the CDC log and the outbox, by customer, event type and email."""
    expected = build_outbox_events(changes).select(
        "aggregateid", "type", "email", F.lit(True).alias("in_log")
    )
    actual = _parse_customer_events(outbox).select(
        "aggregateid", "type", "email", F.lit(True).alias("in_outbox")
    )
    return (
        union_all(expected, actual)
        .fillna({"email": ""})
        .groupBy("aggregateid", "type", "email")
        .agg(
            F.count("in_log").alias("change_count"),
            F.count("in_outbox").alias("event_count"),
        )
        .filter(F.col("change_count") != F.col("event_count"))
    )


def _parse_customer_events(outbox: DataFrame) -> DataFrame:
    is_customer_event = (F.col("aggregatetype") == CUSTOMER_AGGREGATE_TYPE) & F.col(
        "type"
    ).isin(CREATED, UPDATED)
    return with_payload_fields(ensure_parallelism(outbox.filter(is_customer_event)))


def outbox_events_from_changes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write outbox events for customer creates and updates in the same transaction as the customer rows."""
    store = Store(spark, store_dir)
    with cached(
        read_signup_changes(spark, data_dir)
    ) as changes, store.transaction() as tx:
        tx.upsert(SIGNUP_CUSTOMERS, to_replica_upserts(changes))
        tx.insert_missing(OUTBOX_EVENTS, build_outbox_events(changes))
    return store.read(OUTBOX_EVENTS)


def outbox_replay_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a consumer's view of the customers from outbox events alone."""
    return replay_customers(read_table(spark, data_dir, "outbox"))


def cdc_outbox_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every create or update in the CDC log has exactly one outbox event, and vice versa."""
    return find_unmatched_events(
        read_signup_changes(spark, data_dir), read_table(spark, data_dir, "outbox")
    )
