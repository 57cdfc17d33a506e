"""Watermarked rolling feature vectors, emitted once in event-time order and never updated.

Intended for append-only consumers. Messages older than the watermark are dropped permanently;
use `stream_feature_history` to include late data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.times import WEEK, to_micros, to_millis
from duewatch.operators.latest import latest_per_key
from duewatch.operators.unions import union_all
from duewatch.plans.features import rolling
from duewatch.plans.features.backfills import WATERMARK_DELAY
from duewatch.plans.transactions.enrichment import with_merchant_risk
from duewatch.plans.transactions.messages import (
    FEATURE_FIELDS,
    QUARANTINE,
    filter_valid_messages,
    rejected,
    validate_messages,
)
from duewatch.sources.store import Table, Transaction
from duewatch.streaming.features import load_lookup_snapshot
from duewatch.streaming.runner import Run, StreamJob

PENDING_WINDOW_EVENTS = Table("due_edges")
WINDOW_TOTALS = Table("window_totals", key=("customer_id",), sorted_by="customer_id")
FINAL_VECTORS = Table(
    "final_vectors",
    view=lambda sums: sums.select(*rolling.timeline_columns()),
    time="timestamp_ms",
    weekly=True,
)


def due_edges(
    added: DataFrame, delay: timedelta = WATERMARK_DELAY, window: timedelta = WEEK
) -> DataFrame:
    """Emit each contribution's arrival and expiry events once the watermark passes them.

    Each event is buffered in Spark's state store as a session window that starts at the transaction time and ends
    just after the event is due, so the session acts as an event-time timer. State is keyed by customer and
    millisecond, which spreads a high-volume customer's state across all tasks.
    """
    on_time = (
        added.withColumn(
            "event_time", F.timestamp_millis("timestamp_ms")
        ).withWatermark("event_time", f"{to_millis(delay)} milliseconds")
        # Drop late rows before splitting them into events; otherwise their expiries would still count as on time.
        .dropDuplicates(["log_offset", "event_time"])
    )
    gap_duration = F.when(
        F.col("is_expiry"), f"{to_micros(window) + 1} microseconds"
    ).otherwise("1 microsecond")
    return (
        rolling.build_window_events(on_time, window)
        .groupBy(
            "customer_id",
            "timestamp_ms",
            "is_expiry",
            F.session_window("event_time", gap_duration),
        )
        .agg(
            *[F.max_by(name, "log_offset").alias(name) for name in rolling.SUM_COLUMNS]
        )
        .drop("session_window")
    )


def apply_edges(tx: Transaction, batch: DataFrame) -> DataFrame:
    """Quarantine rejected messages, apply due window events to each customer's totals, and return the new vectors."""
    # Materialize the batch so it is read only once, because each read runs the stateful operators.
    batch = tx.replace(PENDING_WINDOW_EVENTS, batch)
    tx.upsert(QUARANTINE, rejected(batch))
    events = batch.filter(F.isnull("reason")).select(
        "customer_id", "timestamp_ms", "is_expiry", *rolling.SUM_COLUMNS
    )
    rows = events.withColumn("is_new", F.lit(True))
    if tx.has(WINDOW_TOTALS):
        rows = union_all(rows, tx.lookup(WINDOW_TOTALS, rows.select("customer_id")))
    sums = rolling.compute_window_sums(rows).filter("is_new").drop("is_new")
    stored = tx.append(FINAL_VECTORS, rolling.cast_sum_columns(sums))
    tx.upsert(
        WINDOW_TOTALS,
        latest_per_key(stored, ["customer_id"], ["timestamp_ms", "is_expiry"]),
    )
    return FINAL_VECTORS.view(stored)


def stream_final_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    lookup: str | None = None,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append each customer's vector at every arrival and expiry that the watermark has passed.

    Invalid messages are quarantined. Spark reports late messages as `numRowsDroppedByWatermark`.
    """
    job = StreamJob(spark, data_dir, "final_vectors", run)
    validated = validate_messages(job.source("txn_messages"), FEATURE_FIELDS)
    added = rolling.contributions(
        with_merchant_risk(
            filter_valid_messages(validated), load_lookup_snapshot(job, lookup)
        ),
        "log_offset",
    )
    job.each_batch(union_all(due_edges(added, delay), rejected(validated)), apply_edges)
    return job.store.read(FINAL_VECTORS)
