"""Streaming jobs for the sign-up service: windowed counts, a CDC customer table replica, and the outbox relay."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.times import to_micros
from duewatch.operators.lineage import cached
from duewatch.operators.scan import running_max, prefix_scan
from duewatch.operators.unions import union_all
from duewatch.plans.signups.changes import (
    SIGNUPS,
    CdcTableSchema,
    parse_envelopes,
    read_changes,
    to_replica_upserts,
    replica_table,
)
from duewatch.plans.signups.history import CREATION_WINDOW, assign_creation_windows
from duewatch.plans.signups.outbox import route_events
from duewatch.sources.sinks import to_kafka_records
from duewatch.sources.store import Table, Transaction
from duewatch.sources.streams import KAFKA_SCHEME, get_kafka_client_options
from duewatch.sources.tables import empty_table
from duewatch.streaming.runner import Run, StreamJob

CDC_WATERMARK_DELAY = timedelta(seconds=5)

# Zero counts are stored because they may need to overwrite a provisional count. They are filtered out on read.
WINDOW_COUNTS = Table(
    "signup_window_counts",
    key=("window_start",),
    view=lambda df: df.filter(F.col("customers_created") != 0),
)
PENDING_ROW_IMAGES = Table("signup_open_images")
MINUTE_COUNTS = Table("signups_per_minute", key=("window_start",))


def update_window_counts(
    tx: Transaction, messages: DataFrame, width: timedelta, delay: timedelta
) -> DataFrame:
    """Add a batch's on-time row images to the state and upsert the count of every window the batch closes.

    Spark's built-in watermark only advances between batches, so lateness would depend on batch size. This
    watermark advances with every change in log order. The state holds the row images of open windows, so a
    redelivered change is either deduplicated against the state or dropped as late.
    """
    closes_at = F.unix_micros("window_start") + to_micros(width + delay)
    with cached(assign_creation_windows(read_changes(messages), width)) as row_images:
        previous_max_time, max_time = _advance_clock(tx, row_images)
        is_late = F.coalesce(
            closes_at <= F.greatest("clock", previous_max_time), F.lit(False)
        )
        pending = (
            _with_prior_max_event_time(row_images)
            .filter(~is_late)
            .select("window_start", "digest", "weight")
        )
        if tx.has(PENDING_ROW_IMAGES):
            pending = union_all(pending, tx.read(PENDING_ROW_IMAGES)).distinct()
        with cached(pending):
            tx.replace(PENDING_ROW_IMAGES, pending.filter(closes_at > max_time))
            return tx.upsert(
                WINDOW_COUNTS,
                _compute_net_counts(
                    pending.filter(closes_at <= max_time), is_final=True
                ),
            )


def flush_open_windows(tx: Transaction) -> None:
    """Write provisional counts for open windows at the end of the input. They are overwritten if the stream resumes."""
    tx.upsert(
        WINDOW_COUNTS, _compute_net_counts(tx.read(PENDING_ROW_IMAGES), is_final=False)
    )


def _advance_clock(tx: Transaction, row_images: DataFrame) -> tuple[Column, Column]:
    """Update the log position and return the max creation time before and after this batch, in epoch microseconds."""
    position_key = f"{WINDOW_COUNTS.name}.position"
    previous_max_time, last_offset = (
        F.lit(value).cast("long")
        for value in tx.properties.get(position_key, [None, None])
    )
    max_time, max_offset, is_out_of_order = row_images.agg(
        F.greatest(F.max(F.unix_micros("created_at")), previous_max_time),
        F.greatest(F.max("log_offset"), last_offset),
        F.min("log_offset") < last_offset,
    ).first()
    if is_out_of_order:
        raise ValueError(
            "A micro-batch came out of log order, so it can't be told which of its changes are late"
        )
    tx.properties[position_key] = [max_time, max_offset]
    return previous_max_time, F.lit(max_time).cast("long")


def _with_prior_max_event_time(row_images: DataFrame) -> DataFrame:
    """Add the max creation time over the preceding changes in the batch, in epoch microseconds."""
    # A row image advances the watermark from the next offset, so one image of an update can't make the other late.
    event_times = row_images.select(
        (F.col("log_offset") + 1).alias("log_offset"),
        F.unix_micros("created_at").alias("clock"),
    )
    with_max_time = prefix_scan(
        union_all(row_images, event_times),
        [],
        ["log_offset"],
        {"clock": running_max(F.col("clock"))},
    )
    return with_max_time.dropna(subset="weight")


def _compute_net_counts(row_images: DataFrame, is_final: bool) -> DataFrame:
    counts = row_images.groupBy("window_start").agg(
        F.sum("weight").alias("customers_created")
    )
    return counts.withColumn("is_final", F.lit(is_final))


def signups_per_minute(messages: DataFrame, live_clock: bool = False) -> DataFrame:
    """Count customer inserts per minute of `received_at`, or of processing time if `live_clock` is set."""
    inserts = parse_envelopes(messages).filter(
        (F.col("op") == "c") & F.col("after").isNotNull()
    )
    if live_clock:
        # Rows are never late in processing time, so the watermark can safely evict state for past minutes.
        inserts = inserts.withColumn(
            "received_at", F.current_timestamp()
        ).withWatermark("received_at", "1 minute")
    return (
        inserts.groupBy(F.window("received_at", "1 minute"))
        .agg(F.count("*").alias("customer_count"))
        .select(F.unix_millis("window.start").alias("window_start"), "customer_count")
    )


def stream_cdc_window_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    width: timedelta = CREATION_WINDOW,
    delay: timedelta = CDC_WATERMARK_DELAY,
) -> DataFrame:
    """Count customers per 30-second window of creation time, with retractions and a 5-second watermark.

    Rows are sorted by log offset within a micro-batch. Offsets may interleave across files, so each batch reads all
    available files and `batch_limit` applies only to Kafka. If a change arrives after a higher offset was processed,
    the job fails before committing that batch.
    """
    if not (run.source or "").startswith(KAFKA_SCHEME):
        run = replace(run, batch_limit=None)
    job = StreamJob(spark, data_dir, "cdc_window_counts", run)
    job.each_batch(
        job.source("customer_cdc_messages"),
        partial(update_window_counts, width=width, delay=delay),
    )
    with job.store.transaction() as tx:
        flush_open_windows(tx)
    return job.store.read(WINDOW_COUNTS).drop("is_final")


def stream_customers_per_minute(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), live_clock: bool = False
) -> DataFrame:
    """Count customer inserts per minute of processing time."""
    job = StreamJob(spark, data_dir, "customers_per_minute", run)
    counts = signups_per_minute(job.source("customer_cdc_messages"), live_clock)
    job.each_batch(
        counts, lambda tx, batch: tx.upsert(MINUTE_COUNTS, batch), mode="update"
    )
    return job.store.read(MINUTE_COUNTS)


def stream_cdc_customer_table(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    row: CdcTableSchema = SIGNUPS,
) -> DataFrame:
    """Maintain a replica of the sign-up service's customer table from its CDC stream."""
    job = StreamJob(spark, data_dir, "cdc_customer_table", run)
    replica = replica_table("signup_customers", row)

    def process_batch(tx: Transaction, messages: DataFrame) -> DataFrame:
        return tx.upsert(replica, to_replica_upserts(read_changes(messages, row), row))

    job.each_batch(job.source("customer_cdc_messages"), process_batch)
    return job.store.read(replica)


def stream_outbox_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    destination: str | None = None,
) -> DataFrame:
    """Relay outbox rows to one topic per aggregate type, keyed by aggregate id, with the payload expanded.

    If `destination` is a directory, the output is partitioned by topic and written exactly once. If it is
    `kafka://<brokers>`, delivery is at least once and the returned DataFrame is empty.
    """
    job = StreamJob(spark, data_dir, "outbox_routing", run)
    routed = route_events(job.source("outbox"))
    destination = destination or f"{job.store.path}/topics"
    if destination.startswith(KAFKA_SCHEME):
        brokers = destination.removeprefix(KAFKA_SCHEME)
        records = to_kafka_records(routed.withColumnRenamed("payload", "msg_value"))
        job.finish(
            records.writeStream.format("kafka").options(
                **get_kafka_client_options(spark, brokers)
            ),
            echoed=routed,
        )
        return empty_table(spark, routed.schema)
    job.finish(
        routed.writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", destination),
        echoed=routed,
    )
    return spark.read.schema(routed.schema).parquet(destination).select(*routed.columns)
