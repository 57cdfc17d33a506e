"""Streaming features: the latest rolling feature vector per customer, the vector history, and the savings change."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.times import from_millis, instant
from duewatch.operators.joins import skew_join
from duewatch.operators.latest import latest_per_key
from duewatch.operators.lineage import cached
from duewatch.operators.unions import union_all
from duewatch.plans.accounts.savings import (
    PCT_CHANGE_COLUMN,
    compute_change_per_customer,
    get_customer_savings_reports,
    reports_that_matter,
)
from duewatch.plans.feature_store.history import (
    STREAM,
    last_writer_property,
    with_feature_timestamp,
    write_history,
)
from duewatch.plans.feature_store.materialization import to_key_value_records
from duewatch.plans.feature_store.views import LIVE_VALUE, TRANSACTION_VIEW
from duewatch.plans.features import rolling
from duewatch.plans.merchants.lookup import read_lookup
from duewatch.plans.transactions import messages
from duewatch.plans.transactions.enrichment import with_merchant_risk
from duewatch.sources.sinks import make_redis_client_factory, send_key_values
from duewatch.sources.store import Table, Transaction
from duewatch.sources.tables import conform_to_schema
from duewatch.streaming.ledger import INSTANT, WINDOW_MS, Ledger, get_start_times
from duewatch.streaming.runner import Run, StreamJob

LIVE_LEDGER = Table("live_contributions", time="timestamp_ms", sorted_by="customer_id")
LIVE_TOTALS = Table("live_totals", key=("customer_id",), sorted_by="customer_id")

FULL_LEDGER = Table("all_contributions", time="timestamp_ms", sorted_by="customer_id")
VECTOR_HISTORY = Table(
    "vector_history", key=(*INSTANT, "kind"), time="timestamp_ms", weekly=True
)

SAVINGS_REPORTS = Table(
    "savings_reports", resolve=reports_that_matter, sorted_by="customer_id"
)
SAVINGS_FEATURE = Table("savings_feature", key=("customer_id",))


def load_lookup_snapshot(job: StreamJob, location: str | None) -> DataFrame:
    """Return a snapshot of the merchant risk lookup taken at job startup."""
    return job.pinned(
        "merchant_risk_scores",
        read_lookup(job.spark, job.data_dir, location, job.store),
    )


@contextmanager
def batch_contributions(
    tx: Transaction, batch: DataFrame, lookup: DataFrame
) -> Iterator[DataFrame]:
    """Quarantine invalid messages and yield the latest valid contribution per customer and millisecond."""
    validated = messages.validate_messages(batch, messages.FEATURE_FIELDS)
    with cached(messages.clear_valid_raw_text(validated)) as validated:
        tx.upsert(messages.QUARANTINE, messages.rejected(validated))
        added = rolling.contributions(
            with_merchant_risk(messages.filter_valid_messages(validated), lookup),
            "log_offset",
        )
        with cached(latest_per_key(added, INSTANT, ["log_offset"])) as deduplicated:
            yield deduplicated


def update_latest_vectors(ledger: Ledger, added: DataFrame) -> DataFrame:
    """Upsert and return the feature vectors of customers with a new or expired transaction.

    Expiries are applied only once the watermark reaches them. During that one-minute delay, the stored totals can
    include transactions that are already outside a newer transaction's window, so those are subtracted here.
    """
    totals = _update_totals(ledger, added)
    pending_expiry = ledger.entries(
        ledger.clock.expired_until + 1, ledger.clock.now - WINDOW_MS
    )
    with_due_time = skew_join(
        pending_expiry, totals.select("customer_id", "due_ms"), ["customer_id"]
    )
    outside_window = with_due_time.filter(
        F.col("timestamp_ms") < F.col("due_ms") - WINDOW_MS
    )
    vectors = (
        union_all(totals, rolling.negate_contributions(outside_window))
        .groupBy("customer_id", "due_ms")
        .agg(*rolling.sum_aggregates())
        .select(
            "customer_id",
            F.col("due_ms").alias("timestamp_ms"),
            *rolling.feature_columns(),
        )
    )
    ledger.forget_expired()
    rows = with_feature_timestamp(vectors).withColumn(
        "run_end", instant(from_millis(ledger.clock.now))
    )
    return _as_vectors(_upsert_online(ledger.tx, rows))


def _upsert_online(tx: Transaction, rows: DataFrame) -> DataFrame:
    return tx.upsert(
        TRANSACTION_VIEW.online_table,
        conform_to_schema(rows, TRANSACTION_VIEW.online_schema),
    )


def _as_vectors(online_rows: DataFrame) -> DataFrame:
    timestamp_ms = F.unix_millis("feature_timestamp").alias("timestamp_ms")
    return online_rows.dropna(subset="feature_timestamp").select(
        "customer_id", timestamp_ms, *rolling.ROLLING_FEATURES
    )


def _update_totals(ledger: Ledger, added: DataFrame) -> DataFrame:
    """Update each customer's totals incrementally by adding new contributions and subtracting expired ones.

    `due_ms` is the time of the customer's latest arrival or due expiry. A message over a week late affects only `due_ms`.
    """
    tx = ledger.tx
    timestamp_ms = F.col("timestamp_ms")
    is_in_window = timestamp_ms > ledger.clock.expired_until
    deltas = union_all(
        ledger.post_replacing(added.filter(is_in_window)).withColumn(
            "due_ms", timestamp_ms
        ),
        rolling.negate_contributions(ledger.newly_expired()).withColumn(
            "due_ms", timestamp_ms + WINDOW_MS
        ),
        added.filter(~is_in_window).select(
            "customer_id", (timestamp_ms + WINDOW_MS).alias("due_ms")
        ),
    )
    if tx.has(LIVE_TOTALS):
        deltas = union_all(deltas, tx.lookup(LIVE_TOTALS, deltas.select("customer_id")))
    return tx.upsert(
        LIVE_TOTALS,
        deltas.groupBy("customer_id").agg(
            F.max("due_ms").alias("due_ms"), *rolling.sum_aggregates()
        ),
    )


@contextmanager
def changed_vectors(
    ledger: Ledger, added: DataFrame, closing: bool = False
) -> Iterator[DataFrame]:
    """Append a batch to the ledger and yield each affected customer's vectors from their earliest new arrival or expiry.

    With `closing` (for zero-delay ledgers), yield only the final vector per timestamp and omit the `kind` column.
    """
    timestamp_ms = F.col("timestamp_ms")
    arrivals = ledger.post_replacing(added).select(*INSTANT)
    expiries = ledger.newly_expired().select("customer_id", timestamp_ms + WINDOW_MS)
    is_due = ~F.col("is_expiry") | (timestamp_ms <= ledger.clock.watermark)
    with cached(get_start_times(arrivals.union(expiries)), now=True) as starts:
        vectors = (
            ledger.sums_since(starts, closing)
            .filter(is_due)
            .select(*rolling.timeline_columns())
        )
        yield vectors.drop("kind") if closing else vectors


def update_savings(tx: Transaction, updates: DataFrame) -> DataFrame:
    """Recompute the savings feature for customers with a report in the batch and upsert it to the online table."""
    customer_ids = tx.append(
        SAVINGS_REPORTS, get_customer_savings_reports(updates)
    ).select("customer_id")
    changes = tx.upsert(
        SAVINGS_FEATURE,
        compute_change_per_customer(tx.lookup(SAVINGS_REPORTS, customer_ids)),
    )
    live_value = F.struct(F.timestamp_millis("timestamp_ms"), PCT_CHANGE_COLUMN)
    _upsert_online(tx, changes.select("customer_id", live_value.alias(LIVE_VALUE)))
    return changes


def stream_feature_engineering(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    lookup: str | None = None,
    key_value_url: str | None = None,
) -> DataFrame:
    """Parse the transaction topic, add merchant risk and maintain the seven rolling features for each customer.

    The latest values are written to the online table that the scorer reads. Late messages are included, and the
    features of inactive customers decay to zero.
    `lookup` is a table or store location. It defaults to the lookup in the job's own store, or else the input table.
    If `key_value_url` is set, changed vectors are also sent to that server.
    """
    job = StreamJob(spark, data_dir, "feature_engineering", run)
    risk_lookup = load_lookup_snapshot(job, lookup)

    def process_batch(tx: Transaction, batch: DataFrame) -> DataFrame:
        with batch_contributions(tx, batch, risk_lookup) as added:
            vectors = update_latest_vectors(Ledger(tx, LIVE_LEDGER, added), added)
        if key_value_url:
            send_key_values(
                to_key_value_records(vectors), make_redis_client_factory(key_value_url)
            )
        return vectors

    job.each_batch(job.source("txn_messages"), process_batch)
    return _as_vectors(job.store.read(TRANSACTION_VIEW.online_table))


def stream_feature_history(
    spark: SparkSession, data_dir: str, *, run: Run = Run(), lookup: str | None = None
) -> DataFrame:
    """Write the vector at every arrival and expiry to the offline history, correcting it when late messages arrive.

    Like other history writers, a new run restores any of its rows that other jobs have since overwritten.
    """
    job = StreamJob(spark, data_dir, "feature_history", run)
    risk_lookup = load_lookup_snapshot(job, lookup)
    with job.store.transaction() as tx:
        if (
            tx.has(VECTOR_HISTORY)
            and tx.properties.get(last_writer_property(TRANSACTION_VIEW)) != STREAM
        ):
            write_history(
                tx,
                TRANSACTION_VIEW,
                with_feature_timestamp(tx.read(VECTOR_HISTORY)),
                STREAM,
            )

    def process_batch(tx: Transaction, batch: DataFrame) -> DataFrame:
        with batch_contributions(tx, batch, risk_lookup) as added:
            ledger = Ledger(tx, FULL_LEDGER, added)
            with changed_vectors(ledger, added) as changed:
                vectors = tx.upsert(VECTOR_HISTORY, changed)
        write_history(tx, TRANSACTION_VIEW, with_feature_timestamp(vectors), STREAM)
        return vectors

    job.each_batch(job.source("txn_messages"), process_batch)
    return job.store.read(VECTOR_HISTORY)


def stream_savings_feature(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Maintain each customer's 7-day percentage change in total savings from the balance feed."""
    job = StreamJob(spark, data_dir, "savings_feature", run)
    job.each_batch(job.source("account_updates"), update_savings)
    return job.store.read(SAVINGS_FEATURE)
