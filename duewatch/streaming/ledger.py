"""State for the rolling-feature streams: a persisted ledger of contributions and an event-time clock.

Spark's keyed state would drop messages older than the watermark and assign each customer to a single task. These
streams must include late messages, and one customer may produce a third of all traffic, so state is kept in a table
updated with ordinary DataFrame operators. Its rows are additive, which lets every task pre-aggregate them. The table is
partitioned by time and sorted by customer, so a micro-batch reads only the periods and customers that it can affect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.numbers import zero_if_null
from duewatch.functions.times import WEEK, from_millis, to_millis
from duewatch.operators.joins import MAX_NAMED_KEYS, pushdown_isin, skew_join
from duewatch.operators.sizing import is_small
from duewatch.plans.features import rolling
from duewatch.plans.features.backfills import WATERMARK_DELAY
from duewatch.sources.store import Snapshot, Table, Transaction

INSTANT = ["customer_id", "timestamp_ms"]
WINDOW_MS = to_millis(WEEK)
DELAY_MS = to_millis(WATERMARK_DELAY)


def rows_since(
    store: Snapshot,
    table: Table,
    starts: DataFrame,
    margin: timedelta = timedelta(0),
    read: Callable[..., DataFrame] = Snapshot.read,
) -> DataFrame:
    """Read each customer's rows from `start_ms - margin` onward in a partitioned table, joined with `starts`.

    The customer ids with the earliest start times are pushed down to the scan, so a few late messages don't force a
    full scan of older partitions. Pass `Snapshot.versions` as `read` to include superseded rows.
    """
    earliest_starts = (
        starts.select("customer_id", "start_ms")
        .orderBy("start_ms")
        .take(MAX_NAMED_KEYS + 1)
    )
    start_dates = [
        from_millis(row.start_ms - to_millis(margin)).date() for row in earliest_starts
    ] or [date.max]
    rows = read(store, table, start_dates[0])
    shifted_ms = table.epoch_millis(rows) + to_millis(margin)
    if not is_small(rows):
        customer_filter = pushdown_isin(
            "customer_id", [row.customer_id for row in earliest_starts]
        )
        if len(earliest_starts) <= MAX_NAMED_KEYS:
            rows = rows.filter(customer_filter)
        else:
            is_recent = shifted_ms >= earliest_starts[-1].start_ms
            older_rows = read(store, table, start_dates[0], start_dates[-1]).filter(
                customer_filter & ~is_recent
            )
            rows = older_rows.union(
                read(store, table, start_dates[-1]).filter(is_recent)
            )
    return skew_join(rows, starts, ["customer_id"]).filter(
        shifted_ms >= F.col("start_ms")
    )


def get_start_times(rows: DataFrame) -> DataFrame:
    """Return each customer's minimum `timestamp_ms` as `start_ms`."""
    return rows.groupBy("customer_id").agg(F.min("timestamp_ms").alias("start_ms"))


@dataclass(frozen=True)
class EventTimeClock:
    """Event-time progress for one micro-batch, in epoch milliseconds.

    before, now: the stream's maximum transaction time before and after the batch.
    delay: how long expiries are deferred to allow for late transactions.
    """

    before: int
    now: int
    delay: int

    @property
    def watermark(self) -> int:
        """The time at or before which expiries are due."""
        return self.now - self.delay

    @property
    def expired_until(self) -> int:
        """The expiry cutoff: transactions at or before this time have left the window."""
        return self.now - self.delay - WINDOW_MS

    @property
    def expired_before(self) -> int:
        """The inclusive expiry cutoff before this batch."""
        return self.before - self.delay - WINDOW_MS


class Ledger:
    """Access to a ledger table for one micro-batch. Initialization advances the clock to the latest contribution."""

    def __init__(
        self, tx: Transaction, table: Table, added: DataFrame, delay_ms: int = DELAY_MS
    ) -> None:
        self.tx, self.table = tx, table
        clock_property = f"{table.name}.clock"
        (batch_max_ms,) = added.agg(F.max("timestamp_ms")).first()
        if batch_max_ms is None:
            current_ms = tx.properties.get(clock_property, 0)
            self.clock = EventTimeClock(current_ms, current_ms, delay_ms)
        else:
            previous_ms = tx.properties.get(clock_property, batch_max_ms)
            self.clock = EventTimeClock(
                previous_ms, max(previous_ms, batch_max_ms), delay_ms
            )
            tx.properties[clock_property] = self.clock.now

    def entries(self, first_ms: int, last_ms: int) -> DataFrame:
        """Read the entries in an inclusive time range, pruning other partitions and row groups."""
        rows = self.tx.read(
            self.table, from_millis(first_ms).date(), from_millis(last_ms).date()
        )
        return rows.filter(F.col("timestamp_ms").between(first_ms, last_ms))

    def newly_expired(self) -> DataFrame:
        """Return the entries that expired from the window in this batch."""
        return self.entries(self.clock.expired_before + 1, self.clock.expired_until)

    def forget_expired(self) -> None:
        self.tx.forget_before(self.table, from_millis(self.clock.expired_until).date())

    def post_replacing(self, added: DataFrame) -> DataFrame:
        """Append contributions so that only the highest `log_offset` per customer and millisecond takes effect.

        A contribution that supersedes a stored one is appended as a delta. Stale contributions are skipped.
        """
        if self.tx.has(self.table):
            late_rows = added.filter(F.col("timestamp_ms") <= self.clock.before)
            candidates = rows_since(self.tx, self.table, get_start_times(late_rows))
            stored_totals = (
                skew_join(candidates, added.select(*INSTANT), INSTANT, "left_semi")
                .groupBy(*INSTANT)
                .agg(
                    F.struct(
                        F.max("log_offset").alias("log_offset"),
                        *rolling.sum_aggregates(),
                    ).alias("stored")
                )
            )
            previous = F.col("stored")
            added = (
                added.join(stored_totals, INSTANT, "left")
                .filter(
                    previous.isNull() | (F.col("log_offset") > previous["log_offset"])
                )
                .withColumns(
                    {
                        name: F.col(name) - zero_if_null(previous[name])
                        for name in rolling.SUM_COLUMNS
                    }
                )
                .drop("stored")
            )
        return self.tx.append(self.table, rolling.cast_sum_columns(added))

    def sums_since(self, starts: DataFrame, closing: bool = False) -> DataFrame:
        """Compute window sums at every window event for each customer in `starts`, from `start_ms` to `clock.now`.

        Earlier contributions still in the window are pre-aggregated into an initial event, so the number of rows to
        sort scales with the size of the change. The other columns of `starts` are included in every row.
        With `closing`, arrivals and expiries in the same millisecond are merged into a single event.
        """
        timestamp_ms = F.col("timestamp_ms")
        start_ms = F.col("start_ms")
        contributions = rows_since(self.tx, self.table, starts, WEEK).select(
            *starts.columns, timestamp_ms, *rolling.SUM_COLUMNS
        )
        events = (
            rolling.build_window_events(contributions)
            .filter(timestamp_ms <= self.clock.now)
            .withColumn("timestamp_ms", F.greatest(timestamp_ms, start_ms - 1))
        )
        if closing:
            events = events.withColumn("is_expiry", F.lit(True))
        merged = events.groupBy(*starts.columns, "timestamp_ms", "is_expiry").agg(
            *rolling.sum_aggregates()
        )
        return rolling.compute_window_sums(merged, guide=events).filter(
            timestamp_ms >= start_ms
        )
