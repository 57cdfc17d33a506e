"""Feature history maintenance: compaction and full rebuilds from the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF
from duewatch.functions.numbers import floor_div, zero_if_null
from duewatch.functions.times import (
    DAY,
    TimeGrid,
    as_utc,
    build_daily_grids,
    instant,
    to_micros,
    start_of_day,
    week_start,
)
from duewatch.operators.lineage import checkpoint_to_scratch
from duewatch.operators.unions import union_all
from duewatch.plans.accounts.savings import (
    compute_nightly_change,
    get_customer_savings_reports,
)
from duewatch.plans.feature_store.history import (
    REBUILD,
    to_history_rows,
    find_missing_rows,
    compacted_before_property,
)
from duewatch.plans.feature_store.materialization import (
    materialize,
    union_feature_views,
)
from duewatch.plans.feature_store.views import (
    HISTORY_KEY,
    NIGHTLY_VIEW,
    VIEWS,
    FeatureView,
)
from duewatch.plans.features.backfills import compute_daily_snapshots
from duewatch.plans.features.nightly import compute_nightly_features
from duewatch.plans.features.rolling import ROLLING_FEATURES, contributions
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.sources.store import Store
from duewatch.sources.tables import read_table

log = logging.getLogger(__name__)


def thinned_history(
    history: DataFrame, view: FeatureView, as_of: datetime
) -> DataFrame:
    """Keep all rows not yet expired at `as_of`, and downsample older ones to the latest per customer and week."""
    timestamp = F.col("feature_timestamp")
    is_unexpired = timestamp >= instant(as_utc(as_of) - view.ttl)
    weekly = (
        history.filter(~is_unexpired)
        .groupBy("customer_id", week_start(timestamp))
        .agg(
            F.max(F.struct(timestamp, *view.features, "writer")).alias("row"),
            (F.count("*") - 1).alias("replaced_rows"),
        )
        .select("customer_id", "row.*", "replaced_rows")
    )
    return (
        history.filter(is_unexpired)
        .withColumn("replaced_rows", F.lit(0))
        .unionByName(weekly)
    )


def rebuilt_history(
    customers: DataFrame,
    enriched: DataFrame,
    balances: DataFrame,
    periods: Sequence[TimeGrid],
) -> DataFrame:
    """Compute all eleven features for every customer at each midnight in `periods`."""
    join_keys = list(HISTORY_KEY)
    # Force sort-merge joins: size estimates ignore the per-night explode, so Spark would broadcast oversized inputs.
    vectors = compute_daily_snapshots(contributions(enriched)).hint("merge")
    reports = get_customer_savings_reports(balances)
    savings = union_all(
        *[compute_nightly_change(customers, reports, period) for period in periods]
    ).hint("merge")
    return (
        union_all(
            *[
                compute_nightly_features(customers, enriched, period.first, period.last)
                for period in periods
            ]
        )
        .join(vectors, join_keys, "left")
        .join(savings, join_keys, "left")
        .withColumns({name: zero_if_null(name) for name in ROLLING_FEATURES})
        .select(
            *join_keys, *[column for view in VIEWS for column in view.stored_columns()]
        )
    )


def _get_rebuild_schedule(
    transactions: DataFrame, first: datetime | None, last: datetime | None
) -> tuple[list[TimeGrid], datetime]:
    """Return the daily grids to rebuild (by default one per active period) and the timestamp to materialize online.

    A gap longer than the longest TTL ends a period, so a misdated row adds two nights rather than years.
    Without `last`, the latest period that has started is served, so a future-dated row can't empty an online table.
    """
    first, last = first and start_of_day(first), last and start_of_day(last)
    if first and last:
        return [TimeGrid(first, last)], last
    daily_counts = transactions.groupBy(
        floor_div(F.unix_micros("txn_timestamp"), to_micros(DAY)).alias("day")
    ).count()
    counts_by_day = dict(daily_counts.dropna().collect())
    active_periods = build_daily_grids(counts_by_day, NIGHTLY_VIEW.ttl) or [
        TimeGrid(AS_OF, AS_OF)
    ]
    periods = [
        TimeGrid(start_of_day(period.first), start_of_day(period.last + DAY))
        for period in active_periods
    ]
    if first:
        periods = [period for period in periods if period.last >= first] or periods[-1:]
        periods[0] = TimeGrid(first, periods[0].last)
    if last:
        periods = [period for period in periods if period.first <= last] or periods[:1]
        periods[-1] = TimeGrid(periods[-1].first, last)
    serving_period = next(
        (
            period
            for period in reversed(periods)
            if last or period.first <= datetime.now(UTC)
        ),
        periods[0],
    )
    for period in active_periods:
        if period.last < serving_period.first or period.first > serving_period.last:
            txn_count = sum(counts_by_day.get(day, 0) for day in period.epoch_days)
            message = "%d transactions from %s to %s lie outside the period that the online tables serve"
            log.warning(message, txn_count, period.first.date(), period.last.date())
    return periods, serving_period.end


def feature_history_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Split the shared offline table into one history per view and downsample expired rows.

    Rows that other jobs wrote to the history tables are compacted too. Both tables are replaced atomically.
    """
    offline = read_table(spark, data_dir, "customer_features_offline")
    compacted = {}
    with Store(spark, store_dir).transaction() as tx:
        for view in VIEWS:
            existing = (
                [tx.read(view.history_table)] if tx.has(view.history_table) else []
            )
            history = union_all(find_missing_rows(tx, view, offline), *existing)
            compacted[view] = checkpoint_to_scratch(
                thinned_history(history, view, as_of), "thinned-history"
            )
            tx.replace(view.history_table, compacted[view].drop("replaced_rows"))
            cutoff = to_micros(as_of) - to_micros(view.ttl)
            tx.properties[compacted_before_property(view)] = max(
                cutoff, tx.properties.get(compacted_before_property(view), cutoff)
            )
    return union_feature_views(compacted, offline.schema, "replaced_rows")


def feature_store_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    first_night: datetime | None = None,
    last_night: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Rebuild the offline history from transactions, balances and customers, and refresh the online tables.

    Readers see the old history and online tables until one commit replaces all four. Returns the new history.
    Without `first_night` and `last_night`, every active period is rebuilt, regardless of its transaction count.
    """
    periods, serving_time = _get_rebuild_schedule(
        read_table(spark, data_dir, "bank_transactions"), first_night, last_night
    )
    rebuilt = rebuilt_history(
        read_table(spark, data_dir, "bank_customers"),
        read_enriched(spark, data_dir),
        read_table(spark, data_dir, "account_updates"),
        periods,
    )
    rebuilt = checkpoint_to_scratch(rebuilt, "rebuilt-history")
    with Store(spark, store_dir).transaction() as tx:
        for view in VIEWS:
            tx.replace(view.history_table, to_history_rows(view, rebuilt, REBUILD))
            materialize(tx, view, serving_time, afresh=True)
    return rebuilt
