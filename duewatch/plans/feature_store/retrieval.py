"""Feature retrieval: latest values, values as of a timestamp, and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF, FIRST_EXAMPLE_TIME, LAST_EXAMPLE_TIME
from duewatch.functions.times import WEEK, TimeGrid, as_utc, instant, add_duration
from duewatch.operators.joins import asof_join
from duewatch.operators.scan import ScanStep, last_non_null, prefix_scan
from duewatch.operators.sizing import is_small
from duewatch.operators.unions import union_all
from duewatch.plans.accounts.payments import LABEL_PERIOD, missed_payments
from duewatch.plans.feature_store.history import NIGHTLY, SNAPSHOT
from duewatch.plans.feature_store.views import (
    HISTORY_KEY,
    RISK_MODEL_SERVICE,
    SCORING_SERVICE,
    FeatureService,
    FeatureView,
)
from duewatch.sources.store import WRITE_ORDER, Snapshot, Store, Table
from duewatch.sources.tables import empty_table, from_rows, read_table, read_tables

EXAMPLES = Table("labelled_examples")


def get_latest_features(
    keys: DataFrame, history: DataFrame, service: FeatureService
) -> DataFrame:
    """Join each customer's latest row from every view, ignoring TTL. Unknown customers get nulls."""
    return _join_latest(keys, history, service).select(
        *keys.columns, *service.unpacked()
    )


def read_online(
    store: Snapshot, view: FeatureView, keys: DataFrame | None = None
) -> DataFrame:
    """Read a view's online table, or return an empty DataFrame if it hasn't been written yet.

    If `keys` is small, filter during the scan to avoid shuffling the whole table.
    """
    table = view.online_table
    if not store.has(table):
        return table.view(empty_table(store.spark, view.online_schema))
    return (
        store.lookup(table, keys.select("customer_id"))
        if keys is not None and is_small(keys)
        else store.read(table)
    )


def get_online_features(
    keys: DataFrame, store: Snapshot, service: FeatureService
) -> DataFrame:
    """Like `get_latest_features`, but read from the online tables instead of the history."""
    joined = keys
    for view in service.views:
        online = read_online(store, view, keys).select(
            "customer_id", service.row_of(view).alias(view.name)
        )
        joined = joined.join(online, "customer_id", "left")
    return joined.select(*keys.columns, *service.unpacked())


def to_keys_df(spark: SparkSession, keys: DataFrame | Sequence[str]) -> DataFrame:
    """Return the distinct, non-null `customer_id` values from a DataFrame or a list."""
    if not isinstance(keys, DataFrame):
        keys = from_rows(spark, [(key,) for key in keys], "customer_id string")
    return keys.select("customer_id").dropna().distinct()


def read_topic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct customer keys from the transaction topic."""
    return to_keys_df(
        spark,
        read_table(spark, data_dir, "txn_messages").withColumnRenamed(
            "msg_key", "customer_id"
        ),
    )


def get_serving_features(
    spark: SparkSession,
    data_dir: str,
    keys: DataFrame,
    service: FeatureService,
    store_dir: str | None,
) -> DataFrame:
    """Look up `keys` in the online tables if `store_dir` is set, otherwise in the offline history."""
    if store_dir:
        return get_online_features(keys, Store(spark, store_dir).snapshot(), service)
    return get_latest_features(
        keys, read_table(spark, data_dir, "customer_features_offline"), service
    )


def get_features_as_of(
    keys: DataFrame, history: DataFrame, service: FeatureService, as_of: datetime
) -> DataFrame:
    """Join each view's latest row that is within its TTL at `as_of`."""
    recent = history.filter(
        _feature_timestamp_between(as_utc(as_of) - service.longest_ttl, as_of)
    )
    return _mask_expired_features(
        _join_latest(keys, recent, service), service, instant(as_of), keys.columns
    )


def join_features_point_in_time(
    entity_df: DataFrame, time_col: str, history: DataFrame, service: FeatureService
) -> DataFrame:
    """Join each view's latest unexpired row as of each entity row's `time_col`, without leaking future values."""
    view_structs = {view.name: service.packed(view) for view in service.views}
    joined = asof_join(
        entity_df,
        history,
        ["customer_id"],
        F.col(time_col),
        F.col("feature_timestamp"),
        view_structs,
    )
    return _mask_expired_features(joined, service, F.col(time_col), entity_df.columns)


def join_stored_features_point_in_time(
    entity_df: DataFrame,
    time_col: str,
    store: Snapshot,
    service: FeatureService,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Like `join_features_point_in_time`, but read a store's history and add each row's source job as `<view>_writer`.

    The join's sort resolves duplicates (last write wins), so the history isn't deduplicated first.
    If `entity_df` is expensive to compute, pass a cheaper `guide` with the same hot keys and times for skew detection.
    """

    def read_view_history(view: FeatureView) -> DataFrame:
        table = view.history_table
        schema = f"{view.history_schema}, writer string, {WRITE_ORDER} int"
        versions = (
            store.versions(table)
            if store.has(table)
            else empty_table(store.spark, schema)
        )
        return versions.select(
            *HISTORY_KEY,
            WRITE_ORDER,
            "writer",
            service.row_of(view, "writer").alias(view.name),
        )

    history = union_all(*map(read_view_history, service.views))
    view_structs = {view.name: F.col(view.name) for view in service.views}
    # Jobs that write one row per customer per night can't create hot keys, so skew detection skips their files.
    skew_guides = entity_df if guide is None else guide, history.filter(
        ~F.col("writer").isin(SNAPSHOT, NIGHTLY)
    )
    time_cols = F.col(time_col), F.col("feature_timestamp")
    joined = asof_join(
        entity_df,
        history,
        ["customer_id"],
        *time_cols,
        view_structs,
        rank=WRITE_ORDER,
        guides=skew_guides,
    )
    writer_cols = [
        struct["writer"].alias(f"{name}_writer")
        for name, struct in view_structs.items()
    ]
    return _mask_expired_features(
        joined, service, F.col(time_col), [*entity_df.columns, *writer_cols]
    )


def get_features_at_history_times(
    history: DataFrame, time_col: str, service: FeatureService
) -> DataFrame:
    """Return the point-in-time features at each history row's own timestamp, aliased as `time_col`."""
    view_structs = [service.packed(view).alias(view.name) for view in service.views]
    df = history.select(
        "customer_id", F.col("feature_timestamp").alias(time_col), *view_structs
    )
    return forward_fill_features(df, time_col, service)


def forward_fill_features(
    df: DataFrame,
    time_col: str,
    service: FeatureService,
    *extra_steps: ScanStep,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill each view's struct column per customer and flatten it into features, nulling expired values.

    `extra_steps` run in the same `prefix_scan`, which also receives `guide`.
    """
    fill_aggs = {view.name: last_non_null(F.col(view.name)) for view in service.views}

    def flatten_features(filled: DataFrame) -> DataFrame:
        return _mask_expired_features(
            filled,
            service,
            F.col(time_col),
            [name for name in filled.columns if name not in fill_aggs],
        )

    return prefix_scan(
        df,
        ["customer_id"],
        [time_col],
        fill_aggs,
        flatten_features,
        *extra_steps,
        guide=guide,
    )


def labelled_examples(
    customers: DataFrame,
    history: DataFrame,
    transactions: DataFrame,
    service: FeatureService,
    grid: TimeGrid,
    label_period: timedelta = LABEL_PERIOD,
) -> DataFrame:
    """Build point-in-time features per customer and `observed_at`, labelled by any missed payment in `label_period`.

    History and missed payments are pre-aggregated by grid slot before sorting.
    """
    view_names = [view.name for view in service.views]
    slotted_history = history.filter(
        _feature_timestamp_between(as_utc(grid.first) - service.longest_ttl, grid.end)
    ).select(
        "customer_id",
        F.greatest(grid.slot_from("feature_timestamp"), F.lit(0)).alias("slot"),
        *[service.packed(view).alias(view.name) for view in service.views],
    )
    per_slot = (
        union_all(
            slotted_history, _get_positive_label_slots(transactions, grid, label_period)
        )
        .groupBy("customer_id", "slot")
        .agg(
            F.bool_or("missed").alias("missed"),
            *[F.max(name).alias(name) for name in view_names],
        )
    )
    spine = customers.select(
        "customer_id", F.lit(True).alias("asked"), grid.each_slot().alias("slot")
    )
    running_window = Window.partitionBy("customer_id").orderBy("slot")
    examples = (
        union_all(spine, per_slot)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in view_names
            }
        )
        .withColumn(
            "missed_payment",
            F.count("missed").over(running_window.rangeBetween(0, 0)) > 0,
        )
        .filter("asked")
        .withColumn("observed_at", grid.time_of(F.col("slot")))
    )
    masked = _mask_expired_features(
        examples,
        service,
        F.col("observed_at"),
        ["customer_id", "observed_at", "missed_payment"],
    )
    return masked.select(
        "customer_id", "observed_at", *service.features, "missed_payment"
    )


def _get_positive_label_slots(
    transactions: DataFrame, grid: TimeGrid, label_period: timedelta
) -> DataFrame:
    """Explode each missed payment into the slots whose label period contains it."""
    first = grid.slot_from(add_duration("txn_timestamp", -label_period))
    last = grid.slot_from("txn_timestamp") - 1
    return (
        missed_payments(transactions)
        .filter(
            F.col("txn_timestamp").between(
                instant(grid.first), instant(grid.end + label_period)
            )
            & (first <= last)
        )
        .select(
            "customer_id",
            F.lit(True).alias("missed"),
            F.explode(F.sequence(first, last)).alias("slot"),
        )
    )


def _feature_timestamp_between(first: datetime, last: datetime) -> Column:
    return F.col("feature_timestamp").between(instant(first), instant(last))


def _join_latest(
    keys: DataFrame, history: DataFrame, service: FeatureService
) -> DataFrame:
    """Join every view's latest row. One aggregation suffices because each struct's first field is its timestamp."""
    latest_aggs = [
        F.max(service.packed(view)).alias(view.name) for view in service.views
    ]
    return keys.join(
        history.groupBy("customer_id").agg(*latest_aggs), "customer_id", "left"
    )


def _mask_expired_features(
    df: DataFrame,
    service: FeatureService,
    as_of: Column,
    passthrough_cols: Sequence[Column | str],
) -> DataFrame:
    masked_structs = {
        v.name: F.when(
            v.is_fresh(F.col(v.name)["feature_timestamp"], as_of), F.col(v.name)
        )
        for v in service.views
    }
    return df.withColumns(masked_structs).select(*passthrough_cols, *service.unpacked())


def online_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = (),
    store_dir: str | None = None,
) -> DataFrame:
    """Look up the seven scoring features for a batch of customer `keys`, by default all on the transaction topic."""
    keys_df = to_keys_df(spark, keys) if keys else read_topic_keys(spark, data_dir)
    features = get_serving_features(
        spark, data_dir, keys_df, SCORING_SERVICE, store_dir
    )
    return features.select("customer_id", *SCORING_SERVICE.features)


def feature_service_vectors(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Assemble the risk model's eleven features from both views for every customer at `as_of`."""
    customers, history = read_tables(
        spark, data_dir, "bank_customers", "customer_features_offline"
    )
    return get_features_as_of(
        customers.select("customer_id"), history, RISK_MODEL_SERVICE, as_of
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Join each transaction to the stored features that were valid at its timestamp.

    Features come from the store's history if `store_dir` is set, otherwise from the offline input table.
    """
    transactions = read_table(spark, data_dir, "bank_transactions").select(
        "txn_id", "customer_id", "txn_timestamp"
    )
    if store_dir:
        store = Store(spark, store_dir).snapshot()
        joined = join_stored_features_point_in_time(
            transactions, "txn_timestamp", store, RISK_MODEL_SERVICE
        )
        return joined.drop(
            *[f"{view.name}_writer" for view in RISK_MODEL_SERVICE.views]
        )
    history = read_table(spark, data_dir, "customer_features_offline")
    return join_features_point_in_time(
        transactions, "txn_timestamp", history, RISK_MODEL_SERVICE
    )


def read_examples(
    spark: SparkSession, data_dir: str, service: FeatureService, grid: TimeGrid
) -> DataFrame:
    """Read the input tables and build `labelled_examples` from them."""
    tables = read_tables(
        spark,
        data_dir,
        "bank_customers",
        "customer_features_offline",
        "bank_transactions",
    )
    return labelled_examples(*tables, service, grid)


def labelled_feature_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = FIRST_EXAMPLE_TIME,
    last: datetime = LAST_EXAMPLE_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the risk model's training examples: weekly features per customer with a missed-payment label."""
    with Store(spark, store_dir).transaction() as tx:
        examples = tx.replace(
            EXAMPLES,
            read_examples(
                spark, data_dir, RISK_MODEL_SERVICE, TimeGrid(first, last, WEEK)
            ),
        )
    return examples
