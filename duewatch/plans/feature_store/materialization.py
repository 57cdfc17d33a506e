"""Feature materialization to the online tables, and the nightly refresh workflow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.defaults import AS_OF
from duewatch.functions.numbers import zero_if_null
from duewatch.functions.times import EPOCH, WEEK, as_utc, instant, to_micros
from duewatch.operators.latest import latest_per_key
from duewatch.operators.unions import union_all
from duewatch.plans.feature_store.history import (
    NIGHTLY,
    STORED,
    MaterializedRange,
    import_offline_rows,
    to_history_rows,
    write_history,
)
from duewatch.plans.feature_store.retrieval import read_online
from duewatch.plans.feature_store.views import (
    HISTORY_KEY,
    NIGHTLY_VIEW,
    TRANSACTION_VIEW,
    VIEWS,
    FeatureView,
)
from duewatch.plans.features.nightly import compute_nightly_features
from duewatch.plans.features.rolling import ROLLING_FEATURES
from duewatch.sources.schemas import SCHEMAS
from duewatch.sources.sinks import make_redis_client_factory, send_key_values
from duewatch.sources.store import Store, Table, Transaction
from duewatch.sources.tables import conform_to_schema, read_table, read_tables

KEY_PREFIX = "customer_features:"
DEFAULT_END_TIMES = (AS_OF - 2 * WEEK, AS_OF - WEEK, AS_OF)

KEY_VALUE_RECORDS = Table("customer_feature_records", key=("store_key",))


def to_online_rows(
    view: FeatureView, history: DataFrame, run_end: datetime
) -> DataFrame:
    """Return the latest history row for each customer, conformed to the view's online schema.

    On a timestamp tie, rows from the legacy system have lower priority.
    """
    latest = latest_per_key(
        history, ["customer_id"], ["feature_timestamp", F.col("writer") != STORED]
    )
    return conform_to_schema(
        latest.withColumn("run_end", instant(run_end)), view.online_schema
    )


def materialize(
    tx: Transaction,
    view: FeatureView,
    end: datetime,
    offline: DataFrame | None = None,
    afresh: bool = False,
) -> None:
    """Materialize the view's online table up to `end` from the store's history and an optional legacy table.

    The first run looks back one TTL. Later runs resume from the previous end, or from the earliest late-arriving
    row. `afresh` forces a full refresh, which ignores previous runs and overwrites the table.
    """
    ttl_start = to_micros(end) - to_micros(view.ttl)
    coverage = (not afresh and MaterializedRange.of(tx, view)) or MaterializedRange(
        ttl_start, ttl_start, ttl_start
    )
    start = EPOCH + timedelta(microseconds=coverage.resume_at)
    end = as_utc(end)
    sources = (
        [tx.read(view.history_table, start.date(), end.date())]
        if tx.has(view.history_table)
        else []
    )
    if offline is not None:
        sources.append(to_history_rows(view, offline.filter(view.has_values()), STORED))
    if not sources or coverage.end > to_micros(end):
        return
    in_range = union_all(*sources).filter(
        F.col("feature_timestamp").between(instant(start), instant(end))
    )
    updates = to_online_rows(view, in_range, end)
    if tx.has(view.online_table) and not afresh:
        # Skip unchanged rows so that they keep their original `run_end`.
        row_struct = F.struct(*HISTORY_KEY, *view.features)
        existing = tx.read(
            replace(
                view.online_table, view=lambda df: df.select(row_struct.alias("stored"))
            )
        )
        updates = updates.join(existing, row_struct == F.col("stored"), "left_anti")
    (tx.replace if afresh else tx.upsert)(view.online_table, updates)
    MaterializedRange(coverage.start, to_micros(end), to_micros(end)).save(tx, view)


def materialize_history(
    store: Store, end: datetime, offline: DataFrame | None = None
) -> None:
    """Run `materialize` for all views in a single transaction."""
    with store.transaction() as tx:
        for view in VIEWS:
            materialize(tx, view, end, offline)


def union_feature_views(
    dfs_by_view: Mapping[FeatureView, DataFrame], schema: StructType, *extra_cols: str
) -> DataFrame:
    """Union per-view DataFrames, adding a `feature_view` column and casting features to the types in `schema`."""
    view_dfs = [
        df.withColumn("feature_view", F.lit(view.name))
        for view, df in dfs_by_view.items()
    ]
    feature_cols = [
        F.col(name).try_cast(schema[name].dataType)
        for view in dfs_by_view
        for name in view.features
    ]
    return union_all(*view_dfs).select(
        "feature_view", *HISTORY_KEY, *extra_cols, *feature_cols
    )


def to_key_value_records(vectors: DataFrame) -> DataFrame:
    """Convert rolling feature vectors to key-value records: a `store_key` and a `fields` map of nine strings."""
    columns = {
        "customer_id": F.col("customer_id"),
        "timestamp_ms": F.col("timestamp_ms"),
        **{name: zero_if_null(name) for name in ROLLING_FEATURES},
    }
    fields = F.map_from_arrays(
        F.lit(list(columns)),
        F.array(*[column.cast("string") for column in columns.values()]),
    )
    return vectors.select(
        F.concat(F.lit(KEY_PREFIX), "customer_id").alias("store_key"),
        fields.alias("fields"),
    )


def materialize_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    ends: Sequence[datetime] = DEFAULT_END_TIMES,
    store_dir: str | None = None,
    store_only: bool = False,
) -> DataFrame:
    """Incrementally materialize each customer's latest features to the online tables, resuming from the last run.

    Features are read from the history written by other jobs and, unless `store_only`, from the offline input table.
    Each timestamp in `ends` is a separate run and commit. Returns the online rows cast to the offline table's types;
    values that overflow those types are null in the result, but are stored and served in full.
    """
    store = Store(spark, store_dir)
    schema = StructType.fromDDL(SCHEMAS["customer_features_offline"])
    offline = (
        None if store_only else read_table(spark, data_dir, "customer_features_offline")
    )
    for end in ends:
        materialize_history(store, end, offline)
    snapshot = store.snapshot()
    return union_feature_views(
        {view: read_online(snapshot, view) for view in VIEWS}, schema, "run_end"
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the daily workflow: compute the nightly features, upsert them into the history, then materialize.

    Each run backfills offline rows missing from the history, however late they arrived. Both commits are
    idempotent, so the whole job can be rerun after an interruption. Returns the nightly view's online table.
    """
    store = Store(spark, store_dir)
    df = compute_nightly_features(
        *read_tables(spark, data_dir, "bank_customers", "bank_transactions"),
        as_of,
        as_of,
    )
    with store.transaction() as tx:
        import_offline_rows(
            tx, read_table(spark, data_dir, "customer_features_offline")
        )
        write_history(tx, NIGHTLY_VIEW, df, NIGHTLY)
    materialize_history(store, as_of)
    return store.read(NIGHTLY_VIEW.online_table).drop("run_end")


def feature_key_value_export(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    key_value_url: str | None = None,
) -> DataFrame:
    """Export each customer's latest rolling vector as one key with nine string fields, and return a row per field."""
    history = read_table(spark, data_dir, "customer_features_offline").filter(
        TRANSACTION_VIEW.has_values()
    )
    latest = latest_per_key(
        history.select(*HISTORY_KEY, *ROLLING_FEATURES),
        ["customer_id"],
        ["feature_timestamp"],
    )
    vectors = latest.withColumn("timestamp_ms", F.unix_millis("feature_timestamp"))
    with Store(spark, store_dir).transaction() as tx:
        records = tx.upsert(KEY_VALUE_RECORDS, to_key_value_records(vectors))
    if key_value_url:
        send_key_values(records, make_redis_client_factory(key_value_url))
    return records.select(
        "store_key", F.explode("fields").alias("field_name", "field_value")
    )
