"""Workflows of independent jobs that communicate only through a shared store. Each step can also run standalone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duewatch.defaults import LIVE_AS_OF
from duewatch.plans.feature_store.history import import_offline_history
from duewatch.plans.feature_store.materialization import materialize_history
from duewatch.plans.feature_store.retrieval import (
    join_stored_features_point_in_time,
    read_topic_keys,
)
from duewatch.plans.feature_store.views import ALL_FEATURES, RISK_MODEL_SERVICE, VIEWS
from duewatch.plans.features.backfills import (
    daily_feature_snapshots,
    late_txn_feature_repair,
)
from duewatch.plans.features.nightly import (
    nightly_batch_features,
    nightly_features_backfill,
)
from duewatch.plans.merchants.lookup import merchant_lookup_upsert
from duewatch.plans.scoring.scores import score_keys
from duewatch.plans.transactions.messages import (
    filter_valid_messages,
    validate_messages,
)
from duewatch.sources.store import Store
from duewatch.sources.tables import read_table, read_tables
from duewatch.streaming.features import (
    stream_feature_engineering,
    stream_feature_history,
    stream_savings_feature,
)
from duewatch.streaming.runner import Run


def live_store_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = LIVE_AS_OF,
    store_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Populate an online store from the merchant lookup, both feature streams and the nightly job, then score from it.

    Returns a score and all eleven stored features for every customer and every key on the transaction topic.
    """
    store = Store(spark, store_dir)
    run = Run(store_dir=store.path, batch_limit=batch_limit)
    merchant_lookup_upsert(spark, data_dir, store_dir=store.path)
    stream_feature_engineering(spark, data_dir, run=run)
    stream_savings_feature(spark, data_dir, run=run)
    nightly_batch_features(spark, data_dir, as_of=as_of, store_dir=store.path)
    materialize_history(store, as_of)
    keys = (
        read_table(spark, data_dir, "bank_customers")
        .select("customer_id")
        .union(read_topic_keys(spark, data_dir))
    )
    return score_keys(keys, store.snapshot())


def shared_feature_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = LIVE_AS_OF,
    store_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Build one offline history from five jobs, materialize it up to `as_of`, and join every transaction to it.

    Returns the point-in-time features for each booked or streamed transaction, along with the job that wrote them.
    """
    store = Store(spark, store_dir)
    for job in (
        import_offline_history,
        daily_feature_snapshots,
        late_txn_feature_repair,
    ):
        job(spark, data_dir, store_dir=store.path)
    stream_feature_history(
        spark, data_dir, run=Run(store_dir=store.path, batch_limit=batch_limit)
    )
    nightly_features_backfill(spark, data_dir, store_dir=store.path)
    materialize_history(store, as_of)

    transactions, messages = read_tables(
        spark, data_dir, "bank_transactions", "txn_messages"
    )
    key_columns = ["customer_id", "txn_timestamp"]
    entity_rows = (
        transactions.select(key_columns)
        .union(filter_valid_messages(validate_messages(messages)).select(key_columns))
        .dropna()
        .distinct()
    )
    # The streamed vectors in the history already reveal the topic's hot keys, so skew detection need not parse it.
    skew_reference = transactions.select(key_columns).dropna()
    joined = join_stored_features_point_in_time(
        entity_rows,
        "txn_timestamp",
        store.snapshot(),
        RISK_MODEL_SERVICE,
        skew_reference,
    )
    return joined.select(
        *key_columns,
        *[f"{view.name}_{suffix}" for view in VIEWS for suffix in ("at", "writer")],
        *ALL_FEATURES,
    )
