"""Offline feature history: one table per feature view, written by every job that computes features."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.times import DAY, to_micros, week_start
from duewatch.operators.latest import latest_per_key
from duewatch.operators.unions import union_all
from duewatch.plans.feature_store.views import HISTORY_KEY, VIEWS, FeatureView
from duewatch.plans.features.rolling import EXPIRY
from duewatch.sources.store import Snapshot, Store, Transaction
from duewatch.sources.tables import conform_to_schema, read_table

# Values of the `writer` column, which records the source of each history row.
STORED = "stored"
SNAPSHOT = "snapshot"
REPAIR = "repair"
STREAM = "stream"
NIGHTLY = "nightly"
REBUILD = "rebuild"


@dataclass(frozen=True)
class MaterializedRange:
    """The time range materialized into a view's online table, in epoch microseconds.

    The next run starts at `resume_at`, which equals `end` unless late-arriving rows have moved it back.
    """

    start: int
    resume_at: int
    end: int

    @classmethod
    def of(cls, snapshot: Snapshot, view: FeatureView) -> MaterializedRange | None:
        bounds = snapshot.properties.get(f"{view.name}.coverage")
        return bounds and cls(*bounds)

    def save(self, tx: Transaction, view: FeatureView) -> None:
        tx.properties[f"{view.name}.coverage"] = list(astuple(self))


def to_history_rows(view: FeatureView, df: DataFrame, writer: str) -> DataFrame:
    """Conform `df` to the view's history schema and tag it with `writer`. Missing features are null."""
    return conform_to_schema(df, view.history_schema).withColumn(
        "writer", F.lit(writer)
    )


def write_history(
    tx: Transaction, view: FeatureView, df: DataFrame, writer: str
) -> DataFrame:
    """Upsert `df` into the view's history, fully replacing rows with the same customer and timestamp."""
    tx.properties[last_writer_property(view)] = writer
    return _track_late_rows(
        tx, view, tx.upsert(view.history_table, to_history_rows(view, df, writer))
    )


def import_offline_rows(tx: Transaction, offline: DataFrame) -> None:
    """Backfill missing history rows from the legacy offline table, regardless of their age."""
    for view in VIEWS:
        _track_late_rows(
            tx,
            view,
            tx.upsert(view.history_table, find_missing_rows(tx, view, offline)),
        )


def find_missing_rows(
    snapshot: Snapshot, view: FeatureView, offline: DataFrame
) -> DataFrame:
    """Return the `offline` rows missing from the view's history. Compacted history is matched by week."""
    df = to_history_rows(view, offline.filter(view.has_values()), STORED)
    if not snapshot.has(view.history_table):
        return df
    micros = F.unix_micros("feature_timestamp")
    cutoff = snapshot.properties.get(compacted_before_property(view))
    week = F.when(
        micros < F.lit(cutoff),
        F.unix_date(week_start("feature_timestamp")) * F.lit(to_micros(DAY)),
    )
    source, target = (
        t.withColumn("period", week.otherwise(micros))
        for t in (df, snapshot.read(view.history_table))
    )
    return source.join(target, ["customer_id", "period"], "left_anti").drop("period")


def last_writer_property(view: FeatureView) -> str:
    return f"{view.name}.last_writer"


def compacted_before_property(view: FeatureView) -> str:
    """Return the property key for the view's compaction cutoff, in epoch microseconds.

    History before the cutoff has one row per customer and week.
    """
    return f"{view.name}.thinned_before"


def with_feature_timestamp(vectors: DataFrame) -> DataFrame:
    """Add `feature_timestamp` to rolling vectors. If an arrival and an expiry share a timestamp, keep the expiry."""
    df = vectors.withColumn("feature_timestamp", F.timestamp_millis("timestamp_ms"))
    return (
        latest_per_key(df, HISTORY_KEY, [F.col("kind") == EXPIRY])
        if "kind" in df.columns
        else df
    )


def _track_late_rows(
    tx: Transaction, view: FeatureView, upserted: DataFrame
) -> DataFrame:
    if coverage := MaterializedRange.of(tx, view):
        micros = F.unix_micros("feature_timestamp")
        earliest = (
            upserted.filter(micros.between(coverage.start, coverage.resume_at))
            .agg(F.min(micros))
            .first()[0]
        )
        if earliest is not None:
            replace(coverage, resume_at=earliest).save(tx, view)
    return upserted


def import_offline_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import legacy features into the store's history and return history row counts by view and writer."""
    store = Store(spark, store_dir)
    with store.transaction() as tx:
        import_offline_rows(
            tx, read_table(spark, data_dir, "customer_features_offline")
        )
    view_dfs = [
        tx.read(view.history_table).select(
            F.lit(view.name).alias("feature_view"), "writer"
        )
        for view in VIEWS
    ]
    return (
        union_all(*view_dfs)
        .groupBy("feature_view", "writer")
        .agg(F.count("*").alias("row_count"))
    )
