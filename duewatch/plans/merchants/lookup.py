"""Maintenance of the lookup table that maps each merchant category code (MCC) to its risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.behaviour import MCC_COLUMN
from duewatch.functions.numbers import parse_decimal
from duewatch.operators.joins import asof_join
from duewatch.operators.latest import earliest_per_key, latest_per_key
from duewatch.operators.scan import lead_struct, running_max, prefix_scan
from duewatch.operators.sizing import is_small
from duewatch.plans.transactions.enrichment import with_merchant_risk
from duewatch.sources.store import Store, Table, Transaction
from duewatch.sources.tables import read_table

LOOKUP_COLUMNS = ("mcc", "category_name", "risk_score", "risk_category")

# Up to this many versions per MCC, a broadcast range join is cheaper than a shuffle.
MAX_BROADCAST_VERSIONS = 128

# Shared by the seed and upsert jobs. `inserted` flags the rows added by the seed job.
LOOKUP = Table("merchant_risk_scores", key=("mcc",), newest_by=("update_seq",))


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with all required fields and a numeric score in [0, 1], rounding it to two decimal places."""
    score = F.col("risk_score")
    return (
        updates.dropna(subset=["mcc", "category_name", "risk_category"])
        .filter(parse_decimal(score, "decimal(38,36)").between(0, 1))
        .withColumn("risk_score", parse_decimal(score, "decimal(3,2)"))
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the valid update with the highest `update_seq` for each MCC."""
    return latest_per_key(
        filter_valid_updates(updates).select(*LOOKUP_COLUMNS, "update_seq"),
        ["mcc"],
        ["update_seq"],
    )


def with_null_update_seq(lookup: DataFrame) -> DataFrame:
    """Return the lookup rows with a null `update_seq`, so that any update takes precedence."""
    return lookup.select(*LOOKUP_COLUMNS, F.lit(None).cast("long").alias("update_seq"))


def apply_updates(lookup: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the lookup merged with the latest valid update for each MCC."""
    return latest_per_key(
        with_null_update_seq(lookup).unionByName(get_latest_updates(updates)),
        ["mcc"],
        ["update_seq"],
    )


def build_lookup_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per MCC, with each `update` effective from `received_at` until `replaced_at`.

    The effective update has the highest `update_seq` received so far, so late-arriving older updates have no effect.
    """
    deduplicated_updates = (
        filter_valid_updates(updates)
        .groupBy("mcc", "received_at")
        .agg(
            F.max(F.struct("update_seq", "risk_score", "risk_category")).alias("update")
        )
    )
    aggregations = {
        "update": running_max(F.col("update")),
        "next": lead_struct("received_at"),
    }
    return prefix_scan(
        deduplicated_updates, ["mcc"], ["received_at"], aggregations
    ).select(
        "mcc", "update", "received_at", F.col("next.received_at").alias("replaced_at")
    )


def with_point_in_time_risk(
    transactions: DataFrame, lookup: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the merchant risk in effect at each transaction's timestamp, along with its source `update_seq`."""
    versions = build_lookup_versions(updates)
    txn_timestamp = F.col("txn_timestamp")
    enriched = with_merchant_risk(transactions, lookup)
    if (
        is_small(updates)
        and updates.groupBy("mcc")
        .count()
        .filter(F.col("count") > MAX_BROADCAST_VERSIONS)
        .isEmpty()
    ):
        is_effective = (txn_timestamp >= F.col("received_at")) & (
            F.col("replaced_at").isNull() | (txn_timestamp < F.col("replaced_at"))
        )
        joined = enriched.join(
            F.broadcast(versions),
            (F.col(MCC_COLUMN) == F.col("mcc")) & is_effective,
            "left",
        )
    else:
        history = versions.withColumnRenamed("mcc", MCC_COLUMN)
        joined = asof_join(
            enriched,
            history,
            [MCC_COLUMN],
            txn_timestamp,
            F.col("received_at"),
            {"update": F.col("update")},
        )
    return joined.select(
        *transactions.columns,
        F.coalesce("update.risk_score", "merchant_risk_score").alias(
            "merchant_risk_score"
        ),
        F.coalesce("update.risk_category", "merchant_risk_category").alias(
            "merchant_risk_category"
        ),
        "update.update_seq",
    )


def read_lookup(
    spark: SparkSession, data_dir: str, location: str | None, store: Store
) -> DataFrame:
    """Read the lookup from `location`, which may be a store. Defaults to `store`, falling back to the input table."""
    if not (location or "").startswith("jdbc:"):
        snapshot = (Store(spark, location) if location else store).snapshot()
        if snapshot.has(LOOKUP):
            return snapshot.read(LOOKUP).select(*LOOKUP_COLUMNS)
    return read_table(spark, data_dir, "merchant_risk_scores", location)


def _initialize_lookup(tx: Transaction, data_dir: str) -> None:
    if not tx.has(LOOKUP):
        lookup = with_null_update_seq(
            read_table(tx.spark, data_dir, "merchant_risk_scores")
        )
        tx.replace(LOOKUP, lookup.withColumn("inserted", F.lit(False)))


def merchant_lookup_seed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert the earliest valid record for each MCC missing from the risk lookup, leaving existing rows unchanged."""
    updates = filter_valid_updates(read_table(spark, data_dir, "merchant_risk_updates"))
    seed_records = with_null_update_seq(
        earliest_per_key(updates, ["mcc"], ["update_seq"])
    )
    store = Store(spark, store_dir)
    with store.transaction() as tx:
        _initialize_lookup(tx, data_dir)
        tx.insert_missing(LOOKUP, seed_records.withColumn("inserted", F.lit(True)))
    return store.read(LOOKUP).drop("update_seq")


def merchant_lookup_upsert(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Parse raw risk updates and upsert the latest valid one per MCC into a stored copy of the lookup."""
    updates = get_latest_updates(read_table(spark, data_dir, "merchant_risk_updates"))
    store = Store(spark, store_dir)
    with store.transaction() as tx:
        _initialize_lookup(tx, data_dir)
        tx.upsert(LOOKUP, updates.withColumn("inserted", F.lit(False)))
    return store.read(LOOKUP).drop("inserted")
