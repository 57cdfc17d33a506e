"""Version history, gap detection, record linkage and windowed counts from the sign-up CDC log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.numbers import floor_div
from duewatch.functions.text import ascii_lower
from duewatch.functions.times import to_micros
from duewatch.operators.components import connected_components
from duewatch.operators.joins import skew_join
from duewatch.operators.lineage import checkpoint_to_scratch, checkpoint_if_large
from duewatch.operators.scan import lead_struct, lag_struct, prefix_scan, total
from duewatch.plans.signups.changes import (
    read_signup_changes,
    to_weighted_rows,
    with_row_key,
)
from duewatch.sources.store import Store, Table

COMMIT_ORDER = ["lsn", "log_offset"]
CREATION_WINDOW = timedelta(seconds=30)

CUSTOMER_VERSIONS = Table("signup_customer_history")


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version and its validity period."""
    is_delete = F.col("op") == "d"
    keyed_changes = with_row_key(changes).select(
        "id", *COMMIT_ORDER, "op", "changed_at", "after.name", "after.email"
    )
    scan_aggs = {
        "version": total((~is_delete).cast("int")),
        "next": lead_struct("changed_at", is_delete.alias("is_delete")),
    }
    return (
        prefix_scan(
            checkpoint_if_large(keyed_changes, "changes"),
            ["id"],
            COMMIT_ORDER,
            scan_aggs,
        )
        .filter(~is_delete)
        .select(
            "id",
            F.col("version").cast("int"),
            "name",
            "email",
            F.col("changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
            F.col("next").isNull().alias("is_current"),
            F.coalesce("next.is_delete", F.lit(False)).alias("ended_by_delete"),
        )
    )


def find_cdc_gaps(changes: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with the record's previous state, indicating a missing CDC event."""

    def compared_fields(image_col: str) -> Column:
        return F.struct(
            *[
                F.col(image_col)[name].alias(name)
                for name in ("name", "email", "updated_at")
            ]
        ).alias(image_col)

    keyed_changes = with_row_key(changes).select(
        "id", *COMMIT_ORDER, "op", compared_fields("before"), compared_fields("after")
    )
    row_exists = F.coalesce(F.col("last.op") != "d", F.lit(False))
    is_update_or_delete = F.col("op").isin("u", "d")
    gap_type = (
        F.when(is_update_or_delete & ~row_exists, "missing_create")
        .when((F.col("op") == "c") & row_exists, "missing_delete")
        .when(
            is_update_or_delete & (F.col("before") != F.col("last.after")),
            "missing_update",
        )
    )
    return (
        prefix_scan(
            checkpoint_if_large(keyed_changes, "changes"),
            ["id"],
            COMMIT_ORDER,
            {"last": lag_struct("op", "lsn", "after")},
        )
        .select(
            "log_offset",
            "id",
            "lsn",
            F.col("last.lsn").alias("previous_lsn"),
            gap_type.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def assign_creation_windows(
    changes: DataFrame, width: timedelta = CREATION_WINDOW
) -> DataFrame:
    """Assign each weighted row image with a non-null `created_at` to an epoch-aligned tumbling window."""
    window_start = F.timestamp_micros(
        floor_div(F.unix_micros("created_at"), to_micros(width)) * to_micros(width)
    )
    images = to_weighted_rows(changes).filter(F.col("created_at").isNotNull())
    return images.select(
        "log_offset",
        "digest",
        "weight",
        "created_at",
        window_start.alias("window_start"),
    )


def compute_net_window_counts(
    changes: DataFrame, width: timedelta = CREATION_WINDOW
) -> DataFrame:
    """Count additions and retractions per creation window, omitting windows with a net count of zero."""
    weight = F.col("weight")
    return (
        assign_creation_windows(changes, width)
        .groupBy("window_start")
        .agg(
            F.count_if(weight > 0).alias("added"),
            F.count_if(weight < 0).alias("retracted"),
            F.sum(weight).alias("customers_created"),
        )
        .filter(F.col("customers_created") != 0)
    )


def link_records(changes: DataFrame) -> DataFrame:
    """Group record ids into connected components based on shared email addresses.

    Each id is linked to the smallest id with the same address, so an address shared by n records produces n
    edges rather than n squared.
    """
    normalized_email = F.nullif(ascii_lower(F.trim("email")), F.lit("")).alias(
        "address"
    )
    record_emails = checkpoint_to_scratch(
        to_weighted_rows(changes)
        .select(F.col("id").alias("node"), normalized_email)
        .distinct(),
        "addresses",
    )
    non_null_emails = record_emails.dropna(subset="address")
    shared_emails = (
        non_null_emails.groupBy("address")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    components = checkpoint_to_scratch(
        connected_components(skew_join(non_null_emails, shared_emails, ["address"])),
        "people",
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("record_count")
    )
    return (
        record_emails.select("node")
        .distinct()
        .join(skew_join(components, component_stats, ["component"]), "node", "left")
        .select(
            F.col("node").alias("id"),
            F.coalesce("person_id", "node").alias("person_id"),
            F.coalesce("record_count", F.lit(1)).alias("record_count"),
        )
    )


def cdc_customer_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the SCD Type 2 history of sign-up records."""
    with Store(spark, store_dir).transaction() as tx:
        versions = tx.replace(
            CUSTOMER_VERSIONS,
            build_version_history(read_signup_changes(spark, data_dir)),
        )
    return versions


def cdc_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing CDC events by checking each change against the record's previous state."""
    return find_cdc_gaps(read_signup_changes(spark, data_dir))


def cdc_window_counts_backfill(
    spark: SparkSession, data_dir: str, *, width: timedelta = CREATION_WINDOW
) -> DataFrame:
    """Backfill the streaming sign-up counts by recomputing net counts per creation window, including late data."""
    return compute_net_window_counts(read_signup_changes(spark, data_dir), width)


def linked_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate sign-ups by transitively linking records that have ever shared an email address."""
    return link_records(read_signup_changes(spark, data_dir))
