"""Parse the change data capture (CDC) log of any table and maintain a replica from it.

A message is a JSON envelope with the row's `before` and `after` images, the commit order `source.lsn`, the timestamp
`ts_ms` and an `op`: `r` snapshot, `c` create, `u` update or `d` delete.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from duewatch.functions.evaluation import evaluate_once
from duewatch.functions.json_text import parse_object
from duewatch.functions.times import from_epoch_seconds, parse_zoned_iso
from duewatch.operators.latest import earliest_per_key, latest_per_key
from duewatch.operators.sizing import ensure_parallelism
from duewatch.sources.store import Table
from duewatch.sources.tables import read_table


@dataclass(frozen=True)
class CdcTableSchema:
    """The DDL schema and primary key columns of a CDC source table."""

    schema: str
    key: tuple[str, ...]

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def value(self, image: Column, name: str) -> Column:
        """Cast a row image field to its declared type, returning null if it is missing or invalid."""
        data_type = self.fields[name].dataType
        return (
            parse_zoned_iso(image[name])
            if data_type == TimestampType()
            else image[name].try_cast(data_type)
        )

    def values(self, image: Column) -> list[Column]:
        return [self.value(image, name).alias(name) for name in self.fields.names]

    def has_key(self, image: Column) -> Column:
        return ~F.array_contains(
            F.array(*[self.value(image, name).isNull() for name in self.key]), True
        )


SIGNUPS = CdcTableSchema(
    "id bigint, name string, email string, created_at timestamp, updated_at timestamp",
    key=("id",),
)


def parse_envelopes(messages: DataFrame, row: CdcTableSchema = SIGNUPS) -> DataFrame:
    """Add `op`, `lsn`, `changed_at` and both row images (with string fields). All are null for a malformed message."""
    image_schema = (
        "struct<" + ", ".join(f"`{name}` string" for name in row.fields.names) + ">"
    )
    schema = f"before {image_schema}, after {image_schema}, source struct<lsn string>, op string, ts_ms string"
    envelope = F.col("_envelope")
    return messages.select(
        "*", evaluate_once(parse_object("msg_value", schema)).alias("_envelope")
    ).select(
        *messages.columns,
        envelope["op"].alias("op"),
        envelope["source"]["lsn"].try_cast("long").alias("lsn"),
        from_epoch_seconds(envelope["ts_ms"].try_cast("decimal(19,0)") / 1000).alias(
            "changed_at"
        ),
        envelope["before"].alias("before"),
        envelope["after"].alias("after"),
    )


def read_changes(messages: DataFrame, row: CdcTableSchema = SIGNUPS) -> DataFrame:
    """Parse CDC messages, dropping incomplete changes and keeping only the row images that each op requires.

    Redelivered messages are deduplicated by their content hash, `digest`, keeping the earliest offset. Parsing
    happens before deduplication so that only the columns the caller reads are shuffled.
    """
    op = F.col("op")
    before = F.col("before")
    after = F.col("after")
    is_complete = (
        F.when(op.isin("r", "c"), row.has_key(after))
        .when(op == "u", row.has_key(before) & row.has_key(after))
        .when(op == "d", row.has_key(before))
    )
    change_cols = {
        "lsn": F.col("lsn"),
        "op": op,
        "changed_at": F.col("changed_at"),
        "before": F.when(op.isin("u", "d"), before),
        "after": F.when(op != "d", after),
    }
    return (
        parse_envelopes(
            ensure_parallelism(messages.select("log_offset", "msg_value")), row
        )
        .filter(F.col("lsn").isNotNull() & is_complete)
        .groupBy(F.unhex(F.sha2("msg_value", 256)).alias("digest"))
        .agg(
            F.min("log_offset").alias("log_offset"),
            *[F.first(col).alias(name) for name, col in change_cols.items()],
        )
    )


def with_row_key(changes: DataFrame, row: CdcTableSchema = SIGNUPS) -> DataFrame:
    """Add the primary key columns from the after image, or from the before image for deletes."""
    return changes.withColumns(
        {name: row.value(F.coalesce("after", "before"), name) for name in row.key}
    )


def to_weighted_rows(changes: DataFrame, row: CdcTableSchema = SIGNUPS) -> DataFrame:
    """Explode changes into typed rows with a `weight` of -1 for before images and 1 for after images."""
    images = F.explode(
        F.create_map(F.lit(-1), F.col("before"), F.lit(1), F.col("after"))
    ).alias("weight", "image")
    return (
        changes.select("log_offset", "digest", "lsn", "op", images)
        .filter(F.col("image").isNotNull())
        .select(
            "log_offset", "digest", "weight", "lsn", "op", *row.values(F.col("image"))
        )
    )


def replica_table(name: str, row: CdcTableSchema = SIGNUPS) -> Table:
    """Define a replica of the source table that accepts batches from `to_replica_upserts` in any order.

    The table retains the changes from the latest commit per key, including deletes as tombstones, so a late-arriving
    change cannot overwrite a newer row or restore a deleted one. Readers see only active rows.
    """
    return Table(
        name,
        key=row.key,
        resolve=partial(_filter_latest_commit, row=row),
        view=partial(_get_active_rows, row=row),
    )


def to_replica_upserts(changes: DataFrame, row: CdcTableSchema = SIGNUPS) -> DataFrame:
    """Convert a batch of changes into rows to upsert into a `replica_table`."""
    return _filter_latest_commit(_to_row_states(changes, row), row)


def get_current_rows(changes: DataFrame, row: CdcTableSchema = SIGNUPS) -> DataFrame:
    """Return the current snapshot of the source table, with the `lsn` of each row's latest change."""
    return _get_active_rows(_to_row_states(changes, row).drop("digest"), row)


def _to_row_states(changes: DataFrame, row: CdcTableSchema) -> DataFrame:
    is_deleted = (F.col("op") == "d").alias("is_deleted")
    return changes.select(
        *row.values(F.coalesce("after", "before")),
        "lsn",
        "log_offset",
        "digest",
        is_deleted,
    )


def _get_active_rows(states: DataFrame, row: CdcTableSchema) -> DataFrame:
    latest_states = latest_per_key(states, row.key, ["lsn", "log_offset"])
    return latest_states.filter(~F.col("is_deleted")).select(*row.fields.names, "lsn")


def _filter_latest_commit(rows: DataFrame, row: CdcTableSchema) -> DataFrame:
    """Keep the changes from the latest commit per key, deduplicated by `digest`.

    Spark applies the rank limit before the shuffle, so a hot key shuffles only one commit per task.
    """
    rank = F.rank().over(Window.partitionBy(*row.key).orderBy(F.desc("lsn")))
    latest_rows = (
        rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
    )
    return earliest_per_key(latest_rows, [*row.key, "digest"], ["log_offset"])


def read_signup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(read_table(spark, data_dir, "customer_cdc_messages"))


def cdc_changelog_rows(
    spark: SparkSession, data_dir: str, *, row: CdcTableSchema = SIGNUPS
) -> DataFrame:
    """Flatten raw CDC envelopes into a typed changelog of additions and retractions."""
    return to_weighted_rows(
        read_changes(read_table(spark, data_dir, "customer_cdc_messages"), row), row
    ).drop("digest")


def cdc_current_customers(
    spark: SparkSession, data_dir: str, *, row: CdcTableSchema = SIGNUPS
) -> DataFrame:
    """Rebuild the source table from its full CDC log in one batch, to bootstrap or validate a replica."""
    return get_current_rows(
        read_changes(read_table(spark, data_dir, "customer_cdc_messages"), row), row
    )
