"""Parquet result tables with atomic commits and safe reruns.

Plain Parquet directories lack the guarantees the jobs need: a rerun must replace its earlier rows, multi-table
updates must be atomic, and readers must never see a partial write. Data is therefore only written to
new directories, called segments, and a small JSON manifest lists the segments of each table.
Publishing the next manifest commits the write. A run that stops before then leaves the tables unchanged.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from duewatch.functions.times import utc_date, week_start
from duewatch.operators.joins import filter_by_keys
from duewatch.operators.latest import latest_per_key
from duewatch.operators.sizing import (
    salt_for_write,
    repartition_for_sort,
    repartition_for_write,
    is_small,
    get_sorted_write_conf,
)
from duewatch.operators.unions import union_all
from duewatch.session import new_scratch_dir, settings
from duewatch.sources.folders import Folder
from duewatch.sources.tables import empty_table

MAX_SEGMENTS = 12
PARTITION = "date"
WRITE_ORDER = "_segment"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """The storage layout and merge rules of a result table.

    key: the non-null primary key columns. Without a key, rows aren't deduplicated on read.
    newest_by: SQL expressions that rank rows with the same key. The highest is kept; ties go to the latest write.
    resolve: a custom merge function that overrides that rule. It reduces rows with the same key and must give the
        same result however the rows are batched. It may read `WRITE_ORDER`, except in a table without a key,
        where it runs only during compaction.
    view: a transformation applied on read, for example to filter out tombstones.
    time: a timestamp or epoch-millisecond column whose UTC date partitions the files.
    weekly: partition by week start (Monday) instead of by day.
    sorted_by: the sort column for large segments, which enables data skipping on selective reads.
    sorted_per_file: sort each file independently. This avoids evaluating the input a second time for range
        partitioning, but looking up a value may read a page from every file.
    """

    name: str
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    resolve: Callable[[DataFrame], DataFrame] | None = None
    view: Callable[[DataFrame], DataFrame] = _identity
    time: str | None = None
    weekly: bool = False
    sorted_by: str | None = None
    sorted_per_file: bool = False

    def partition_of(self, day: date) -> str:
        return (day - timedelta(days=day.weekday()) if self.weekly else day).isoformat()

    def epoch_millis(self, rows: DataFrame) -> Column:
        return (
            F.col(self.time)
            if rows.schema[self.time].dataType == LongType()
            else F.unix_millis(self.time)
        )

    def partition_column(self, rows: DataFrame) -> Column:
        timestamp = F.timestamp_millis(self.epoch_millis(rows))
        return week_start(timestamp) if self.weekly else utc_date(timestamp)


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same table or property concurrently. Nothing was committed; retry the job."""


class Snapshot:
    """The tables and properties of a store as of one commit."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.path = path
        self.manifest = manifest

    @property
    def properties(self) -> dict[str, Any]:
        """Small JSON values that are committed together with the tables, such as a job's progress."""
        return self.manifest["properties"]

    def has(self, table: Table) -> bool:
        return table.name in self.manifest["tables"]

    def read(
        self, table: Table, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Read a table, pruning any partitions that don't overlap the date range."""
        return table.view(
            self._combine(table, self._segments(table), first_day, last_day)
        )

    def read_without(self, table: Table, *excluded_cols: str) -> DataFrame:
        """Read a table without the given columns, which must not be needed by its `view` or for deduplication.

        Deduplication works on whole rows, so columns dropped after `read` would still be scanned, shuffled and sorted.
        """
        segment_paths = self._folders(table, self._segments(table))
        if not table.key or len(segment_paths) < 2:
            return self.read(table).drop(*excluded_cols)
        return table.view(
            _merge_segments(
                table,
                [
                    self._scan(table, paths).drop(*excluded_cols)
                    for paths in segment_paths
                ],
            )
        )

    def versions(
        self, table: Table, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Return current and superseded rows with their `WRITE_ORDER`, for callers that regroup them anyway."""
        segment_paths = self._folders(table, self._segments(table), first_day, last_day)
        return union_all(
            *_tag_write_order(
                [self._scan(table, paths) for paths in segment_paths or [[]]]
            )
        )

    def lookup(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows matching the single column of `lookup_keys`, which must be part of the table's key, if any.

        Segments are filtered before deduplication, so only matching rows are regrouped.
        """
        matched = filter_by_keys(self.versions(table), lookup_keys)
        return table.view(
            (_deduplicate_by_key(table, matched) if table.key else matched).select(
                *self._schema(table).names
            )
        )

    def _segments(self, table: Table) -> list[dict[str, Any]]:
        return self.manifest["tables"].get(table.name, {}).get("segments", [])

    def _schema(self, table: Table) -> StructType:
        if not self.has(table):
            raise LookupError(f"The store at {self.path} has no table {table.name}")
        return StructType.fromJson(self.manifest["tables"][table.name]["schema"])

    def _folders(
        self,
        table: Table,
        segments: list[dict],
        first_day: date = date.min,
        last_day: date = date.max,
    ) -> list[list[str]]:
        """Return the directories to scan, grouped by segment. Fully pruned segments are omitted."""
        if not table.time:
            return [[f"{self.path}/{segment['folder']}"] for segment in segments]
        first = table.partition_of(first_day)
        last = table.partition_of(last_day)
        return [
            [
                f"{self.path}/{segment['folder']}/{PARTITION}={day}"
                for day in segment["days"]
            ]
            for segment in _filter_segments_by_day(
                segments, lambda day: first <= day <= last
            )
        ]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        schema = self._schema(table)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _combine(
        self,
        table: Table,
        segments: list[dict],
        first_day: date = date.min,
        last_day: date = date.max,
    ) -> DataFrame:
        segment_paths = self._folders(table, segments, first_day, last_day)
        if not table.key or len(segment_paths) < 2:
            return self._scan(
                table, [path for paths in segment_paths for path in paths]
            )
        return _merge_segments(
            table, [self._scan(table, paths) for paths in segment_paths]
        )


class Transaction(Snapshot):
    """Pending changes to a store, visible immediately within the transaction and to other readers after commit."""

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`. Like all write methods, return the rows as read back from storage."""
        return self._add(table, rows, kept=[])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table without a key."""
        if table.key:
            raise ValueError(f"Table {table.name} has a key: upsert into it")
        return self._add(table, rows, kept=self._segments(table))

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert or update rows by key. Only `rows` are written, and they must already be deduplicated."""
        if not table.key:
            raise ValueError(f"Table {table.name} has no key: append to it")
        return self._add(table, rows, kept=self._segments(table))

    def insert_missing(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert the rows whose key isn't in the table, leaving existing rows unchanged."""
        if self.has(table):
            rows = rows.join(self.read(table), list(table.key), "left_anti").select(
                *rows.columns
            )
        return self.upsert(table, rows)

    def replace_days(
        self, table: Table, rows: DataFrame, first_day: date, last_day: date
    ) -> DataFrame:
        """Overwrite the daily partitions in the date range with `rows`. Other partitions keep their files."""
        if not table.time or table.weekly:
            raise ValueError(f"Table {table.name} isn't partitioned by day")
        first = table.partition_of(first_day)
        last = table.partition_of(last_day)
        return self._add(
            table,
            rows,
            kept=_filter_segments_by_day(
                self._segments(table), lambda day: not first <= day <= last
            ),
        )

    def forget_before(self, table: Table, first_day: date) -> None:
        """Drop the partitions that end before `first_day` from the manifest."""
        cutoff = table.partition_of(first_day)
        self.manifest["tables"][table.name]["segments"] = _filter_segments_by_day(
            self._segments(table), lambda day: day >= cutoff
        )

    def _add(self, table: Table, rows: DataFrame, kept: list[dict]) -> DataFrame:
        schema = rows.schema.toNullable()
        if kept:
            stored_schema = self._schema(table)
            if {f.name: f.dataType for f in stored_schema} != {
                f.name: f.dataType for f in schema
            }:
                raise ValueError(
                    f"Table {table.name} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
                )
            schema = stored_schema
        segment = self._write_segment(table, rows)
        self.manifest["tables"][table.name] = {
            "schema": schema.jsonValue(),
            "segments": [*kept, segment],
        }
        if len(kept) >= MAX_SEGMENTS:
            self._compact(table)
        return self._combine(table, [segment])

    def _write_segment(self, table: Table, rows: DataFrame) -> dict[str, Any]:
        relative_path = f"{table.name}/{uuid.uuid4().hex}"
        segment_dir = Folder(self.spark, f"{self.path}/{relative_path}")
        partition_cols = [PARTITION] if table.time else []
        write_conf = {}
        if partition_cols:
            rows = rows.withColumn(PARTITION, table.partition_column(rows))
        if table.sorted_by and not is_small(rows):
            sort_cols = [*partition_cols, table.sorted_by]
            if table.sorted_per_file:
                rows, write_conf = salt_for_write(
                    rows, partition_cols, table.sorted_by
                ), get_sorted_write_conf(rows.sparkSession)
            else:
                # The row hash lets a skewed value be split across several tasks.
                rows = rows.repartitionByRange(*sort_cols, F.xxhash64(*rows.columns))
            rows = rows.sortWithinPartitions(*sort_cols)
        elif partition_cols:
            rows = repartition_for_write(rows, PARTITION)
        with settings(rows.sparkSession, write_conf):
            rows.write.partitionBy(*partition_cols).parquet(segment_dir.path)
        if not partition_cols:
            return {"folder": relative_path}
        return {
            "folder": relative_path,
            "days": [
                entry.partition("=")[2] for entry in segment_dir.names(f"{PARTITION}=*")
            ],
        }

    def _compact(self, table: Table) -> None:
        """Compact the newest segments into one, including an older one only once newer ones total at least its size."""
        segments = self._segments(table)
        for segment in segments:
            if "bytes" not in segment:
                segment["bytes"] = Folder(
                    self.spark, f"{self.path}/{segment['folder']}"
                ).size()
        sizes = [segment["bytes"] for segment in segments]
        candidate_indices = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        ]
        start = min([*candidate_indices, len(segments) - 2])
        rows = self._combine(table, segments[start:])
        if table.resolve and not table.key:
            rows = table.resolve(rows)
        segments[start:] = [self._write_segment(table, rows)]


class Store:
    """A directory of result tables with a shared commit log. Files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Open the store at `path`, or a new one in the shared scratch directory."""
        self.spark = spark
        self.path = str(path or new_scratch_dir(spark, "store")).rstrip("/")
        self._log = Folder(spark, f"{self.path}/_commits")
        self._version = int(
            (self._log.last_name("*.json") or "0").removesuffix(".json")
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use one snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.path, self._newest_manifest())

    def read(
        self, table: Table, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        return self.snapshot().read(table, first_day, last_day)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all changes made inside the block, or none if it raises."""
        base = self._newest_manifest()
        txn = Transaction(self.spark, self.path, copy.deepcopy(base))
        yield txn
        self._commit(base, txn.manifest)

    def unused_folders(self) -> list[str]:
        """List segments not referenced by the latest commit, for a retention task to delete while no job is running."""
        tables = self._newest_manifest()["tables"]
        referenced_dirs = {
            segment["folder"]
            for table in tables.values()
            for segment in table["segments"]
        }
        all_dirs = [
            f"{name}/{entry}"
            for name in tables
            for entry in Folder(self.spark, f"{self.path}/{name}").names("*")
        ]
        return [
            f"{self.path}/{segment_dir}"
            for segment_dir in all_dirs
            if segment_dir not in referenced_dirs
        ]

    def _newest_manifest(self) -> dict[str, Any]:
        while self._log.has(_manifest_name(self._version + 1)):
            self._version += 1
        if not self._version:
            return {"version": 0, "tables": {}, "properties": {}}
        return json.loads(self._log.read_text(_manifest_name(self._version)))

    def _commit(self, base: dict[str, Any], updated: dict[str, Any]) -> None:
        changes = [
            (section, name, value)
            for section in ("tables", "properties")
            for name, value in updated[section].items()
            if base[section].get(name) != value
        ]
        previous_head_version = None
        while changes:
            head = self._newest_manifest()
            if head["version"] == previous_head_version:
                raise OSError(f"Can't publish a commit in {self._log.path}")
            previous_head_version = head["version"]
            for section, name, value in changes:
                if head[section].get(name) != base[section].get(name):
                    raise ConcurrentWriteError(
                        f"{name} in {self.path} changed while this job was writing it"
                    )
                head[section][name] = value
            head["version"] += 1
            if self._log.publish_text(
                _manifest_name(head["version"]), json.dumps(head)
            ):
                return


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _merge_segments(table: Table, segments: list[DataFrame]) -> DataFrame:
    """Merge segments and deduplicate by key, shuffling each row at most once.

    If the oldest segment is large and the newer ones are small, its rows are shuffled only if a newer one has their key.
    """
    key_cols = list(table.key)
    columns = segments[0].columns
    oldest, *newer = _tag_write_order(segments)
    if is_small(oldest):
        return _deduplicate_by_key(table, union_all(oldest, *newer)).select(*columns)
    if not is_small(union_all(*newer)):
        # Each segment has one row per key, so there are no hot keys and map-side aggregation wouldn't help.
        return _deduplicate_by_key(
            table, repartition_for_sort(union_all(oldest, *newer), key_cols)
        ).select(*columns)
    changed_keys = F.broadcast(union_all(*newer).select(*key_cols))
    rows_to_merge = union_all(oldest.join(changed_keys, key_cols, "left_semi"), *newer)
    return union_all(
        oldest.join(changed_keys, key_cols, "left_anti"),
        _deduplicate_by_key(table, rows_to_merge),
    ).select(*columns)


def _tag_write_order(segments: list[DataFrame]) -> list[DataFrame]:
    return [
        rows.withColumn(WRITE_ORDER, F.lit(index))
        for index, rows in enumerate(segments)
    ]


def _deduplicate_by_key(table: Table, rows: DataFrame) -> DataFrame:
    if table.resolve:
        return table.resolve(rows)
    return latest_per_key(rows, table.key, [*map(F.expr, table.newest_by), WRITE_ORDER])


def _filter_segments_by_day(
    segments: list[dict], predicate: Callable[[str], bool]
) -> list[dict]:
    """Filter each segment's partition dates by `predicate`, dropping segments that have none left."""
    pruned = [
        {**segment, "days": list(filter(predicate, segment["days"]))}
        for segment in segments
    ]
    return [segment for segment in pruned if segment["days"]]
