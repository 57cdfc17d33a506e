"""Checkpoint DataFrames to truncate their lineage, or cache them for reuse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from duewatch.operators.sizing import is_small
from duewatch.session import new_scratch_dir, settings

COALESCE_CACHED_PARTITIONS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def checkpoint_to_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    The result survives executor loss, is computed only once and has a known size.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint `rows` unless the DataFrame is small.

    Use this for expensive inputs to `prefix_scan` or `skew_join`, which read a large input more than once.
    """
    return rows if is_small(rows) else checkpoint_to_scratch(rows, label)


@contextmanager
def cached(
    rows: DataFrame, now: bool = False, keep_partitions: bool = False
) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lineage is preserved, so lost cache blocks are recomputed.

    Set `now` to materialize the cache eagerly, so that joins are planned with its actual size. Small partitions are
    coalesced by default, since even a few rows would otherwise need one task per shuffle partition on every use.
    Set `keep_partitions` to disable coalescing.
    """
    with settings(
        rows.sparkSession,
        {COALESCE_CACHED_PARTITIONS_CONF: str(not keep_partitions).lower()},
    ):
        rows.persist()
    try:
        if now:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
