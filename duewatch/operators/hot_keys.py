"""Detect hot keys (keys with too many rows for one task) and compute boundaries for splitting them.

Sampling only affects how work is partitioned: every row is still processed, and the result is the same for any
sample. The sample is capped at `MAX_SLICES * SAMPLES_PER_SLICE` rows, so at most `MAX_SLICES` keys or boundaries
are collected to the driver or broadcast, regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duewatch.functions.evaluation import evaluate_once
from duewatch.operators.sizing import is_small

SLICE_ROWS_SETTING = "spark.duewatch.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
MERGE_LANES = 64

KEY_HASH = "_key_hash"
SLICE = "_slice"


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundary positions that range-partition each hot key's rows into slices."""

    keys: Sequence[str]
    position: Column
    table: DataFrame
    most_per_key: int
    key_hashes: Sequence[int]
    leading_values: Sequence[str | None]

    def is_hot(self) -> Column:
        """Return a predicate for hot-key rows. A leading string key is also matched by value for Parquet pushdown."""
        hash_filter = key_hash(self.keys).isin(*self.key_hashes)
        return (
            hash_filter
            if None in self.leading_values
            else F.col(self.keys[0]).isin(*self.leading_values) & hash_filter
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` ID column, which increases with position and is 0 for non-hot keys.

        Rows between boundaries get an even ID, and rows exactly on a boundary get an odd one. A heavily
        duplicated position therefore gets its own slice, in which row order doesn't matter.
        """
        columns = rows.columns
        boundaries = F.col("_cuts")
        lower_bound = F.col("_cuts_below")
        joined = rows.join(
            F.broadcast(self.table),
            (key_hash(self.keys) == F.col(KEY_HASH)) & self.is_hot(),
            "left",
        )
        joined = joined.withColumn("_cuts_below", F.lit(0))
        # Binary search. Each step references the previous one three times, so the optimizer must not collapse them.
        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate = lower_bound + (1 << bit)
            is_past_boundary = F.get(boundaries, candidate - 1) < self.position
            joined = joined.withColumn(
                "_cuts_below",
                evaluate_once(
                    F.when(is_past_boundary, candidate).otherwise(lower_bound)
                ),
            )
        on_boundary = F.when(
            F.get(boundaries, lower_bound) == self.position, 1
        ).otherwise(0)
        return joined.select(*columns, (lower_bound * 2 + on_boundary).alias(SLICE))


def find_cuts(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> SliceBoundaries | None:
    """Return boundaries that split each hot key into roughly equal slices by `position`, or None if no key is hot."""
    leading_key = (
        F.col(keys[0])
        if keys and rows.schema[keys[0]].dataType == StringType()
        else F.lit(None).cast("string")
    )
    key_positions = rows.select(
        key_hash(keys).alias(KEY_HASH),
        leading_key.alias("_leading"),
        position.alias("_position"),
    )
    sample = _sample(key_positions)
    if sample is None:
        return None
    rank = F.row_number().over(Window.partitionBy(KEY_HASH).orderBy("_position"))
    boundary_rows = sample.withColumn("_rank", rank).filter(
        F.col("_rank") % SAMPLES_PER_SLICE == 0
    )
    sorted_positions = F.sort_array(F.collect_set("_position"))
    boundaries = (
        boundary_rows.groupBy(KEY_HASH)
        .agg(F.min("_leading").alias("_leading"), sorted_positions.alias("_cuts"))
        .toArrow()
    )
    if not boundaries.num_rows:
        return None
    max_per_key = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    boundaries_df = rows.sparkSession.createDataFrame(
        boundaries.drop_columns("_leading")
    )
    return SliceBoundaries(
        keys,
        position,
        boundaries_df,
        max_per_key,
        boundaries[KEY_HASH].to_pylist(),
        boundaries["_leading"].to_pylist(),
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's `KEY_HASH` and required number of salts (`_lanes`), or None if no key is hot."""
    sample = _sample(rows.select(key_hash(keys).alias(KEY_HASH)))
    if sample is None:
        return None
    salt_counts = sample.groupBy(KEY_HASH).agg(
        F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_lanes")
    )
    hot_keys = salt_counts.filter(F.col("_lanes") > 1).toArrow()
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are safe: colliding keys are split the same way but never merged."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def compute_salt(columns: Sequence[str], n_salts: Column | int) -> Column:
    """Compute a per-row salt. Hashing the partition ID spreads out duplicate rows and is stable across task retries."""
    return F.pmod(F.xxhash64(F.spark_partition_id(), *columns), n_salts)


def sketch_merge_salt() -> Column:
    """Return a salt column for two-stage sketch merging, so that no single task receives every sketch."""
    return (F.spark_partition_id() % MERGE_LANES).alias("_merge_lane")


def _sample(rows: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice, or return None if the input is small.

    Sampled rows are assigned to a fixed number of buckets, keeping one row per bucket. On very large inputs the
    buckets saturate and each sampled row represents more input rows, so slices grow in size rather than in number.
    """
    if is_small(rows):
        return None
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    sampled = rows.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=1).select(
        F.struct("*").alias("row"),
        F.floor(F.rand(seed=2_000_003) * (MAX_SLICES * SAMPLES_PER_SLICE)).alias(
            "place"
        ),
        F.rand(seed=4_000_037).alias("luck"),
    )
    return (
        sampled.groupBy("place")
        .agg(F.max_by("row", "luck").alias("row"))
        .select("row.*")
    )
