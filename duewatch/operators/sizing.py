"""Size-based partitioning and broadcast heuristics. They affect query plans, never results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEBIBYTE = 1 << 20

# The size Spark reports for a source without statistics, such as a database table.
UNKNOWN_BYTES = 2**63 - 1

SMALL_BYTES_SETTING = "spark.duewatch.smallBytes"
DEFAULT_SMALL_BYTES = 8 * MEBIBYTE

# Approximate maximum size of a Parquet row group. A row group can't be split across tasks.
ROW_GROUP_BYTES = 128 * MEBIBYTE

# Input file bytes that one task can sort without spilling. Rows are several times larger in memory than in Parquet.
SORTED_BYTES = 32 * MEBIBYTE

TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
WRITE_LANES = 4


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the files and cached tables that `df` reads. Unknown sizes count as `UNKNOWN_BYTES`.

    Unlike the optimizer's estimate of the result size, this ignores filters and column pruning.
    """
    sources = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of `df` are small enough to broadcast it and skip skew handling."""
    return estimate_source_bytes(df) < int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES))
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that may be one row group before expensive per-row work. Larger inputs aren't shuffled."""
    if df.isStreaming or not MEBIBYTE < estimate_source_bytes(df) < ROW_GROUP_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores)


def repartition_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a file-backed DataFrame by `keys` into enough partitions to sort each without spilling."""
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = estimate_source_bytes(df) // SORTED_BYTES
    return (
        df.repartition(min_partitions, *keys)
        if min_partitions > default_partitions
        else df.repartition(*keys)
    )


def repartition_for_explode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` before an explode. An explicit count stops AQE from coalescing small partitions."""
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    if is_small(df):
        return df.repartition(spark.sparkContext.defaultParallelism, *keys)
    min_partitions = source_bytes // SORTED_BYTES if source_bytes < UNKNOWN_BYTES else 0
    return df.repartition(
        max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition so that small output partitions get one file each and large ones are split across tasks.

    Small inputs aren't rebalanced, since a single task would then create every partition directory sequentially.
    """
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def salt_for_write(df: DataFrame, partition_cols: Sequence[str], key: str) -> DataFrame:
    """Salt output partitions by `key` to keep all tasks busy even with few partitions. Spark splits large buckets."""
    salt = F.pmod(F.xxhash64(key), WRITE_LANES)
    return (
        df.withColumn("_lane", salt)
        .hint("rebalance", *partition_cols, "_lane")
        .drop("_lane")
    )


def get_sorted_write_conf(spark: SparkSession) -> dict[str, str]:
    """Return config overrides that halve the advisory partition size, for rebalanced writes that also sort."""
    to_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return {
        TASK_BYTES_SETTING: str(
            max(1, to_bytes(spark.conf.get(TASK_BYTES_SETTING)) // 2)
        )
    }
