"""Exact order statistics and top-k lists per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.operators.scan import last_non_null, prefix_scan, total
from duewatch.operators.unions import union_all


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Add `last_rank` (the highest ascending rank of the row's value) and `rank_count` (the group's total weight).

    Each row represents `weight` occurrences of its value, which must be non-null. No group has to fit in a single
    task: the group total is forward-filled from a sentinel row that sorts first.
    """
    group_totals = df.groupBy(*keys).agg(F.sum(weight).alias("rank_count"))
    combined = union_all(df.withColumn("last_rank", weight), group_totals)
    aggregates = {
        "last_rank": total(F.col("last_rank")),
        "rank_count": last_non_null(F.col("rank_count")),
    }
    return prefix_scan(combined, keys, [value_col], aggregates, guide=df).filter(
        F.col(value_col).isNotNull()
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate over the output of `with_ranks` that returns the value at the 1-based `rank`."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col(value_col)))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows for each key by `order`, with a 1-based row number in `rank_col`.

    For `k` up to 1000, Spark applies the window group limit before the shuffle, so each task shuffles at most
    `k` rows per key, even for hot keys.
    """
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(F.col(rank_col) <= k)
