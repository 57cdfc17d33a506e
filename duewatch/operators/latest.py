"""Deduplicate a DataFrame to one complete row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key by `order`, with nulls sorting first.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    return _deduplicate_by_key(df, keys, order, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key by `order`."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    non_key_struct = F.struct(*[name for name in columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(non_key_struct, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
        .select(*columns)
    )
