"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.hot_keys import KEY_HASH, find_hot_keys, key_hash, compute_salt
from duewatch.operators.scan import last_non_null, prefix_scan
from duewatch.operators.sizing import is_small
from duewatch.operators.unions import union_all

SALT_COLUMN = "_join_lane"

# Limits on inlining keys into a filter. Parquet pushdown checks individual values only for short IN lists.
MAX_NAMED_KEYS = 500
KEYS_PER_IN_LIST = 10

# In an as-of join, a probe sorts after all history rows with the same timestamp.
PROBE_RANK = 2**31 - 1


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a large fact table to a lookup table that has few rows per key.

    The lookup is broadcast if it is known to be small. Otherwise both sides are shuffled: fact rows with hot keys
    are salted, and the matching lookup rows are replicated once per salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat unmatched lookup rows once per lane"
        )
    keys = list(keys)
    if is_small(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    salt_counts = None if facts.isStreaming else find_hot_keys(facts, keys)
    if salt_counts is None:
        return facts.join(lookup, keys, how)
    return (
        add_salt(facts, keys, salt_counts)
        .join(replicate_per_salt(lookup, keys, salt_counts), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, are_distinct: bool = False
) -> DataFrame:
    """Return the rows whose key appears in the single-column `keys_df`.

    If `df` is large and there are few keys, they are pushed down as a filter to enable data skipping.
    Set `are_distinct` to skip deduplication when the keys are already unique.
    """
    (key,) = keys_df.columns
    keys_df = keys_df.dropna() if are_distinct else keys_df.dropna().distinct()
    if (
        not is_small(df)
        and len(key_rows := keys_df.take(MAX_NAMED_KEYS + 1)) <= MAX_NAMED_KEYS
    ):
        return df.filter(pushdown_isin(key, [value for (value,) in key_rows]))
    return skew_join(df, keys_df, [key], "left_semi")


def pushdown_isin(col_name: str, values: Sequence) -> Column:
    """Build an `isin` equivalent that lets Parquet skip row groups and pages using min/max statistics."""
    middle = len(values) // 2
    if len(values) <= KEYS_PER_IN_LIST:
        return F.col(col_name).isin(*values)
    return pushdown_isin(col_name, values[:middle]) | pushdown_isin(
        col_name, values[middle:]
    )


def add_salt(
    facts: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    """Add `SALT_COLUMN` to the large side of a join."""
    columns = facts.columns
    return _with_salt_count(facts, keys, salt_counts).select(
        *columns, compute_salt(columns, F.col("_lanes")).alias(SALT_COLUMN)
    )


def replicate_per_salt(
    lookup: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    """Add `SALT_COLUMN` to the small side of a join, replicating hot-key rows once per salt."""
    exploded_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_lanes") - 1))
    return _with_salt_count(lookup, keys, salt_counts).select(
        *lookup.columns, exploded_salts.alias(SALT_COLUMN)
    )


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    history_time: Column,
    values: Mapping[str, Column],
    *,
    rank: str | None = None,
    guides: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join each probe to the latest non-null value of each of `values` in its key's history, at or before its time.

    Both sides are unioned and forward-filled, so the cost is a sort rather than a per-key cross join.
    Unmatched probes and probes with a null key are kept, with null values. History rows with the same key and
    time must agree on their non-null values, unless they differ in the integer tiebreaker column `rank`, in which
    case the highest rank takes precedence.

    `guides` are cheaper proxies for the probes and history, used for hot-key detection. When they are given, the
    probes are computed only once.
    """
    history_rank, order = (
        (F.col(rank), ["_time", "_rank"]) if rank else (F.lit(0), ["_time"])
    )
    is_probe = F.col("_rank") == PROBE_RANK

    def union_sides(probe_df: DataFrame, history_df: DataFrame) -> DataFrame:
        value_columns = [value.alias(name) for name, value in values.items()]
        probe_df = probe_df.withColumns(
            {"_time": probe_time, "_rank": F.lit(PROBE_RANK)}
        )
        history_df = history_df.select(
            *keys,
            history_time.alias("_time"),
            history_rank.alias("_rank"),
            *value_columns,
        )
        return union_all(probe_df, history_df.dropna(subset=[*keys, "_time"]))

    aggregates = {name: last_non_null(F.col(name)) for name in values}
    guide = union_sides(*guides) if guides else None
    filled = prefix_scan(
        union_sides(probes, history),
        keys,
        order,
        aggregates,
        guide=guide,
        has_values=~is_probe,
    )
    return filled.filter(is_probe).drop("_time", "_rank")


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    joined = df.join(
        F.broadcast(salt_counts), key_hash(keys) == F.col(KEY_HASH), "left"
    )
    return joined.withColumn("_lanes", F.coalesce("_lanes", F.lit(1)))
