"""Skew-resistant running aggregates over each key's ordered rows.

A standard window sends all rows of a key to one task. `prefix_scan` computes the same values, but range-partitions
hot keys into slices. Each slice runs its own window, and a small table of per-slice summaries supplies the
carry-in from the key's other slices. Non-hot keys need one shuffle, as with a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duewatch.operators.hot_keys import (
    KEY_HASH,
    MAX_SLICES,
    SLICE,
    SliceBoundaries,
    find_cuts,
    key_hash,
    compute_salt,
)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed per slice and then combined.

    Create one with `total`, `running_max`, `running_max_exclusive`, `last_non_null`, `lag_struct` or `lead_struct`.

    over: the window function, applied both to the rows of a slice and to the summaries of a key's slices.
    summarize: reduces a slice's values and positions to its summary.
    combine: merges the carry-in from other slices with the result from the row's own slice.
    inclusive: whether the frame includes the current row and its ties. If False, positions must be unique.
    """

    value: Column
    over: Callable[[Column, WindowSpec, bool], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True


ScanStep = Mapping[str, WindowAggregate] | Callable[[DataFrame], DataFrame]


def total(value: Column) -> WindowAggregate:
    """Return the running sum up to and including the current row's position."""
    return WindowAggregate(
        value,
        over=_make_cumulative(F.sum),
        summarize=lambda values, _: F.sum(values),
        combine=lambda carried, own: F.coalesce(carried + own, carried, own),
    )


def running_max(value: Column) -> WindowAggregate:
    """Return the running maximum up to and including the current row's position."""
    return WindowAggregate(
        value,
        over=_make_cumulative(F.max),
        summarize=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def running_max_exclusive(value: Column) -> WindowAggregate:
    """Return the running maximum over the preceding rows, excluding the current row."""
    return replace(running_max(value), inclusive=False)


def last_non_null(value: Column) -> WindowAggregate:
    """Return the last non-null value up to and including the current row's position (forward fill).

    Non-null values at the same position must be equal.
    """
    return WindowAggregate(
        value,
        over=_make_cumulative(lambda values: F.last(values, ignorenulls=True)),
        summarize=lambda values, position: F.max_by(
            values, F.when(values.isNotNull(), F.struct(position))
        ),
        combine=_coalesce_with_carry,
    )


def lag_struct(*columns: Column | str) -> WindowAggregate:
    """Return the previous row's `columns` as a struct, or null for a key's first row."""
    return replace(last_non_null(F.struct(*columns)), inclusive=False)


def lead_struct(*columns: Column | str) -> WindowAggregate:
    """Return the next row's `columns` as a struct, or null for a key's last row."""
    return WindowAggregate(
        F.struct(*columns),
        over=lambda values, window, _: F.lead(values).over(window),
        summarize=lambda values, position: F.min_by(values, F.struct(position)),
        combine=_coalesce_with_carry,
        inclusive=False,
    )


def prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: ScanStep,
    guide: DataFrame | None = None,
    has_values: Column | None = None,
    grouped: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the named columns with window aggregates over each key's rows in ascending `order`.

    Null is treated as a regular key, and with no keys all rows form one group. Steps may reference columns from
    earlier steps, and all steps share one shuffle. A step may also be a function that applies a filter or row-wise
    transformation. It must preserve the key columns, the order columns and any columns it doesn't recognize.

    Hot keys are detected by sampling `rows`, or `guide` if given: a proxy that is cheaper to compute and has a
    similar distribution of key and order columns.

    `has_values` limits the rows that are recomputed for the slice summaries. Use it only if no aggregate looks
    ahead and all values are null in rows that don't match it.

    `grouped` is an equivalent of `rows` that is already partitioned by the keys. If given, non-hot keys are read from
    it without another shuffle, and only hot keys are read from `rows`. Its rows may share a position; such ties are
    ordered arbitrarily.
    """
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    cuts = find_cuts(rows if guide is None else guide, keys, position)
    if cuts is None:
        return _scan_unsliced(rows if grouped is None else grouped, keys, order, steps)
    if grouped is None:
        return _scan_slices(rows, cuts, order, steps, has_values)
    non_hot_result = _scan_unsliced(
        grouped.filter(~cuts.is_hot().eqNullSafe(True)), keys, order, steps
    )
    return non_hot_result.unionByName(
        _scan_slices(rows.filter(cuts.is_hot()), cuts, order, steps, has_values)
    )


def _scan_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[ScanStep],
) -> DataFrame:
    rows, window = _build_hashed_window(rows, keys, order)
    for step in steps:
        rows = step(rows) if callable(step) else _apply_aggregates(rows, window, step)
    return rows.drop("_group")


def _scan_slices(
    rows: DataFrame,
    cuts: SliceBoundaries,
    order: Sequence[str],
    steps: Sequence[ScanStep],
    has_values: Column | None,
) -> DataFrame:
    # Results for boundary rows depend only on the summaries, so these rows can be salted across tasks.
    salt = F.when(
        _is_boundary_slice(), compute_salt(rows.columns, MAX_SLICES)
    ).otherwise(0)

    def assign_slices(df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        return _build_hashed_window(
            cuts.assign(df).withColumn("_lane", salt),
            [*cuts.keys, SLICE, "_lane"],
            order,
        )

    # Filter to hot keys first: later steps' summaries depend on the salt, and Spark can't push a filter below it.
    hot_rows = assign_slices(rows.filter(cuts.is_hot()))[0] if len(steps) > 1 else None
    rows, window = assign_slices(rows)
    for step_number, step in enumerate(steps, start=1):
        if not callable(step):
            carried = _carried(
                rows if hot_rows is None else hot_rows, cuts, step, has_values
            )
            step = partial(_apply_sliced_aggregates, carried, cuts, window, step)
        rows = step(rows)
        hot_rows = step(hot_rows) if step_number < len(steps) else None
    return rows.drop("_group", SLICE, "_lane")


def _build_hashed_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Prepend a key hash to the window's partition keys, as Spark sorts numbers faster than IDs with a common prefix."""
    return rows.withColumn("_group", key_hash(keys)), Window.partitionBy(
        "_group", *keys
    ).orderBy(*order)


def _apply_aggregates(
    rows: DataFrame, window: WindowSpec, folds: Mapping[str, WindowAggregate]
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.over(agg.value, window, agg.inclusive)
            for name, agg in folds.items()
        }
    )


def _apply_sliced_aggregates(
    carried: DataFrame,
    cuts: SliceBoundaries,
    window: WindowSpec,
    folds: Mapping[str, WindowAggregate],
    rows: DataFrame,
) -> DataFrame:
    slice_results = _apply_aggregates(rows, window, folds)
    joined = slice_results.join(
        F.broadcast(carried),
        F.struct(*cuts.keys, SLICE) == F.col("_carried_to"),
        "left",
    )

    def merge_carry_in(name: str, agg: WindowAggregate) -> Column:
        carry_in = F.col("_carried")[name]
        value = agg.combine(carry_in, F.col(name))
        if agg.inclusive:
            value = F.when(_is_boundary_slice(), carry_in).otherwise(value)
        return value.cast(slice_results.schema[name].dataType.simpleString())

    return joined.withColumns(
        {name: merge_carry_in(name, agg) for name, agg in folds.items()}
    ).drop("_carried_to", "_carried")


def _carried(
    rows: DataFrame,
    cuts: SliceBoundaries,
    folds: Mapping[str, WindowAggregate],
    has_values: Column | None,
) -> DataFrame:
    """Compute each slice's carry-in from the other slices of its key. Returns at most three rows per boundary."""
    summaries = (
        rows.filter(cuts.is_hot() if has_values is None else cuts.is_hot() & has_values)
        .groupBy(*cuts.keys, SLICE)
        .agg(
            *[
                agg.summarize(agg.value, cuts.position).alias(name)
                for name, agg in folds.items()
            ]
        )
    )
    summary_window = Window.partitionBy(*cuts.keys).orderBy(SLICE)
    if has_values is not None:
        summaries = _with_empty_slices(summaries, cuts, summary_window, list(folds))

    def compute_carry_in(name: str, agg: WindowAggregate) -> Column:
        exclusive_carry = agg.over(F.col(name), summary_window, False)
        if agg.inclusive:
            return (
                F.when(
                    _is_boundary_slice(), agg.over(F.col(name), summary_window, True)
                )
                .otherwise(exclusive_carry)
                .alias(name)
            )
        return exclusive_carry.alias(name)

    return summaries.select(
        F.struct(*cuts.keys, SLICE).alias("_carried_to"),
        F.struct(*[compute_carry_in(name, agg) for name, agg in folds.items()]).alias(
            "_carried"
        ),
    )


def _with_empty_slices(
    summaries: DataFrame,
    cuts: SliceBoundaries,
    summary_window: WindowSpec,
    agg_names: Sequence[str],
) -> DataFrame:
    """Add a null summary for each slice without values that follows one with values, so it still gets a carry-in."""
    gap_end = F.coalesce(F.lead(SLICE).over(summary_window) - 1, 2 * F.size("_cuts"))
    summary_columns = [
        F.when(F.col("_reached") == F.col(SLICE), F.col(name)).alias(name)
        for name in agg_names
    ]
    return (
        summaries.join(F.broadcast(cuts.table), key_hash(cuts.keys) == F.col(KEY_HASH))
        .withColumn("_until", gap_end)
        .withColumn("_reached", F.explode(F.sequence(SLICE, "_until")))
        .select(*cuts.keys, F.col("_reached").alias(SLICE), *summary_columns)
    )


def _is_boundary_slice() -> Column:
    return F.col(SLICE) % 2 == 1


def _make_cumulative(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec, bool], Column]:
    def over(value: Column, window: WindowSpec, inclusive: bool) -> Column:
        if inclusive:
            return agg_func(value).over(
                window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            )
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return over


def _coalesce_with_carry(carried: Column, own: Column) -> Column:
    return F.coalesce(own, carried)
