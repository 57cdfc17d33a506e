"""Aggregate the spans that are active at each point of a time grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.numbers import zero_if_null
from duewatch.functions.times import TimeGrid
from duewatch.operators.unions import union_all


def aggregate_active_spans(
    spans: DataFrame,
    grid: TimeGrid,
    group_col: str,
    labels: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` over the spans active at each grid timestamp (`checked_at`), per label in `group_col`.

    A span covers the half-open interval [`start_slot`, `end_slot`). It contributes a positive delta at its start and
    a negative delta at its end, so cost is independent of span length. Timestamps with no active spans get zeros.
    """
    is_end = F.col("_ends")
    deltas = (
        spans.filter(F.col("start_slot") < F.col("end_slot"))
        .withColumn("_ends", F.explode(F.array(F.lit(False), F.lit(True))))
        .select(
            group_col,
            F.when(is_end, F.col("end_slot"))
            .otherwise(F.col("start_slot"))
            .alias("slot"),
            *[
                F.when(is_end, -F.col(name)).otherwise(F.col(name)).alias(name)
                for name in measures
            ],
        )
    )
    time_spine = spans.sparkSession.range(0, grid.size, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(group_col), F.col("id").alias("slot")
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("slot")
    return (
        union_all(deltas, time_spine)
        .groupBy(group_col, "slot")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(cumulative_window))
                for name in measures
            }
        )
        .filter(F.col("slot").between(0, grid.size - 1))
        .select(group_col, grid.time_of(F.col("slot")).alias("checked_at"), *measures)
    )
