"""Feature monitoring: freshness, distribution and drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import QUARTER_END, QUARTER_START
from duewatch.functions.numbers import ceil_div, zero_if_null
from duewatch.functions.times import (
    TimeGrid,
    first_of_month,
    instant,
    month_start,
    add_duration,
)
from duewatch.operators.census import aggregate_active_spans
from duewatch.operators.hot_keys import MERGE_LANES, sketch_merge_salt
from duewatch.operators.lineage import checkpoint_to_scratch
from duewatch.operators.ranks import value_at_rank, with_ranks
from duewatch.operators.unions import union_all
from duewatch.plans.feature_store.views import ALL_FEATURES, VIEWS, FeatureView
from duewatch.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384

DRIFT_BINS = 10

# Added to every bin's count to avoid log(0) for empty bins.
DRIFT_SMOOTHING = 0.5


def compute_freshness(
    customers: DataFrame, history: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Count customers with fresh, expired or missing features for each view and grid timestamp."""
    view_names = [view.name for view in VIEWS]
    customer_totals = customers.agg(F.count("*").alias("customers")).select(
        F.explode(F.lit(view_names)).alias("feature_view"),
        F.lit(0).alias("start_slot"),
        F.lit(grid.size).alias("end_slot"),
        "customers",
    )
    spans = union_all(
        _build_validity_intervals(customers, history, grid), customer_totals
    )
    return aggregate_active_spans(
        spans, grid, "feature_view", view_names, ["fresh", "seen", "customers"]
    ).select(
        "feature_view",
        "checked_at",
        F.col("fresh").alias("fresh_customers"),
        (F.col("seen") - F.col("fresh")).alias("expired_customers"),
        (F.col("customers") - F.col("seen")).alias("missing_customers"),
    )


def _build_validity_intervals(
    customers: DataFrame, history: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Build validity intervals for the latest row per customer, view and day.

    A row counts as `seen` until it is superseded, and as `fresh` until it is superseded or its TTL expires.
    """
    feature_time = F.col("feature_timestamp")

    def build_view_expiry(view: FeatureView) -> Column:
        expiry_slot = grid.slot_after(add_duration(feature_time, view.ttl))
        return F.when(
            view.has_values(),
            F.struct(
                F.lit(view.name).alias("feature_view"), expiry_slot.alias("expires")
            ),
        )

    def span(end_slot: Column, seen: int, fresh: int) -> Column:
        return F.struct(
            end_slot.alias("end_slot"),
            F.lit(seen).alias("seen"),
            F.lit(fresh).alias("fresh"),
        )

    start_slot = F.greatest(grid.slot_from(feature_time), F.lit(0)).alias("start_slot")
    window = Window.partitionBy("customer_id", "feature_view").orderBy("start_slot")
    spans = F.array(
        span(F.col("replaced"), seen=1, fresh=0),
        span(F.least("replaced", "expires"), seen=0, fresh=1),
    )
    return (
        history.filter(feature_time <= instant(grid.end))
        .select(
            "customer_id", start_slot, F.inline(F.array(*map(build_view_expiry, VIEWS)))
        )
        .filter(F.col("feature_view").isNotNull())
        .groupBy("customer_id", "feature_view", "start_slot")
        .agg(F.max("expires").alias("expires"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .withColumn("replaced", F.lead("start_slot", default=grid.size).over(window))
        .select("feature_view", "start_slot", F.inline(spans))
    )


def compute_monthly_quantiles(history: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quantiles per feature and month. Only sketches are shuffled."""
    partial_aggs = (
        _unpivot_features(history)
        .groupBy("feature", "month_start", sketch_merge_salt())
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    sketches = F.collect_list("sketch")
    merged_sketch = F.aggregate(
        F.slice(sketches, 2, MERGE_LANES), sketches[0], F.kll_sketch_merge_double
    )
    return (
        partial_aggs.groupBy("feature", "month_start")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit(list(QUANTILES.values()))
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def compute_drift(history: DataFrame, baseline_month: datetime) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month, binned by the baseline's exact deciles."""
    histogram = (
        _unpivot_features(history).groupBy("feature", "month_start", "value").count()
    )
    histogram = checkpoint_to_scratch(histogram, "feature-values")
    is_baseline = F.col("month_start") == F.lit(first_of_month(baseline_month))
    baseline_shares = F.max(F.when(is_baseline, F.col("shares"))).over(
        Window.partitionBy("feature")
    )
    terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        _compute_bin_shares(
            histogram, _compute_decile_edges(histogram.filter(is_baseline))
        )
        .withColumn("baseline", baseline_shares)
        .filter(~is_baseline)
        .select("feature", "month_start", "value_count", "bin_count", psi.alias("psi"))
    )


def _unpivot_features(history: DataFrame) -> DataFrame:
    """Unpivot feature columns into (`month_start`, `feature`, `value`) rows, dropping null values."""
    month = month_start("feature_timestamp").alias("month_start")
    return (
        history.select(month, *[F.col(name).cast("double") for name in ALL_FEATURES])
        .unpivot("month_start", list(ALL_FEATURES), "feature", "value")
        .dropna(subset="value")
    )


def _compute_decile_edges(histogram: DataFrame) -> DataFrame:
    """Return one row for each of the eleven features, with up to nine distinct decile edges."""
    ranks = [
        ceil_div(F.col("rank_count") * decile, DRIFT_BINS)
        for decile in range(1, DRIFT_BINS)
    ]
    edges = F.array_distinct(F.array(*[value_at_rank("value", rank) for rank in ranks]))
    return (
        with_ranks(histogram, ["feature"], "value", F.col("count"))
        .groupBy("feature")
        .agg(edges.alias("edges"))
    )


def _compute_bin_shares(histogram: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute an array of smoothed bin proportions for each feature and month."""
    bin_index = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    counts = [
        zero_if_null(F.sum(F.when(F.col("bin") == index, F.col("count"))))
        for index in range(DRIFT_BINS)
    ]

    def to_smoothed_share(count: Column) -> Column:
        return (count + DRIFT_SMOOTHING) / (
            F.col("value_count") + F.col("bin_count") * DRIFT_SMOOTHING
        )

    return (
        histogram.join(F.broadcast(edges), "feature")
        .withColumns({"bin": bin_index, "bin_count": F.size("edges") + 1})
        .groupBy("feature", "month_start", "bin_count")
        .agg(F.sum("count").alias("value_count"), F.array(*counts).alias("counts"))
        .withColumn(
            "shares",
            F.transform(F.slice("counts", 1, F.col("bin_count")), to_smoothed_share),
        )
    )


def feature_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: datetime = QUARTER_START,
    last_day: datetime = QUARTER_END,
) -> DataFrame:
    """Report daily counts of customers who would be scored on fresh, expired or missing features."""
    history = read_table(spark, data_dir, "customer_features_offline")
    return compute_freshness(
        read_table(spark, data_dir, "bank_customers"),
        history,
        TimeGrid(first_day, last_day),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored feature's monthly median and tail quantiles, to set thresholds and detect overflow."""
    return compute_monthly_quantiles(
        read_table(spark, data_dir, "customer_features_offline")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, baseline_month: datetime = QUARTER_START
) -> DataFrame:
    """Measure drift in each stored feature's monthly distribution relative to a baseline month."""
    return compute_drift(
        read_table(spark, data_dir, "customer_features_offline"), baseline_month
    )
