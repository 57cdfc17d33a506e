"""Customer transitions between risk tiers over time, derived from the score log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import QUARTER_END, QUARTER_START
from duewatch.functions.scoring import TIERS, tier_level
from duewatch.functions.text import or_unknown
from duewatch.functions.times import WEEK, TimeGrid, instant, month_start, week_start
from duewatch.operators.census import aggregate_active_spans
from duewatch.operators.latest import latest_per_key
from duewatch.operators.scan import lead_struct, lag_struct, prefix_scan, total
from duewatch.sources.tables import read_table, read_tables

FORECAST_WEEKS = 12


def tiered(scores: DataFrame) -> DataFrame:
    """Return scores whose `risk_tier` exactly matches one of the three valid tiers."""
    columns = ("customer_id", "score_timestamp", "risk_tier", "risk_probability")
    return scores.filter(F.col("risk_tier").isin(*TIERS)).select(*columns)


def with_previous_tier(
    scores: DataFrame, time_column: str, initial_tier: Column
) -> DataFrame:
    """Add the tier of the customer's previous score, defaulting to `initial_tier` for their first score."""
    lagged = prefix_scan(
        scores,
        ["customer_id"],
        [time_column],
        {"previous_tier": lag_struct("risk_tier")},
    )
    return lagged.withColumn(
        "previous_tier", F.coalesce("previous_tier.risk_tier", initial_tier)
    )


def count_customers_by_tier(scores: DataFrame, grid: TimeGrid) -> DataFrame:
    """Compute customer count and mean probability per tier and grid point, forward-filling each customer's score."""
    slotted_scores = (
        tiered(scores)
        .filter(F.col("score_timestamp") <= instant(grid.end))
        .withColumn(
            "start_slot", F.greatest(grid.slot_from("score_timestamp"), F.lit(0))
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_slot")
    spans = latest_per_key(
        slotted_scores, ["customer_id", "start_slot"], ["score_timestamp"]
    ).withColumns(
        {
            "end_slot": F.lead("start_slot", default=grid.size).over(customer_window),
            "customer_count": F.lit(1),
            "probability_count": F.col("risk_probability").isNotNull().cast("int"),
        }
    )
    counts = aggregate_active_spans(
        spans,
        grid,
        "risk_tier",
        TIERS,
        ["customer_count", "probability_count", "risk_probability"],
    )
    mean = F.try_divide(
        F.col("risk_probability").cast("double"), F.col("probability_count")
    )
    return counts.select(
        "checked_at", "risk_tier", "customer_count", mean.alias("mean_probability")
    )


def build_tier_episodes(scores: DataFrame) -> DataFrame:
    """Collapse each run of a customer's consecutive scores in the same tier into one row (gaps and islands).

    The count of earlier scores in other tiers is constant within a run, so it serves as the run ID.
    """
    other_tier_counts = {
        f"not_{tier}": total((F.col("risk_tier") != tier).cast("int")) for tier in TIERS
    }
    aggregations = {
        **other_tier_counts,
        "next": lead_struct("score_timestamp", "risk_tier"),
    }
    run_id = F.element_at(
        F.array(*other_tier_counts), tier_level("risk_tier").cast("int")
    )
    next_score = F.max_by("next", "score_timestamp")
    return (
        prefix_scan(tiered(scores), ["customer_id"], ["score_timestamp"], aggregations)
        .groupBy("customer_id", "risk_tier", run_id)
        .agg(
            F.min("score_timestamp").alias("started_at"),
            next_score["score_timestamp"].alias("ended_at"),
            next_score["risk_tier"].alias("next_tier"),
            F.count("*").alias("score_count"),
            F.max("risk_probability").alias("peak_probability"),
        )
        .select(
            "customer_id",
            "started_at",
            "ended_at",
            "risk_tier",
            "next_tier",
            "score_count",
            "peak_probability",
        )
    )


def build_migration_matrix(scores: DataFrame) -> DataFrame:
    """Count customer transitions from each month's closing tier to the next month's, or to `unscored` if none."""
    is_consecutive = F.col("next_period") == F.add_months("period", 1)
    from_tier_window = Window.partitionBy("month_start", "from_tier")
    return (
        _get_closing_tiers(scores, month_start("score_timestamp"))
        .groupBy(
            F.col("period").alias("month_start"),
            F.col("risk_tier").alias("from_tier"),
            F.when(is_consecutive, F.col("next_tier"))
            .otherwise("unscored")
            .alias("to_tier"),
        )
        .agg(F.count("*").alias("customer_count"))
        .withColumn(
            "share",
            F.col("customer_count") / F.sum("customer_count").over(from_tier_window),
        )
    )


def forecast_tiers(
    scores: DataFrame, customers: DataFrame, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Project each region's current tier counts forward using a Markov chain of its observed weekly transitions."""
    levels = range(len(TIERS))
    transition_matrix = F.col("chances")

    def append_next_week(acc: Column, _: Column) -> Column:
        counts = F.element_at(acc, -1)
        next_counts = [
            sum(counts[i] * transition_matrix[i][j] for i in levels) for j in levels
        ]
        return F.array_append(acc, F.array(*next_counts))

    initial_counts = F.array("current").cast("array<array<double>>")
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), weeks), initial_counts, append_next_week
    )
    per_tier = F.explode(F.map_from_arrays(F.lit(list(TIERS)), "expected"))
    return (
        _build_regional_markov_chains(scores, customers)
        .select("region", F.posexplode(forecast).alias("weeks_ahead", "expected"))
        .select(
            "region", "weeks_ahead", per_tier.alias("risk_tier", "expected_customers")
        )
    )


def _build_regional_markov_chains(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each region's customer counts per tier (`current`) and transition matrix (`chances`).

    A tier with no observed transitions is treated as an absorbing state.
    """
    tier = F.col("risk_tier")
    is_consecutive = F.datediff("next_period", "period") == WEEK.days

    def transition_probability(source: str, target: str) -> Column:
        from_source = is_consecutive & (tier == source)
        share = F.try_divide(
            F.count_if(from_source & (F.col("next_tier") == target)),
            F.count_if(from_source),
        )
        return F.coalesce(share, F.lit(float(source == target)))

    transition_matrix = [
        F.array(*[transition_probability(source, target) for target in TIERS])
        for source in TIERS
    ]
    current_counts = [
        F.count_if(F.col("next_period").isNull() & (tier == name)) for name in TIERS
    ]
    return (
        _get_closing_tiers(scores, week_start("score_timestamp"))
        .join(customers.select("customer_id", "region"), "customer_id", "left")
        .groupBy(or_unknown("region"))
        .agg(
            F.array(*transition_matrix).alias("chances"),
            F.array(*current_counts).alias("current"),
        )
    )


def _get_closing_tiers(scores: DataFrame, period: Column) -> DataFrame:
    """Return each customer's last tier per period, along with their next scored period and its tier.

    Window partition size is bounded by the number of calendar periods.
    """
    period_scores = tiered(scores).drop("risk_probability").withColumn("period", period)
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    return latest_per_key(
        period_scores, ["customer_id", "period"], ["score_timestamp"]
    ).withColumns(
        {
            "next_period": F.lead("period").over(customer_window),
            "next_tier": F.lead("risk_tier").over(customer_window),
        }
    )


def daily_tier_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: datetime = QUARTER_START,
    last_day: datetime = QUARTER_END,
) -> DataFrame:
    """Report daily customer counts and mean risk per tier, forward-filling each customer's latest score."""
    return count_customers_by_tier(
        read_table(spark, data_dir, "risk_scores"), TimeGrid(first_day, last_day)
    )


def tier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's score history into tier episodes with start time, end time and peak probability."""
    return build_tier_episodes(read_table(spark, data_dir, "risk_scores"))


def tier_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between risk tiers from one month-end to the next."""
    return build_migration_matrix(read_table(spark, data_dir, "risk_scores"))


def tier_forecast(
    spark: SparkSession, data_dir: str, *, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast weekly customer counts by region and risk tier for outreach capacity planning."""
    return forecast_tiers(
        *read_tables(spark, data_dir, "risk_scores", "bank_customers"), weeks
    )
