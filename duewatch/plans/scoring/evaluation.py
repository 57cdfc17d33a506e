"""Evaluate predicted probabilities against observed outcomes: ROC AUC, Brier score and calibration.

All metrics are computed from a histogram with one row per model version and probability. Logged probabilities
have four decimal places, so each version's histogram stays small regardless of the number of scores.
"""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.text import or_unknown
from duewatch.functions.times import add_duration
from duewatch.operators.joins import asof_join
from duewatch.plans.accounts.payments import LABEL_PERIOD, with_missed_payment
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import read_table, read_tables

CALIBRATION = Table("score_calibration")


def build_outcome_histogram(labelled_scores: DataFrame) -> DataFrame:
    """Count scores and missed payments per `model_version` and four-decimal `risk_probability`."""
    probability = (
        F.col("risk_probability").cast("decimal(5,4)").alias("risk_probability")
    )
    return labelled_scores.groupBy(or_unknown("model_version"), probability).agg(
        F.count("*").alias("score_count"),
        F.count_if("missed_payment").alias("missed_count"),
    )


def label_matured_scores(
    scores: DataFrame, transactions: DataFrame, period: timedelta = LABEL_PERIOD
) -> DataFrame:
    """Return scores whose label period is fully covered by the transactions, labelled with `missed_payment`."""
    data_end = transactions.agg(F.max("txn_timestamp")).scalar()
    matured = scores.filter(
        F.col("risk_probability").isNotNull()
        & (add_duration("score_timestamp", period) <= data_end)
    )
    scores_to_label = matured.select(
        "customer_id", "score_timestamp", "model_version", "risk_probability"
    )
    return with_missed_payment(scores_to_label, "score_timestamp", transactions, period)


def quality(histogram: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC per model version. Tied pairs count as 0.5 in the AUC."""
    probability = F.col("risk_probability").cast("double")
    missed = F.col("missed_count").cast("double")
    paid = (F.col("score_count") - F.col("missed_count")).cast("double")
    cumulative_paid = F.sum(paid).over(
        Window.partitionBy("model_version").orderBy("risk_probability")
    )
    return (
        histogram.withColumn("outranked", cumulative_paid - paid / 2)
        .groupBy("model_version")
        .agg(
            F.sum("score_count").alias("score_count"),
            F.sum("missed_count").alias("missed_count"),
            (
                F.sum(missed * (1 - probability) ** 2 + paid * probability**2)
                / F.sum("score_count")
            ).alias("brier"),
            F.try_divide(
                F.sum(missed * F.col("outranked")), F.sum(missed) * F.sum(paid)
            ).alias("auc"),
        )
    )


def fit_calibration_map(histogram: DataFrame) -> DataFrame:
    """Add `calibrated_probability` by fitting an isotonic regression to each model version's missed-payment rates."""

    def pool_adjacent_violators(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("risk_probability")
        pools = []
        for missed, count in zip(
            bins["missed_count"].to_pylist(),
            bins["score_count"].to_pylist(),
            strict=True,
        ):
            width = 1
            while pools and pools[-1][0] * count > missed * pools[-1][1]:
                prev_missed, prev_count, prev_width = pools.pop()
                missed, count, width = (
                    missed + prev_missed,
                    count + prev_count,
                    width + prev_width,
                )
            pools.append((missed, count, width))
        rates = [missed / count for missed, count, width in pools for _ in range(width)]
        return bins.append_column(
            "calibrated_probability", pa.array(rates, pa.float64())
        )

    schema = f"{histogram.schema.toNullable().toDDL()}, calibrated_probability double"
    return histogram.groupBy("model_version").applyInArrow(
        pool_adjacent_violators, schema
    )


def with_calibration(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add `calibrated_probability` from the nearest calibration map entry at or below each score's probability.

    Scores below the map's range get its lowest value. A null model version uses the `unknown` map, and a version
    without a map gets null.
    """
    probability = F.col("risk_probability").cast("double")
    is_lowest = (
        F.row_number().over(
            Window.partitionBy("model_version").orderBy("risk_probability")
        )
        == 1
    )
    bins = calibration.withColumn(
        "starts_at", F.when(is_lowest, float("-inf")).otherwise(probability)
    )
    value_columns = {"calibrated_probability": F.col("calibrated_probability")}
    scores, bins = (
        df.withColumn("_version", or_unknown("model_version")) for df in (scores, bins)
    )
    return asof_join(
        scores, bins, ["_version"], probability, F.col("starts_at"), value_columns
    ).drop("_version")


def _read_outcome_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, transactions = read_tables(
        spark, data_dir, "risk_scores", "bank_transactions"
    )
    return build_outcome_histogram(label_matured_scores(scores, transactions))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model version's logged scores against subsequent missed payments."""
    return quality(_read_outcome_histogram(spark, data_dir))


def score_calibration(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Fit and save a non-decreasing map from logged probability to missed-payment rate for each model version.

    `calibrated_scores` applies the saved map to scores.
    """
    with Store(spark, store_dir).transaction() as tx:
        calibration = tx.replace(
            CALIBRATION, fit_calibration_map(_read_outcome_histogram(spark, data_dir))
        )
    return calibration


def calibrated_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    scores: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Calibrate logged scores to missed-payment rates so they are comparable across model versions.

    Uses the map saved by `score_calibration` at `store_dir`, fitting it first if none exists. `scores` overrides
    the location of the input scores.
    """
    store = Store(spark, store_dir)
    if not store.snapshot().has(CALIBRATION):
        score_calibration(spark, data_dir, store_dir=store.path)
    columns = ("customer_id", "score_timestamp", "model_version", "risk_probability")
    logged_scores = read_table(spark, data_dir, "risk_scores", scores).select(*columns)
    return with_calibration(logged_scores, store.read(CALIBRATION))
