"""Compute a risk probability from features and map it to a credit score and risk tier."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.numbers import clamp, zero_if_null

STABLE, WATCH, CRITICAL = TIERS = ("stable", "watch", "critical")

# Inclusive probability thresholds for the two higher tiers, and the credit score scale (850 down to 300).
WATCH_THRESHOLD = 0.50
CRITICAL_THRESHOLD = 0.70
MAX_CREDIT_SCORE = 850
CREDIT_SCORE_RANGE = 550

SCORE_COLUMNS = ("risk_probability", "credit_score", "risk_tier")


class Scorer(Protocol):
    """Interface for computing a probability from feature columns, e.g. with a rule, fitted model or pandas UDF."""

    version: str

    @property
    def features(self) -> tuple[str, ...]:
        """Names of the input feature columns."""

    def probability(self) -> Column:
        """Return the risk probability as a non-null double in [0, 1]."""

    def contributions(self) -> Mapping[str, Column]:
        """Return each feature's contribution to the score, all with the same numeric type."""


@dataclass(frozen=True)
class LinearRule:
    """A base risk plus a weighted sum of features, clamped to [0, 1]. Null features are treated as 0."""

    version: str
    base: float
    weights: Mapping[str, float]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    def probability(self) -> Column:
        """Sum the terms as doubles in `weights` order. Floating-point rounding makes the last digit order-dependent."""
        risk = F.lit(self.base)
        for feature, weight in self.weights.items():
            risk = risk + zero_if_null(F.col(feature).cast("double")) * weight
        return clamp(risk, 0.0, 1.0)

    def contributions(self) -> dict[str, Column]:
        """Return the weighted terms as exact decimals, so floating-point error can't break ties."""
        return {
            feature: zero_if_null(feature).cast("decimal(19,2)")
            * F.lit(Decimal(str(weight))).cast("decimal(18,12)")
            for feature, weight in self.weights.items()
        }


# Manually chosen base risk and weights, used until a fitted model replaces them.
DEFAULT_RULE = LinearRule(
    version="rule-1",
    base=0.10,
    weights={
        "weighted_lending_risk_7d": 0.15,
        "atm_withdrawals_count_7d": 0.02,
        "failed_autodebits_count_7d": 0.20,
        "salary_delay_days": 0.05,
    },
)


def with_scores(features_df: DataFrame, scorer: Scorer = DEFAULT_RULE) -> DataFrame:
    """Add `risk_probability`, `credit_score` and `risk_tier`. All scorers share the score and tier mappings."""
    probability = F.col("risk_probability")
    return features_df.withColumn("risk_probability", scorer.probability()).withColumns(
        {"credit_score": credit_score(probability), "risk_tier": risk_tier(probability)}
    )


def credit_score(probability: Column) -> Column:
    """Map a probability linearly to a credit score from 850 (at 0) to 300 (at 1), rounding down."""
    return F.floor(MAX_CREDIT_SCORE - probability * CREDIT_SCORE_RANGE).cast("int")


def risk_tier(probability: Column) -> Column:
    """Map an unrounded probability to its risk tier."""
    return (
        F.when(probability >= CRITICAL_THRESHOLD, CRITICAL)
        .when(probability >= WATCH_THRESHOLD, WATCH)
        .otherwise(STABLE)
    )


def tier_level(column_name: str) -> Column:
    """Return the tier's ordinal, from 1 for `stable` to 3 for `critical`."""
    return F.array_position(F.lit(list(TIERS)), F.col(column_name))


def is_tier_escalation() -> Column:
    """Flag rows where `risk_tier` is higher than `previous_tier`."""
    return tier_level("risk_tier") > tier_level("previous_tier")


def top_factors(
    contributions: Mapping[str, Column], top_n: int = 3, by_size: bool = False
) -> Column:
    """Return the largest non-zero contributions as an array of (`value`, `feature`), breaking ties by name.

    If `by_size` is true, rank by absolute value, so contributions that lower the risk can also rank highly.
    """

    def nonzero_flag(value: Column) -> Column:
        return zero_if_null((value != 0).cast("int"))

    def build_sort_struct(feature: str, value: Column) -> Column:
        sort_keys = (-nonzero_flag(value)).alias("zeros_last"), (
            -(F.abs(value) if by_size else value)
        ).alias("rank")
        return F.struct(
            *sort_keys,
            F.lit(feature).alias("feature"),
            value.cast("double").alias("value"),
        )

    # `filter` and `transform` don't support codegen, so sort zeros last and slice them off instead.
    terms = F.array(
        *[build_sort_struct(feature, value) for feature, value in contributions.items()]
    )
    ranked = F.slice(
        F.sort_array(terms),
        1,
        F.least(F.lit(top_n), sum(map(nonzero_flag, contributions.values()))),
    )
    return F.arrays_zip(ranked["value"], ranked["feature"]).cast(
        "array<struct<value double, feature string>>"
    )
