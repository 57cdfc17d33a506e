"""Logistic regression models trained with Spark ML and scored with native column expressions.

A fitted model is a small set of coefficients. Scoring needs no Python on the executors, works the same in
batch and streaming, and decomposes exactly into one contribution per feature.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.numbers import zero_if_null
from duewatch.operators.lineage import cached

# Ridge penalty on standardized inputs. It stabilizes fits on small samples and is negligible on large ones.
L2_PENALTY = 10.0
MIN_STDDEV = 1e-9

# Indicators use this fixed scale instead of their standard deviation, so rarer levels are regularized more strongly.
INDICATOR_SCALE = 0.5

# The most frequent values of a categorical column are one-hot encoded. Higher-cardinality columns also use feature hashing.
MAX_ONE_HOT_LEVELS = 128
NUM_HASH_BUCKETS = 32

# Floating-point sums across partitions vary slightly between runs; rounding keeps the model reproducible.
ROUNDING_DIGITS = 7


@dataclass(frozen=True)
class Input:
    """A numeric model input derived from a column.

    log: apply a signed log1p transform, so that highly active customers don't dominate the fit.
    level: encode as 1 where the column equals this category, else 0.
    hashed: encode as 1 where the column's value hashes to this bucket, else 0.
    times: multiply by this column to form an interaction term.
    null_is_zero: treat null as 0. Otherwise nulls are imputed with the mean.
    """

    column: str
    log: bool = False
    level: str | None = None
    times: str | None = None
    null_is_zero: bool = False
    hashed: int | None = None

    @property
    def is_indicator(self) -> bool:
        return self.level is not None or self.hashed is not None

    def value(self) -> Column:
        source = zero_if_null(self.column) if self.null_is_zero else F.col(self.column)
        if self.level is not None:
            source = source.eqNullSafe(self.level)
        elif self.hashed is not None:
            source = hash_bucket(source).eqNullSafe(self.hashed)
        value = source.cast("double")
        if self.log:
            value = F.signum(value) * F.log1p(F.abs(value))
        return value * F.col(self.times).cast("double") if self.times else value


@dataclass(frozen=True)
class Term:
    """A model input with its training mean and fitted weight."""

    input: Input
    mean: float
    weight: float

    def contribution(self) -> Column:
        """Return this term's log-odds contribution relative to the training mean. A null input contributes 0."""
        return zero_if_null((self.input.value() - self.mean) * self.weight)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression `Scorer`. `intercept` is the log-odds with every input at its training mean."""

    name: str
    intercept: float
    terms: tuple[Term, ...]

    @property
    def version(self) -> str:
        """A version derived from a content hash, so identical models have the same version."""
        return f"{self.name}-{hashlib.sha256(repr(self).encode()).hexdigest()[:10]}"

    @property
    def features(self) -> tuple[str, ...]:
        names = [
            name
            for term in self.terms
            for name in (term.input.column, term.input.times)
            if name
        ]
        return tuple(dict.fromkeys(names))

    def contributions(self) -> dict[str, Column]:
        """Return each feature's log-odds contribution. Together with the intercept, they sum to the row's log-odds."""
        contributions_by_feature: dict[str, list[Column]] = {}
        for term in self.terms:
            contributions_by_feature.setdefault(term.input.column, []).append(
                term.contribution()
            )
        return {
            name: _balanced_sum(values)
            for name, values in contributions_by_feature.items()
        }

    def probability(self) -> Column:
        return 1 / (
            1 + F.exp(-sum(self.contributions().values(), F.lit(self.intercept)))
        )


def build_log_inputs(*columns: str, null_is_zero: bool = False) -> list[Input]:
    return [Input(column, log=True, null_is_zero=null_is_zero) for column in columns]


def build_categorical_inputs(examples: DataFrame, column: str) -> list[Input]:
    """Build one-hot inputs for a column's most frequent values, plus hash buckets if needed to cover the rest."""
    counts = examples.dropna(subset=column).groupBy(column).count()
    top_levels = [
        row[column]
        for row in counts.orderBy(F.desc("count"), column).take(MAX_ONE_HOT_LEVELS + 1)
    ]
    hashed_inputs = [
        Input(column, hashed=bucket)
        for bucket in range(NUM_HASH_BUCKETS)
        if len(top_levels) > MAX_ONE_HOT_LEVELS
    ]
    return [
        *[
            Input(column, level=value)
            for value in sorted(top_levels[:MAX_ONE_HOT_LEVELS])
        ],
        *hashed_inputs,
    ]


def hash_bucket(text: Column) -> Column:
    return F.when(text.isNotNull(), F.pmod(F.xxhash64(text), NUM_HASH_BUCKETS))


def fit_logistic(
    name: str, examples: DataFrame, inputs: Sequence[Input], label_col: str
) -> LogisticModel:
    """Fit a model for the boolean `label_col` by iteratively reweighted least squares, which takes only a few passes.

    Falls back to the smoothed base rate if either class is missing or all inputs are constant.
    """
    inputs_by_alias = {
        f"x{index}": model_input for index, model_input in enumerate(inputs)
    }
    input_cols = [
        model_input.value().alias(alias)
        for alias, model_input in inputs_by_alias.items()
    ]
    with cached(
        examples.select(F.col(label_col).cast("double").alias("label"), *input_cols)
    ) as training_data:
        row_count, positive_count, means, stddevs = training_data.agg(
            F.count("*"),
            zero_if_null(F.sum("label")),
            F.struct(
                *[zero_if_null(F.avg(alias)).alias(alias) for alias in inputs_by_alias]
            ),
            F.struct(
                *[
                    zero_if_null(F.stddev_pop(alias)).alias(alias)
                    for alias in inputs_by_alias
                ]
            ),
        ).first()
        scales = {
            alias: (
                INDICATOR_SCALE
                if inputs_by_alias[alias].is_indicator
                else stddevs[alias]
            )
            for alias in inputs_by_alias
            if stddevs[alias] > MIN_STDDEV
        }
        standardized = {
            alias: zero_if_null((F.col(alias) - means[alias]) / scale)
            for alias, scale in scales.items()
        }
        if standardized and 0 < positive_count < row_count:
            intercept, coefficients = _solve(
                training_data.withColumns(standardized),
                list(standardized),
                L2_PENALTY / row_count,
            )
        else:
            intercept, coefficients = (
                math.log((positive_count + 0.5) / (row_count - positive_count + 0.5)),
                {},
            )
    weights = {
        alias: coefficient / scales[alias]
        for alias, coefficient in coefficients.items()
    }
    terms = [
        Term(
            model_input,
            round(means[alias], ROUNDING_DIGITS),
            round(weights.get(alias, 0.0), ROUNDING_DIGITS),
        )
        for alias, model_input in inputs_by_alias.items()
    ]
    return LogisticModel(name, round(intercept, ROUNDING_DIGITS), tuple(terms))


def _balanced_sum(values: Sequence[Column]) -> Column:
    """Sum columns as a balanced expression tree, which stays shallow even for high-cardinality features."""
    middle = len(values) // 2
    return (
        _balanced_sum(values[:middle]) + _balanced_sum(values[middle:])
        if middle
        else values[0]
    )


def _solve(
    training_data: DataFrame, feature_cols: list[str], reg_param: float
) -> tuple[float, dict[str, float]]:
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training_data
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
        assembled
    )
    return model.intercept, dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
