"""Missed-payment prediction: model training, score explanations and refitting of the scoring rule's weights."""

from __future__ import annotations

import hashlib
import logging
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.defaults import AS_OF, FIRST_EXAMPLE_TIME, LAST_EXAMPLE_TIME
from duewatch.functions.behaviour import is_atm, is_failed_autodebit, is_lending
from duewatch.functions.numbers import zero_if_null
from duewatch.functions.scoring import (
    DEFAULT_RULE,
    SCORE_COLUMNS,
    LinearRule,
    top_factors,
    with_scores,
)
from duewatch.functions.times import WEEK, TimeGrid, as_utc, instant
from duewatch.operators.lineage import checkpoint_to_scratch
from duewatch.operators.unions import union_all
from duewatch.plans.accounts.payments import LABEL_PERIOD, with_missed_payment
from duewatch.plans.feature_store.retrieval import (
    feature_service_vectors,
    read_examples,
)
from duewatch.plans.feature_store.views import (
    HISTORY_KEY,
    NIGHTLY_VIEW,
    RISK_MODEL_SERVICE,
    TRANSACTION_VIEW,
    FeatureService,
)
from duewatch.plans.models.logistic import (
    Input,
    LogisticModel,
    fit_logistic,
    build_log_inputs,
)
from duewatch.plans.models.registry import load_scorer, save_scorer
from duewatch.plans.scoring.evaluation import build_outcome_histogram, quality
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.sources.store import Store, Table
from duewatch.sources.tables import from_rows, read_table

log = logging.getLogger(__name__)

MODEL_NAME = "missed-payment"
TRAINING_WEEKS = 5
BEHAVIOUR_WEEKS = 4
PAYMENT_HISTORY_WEEKS = 26
MIN_BUREAU_SCORE = 300

# Stored features that can't be derived from the transactions alone.
STORED_INPUTS = FeatureService(
    ("savings_balance_pct_change_7d", *NIGHTLY_VIEW.features)
)
BEHAVIOUR_FEATURES = (
    "failed_last_week",
    "failed",
    "autodebits",
    "autodebits_due",
    "lending",
    "atm",
    "transactions",
)

MODEL_QUALITY = Table("model_quality", key=("model_version",))


def bureau_score() -> Column:
    """Return the credit bureau score divided by 100, or null for placeholder values below the valid range."""
    score = F.col("credit_bureau_score")
    return F.when(score >= MIN_BUREAU_SCORE, score / 100).alias("bureau_score")


def compute_payment_behaviour(
    customers: DataFrame,
    enriched: DataFrame,
    grid: TimeGrid,
    track_record_weeks: int = PAYMENT_HISTORY_WEEKS,
) -> DataFrame:
    """Compute rolling transaction counts and the long-term auto-debit failure rate per customer and `observed_at`.

    Most mandates are monthly, so `autodebits_due`, the count from the third and fourth weeks back, approximates
    the number of auto-debits due in the next two weeks.
    """
    flags = {
        "failed": is_failed_autodebit(),
        "autodebits": F.col("txn_type") == "auto_debit",
        "lending": is_lending(),
        "atm": is_atm(),
        "transactions": F.lit(True),
    }
    lookback_start = grid.first - max(track_record_weeks, BEHAVIOUR_WEEKS) * WEEK
    weekly_counts = (
        enriched.filter(
            F.col("txn_timestamp").between(instant(lookback_start), instant(grid.end))
        )
        .groupBy("customer_id", grid.slot_from("txn_timestamp").alias("slot"))
        .agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")

    def rolling_count(name: str, lookback_weeks: int, offset_weeks: int = 0) -> Column:
        return zero_if_null(
            F.sum(name).over(
                customer_window.rangeBetween(1 - lookback_weeks, -offset_weeks)
            )
        )

    features = {
        **{name: rolling_count(name, BEHAVIOUR_WEEKS) for name in flags},
        "failed_last_week": rolling_count("failed", 1),
        "autodebits_due": rolling_count("autodebits", BEHAVIOUR_WEEKS, offset_weeks=2),
        # Smooth with a pseudocount of two successes so that a single failure doesn't give a 100% failure rate.
        "failure_share": rolling_count("failed", track_record_weeks)
        / (rolling_count("autodebits", track_record_weeks) + 2),
    }
    spine = customers.select(
        "customer_id",
        bureau_score(),
        F.lit(True).alias("asked"),
        grid.each_slot().alias("slot"),
    )
    return (
        union_all(spine, weekly_counts)
        .withColumns(features)
        .filter("asked")
        .select(
            "customer_id",
            grid.time_of(F.col("slot")).alias("observed_at"),
            "bureau_score",
            *features,
        )
    )


def build_training_grid(as_of: datetime, num_weeks: int) -> TimeGrid:
    """Return the latest `num_weeks` weekly observation times whose label windows are complete at `as_of`."""
    last = as_utc(as_of) - LABEL_PERIOD
    return TimeGrid(last - (num_weeks - 1) * WEEK, last, WEEK)


def fit_vector_model(
    history: DataFrame, transactions: DataFrame, cutoff: datetime
) -> LogisticModel:
    """Fit a missed-payment model using only the rolling view's feature vectors from before `cutoff`."""
    training_filter = TRANSACTION_VIEW.has_values() & (
        F.col("feature_timestamp") < instant(cutoff)
    )
    vectors = history.filter(training_filter).select(
        *HISTORY_KEY, *TRANSACTION_VIEW.features
    )
    examples = with_missed_payment(vectors, "feature_timestamp", transactions)
    inputs = build_log_inputs(*TRANSACTION_VIEW.features, null_is_zero=True)
    return fit_logistic("rolling-vector", examples, inputs, "missed_payment")


def score_with_explanations(
    features: DataFrame, model: LogisticModel, as_of: datetime
) -> DataFrame:
    """Return scores in the score log schema, each with its top three feature contributions by magnitude.

    A factor's value is its Shapley value in log-odds, which for an additive model is the feature's own term. The
    values, `base_log_odds` and `other_log_odds` sum to the score's log-odds.
    """
    terms = {name: F.col(name) for name in model.contributions()}
    top_factors_sum = F.aggregate(
        "factors.value", F.lit(0.0), lambda acc, value: acc + value
    )
    return (
        with_scores(features, model)
        .withColumns(model.contributions())
        .withColumn("factors", top_factors(terms, by_size=True))
        .select(
            "customer_id",
            instant(as_of).alias("score_timestamp"),
            *SCORE_COLUMNS,
            F.to_json("factors").alias("top_shap_factors"),
            F.lit(model.intercept).alias("base_log_odds"),
            (sum(terms.values()) - top_factors_sum).alias("other_log_odds"),
            F.lit(model.version).alias("model_version"),
        )
    )


def refit_rule(
    examples: DataFrame, rule: LinearRule = DEFAULT_RULE, l2_penalty: float = 1.0
) -> tuple[LinearRule, int]:
    """Refit the rule with ridge regression and return it with the number of examples.

    The normal equations are aggregated in one pass with exact decimal sums, so the result doesn't depend on
    partitioning. Only the weights are regularized, not the intercept (base risk).
    """
    columns = [
        F.lit(1),
        *[zero_if_null(name) for name in rule.features],
        F.col("missed_payment").cast("int"),
    ]
    columns = [column.cast("decimal(18,2)") for column in columns]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = examples.agg(
        *[zero_if_null(F.sum(columns[i] * columns[j])) for i, j in index_pairs]
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = float(value)

    example_count = int(sums[0])
    dim = len(columns) - 1
    penalty = np.diag([0.0] + [l2_penalty] * (dim - 1))
    solution = (
        np.linalg.solve(moments[:dim, :dim] + penalty, moments[:dim, dim])
        if example_count
        else np.zeros(dim)
    )
    intercept, *weights = solution.tolist()
    version = f"refit-{hashlib.sha256(solution.tobytes()).hexdigest()[:10]}"
    return (
        LinearRule(version, intercept, dict(zip(rule.features, weights, strict=True))),
        example_count,
    )


def missed_payment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    training_weeks: int = TRAINING_WEEKS,
    track_record_weeks: int = PAYMENT_HISTORY_WEEKS,
    store_dir: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts a missed payment in the next 14 days, then score every customer.

    The training set has one example per customer at each of the latest `training_weeks` weekly observation times
    with known labels at `as_of`; older data is excluded because behaviour drifts. The auto-debit failure rate uses
    a lookback of `track_record_weeks`. The two weeks after `as_of` are held out, and the holdout metrics are logged
    and stored.
    """
    store = Store(spark, store_dir)
    training_grid = build_training_grid(as_of, training_weeks)
    grid = TimeGrid(training_grid.first, as_of, WEEK)
    customers = read_table(spark, data_dir, "bank_customers")
    behaviour = compute_payment_behaviour(
        customers, read_enriched(spark, data_dir), grid, track_record_weeks
    )
    labelled = read_examples(spark, data_dir, STORED_INPUTS, grid)
    examples = checkpoint_to_scratch(
        labelled.join(behaviour.hint("merge"), ["customer_id", "observed_at"]),
        "examples",
    )

    inputs = [
        *build_log_inputs(*BEHAVIOUR_FEATURES, *STORED_INPUTS.features),
        Input("failure_share"),
        Input("bureau_score"),
    ]
    training_examples = examples.filter(
        F.col("observed_at") <= instant(training_grid.last)
    )
    save_scorer(
        store,
        MODEL_NAME,
        fit_logistic(MODEL_NAME, training_examples, inputs, "missed_payment"),
    )

    model = load_scorer(store, MODEL_NAME)
    scores = with_scores(examples.filter(F.col("observed_at") == instant(as_of)), model)
    histogram = build_outcome_histogram(
        scores.withColumn("model_version", F.lit(model.version))
    )
    with store.transaction() as tx:
        report = tx.upsert(MODEL_QUALITY, quality(histogram))
    log.info("Quality on the held-out period: %s", report.first())
    return scores.select("customer_id", "missed_payment", *SCORE_COLUMNS)


def model_top_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    training_weeks: int = TRAINING_WEEKS,
    store_dir: str | None = None,
) -> DataFrame:
    """Explain each customer's predicted risk score by its three largest feature contributions.

    Like the rule, the model uses only stored features and imputes nulls as 0. It is saved as `stored-features`,
    so the scoring jobs can use it instead of the rule. It is trained on every customer at each of the latest
    `training_weeks` weekly observation times with known labels.
    """
    examples = read_examples(
        spark, data_dir, RISK_MODEL_SERVICE, build_training_grid(as_of, training_weeks)
    )
    inputs = build_log_inputs(*RISK_MODEL_SERVICE.features, null_is_zero=True)
    model = fit_logistic("stored-features", examples, inputs, "missed_payment")
    save_scorer(Store(spark, store_dir), model.name, model)
    return score_with_explanations(
        feature_service_vectors(spark, data_dir, as_of=as_of), model, as_of
    )


def refit_score_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = FIRST_EXAMPLE_TIME,
    last: datetime = LAST_EXAMPLE_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Re-estimate the scoring rule's base risk and four weights from missed payments, and save them as a scorer."""
    examples = read_examples(
        spark,
        data_dir,
        FeatureService(DEFAULT_RULE.features),
        TimeGrid(first, last, WEEK),
    )
    rule, example_count = refit_rule(examples)
    save_scorer(Store(spark, store_dir), "refit-rule", rule)
    terms = [
        ("intercept", rule.base, example_count),
        *[(name, weight, example_count) for name, weight in rule.weights.items()],
    ]
    return from_rows(spark, terms, "term string, weight double, example_count bigint")
