"""Test window boundaries, rounding, scoring and contact cooldowns against hand-calculated results."""

import logging
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from duewatch.catalog import JOBS
from duewatch.functions.numbers import money_ratio
from duewatch.functions.scoring import DEFAULT_RULE, LinearRule, with_scores
from duewatch.plans.features import rolling
from duewatch.plans.outreach.cooldown import plan_contacts
from duewatch.plans.scoring.evaluation import with_calibration
from duewatch.sources.tables import from_rows, read_table
from tests.support import day, collect_sorted_rows, make_txn, write_tables

LOOKUP = [
    {
        "mcc": "6051",
        "category_name": "lenders",
        "risk_score": Decimal("0.90"),
        "risk_category": "critical",
    },
    {
        "mcc": "7801",
        "category_name": "gambling",
        "risk_score": Decimal("0.92"),
        "risk_category": "critical",
    },
]
WEEK_OF_PAYMENTS = [
    make_txn("t1", day(0), "100.00", "5812"),
    make_txn("t2", day(1), "2000.00", "6011", txn_type="ATM"),
    make_txn("t3", day(2), "500.00", "6051"),
    make_txn("t4", day(3), "800.02", "4900", txn_type="auto_debit", status="failed"),
    make_txn("t5", day(4), "10000.00", "0000", direction="credit"),
    make_txn("t6", day(7), "50.00", "7801"),
    make_txn("t7", day(7, milliseconds=1), "10.00", None),
]


def format_rows(rows):
    return [" ".join(map(str, row)) for row in rows]


def test_rolling_window_spans_exactly_seven_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, bank_transactions=WEEK_OF_PAYMENTS, merchant_risk_scores=LOOKUP
    )
    features_df = JOBS["rolling_features_backfill"](spark, data_dir)
    assert format_rows(
        collect_sorted_rows(features_df, "txn_id", *rolling.ROLLING_FEATURES)
    ) == [
        "t1 100.00 0 0 0.00 0 1 100.00",
        "t2 100.00 1 0 0.00 0 2 1050.00",
        "t3 100.00 1 1 0.90 0 3 866.67",
        "t4 100.00 1 1 0.90 1 4 850.01",
        "t5 100.00 1 1 0.90 1 5 2680.00",
        "t6 100.00 1 2 1.82 1 6 2241.67",
        "t7 0.00 1 2 1.82 1 6 2226.67",
    ]
    expiries_df = JOBS["feature_timeline"](spark, data_dir).filter("kind = 'expiry'")
    assert [
        count
        for _, count in collect_sorted_rows(
            expiries_df, "timestamp_ms", "total_txn_count_7d"
        )
    ] == [5, 5, 4, 3, 2, 1, 0]


@pytest.mark.parametrize("collapse, expected", [(False, "2 20.00"), (True, "1 30.00")])
def test_two_transactions_in_same_millisecond(spark, tmp_path, collapse, expected):
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[
            make_txn("t1", day(0)),
            make_txn("t2", day(0, microseconds=5), "30.00"),
        ],
    )
    arrivals_df = JOBS["feature_timeline"](
        spark, data_dir, collapse_same_ms=collapse
    ).filter("kind = 'arrival'")
    assert format_rows(
        collect_sorted_rows(arrivals_df, "total_txn_count_7d", "avg_txn_amount_7d")
    ) == [expected]


def test_mean_is_rounded_only_once(spark):
    sums_df = spark.sql("SELECT 0, 0, 0, 0, 0, 20001, 100.00").toDF(
        *rolling.SUM_COLUMNS
    )
    assert sums_df.select(rolling.feature_columns()).first()["avg_txn_amount_7d"] == 0


def test_money_ratio_rounds_half_away_from_zero_at_any_magnitude(spark):
    cases = [
        ("1", "8", "0.13"),
        ("-1", "8", "-0.13"),
        ("1", "-8", "-0.13"),
        ("0", "-8", "0.00"),
        ("1", "0", "None"),
        ("100000000000000000.00", "20000000000000000000.01", "0.00"),
        ("9999999999999999999.99", "0.01", "999999999999999999999.00"),
    ]
    rows = [
        (i, Decimal(numerator), Decimal(denominator))
        for i, (numerator, denominator, _) in enumerate(cases)
    ]
    operands_df = from_rows(
        spark, rows, "id int, top decimal(25,2), bottom decimal(25,2)"
    )
    ratios = collect_sorted_rows(
        operands_df.select("id", money_ratio(F.col("top"), F.col("bottom")))
    )
    assert [str(ratio) for _, ratio in ratios] == [expected for _, _, expected in cases]


def test_default_rule_maps_features_to_probability_score_and_tier(spark):
    expected = {
        (None, None, None, None): "0.1 795 stable",
        (0.0, 0, 0, -9): "0.0 850 stable",
        (0.0, 0, 0, 25): "1.0 300 critical",
        (0.0, 0, 2, 0): "0.5 575 watch",
        (0.0, 0, 2, 4): "0.7 465 critical",
        (0.0, 0, 3, 0): "0.7000000000000001 464 critical",
        (0.9, 1, 1, 0): "0.455 599 stable",
        (1.82, 1, 1, 3): "0.743 441 critical",
    }
    features_df = from_rows(
        spark,
        list(expected),
        ", ".join(f"{name} double" for name in DEFAULT_RULE.features),
    )
    assert format_rows(
        row[4:] for row in collect_sorted_rows(with_scores(features_df))
    ) == list(expected.values())


def test_custom_scorer_can_use_different_features(spark, tmp_path):
    history = [
        {"customer_id": "c1", "feature_timestamp": day(0), "total_txn_count_7d": 3}
    ]
    data_dir = write_tables(
        tmp_path,
        bank_customers=[{"customer_id": "c1"}],
        customer_features_offline=history,
    )
    scores_df = JOBS["score_customers"](
        spark, data_dir, scorer=LinearRule("busy", 0.0, {"total_txn_count_7d": 0.25})
    )
    assert format_rows(
        collect_sorted_rows(scores_df, "risk_probability", "credit_score", "risk_tier")
    ) == ["0.75 437 critical"]


def test_features_are_valid_from_timestamp_through_ttl_inclusive(spark, tmp_path):
    history = [
        {"customer_id": "c1", "feature_timestamp": day(0), "total_txn_count_7d": 3}
    ]
    timestamps = [day(0, microseconds=-1), day(0), day(7), day(7, microseconds=1)]
    txns = [make_txn(f"t{i}", timestamp) for i, timestamp in enumerate(timestamps)]
    data_dir = write_tables(
        tmp_path, bank_transactions=txns, customer_features_offline=history
    )
    actual = collect_sorted_rows(
        JOBS["point_in_time_features"](spark, data_dir), "txn_id", "total_txn_count_7d"
    )
    assert [count for _, count in actual] == [None, 3, 3, None]


def test_saved_calibration_map_is_applied_as_step_function(spark):
    steps = [("v", Decimal("0.2"), 0.1), ("v", Decimal("0.6"), 0.3)]
    calibration_map_df = from_rows(
        spark,
        steps,
        "model_version string, risk_probability decimal(5,4), calibrated_probability double",
    )
    scores = [("v", 0.1), ("v", 0.5), ("v", 0.6), ("v", 0.9), ("w", 0.5)]
    calibrated_df = with_calibration(
        from_rows(spark, scores, "model_version string, risk_probability double"),
        calibration_map_df,
    )
    assert [row[-1] for row in collect_sorted_rows(calibrated_df)] == [
        0.1,
        0.1,
        0.3,
        0.3,
        None,
    ]


@pytest.mark.parametrize("stretch_size", [1, 4])
def test_hot_key_contacts_match_sequential_reference(spark, tmp_path, stretch_size):
    hours = sorted(
        {0, 168, 335, *random.Random(5).sample([*range(500), *range(900, 1200)], 150)}
    )
    expected = []
    for hour in hours:
        if expected and day(0, hours=hour) - expected[-1][0] < timedelta(days=7):
            expected[-1][1] += 1
        else:
            expected.append([day(0, hours=hour), 0])

    scores = [
        {
            "customer_id": "c1",
            "score_timestamp": day(0, hours=hour),
            "risk_tier": "critical",
        }
        for hour in hours
    ]
    scores_df = read_table(
        spark, write_tables(tmp_path, risk_scores=scores), "risk_scores"
    )
    contacts_df = plan_contacts(scores_df, stretch_size=stretch_size)
    assert collect_sorted_rows(contacts_df, "contact_at", "suppressed_count") == list(
        map(tuple, expected)
    )


def test_nightly_job_logs_progress_and_requires_customers_table(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "duewatch"):
        JOBS["nightly_batch_features"](spark, awkward_dir)
    assert "10 customers" in caplog.messages[0] and len(caplog.messages) == 6
    with pytest.raises(AnalysisException, match="bank_customers"):
        JOBS["nightly_batch_features"](spark, str(tmp_path))


def test_word_count_extracts_ascii_tokens_after_lowercasing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[{"text": "Café a_b, 42! CAF İs 5K"}, {"text": None}]
    )
    assert format_rows(collect_sorted_rows(JOBS["word_count"](spark, data_dir))) == [
        "42 1",
        "5k 1",
        "a_b 1",
        "caf 2",
        "i 1",
        "s 1",
    ]
