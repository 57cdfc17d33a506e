"""End-to-end job tests on small synthetic datasets, with expected results hand-calculated from the job definitions."""

import json
import math
from decimal import Decimal

import pytest

from duewatch.catalog import JOBS
from duewatch.functions.times import to_millis
from tests.support import (
    FAILED_AUTO_DEBIT,
    day,
    make_message,
    payment,
    collect_sorted_rows,
    make_txn,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path / job_name, **tables)
    )


def score(customer_id, timestamp, probability=None, tier=None, version=None):
    fields = {
        "risk_probability": probability and Decimal(probability),
        "risk_tier": tier,
        "model_version": version,
    }
    return {"customer_id": customer_id, "score_timestamp": timestamp, **fields}


def contact(intervention_id, customer_id, triggered_at, intervention_type=None):
    return {
        "intervention_id": intervention_id,
        "customer_id": customer_id,
        "triggered_at": triggered_at,
        "intervention_type": intervention_type,
    }


def test_nightly_features(run):
    # Day 74 is 15 March. Bills are 4, 0 and 3 days late; the second January payment and the failed one are excluded.
    bills = [make_txn(f"b{n}", day(n), code="4900") for n in (8, 20, 32, 67)] + [
        make_txn("x", day(60), code="4900", status="failed")
    ]
    spending = [
        make_txn(f"s{n}", day(n), amount, "5812")
        for n, amount in [(60, "9"), (67, "8"), (74, "1"), (74.1, "9")]
    ]
    customers = [
        {"customer_id": customer_id, "expected_salary_day": salary_day}
        for customer_id, salary_day in [("c1", 10), ("c2", 28), ("c3", None)]
    ]
    result = run(
        "nightly_batch_features",
        bank_customers=customers,
        bank_transactions=bills + spending,
    )
    assert collect_sorted_rows(result.drop("feature_timestamp")) == [
        ("c1", 5, Decimal("2.3"), Decimal("0.13")),
        ("c2", 0, None, None),
        ("c3", None, None, None),
    ]


def test_materialization_attributes_row_to_first_run_that_wrote_it(run):
    # The runs end on days 60, 67 and 74, and the first looks back to day 53.
    feature_days = [
        ("too old", 52.9),
        ("oldest", 53),
        ("on an end", 67),
        ("replaced", 59),
        ("replaced", 70),
        ("future", 74.1),
    ]
    history = [
        {
            "customer_id": customer_id,
            "feature_timestamp": day(n),
            "total_txn_count_7d": 1,
        }
        for customer_id, n in feature_days
    ]
    result = run("materialize_incremental", customer_features_offline=history)
    assert collect_sorted_rows(
        result, "customer_id", "feature_timestamp", "run_end"
    ) == [
        ("oldest", day(53), day(60)),
        ("on an end", day(67), day(67)),
        ("replaced", day(70), day(74)),
    ]


def test_ingest_upserts_by_txn_id_and_preserves_created_at(run):
    def make_txn_message(offset, txn_id, customer_id="c1"):
        return payment(
            offset,
            day(5),
            customer_id,
            txn_id=txn_id,
            txn_type="UPI",
            direction="debit",
            amount=offset,
        )

    result = run(
        "stream_txn_ingest",
        bank_customers=[{"customer_id": "c1"}],
        bank_transactions=[
            make_txn("corrected", day(1), created_at=day(2)),
            make_txn("untouched", day(1)),
        ],
        txn_messages=[
            make_txn_message(1, "new", "stranger"),
            make_txn_message(2, "new"),
            make_txn_message(3, "new", None),
            make_txn_message(4, "corrected"),
            make_txn_message(5, None),
        ],
    )
    assert collect_sorted_rows(
        result, "txn_id", "customer_id", "amount", "status", "created_at", "log_offset"
    ) == [
        ("corrected", "c1", 4, None, day(2), 4),
        ("new", None, 3, None, day(0, seconds=2), 3),
        ("untouched", "c1", 10, "success", None, None),
    ]


def test_alerts_fire_only_on_risk_tier_escalation(run):
    failures = [
        make_txn(f"f{n}", day(n), **FAILED_AUTO_DEBIT) for n in (0, 1, 7, 20, 21)
    ]
    result = run(
        "stream_risk_alerts",
        bank_transactions=[*failures, make_txn("calm", day(7, milliseconds=1))],
    )
    assert collect_sorted_rows(
        result, "timestamp_ms", "previous_tier", "risk_tier"
    ) == [
        (to_millis(day(1)), "stable", "watch"),
        (to_millis(day(7)), "watch", "critical"),
        (to_millis(day(21)), "stable", "watch"),
    ]


def test_autodebit_recovery(run):
    failures = [
        make_txn(f"f{n}", day(n), merchant_id="m", **FAILED_AUTO_DEBIT)
        for n in (0, 1, 2, 31)
    ]
    success = make_txn("paid", day(31), merchant_id="m", txn_type="auto_debit")
    result = run(
        "failed_autodebit_recovery",
        bank_transactions=[
            *failures,
            success,
            make_txn("g", day(3), **FAILED_AUTO_DEBIT),
        ],
    )
    assert collect_sorted_rows(
        result, "txn_id", "recovered_at", "further_failures"
    ) == [
        ("f0", None, 2),
        ("f1", day(31), 1),
        ("f2", day(31), 0),
        ("f31", None, 0),
        ("g", None, 0),
    ]


def test_feature_drift(run):
    values = [(0, 1), (1, 1), (2, 2), (3, 2), (40, 3)]
    history = [
        {"customer_id": "c1", "feature_timestamp": day(n), "salary_delay_days": value}
        for n, value in values
    ]
    bin_proportions = [
        (0.5 / 2.5, 2.5 / 5.5),
        (0.5 / 2.5, 2.5 / 5.5),
        (1.5 / 2.5, 0.5 / 5.5),
    ]
    psi = sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in bin_proportions
    )
    result = run("feature_drift", customer_features_offline=history)
    assert collect_sorted_rows(result) == [
        ("salary_delay_days", day(31).date(), 1, 3, pytest.approx(psi))
    ]


def test_backtest_and_calibration(run):
    scores = [
        score(customer_id, day(0), p)
        for customer_id, p in [("a", "0.1"), ("b", "0.2"), ("c", "0.4"), ("d", "0.8")]
    ]
    failures = [
        make_txn(customer_id, day(n), customer_id=customer_id, **FAILED_AUTO_DEBIT)
        for customer_id, n in [("a", 0), ("b", 14), ("d", 3)]
    ]
    tables = {
        "risk_scores": [*scores, score("too new", day(1), "0.5")],
        "bank_transactions": failures,
    }
    brier = (0.1**2 + 0.8**2 + 0.4**2 + 0.2**2) / 4
    assert collect_sorted_rows(run("score_backtest", **tables)) == [
        ("unknown", 4, 2, pytest.approx(brier), 0.75)
    ]
    assert collect_sorted_rows(
        run("score_calibration", **tables), "calibrated_probability"
    ) == [(0,), (0.5,), (0.5,), (1,)]
    calibrated = collect_sorted_rows(
        run("calibrated_scores", **tables), "customer_id", "calibrated_probability"
    )
    assert calibrated == [("a", 0), ("b", 0.5), ("c", 0.5), ("d", 1), ("too new", 0.5)]


def test_tier_forecast(run):
    # Half of the transitions from stable go to watch. Customer c's weeks aren't consecutive,
    # so critical has no observed transitions and is treated as an absorbing state.
    tiers = [
        ("a", 0, "stable"),
        ("a", 7, "stable"),
        ("b", 0, "watch"),
        ("b", 6, "stable"),
        ("b", 7, "watch"),
    ]
    tiers += [("c", 0, "stable"), ("c", 14, "critical")]
    result = run(
        "tier_forecast",
        risk_scores=[
            score(customer_id, day(n), tier=tier) for customer_id, n, tier in tiers
        ],
    )
    third_week = collect_sorted_rows(
        result.filter("weeks_ahead = 3"), "risk_tier", "expected_customers"
    )
    assert (
        third_week == [("critical", 1), ("stable", 0.125), ("watch", 1.875)]
        and result.count() == 39
    )


def test_risk_propagation(run):
    lookup = [
        {
            "mcc": "6051",
            "category_name": "lenders",
            "risk_score": Decimal("0.90"),
            "risk_category": "critical",
        }
    ]
    merchant_mccs = [
        ("lender", "6051"),
        ("lender", "6051"),
        ("lender", None),
        ("shop", None),
    ]
    payments = [
        make_txn(str(n), day(n), code=mcc, merchant_id=merchant_id)
        for n, (merchant_id, mcc) in enumerate(merchant_mccs)
    ]
    assert collect_sorted_rows(
        run(
            "merchant_risk_propagation",
            bank_transactions=payments,
            merchant_risk_scores=lookup,
        )
    ) == [
        ("customer", "c1", 2, pytest.approx(0.7)),
        ("merchant", "lender", 1, pytest.approx(0.8)),
        ("merchant", "shop", 1, pytest.approx(0.6)),
    ]


def test_cdc_gap_audit(run):
    def make_cdc_message(offset, lsn, op, before, after):
        images = {
            field: name and {"id": 7, "name": name}
            for field, name in (("before", before), ("after", after))
        }
        return make_message(
            offset, json.dumps({"op": op, "source": {"lsn": lsn}, **images})
        )

    cdc_events = [
        (1, 10, "u", "a", "b"),
        (2, 30, "u", "x", "d"),
        (3, 20, "u", "b", "c"),
        (4, 40, "c", None, "e"),
    ]
    cdc_events += [
        (5, 20, "u", "b", "c"),
        (6, 50, "d", "e", None),
        (7, 60, "c", None, "f"),
    ]
    assert collect_sorted_rows(
        run(
            "cdc_gap_audit",
            customer_cdc_messages=[make_cdc_message(*event) for event in cdc_events],
        )
    ) == [
        (1, 7, 10, None, "missing_create"),
        (2, 7, 30, 20, "missing_update"),
        (4, 7, 40, 30, "missing_delete"),
    ]


def test_warning_lead_times(run):
    tiers = [
        (1, "watch"),
        (2, "stable"),
        (3, "watch"),
        (4, "CRITICAL"),
        (5, "critical"),
        (10, "stable"),
    ]
    result = run(
        "early_warning_lead_time",
        risk_scores=[score("c1", day(n), tier=tier) for n, tier in tiers],
        bank_transactions=[
            make_txn(f"{n}{suffix}", day(n), **FAILED_AUTO_DEBIT)
            for n in (-25, 10, 40, 70.5)
            for suffix in "ab"
        ],
        interventions=[contact(str(n), "c1", day(n)) for n in (2.5, 3, 6)],
    )
    assert collect_sorted_rows(result.drop("customer_id")) == [
        (day(-25), None, None, None, None),
        (day(10), "critical", day(3), 168, day(3)),
        (day(70.5), "stable", None, None, None),
    ]


def test_outreach_against_controls(run):
    # Day 7 is the only Monday that is three weeks before the last transaction.
    risk_by_customer = {
        "called": "0.65",
        "alone": "0.7",
        "control 1": "0.6",
        "control 2": "0.6999",
    }
    contacts = [
        contact("2", "called", day(7), "sms"),
        contact("1", "called", day(7), "call"),
        contact("3", "alone", day(13)),
    ]
    missed_payments = [
        ("called", 14),
        ("control 1", 27.9),
        ("control 2", 13.9),
        ("control 2", 28),
    ]
    result = run(
        "outreach_vs_uncontacted",
        risk_scores=[
            *[
                score(customer_id, day(6), risk)
                for customer_id, risk in risk_by_customer.items()
            ],
            score("called", day(7), "0.1"),
        ],
        interventions=[*contacts, contact("4", "control 1", day(14), "call")],
        bank_transactions=[
            make_txn(str(n), day(n), customer_id=customer_id, **FAILED_AUTO_DEBIT)
            for customer_id, n in missed_payments
        ],
    )
    assert collect_sorted_rows(result) == [
        ("call", 1, 1, 1, 0.5, 2),
        ("unknown", 1, 0, None, None, None),
    ]
