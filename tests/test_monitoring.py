"""Test risk monitoring against manually calculated scores and interventions. All messages are synthetic."""

import pytest

from duewatch.catalog import JOBS
from duewatch.operators import scan
from duewatch.plans.feature_store.views import NIGHTLY_VIEW
from duewatch.plans.outreach.planning import RAISED_INTERVENTIONS
from duewatch.sources.store import Store
from duewatch.streaming.monitoring import SCORE_LOG, risk_monitoring_end_to_end
from tests.feeds import FileFeed, split_into_batches
from tests.support import (
    FAILED_AUTO_DEBIT,
    make_arrow_table,
    day,
    payment,
    query,
    collect_sorted_rows,
    get_reference_sql,
    write_tables,
)

MESSAGE_LOG = [
    payment(1, day(0.5), **FAILED_AUTO_DEBIT),
    payment(2, day(1.5), **FAILED_AUTO_DEBIT),
    payment(3, day(2.5), **FAILED_AUTO_DEBIT),
    payment(4, day(8.5, seconds=10), "c2"),
    payment(5, day(9.25), **FAILED_AUTO_DEBIT),
    payment(6, day(10.5), "c2"),
    payment(7, day(12.5), "c2"),
]
BATCH_SPLITS = {"one batch": [7], "two batches": [4, 3], "seven batches": [1] * 7}

# c1 has no customer row, so only transactions and expiries change its score. c2's salary is due on the 1st.
EXPECTED_SCORES = [
    *[
        ("c1", day(time), tier)
        for time, tier in [
            (0.5, "stable"),
            (1.5, "watch"),
            (2.5, "critical"),
            (7.5, "watch"),
        ]
    ],
    *[
        ("c1", day(time), tier)
        for time, tier in [(8.5, "stable"), (9.25, "watch"), (9.5, "stable")]
    ],
    *[("c2", day(night), "stable") for night in range(8)],
    *[
        ("c2", time, "watch")
        for time in (day(8), day(8.5, seconds=10), day(9), day(10), day(10.5), day(11))
    ],
    *[("c2", day(time), "critical") for time in (12, 12.5)],
]
# Escalations to critical fall within the one-week contact cooldown, so they trigger no intervention.
EXPECTED_INTERVENTIONS = [
    ("c1", day(1.5), "app"),
    ("c1", day(9.25), "app"),
    ("c2", day(8), "sms"),
]


def run_monitor(spark, base_dir, *runs, **tables):
    """Run the job once per list of batches, and return its last result and its store."""
    feed = FileFeed(base_dir)
    data_dir = write_tables(base_dir / "data", **tables)
    for batches in runs:
        feed.deliver(*[make_arrow_table("txn_messages", batch) for batch in batches])
        result_df = risk_monitoring_end_to_end(spark, data_dir, run=feed.run)
    return result_df, Store(spark, feed.run.store_dir)


@pytest.mark.parametrize("name", BATCH_SPLITS)
def test_snapshots_scores_and_interventions_are_independent_of_batching(
    spark, tmp_path, together, name
):
    def check_split(split_name):
        messages = iter(MESSAGE_LOG)
        first, *rest = [
            [next(messages) for _ in range(size)] for size in BATCH_SPLITS[split_name]
        ]
        customers = [
            {"customer_id": "c2", "expected_salary_day": 1, "preferred_channel": "sms"}
        ]
        _, store = run_monitor(
            spark,
            tmp_path / split_name.split()[0],
            [first],
            rest,
            bank_customers=customers,
        )
        assert collect_sorted_rows(
            store.read(NIGHTLY_VIEW.history_table), "feature_timestamp"
        ) == [(day(n),) for n in range(13)]
        assert (
            collect_sorted_rows(
                store.read(SCORE_LOG), "customer_id", "score_timestamp", "risk_tier"
            )
            == EXPECTED_SCORES
        )
        assert (
            collect_sorted_rows(
                store.read(RAISED_INTERVENTIONS),
                "customer_id",
                "triggered_at",
                "channel",
            )
            == EXPECTED_INTERVENTIONS
        )

    together(check_split, name)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_late_failures_update_score_and_outlier_date_adds_one_snapshot(spark, tmp_path):
    late_failures = [
        payment(offset, day(offset), **FAILED_AUTO_DEBIT) for offset in (2, 3, 4)
    ]
    other_payments = [
        payment(5, day(5, seconds=1), "c2"),
        payment(6, day(-19_000), "c2"),
    ]
    batches = [[payment(1, day(5))], late_failures + other_payments]
    result_df, store = run_monitor(
        spark, tmp_path, batches, bank_customers=[{"customer_id": "c1"}]
    )
    assert collect_sorted_rows(
        result_df, "customer_id", "credit_score", "risk_tier"
    ) == [("c1", 464, "critical"), ("c2", 795, "stable")]
    assert collect_sorted_rows(
        store.read(RAISED_INTERVENTIONS), "customer_id", "triggered_at"
    ) == [("c1", day(3))]
    assert store.read(NIGHTLY_VIEW.history_table).count() == 5
    online_scores_df = JOBS["score_customers"](
        spark, str(tmp_path / "data"), store_dir=store.path
    )
    assert collect_sorted_rows(online_scores_df, "failed_autodebits_count_7d") == [(3,)]


def test_respects_legacy_tiers_and_interventions(spark, tmp_path):
    customer_ids = ("watched", "contacted", "new")
    messages = [
        payment(10 * n + step, day(10 + step), customer_id, **FAILED_AUTO_DEBIT)
        for n, customer_id in enumerate(customer_ids)
        for step in (0, 1)
    ]
    result_df, store = run_monitor(
        spark,
        tmp_path,
        [messages],
        customer_features_offline=[
            {
                "customer_id": "watched",
                "feature_timestamp": day(9),
                "salary_delay_days": 12,
            }
        ],
        risk_scores=[
            {
                "customer_id": "watched",
                "score_timestamp": day(9),
                "risk_tier": "critical",
            }
        ],
        interventions=[
            {
                "intervention_id": "i1",
                "customer_id": "contacted",
                "triggered_at": day(4),
            }
        ],
    )
    assert collect_sorted_rows(result_df, "customer_id", "risk_tier") == [
        ("contacted", "watch"),
        ("new", "watch"),
        ("watched", "critical"),
    ]
    assert collect_sorted_rows(store.read(RAISED_INTERVENTIONS), "customer_id") == [
        ("new",)
    ]


def test_score_log_matches_online_tables_on_sample_data(spark, sample_dir, tmp_path):
    feed = FileFeed(tmp_path)
    feed.deliver(*split_into_batches(sample_dir, "txn_messages", "log_offset", count=2))
    result_df = risk_monitoring_end_to_end(spark, sample_dir, run=feed.run)
    store = Store(spark, feed.run.store_dir)

    online_scores_df = JOBS["score_customers"](spark, sample_dir, store_dir=store.path)
    assert set(
        collect_sorted_rows(online_scores_df, "customer_id", "credit_score")
    ) <= set(collect_sorted_rows(result_df, "customer_id", "credit_score"))
    feature_cols = (
        "customer_id",
        "weighted_lending_risk_7d",
        "failed_autodebits_count_7d",
    )
    expected_sql = f"FROM ({get_reference_sql(JOBS['stream_feature_engineering'])}) SEMI JOIN bank_customers USING (customer_id)"
    assert set(
        collect_sorted_rows(query(sample_dir, expected_sql), *feature_cols)
    ) <= set(collect_sorted_rows(online_scores_df, *feature_cols))
    nightly_df = store.read(NIGHTLY_VIEW.history_table).filter("writer = 'nightly'")
    snapshot_times = sorted(
        {
            timestamp
            for (timestamp,) in collect_sorted_rows(nightly_df, "feature_timestamp")
        }
    )
    assert len(snapshot_times) == (snapshot_times[-1] - snapshot_times[0]).days + 1 > 1
    score_log = collect_sorted_rows(
        store.read(SCORE_LOG),
        "customer_id",
        "score_timestamp",
        "previous_tier",
        "risk_tier",
    )
    assert all(
        prev[3] == curr[2]
        for prev, curr in zip(score_log, score_log[1:], strict=False)
        if prev[0] == curr[0]
    )


def test_features_and_tiers_are_forward_filled_in_single_scan(
    spark, tmp_path, monkeypatch
):
    scanned_columns, find_cuts = [], scan.find_cuts
    monkeypatch.setattr(
        scan,
        "find_cuts",
        lambda df, *args: scanned_columns.append(df.columns) or find_cuts(df, *args),
    )
    # The third failure arrives in the same millisecond that the first expires.
    _, store = run_monitor(
        spark,
        tmp_path,
        [[payment(offset, day(offset), **FAILED_AUTO_DEBIT) for offset in (1, 2, 8)]],
    )
    assert collect_sorted_rows(
        store.read(SCORE_LOG), "score_timestamp", "previous_tier", "risk_tier"
    ) == [
        (day(1), "stable", "stable"),
        (day(2), "stable", "watch"),
        (day(8), "watch", "watch"),
    ]
    assert sum("score_timestamp" in columns for columns in scanned_columns) == 1
