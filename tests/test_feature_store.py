"""Integration tests for jobs that exchange data through a shared feature store. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from duewatch.catalog import JOBS
from duewatch.plans.feature_store.views import TRANSACTION_VIEW
from duewatch.plans.scoring.scores import score_keys
from duewatch.sources.store import Store
from duewatch.streaming.runner import Run
from tests.support import (
    FAILED_AUTO_DEBIT,
    assert_same_rows,
    day,
    payment,
    query,
    collect_sorted_rows,
    get_reference_sql,
    make_txn,
    write_tables,
)

CUSTOMERS = [{"customer_id": "c1", "expected_salary_day": 1}]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_scorer_reads_features_from_concurrent_streams_and_nightly_batch(
    spark, store, tmp_path
):
    savings_account = {
        "account_id": "a1",
        "customer_id": "c1",
        "account_type": "savings",
    }
    risk_update = {
        "update_seq": 1,
        "mcc": "7995",
        "category_name": "betting",
        "risk_score": "0.8",
        "risk_category": "critical",
    }
    data_dir = write_tables(
        tmp_path / "data",
        bank_customers=CUSTOMERS,
        merchant_risk_updates=[
            risk_update,
            {**risk_update, "update_seq": 2, "risk_score": "1"},
        ],
        txn_messages=[
            payment(1, day(1), **FAILED_AUTO_DEBIT),
            payment(
                2,
                day(2),
                merchant_category_code="7995",
                direction="debit",
                status="success",
            ),
        ],
        account_updates=[
            {
                **savings_account,
                "log_offset": n,
                "balance": Decimal(100 - n),
                "updated_at": day(n),
            }
            for n in (0, 9)
        ],
    )

    def collect_scores():
        features = (
            "weighted_lending_risk_7d",
            "savings_balance_pct_change_7d",
            "salary_delay_days",
        )
        return collect_sorted_rows(
            score_keys(["c1", "nobody", "c1"], store.snapshot()),
            "customer_id",
            "risk_tier",
            *features,
        )

    assert collect_scores() == [
        ("c1", "stable", None, None, None),
        ("nobody", "stable", None, None, None),
    ]
    for name in ("merchant_lookup_seed", "merchant_lookup_upsert"):
        JOBS[name](spark, data_dir, store_dir=store.path)
    with ThreadPoolExecutor() as pool:
        streams = ("stream_feature_engineering", "stream_savings_feature")
        list(
            pool.map(
                lambda name: JOBS[name](spark, data_dir, run=Run(store_dir=store.path)),
                streams,
            )
        )
    assert collect_scores()[0] == ("c1", "stable", 1, -9, None)

    JOBS["nightly_batch_features"](spark, data_dir, as_of=day(2), store_dir=store.path)
    JOBS["materialize_incremental"](
        spark, data_dir, ends=[day(2)], store_dir=store.path
    )
    assert collect_scores()[0] == ("c1", "watch", 1, -9, 2)
    for name in ("score_customers", "online_feature_lookup"):
        result_df = JOBS[name](
            spark, data_dir, keys=["c1", "nobody"], store_dir=store.path
        )
        assert collect_sorted_rows(
            result_df, "customer_id", "failed_autodebits_count_7d"
        ) == [("c1", 1), ("nobody", None)]
    external_lookup_result_df = JOBS["stream_feature_engineering"](
        spark, data_dir, lookup=store.path
    )
    assert collect_sorted_rows(
        external_lookup_result_df, "weighted_lending_risk_7d"
    ) == [(1,)]


def test_repair_corrects_lookups_and_next_materialization(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        bank_transactions=[
            make_txn("late", day(1), created_at=day(4)),
            make_txn("next", day(2)),
        ],
        customer_features_offline=[
            {"customer_id": "c1", "feature_timestamp": day(2), "total_txn_count_7d": 1}
        ],
    )

    def materialize_and_collect(end_day):
        online_df = JOBS["materialize_incremental"](
            spark, data_dir, ends=[day(end_day)], store_dir=store.path
        )
        point_in_time_df = JOBS["point_in_time_features"](
            spark, data_dir, store_dir=store.path
        )
        return collect_sorted_rows(
            online_df, "run_end", "total_txn_count_7d"
        ), collect_sorted_rows(point_in_time_df, "txn_id", "total_txn_count_7d")

    JOBS["import_offline_history"](spark, data_dir, store_dir=store.path)
    assert materialize_and_collect(3) == ([(day(3), 1)], [("late", None), ("next", 1)])
    JOBS["late_txn_feature_repair"](spark, data_dir, store_dir=store.path)
    assert materialize_and_collect(5) == ([(day(5), 2)], [("late", 1), ("next", 2)])


def test_next_nightly_refresh_materializes_late_offline_rows(spark, store, tmp_path):
    timestamps = {"at midnight": day(10), "before": day(8), "expired": day(-40)}
    late_rows = [
        {"customer_id": customer_id, "feature_timestamp": ts, "salary_delay_days": 3}
        for customer_id, ts in timestamps.items()
    ]
    job = JOBS["nightly_refresh"]
    job(
        spark,
        write_tables(tmp_path / "first", bank_customers=CUSTOMERS),
        as_of=day(10),
        store_dir=store.path,
    )
    data_dir = write_tables(
        tmp_path / "second",
        bank_customers=CUSTOMERS,
        customer_features_offline=late_rows,
    )
    online_df = job(spark, data_dir, as_of=day(11), store_dir=store.path)
    assert collect_sorted_rows(online_df, "customer_id", "salary_delay_days") == [
        ("at midnight", 3),
        ("before", 3),
        ("c1", 11),
    ]
    counts_df = JOBS["import_offline_history"](
        spark, str(tmp_path / "first"), store_dir=store.path
    )
    assert collect_sorted_rows(counts_df, "writer", "row_count") == [
        ("nightly", 2),
        ("stored", 3),
    ]


def test_outlier_timestamps_do_not_inflate_or_empty_rebuild_output(
    spark, store, tmp_path, caplog
):
    outlier_txns = [
        make_txn("1970", day(-19_723), customer_id=None),
        make_txn("2099", day(27_400)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        bank_customers=CUSTOMERS,
        bank_transactions=[
            make_txn("t1", day(1.5)),
            make_txn("t2", day(3.5)),
            *outlier_txns,
        ],
    )
    history_df = JOBS["feature_store_rebuild"](spark, data_dir, store_dir=store.path)
    snapshot_days = (-19_723, -19_722, 1, 2, 3, 4, 27_400, 27_401)
    assert collect_sorted_rows(history_df, "feature_timestamp") == [
        (day(snapshot_day),) for snapshot_day in snapshot_days
    ]
    assert collect_sorted_rows(
        store.read(TRANSACTION_VIEW.online_table), "total_txn_count_7d"
    ) == [(2,)]
    assert (
        "1 transactions from 1970-01-01" in caplog.text
        and "1 transactions from 2099" in caplog.text
    )


def test_rebuild_covers_all_periods_and_serves_latest_features(spark, store, tmp_path):
    payments = [make_txn(f"t{n}", day(n)) for n in (1.25, 1.5, 2.5, 60.5, 61.5)]
    data_dir = write_tables(
        tmp_path / "data", bank_customers=CUSTOMERS, bank_transactions=payments
    )
    rebuild = JOBS["feature_store_rebuild"]
    history_df = rebuild(spark, data_dir, store_dir=store.path)
    expected_counts = [
        (day(snapshot_day), count)
        for snapshot_day, count in {1: 0, 2: 2, 3: 3, 60: 0, 61: 1, 62: 2}.items()
    ]
    assert (
        collect_sorted_rows(
            store.read(TRANSACTION_VIEW.history_table),
            "feature_timestamp",
            "total_txn_count_7d",
        )
        == expected_counts
    )
    assert collect_sorted_rows(
        store.read(TRANSACTION_VIEW.online_table), "total_txn_count_7d"
    ) == [(2,)]
    assert_same_rows(history_df, query(data_dir, get_reference_sql(rebuild)))


def test_compacted_history_serves_lookups_and_stays_compacted_after_import(
    spark, store, tmp_path
):
    rows = [
        {"customer_id": "c1", "feature_timestamp": day(n), "total_txn_count_7d": n}
        for n in (1, 2, 3, 20, 21)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        customer_features_offline=rows,
        bank_transactions=[make_txn("t", day(4))],
    )
    JOBS["feature_history_compaction"](
        spark, data_dir, as_of=day(22), store_dir=store.path
    )
    assert collect_sorted_rows(
        JOBS["import_offline_history"](spark, data_dir, store_dir=store.path),
        "row_count",
    ) == [(3,)]
    point_in_time_df = JOBS["point_in_time_features"](
        spark, data_dir, store_dir=store.path
    )
    assert collect_sorted_rows(point_in_time_df, "total_txn_count_7d") == [(3,)]
