"""Test the store for atomic commits, idempotent reruns and snapshot isolation."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from duewatch.catalog import JOBS
from duewatch.plans.feature_store.views import NIGHTLY_VIEW, TRANSACTION_VIEW, VIEWS
from duewatch.plans.features.backfills import DAILY_SNAPSHOTS, REPAIRED_VECTORS
from duewatch.plans.merchants.lookup import LOOKUP
from duewatch.plans.outreach.planning import RAISED_INTERVENTIONS
from duewatch.plans.scoring.scores import SCORE_HISTORY
from duewatch.plans.signups.outbox import OUTBOX_EVENTS
from duewatch.session import new_scratch_dir
from duewatch.sources import store as store_module
from duewatch.sources.store import ConcurrentWriteError, Store, Table, Transaction
from duewatch.sources.tables import from_rows
from tests.support import (
    assert_same_rows,
    day,
    query,
    collect_sorted_rows,
    get_reference_sql,
    make_txn,
    write_tables,
)

LOG_TABLE = Table("log")
KEYED_TABLE = Table("keyed", key=("id",))
DAILY_TABLE = Table("daily", time="time")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: from_rows(spark, rows, "id int, value int").coalesce(1)


def test_failed_transaction_rolls_back(store, pairs):
    with store.transaction() as tx:
        tx.replace(KEYED_TABLE, pairs((1, 1)))
    with pytest.raises(ZeroDivisionError), store.transaction() as tx:
        tx.upsert(KEYED_TABLE, pairs((1, 2)))
        tx.append(LOG_TABLE, pairs((1, 2)))
        assert collect_sorted_rows(tx.read(KEYED_TABLE)) == [
            (1, 2)
        ] and collect_sorted_rows(store.read(KEYED_TABLE)) == [(1, 1)]
        tx.properties["progress"] = 1 / 0
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [
        (1, 1)
    ] and not store.snapshot().has(LOG_TABLE)


def test_reader_keeps_snapshot_when_table_is_replaced(store, pairs):
    with store.transaction() as tx:
        tx.replace(LOG_TABLE, pairs((1, 1)))
    snapshot_df = store.read(LOG_TABLE)
    with store.transaction() as tx:
        tx.replace(LOG_TABLE, pairs((2, 2)))
    assert collect_sorted_rows(snapshot_df) == [(1, 1)] and collect_sorted_rows(
        store.read(LOG_TABLE)
    ) == [(2, 2)]
    assert [Path(folder).name for folder in store.unused_folders()] == [
        Path(snapshot_df.inputFiles()[0]).parent.name
    ]


def test_upserts_are_compacted_without_rewriting_large_base_segment(
    spark, store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 3)
    with store.transaction() as tx:
        base_df = tx.replace(
            KEYED_TABLE,
            spark.range(0, 5000, numPartitions=1).selectExpr("int(id)", "0 AS value"),
        )
    for step in range(1, 6):
        with store.transaction() as tx:
            tx.upsert(KEYED_TABLE, pairs((0, step), (-step, step)))
    merged_df = store.read(KEYED_TABLE)
    assert collect_sorted_rows(merged_df.filter("value > 0")) == [
        (-5, 5),
        (-4, 4),
        (-3, 3),
        (-2, 2),
        (-1, 1),
        (0, 5),
    ]
    assert (
        merged_df.count() == 5005 and base_df.inputFiles()[0] in merged_df.inputFiles()
    )
    assert len({Path(file).parent for file in merged_df.inputFiles()}) <= 3
    keys_df = pairs((0, 0), (0, 0), (7, 0), (9999, 0)).select("id")
    assert collect_sorted_rows(store.snapshot().lookup(KEYED_TABLE, keys_df)) == [
        (0, 5),
        (7, 0),
    ]


def test_replace_days_preserves_other_partitions_and_read_prunes_by_date(spark, store):
    def make_daily_df(value, *day_offsets):
        return from_rows(
            spark,
            [(day(offset), value) for offset in day_offsets],
            "time timestamp, value string",
        )

    with store.transaction() as tx:
        tx.replace(DAILY_TABLE, make_daily_df("old", 0, 1.5, 2, 3))
    untouched_files = store.read(DAILY_TABLE, first_day=day(3).date()).inputFiles()
    with store.transaction() as tx:
        tx.replace_days(
            DAILY_TABLE, make_daily_df("new", 1), day(1).date(), day(2).date()
        )
    assert collect_sorted_rows(store.read(DAILY_TABLE)) == [
        (day(0), "old"),
        (day(1), "new"),
        (day(3), "old"),
    ]
    assert (
        len(untouched_files) == 1
        and store.read(DAILY_TABLE, first_day=day(3).date()).inputFiles()
        == untouched_files
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, store, pairs):
    other_store = Store(spark, store.path)
    with store.transaction() as outer_tx, other_store.transaction() as inner_tx:
        outer_tx.append(LOG_TABLE, pairs((1, 1)))
        inner_tx.upsert(KEYED_TABLE, pairs((2, 2)))
    with pytest.raises(
        ConcurrentWriteError
    ), store.transaction() as outer_tx, other_store.transaction() as inner_tx:
        outer_tx.append(LOG_TABLE, pairs((3, 3)))
        inner_tx.append(LOG_TABLE, pairs((4, 4)))
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [
        (1, 1),
        (4, 4),
    ] and collect_sorted_rows(store.read(KEYED_TABLE)) == [(2, 2)]


def test_append_rejects_schema_mismatch(store, pairs):
    with pytest.raises(ValueError, match="holds"), store.transaction() as tx:
        tx.append(LOG_TABLE, pairs((1, 1)))
        tx.append(LOG_TABLE, pairs((1, 1)).drop("value"))


def test_scratch_dir_requires_shared_storage_on_cluster():
    def make_cluster_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_dir(
        make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/duewatch/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_cluster_session(), "x")


@pytest.mark.parametrize(
    "name, table",
    [
        ("nightly_batch_features", NIGHTLY_VIEW.history_table),
        ("shared_feature_history", TRANSACTION_VIEW.history_table),
        ("late_txn_feature_repair", REPAIRED_VECTORS),
        ("merchant_lookup_seed", LOOKUP),
        ("merchant_lookup_upsert", LOOKUP),
        ("score_history_with_factors", SCORE_HISTORY),
        ("intervention_triggers", RAISED_INTERVENTIONS),
        ("outbox_events_from_changes", OUTBOX_EVENTS),
        ("materialize_incremental", NIGHTLY_VIEW.online_table),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, store, name, table):
    JOBS[name](spark, awkward_dir, store_dir=store.path)
    first_run_df = store.read(table)
    JOBS[name](spark, awkward_dir, store_dir=store.path)
    assert_same_rows(store.read(table), first_run_df)


def test_snapshot_backfill_rewrites_only_target_partition(spark, awkward_dir, store):
    before_df = JOBS["daily_feature_snapshots"](
        spark, awkward_dir, store_dir=store.path
    )
    JOBS["daily_feature_snapshots"](
        spark, awkward_dir, night=day(74), store_dir=store.path
    )
    after_df = store.read(DAILY_SNAPSHOTS)
    assert_same_rows(after_df, before_df)
    changed_files = set(after_df.inputFiles()) ^ set(before_df.inputFiles())
    assert {Path(file).parent.name for file in changed_files} == {"date=2024-03-15"}


def test_nightly_refresh_resumes_after_partial_failure(
    spark, awkward_dir, store, monkeypatch
):
    job = JOBS["nightly_refresh"]
    original_upsert = Transaction.upsert

    def fail_on_last_table(tx, table, df):
        if table == NIGHTLY_VIEW.online_table:
            raise OSError("disk full")
        return original_upsert(tx, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "upsert", fail_on_last_table)
        job(spark, awkward_dir, store_dir=store.path)
    history_df = store.read(TRANSACTION_VIEW.history_table)
    assert not store.snapshot().has(TRANSACTION_VIEW.online_table)

    assert_same_rows(
        job(spark, awkward_dir, store_dir=store.path),
        query(awkward_dir, get_reference_sql(job)),
    )
    assert_same_rows(store.read(TRANSACTION_VIEW.history_table), history_df)
    rolling_cols = ("customer_id", "feature_timestamp", *TRANSACTION_VIEW.features)
    offline_features = query(
        awkward_dir,
        "FROM customer_features_offline WHERE concat(*COLUMNS('_7d')) <> ''",
    )
    assert collect_sorted_rows(offline_features, *rolling_cols) == collect_sorted_rows(
        history_df, *rolling_cols
    )


def test_nightly_refresh_loads_new_offline_rows_and_rebuild_overwrites_all(
    spark, store, tmp_path
):
    def write_inputs(subdir, *day_offsets):
        history = [
            {
                "customer_id": "c1",
                "feature_timestamp": day(n),
                "total_txn_count_7d": int(n),
            }
            for n in day_offsets
        ]
        tables = {
            "bank_customers": [{"customer_id": "c1", "expected_salary_day": 1}],
            "bank_transactions": payments,
        }
        return write_tables(
            tmp_path / subdir, customer_features_offline=history, **tables
        )

    def read_online_features():
        rolling_df = store.read(TRANSACTION_VIEW.online_table)
        nightly_df = store.read(NIGHTLY_VIEW.online_table)
        return collect_sorted_rows(
            rolling_df, "total_txn_count_7d"
        ) + collect_sorted_rows(nightly_df, "salary_delay_days")

    payments = [make_txn("t1", day(2.5))]
    JOBS["nightly_refresh"](
        spark, write_inputs("first", 9.5), as_of=day(10), store_dir=store.path
    )
    assert read_online_features() == [(9,), (10,)]
    JOBS["nightly_refresh"](
        spark, write_inputs("second", 9.5, 10.5), as_of=day(11), store_dir=store.path
    )
    assert read_online_features() == [(10,), (11,)] and [
        store.read(view.history_table).count() for view in VIEWS
    ] == [2, 2]
    JOBS["feature_store_rebuild"](spark, write_inputs("third"), store_dir=store.path)
    assert read_online_features() == [(1,), (3,)]
    for view in VIEWS:
        assert collect_sorted_rows(
            store.read(view.history_table), "feature_timestamp"
        ) == [(day(2),), (day(3),)]
