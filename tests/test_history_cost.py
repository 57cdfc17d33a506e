"""Check that feature history writes and lookups avoid recomputation. All data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duewatch.functions.times import to_millis
from duewatch.operators import scan
from duewatch.plans.feature_store.history import REPAIR, SNAPSHOT, STREAM, write_history
from duewatch.plans.feature_store.retrieval import join_stored_features_point_in_time
from duewatch.plans.feature_store.views import RISK_MODEL_SERVICE, TRANSACTION_VIEW
from duewatch.plans.features.backfills import recompute_late_vectors
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.sources.store import Store
from duewatch.sources.tables import from_rows
from duewatch.streaming.workflows import shared_feature_history
from tests.support import (
    assert_same_rows,
    day,
    query,
    collect_sorted_rows,
    get_reference_sql,
    make_txn,
    write_tables,
)
from tests.test_batch_cost import count_scanned_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

VECTOR_SCHEMA = (
    "customer_id string, feature_timestamp timestamp, total_txn_count_7d long"
)
PROBE_SCHEMA = "customer_id string, at timestamp"


def build_history_snapshot(spark, store_dir, rows_by_writer):
    store = Store(spark, str(store_dir))
    with store.transaction() as tx:
        for writer, rows in rows_by_writer.items():
            write_history(
                tx, TRANSACTION_VIEW, from_rows(spark, rows, VECTOR_SCHEMA), writer
            )
    return store.snapshot()


@pytest.fixture
def searched(monkeypatch):
    """Capture the DataFrames scanned for hot keys."""
    captured_dfs, find_cuts = [], scan.find_cuts
    monkeypatch.setattr(
        scan,
        "find_cuts",
        lambda df, *args: captured_dfs.append(df) or find_cuts(df, *args),
    )
    return captured_dfs


def test_lookup_parses_topic_once_with_hot_key_splitting(
    spark, awkward_dir, searched, capsys
):
    result_df = shared_feature_history(spark, awkward_dir)
    searched[-1].explain("formatted")
    assert not re.search("from_json|Exchange", capsys.readouterr().out)
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "_carried" in plan
        and plan.count("from_json(") == 1
        and "max_by(struct(" not in plan
    )
    assert_same_rows(
        result_df, query(awkward_dir, get_reference_sql(shared_feature_history))
    )


def test_hot_key_detection_skips_snapshot_rows(spark, tmp_path, searched):
    snapshot_rows = [(f"c{n}", day(1), 1) for n in range(100)]
    store_snapshot = build_history_snapshot(
        spark, tmp_path, {SNAPSHOT: snapshot_rows, STREAM: [("c1", day(1.5), 2)]}
    )
    join_stored_features_point_in_time(
        from_rows(spark, [("c1", day(2))], PROBE_SCHEMA),
        "at",
        store_snapshot,
        RISK_MODEL_SERVICE,
    )
    assert count_scanned_rows(searched[-1]) == 1


def test_later_write_replaces_entire_row_and_join_preserves_all_probe_rows(
    spark, tmp_path
):
    rows_by_writer = {
        SNAPSHOT: [("c1", day(1), 1), ("c1", day(2), 2), ("c1", day(2), 2)],
        REPAIR: [],
        STREAM: [("c1", day(1), None), (None, day(1), 9)],
    }
    expected = [
        (None, day(1), None, None),
        ("c1", None, None, None),
        ("c1", day(0), None, None),
        ("c1", day(1), STREAM, None),
        ("c1", day(1), STREAM, None),
        ("c1", day(9), SNAPSHOT, 2),
        ("c1", day(9, microseconds=1), None, None),
        ("c2", day(1), None, None),
    ]
    probe_df = from_rows(spark, [row[:2] for row in expected], PROBE_SCHEMA)
    result_df = join_stored_features_point_in_time(
        probe_df,
        "at",
        build_history_snapshot(spark, tmp_path, rows_by_writer),
        RISK_MODEL_SERVICE,
    )
    assert (
        collect_sorted_rows(
            result_df,
            "customer_id",
            "at",
            "transaction_features_writer",
            "total_txn_count_7d",
        )
        == expected
    )


def test_history_rows_are_computed_once_and_each_file_is_sorted(spark, tmp_path):
    rows = [(f"c{n * 7 % 40}", day(n % 20, seconds=n), n) for n in range(200)]
    rows += [rows[0], (None, day(1), 1), ("", day(1), None)]
    vectors_df = from_rows(spark, rows, VECTOR_SCHEMA)
    udf_calls = spark.sparkContext.accumulator(0)
    instrumented_col = F.udf(lambda value: udf_calls.add(1) or value, "long")(
        "total_txn_count_7d"
    )
    with Store(spark, str(tmp_path)).transaction() as tx:
        written_df = write_history(
            tx,
            TRANSACTION_VIEW,
            vectors_df.withColumn("total_txn_count_7d", instrumented_col),
            SNAPSHOT,
        )
    assert udf_calls.value == len(rows)
    assert collect_sorted_rows(written_df, *vectors_df.columns) == collect_sorted_rows(
        vectors_df
    )
    keys_per_file = [
        pq.read_table(path)["customer_id"].drop_null().to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)


def test_repair_splits_hot_keys_without_rescanning_transactions(
    spark, tmp_path, searched
):
    late_txn = make_txn("late", day(1), created_at=day(2))
    edge_case_txns = [
        late_txn,
        late_txn,
        {**late_txn, "customer_id": None},
        {**late_txn, "txn_timestamp": None},
        make_txn("far", day(60), code=None),
    ]
    hot_key_txns = [make_txn(f"t{n}", day(2, seconds=n)) for n in range(40)]
    repaired_df = recompute_late_vectors(
        read_enriched(
            spark,
            write_tables(tmp_path, bank_transactions=edge_case_txns + hot_key_txns),
        )
    )
    assert not any(
        "bank_transactions" in path
        for df in (*searched, repaired_df)
        for path in df.inputFiles()
    )
    expected = [
        ("c1", to_millis(day(1)), 2, 2),
        *[("c1", to_millis(day(2, seconds=n)), 2, n + 3) for n in range(40)],
    ]
    assert (
        collect_sorted_rows(
            repaired_df,
            "customer_id",
            "timestamp_ms",
            "late_txn_count",
            "total_txn_count_7d",
        )
        == expected
    )
