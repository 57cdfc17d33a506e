"""Check that ingesting a large backlog shuffles booked rows once and never shuffles raw messages. All data is synthetic."""

import re

import pytest

from duewatch.operators.sizing import SMALL_BYTES_SETTING
from duewatch.session import settings
from duewatch.sources.store import Store, Transaction
from duewatch.streaming import ingest
from duewatch.streaming.ingest import BOOKED, INGEST_QUARANTINE, stream_txn_ingest
from duewatch.streaming.runner import Run
from tests.support import (
    day,
    make_message,
    payment,
    collect_sorted_rows,
    make_txn,
    write_tables,
)

ROW_COUNT = 3000

# Treat every test table as too large to broadcast.
SMALL_SCALE_SETTINGS = {
    SMALL_BYTES_SETTING: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def bank(spark, tmp_path):
    """Write input tables where half the messages replace a booked row and the last references an unknown customer."""
    fields = {"txn_type": "Card", "direction": "debit"}
    with settings(spark, SMALL_SCALE_SETTINGS):
        yield write_tables(
            tmp_path / "data",
            bank_customers=[{"customer_id": f"c{n}"} for n in range(ROW_COUNT)],
            bank_transactions=[make_txn(f"t{n}", day(0)) for n in range(ROW_COUNT)],
            txn_messages=[
                payment(n, day(1), f"c{n}", txn_id=f"t{2 * n}", **fields)
                for n in range(ROW_COUNT + 1)
            ],
        )


def count_shuffles(df):
    """Count the shuffles in the physical plan, excluding those that populate its caches."""

    def count_exchanges(node):
        children = node.children()
        return (node.nodeName() == "Exchange") + sum(
            count_exchanges(children.apply(n)) for n in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return count_exchanges(df.select("*")._jdf.queryExecution().executedPlan())


def test_large_batch_is_merged_with_booked_rows_in_one_shuffle(spark, bank):
    booked_df = stream_txn_ingest(spark, bank)
    expected = {f"t{n}": None for n in range(ROW_COUNT)} | {
        f"t{2 * n}": n for n in range(ROW_COUNT)
    }
    assert collect_sorted_rows(booked_df, "txn_id", "log_offset") == sorted(
        expected.items()
    )
    assert count_shuffles(booked_df) == 1


def test_validation_against_large_customer_table_does_not_shuffle_raw_messages(
    spark, bank, monkeypatch, capsys
):
    rows_by_table = {}
    original_append = Transaction.append

    def spy_append(tx, table, df):
        df.explain("formatted")
        rows_by_table[table] = collect_sorted_rows(df, "log_offset", "reason")
        return original_append(tx, table, df)

    monkeypatch.setattr(Transaction, "append", spy_append)
    stream_txn_ingest(spark, bank)
    assert rows_by_table[INGEST_QUARANTINE] == [(ROW_COUNT, "unknown_customer")]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "msg_value" in columns for columns in shuffle_inputs
    )


def test_result_scan_prunes_descriptive_columns(spark, bank, capsys):
    stream_txn_ingest(spark, bank).explain("formatted")
    scan_outputs = re.findall(
        r"\) Scan parquet.*\nOutput (.*)", capsys.readouterr().out
    )
    assert scan_outputs and not any(
        "description" in columns or "merchant" in columns for columns in scan_outputs
    )


def test_batch_keys_are_deduplicated_in_one_shuffle(spark, bank, monkeypatch):
    shuffle_counts = []
    original_cached = ingest.cached
    monkeypatch.setattr(
        ingest,
        "cached",
        lambda df, **kwargs: shuffle_counts.append(count_shuffles(df))
        or original_cached(df, **kwargs),
    )
    with settings(spark, dict.fromkeys(SMALL_SCALE_SETTINGS, "10000000")):
        stream_txn_ingest(spark, bank)
    assert sum(shuffle_counts) == 1


@pytest.mark.parametrize("small_bytes", ["0", "10000000"])
def test_ingest_preserves_columns_with_edge_case_keys_and_duplicate_ids(
    spark, tmp_path, small_bytes
):
    def make_txn_message(offset, txn_id, customer_id, account_id):
        fields = {"txn_type": "Card", "direction": "debit", "description": f"m{offset}"}
        return payment(
            offset, day(1), customer_id, txn_id=txn_id, account_id=account_id, **fields
        )

    txn_keys = [
        ("t1", "c1", "a1"),
        ("t1", None, None),
        ("t3", "a1", "a1"),
        ("t3", "c1", "c1"),
        ("t3", "", None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        bank_customers=[{"customer_id": key} for key in ("c1", "c1", None)],
        bank_accounts=[{"account_id": key} for key in ("a1", "a1", None)],
        bank_transactions=[
            make_txn(txn_id, day(0), description="booked")
            for txn_id in ("t1", "t2", "t2")
        ],
        txn_messages=[
            *[make_txn_message(n, *keys) for n, keys in enumerate(txn_keys)],
            make_message(5, None),
        ],
    )
    store = Store(spark, str(tmp_path / "store"))
    with settings(spark, {SMALL_BYTES_SETTING: small_bytes}):
        booked_df = stream_txn_ingest(spark, data_dir, run=Run(store_dir=store.path))
    assert collect_sorted_rows(booked_df, "txn_id", "customer_id", "log_offset") == [
        ("t1", None, 1),
        ("t2", "c1", None),
    ]
    assert collect_sorted_rows(store.read(BOOKED), "txn_id", "description") == [
        ("t1", "m1"),
        ("t2", "booked"),
    ]
    expected_reasons = [
        (2, "unknown_customer"),
        (3, "unknown_account"),
        (4, "unknown_customer"),
        (5, "empty"),
    ]
    assert (
        collect_sorted_rows(store.read(INGEST_QUARANTINE), "log_offset", "reason")
        == expected_reasons
    )
