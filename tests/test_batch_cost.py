"""Check that a small micro-batch scans only a fraction of a large state table. All data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duewatch.catalog import JOBS
from duewatch.functions.times import DAY, to_millis
from duewatch.operators.sizing import SMALL_BYTES_SETTING
from duewatch.session import settings
from duewatch.sources.store import Snapshot, Store, Table
from duewatch.sources.tables import from_rows
from duewatch.streaming import ledger
from tests.feeds import FileFeed
from tests.support import (
    make_arrow_table,
    day,
    payment,
    collect_sorted_rows,
    make_txn,
    write_tables,
)

CUSTOMERS, DAYS = 4000, 14

# Force the large-input plans, and shrink Parquet pages to keep a realistic page-to-state size ratio.
SMALL_SCALE_SETTINGS = {
    SMALL_BYTES_SETTING: "0",
    "parquet.page.row.count.limit": "20",
    "parquet.page.size.row.check.min": "20",
}


def report(number, time, customer):
    account = {
        "account_id": customer,
        "customer_id": customer,
        "account_type": "savings",
    }
    return {
        **account,
        "log_offset": number,
        "balance": Decimal(number),
        "updated_at": time,
    }


STREAMS = {
    "stream_feature_engineering": ("txn_messages", payment),
    "stream_feature_history": ("txn_messages", payment),
    "stream_savings_feature": ("account_updates", report),
    "stream_risk_alerts": (
        "bank_transactions",
        lambda number, time, customer: make_txn(
            str(number), time, customer_id=customer
        ),
    ),
    "risk_monitoring_end_to_end": ("txn_messages", payment),
}


def count_scanned_rows(df):
    """Execute the plan and return the total number of rows decoded by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = [
        leaves.apply(index)
        for index in range(leaves.size())
        if "Scan parquet" in leaves.apply(index).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("name", STREAMS)
def test_ten_day_late_row_does_not_trigger_full_state_scan(
    spark, tmp_path, monkeypatch, name
):
    (table, make_row), feed, data_dir = (
        STREAMS[name],
        FileFeed(tmp_path),
        write_tables(tmp_path / "data"),
    )
    backlog = [
        make_row(n, day(n // CUSTOMERS, hours=n % 7), f"c{n % CUSTOMERS}")
        for n in range(CUSTOMERS * DAYS)
    ]
    micro_batch = [
        make_row(len(backlog), day(DAYS - 1, hours=6, seconds=1), "c7"),
        make_row(len(backlog) + 1, day(DAYS - 10.5), "c2024"),
    ]
    scanned_row_counts = []

    def track_scans(read):
        def wrapper(*args):
            scanned_row_counts.append(count_scanned_rows(df := read(*args)))
            return df

        return wrapper

    with settings(spark, SMALL_SCALE_SETTINGS):
        feed.deliver(make_arrow_table(table, backlog))
        JOBS[name](spark, data_dir, run=feed.run)
        monkeypatch.setattr(Snapshot, "lookup", track_scans(Snapshot.lookup))
        tracked_rows_since = track_scans(ledger.rows_since)
        for module in ("ledger", "scoring", "monitoring"):
            monkeypatch.setattr(
                f"duewatch.streaming.{module}.rows_since", tracked_rows_since
            )
        feed.deliver(make_arrow_table(table, micro_batch))
        JOBS[name](spark, data_dir, run=feed.run)
    assert 0 < sum(scanned_row_counts) < len(backlog) / 20


def test_large_batch_pushes_down_only_keys_with_longest_lookback(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_NAMED_KEYS", 2)
    table = Table("state", time="timestamp_ms", sorted_by="customer_id")
    timestamp_ms = F.col("id") % DAYS * to_millis(DAY)
    state_df = spark.range(CUSTOMERS * DAYS).select(
        F.expr(f"string(id div {DAYS}) AS customer_id"),
        timestamp_ms.alias("timestamp_ms"),
    )
    start_days = {
        "7": 3,
        "8": 5,
        **{str(customer): DAYS - 1 for customer in range(100, 200)},
    }
    start_times_df = from_rows(
        spark,
        [(c, n * to_millis(DAY)) for c, n in start_days.items()],
        "customer_id string, start_ms long",
    )
    with settings(spark, SMALL_SCALE_SETTINGS), Store(
        spark, str(tmp_path)
    ).transaction() as tx:
        tx.replace(table, state_df)
        result_df = ledger.rows_since(tx, table, start_times_df)
        assert count_scanned_rows(result_df) < 1.2 * CUSTOMERS
    expected = sorted(
        (customer, n * to_millis(DAY))
        for customer, start_day in start_days.items()
        for n in range(start_day, DAYS)
    )
    assert collect_sorted_rows(result_df, "customer_id", "timestamp_ms") == expected
