"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts.

All messages are synthetic, and some are deliberately malformed.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from time import monotonic, sleep

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duewatch.catalog import JOBS
from duewatch.functions.times import to_millis
from duewatch.plans.transactions.messages import QUARANTINE
from duewatch.sources import store as store_module
from duewatch.sources.store import Store
from duewatch.streaming import signups
from duewatch.streaming.runner import Run
from duewatch.streaming.text import WORD_TOTALS
from tests.feeds import FileFeed, split_into_batches
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_message,
    query,
    collect_sorted_rows,
    get_reference_sql,
    make_txn,
    write_tables,
)

# Maps each streaming job to its source table and the column that determines delivery order.
SOURCES = {
    "stream_feature_engineering": ("txn_messages", "log_offset"),
    "stream_feature_history": ("txn_messages", "log_offset"),
    "stream_txn_ingest": ("txn_messages", "msg_value"),
    "stream_risk_alerts": ("bank_transactions", "created_at"),
    "stream_enrich_live_lookup": ("bank_transactions", "txn_id"),
    "stream_savings_feature": ("account_updates", "log_offset"),
    "stream_account_balances": ("account_updates", "balance"),
    "stream_cdc_window_counts": ("customer_cdc_messages", "log_offset"),
    "stream_cdc_customer_table": ("customer_cdc_messages", "received_at"),
    "stream_customers_per_minute": ("customer_cdc_messages", "log_offset"),
    "stream_outbox_routing": ("outbox", "id"),
    "stream_word_count": ("documents", "text"),
}


def make_payment_messages(*offsets_and_times: tuple[int, datetime]) -> pa.Table:
    payloads = [
        (n, {"customer_id": "c1", "amount": n, "txn_timestamp": time.isoformat()})
        for n, time in offsets_and_times
    ]
    return make_arrow_table(
        "txn_messages",
        [make_message(offset, json.dumps(fields)) for offset, fields in payloads],
    )


@pytest.fixture
def feed(tmp_path):
    return FileFeed(tmp_path)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, together, name
):
    def check_job(job_name):
        feed = FileFeed(tmp_path / job_name)
        first, *rest = split_into_batches(awkward_dir, *SOURCES[job_name], count=4)
        feed.deliver(first)
        JOBS[job_name](spark, awkward_dir, run=feed.run)
        feed.deliver(*rest)
        assert_same_rows(
            JOBS[job_name](spark, awkward_dir, run=feed.run),
            query(awkward_dir, get_reference_sql(JOBS[job_name])),
        )

    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 2)
    together(check_job, name)


@pytest.mark.parametrize("name", ["stream_enrich_live_lookup", "stream_word_count"])
@pytest.mark.parametrize("committed", [False, True])
def test_writes_exactly_once_on_crash_before_or_after_commit(
    spark, awkward_dir, feed, monkeypatch, name, committed
):
    original_commit = Store._commit

    def simulate_crash(*args):
        if committed:
            original_commit(*args)
        raise OSError("the machine went away")

    feed.deliver(*split_into_batches(awkward_dir, *SOURCES[name], count=2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(Store, "_commit", simulate_crash)
        JOBS[name](spark, awkward_dir, run=feed.run)
    assert_same_rows(
        JOBS[name](spark, awkward_dir, run=feed.run),
        query(awkward_dir, get_reference_sql(JOBS[name])),
    )


def test_running_stream_commits_each_micro_batch(spark, feed, tmp_path):
    store = Store(spark, feed.run.store_dir)
    run = replace(feed.run, every=timedelta(milliseconds=100))

    def wait_for(totals):
        deadline = monotonic() + 120
        while not (
            store.snapshot().has(WORD_TOTALS)
            and collect_sorted_rows(store.read(WORD_TOTALS)) == totals
        ):
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(JOBS["stream_word_count"], spark, str(tmp_path), run=run)
        try:
            feed.deliver(pa.table({"text": ["to be"]}))
            wait_for([("be", 1), ("to", 1)])
            feed.deliver(pa.table({"text": ["To do"]}))
            wait_for([("be", 1), ("do", 1), ("to", 2)])
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert future.result().count() == 3


def test_store_rejects_different_checkpoint(spark, awkward_dir, tmp_path):
    JOBS["stream_word_count"](spark, awkward_dir, run=Run(store_dir=str(tmp_path)))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        JOBS["stream_word_count"](
            spark,
            awkward_dir,
            run=Run(store_dir=str(tmp_path), checkpoint_dir=f"{tmp_path}/new"),
        )


def test_latest_vector_includes_window_boundary_until_watermark_passes(
    spark, feed, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "data")

    def process_batches(*batches):
        feed.deliver(*batches)
        vectors_df = JOBS["stream_feature_engineering"](
            spark, data_dir, run=replace(feed.run, echo=True)
        )
        return collect_sorted_rows(
            vectors_df.filter("customer_id = 'c1'"),
            "timestamp_ms",
            "total_txn_count_7d",
            "avg_txn_amount_7d",
        )

    def make_watermark_batch(offset, time):
        fields = {
            "customer_id": "other",
            "amount": 1,
            "txn_timestamp": time.isoformat(),
        }
        return make_arrow_table(
            "txn_messages",
            [
                make_message(offset, json.dumps(fields)),
                make_message(offset + 1, "not JSON"),
            ],
        )

    assert process_batches(make_payment_messages((10, day(0)), (20, day(7)))) == [
        (to_millis(day(7)), 2, Decimal(15))
    ]
    assert process_batches(make_watermark_batch(30, day(7, seconds=60))) == [
        (to_millis(day(7)), 1, Decimal(20))
    ]
    assert process_batches(make_watermark_batch(40, day(30))) == [
        (to_millis(day(14)), 0, Decimal(0))
    ]
    assert collect_sorted_rows(
        Store(spark, feed.run.store_dir).read(QUARANTINE), "log_offset"
    ) == [(31,), (41,)]
    assert "total_txn_count_7d" in capsys.readouterr().out


def test_point_in_time_lookups_on_streamed_history_match_recomputed_windows(
    spark, feed, tmp_path
):
    feed.deliver(
        make_payment_messages(
            (1, day(0)), (2, day(3)), (3, day(10, milliseconds=1)), (4, day(20))
        )
    )
    lookup_times = [
        day(7, milliseconds=-1),
        day(7),
        day(10, milliseconds=-1),
        day(10, milliseconds=1),
        day(18),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        bank_transactions=[make_txn("probe", time) for time in lookup_times],
    )
    JOBS["stream_feature_history"](spark, data_dir, run=feed.run)
    features_df = JOBS["point_in_time_features"](
        spark, data_dir, store_dir=feed.run.store_dir
    )
    assert collect_sorted_rows(
        features_df, "txn_timestamp", "avg_txn_amount_7d"
    ) == list(zip(lookup_times, [1.5, 2, 2, 3, 0], strict=True))


def test_final_vectors_accept_out_of_order_rows_and_drop_rows_behind_watermark(
    spark, feed, tmp_path
):
    data_dir = write_tables(tmp_path / "data")
    job = JOBS["stream_final_vectors"]
    feed.deliver(
        make_payment_messages((1, day(0)), (2, day(1, seconds=30))),
        make_arrow_table("txn_messages", [make_message(0, "not JSON")]),
    )
    assert collect_sorted_rows(job(spark, data_dir, run=feed.run), "timestamp_ms") == [
        (to_millis(day(0)),)
    ]
    assert collect_sorted_rows(
        Store(spark, feed.run.store_dir).read(QUARANTINE), "log_offset", "reason"
    ) == [(0, "malformed")]

    feed.deliver(
        make_payment_messages(
            (3, day(1)),
            (4, day(0.5)),
            (5, day(1, seconds=30)),
            (6, day(7)),
            (7, day(8, seconds=61)),
        )
    )
    assert collect_sorted_rows(
        job(spark, data_dir, run=feed.run), "timestamp_ms", "kind", "avg_txn_amount_7d"
    ) == [
        (to_millis(day(0)), "arrival", Decimal("1.00")),
        (to_millis(day(1)), "arrival", Decimal("2.00")),
        (to_millis(day(1, seconds=30)), "arrival", Decimal("3.00")),
        (to_millis(day(7)), "arrival", Decimal("3.75")),
        (to_millis(day(7)), "expiry", Decimal("4.67")),
        (to_millis(day(8)), "expiry", Decimal("5.50")),
    ]


def test_lookup_updates_are_picked_up_between_batches(
    spark, feed, tmp_path, monkeypatch
):
    updates_dir = tmp_path / "updates"
    updates_dir.mkdir()
    update = {
        "update_seq": 1,
        "mcc": "5411",
        "category_name": "x",
        "risk_score": "0.9",
        "risk_category": "high",
    }
    original_commit = Store._commit

    def commit_then_publish_update(*args):
        original_commit(*args)
        pq.write_table(
            make_arrow_table(
                "merchant_risk_updates", [{**update, "received_at": day(1)}]
            ),
            updates_dir / "1.parquet",
        )

    monkeypatch.setattr(Store, "_commit", commit_then_publish_update)
    batches = [
        [make_txn("first", day(0))],
        [make_txn("late", day(0.5)), make_txn("next", day(1))],
    ]
    feed.deliver(*[make_arrow_table("bank_transactions", rows) for rows in batches])
    job = JOBS["stream_enrich_live_lookup"]
    enriched_df = job(
        spark,
        write_tables(tmp_path / "data"),
        run=feed.run,
        lookup_updates=str(updates_dir),
    )
    assert collect_sorted_rows(enriched_df, "txn_id", "update_seq") == [
        ("first", None),
        ("late", None),
        ("next", 1),
    ]


def test_window_counts_are_final_when_window_closes(spark, feed, tmp_path):
    def make_cdc_insert(offset, record_id, second):
        after = {"id": record_id, "created_at": day(0, seconds=second).isoformat()}
        return make_message(
            offset,
            json.dumps({"op": "c", "source": {"lsn": record_id}, "after": after}),
        )

    data_dir = write_tables(tmp_path / "data")
    store = Store(spark, feed.run.store_dir)
    feed.deliver(
        make_arrow_table(
            "customer_cdc_messages",
            [make_cdc_insert(1, 1, 0), make_cdc_insert(2, 2, 34)],
        )
    )
    signups.stream_cdc_window_counts(spark, data_dir, run=feed.run)
    assert collect_sorted_rows(store.read(signups.WINDOW_COUNTS), "is_final") == [
        (False,),
        (False,),
    ]

    redelivered = make_cdc_insert(3, 1, 0)
    on_time = make_cdc_insert(4, 3, 29)
    closing = make_cdc_insert(5, 4, 35)
    late = make_cdc_insert(6, 5, 29)
    feed.deliver(
        make_arrow_table("customer_cdc_messages", [redelivered, on_time, closing, late])
    )
    signups.stream_cdc_window_counts(spark, data_dir, run=feed.run)
    assert collect_sorted_rows(store.read(signups.WINDOW_COUNTS)) == [
        (day(0), 2, True),
        (day(0, seconds=30), 2, False),
    ]


def test_live_clock_counts_records_in_current_minute(spark, awkward_dir):
    job = signups.stream_customers_per_minute
    start_time = datetime.now(UTC)
    ((minute, count),) = collect_sorted_rows(job(spark, awkward_dir, live_clock=True))
    assert (
        to_millis(start_time - timedelta(minutes=1))
        < minute
        <= to_millis(datetime.now(UTC))
    )
    assert count == sum(
        query(awkward_dir, get_reference_sql(job))["customer_count"].to_pylist()
    )


def test_window_counts_ignore_file_layout_and_reject_out_of_order_batches(
    spark, sample_dir, feed
):
    job = signups.stream_cdc_window_counts
    (log,) = split_into_batches(
        sample_dir, "customer_cdc_messages", "log_offset", count=1
    )
    feed.deliver(*[log.take(list(range(start, log.num_rows, 3))) for start in range(3)])
    counts_df = job(spark, sample_dir, run=feed.run)
    assert_same_rows(counts_df, query(sample_dir, get_reference_sql(job)))

    feed.deliver(log.slice(0, log.num_rows // 2))
    with pytest.raises(StreamingQueryException, match="out of log order"):
        job(spark, sample_dir, run=feed.run)
    assert_same_rows(
        Store(spark, feed.run.store_dir).read(signups.WINDOW_COUNTS).drop("is_final"),
        counts_df,
    )


def test_outbox_relay_echoes_rows_to_stdout(spark, awkward_dir, capsys):
    signups.stream_outbox_routing(spark, awkward_dir, run=Run(echo=True))
    assert "outbox.event.Customer" in capsys.readouterr().out
