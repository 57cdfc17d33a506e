"""Test that the timeline shuffles regular customers' transactions once and splits hot keys. All data is synthetic."""

from decimal import Decimal

import pytest

from duewatch.functions.times import to_millis
from duewatch.operators import sizing
from duewatch.plans.features import rolling
from duewatch.plans.features.backfills import feature_timeline
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.session import settings
from tests.support import (
    assert_same_rows,
    day,
    collect_sorted_rows,
    make_txn,
    write_tables,
)

QUIET_CUSTOMERS, BUSY_ROWS = 300, 40


def count_shuffled_rows(df):
    """Execute the DataFrame's plan and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


def make_hot_key_rows():
    return [make_txn(f"b{n}", day(n / 4), customer_id="busy") for n in range(BUSY_ROWS)]


def make_edge_case_rows(customer_id):
    """Build a duplicate pair, a same-millisecond row, a null-amount row at their expiry, and two null-timestamp rows."""
    base = make_txn("t1", day(0), customer_id=customer_id)
    overrides = [
        {"txn_timestamp": day(0, microseconds=5)},
        {"txn_timestamp": day(7), "amount": None},
    ]
    return [
        base,
        base,
        *[
            base | fields
            for fields in (*overrides, {"txn_timestamp": None}, {"txn_timestamp": None})
        ],
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_hot_keys_are_shuffled_as_window_events(spark, tmp_path, capsys):
    regular_txns = [
        make_txn(f"q{n}", day(n % 9), customer_id=f"c{n}")
        for n in range(QUIET_CUSTOMERS)
    ]
    timeline_df = feature_timeline(
        spark,
        write_tables(tmp_path, bank_transactions=regular_txns + make_hot_key_rows()),
    )
    assert count_shuffled_rows(timeline_df) < QUIET_CUSTOMERS + 6 * BUSY_ROWS
    timeline_df.explain()
    assert "_carried" in capsys.readouterr().out


def test_ties_and_nulls_produce_one_vector_per_timestamp_and_kind(spark, tmp_path):
    timeline_df = feature_timeline(
        spark,
        write_tables(
            tmp_path,
            bank_transactions=make_edge_case_rows("c1") + make_edge_case_rows(None),
        ),
    )
    assert collect_sorted_rows(
        timeline_df, "timestamp_ms", "kind", "total_txn_count_7d", "avg_txn_amount_7d"
    ) == [
        (None, "arrival", 0, 0),
        (None, "expiry", 0, 0),
        (to_millis(day(0)), "arrival", 3, 10),
        (to_millis(day(7)), "arrival", 4, Decimal("7.50")),
        (to_millis(day(7)), "expiry", 1, 0),
        (to_millis(day(14)), "expiry", 0, 0),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_cases_match_aggregated_window_events_for_hot_and_regular_keys(
    spark, tmp_path
):
    rows = make_hot_key_rows() + [
        row
        for customer_id in ("busy", "c1", "", None)
        for row in make_edge_case_rows(customer_id)
    ]
    contributions_df = rolling.contributions(
        read_enriched(spark, write_tables(tmp_path, bank_transactions=rows)), "txn_id"
    )
    events_df = rolling.build_window_events(
        contributions_df.groupBy("customer_id", "timestamp_ms").agg(
            *rolling.sum_aggregates()
        )
    )
    timeline_df = rolling.build_timeline(contributions_df)
    expected_df = rolling.compute_window_sums(events_df).select(
        *rolling.timeline_columns()
    )
    assert timeline_df.dtypes == expected_df.dtypes
    assert_same_rows(timeline_df, expected_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_partition_count_scales_with_known_source_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SORTED_BYTES", 400)
    source_dfs = spark.range(1000), spark.sparkContext.parallelize([(1,)]).toDF(
        "id long"
    )
    partition_counts = [
        sizing.repartition_for_explode(df, ["id"]).rdd.getNumPartitions()
        for df in source_dfs
    ]
    assert partition_counts == [20, int(spark.conf.get("spark.sql.shuffle.partitions"))]
