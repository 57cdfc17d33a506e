"""Tests for the CLI and external system adapters. Clients are faked, so no server is started."""

import json
from datetime import timedelta

import pytest

from duewatch import cli
from duewatch.catalog import JOBS
from duewatch.functions.scoring import LinearRule
from duewatch.plans.feature_store.materialization import KEY_VALUE_RECORDS
from duewatch.plans.models.registry import save_scorer
from duewatch.session import settings
from duewatch.sources.sinks import to_kafka_records, send_key_values
from duewatch.sources.store import Store
from duewatch.sources.streams import from_kafka, get_kafka_source_options
from duewatch.sources.tables import from_rows, get_jdbc_options
from duewatch.streaming.signups import MINUTE_COUNTS
from tests.support import day, collect_sorted_rows


def test_cli_runs_batch_job(spark, awkward_dir, tmp_path):
    save_scorer(
        Store(spark, f"{tmp_path}/store"),
        "salary",
        LinearRule("salary-1", 0.0, {"salary_delay_days": 0.125}),
    )
    options = [
        "--as-of",
        "2024-03-24",
        "--scorer",
        f"{tmp_path}/store#salary",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["risk_scores_from_transactions", "--data", awkward_dir, *options])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"))[0] == (
        "c1",
        0.5,
        575,
        "watch",
    )


def test_cli_runs_streaming_job(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "stream_customers_per_minute",
            "--data",
            awkward_dir,
            "--store-dir",
            str(tmp_path),
        ]
    )
    assert "customer_count" in capsys.readouterr().out
    assert not Store(spark, str(tmp_path)).read(MINUTE_COUNTS).isEmpty()


def test_cli_parses_timestamp_and_duration_options():
    parse_args = cli.build_parser().parse_args
    ends_args = ["--ends", "2024-01-02", "2024-01-03T05:30+05:30"]
    assert parse_args(["materialize_incremental", "--data", "x", *ends_args]).ends == [
        day(1),
        day(2),
    ]
    assert parse_args(
        ["stream_risk_alerts", "--data", "x", "--every", "5m"]
    ).every == timedelta(minutes=5)
    with pytest.raises(SystemExit):
        parse_args(["intervention_cooldown", "--data", "x", "--wait", "soon"])


def test_kafka_source_options_and_record_round_trip(spark):
    with settings(
        spark,
        {
            "spark.duewatch.kafka.group.id": "features",
            "spark.duewatch.kafka.security.protocol": "SSL",
        },
    ):
        options = get_kafka_source_options(
            spark, "kafka://one:9092,two:9092/transactions", 500
        )
    assert options == {
        "kafka.group.id": "features",
        "kafka.security.protocol": "SSL",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "transactions",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    records = [
        (b"c1", b"first", 3, 7, day(0)),
        (None, None, 4, 7, day(0)),
        (b"c1", b"second", 3, 8, day(0)),
    ]
    messages_df = from_kafka(
        from_rows(
            spark,
            records,
            "key binary, value binary, partition int, offset long, timestamp timestamp",
        )
    )
    values_by_offset = dict(collect_sorted_rows(messages_df, "log_offset", "msg_value"))
    assert list(values_by_offset.values()) == ["first", None, "second"]
    outgoing_df = to_kafka_records(messages_df.selectExpr("*", "'replay' AS topic"))
    assert collect_sorted_rows(outgoing_df, "topic", "key", "value")[1] == (
        "replay",
        "c1",
        "first",
    )


def test_jdbc_options_are_read_from_session_config(spark):
    jdbc_config = {
        "all.fetchsize": "50",
        "bank_customers.dbtable": "customers",
        "outbox.numPartitions": "4",
    }
    with settings(
        spark,
        {f"spark.duewatch.jdbc.{key}": value for key, value in jdbc_config.items()},
    ):
        options = get_jdbc_options(
            spark, "jdbc:postgresql://db.example/bank", "bank_customers"
        )
    assert options == {
        "url": "jdbc:postgresql://db.example/bank",
        "dbtable": "customers",
        "fetchsize": "50",
    }


def test_key_value_records_are_sent_to_client(spark, awkward_dir, tmp_path):
    class FakeRedisClient(dict):
        def pipeline(self):
            return self

        def hset(self, key, mapping):
            self[key] = mapping

        def execute(self):
            for key, fields in self.items():
                (tmp_path / f"{key}.json").write_text(json.dumps(fields))

        close = dict.clear

    exported_df = JOBS["feature_key_value_export"](
        spark, awkward_dir, store_dir=f"{tmp_path}/store"
    )
    send_key_values(
        Store(spark, f"{tmp_path}/store").read(KEY_VALUE_RECORDS), FakeRedisClient
    )
    received = [
        (path.stem, *field)
        for path in tmp_path.glob("*.json")
        for field in json.loads(path.read_text()).items()
    ]
    assert sorted(received) == collect_sorted_rows(exported_df)
