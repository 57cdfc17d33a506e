"""External sinks: Kafka topics, databases and key-value stores."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from importlib import import_module
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from duewatch.sources.streams import get_kafka_client_options
from duewatch.sources.tables import get_jdbc_options

RECORDS_PER_REQUEST = 1000


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects. Each row specifies its own topic."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def send_to_kafka(messages: DataFrame, brokers: str) -> None:
    """Publish messages with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""
    to_kafka_records(messages).write.format("kafka").options(
        **get_kafka_client_options(messages.sparkSession, brokers)
    ).save()


def append_to_database(df: DataFrame, url: str, table_name: str) -> None:
    """Append rows to a database table using the options from `get_jdbc_options`."""
    df.write.format("jdbc").options(
        **get_jdbc_options(df.sparkSession, url, table_name)
    ).mode("append").save()


def make_redis_client_factory(url: str) -> Callable[[], Any]:
    """Return a client factory for `send_key_values`. Requires the optional redis package on the executors."""

    def create_client() -> Any:
        return import_module("redis").Redis.from_url(url)

    return create_client


def send_key_values(records: DataFrame, client_factory: Callable[[], Any]) -> None:
    """Write (`store_key`, `fields`) records as hashes, with one connection per task and batched requests.

    `client_factory` runs on the executors and returns a redis-py-compatible client with `pipeline()` and
    `close()`. Every record sets all of its fields, so task retries are idempotent.
    """
    batch_size = RECORDS_PER_REQUEST

    def write_partition(rows: Iterator[Row]) -> None:
        client = client_factory()
        try:
            while batch := list(islice(rows, batch_size)):
                pipeline = client.pipeline()
                for row in batch:
                    pipeline.hset(row["store_key"], mapping=row["fields"])
                pipeline.execute()
        finally:
            client.close()

    records.select("store_key", "fields").foreachPartition(write_partition)
