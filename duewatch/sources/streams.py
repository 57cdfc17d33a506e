"""Streaming readers for Parquet files and Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.sources.folders import Folder
from duewatch.sources.schemas import MESSAGE_SCHEMA, SCHEMAS

KAFKA_SCHEME = "kafka://"
KAFKA_SETTING_PREFIX = "spark.duewatch.kafka."
MAX_KAFKA_PARTITIONS = 1 << 16


def read_stream(
    spark: SparkSession, location: str, table_name: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a table from the beginning using its declared schema.

    `location` is a Parquet file or directory. Raw message tables can also be read from
    `kafka://<brokers>/<topic>`. `batch_limit` is the maximum number of files or Kafka records per micro-batch.
    """
    if location.startswith(KAFKA_SCHEME):
        if SCHEMAS[table_name] != MESSAGE_SCHEMA:
            raise ValueError(
                f"{table_name} has typed columns and can't be read from a topic of raw messages"
            )
        options = get_kafka_source_options(spark, location, batch_limit)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, filename = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(location)


def get_kafka_client_options(spark: SparkSession, brokers: str) -> dict[str, str]:
    """Return the client options shared by Spark's Kafka source and sink.

    Session settings named `spark.duewatch.kafka.<property>` set client properties, e.g. `group.id` or `security.protocol`.
    """
    kafka_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(KAFKA_SETTING_PREFIX)
    }
    options = {
        f"kafka.{key.removeprefix(KAFKA_SETTING_PREFIX)}": value
        for key, value in kafka_conf.items()
    }
    return {**options, "kafka.bootstrap.servers": brokers}


def get_kafka_source_options(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> dict[str, str]:
    """Return the Kafka source options for reading a topic from its earliest offset."""
    brokers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"Expected {KAFKA_SCHEME}<brokers>/<topic>, got {location}")
    options = {
        **get_kafka_client_options(spark, brokers),
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return (
        {**options, "maxOffsetsPerTrigger": str(batch_limit)}
        if batch_limit
        else options
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `log_offset` is unique and ordered per partition, and therefore per key."""
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "log_offset"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )
