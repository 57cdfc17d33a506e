"""Batch readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.sources.schemas import SCHEMAS

JDBC_SETTING_PREFIX = "spark.duewatch.jdbc."


def get_table_location(data_dir: str, table_name: str) -> str:
    """Return a table's location: `<data_dir>/<table_name>.parquet`, or `data_dir` itself if it is a JDBC URL."""
    data_dir = str(data_dir)
    return (
        data_dir
        if data_dir.startswith("jdbc:")
        else f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, location: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, raising an error if it can't be read.

    `location` overrides the table's default location.
    """
    location = location or get_table_location(data_dir, table_name)
    if location.startswith("jdbc:"):
        return conform_to_schema(
            spark.read.format("jdbc")
            .options(**get_jdbc_options(spark, location, table_name))
            .load(),
            SCHEMAS[table_name],
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def get_jdbc_options(spark: SparkSession, url: str, table_name: str) -> dict[str, str]:
    """Return the Spark JDBC options for a table.

    A session setting `spark.duewatch.jdbc.<table>.<option>` sets an option for one table, or for every
    table if `<table>` is `all`. Use these settings to supply credentials, override `dbtable`, or set
    `partitionColumn`, its bounds and `numPartitions` for parallel reads.
    """
    options = {"url": url, "dbtable": table_name, "fetchsize": "10000"}
    conf = spark.conf.getAll
    for prefix in (f"{JDBC_SETTING_PREFIX}all.", f"{JDBC_SETTING_PREFIX}{table_name}."):
        options.update(
            {
                key.removeprefix(prefix): value
                for key, value in conf.items()
                if key.startswith(prefix)
            }
        )
    return options


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast the schema's columns in order, filling columns missing from `df` with nulls."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in existing_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in struct_type
        ]
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), schema)


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from a small in-memory collection, with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
