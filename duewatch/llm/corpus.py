"""Corpus table schemas and helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators.joins import skew_join
from duewatch.session import new_scratch_dir, settings
from duewatch.sources.tables import get_table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Applied during writes: small Arrow batches limit Python worker memory, and shuffle files are cleaned up afterwards.
WRITE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `pages` or `benchmark` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_location(data_dir, table_name)
    )


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    ).dropna(subset="doc_id")


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_ids` on `doc_id`, preserving column order."""
    packed_docs = docs.select("doc_id", F.struct("*").alias("doc"))
    return skew_join(
        packed_docs, excluded_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("doc.*")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    with settings(df.sparkSession, WRITE_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared scratch storage so it is computed once, has a known size and survives executor loss."""
    return write_and_reload(df, new_scratch_dir(df.sparkSession, label))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size along with its class, and return a function that tasks call to load it."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)
