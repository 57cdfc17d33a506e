"""Word counts over batch or streaming text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.text import words
from duewatch.operators.sizing import ensure_parallelism
from duewatch.sources.tables import read_table


def count_words(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each word. For streaming input, the counts are running totals."""
    tokens = ensure_parallelism(documents.select("text")).select(
        F.explode(words("text")).alias("word")
    )
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across all documents. `stream_word_count` is the streaming equivalent."""
    return count_words(read_table(spark, data_dir, "documents"))
