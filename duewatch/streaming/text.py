"""Streaming word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.plans.text.words import count_words
from duewatch.sources.store import Table
from duewatch.streaming.runner import Run, StreamJob

WORD_TOTALS = Table("word_totals", key=("word",))


def stream_word_count(
    spark: SparkSession, data_dir: str, *, run: Run = Run()
) -> DataFrame:
    """Maintain a running count per word as documents arrive."""
    job = StreamJob(spark, data_dir, "word_count", run)
    word_counts = count_words(job.source("documents"))
    job.each_batch(
        word_counts, lambda tx, batch: tx.upsert(WORD_TOTALS, batch), mode="update"
    )
    return job.store.read(WORD_TOTALS)
