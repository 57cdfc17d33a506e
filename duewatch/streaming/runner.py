"""Run streaming queries that commit each micro-batch to a store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duewatch.functions.times import to_millis
from duewatch.sources.store import ConcurrentWriteError, Store, Table, Transaction
from duewatch.sources.streams import read_stream
from duewatch.sources.tables import empty_table, read_table, get_table_location

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
MAX_CONFLICT_RETRIES = 20

# Writes a micro-batch's changes and returns its primary output rows.
BatchStep = Callable[[Transaction, DataFrame], DataFrame]


@dataclass(frozen=True)
class Run:
    """Source, storage and trigger configuration for a streaming job.

    source: the stream's location; defaults to the job's table in the data directory.
    store_dir: directory for results and state; defaults to a new temporary directory.
    checkpoint_dir: Spark's checkpoint location; defaults to a directory inside the store.
    every: processing-time trigger interval. If set, the job runs indefinitely; otherwise it stops once caught up.
    batch_limit: maximum number of files or Kafka records per micro-batch.
    echo: whether to also print the first output rows of each micro-batch.
    """

    source: str | None = None
    store_dir: str | None = None
    checkpoint_dir: str | None = None
    every: timedelta | None = None
    batch_limit: int | None = None
    echo: bool = False


class StreamJob:
    """A named streaming job with its store and checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, run: Run) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self.run = run
        self.store = Store(spark, run.store_dir)
        self._progress = f"{name}.progress"

    def source(self, table_name: str) -> DataFrame:
        location = self.run.source or get_table_location(self.data_dir, table_name)
        return read_stream(self.spark, location, table_name, self.run.batch_limit)

    def table(self, name: str, location: str | None = None) -> DataFrame:
        """Read the current contents of an input table. Call this in every micro-batch to pick up changes."""
        return read_table(self.spark, self.data_dir, name, location)

    def pinned(self, name: str, rows: DataFrame) -> DataFrame:
        """Snapshot `rows` in the store at startup to isolate the job from later changes to the source."""
        with self.store.transaction() as tx:
            return tx.replace(Table(f"{self.name}_{name}"), rows)

    def seed(self, table: Table, rows: DataFrame) -> None:
        """Initialize a table with `rows` unless it already exists."""
        with self.store.transaction() as tx:
            if not tx.has(table):
                tx.replace(table, rows)

    def each_batch(
        self, stream: DataFrame, process_batch: BatchStep, mode: str = "append"
    ) -> None:
        """Call `process_batch` on every micro-batch. If no batch has ever been committed, create empty output tables."""
        self.finish(
            stream.writeStream.outputMode(mode).foreachBatch(
                partial(self._take_batch, process_batch)
            )
        )
        with self.store.transaction() as tx:
            if self._progress not in tx.properties:
                process_batch(tx, empty_table(self.spark, stream.schema))

    def finish(self, writer: DataStreamWriter, echoed: DataFrame | None = None) -> None:
        """Start the query and await termination. If `run.echo` is set, a second query prints the `echoed` rows."""
        checkpoint = (
            self.run.checkpoint_dir or f"{self.store.path}/_checkpoints/{self.name}"
        )
        queries = [self._start(writer, checkpoint)]
        try:
            if echoed is not None and self.run.echo:
                echo_writer = echoed.writeStream.foreachBatch(
                    lambda batch, _: batch.show(MAX_DISPLAY_ROWS, truncate=False)
                )
                queries.append(self._start(echo_writer, f"{checkpoint}/echo"))
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        if self.run.every:
            writer = writer.trigger(
                processingTime=f"{to_millis(self.run.every)} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", checkpoint).start()

    def _take_batch(
        self, process_batch: BatchStep, batch: DataFrame, batch_id: int
    ) -> None:
        """Process and commit a batch, retrying on write conflicts because several jobs may write to the same table."""
        for _ in range(MAX_CONFLICT_RETRIES):
            try:
                return self._commit_batch(process_batch, batch, batch_id)
            except ConcurrentWriteError as conflict:
                log.info("%s repeats micro-batch %d: %s", self.name, batch_id, conflict)
        return self._commit_batch(process_batch, batch, batch_id)

    def _commit_batch(
        self, process_batch: BatchStep, batch: DataFrame, batch_id: int
    ) -> None:
        """Commit a batch's writes and its batch id atomically.

        Spark replays a batch if the query stopped before checkpointing it. The stored batch id identifies batches
        that are already committed, which makes replays idempotent.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self.store.transaction() as tx:
            progress = tx.properties.get(
                self._progress, {"query": query_id, "batch": -1}
            )
            if progress["query"] != query_id:
                raise ValueError(
                    f"{self.name} fed {self.store.path} from another checkpoint; rows would count twice"
                )
            if batch_id <= progress["batch"]:
                # Consume the batch anyway: a stateful query saves its state only when its output is read.
                batch.write.format("noop").mode("append").save()
                return
            output = process_batch(tx, batch)
            tx.properties[self._progress] = {"query": query_id, "batch": batch_id}
        log.info(
            "%s committed micro-batch %d to %s", self.name, batch_id, self.store.path
        )
        if self.run.echo:
            output.show(MAX_DISPLAY_ROWS, truncate=False)
