"""Shuffle large numbers of small records into numbered buckets as compressed columnar blocks.

One Spark row per n-gram or suffix would be several times larger than the text. Instead, each task groups its
records by bucket and emits one row per bucket for Spark to shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import find_run_starts, stable_argsort
from duewatch.llm.corpus import get_shuffle_partitions
from duewatch.llm.packing import pack, unpack

BLOCK_SCHEMA = "bucket long, block array<binary>"
FAN_OUT_CONF = "spark.duewatch.fanOut"
DEFAULT_FAN_OUT = 512
BUFFER_BYTES = 24 << 20

Batches = Iterable[pa.RecordBatch]


def partition_into_buckets(
    source_df: DataFrame,
    produce: Callable[[Batches], Batches],
    schema: pa.Schema,
    num_buckets: int,
) -> DataFrame:
    """Apply `produce` to `source_df` and pack its output (`schema` columns, then `bucket`) into `BLOCK_SCHEMA` rows.

    `FAN_OUT_CONF` caps the number of buckets a task writes to, so blocks don't shrink to single records. Higher
    bucket counts take additional shuffle rounds, each of which narrows a block's target bucket range.
    """
    fan_out = int(source_df.sparkSession.conf.get(FAN_OUT_CONF, str(DEFAULT_FAN_OUT)))
    span = 1
    while span * fan_out < num_buckets:
        span *= fan_out

    def unpack_blocks(batches: Batches) -> Batches:
        return (
            unpack(row["block"], schema.append(pa.field("bucket", pa.int64())))
            for row in iter_rows(batches)
        )

    blocks_df = source_df.mapInArrow(partial(_pack_blocks, produce, span), BLOCK_SCHEMA)
    while span > 1:
        salted_df = blocks_df.withColumn(
            "lane", F.spark_partition_id() % span
        ).repartition("bucket", "lane")
        span //= fan_out
        blocks_df = salted_df.sortWithinPartitions("bucket").mapInArrow(
            partial(_pack_blocks, unpack_blocks, span), BLOCK_SCHEMA
        )
    return blocks_df


def map_buckets(
    blocks_df: DataFrame,
    func: Callable[[int, Batches], Batches],
    schema: pa.Schema,
    output_schema: str,
) -> DataFrame:
    """Call `func` once per bucket with the bucket id and an iterator of its record batches."""

    def process_partition(batches: Batches) -> Batches:
        for bucket, rows in groupby(iter_rows(batches), lambda row: row["bucket"]):
            yield from func(bucket, (unpack(row["block"], schema) for row in rows))

    return (
        repartition_round_robin(blocks_df, F.col("bucket"))
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, output_schema)
    )


def repartition_round_robin(df: DataFrame, key: Column) -> DataFrame:
    """Assign consecutive integer keys to consecutive partitions. Hash partitioning so few keys would cause skew."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(num_partitions, (key % num_partitions).cast("int"))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over rows as dictionaries, copying one at a time because the rows are large."""
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _pack_blocks(
    produce: Callable[[Batches], Batches], span: int, batches: Batches
) -> Batches:
    for records in coalesce_batches(produce(batches)):
        targets = records["bucket"].to_numpy() // span
        order = stable_argsort(targets)
        sorted_records = (records if span > 1 else records.drop_columns("bucket")).take(
            order
        )
        targets = targets[order]
        starts = find_run_starts(targets)
        yield pa.record_batch(
            {
                "bucket": targets[starts],
                "block": pa.array(pack(sorted_records, starts), pa.list_(pa.binary())),
            }
        )
        # Arrow's memory pool would otherwise retain the freed buffers on top of NumPy's next allocations.
        del records, sorted_records, targets, order
        pa.default_memory_pool().release_unused()


def coalesce_batches(batches: Batches, target_bytes: int = BUFFER_BYTES) -> Batches:
    """Coalesce small batches, flushing when another batch the size of the last would exceed `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes + batch.nbytes > target_bytes:
            del batch
            yield flush_batches(buffer)
            buffered_bytes = 0
    if buffer:
        yield flush_batches(buffer)


def flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear the buffer to avoid keeping two copies in memory."""
    combined = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
    buffer.clear()
    return combined
