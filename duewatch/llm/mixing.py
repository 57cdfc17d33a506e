"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

The mix is a sequence of slots, each holding one block of documents from one source. Block `i` of a source with share
`w` is released at slot `floor(i / w)` and due before slot `ceil((i + 1) / w)`. Each slot is assigned to the released
block with the earliest deadline. No deadline is ever missed, so after any number of slots each source is less than
one block away from its target share.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is computed
sequentially. Each document's slot is then derived arithmetically, which avoids a global sort.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.evaluation import with_value
from duewatch.llm.corpus import get_shuffle_partitions, stage_to_scratch

# Key for the weight shared by all unlisted and null sources.
OTHER_SOURCES = None

# These limit the data sent to every task: one row per slot in the period and one offset per salt bucket.
MAX_PERIOD = 10_000
NUM_SALT_BUCKETS = 65_536

Weights = Mapping[str | None, int]


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, period: int = 1000
) -> dict[str | None, int]:
    """Return weights proportional to each source's row count raised to `exponent`, summing to roughly `period`.

    An exponent of 1 preserves the original distribution, and 0 weights all sources equally. Sources with less than
    `1 / period` of the rows are grouped under `OTHER_SOURCES`, so the driver collects at most `period + 1` weights.
    """
    source_counts = stage_to_scratch(docs.groupBy("source").count(), "source-sizes")
    total_rows = source_counts.agg(F.sum("count")).first()[0] or 0
    group_key = F.when(F.col("count") * period >= total_rows, F.col("source"))
    tempered = {
        source: count**exponent
        for source, count in source_counts.groupBy(group_key).sum("count").collect()
    }
    return {
        source: max(1, round(period * size / sum(tempered.values())))
        for source, size in tempered.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 8,
    length: int | None = None,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mix of `length` rows (default: the number of rows that have a weight).

    Adds or overwrites the zero-based columns `epoch`, `block`, `release`, `deadline`, `slot` and `position`, and the
    `in_mix` flag. `release`, `deadline` and `slot` refer to the row's block. To read the mix, filter on `in_mix` and
    order by `position`.

    Each source is ordered by a hash of `seed` and `doc_id`. A source with too few documents is oversampled for as many
    epochs as its share requires. If `max_epochs` is set, its positions past that limit are left empty. Surplus rows
    from a source with too many documents are placed beyond `length`, with `in_mix` false. Unlisted and null sources
    share the `OTHER_SOURCES` weight, or get null positions if there is none. Deadline ties are broken by source sort
    order. Duplicate rows and rows with null IDs get their own positions, the text is never read, and empty input
    produces an empty result.
    """
    if min(weights.values(), default=1) < 1 or sum(weights.values()) > MAX_PERIOD:
        raise ValueError(
            f"Weights must be positive whole numbers that add up to at most {MAX_PERIOD}"
        )
    sources = sorted(weights, key=lambda source: (source is OTHER_SOURCES, source))
    shares = [weights[source] for source in sources] or [1]
    period = sum(shares)
    ranked_df, n_rows = _rank_within_streams(
        docs, _stream_index(sources), len(sources), seed
    )
    length = n_rows if length is None else length

    share = _literal_array_get(shares, F.col("stream"))
    quota = (
        _ceil_div(F.lit(length).cast("long") * share, period * block_rows) * block_rows
        + block_rows
    )
    epochs = F.greatest(
        F.least(_ceil_div(quota - F.col("rank"), F.col("size")), F.lit(max_epochs)),
        F.lit(1),
    )
    exploded_df = ranked_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.nvl2("stream", epochs - 1, F.lit(0))))
    )
    index = F.col("epoch") * F.col("size") + F.col("rank")
    block = _div(index, block_rows)
    scheduled_df = exploded_df.withColumn("turn", block % share).join(
        F.broadcast(schedule_period(docs.sparkSession, shares)),
        ["stream", "turn"],
        "left",
    )

    slot = _div(block, share) * period + F.col("slot")
    position = slot * block_rows + index % block_rows
    new_columns = {
        "epoch": F.col("epoch"),
        "block": block,
        "release": _release_time(block, share, period),
        "deadline": _deadline(block, share, period),
        "slot": slot,
        "position": position,
        "in_mix": F.coalesce(position < length, F.lit(False)),
    }
    passthrough_columns = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return scheduled_df.select(
        *passthrough_columns,
        *[value.alias(name) for name, value in new_columns.items()],
    )


def schedule_period(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Build one period of the earliest-deadline-first schedule: the `slot` for block `turn` of each `stream`."""
    period = sum(shares)

    def build_candidate(block: Column, stream: Column) -> Column:
        share = _literal_array_get(shares, stream)
        deadline = _deadline(block, share, period)
        release = _release_time(block, share, period)
        return F.struct(
            deadline.alias("deadline"), stream.alias("stream"), release.alias("release")
        )

    def assign_slot(state: Column, slot: Column) -> Column:
        released = F.filter(
            F.transform(state["served"], build_candidate),
            lambda block: block["release"] <= slot,
        )
        return with_value(
            F.array_min(released)["stream"],
            lambda selected: update_state(state, selected),
        )

    def update_state(state: Column, selected: Column) -> Column:
        block_counts = F.transform(
            state["served"],
            lambda count, stream: count + (stream == selected).cast("int"),
        )
        return F.struct(
            block_counts.alias("served"),
            F.concat(state["order"], F.array(selected)).alias("order"),
        )

    initial_state = F.struct(
        F.lit([0] * len(shares)).alias("served"),
        F.array().cast("array<int>").alias("order"),
    )
    stream_order = F.aggregate(
        F.sequence(F.lit(0), F.lit(period - 1)), initial_state, assign_slot
    )["order"]
    slots_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(stream_order).alias("slot", "stream")
    )
    return slots_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("stream").orderBy("slot")) - 1
    )


def _stream_index(sources: Sequence[str | None]) -> Column:
    """Return the index in `sources` of the weight that applies to each row, or null if none applies."""
    names = F.lit([source for source in sources if source is not OTHER_SOURCES]).cast(
        "array<string>"
    )
    fallback = sources.index(OTHER_SOURCES) if OTHER_SOURCES in sources else None
    return F.coalesce(
        F.nullif(F.array_position(names, F.col("source")), F.lit(0)) - 1,
        F.lit(fallback),
    ).cast("int")


def _rank_within_streams(
    docs: DataFrame, stream: Column, n_streams: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each row as a `doc` struct with its `stream`, stream `size` and `rank`, plus the number of ranked rows.

    Each stream is salted into a number of buckets (`lane`) proportional to its size. Buckets are ranked independently
    and offset by the row count of the stream's preceding buckets, so a large source is never ranked in a single task.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    df = docs.select(
        F.struct("*").alias("doc"), stream.alias("stream"), doc_hash.alias("lot")
    )
    sizes = dict(df.groupBy("stream").count().collect())
    rows_per_bucket = (
        sum(sizes.values())
        / min(NUM_SALT_BUCKETS, 16 * get_shuffle_partitions(docs.sparkSession))
        or 1
    )
    sizes = [sizes.get(index, 0) for index in (*range(n_streams), None)]
    n_buckets = [math.ceil(size / rows_per_bucket) for size in sizes]
    bounds = list(accumulate(n_buckets, initial=0))
    index = F.coalesce("stream", F.lit(n_streams))
    df = df.withColumn(
        "lane",
        _literal_array_get(bounds, index)
        + F.pmod("lot", _literal_array_get(n_buckets, index)),
    )

    counts = dict(df.groupBy("lane").count().collect())
    offsets = []
    for start, stop in pairwise(bounds[:-1]):
        offsets += list(
            accumulate(
                (counts.get(bucket, 0) for bucket in range(start, stop)), initial=0
            )
        )[:-1]
    rank = (
        _literal_array_get(offsets, F.col("lane"))
        + F.row_number().over(Window.partitionBy("lane").orderBy("lot"))
        - 1
    )
    return df.withColumns(
        {"size": _literal_array_get(sizes, index), "rank": rank}
    ), sum(sizes[:-1])


def _literal_array_get(values: Sequence[int], index: Column) -> Column:
    """Return the element of a literal array at `index`, or null if out of bounds."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(values))), "array<long>"), index.cast("int")
    )


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _div(block * period, share)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _ceil_div((block + 1) * period, share)


def _div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value.cast("long"), F.lit(divisor).cast("long"))


def _ceil_div(value: Column, divisor: Column | int) -> Column:
    return _div(value + divisor - 1, divisor)
