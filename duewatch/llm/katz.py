"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

The probability of an observed n-gram is its discounted count divided by its context's count. An unseen n-gram backs
off to a shorter context, weighted so that the context's probabilities sum to exactly one. No n-grams are pruned.
A model is stored as a directory of tables:

- `tokens`: the vocabulary with its counts.
- `ngrams`, `weights`: all higher-order counts and their backoff weights, one row per shard.
- `contexts`: backoff weights that require aggregating across shards or over the vocabulary tail.
- `denominators`: for each shard, the totals of its contexts that span multiple shards.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    combine_hashes,
    concat_ranges,
    find_run_starts,
    stable_argsort,
    iter_text_chunks,
)
from duewatch.llm.buckets import (
    Batches,
    coalesce_batches,
    partition_into_buckets,
    flush_batches,
    map_buckets,
    repartition_round_robin,
    iter_rows,
)
from duewatch.llm.corpus import (
    broadcast,
    select_texts_with_id,
    write_and_reload,
    get_shuffle_partitions,
    stage_to_scratch,
)
from duewatch.llm.ngram_shard import (
    MAX_DISCOUNTED_COUNT,
    Evaluator,
    ModelLayout,
    Shard,
    good_turing_discounts,
)
from duewatch.llm.packing import pack_numbers, unpack, unpack_numbers
from duewatch.llm.vocabulary import (
    CHUNK_BYTES,
    END,
    HEAD_WORDS,
    VocabularyHead,
    count_tokens,
)
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism
from duewatch.operators.unions import union_all
from duewatch.sources.folders import Folder

NGRAMS_SCHEMA = (
    "bucket long, n_tokens long, trie array<binary>, count_of_counts array<long>"
)
WEIGHTS_SCHEMA = """bucket long, weights array<binary>, rare array<struct<key long, token long>>,
    sums array<struct<key long, parent long, is_split boolean, total double, freed double, lower double>>"""
# One term of a document's score: a factor to look up by key or, if the key is 0, a cost scaled by `COST_SCALE`.
TERM_SCHEMA = pa.schema({"doc_id": pa.int64(), "key": pa.int64(), "cost": pa.int64()})
COST_SCALE = 2.0**32
PIECE_BYTES = 4 << 20
METADATA_FILE = "model.json"


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model."""

    spark: SparkSession
    path: str
    layout: ModelLayout

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        metadata = json.loads(Folder(spark, path).read_text(METADATA_FILE))
        head = VocabularyHead.of(
            spark.read.parquet(f"{path}/tokens"), metadata.pop("head_words")
        )
        return cls(
            spark,
            path,
            ModelLayout(
                **metadata | {"head": head, "given_up": np.array(metadata["given_up"])}
            ),
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def fit_katz(
    docs: DataFrame,
    path: str,
    order: int = 3,
    shard_tokens: int = 320_000,
    head_words: int = HEAD_WORDS,
) -> KatzModel:
    """Fit a model on the full text of every document and save it to the new directory `path`.

    A null text is treated as empty and contributes only an end token. Rows with a null id are dropped, duplicate rows
    are all counted, and other columns are ignored. With empty input, every token is unknown and has probability one.
    `shard_tokens` and `head_words` limit memory use per task and do not affect the probabilities.
    """
    if order < 2:
        raise ValueError("Backing off needs an order of 2 or more")
    spark = docs.sparkSession
    tokens = write_and_reload(count_tokens(docs), f"{path}/tokens")
    head = VocabularyHead.of(tokens, head_words)
    n_shards = max(
        math.ceil(head.n_tokens / shard_tokens), spark.sparkContext.defaultParallelism
    )
    layout = ModelLayout(order, n_shards, math.ceil(shard_tokens / 2), head)

    schema = _ngram_schema(order, "count")
    blocks = partition_into_buckets(
        ensure_parallelism(select_texts_with_id(docs)),
        partial(_count_ngrams, broadcast(spark, layout)),
        schema,
        n_shards,
    )
    ngrams = write_and_reload(
        map_buckets(blocks, _count_shard, schema, NGRAMS_SCHEMA), f"{path}/ngrams"
    )
    totals = dict(
        ngrams.select(F.posexplode("count_of_counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    n_bins = MAX_DISCOUNTED_COUNT + 2
    higher_order_counts = [
        {count: totals.get(level * n_bins + count, 0) for count in range(n_bins)}
        for level in range(order - 1)
    ]
    layout = replace(
        layout,
        given_up=np.array(
            [
                good_turing_discounts(counts)
                for counts in (head.count_of_counts, *higher_order_counts)
            ]
        ),
    )

    compute_weights = partial(_compute_shard_weights, broadcast(spark, layout))
    weights = write_and_reload(
        ngrams.select("bucket", "trie").mapInArrow(compute_weights, WEIGHTS_SCHEMA),
        f"{path}/weights",
    )
    _save_shared_contexts(weights, tokens, layout, path)
    metadata = {
        "order": order,
        "shards": n_shards,
        "lane_tokens": layout.lane_tokens,
        "head_words": head_words,
    }
    Folder(spark, path).publish_text(
        METADATA_FILE, json.dumps(metadata | {"given_up": layout.given_up.tolist()})
    )
    return KatzModel(spark, path, layout)


def katz_scores(docs: DataFrame, model: KatzModel, passes: int = 3) -> DataFrame:
    """Return the log10 probability of the full text as `score` for each `doc_id`.

    All out-of-vocabulary tokens are treated as one unknown token. A null text is scored as empty. Rows with a null id
    are dropped, scores for the same id are summed, other columns are ignored, and empty input returns an empty result.
    The shards are processed over `passes` scans of the documents, which reduces scratch space by the same factor.
    """
    layout = model.layout
    texts = ensure_parallelism(select_texts_with_id(docs))
    get_layout = broadcast(model.spark, layout)
    schema = _ngram_schema(layout.order, "doc_id")
    # A shard with a very frequent n-gram receives far more queries than others, so replicate it across tasks.
    n_replicas = F.floor(F.col("n_tokens") / (4 * layout.lane_tokens)) + 1
    hot_shards = stage_to_scratch(
        model.table("ngrams")
        .select("bucket", n_replicas.alias("copies"))
        .where("copies > 1"),
        "crowded",
    )

    def with_replica_count(df: DataFrame) -> DataFrame:
        return skew_join(df, hot_shards, ["bucket"], "left").fillna({"copies": 1})

    shard_replicas = with_replica_count(
        union_all(
            model.table("ngrams").select("bucket", "trie"),
            model.table("weights").select("bucket", "weights"),
            model.table("denominators").select(
                "bucket", "split.key", "split.denominator"
            ),
        )
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))

    def run_pass(number: int) -> DataFrame:
        queries = with_replica_count(
            partition_into_buckets(
                texts,
                partial(_build_ngram_queries, get_layout, number, passes),
                schema,
                layout.shards,
            )
        )
        queries = queries.withColumn("copy", F.spark_partition_id() % F.col("copies"))
        rows = union_all(
            shard_replicas.where(F.col("bucket") % passes == number), queries
        )
        by_shard = repartition_round_robin(
            rows, F.floor(F.col("bucket") / passes) + F.col("copy")
        )
        model_first = by_shard.sortWithinPartitions(
            "bucket", "copy", F.isnotnull("block")
        )
        buckets = get_shuffle_partitions(model.spark)
        by_document = partition_into_buckets(
            model_first,
            partial(_score_shards, get_layout, buckets),
            TERM_SCHEMA,
            buckets,
        )
        return stage_to_scratch(
            map_buckets(
                by_document, _sum_costs, TERM_SCHEMA, "doc_id long, key long, cost long"
            ),
            "katz-terms",
        )

    terms = union_all(*map(run_pass, range(passes)))
    unknown_mass, total_mass = layout.unigram_masses()
    unigrams = _discount_unigrams(model.table("tokens"), layout).select(
        "token", F.log10(F.col("lower") / total_mass)
    )
    factors = model.table("contexts").select("key", "weight").union(unigrams)
    lookup_terms = skew_join(terms.where("key <> 0"), factors, ["key"], "left")
    factor = F.coalesce(
        "weight",
        F.when(F.col("key") < 0, math.log10(unknown_mass / total_mass)),
        F.lit(0.0),
    )
    direct_scores = terms.where("key = 0").select(
        "doc_id", (-F.col("cost") / COST_SCALE).alias("score")
    )
    return (
        direct_scores.union(lookup_terms.select("doc_id", factor))
        .groupBy("doc_id")
        .agg(F.sum("score").alias("score"))
    )


def _discount_unigrams(tokens: DataFrame, layout: ModelLayout) -> DataFrame:
    discount = F.get(
        F.lit(layout.given_up[0].tolist()),
        F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int"),
    )
    return tokens.select("token", (F.col("count") - discount).alias("lower"))


def _save_shared_contexts(
    weights: DataFrame, tokens: DataFrame, layout: ModelLayout, path: str
) -> None:
    """Aggregate the shards' partial context sums and save their backoff weights, computed as in `Shard.weights`."""
    partial_sums = weights.select("bucket", F.inline("sums"))
    rare_token_counts = skew_join(
        weights.select(F.inline("rare")), _discount_unigrams(tokens, layout), ["token"]
    )
    sums = (
        union_all(partial_sums, rare_token_counts)
        .groupBy("key")
        .agg(
            F.max("parent").alias("parent"),
            (F.sum("total") + (F.sum("freed") == 0).cast("int")).alias("denominator"),
            F.coalesce(F.nullifzero(F.sum("freed")), F.lit(1.0)).alias("left"),
            F.sum("lower").alias("lower"),
        )
    )
    sums = stage_to_scratch(sums, "context-sums")
    parent_keys = stage_to_scratch(
        sums.select(F.col("parent").alias("key")).distinct(), "parent-keys"
    )
    parents = skew_join(sums, parent_keys, ["key"]).select(
        F.col("key").alias("parent"), F.col("denominator").alias("below")
    )
    parent_denominator = F.coalesce("below", F.lit(float(layout.unigram_masses()[1])))
    weight = F.log10(
        F.col("left") / F.col("denominator") / (1 - F.col("lower") / parent_denominator)
    )
    weighted = skew_join(
        sums, stage_to_scratch(parents, "parents"), ["parent"], "left"
    ).withColumn("weight", weight)
    contexts = write_and_reload(
        weighted.select("key", "denominator", "weight"), f"{path}/contexts"
    )

    split_contexts = skew_join(
        partial_sums.where("is_split").select("bucket", "key"), contexts, ["key"]
    )
    by_shard = split_contexts.groupBy("bucket").agg(
        F.collect_list(F.struct("key", "denominator")).alias("split")
    )
    write_and_reload(by_shard, f"{path}/denominators")


def _ngram_schema(order: int, payload_column: str) -> pa.Schema:
    return pa.schema(
        [
            (name, pa.int64())
            for name in (*[f"back{n}" for n in range(order)], payload_column)
        ]
    )


def _extract_ngrams(
    texts: pa.Array, layout: ModelLayout
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token, as columns in reverse token order, and each text's token count."""
    token_ids, lengths = layout.head.encode(texts)
    starts = np.cumsum(lengths) - lengths
    columns = [token_ids]
    for lag in range(1, layout.order):
        columns.append(np.roll(token_ids, lag))
        columns[-1][concat_ranges(starts, np.minimum(lengths, lag))] = END
    return columns, lengths


def _sum_ngram_counts(
    columns: list[np.ndarray], counts: np.ndarray
) -> list[np.ndarray]:
    """Merge duplicate n-grams and return their columns, then their summed counts, clustered by previous token."""
    sort_order = stable_argsort(
        (columns[1] & 0xFFFF) << 24
        | (combine_hashes(columns) >> np.uint64(40)).view(np.int64)
    )
    columns = [column[sort_order] for column in columns]
    run_starts = find_run_starts(*columns)
    return [
        *[column[run_starts] for column in columns],
        np.add.reduceat(counts[sort_order], run_starts),
    ]


def _count_ngrams(shared: Callable[[], ModelLayout], batches: Batches) -> Batches:
    layout = shared()
    names = [*_ngram_schema(layout.order, "count").names, "bucket"]
    chunks = (
        _extract_ngrams(chunk["text"], layout)[0]
        for chunk in iter_text_chunks(batches, CHUNK_BYTES)
    )
    for ngrams in coalesce_batches(
        (pa.record_batch(columns, names[: layout.order]) for columns in chunks),
        3 * PIECE_BYTES,
    ):
        columns = _sum_ngram_counts(
            [column.to_numpy() for column in ngrams], np.ones(len(ngrams), np.int64)
        )
        yield pa.record_batch([*columns, layout.shard_of(*columns[:2])], names)


def _build_ngram_queries(
    shared: Callable[[], ModelLayout], number: int, passes: int, batches: Batches
) -> Batches:
    layout = shared()
    names = [*_ngram_schema(layout.order, "doc_id").names, "bucket"]
    is_active_shard = np.arange(layout.shards) % passes == number

    def extract_queries(chunk: pa.RecordBatch) -> pa.RecordBatch:
        columns, lengths = _extract_ngrams(chunk["text"], layout)
        shard_ids = layout.shard_of(*columns[:2])
        row_indices = np.flatnonzero(is_active_shard[shard_ids])
        columns += [np.repeat(chunk["doc_id"].to_numpy(), lengths), shard_ids]
        return pa.record_batch([column[row_indices] for column in columns], names)

    for queries in coalesce_batches(
        map(extract_queries, iter_text_chunks(batches, CHUNK_BYTES)), 3 * PIECE_BYTES
    ):
        # Cluster n-grams by previous token to improve compression.
        yield queries.take(stable_argsort(queries["back1"].to_numpy() & 0xFFFF))


def _count_shard(bucket: int, blocks: Batches) -> Batches:
    """Aggregate a shard's n-gram counts incrementally, so memory use scales with the number of distinct n-grams."""
    buffer, merged_size = [], 1 << 19
    for batch in coalesce_batches(blocks, PIECE_BYTES):
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * merged_size:
            *columns, counts = (column.to_numpy() for column in flush_batches(buffer))
            buffer.append(
                pa.record_batch(_sum_ngram_counts(columns, counts), schema=batch.schema)
            )
            merged_size = max(merged_size, len(buffer[0]))
    *columns, counts = (column.to_numpy() for column in flush_batches(buffer))
    shard = Shard.of(columns, counts)
    count_of_counts = [
        np.count_nonzero(level.counts == count)
        for level in shard.levels
        for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    row = {
        "bucket": bucket,
        "n_tokens": counts.sum(),
        "trie": shard.packed(),
        "count_of_counts": count_of_counts,
    }
    yield pa.RecordBatch.from_pylist([row])


def _compute_shard_weights(
    shared: Callable[[], ModelLayout], batches: Batches
) -> Batches:
    layout = shared()
    for row in iter_rows(batches):
        shard = Shard.unpacked(row["trie"])
        packed_weights = []
        partial_sums = []
        for sums, weights in shard.weights(layout):
            codes, values = pd.factorize(weights, use_na_sentinel=False)
            packed_weights += [pack_numbers(codes), pack_numbers(values)]
            partial_sums.append(pa.record_batch(vars(sums)).filter(np.isnan(weights)))
        rare_bigrams = pa.record_batch(list(shard.rare_bigrams()), ["key", "token"])
        nested_columns = {
            "rare": _to_single_list_array(rare_bigrams),
            "sums": _to_single_list_array(pa.concat_batches(partial_sums)),
        }
        yield pa.record_batch(
            {"bucket": [row["bucket"]], "weights": [packed_weights], **nested_columns}
        )


def _to_single_list_array(batch: pa.RecordBatch) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())


def _load_evaluator(layout: ModelLayout, shard_data: dict[str, list]) -> Evaluator:
    """Build an evaluator from a shard's columns in all model tables. `shard_data` is empty if it has no n-grams."""
    if "trie" in shard_data:
        shard = Shard.unpacked(shard_data["trie"])
        arrays = map(unpack_numbers, shard_data["weights"])
        weights = [
            values.view(np.float64)[codes] for codes, values in batched(arrays, 2)
        ]
    else:
        empty = np.empty(0, np.int64)
        shard = Shard.of([empty] * layout.order, empty)
        weights = [empty] * layout.order
    return Evaluator(
        shard,
        weights,
        pd.Series(shard_data.get("denominator"), shard_data.get("key"), float),
        layout,
    )


def _score_shards(
    shared: Callable[[], ModelLayout], buckets: int, batches: Batches
) -> Batches:
    """Score n-gram queries and yield `TERM_SCHEMA` records. Each shard's model rows must precede its query blocks."""
    layout = shared()
    schema = _ngram_schema(layout.order, "doc_id")
    for _, rows in groupby(iter_rows(batches), itemgetter("bucket", "copy")):
        shard_data = {}
        for is_query, group in groupby(rows, lambda row: row["block"] is not None):
            if is_query:
                query_batches = coalesce_batches(
                    (unpack(row["block"], schema) for row in group), PIECE_BYTES
                )
                yield from map(
                    partial(
                        _compute_score_terms,
                        _load_evaluator(layout, shard_data),
                        buckets,
                    ),
                    query_batches,
                )
            else:
                shard_data = {
                    name: value
                    for row in group
                    for name, value in row.items()
                    if value is not None
                }


def _compute_score_terms(
    evaluator: Evaluator, buckets: int, asked: pa.RecordBatch
) -> pa.RecordBatch:
    *columns, doc_ids = (column.to_numpy() for column in asked)
    scores, lookup_rows, lookup_keys = evaluator.evaluate(columns)
    doc_indices, unique_doc_ids = pd.factorize(doc_ids)
    costs = np.rint(np.bincount(doc_indices, scores) * -COST_SCALE).astype(np.int64)
    term_doc_ids = np.append(unique_doc_ids, doc_ids[lookup_rows])
    bucket = (combine_hashes([term_doc_ids]) >> np.uint64(24)).view(np.int64) % buckets
    columns = [
        term_doc_ids,
        np.pad(lookup_keys, (len(costs), 0)),
        np.pad(costs, (0, len(lookup_keys))),
        bucket,
    ]
    return pa.record_batch(columns, [*TERM_SCHEMA.names, "bucket"])


def _sum_costs(_: int, blocks: Batches) -> Batches:
    for terms in coalesce_batches(blocks):
        is_cost = pc.equal(terms["key"], 0)
        costs = pa.table(terms.filter(is_cost)).group_by(
            ["doc_id", "key"], use_threads=False
        )
        yield from costs.aggregate([("cost", "sum")]).rename_columns(
            TERM_SCHEMA.names
        ).to_batches()
        yield terms.filter(pc.invert(is_cost))
