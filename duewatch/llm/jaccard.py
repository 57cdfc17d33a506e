"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical shingle sets, using the minimum document id as the representative.
2. Apply a prefix filter: two similar sets must share one of their rarest shingles. The minimum id with a given prefix
   shingle (its `leader`) is the blocking key, so unrelated documents are rarely compared.
3. Split each block into bands of similar set size, and each band into tiles of bounded size.
4. Within each tile, use popcounts of bitmap signatures to compute an upper bound on every pair's overlap.
5. Join the text to the remaining candidates only, and verify them by intersecting their sorted shingle arrays.

No step introduces false negatives or emits pairs: each tile outputs one row per linked document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_128_digest

from duewatch.llm.batches import iter_text_chunks
from duewatch.llm.buckets import Batches, partition_into_buckets, map_buckets
from duewatch.llm.corpus import (
    broadcast,
    select_texts_with_id,
    stage_to_scratch,
    exclude_doc_ids,
)
from duewatch.llm.shingles import (
    bitmap,
    find_candidate_pairs,
    shingle_sets,
    verify_links,
)
from duewatch.operators.components import connected_components
from duewatch.operators.hot_keys import KEY_HASH, find_hot_keys, key_hash
from duewatch.operators.joins import skew_join
from duewatch.operators.latest import earliest_per_key
from duewatch.operators.sizing import ensure_parallelism
from duewatch.operators.unions import union_all

SIGNATURE_SCHEMA = "doc_id long, text_hash long, size long, digest binary, bitmap binary, prefix array<long>"
LINK_SCHEMA = "node long, neighbour long, links long"
TILE_KEYS = ("leader", "band", "row", "column")

CHUNK_BYTES = 2 << 20
COUNTER_BITS = 20
COUNTERS_PER_SLICE = 1 << 13
TILE_SHINGLES = 500_000
ROWS_PER_BATCH = 4096


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_docs: int = 400
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Two documents are linked if the Jaccard similarity of their `width`-word shingle sets, after ASCII lowercasing, is
    at least `percent` (inclusive). `component_id` is the minimum id in the connected component. A text with fewer than
    `width` words has one shingle; a null or blank text has no shingles and no links. Texts are never truncated.
    Rows with a null id are dropped, duplicate rows count once, other columns are ignored, and empty input returns an
    empty result. `tile_docs` limits the number of documents per tile side and does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be between 1 and 100 percent")
    texts = select_texts_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
    signatures = stage_to_scratch(
        _compute_signatures(ensure_parallelism(texts), width, percent), "signatures"
    )
    members = stage_to_scratch(
        _group_identical_sets(signatures.select("doc_id", "size", "digest").distinct()),
        "equal-sets",
    )
    is_duplicate = F.col("doc_id") != F.col("representative")
    duplicates = stage_to_scratch(
        members.where(is_duplicate).select("doc_id", "digest"), "copies"
    )
    deduplicated = skew_join(signatures, duplicates, ["doc_id", "digest"], "left_anti")

    tiles = _assign_tiles(
        _assign_candidate_blocks(deduplicated), signatures, percent, tile_docs
    )
    candidates = _partition_by_tile(tiles).mapInArrow(
        partial(_filter_candidates, percent, to_arrow_schema(tiles.schema)),
        tiles.schema,
    )
    candidate_texts = _with_texts(
        stage_to_scratch(candidates, "screened-tiles"),
        members.where(~is_duplicate),
        texts,
    )
    links = stage_to_scratch(
        _partition_by_tile(candidate_texts).mapInArrow(
            partial(_verify_candidates, width, percent), LINK_SCHEMA
        ),
        "links",
    )

    components = _assign_component_ids(links.drop("links")).join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    joined = skew_join(
        members,
        components.withColumnRenamed("node", "representative"),
        ["representative"],
        "left",
    )
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "representative").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row for the minimum id in each `jaccard_components` component. Rows with a null id are retained."""
    near_duplicates = jaccard_components(docs, width, percent).where(
        F.col("doc_id") != F.col("component_id")
    )
    canonical_docs = exclude_doc_ids(
        docs, stage_to_scratch(near_duplicates.select("doc_id"), "near-duplicates")
    )
    duplicate_ids = stage_to_scratch(
        docs.groupBy("doc_id").count().where(F.col("count") > 1).dropna(),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    duplicate_rows = skew_join(
        canonical_docs.select("doc_id", F.struct("*").alias("doc")),
        duplicate_ids,
        ["doc_id"],
        "left_semi",
    )
    return exclude_doc_ids(canonical_docs, duplicate_ids).union(
        earliest_per_key(duplicate_rows, ["doc_id"], [F.to_json("doc")]).select("doc.*")
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def _estimate_doc_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate shingle document frequencies with a fixed number of hashed counters. Used only to order prefixes."""
    schema = pa.schema({"count": pa.int64()})

    def count_shingles(batches: Batches) -> Batches:
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            np.add.at(
                counters,
                _counter_index(
                    np.concatenate(list(shingle_sets(chunk["text"], width)))
                ),
                1,
            )
        yield pa.record_batch(
            {
                "count": counters,
                "bucket": np.arange(len(counters)) // COUNTERS_PER_SLICE,
            }
        )

    def merge_counters(bucket: int, blocks: Batches) -> Batches:
        total = sum(
            block["count"].to_numpy().reshape(-1, COUNTERS_PER_SLICE).sum(axis=0)
            for block in blocks
        )
        yield pa.record_batch(
            {
                "bucket": [bucket],
                "counters": [np.minimum(total, 2**31 - 1).astype(np.int32)],
            }
        )

    partial_counts = partition_into_buckets(
        texts.select("text"),
        count_shingles,
        schema,
        (1 << COUNTER_BITS) // COUNTERS_PER_SLICE,
    )
    totals = stage_to_scratch(
        map_buckets(
            partial_counts, merge_counters, schema, "bucket long, counters array<int>"
        ),
        "shingle-counters",
    )
    return (
        totals.toArrow()
        .sort_by("bucket")["counters"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )


def _compute_signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    get_frequencies = broadcast(
        texts.sparkSession, _estimate_doc_frequencies(texts, width)
    )

    def select_prefix(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the k + 1 rarest shingles, where a similar set can be missing at most k. Ties are broken by hash."""
        sort_keys = frequencies[_counter_index(shingles)].astype(
            np.int64
        ) << 32 | np.arange(len(shingles))
        return shingles[
            np.sort(sort_keys)[: len(shingles) * (100 - percent) // 100 + 1]
            & 0xFFFFFFFF
        ].view(np.int64)

    def build_signatures(batches: Batches) -> Batches:
        frequencies = get_frequencies()
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = list(shingle_sets(chunk["text"], width))
            signature_columns = {
                "size": [len(shingles) for shingles in sets],
                "digest": [xxh3_128_digest(shingles) for shingles in sets],
                "bitmap": [bitmap(shingles) for shingles in sets],
                "prefix": pa.array(
                    [select_prefix(shingles, frequencies) for shingles in sets],
                    pa.list_(pa.int64()),
                ),
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    **signature_columns,
                }
            )

    return texts.mapInArrow(build_signatures, SIGNATURE_SCHEMA)


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Group identical shingle sets, adding each group's minimum id (`representative`) and row count (`copies`)."""
    by_digest = signatures.where(F.col("size") > 0).groupBy("digest")
    groups = by_digest.agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    joined = skew_join(signatures, groups.where(F.col("n") > 1), ["digest"], "left")
    representative = F.coalesce("least", "doc_id")
    group_size = F.coalesce("n", F.lit(1))
    return joined.select(
        *signatures.columns,
        representative.alias("representative"),
        group_size.alias("copies"),
    )


def _assign_candidate_blocks(signatures: DataFrame) -> DataFrame:
    """Map each document to the blocking key (`leader`) of every prefix shingle it shares with another document."""
    postings = signatures.select("doc_id", F.explode("prefix").alias("shingle"))
    hot_blocks = []
    # Hot shingles have too many documents for one task, so compute their leaders with an aggregate instead of a window.
    if (hot_keys := find_hot_keys(postings, ["shingle"])) is not None:
        is_hot = key_hash(["shingle"]) == F.col(KEY_HASH)
        hot_postings, postings = (
            postings.join(F.broadcast(hot_keys), is_hot, how)
            for how in ("left_semi", "left_anti")
        )
        leaders = hot_postings.groupBy("shingle").agg(F.min("doc_id").alias("leader"))
        hot_blocks.append(hot_postings.join(F.broadcast(leaders), "shingle"))
    window = Window.partitionBy("shingle")
    id_bounds = postings.withColumns(
        {"leader": F.min("doc_id").over(window), "last": F.max("doc_id").over(window)}
    )
    shared_postings = union_all(
        id_bounds.where(F.col("leader") < F.col("last")), *hot_blocks
    )
    return stage_to_scratch(
        shared_postings.select("leader", "doc_id").distinct(), "blocks"
    )


def _assign_tiles(
    blocks: DataFrame, signatures: DataFrame, percent: int, tile_docs: int
) -> DataFrame:
    """Assign documents to tiles so that each size-compatible pair in a block is compared in exactly one tile.

    Compatible sizes fall in the same or adjacent bands, so each document is assigned to its own band (`home`) and
    replicated to the band below. Each band is hash-partitioned into chunks, and a tile is a pair of chunks.
    """
    size_band = F.floor(F.log("size") / math.log(100.1 / percent))
    bitmaps = (
        signatures.where(F.col("size") > 0)
        .select("doc_id", "text_hash", "size", "bitmap")
        .distinct()
    )
    members = stage_to_scratch(
        blocks.join(bitmaps, "doc_id").withColumn("band", size_band), "block-members"
    )
    replicas = members.withColumns({"band": F.col("band") - 1, "home": F.lit(False)})
    banded = members.withColumn("home", F.lit(True)).union(replicas)

    n_chunks = F.greatest(
        F.ceil(F.count("*") / tile_docs),
        F.least(F.ceil(F.sum("size") / TILE_SHINGLES), F.count("*")),
    )
    has_pairs = F.bool_or("home") & (F.count("*") > 1)
    bands = (
        banded.groupBy("leader", "band")
        .agg(F.when(has_pairs, n_chunks).alias("chunks"))
        .dropna()
    )
    chunked = skew_join(banded, stage_to_scratch(bands, "bands"), ["leader", "band"])
    chunked = chunked.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks"))
    chunk_pairs = chunked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    tile_coordinates = {
        "row": F.least("chunk", "other"),
        "column": F.greatest("chunk", "other"),
    }
    return chunk_pairs.withColumns(tile_coordinates).drop("chunks", "other")


def _with_texts(
    tiles: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add each tile member's `text`, its number of `copies`, and the `earlier_leaders` of its other blocks."""
    join_keys = ["doc_id", "text_hash"]
    leaders = tiles.groupBy(*join_keys).agg(F.collect_set("leader").alias("leaders"))
    candidates = stage_to_scratch(
        leaders.join(representatives.select("doc_id", "copies"), "doc_id"),
        "wanted-texts",
    )
    candidate_texts = skew_join(
        texts.withColumn("text", F.col("text").cast("binary")), candidates, join_keys
    )
    earlier_leaders = F.filter("leaders", lambda leader: leader < F.col("leader"))
    return (
        tiles.join(candidate_texts, join_keys)
        .withColumn("earlier_leaders", earlier_leaders)
        .drop("leaders")
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "doc_id")


def _iter_tiles(batches: Batches) -> Iterator[list[dict]]:
    slices = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, batch.num_rows, 256)
    )
    for _, members in groupby(
        (row for rows in slices for row in rows.to_pylist()), itemgetter(*TILE_KEYS)
    ):
        yield list({member["doc_id"]: member for member in members}.values())


def _filter_candidates(percent: int, schema: pa.Schema, batches: Batches) -> Batches:
    def select_candidates(tile: list[dict]) -> list[dict]:
        pairs = find_candidate_pairs(tile, percent)
        return [
            tile[index]
            for index in np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
        ]

    for rows in batched(
        (member for tile in _iter_tiles(batches) for member in select_candidates(tile)),
        ROWS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _verify_candidates(width: int, percent: int, batches: Batches) -> Batches:
    links = (
        link
        for tile in _iter_tiles(batches)
        for link in verify_links(tile, width, percent)
    )
    for rows in batched(links, ROWS_PER_BATCH):
        yield pa.record_batch(list(np.array(rows).T), ["node", "neighbour", "links"])


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    """Label each linked `node` with the minimum node id in its connected component as `component_id`."""
    labels = stage_to_scratch(connected_components(edges), "components")
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return skew_join(labels, component_ids, ["component"]).drop("component")
