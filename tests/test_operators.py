"""Test the skew-safe operators against native windows, native joins and brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duewatch.operators import hot_keys
from duewatch.operators.components import connected_components
from duewatch.operators.hot_keys import (
    SLICE,
    SLICE_ROWS_SETTING,
    find_cuts,
    find_hot_keys,
)
from duewatch.operators.joins import SALT_COLUMN, asof_join, add_salt, skew_join
from duewatch.operators.ranks import value_at_rank, with_ranks
from duewatch.operators.scan import (
    lead_struct,
    running_max,
    last_non_null,
    lag_struct,
    prefix_scan,
    total,
)
from duewatch.session import settings
from duewatch.sources.tables import from_rows
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def records():
    """Generate skewed rows: about a third have the key `hot`, a sixth a null key, and a third share one position."""
    choice = random.Random(3).choice
    return [
        (
            choice(["hot", "hot", None, *[f"k{choice(range(60))}"] * 3]),
            choice([50, 50, None, *[choice(range(100))] * 3]),
            row_id,
            choice([None, choice(range(-9, 10))]),
        )
        for row_id in range(900)
    ]


@pytest.fixture
def rows(spark, records):
    return from_rows(
        spark, records, "key string, position int, id int, value int"
    ).repartition(3)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_with_tied_positions_matches_window(rows, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("position")
    sparse_position = F.when(value > 7, F.col("position"))
    scanned_df = prefix_scan(
        rows,
        keys,
        ["position"],
        {
            "sum": total(value),
            "max": running_max(value),
            "last": last_non_null(sparse_position),
        },
    )
    native_aggs = {
        "sum": F.sum(value),
        "max": F.max(value),
        "last": F.last(sparse_position, ignorenulls=True),
    }
    assert_same_rows(
        scanned_df,
        rows.withColumns(
            {name: column.over(window) for name, column in native_aggs.items()}
        ),
    )


def test_scan_computes_lag_and_lead_across_slices_and_chains_steps(rows):
    window = Window.partitionBy("key").orderBy("position", "id")
    steps = {"before": lag_struct("value"), "after": lead_struct("value")}, {
        "sum": total(F.col("before.value"))
    }
    expected_df = rows.withColumns(
        {
            "before": F.lag(F.struct("value")).over(window),
            "after": F.lead(F.struct("value")).over(window),
        }
    ).withColumn("sum", F.sum("before.value").over(window))
    flat_cols = ["id", F.to_json("before"), F.to_json("after"), "sum"]
    assert_same_rows(
        prefix_scan(rows, ["key"], ["position", "id"], *steps).select(flat_cols),
        expected_df.select(flat_cols),
    )


@pytest.mark.parametrize(
    "most_slices, largest_slice", [(hot_keys.MAX_SLICES, 2500), (12, 15_000)]
)
def test_hot_key_is_split_evenly_within_slice_limit(
    spark, monkeypatch, most_slices, largest_slice
):
    monkeypatch.setattr(hot_keys, "MAX_SLICES", most_slices)
    df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * id AS at"
    )
    with settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        boundaries = find_cuts(df, ["key"], F.col("at"))
    assert boundaries.table.count() == 1 and boundaries.most_per_key <= most_slices
    assert (
        boundaries.assign(df)
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < largest_slice
    )


def test_scan_handles_over_ten_thousand_slices_per_key(spark):
    df = spark.range(0, 300_000, numPartitions=4).selectExpr("id % 10 = 0 AS key", "id")
    assert find_cuts(df, ["key"], F.col("id")).most_per_key > 10_000
    scanned_df = prefix_scan(
        df, ["key"], ["id"], {"rank": total(F.lit(1))}, {"before": lag_struct("rank")}
    )
    expected = F.expr("if(key, id div 10, id - id div 10 - 1)")
    assert (
        scanned_df.filter(F.coalesce("before.rank", F.lit(0)) == expected).count()
        == 300_000
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "'hot' AS key", "5 AS at", "least(id + 1, 1) AS one"
    )
    with settings(
        spark,
        {
            SLICE_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        scanned_df = prefix_scan(
            duplicates_df, ["key"], ["at"], {"sum": total(F.col("one"))}
        )
        partition_counts = Counter(
            collect_sorted_rows(scanned_df.select("sum", F.spark_partition_id()))
        )
        salt_counts = Counter(
            collect_sorted_rows(
                add_salt(duplicates_df, ["key"], find_hot_keys(duplicates_df, ["key"])),
                SALT_COLUMN,
            )
        )
    assert {running_sum for running_sum, _ in partition_counts} == {8000}
    assert max(partition_counts.values()) <= 3000 and max(salt_counts.values()) <= 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, rows, how):
    lookup_df = from_rows(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, tag int",
    )
    assert_same_rows(
        skew_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_skew_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="once per lane"):
        skew_join(rows, rows, ["key"], "full")


def test_asof_join_matches_brute_force(spark, rows, records):
    history = [
        (key, time) for key in ("hot", "k1", None) for time in (10, 50, 51, None)
    ]
    history_df = from_rows(spark, history, "key string, time int")
    joined_df = asof_join(
        rows,
        history_df,
        ["key"],
        F.col("position"),
        F.col("time"),
        {"found": F.col("time")},
    )

    def find_latest_match(key, position):
        candidates = [
            time
            for history_key, time in history
            if None not in (key, position, time) and history_key == key
        ]
        return max((time for time in candidates if time <= position), default=None)

    assert collect_sorted_rows(joined_df, "id", "found") == [
        (row_id, find_latest_match(key, position))
        for key, position, row_id, _ in records
    ]


@pytest.mark.parametrize("guiding", ["true", "position > 70", "false"])
def test_asof_join_breaks_ties_by_highest_rank_regardless_of_sampling_inputs(
    spark, rows, records, guiding
):
    versions = [(10, 2), (50, 0), (50, 1), (50, 1), (51, 0), (None, 3)]
    history = [(key, *version) for key in ("hot", "k1", None) for version in versions]
    history_df = from_rows(spark, history, "key string, time int, version int")
    values = {"found": F.col("time") * 10 + F.col("version")}
    sampling_dfs = (rows.filter(guiding), history_df)
    joined_df = asof_join(
        rows,
        history_df,
        ["key"],
        F.col("position"),
        F.col("time"),
        values,
        rank="version",
        guides=sampling_dfs,
    )

    def find_latest_match(key, position):
        candidates = [
            (time, rank)
            for history_key, time, rank in history
            if None not in (key, position, time) and history_key == key
        ]
        return max(
            (time * 10 + rank for time, rank in candidates if time <= position),
            default=None,
        )

    assert collect_sorted_rows(joined_df, "id", "found") == [
        (row_id, find_latest_match(key, position))
        for key, position, row_id, _ in records
    ]


def test_ranks_are_exact(rows, records):
    ranked_df = with_ranks(
        rows.dropna(subset="position"), ["key"], "position", F.lit(1)
    ).filter("key = 'hot'")
    values = sorted(
        position
        for key, position, _, _ in records
        if key == "hot" and position is not None
    )
    ranks = [1, 17, len(values) // 2, len(values)]
    actual = ranked_df.agg(
        F.min("rank_count"), *[value_at_rank("position", F.lit(rank)) for rank in ranks]
    ).first()
    assert list(actual) == [len(values), *[values[rank - 1] for rank in ranks]]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    groups = [range(300), range(1000, 1200), range(-3, 0)]
    chain = [(node, node + 1) for node in range(299)]
    edges = (
        chain
        + [(1100, node) for node in groups[1]]
        + [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (5000, 5000)]
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(from_rows(spark, edges, "node long, neighbour long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(list, groups))
