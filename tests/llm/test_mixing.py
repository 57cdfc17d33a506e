from collections import Counter
from fractions import Fraction

import pytest

from duewatch.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    schedule_period,
    tempered_weights,
)
from duewatch.llm.queries import source_mix
from duewatch.sources.tables import from_rows
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_corpus(spark, sizes, *extra_rows):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return with_conflicting_columns(
        from_rows(
            spark, [*enumerate(sources), *extra_rows], "doc_id long, source string"
        )
    )


def assert_proportional_mix(schedule, weights):
    slot_counts = Counter()
    for n_slots, source in enumerate(schedule, start=1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[s] - Fraction(weight * n_slots, sum(weights.values()))) < 1
            for s, weight in weights.items()
        )


@pytest.mark.parametrize("shares", [[1], [2, 2], [50, *[1] * 30], [13, 7, 29, 1, 3]])
def test_schedule_is_earliest_deadline_first_and_proportional(spark, shares):
    period = sum(shares)
    slot_counts = [0] * len(shares)
    expected = []
    for slot in range(period):
        eligible = [
            stream
            for stream, share in enumerate(shares)
            if slot_counts[stream] * period // share <= slot
        ]
        stream = min(
            eligible,
            key=lambda stream: -(-(slot_counts[stream] + 1) * period // shares[stream]),
        )
        expected.append((slot, stream, slot_counts[stream]))
        slot_counts[stream] += 1
    assert collect_sorted_rows(schedule_period(spark, shares)) == expected
    assert_proportional_mix(
        [stream for _, stream, _ in expected], dict(enumerate(shares))
    )


def test_mix_matches_weights_at_every_block(spark):
    weights = {"web": 5, "books": 3, OTHER_SOURCES: 2}
    docs = make_corpus(
        spark,
        {"web": 900, "books": 130, "forum": 100, None: 68},
        (0, "web"),
        (None, "web"),
    )
    mixed = mix_sources(docs, weights, block_rows=4)
    rows = sorted(mixed.collect(), key=lambda row: row.position)
    in_mix = [row for row in rows if row.in_mix]
    assert [row.position for row in in_mix] == list(range(1200))
    assert all(
        row.release <= row.slot == row.position // 4 < row.deadline
        and row.doc == "my doc"
        for row in rows
    )

    streams = [row.source if row.source in weights else OTHER_SOURCES for row in in_mix]
    assert all(streams[::4] == streams[offset::4] for offset in range(4))
    assert_proportional_mix(streams[::4], weights)
    assert collect_sorted_rows(
        mixed.filter("epoch = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert set(
        Counter(row.doc_id for row in in_mix if row.source == "books").values()
    ) == {2, 3}

    repartitioned = mix_sources(docs.repartition(5), weights, block_rows=4)
    reseeded = mix_sources(docs, weights, block_rows=4, seed=1)
    assert (
        collect_sorted_rows(reseeded)
        != collect_sorted_rows(mixed)
        == collect_sorted_rows(repartitioned)
    )


def test_small_source_fills_all_its_positions(spark):
    docs = make_corpus(
        spark, {"web": 1002, **{f"site{n}": 105 for n in range(19)}, "small": 3}
    )
    weights = tempered_weights(docs)
    rows = collect_sorted_rows(
        mix_sources(docs, weights).filter("in_mix"), "position", "source"
    )
    assert [position for position, _ in rows] == list(range(3000))
    assert_proportional_mix([source for _, source in rows[::8]], weights)


def test_unweighted_missing_and_exhausted_sources(spark):
    mixed = mix_sources(
        make_corpus(spark, {"tiny": 1, "unlisted": 1}),
        {"tiny": 1, "void": 1},
        1,
        length=100,
        max_epochs=3,
    )
    assert collect_sorted_rows(mixed, "source", "position", "in_mix") == [
        *[("tiny", position, True) for position in (0, 2, 4)],
        ("unlisted", None, False),
    ]
    with pytest.raises(ValueError, match="positive"):
        mix_sources(make_corpus(spark, {}), {"a": 0})


def test_tempered_weights_pool_rare_sources(spark):
    docs = make_corpus(
        spark, {"web": 900, "books": 100, None: 1, **{f"blog{n}": 1 for n in range(99)}}
    )
    assert tempered_weights(docs, period=100) == {
        "web": 60,
        "books": 20,
        OTHER_SOURCES: 20,
    }


def test_handles_empty_input(spark):
    assert mix_sources(
        make_corpus(spark, {}), tempered_weights(make_corpus(spark, {}))
    ).isEmpty()


def test_query_plan_has_no_python_udfs_or_global_sort(spark, sample_dir):
    plan = get_executed_plan(source_mix(spark, sample_dir))
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "SinglePartition", "rangepartitioning")
    )
