"""Check physical plans for the optimisations needed to scale to large inputs."""

import re

import pytest

from duewatch.catalog import JOBS
from duewatch.operators.sizing import SMALL_BYTES_SETTING
from duewatch.plans.features import rolling
from duewatch.plans.transactions.enrichment import read_enriched
from duewatch.session import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node):
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_rolling_vectors_use_single_shuffle_and_prune_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        rolling.compute_transaction_vectors(read_enriched(spark, sample_dir))
    )
    assert [
        count_nodes(plan, node) for node in ("Exchange", "Window", "BroadcastHashJoin")
    ] == [1, 1, 1]
    assert "description" not in plan and "merchant_name" not in plan


@pytest.mark.parametrize(
    "name, column",
    [
        ("features_as_of", "txn_timestamp"),
        ("feature_service_vectors", "feature_timestamp"),
    ],
)
def test_time_range_filters_are_pushed_down(spark, sample_dir, plan_of, name, column):
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({column}.*LessThan",
        plan_of(JOBS[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["txn_decode", "cdc_changelog_rows", "outbox_replay_customers"]
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_point_in_time_join_uses_single_shuffle_for_both_views(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["point_in_time_features"](spark, sample_dir))
    assert count_nodes(plan, "Exchange") == 1 and "Join" not in plan


def test_worklist_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        JOBS["outreach_worklist"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "small_bytes, join", [("1000000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, sample_dir, plan_of, small_bytes, join
):
    with settings(
        spark,
        {
            SMALL_BYTES_SETTING: small_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert count_nodes(plan_of(read_enriched(spark, sample_dir)), join) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(customer_id",
        plan_of(JOBS["point_in_time_features"](spark, sample_dir)),
    )


def test_cdc_shuffle_excludes_raw_payload(spark, sample_dir, plan_of):
    (exchange,) = re.findall(
        r"\) Exchange\n(.*\n.*)", plan_of(JOBS["cdc_changelog_rows"](spark, sample_dir))
    )
    assert "msg_value" not in exchange


@pytest.mark.usefixtures("as_on_a_cluster")
def test_semi_join_prefilters_transactions_to_intervention_periods(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["intervention_before_after"](spark, sample_dir))
    assert re.search(r"Left keys.*customer_id.*period.*\n.*\nJoin type: LeftSemi", plan)
