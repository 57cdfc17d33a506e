"""Merchant and customer risk scores, propagated over the bipartite payment graph.

The links (edges) are partitioned once and cached. Each iteration transfers only one value per node.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.functions.behaviour import is_settled
from duewatch.operators.hot_keys import find_hot_keys
from duewatch.operators.joins import SALT_COLUMN, replicate_per_salt, add_salt
from duewatch.operators.lineage import cached, checkpoint_to_scratch
from duewatch.operators.sizing import is_small
from duewatch.plans.transactions.enrichment import read_enriched

ITERATIONS = 10
PRIOR_WEIGHT = 0.5
CHECKPOINT_INTERVAL = 3

# Takes each merchant's `risk` and returns the links, with `risk` set to the customer's mean merchant risk.
CustomerStep = Callable[[DataFrame], DataFrame]


def propagate_risk(enriched: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Iteratively propagate risk, scoring each customer as the mean risk of their merchants.

    A merchant starts at its prior (its highest MCC risk). Each iteration averages that prior with its mean customer risk.
    """
    if iterations < 1:
        raise ValueError("Propagation needs at least one iteration")
    links = checkpoint_to_scratch(
        enriched.filter(is_settled())
        .dropna(subset=["customer_id", "merchant_id"])
        .groupBy("customer_id", "merchant_id")
        .agg(F.max("merchant_risk_score").cast("double").alias("code_risk")),
        "payment-links",
    )
    prior_risk = F.max("code_risk")
    mean_risk = F.avg("risk")
    blended_risk = prior_risk * PRIOR_WEIGHT + mean_risk * (1 - PRIOR_WEIGHT)
    merchants = checkpoint_to_scratch(
        links.groupBy("merchant_id").agg(prior_risk.alias("risk")), "merchant-risk"
    )
    with ExitStack() as caches:
        customer_step = (
            _make_broadcast_step if is_small(merchants) else _make_shuffle_step
        )(links, caches)
        for iteration in range(1, iterations):
            merchants = (
                customer_step(merchants)
                .groupBy("merchant_id")
                .agg(blended_risk.alias("risk"))
            )
            if iteration % CHECKPOINT_INTERVAL == 0:
                merchants = checkpoint_to_scratch(merchants, "merchant-risk")

        # The final iteration emits scores for both customer and merchant nodes.
        endpoints = F.create_map(
            F.lit("customer"),
            F.col("customer_id"),
            F.lit("merchant"),
            F.col("merchant_id"),
        )
        node_risk = F.when(F.col("node_kind") == "merchant", blended_risk).otherwise(
            F.max("risk")
        )
        nodes = (
            customer_step(merchants)
            .select(
                F.explode(endpoints).alias("node_kind", "node_id"), "code_risk", "risk"
            )
            .groupBy("node_kind", "node_id")
            .agg(F.count("*").alias("link_count"), node_risk.alias("risk"))
        )
        return checkpoint_to_scratch(nodes, "node-risk")


def _make_broadcast_step(links: DataFrame, caches: ExitStack) -> CustomerStep:
    """Build a broadcast join step for few merchants. Window partitions stay small, with at most one link per merchant."""
    links_by_customer = caches.enter_context(
        cached(_repartition_and_sort(links, "customer_id"))
    )
    mean_risk = F.avg("risk").over(Window.partitionBy("customer_id"))
    return lambda merchants: links_by_customer.join(
        F.broadcast(merchants), "merchant_id"
    ).withColumn("risk", mean_risk)


def _make_shuffle_step(links: DataFrame, caches: ExitStack) -> CustomerStep:
    """Build a shuffle join step for any graph size. Caches the links twice: partitioned by merchant and by customer."""
    join_merchants = _make_salted_node_join(links, "merchant_id", caches)
    join_customers = _make_salted_node_join(links, "customer_id", caches)

    def customer_step(merchants: DataFrame) -> DataFrame:
        return join_customers(
            join_merchants(merchants)
            .groupBy("customer_id")
            .agg(F.avg("risk").alias("risk"))
        )

    return customer_step


def _make_salted_node_join(
    links: DataFrame, join_key: str, caches: ExitStack
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins nodes to their links, salting hot keys to mitigate skew."""
    hot_keys = find_hot_keys(links, [join_key])
    if hot_keys is None:
        partitioned_links = caches.enter_context(
            cached(_repartition_and_sort(links, join_key), keep_partitions=True)
        )
        return lambda nodes: partitioned_links.join(nodes, join_key)
    partitioned_links = caches.enter_context(
        cached(
            _repartition_and_sort(
                add_salt(links, [join_key], hot_keys), join_key, SALT_COLUMN
            ),
            keep_partitions=True,
        )
    )
    return lambda nodes: partitioned_links.join(
        replicate_per_salt(nodes, [join_key], hot_keys), [join_key, SALT_COLUMN]
    )


def _repartition_and_sort(links: DataFrame, *keys: str) -> DataFrame:
    return links.repartition(*keys).sortWithinPartitions(*keys)


def merchant_risk_propagation(
    spark: SparkSession, data_dir: str, *, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute merchant and customer risk scores by propagating MCC-level risk over the payment graph."""
    return propagate_risk(read_enriched(spark, data_dir), iterations)
