"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.joins import skew_join
from duewatch.operators.lineage import checkpoint_to_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each node connected by the undirected edges (`node`, `neighbour`).

    The label is one of the component's nodes. The first iteration maps each node to the smallest node in its
    neighbourhood, which resolves most small components. Later iterations rank nodes by a reseeded hash, so the graph
    shrinks by a constant factor regardless of topology: a chain of n nodes takes about log n iterations. Each
    iteration is checkpointed to shared storage to keep query plans short.
    """
    symmetric_edges = edges.select(
        F.inline(
            F.array(
                F.struct("node", "neighbour"),
                F.struct(
                    F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
                ),
            )
        )
    )
    graph = _simplify_graph(symmetric_edges)
    leader_mappings: list[DataFrame] = []
    while not graph.isEmpty():
        leader_mappings.append(_select_leaders(graph, seed=len(leader_mappings)))
        graph = _simplify_graph(_contract_graph(graph, leader_mappings[-1]))

    labels = (
        leader_mappings.pop()
        if leader_mappings
        else graph.withColumnRenamed("neighbour", "leader")
    )
    for leaders in reversed(leader_mappings):
        joined = skew_join(leaders, labels.toDF("leader", "final"), ["leader"], "left")
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    return checkpoint_to_scratch(
        edges.filter(F.col("node") != F.col("neighbour")).distinct(), "graph"
    )


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        rank = F.xxhash64(F.lit(seed), col_name) if seed else F.col(col_name)
        return F.struct(rank.alias("rank"), F.col(col_name).alias("id"))

    min_sort_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return checkpoint_to_scratch(
        graph.groupBy("node").agg(min_sort_key["id"].alias("leader")), "leaders"
    )


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders: relabel one endpoint, swap the two, and repeat."""
    for _ in range(2):
        joined = skew_join(graph, leaders, ["node"])
        graph = joined.select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
    return graph
