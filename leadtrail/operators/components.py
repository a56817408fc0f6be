"""Connected components of a graph, computed by iterative contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from leadtrail.operators.joins import lookup_join
from leadtrail.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``.

    A component is identified by one of its nodes. In each iteration, every node selects the
    lowest-hashing node among itself and its neighbours as its leader, and nodes with the same
    leader are merged. This removes a constant fraction of the nodes on average, so even a long
    chain takes a logarithmic number of iterations. Fully contracted components are excluded from
    later iterations.
    """
    leader_mappings = []
    remaining_edges = materialize(edges)
    while not leader_mappings or not remaining_edges.isEmpty():
        leaders = materialize(
            _select_leaders(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        remaining_edges = materialize(contract_edges(remaining_edges, leaders))

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = map_to_leaders(leaders, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    hash_a, hash_b = (xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b"))
    min_hash_node = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    return endpoints.groupBy("node").agg(
        min_by(min_hash_node, least(hash_a, hash_b)).alias("leader")
    )


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders, dropping self-loops and duplicate edges."""
    contracted = map_to_leaders(
        map_to_leaders(edges, "a", leaders), "b", leaders
    ).where("a != b")
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
