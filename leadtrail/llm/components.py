"""Connected components by graph contraction, with a local union-find in each partition.

Near-duplicate links form star graphs, which single-edge contraction only halves per iteration.
Here, each iteration merges all nodes that are connected within a partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from leadtrail.llm.words import mix64
from leadtrail.operators.components import contract_edges, map_to_leaders
from leadtrail.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges as long columns ``a`` and ``b``.

    Edges are partitioned round-robin rather than by node, so high-degree nodes and large
    components do not cause skew.
    """
    label_history: list[DataFrame] = []
    while True:
        edges = materialize(edges)
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        roots = edges.repartition(num_partitions).mapInArrow(
            partial(_find_local_roots, len(label_history)),
            "node long, leader long, rank long",
        )
        labels = materialize(
            roots.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
        )
        if num_partitions == 1:
            break
        label_history.append(labels)
        edges = contract_edges(edges, labels)
    for previous_labels in reversed(label_history):
        labels = materialize(map_to_leaders(previous_labels, "leader", labels))
    return labels.withColumnRenamed("leader", "component")


def _find_local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within this partition."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes = np.hstack(edges).ravel()
    hashes = mix64(mix64(nodes.view(np.uint64)) + seed).view(np.int64)
    ranks, first_idx, inverse_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    (a, b), root = inverse_idx.reshape(2, -1), np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {
            "node": nodes[first_idx],
            "leader": nodes[first_idx][root],
            "rank": ranks[root],
        }
    )
