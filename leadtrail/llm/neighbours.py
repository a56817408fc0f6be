"""Approximate nearest neighbour search by inner product, using a few Gaussian random projections.

Based on Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional
Euclidean space with a tiny index" (VLDB 2014). The squared distance between two projected vectors
is their true squared distance times a chi-square variable. Candidates are therefore verified in
order of projected distance, until any vector closer than the k-th best has very likely been seen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from leadtrail.llm.kd_tree import KdTree
from leadtrail.operators.joins import repartition_for_fanout
from leadtrail.scratch import stored

# Stops rounding error from pruning a vector that ties with the k-th best. Distances are at most 2.
DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Search:
    """Search settings. Each true neighbour is found with probability at least ``confidence``.

    Each task indexes about ``shard_rows`` vectors and runs up to ``block_rows`` queries on them.
    """

    k: int = 20
    projections: int = 8
    confidence: float = 0.97
    shard_rows: int = 32_768
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.k, self.projections, self.shard_rows, self.block_rows
        if min(sizes) < 1 or not 0 < self.confidence < 1:
            raise ValueError(f"impossible search: {self}")


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: Search = Search(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    The score is the double-precision inner product of the original vectors; ties go to the smaller
    id. Vectors with the query's own id or a different dimension are skipped. If there are ``k`` or
    fewer candidates, all are returned.

    Rows are excluded if the id or vector is null, or the vector is all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. The result is empty if either input is empty. Other columns are ignored.
    """
    queries = stored(_get_valid_vectors(queries, id_col, embedding_col), "queries")
    vectors = stored(_get_valid_vectors(vectors, id_col, embedding_col), "vectors")
    n_shards = max(math.ceil(vectors.count() / config.shard_rows), 1)
    # Vectors are replicated per query block, so use the fewest blocks that keep all cores busy.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(queries.count() / config.block_rows, 2 * n_cores / n_shards)
    )

    def assign_tasks(
        df: DataFrame, hash_into: tuple[str, int], replicate_to: tuple[str, int]
    ) -> DataFrame:
        return df.select(
            "*",
            size("vector").alias("length"),
            pmod(xxhash64("id"), hash_into[1]).cast("int").alias(hash_into[0]),
            explode(sequence(lit(0), lit(replicate_to[1] - 1))).alias(replicate_to[0]),
        )

    index_rows = assign_tasks(
        vectors, ("shard", n_shards), ("block", n_blocks)
    ).withColumn("asks", lit(False))
    query_rows = assign_tasks(
        queries, ("block", n_blocks), ("shard", n_shards)
    ).withColumn("asks", lit(True))
    task_keys = "length", "shard", "block"

    def search_shard(table: pa.Table) -> pa.Table:
        return _search_shard(table, config)

    groups = repartition_for_fanout(
        index_rows.unionByName(query_rows), *task_keys
    ).groupBy(*task_keys)
    candidates = groups.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return _top_k_per_query(candidates, config.k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile by bisecting the CDF, computed as an incomplete gamma series."""

    def cdf(x: float) -> float:
        powers = (dof / 2 + n for n in range(round(x) + 60))
        return sum(
            math.exp(p * math.log(x / 2) - x / 2 - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 3.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _get_valid_vectors(df: DataFrame, id_col: str, embedding_col: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(embedding_col).cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", is_finite) & exists(
        "vector", lambda component: component != 0
    )
    valid_vectors = vectors.where(is_valid & col("id").isNotNull())
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark also limits each partition before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _ids_and_vectors(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.reshape(-1, dim)


def _search_shard(table: pa.Table, config: Search) -> pa.Table:
    dim = table["length"][0].as_py()
    ids, vectors = _ids_and_vectors(table.filter(pc.invert(table["asks"])), dim)
    results = []
    if len(ids):
        index = _ProjectionIndex(ids, vectors, config)
        for query_id, query in zip(*_ids_and_vectors(table.filter(table["asks"]), dim)):
            results += (
                (query_id, *neighbour) for neighbour in index.best_for(query_id, query)
            )
    fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))


class _ProjectionIndex:
    """A k-d tree over randomly projected vectors, for maximum inner product search.

    An extra coordinate maps all vectors onto a sphere, where the nearest has the highest score.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: Search):
        self.ids = ids
        self.vectors = vectors
        self.k = config.k
        self.stretch = chi_square_quantile(config.confidence, config.projections)
        norms = np.linalg.norm(vectors, axis=1)
        self.radius = norms.max()
        shape = vectors.shape[1] + 1, config.projections
        directions = np.random.default_rng(config.seed).standard_normal(shape)
        self.projection = directions[:-1]
        extra_coord = np.sqrt(1 - (norms / self.radius) ** 2)
        self.tree = KdTree(
            vectors @ self.projection / self.radius
            + np.outer(extra_coord, directions[-1])
        )

    def best_for(self, query_id: int, query: np.ndarray) -> list[tuple[int, float]]:
        norm = np.linalg.norm(query)
        ids, scores = self.ids[:0], np.zeros(0)
        kth_score, max_distance = -math.inf, math.inf
        for candidates, distances in self.tree.nearest_first(
            query @ self.projection / norm
        ):
            candidates = candidates[: np.searchsorted(distances, max_distance, "right")]
            if not len(candidates):
                break
            exact_scores = np.einsum(
                "ij,j->i", self.vectors.take(candidates, axis=0), query
            )
            is_eligible = (exact_scores >= kth_score) & (
                self.ids[candidates] != query_id
            )
            ids = np.concatenate([ids, self.ids[candidates[is_eligible]]])
            scores = np.concatenate([scores, exact_scores[is_eligible]])
            top_k = np.lexsort((ids, -scores))[: self.k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == self.k:
                kth_score = scores[-1]
                kth_distance = 2 - 2 * kth_score / (norm * self.radius)
                max_distance = self.stretch * (kth_distance + DISTANCE_TOLERANCE)
        return list(zip(ids.tolist(), scores.tolist()))
