"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each bucket key is a pair of half keys, one from each of two small collections, so 2 x 16 half keys
yield 256 hash tables (Christiani, "Fast locality-sensitive hashing frameworks", 2017).

Buckets are never expanded into all pairs. Documents with identical shingle sets collapse into one
node. Each bucket's members are compared with its hub, which resolves pairs and near-identical
groups of any size. Buckets that still span multiple components go through an exact prefix filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    floor,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadtrail.llm.components import connected_components
from leadtrail.llm.frames import map_batches, pack_rows, unpack_rows
from leadtrail.llm.words import WordBatch, lengths_to_offsets, mix64, text_or_empty
from leadtrail.operators.joins import broadcast_if_small, lookup_join
from leadtrail.scratch import materialize, stored

SKETCH_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, digest binary, halves array<long>"
)


@dataclass(frozen=True)
class LshConfig:
    """Shingle size, Jaccard similarity threshold and banding parameters for MinHash LSH."""

    shingle_words: int = 5
    min_percent: int = 75
    halves_per_collection: int = 16
    hashes_per_half: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.halves_per_collection, self.hashes_per_half
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"impossible banding: {self}")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair shares no bucket (4e-6 at 0.75 with the defaults)."""
        p_no_half_match = (
            1 - similarity**self.hashes_per_half
        ) ** self.halves_per_collection
        return 1 - (1 - p_no_half_match) ** 2


def cluster_near_duplicates(
    docs: DataFrame,
    banding: LshConfig = LshConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is represented by its distinct word shingles, with A-Z lowercased; a text shorter
    than a shingle counts as one shingle. Two documents are linked if the Jaccard similarity of
    their full sets of 64-bit shingle hashes is at least ``min_percent``. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    Null or blank texts have no shingles and are never linked. Rows with the same id are each
    clustered by their own text, so duplicate rows get identical results. Null ids sort last.
    Empty input returns no rows, and other columns are ignored.
    """
    return _assign_clusters(docs, banding, id_col, text_col).drop(
        "row_key", "component"
    )


def drop_near_duplicates(
    docs: DataFrame,
    banding: LshConfig = LshConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each ``cluster_near_duplicates`` cluster, unchanged.

    If several rows in a cluster have that id, only one is kept. Rows with no words are all kept.
    """
    clustered = _assign_clusters(docs, banding, id_col, text_col).where(
        col("component").isNotNull()
    )
    clustered = materialize(clustered.select("doc_id", "row_key", "component", "kept"))
    ties = (
        clustered.where("kept")
        .groupBy("component")
        .count()
        .where("count > 1")
        .select("component")
    )
    tied_rows = materialize(
        lookup_join(clustered.where("kept").distinct(), ties, ["component"])
    )
    excluded_keys = (
        clustered.where("NOT kept").unionByName(tied_rows).select("doc_id", "row_key")
    )

    rows = pack_rows(docs, id=col(id_col).cast("long"), key=_row_key(id_col, text_col))
    join_cond = (col("key") == col("row_key")) & col("id").eqNullSafe(col("doc_id"))
    retained_rows = rows.join(
        broadcast_if_small(excluded_keys), join_cond, "left_anti"
    ).select("row")
    deduplicated_ties = (
        rows.join(broadcast_if_small(tied_rows), join_cond)
        .groupBy("component")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return unpack_rows(retained_rows.union(deduplicated_ties.select("row")))


def _row_key(id_col: str, text_col: str) -> Column:
    return xxhash64(col(id_col).cast("long"), text_or_empty(text_col))


def _assign_clusters(
    docs: DataFrame, banding: LshConfig, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        _row_key(id_col, text_col).alias("row_key"),
        text_or_empty(text_col).alias("text"),
    )
    sketches = stored(
        map_batches(texts, partial(_compute_sketches, banding), SKETCH_SCHEMA),
        "sketches",
    )
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            first("halves").alias("halves"),
        )
    )
    nodes = stored(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    buckets = stored(_build_lsh_buckets(nodes, banding), "buckets")
    shingle_sets = stored(
        _load_candidate_shingles(texts, nodes, buckets, banding), "shingles"
    )
    hub_pairs = buckets.select(col("node").alias("a"), col("hub").alias("b")).distinct()
    hub_labels = connected_components(
        _verify_candidate_pairs(hub_pairs, shingle_sets, banding)
    )

    unresolved = shingle_sets.join(
        broadcast_if_small(materialize(_find_unresolved_nodes(buckets, hub_labels))),
        "node",
    )
    cross_edges = _verify_candidate_pairs(
        _find_prefix_candidates(unresolved, banding), shingle_sets, banding
    )
    merged_labels = connected_components(
        cross_edges.select("a_component", "b_component").toDF("a", "b")
    )

    clusters = _with_component(nodes.select("digest", "first_id", "node"), hub_labels)
    clusters = clusters.drop("node").withColumnRenamed("component", "node")
    clusters = materialize(_with_component(clusters, merged_labels))
    min_ids = clusters.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = lookup_join(clusters, min_ids, ["component"]).select(
        "digest", "component", "component_id"
    )
    return (
        lookup_join(sketches, labels, ["digest"], "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        .select("doc_id", "row_key", "n_shingles", "component", "component_id", "kept")
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.gram_hashes(shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), counts.tolist()):
        sorted_hashes = np.sort(hashes[start : start + count])
        is_first = np.ones(count, bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        shingle_sets.append(sorted_hashes[is_first])
    return shingle_sets


def _compute_sketches(banding: LshConfig, batch: pa.RecordBatch) -> dict:
    shingle_sets = _hash_shingles(batch["text"], banding.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    non_empty = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][non_empty]
    shape = 2 * banding.halves_per_collection, banding.hashes_per_half
    permutations = np.random.default_rng(banding.seed).integers(
        2**64, size=shape, dtype=np.uint64
    )
    half_keys = np.zeros((len(shingle_sets), len(permutations)), np.uint64)
    for (half_idx, _), multiplier in np.ndenumerate(permutations | 1):
        minhashes = np.minimum.reduceat(shingles * multiplier, starts)
        half_keys[non_empty, half_idx] = mix64(
            half_keys[non_empty, half_idx] + minhashes
        )
    offsets = np.arange(len(shingle_sets) + 1) * len(permutations)
    return {
        "doc_id": batch["doc_id"],
        "row_key": batch["row_key"],
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "halves": pa.ListArray.from_arrays(offsets, half_keys.ravel().view(np.int64)),
    }


def _build_lsh_buckets(nodes: DataFrame, banding: LshConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` for every bucket member except the hub itself.

    Two optimizations shrink the hash tables without losing buckets: half keys unique to one node
    are dropped, and half keys shared by the same set of nodes are merged. The hub is the member
    with the most frequent half keys, which among near duplicates is the closest to the original.
    """
    half_keys = nodes.select("node", posexplode("halves").alias("position", "half"))
    shared_keys = (
        half_keys.groupBy("half")
        .agg(
            F.count("*").alias("holders"), bit_xor(xxhash64("node")).alias("holder_set")
        )
        .where("holders > 1")
    )
    is_left = col("position") < banding.halves_per_collection
    tie_break = pmod(xxhash64("node"), 2**20) / 2**20
    node_keys = (
        lookup_join(half_keys, shared_keys, ["half"])
        .groupBy("node")
        .agg(
            collect_set(when(is_left, col("holder_set"))).alias("lefts"),
            collect_set(when(~is_left, col("holder_set"))).alias("rights"),
            (F.sum("holders") + tie_break).alias("centrality"),
        )
    )
    buckets = (
        materialize(node_keys)
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select(xxhash64("left", "right").alias("bucket"), "node", "centrality")
    )
    hubs = buckets.groupBy("bucket").agg(max_by("node", "centrality").alias("hub"))
    return (
        lookup_join(buckets, hubs, ["bucket"]).where("node != hub").drop("centrality")
    )


def _load_candidate_shingles(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame, banding: LshConfig
) -> DataFrame:
    """Rescan the texts to compute ``shingles`` for each ``node`` that shares a bucket."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _hash_shingles(batch["text"], banding.shingle_words)
        digests = zip(
            map(xxhash.xxh3_128_digest, shingle_sets), batch["digest"].to_pylist()
        )
        match_indices = [
            i for i, (actual, expected) in enumerate(digests) if actual == expected
        ]
        return {
            "node": batch["node"].to_numpy()[match_indices],
            "shingles": [shingle_sets[i].view(np.int64) for i in match_indices],
        }

    node_ids = buckets.select(explode(array("node", "hub")).alias("node")).distinct()
    candidates = materialize(
        nodes.join(node_ids, "node").select("row_key", "digest", "node")
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "row_key").select(
        "node", "digest", "text"
    )
    return map_batches(
        candidate_texts, shingle_batch, "node long, shingles array<long>"
    ).dropDuplicates(["node"])


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    joined = pairs
    for side in ("a", "b"):
        side_sets = shingle_sets.select(
            col("node").alias(side), col("shingles").alias(f"{side}_set")
        )
        joined = lookup_join(joined, side_sets, [side])
    overlap = F.size(array_intersect("a_set", "b_set")).cast("long")
    total_size = F.size("a_set").cast("long") + F.size("b_set")
    is_similar = (
        100 + banding.min_percent
    ) * overlap >= banding.min_percent * total_size
    return joined.where(is_similar).select(*pairs.columns)


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _find_unresolved_nodes(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that span multiple components."""
    labelled = _with_component(buckets.drop("hub"), labels)
    mixed_buckets = (
        labelled.groupBy("bucket").agg(_has_multiple_components()).where("mixed")
    )
    return (
        lookup_join(labelled, mixed_buckets, ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _build_prefixes(shingle_sets: DataFrame, banding: LshConfig) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest it shares with a near duplicate.

    Shingles found in only one component are dropped. The number of shingles remaining from a given
    position bounds the overlap, which caps the size of a matching set at ``reach``. A document that
    shares only boilerplate has no prefix. Based on Xiao et al., "Efficient similarity joins" (2008).
    """
    size = F.size("shingles").cast("long").alias("size")
    node_shingles = shingle_sets.select("node", "component", size, "shingles").select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    frequencies = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_components()
    )
    ranked = (
        lookup_join(node_shingles, frequencies.where("mixed"), ["shingle"])
        .groupBy("node", "component", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).alias("by_rarity"),
            F.count("*").alias("n_shared"),
        )
    )
    min_percent = banding.min_percent
    max_overlap = col("n_shared") - col("position")
    max_match_size = floor((100 + min_percent) * max_overlap / min_percent) - col(
        "size"
    )
    return (
        ranked.select("*", posexplode("by_rarity").alias("position", "entry"))
        .where(100 * max_overlap >= min_percent * col("size"))
        .select(
            "entry.shingle", "node", "component", "size", max_match_size.alias("reach")
        )
    )


def _find_prefix_candidates(shingle_sets: DataFrame, banding: LshConfig) -> DataFrame:
    """Return all cross-component node pairs that pass the prefix filter.

    The larger node ``a`` is joined to components first and then to their members ``b``, so pairs
    within a component are never generated. Either join side may be the large one, and is split.
    """
    prefixes = materialize(_build_prefixes(shingle_sets, banding))

    def alias_prefixes(side: str) -> DataFrame:
        renames = {name: f"{side}_{name}" for name in ("component", "size", "reach")}
        return prefixes.withColumnsRenamed({"node": side, **renames})

    larger = alias_prefixes("a")
    smaller = alias_prefixes("b").where("b_reach >= b_size")
    component_bounds = smaller.groupBy("shingle", "b_component").agg(
        F.min("b_size").alias("b_size"), F.max("b_reach").alias("b_reach")
    )
    size_filter = expr("b_size <= least(a_size, a_reach) AND a_size <= b_reach")
    component_matches = (
        lookup_join(larger, component_bounds, ["shingle"])
        .where(size_filter & (col("a_component") != col("b_component")))
        .drop("b_size", "b_reach")
    )
    pairs = lookup_join(component_matches, smaller, ["shingle", "b_component"]).where(
        size_filter
    )
    return pairs.select("a", "b", "a_component", "b_component").distinct()
