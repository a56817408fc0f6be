"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by *pattern*, the set of sources a document belongs to. A min-cost
flow allocates each pattern's tokens to the source quotas. Each pattern's documents are then
ordered by a seeded hash (the ``lot`` column), repeating that order every epoch, and its sources
are assigned consecutive token ranges. Only hashes and sizes are shuffled: once the boundary hashes
of each range are known, a document's own hash determines whether it is sampled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from leadtrail.llm.flow import Pattern, Source, allocate_capped_targets, min_cost_flow
from leadtrail.llm.frames import arrow_schema, pack_rows, unpack_rows
from leadtrail.operators.joins import broadcast_if_small, lookup_join
from leadtrail.scratch import materialize

ALLOCATION_RANGE_SCHEMA = (
    "pattern array<string>, tokens long, start long, end long, "
    "quota struct<source: string, size: long, target: double>"
)
BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of sources.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sorted
    sources (null last). The target size is ``budget_ratio`` times the corpus size, with each source
    capped at ``max_epochs`` epochs. The flow is solved on one row per pattern; exceeding
    ``max_patterns`` raises ``ValueError``.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    budget_ratio: float = 1.0
    max_epochs: float = 2
    seed: int = 0
    max_patterns: int = 200_000

    def __post_init__(self) -> None:
        if self.budget_ratio < 0 or self.max_epochs <= 0:
            raise ValueError(
                "a mix needs a budget of zero or more, and a positive max_epochs"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    size: Column,
    sources: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add the sampling plan columns ``size``, ``quotas``, ``copies`` and ``taken_for`` to each row.

    ``sources`` names a column holding one source or an array of sources. ``quotas`` lists the
    ``source``, ``size`` and ``target`` of each. ``copies`` is the number of times the row is
    sampled, and ``taken_for`` lists the source each copy counts towards.

    Documents are never split, so a source's sample from a pattern matches its allocation to within
    one document, or half a document if no other source draws from the pattern. A source misses
    its target only if overlapping sources compete for the same documents.

    A null source or null array is treated as a separate source. Documents with an empty array or a
    null or zero size are not sampled, nor are sources without a weight. Sampling is deterministic
    given the seed, IDs and sizes. Rows with the same ID and size, such as duplicates, all count
    towards the total and are sampled together as one document. Empty input returns no rows. Other
    columns pass through unless replaced by a result column of the same name.
    """
    is_array = isinstance(docs.select(sources).schema[0].dataType, ArrayType)
    source_array = (col(sources) if is_array else array(sources)).cast("array<string>")
    pattern = array_sort(array_distinct(coalesce(source_array, array(lit(None)))))
    size = greatest(size.cast("long"), lit(0))
    packed = pack_rows(docs, id=col(doc_id), pattern=pattern, size=size)
    packed = packed.withColumn("lot", xxhash64(lit(mixture.seed), "id", "size"))

    sizes_by_hash = materialize(
        packed.groupBy("pattern", "lot").agg(F.sum("size").alias("size"))
    )
    ranges = docs.sparkSession.createDataFrame(
        _allocate_source_ranges(_compute_capacities(sizes_by_hash, mixture), mixture)
    )
    plan = materialize(
        _resolve_range_bounds(_compute_sampling_offsets(sizes_by_hash), ranges)
    )

    def get_assigned_sources(epoch: int) -> Column:
        position = _sampling_position(lit(epoch), col("lot"))
        matching = F.filter(
            "stretches", lambda r: (r.after < position) & (position <= r.through)
        )
        return when(col("size") > 0, matching["quota"]["source"]).otherwise(array())

    assigned_sources = concat(
        *map(get_assigned_sources, range(math.ceil(mixture.max_epochs)))
    )
    planned = (
        lookup_join(packed, broadcast_if_small(plan), ["pattern"], "left")
        .withColumn("stretches", coalesce("stretches", array()))
        .withColumns({"quotas": col("stretches.quota"), "taken_for": assigned_sources})
        .withColumn("copies", F.size("taken_for"))
    )
    return unpack_rows(planned, "size", "quotas", "copies", "taken_for")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: Column,
    sources: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each input row, unchanged, as many times as ``plan_mix`` samples it."""
    packed = pack_rows(docs, doc_id=col(doc_id), source=col(sources), size=size)
    return unpack_rows(
        plan_mix(packed, mixture, col("size")).select("row", explode("taken_for"))
    )


def _compute_sampling_offsets(sizes_by_hash: DataFrame) -> DataFrame:
    """Compute the midpoint token offset (``middle``) of each hash group within its pattern.

    The prefix sum is bucketed by hash range to avoid sorting a whole pattern in one task.
    """
    num_partitions = int(
        sizes_by_hash.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = (BUCKETS_PER_PARTITION * num_partitions).bit_length()
    keys = ["pattern", "bucket"]
    bucketed = sizes_by_hash.withColumn("bucket", shiftright("lot", 64 - bucket_bits))
    totals = bucketed.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = totals.select(
        *keys, _cumulative_size_before(["pattern"], "bucket").alias("bucket_start")
    )
    midpoint = (
        col("bucket_start")
        + _cumulative_size_before(keys, "lot")
        + shiftright("size", 1)
    )
    return bucketed.join(offsets, keys).select(
        "pattern", "lot", midpoint.alias("middle")
    )


def _resolve_range_bounds(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Convert token ranges to (epoch, hash) bounds: ``after`` exclusive, ``through`` inclusive."""

    def resolve_bound(bound: str) -> Column:
        is_before = col("middle") < col(bound) % col("tokens")
        return _sampling_position(
            expr(f"{bound} DIV tokens"), F.max(when(is_before, col("lot")))
        )

    return (
        offsets.join(broadcast_if_small(ranges), "pattern")
        .groupBy(*ranges.columns)
        .agg(
            resolve_bound("start").alias("after"), resolve_bound("end").alias("through")
        )
        .groupBy("pattern")
        .agg(
            sort_array(collect_list(struct("quota", "after", "through"))).alias(
                "stretches"
            )
        )
    )


def _sampling_position(epoch: Column, sampling_hash: Column) -> Column:
    return struct(epoch.cast("long").alias("epoch"), sampling_hash.alias("lot"))


def _cumulative_size_before(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _source_sort_key(source: Source) -> tuple:
    return source is None, source


def _compute_capacities(
    sizes_by_hash: DataFrame, mixture: Mixture
) -> dict[Pattern, int]:
    patterns = materialize(sizes_by_hash.groupBy("pattern").agg(F.sum("size")))
    if (count := patterns.count()) > mixture.max_patterns:
        raise ValueError(
            f"{count} patterns of sources are more than max_patterns allows"
        )
    capacity = {tuple(pattern): tokens for pattern, tokens in patterns.collect()}
    return dict(
        sorted(capacity.items(), key=lambda item: list(map(_source_sort_key, item[0])))
    )


def _allocate_source_ranges(
    capacity: Mapping[Pattern, int], mixture: Mixture
) -> pa.Table:
    """Assign consecutive token ranges to the sources of each pattern."""
    sizes: Counter[Source] = Counter()
    for pattern, tokens in capacity.items():
        sizes.update(dict.fromkeys(pattern, tokens))
    weights = mixture.weights
    if callable(weights):
        weights = weights(sorted(sizes, key=_source_sort_key))
    budget = mixture.budget_ratio * sum(capacity.values())
    targets = allocate_capped_targets(sizes, weights, budget, mixture.max_epochs)
    quotas = {source: round(target) for source, target in targets.items()}
    allocations = min_cost_flow(capacity, quotas, mixture.max_epochs)

    ranges = []
    for pattern, tokens in capacity.items():
        pattern_fields = {"pattern": pattern, "tokens": max(tokens, 1)}
        end = 0
        for source in pattern:
            start = end
            end = end + allocations[source].get(pattern, 0)
            quota = source, sizes[source], targets[source]
            ranges.append(
                {**pattern_fields, "start": start, "end": end, "quota": quota}
            )
    return pa.Table.from_pylist(ranges, arrow_schema(ALLOCATION_RANGE_SCHEMA))
