"""Fuzzy string matching by edit distance, using blocking to avoid a cross join.

If a string is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li et al., "Pass-Join", 2011), so segments serve as blocking keys. Removing a shared
segment does not increase the edit distance, so groups that are large on both sides are split again
on the remaining text. No match is missed, and every candidate is verified on the full strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    floor,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    when,
    xxhash64,
)

from leadtrail.operators.joins import (
    lookup_join,
    salted_join,
    repartition_for_fanout,
    union_all,
)
from leadtrail.scratch import materialize_with_shuffle_cleanup

# Stop splitting a blocking group once either side has at most this many strings.
SMALL_GROUP_THRESHOLD = 16
PAIRS_PER_SLICE = 1_000_000


def fuzzy_match(probe_df: DataFrame, known_df: DataFrame, max_edits: int) -> DataFrame:
    """Return all ``probe`` and ``known`` pairs within ``max_edits``, with their edit ``distance``.

    Each input must have a single column of distinct, non-null strings.
    """
    tagged_dfs = (
        side.toDF("text").withColumn("is_known", lit(is_known))
        for side, is_known in [(probe_df, False), (known_df, True)]
    )
    texts = materialize_with_shuffle_cleanup(
        union_all(tagged_dfs).withColumn("id", monotonically_increasing_id()), "texts"
    )
    pairs = candidate_pairs(texts, max_edits)
    for side in ("probe", "known"):
        text_lookup = texts.select(
            col("id").alias(f"{side}_id"), col("text").alias(side)
        )
        pairs = lookup_join(pairs, text_lookup, [f"{side}_id"])
    distance = levenshtein("probe", "known", max_edits).alias("distance")
    return pairs.select("probe", "known", distance).where("distance >= 0")


def candidate_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return same-group ``probe_id``, ``known_id`` pairs whose remainders are within ``max_edits``.

    Most pairs in a blocking group fail this check and are dropped in the task that generates them.
    """
    members = _build_blocking_groups(texts, max_edits)
    key = ["group", "probes", "knowns"]
    in_larger_side = col("is_known") == (col("knowns") > col("probes"))
    larger = members.where(in_larger_side).select(*key, "id", "is_known", "rest")
    smaller = members.where(~in_larger_side).selectExpr(
        *key, "id AS other", "rest AS other_rest"
    )
    num_salts = ceil(col("probes") * col("knowns") / PAIRS_PER_SLICE).cast("int")
    return (
        salted_join(smaller, larger, key, num_salts)
        .where(levenshtein("rest", "other_rest", max_edits) >= 0)
        .selectExpr(
            "IF(is_known, other, id) AS probe_id", "IF(is_known, id, other) AS known_id"
        )
        .distinct()
    )


def _build_blocking_groups(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per string and final blocking ``group``, with the size of each side.

    A probe starts in one group for each ``length`` that a matching known string could have.
    """
    tolerance = when(col("is_known"), 0).otherwise(max_edits)
    lengths = sequence(length("text") - tolerance, length("text") + tolerance)
    pending = texts.select(
        "id", "is_known", col("text").alias("rest"), explode(lengths).alias("length")
    ).withColumn("group", col("length").cast("long"))
    needs_split = (least("probes", "knowns") > SMALL_GROUP_THRESHOLD) & (
        col("length") > max_edits
    )
    final_groups = []
    while not final_groups or not pending.isEmpty():
        subgroups = _split_groups(repartition_for_fanout(pending, "id"), max_edits)
        group_sizes = subgroups.groupBy("group").agg(
            count_if(~col("is_known")).alias("probes"),
            count_if("is_known").alias("knowns"),
        )
        two_sided = group_sizes.where("probes * knowns > 0")
        with_sizes = materialize_with_shuffle_cleanup(
            lookup_join(subgroups, two_sided, ["group"]), "groups"
        )
        final_groups.append(with_sizes.where(~needs_split))
        pending = with_sizes.where(needs_split)
    return union_all(final_groups)


def _split_groups(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one subgroup per candidate segment, with that segment removed."""
    width = floor(col("length") / (max_edits + 1)).cast("int")
    segment_index = col("piece")
    shift = col("shift")
    start = segment_index * width + shift + 1
    # At least one intact segment is preceded by no more edits than its index, bounding the shift.
    max_shift = when(col("is_known"), 0).otherwise(segment_index)
    min_edits = F.abs(shift) + F.abs(length("rest") - col("length") - shift)
    return (
        members.withColumn("piece", _explode_range(lit(0), lit(max_edits)))
        .withColumn("shift", _explode_range(-max_shift, max_shift))
        .where((start >= 1) & (min_edits <= max_edits))
        .select(
            "id",
            "is_known",
            overlay("rest", lit(""), start, width).alias("rest"),
            (col("length") - width).alias("length"),
            xxhash64("group", segment_index, col("rest").substr(start, width)).alias(
                "group"
            ),
        )
        .distinct()
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))
