"""Tracking tag resolution, using a manually maintained alias list to correct misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    count,
    isnotnull,
    octet_length,
    struct,
)

from leadtrail.errors import AmbiguousAliasError
from leadtrail.functions.numbers import null_to_zero
from leadtrail.functions.text import normalize_ad_key
from leadtrail.operators.joins import MAX_BROADCAST_BYTES


def build_alias_table(aliases: DataFrame) -> DataFrame:
    """Build the ``tag_key`` to ``corrected_key`` lookup table, raising on duplicate tag keys.

    The validation pass also computes the table's size, and a small table gets a broadcast hint.
    """
    alias_table = aliases.select(
        normalize_ad_key("utm_medium_variant").alias("tag_key"),
        normalize_ad_key("correct_ad_name").alias("corrected_key"),
    )
    size_bytes = F.sum(octet_length(concat("tag_key", "corrected_key"))).alias("size")
    top_tag, total_bytes = (
        alias_table.groupBy("tag_key")
        .agg(count("*").alias("aliases"), size_bytes)
        .agg(F.max(struct("aliases", "tag_key")), null_to_zero(F.sum("size")))
        .first()
    )
    if top_tag and top_tag.aliases > 1:
        raise AmbiguousAliasError(
            f"{top_tag.aliases} aliases correct {top_tag.tag_key!r}"
        )
    return broadcast(alias_table) if total_bytes <= MAX_BROADCAST_BYTES else alias_table


def resolve_ad_alias(df: DataFrame, alias_table: DataFrame) -> DataFrame:
    """Add ``tag_key`` (normalized ``utm_medium``), its resolved ``ad_key`` and an ``aliased`` flag.

    ``alias_table`` comes from ``build_alias_table``. At most one correction is applied, so alias
    chains and cycles are harmless.
    """
    return (
        df.withColumn("tag_key", normalize_ad_key("utm_medium"))
        .join(alias_table, "tag_key", "left")
        .withColumns(
            {
                "ad_key": coalesce("corrected_key", "tag_key"),
                "aliased": isnotnull("corrected_key"),
            }
        )
        .drop("corrected_key")
    )
