"""Data quality audits for the emails and phone numbers used as join keys in all matching."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from leadtrail.functions.numbers import null_to_zero
from leadtrail.functions.text import (
    normalize_email,
    phone_digits,
    phone_suffix,
    scrub_email,
)
from leadtrail.operators.joins import union_all
from leadtrail.scratch import materialize
from leadtrail.session import default_options
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source

# Email and phone column names for each feed that has them.
CONTACT_COLUMNS = {
    "signups": ("email", "phone"),
    "inbound": ("email", "phone_number"),
    "applications": ("email", "phone"),
    "crm": ("prospect_email", "phone"),
}
# A contact is frequent when it meets both this share of a feed's rows and this row count.
FREQUENT_SHARE = 0.002
FREQUENT_ROWS = 10
# Tracking this many contacts keeps the sketch error below an eighth of FREQUENT_SHARE.
TRACKED_CONTACTS = 10_000
# Contacts take about 7x their shuffle size in a hash table, so keep partitions small.
CONTACTS_PER_PARTITION = 1_000_000
SHUFFLE_BYTES_PER_TASK = "16m"


def contact_quality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing and malformed emails and phone numbers per feed.

    ``disagreements`` counts values for which light and strict normalization differ. These can
    match in the funnel but not as a sale, or vice versa.
    """
    is_email = col("kind") == "email"
    light, strict = col("light"), col("strict")
    digits = phone_digits("raw", settings.phone_length)
    is_well_formed = when(is_email, strict.rlike(r"\A[^@]+@[^@]+\z")).otherwise(
        length(strict) == settings.phone_length
    )
    normalized = (
        _unpivot_contacts(Feeds.open(spark, source))
        .withColumn("light", _normalize_contact_light(settings))
        .withColumn("strict", when(is_email, scrub_email("raw")).otherwise(digits))
    )
    row_counts = normalized.groupBy("source_table", "kind").agg(
        count("*").alias("row_count"),
        count_if(isnull("raw")).alias("nulls"),
        count_if(light == "").alias("empties"),
        count_if(light != strict).alias("disagreements"),
        count_if((light != "") & ~is_well_formed).alias("malformed"),
    )
    # Generate every (feed, kind) pair so that empty feeds still appear with zero counts.
    all_keys = (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(CONTACT_COLUMNS))).alias("source_table"))
        .withColumn("kind", explode(lit(["email", "phone"])))
    )
    counts = union_all([all_keys, row_counts, _count_distinct_contacts(normalized)])
    totals = (
        null_to_zero(F.sum(name)).alias(name)
        for name in counts.drop(*all_keys.columns).columns
    )
    return counts.groupBy(*all_keys.columns).agg(*totals)


def frequent_contacts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find placeholder and catch-all contacts that are frequent enough to distort matching.

    Nearly all contacts are rare, so each task builds a frequent-items sketch to avoid shuffling
    them. The cutoff is 75% of the threshold to allow for estimation error.
    """
    top_k = int(2 / FREQUENT_SHARE)
    threshold = greatest(lit(FREQUENT_ROWS), col("total") * FREQUENT_SHARE)
    return (
        _unpivot_contacts(Feeds.open(spark, source))
        .where(isnotnull("raw"))
        .withColumn("contact", _normalize_contact_light(settings))
        .groupBy("source_table", "kind")
        .agg(
            expr(f"approx_top_k(contact, {top_k}, {TRACKED_CONTACTS})").alias("top"),
            count("*").alias("total"),
        )
        .select(
            "source_table",
            "kind",
            inline("top").alias("contact", "row_estimate"),
            "total",
        )
        .where(col("row_estimate") >= 0.75 * threshold)
    )


def _unpivot_contacts(feeds: Feeds) -> DataFrame:
    """Unpivot each source row into an email row and a phone row, with ``kind`` and ``raw``."""
    contacts = union_all(
        feeds[feed].select(lit(feed), *columns).toDF("source_table", "email", "phone")
        for feed, columns in CONTACT_COLUMNS.items()
    )
    return contacts.unpivot("source_table", ["email", "phone"], "kind", "raw")


def _count_distinct_contacts(contacts: DataFrame) -> DataFrame:
    """Count distinct non-empty ``light`` and ``strict`` values per feed and contact kind.

    The two normalizations usually agree, so each value is stored and shuffled once, with a flag
    for each. The partition count scales with the row count to bound the values per task.
    """
    value_cols = ["light", "strict"]
    counts = (
        contacts.unpivot(["source_table", "kind"], value_cols, "cleaning", "value")
        .where(col("value") != "")
        .groupBy("source_table", "kind", "value")
        .agg(*(bool_or(col("cleaning") == name).alias(name) for name in value_cols))
        .groupBy("source_table", "kind")
        .agg(*(count_if(name).alias(f"distinct_{name}") for name in value_cols))
    )
    spark = contacts.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, math.ceil(contacts.count() / CONTACTS_PER_PARTITION)
    )
    aqe_options = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    with default_options(spark, aqe_options):
        return materialize(counts)


def _normalize_contact_light(settings: Settings) -> Column:
    suffix = phone_suffix("raw", settings.phone_length)
    return when(col("kind") == "email", normalize_email("raw")).otherwise(suffix)
