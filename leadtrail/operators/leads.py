"""Lead metrics computed from paid touches.

A *lead* is an email address. An *identity* is a touch's email, falling back to its phone,
so a phone-only identity can be qualified but is never counted as a lead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull

from leadtrail.functions.numbers import flag
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.touches import CHANNELS

LEAD_COUNTS = (
    "signups",
    "inbounds",
    "applications",
    "leads_captured",
    "leads_generated",
    "qualified",
)


def with_identity(touches: DataFrame) -> DataFrame:
    """Filter to touches with a non-null ad key and add ``identity_key``."""
    keyed_touches = filter_not_null(touches, "ad_key")
    return keyed_touches.withColumn("identity_key", coalesce("email", "phone"))


def lead_conditions() -> dict[str, Column]:
    """Map each distinct count to the condition a touch must meet for its identity to count."""
    has_email = isnotnull("email")
    return {
        **{
            f"{channel}s": has_email & (col("channel") == channel)
            for channel in CHANNELS
        },
        "leads_captured": has_email,
        "qualified": isnotnull("identity_key") & (col("is_qualified") == 1),
    }


def with_leads_generated(counts: DataFrame) -> DataFrame:
    """Add ``leads_generated`` as inbounds plus applications. A lead in both counts twice."""
    return counts.withColumn("leads_generated", col("inbounds") + col("applications"))


def lead_metrics(touches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the six lead counts per ad key.

    Grouping by identity first gives all the distinct counts from one shuffle of the touches,
    and avoids skew by distributing a popular ad's identities across tasks.
    """
    conditions = lead_conditions()
    counts = (
        with_identity(touches)
        .groupBy(*by, "ad_key", "identity_key")
        .agg(*(F.max(condition).alias(name) for name, condition in conditions.items()))
        .groupBy(*by, "ad_key")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
    return with_leads_generated(counts).select(*by, "ad_key", *LEAD_COUNTS)


def dedupe_identities(touches: DataFrame) -> DataFrame:
    """Deduplicate touches by ad key and identity, setting each flag if any touch has it."""
    identified_touches = filter_not_null(with_identity(touches), "identity_key")
    return identified_touches.groupBy("ad_key", "identity_key").agg(
        F.max("is_qualified").alias("is_qualified"),
        F.max(flag(isnotnull("email"))).alias("has_email"),
        *(
            F.max(flag(col("channel") == channel)).alias(f"in_{channel}")
            for channel in CHANNELS
        ),
    )
