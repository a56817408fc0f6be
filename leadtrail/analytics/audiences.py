"""Audience analytics for ads and inbound forms, across all dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    struct,
    to_date,
    try_divide,
)

from leadtrail.functions.numbers import flag
from leadtrail.functions.text import blank_to_null, email_join_key, normalize_email
from leadtrail.operators.filters import filter_non_empty, filter_not_null
from leadtrail.operators.joins import (
    WINDOW_KEY,
    assign_windows,
    lookup_join,
    salted_join,
)
from leadtrail.operators.touches import inbound_touches
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.plans.requests import requested_windows, validate_requests
from leadtrail.scratch import materialize, new_scratch_dir
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source
from leadtrail.storage.versions import PublishedTable

# Ad keys per salt bucket, used to spread an email's pairs across tasks in the self-join.
KEYS_PER_SLICE = 256
# Sketches of 2**14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def ad_audience_overlap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pairs of ad keys that have at least two paid leads in common."""
    touches = ReportPlan.open(spark, source, settings).touch_history
    return find_overlapping_audiences(
        filter_non_empty(filter_not_null(touches, "ad_key"), "email")
    )


def find_overlapping_audiences(touches: DataFrame) -> DataFrame:
    """Find the exact set of ``ad_key`` pairs that share two or more ``email`` values.

    A full self-join on email would be quadratic for hot keys such as placeholder addresses. Two
    ad keys that share two emails must share one that is not the most frequent email of either.
    Each key's most frequent email is therefore excluded from candidate generation and checked
    only for the candidate pairs.
    This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
    """
    audiences = materialize(touches.select("ad_key", "email").distinct())
    email_counts = (
        audiences.groupBy("email").agg(count("*").alias("keys")).where("keys > 1")
    )
    shared_emails = materialize(lookup_join(audiences, email_counts, ["email"]))
    ad_key_stats = materialize(
        shared_emails.groupBy("ad_key")
        .agg(F.max(struct("keys", "email")).alias("widest"))
        .join(audiences.groupBy("ad_key").agg(count("*").alias("audience")), "ad_key")
    )
    prefixes = lookup_join(shared_emails, ad_key_stats, ["ad_key"]).where(
        "email != widest.email"
    )

    pairs = _count_common_emails(prefixes)
    for side in "ab":
        side_stats = ad_key_stats.toDF(
            f"key_{side}", f"widest_{side}", f"audience_{side}"
        )
        pairs = lookup_join(pairs, side_stats, [f"key_{side}"])
    # Of the two excluded emails, only the less frequent one can also belong to the other key.
    other_key = expr("IF(widest_a < widest_b, key_b, key_a)")
    lookup_cols = {"ad_key": other_key, "email": least("widest_a", "widest_b")["email"]}
    return (
        lookup_join(
            pairs.withColumns(lookup_cols), shared_emails, list(lookup_cols), "left"
        )
        .withColumn("shared", col("count") + flag(isnotnull("keys")))
        .where("shared >= 2")
        .select("key_a", "key_b", "shared", "audience_a", "audience_b")
        .withColumn("jaccard", expr("shared / (audience_a + audience_b - shared)"))
    )


def _count_common_emails(members: DataFrame) -> DataFrame:
    sides = (
        members.select("email", "keys", col("ad_key").alias(f"key_{side}"))
        for side in "ab"
    )
    num_salt_buckets = ceil(col("keys") / KEYS_PER_SLICE).cast("int")
    return (
        salted_join(*sides, ["email", "keys"], num_salt_buckets)
        .where("key_a < key_b")
        .groupBy("key_a", "key_b")
        .count()
    )


def form_performance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count paid leads and subsequent enrollments per inbound form.

    Includes forms that the report excludes.
    """
    feeds = Feeds.open(spark, source)
    responders = (
        inbound_touches(feeds["inbound"], settings)
        .where("is_paid AND touched_at IS NOT NULL")
        .groupBy(
            col("form").alias("from_source"), blank_to_null("email").alias("email")
        )
        .agg(
            count("*").alias("responses"),
            F.min(to_date("touched_at")).alias("first_date"),
        )
    )
    buyers = (
        filter_not_null(feeds["crm"], "mx_enrolled_on_date")
        .groupBy(normalize_email("prospect_email").alias("email"))
        .agg(F.max(to_date("mx_enrolled_on_date")).alias("last_sale_date"))
    )
    is_allowed = col("from_source").isin(*settings.inbound_forms).eqNullSafe(True)
    return (
        lookup_join(responders, buyers, ["email"], "left")
        .groupBy("from_source")
        .agg(
            is_allowed.alias("allowed"),
            F.sum("responses").alias("responses"),
            count("email").alias("leads"),
            count_if(col("last_sale_date") >= col("first_date")).alias("enrolled"),
        )
        .withColumn("enrollment_rate", try_divide("enrolled", "leads"))
    )


def approx_window_leads(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches and use them to estimate leads per ad key and requested window."""
    plan = ReportPlan.open(spark, source, settings)
    output_dir = output_dir or new_scratch_dir(spark, "sketches")
    PublishedTable(spark, output_dir).replace(
        build_daily_lead_sketches(plan.touch_history)
    )
    return estimate_leads_from_sketches(spark, plan.feeds, output_dir)


def estimate_leads_from_sketches(
    spark: SparkSession, source: Source, sketch_dir: str
) -> DataFrame:
    """Estimate leads for the requested windows without scanning touches.

    Reads the sketches written by ``approx_window_leads``.
    """
    windows = requested_windows(
        validate_requests(Feeds.open(spark, source)["report_control"])
    )
    return estimate_window_leads(PublishedTable(spark, sketch_dir).read(), windows)


def build_daily_lead_sketches(touches: DataFrame) -> DataFrame:
    """Return the touch count and a HyperLogLog sketch of emails per ad key and day."""
    # The sketch ignores empty strings, but an empty email counts as a lead, so use the join key,
    # which is never empty.
    email_sketch = hll_sketch_agg(email_join_key("email"), SKETCH_PRECISION)
    return (
        filter_not_null(touches, "ad_key", "email")
        .groupBy("ad_key", "touch_date")
        .agg(count("*").alias("touches"), email_sketch.alias("emails"))
    )


def estimate_window_leads(sketches: DataFrame, windows: DataFrame) -> DataFrame:
    return (
        assign_windows(sketches, "touch_date", windows)
        .groupBy("ad_key", *WINDOW_KEY)
        .agg(
            F.sum("touches").alias("touches"),
            hll_sketch_estimate(hll_union_agg("emails")).alias("leads_estimate"),
        )
        .select(*WINDOW_KEY, "ad_key", "touches", "leads_estimate")
    )
