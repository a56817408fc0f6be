"""Audit why touches are excluded from the report and why leads fail qualification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from leadtrail.functions.text import letters_only
from leadtrail.operators.delivery import count_ads_per_key
from leadtrail.operators.filters import in_date_range
from leadtrail.operators.joins import union_all
from leadtrail.operators.tags import resolve_ad_alias
from leadtrail.operators.touches import (
    application_touches,
    filter_paid,
    inbound_touches,
)
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source


def touch_filter_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all lead source rows by channel and status (counted or first exclusion reason)."""
    plan = ReportPlan.open(spark, source, settings)
    exclusion_reason = (
        when(isnull("touched_at"), "no_time")
        .when(~in_date_range("touch_date", settings.window), "outside_window")
        .when(expr("is_paid IS NOT TRUE"), "unpaid_source")
        .when(expr("is_tracked IS NOT TRUE"), "other_form")
        .when(isnull("utm_medium"), "no_tag")
    )
    contact_status = (
        when(isnotnull("email"), "counted")
        .when(isnotnull("phone"), "phone_only")
        .otherwise("no_contact")
    )
    counts_by_tag = (
        plan.touch_log.withColumns(
            {"refusal": exclusion_reason, "contact": contact_status}
        )
        .withColumn("utm_medium", when(isnull("refusal"), col("utm_medium")))
        .groupBy("channel", "refusal", "utm_medium", "contact")
        .count()
    )
    status = coalesce("refusal", when(isnull("ads"), "no_ad"), "contact")
    channel_total = F.sum("row_count").over(Window.partitionBy("channel"))
    return (
        resolve_ad_alias(counts_by_tag, plan.corrections)
        .join(count_ads_per_key(plan.ad_totals), "ad_key", "left")
        .groupBy("channel", status.alias("verdict"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", col("row_count") / channel_total)
    )


def qualification_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count paid forms and applications by qualification status.

    A ``near_miss`` differs from the target expertise only in case or non-letter characters.
    """
    feeds = Feeds.open(spark, source)
    inbound = inbound_touches(feeds["inbound"], settings)
    applications = application_touches(feeds["applications"], settings)
    touches = union_all(
        [
            inbound.withColumn("target", lit(settings.inbound_expertise)),
            applications.withColumn("target", lit(settings.application_expertise)),
        ]
    )
    is_near_miss = letters_only("expertise") == letters_only("target")
    status = (
        when(isnull("expertise"), "no_expertise")
        .when(
            ~col("in_field"), when(is_near_miss, "near_miss").otherwise("other_field")
        )
        .when(isnull("experience"), "no_experience")
        .when(col("is_qualified") == 0, "student")
        .otherwise("qualified")
    )
    return (
        filter_paid(touches)
        .groupBy("channel", status.alias("verdict"))
        .agg(count("*").alias("touches"), count_distinct("email").alias("leads"))
    )
