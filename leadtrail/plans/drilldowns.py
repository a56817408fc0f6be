"""Drill-down queries for tracing report metrics back to their source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from leadtrail.operators import conversions, enrollments, funnel, leads
from leadtrail.operators.tags import resolve_ad_alias
from leadtrail.plans.report_plan import TOUCH_COLUMNS, ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source


def ad_delivery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the delivery rows summed for the report window, including resent and restated rows."""
    return ReportPlan.open(spark, source, settings).delivery


def tag_resolution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every tracking tag ever received, with its touch count and resolved ad key."""
    plan = ReportPlan.open(spark, source, settings)
    tag_counts = (
        plan.touch_log.where(isnotnull("utm_medium"))
        .groupBy("utm_medium")
        .agg(count("*").alias("touches"))
    )
    resolved = resolve_ad_alias(tag_counts, plan.corrections)
    return resolved.select("utm_medium", "tag_key", "ad_key", "aliased", "touches")


def paid_touches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cleaned paid touches for all channels and dates, with their qualification flag."""
    touches = ReportPlan.open(spark, source, settings).touch_history
    return touches.select(*TOUCH_COLUMNS, "touched_at", "touch_date")


def lead_identities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct identities per ad key, with channel and qualification flags."""
    return leads.dedupe_identities(ReportPlan.open(spark, source, settings).touches)


def touch_index(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ad keys each email (``e:``) and phone (``p:``) touched in the report window."""
    return funnel.build_touch_index(ReportPlan.open(spark, source, settings).touches)


def month_enrollments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all CRM enrollment rows for sales in the report month, including superseded rows."""
    return ReportPlan.open(spark, source, settings).enrollment_rows


def latest_enrollments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest enrollment for each buyer in the report month."""
    enrollment_rows = month_enrollments(spark, source, settings)
    return enrollments.latest_enrollments(enrollment_rows, settings).drop("sale_month")


def conversion_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sale's candidate ad keys, by email (tier 1), alternate email (2) or phone (3)."""
    plan = ReportPlan.open(spark, source, settings)
    touches = materialize(plan.touches.select("ad_key", "email", "phone"))
    return conversions.conversion_candidates(plan.sales, touches)


def conversion_winners(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the attributed ad key and the lead age in months for each matched sale."""
    return ReportPlan.open(spark, source, settings).winners


def activity_window(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the funnel's CRM activity for the report window, with cleaned owners and contacts."""
    return ReportPlan.open(spark, source, settings).activity


def first_assignments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first assignment per prospect and owner in the report window, rostered or not."""
    return ReportPlan.open(spark, source, settings).assignments


def roster_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each assignment joined to every matching roster period."""
    return ReportPlan.open(spark, source, settings).roster_matches


def assigned_prospects(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return prospects assigned to a sales rep on the roster at the time, with one owner each."""
    return funnel.latest_roster_match(roster_matches(spark, source, settings))


def prospect_contacts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each assigned prospect's contact join keys and the funnel stages it reached."""
    return ReportPlan.open(spark, source, settings).contacts


def prospect_ad_links(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ad keys each assigned prospect touched, and whether email or phone matched."""
    plan = ReportPlan.open(spark, source, settings)
    return funnel.prospect_ad_links(
        plan.contacts, materialize(funnel.build_touch_index(plan.touches))
    )
