"""The ad report and its underlying per-ad tables for the configured report window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.operators import conversions, funnel
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source


def ad_performance_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return spend, leads, funnel stages, enrollments and unit costs per ad, plus a TOTAL row."""
    return ReportPlan.open(spark, source, settings).report().orderBy("row_no")


def ad_outcome_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report's additive metrics per ad, for downstream aggregation."""
    plan = ReportPlan.open(spark, source, settings)
    return plan.outcome_counts(plan.rows())


def ad_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return delivery totals and the attribution join key for each ad in the tracked campaigns."""
    return ReportPlan.open(spark, source, settings).ad_totals


def lead_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count leads per ad key: by channel, captured overall, request-generated and qualified."""
    return ReportPlan.open(spark, source, settings).lead_metrics


def conversion_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count enrollments per ad key by product and lead age, attributing each to a single key."""
    attributed = ReportPlan.open(spark, source, settings).winners
    counts = conversions.count_cohort_conversions(attributed, settings)
    return conversions.total_conversions(counts, settings)


def sales_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count assigned prospects and their stages per ad key, crediting every key they touched."""
    plan = ReportPlan.open(spark, source, settings)
    return funnel.sales_funnel(
        plan.contacts, materialize(funnel.build_touch_index(plan.touches))
    )
