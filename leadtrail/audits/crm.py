"""Reconcile sales, assignments and leads across the lead sources, the CRM and the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    to_date,
    when,
)

from leadtrail.functions.text import (
    pushdown_barrier,
    normalize_name,
    phone_digits,
    scrub_email,
)
from leadtrail.operators.conversions import attribute_conversions, in_reported_cohort
from leadtrail.operators.delivery import count_ads_per_key
from leadtrail.operators.enrollments import is_reported_product, latest_per_email
from leadtrail.operators.filters import filter_non_empty, in_date_range
from leadtrail.operators.funnel import in_roster_period
from leadtrail.operators.joins import lookup_join
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source


def enrollment_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each enrollee in the report month as counted or with the first exclusion reason."""
    plan = ReportPlan.open(spark, source, settings)
    exclusion_reason = when(
        ~is_reported_product(settings).eqNullSafe(True), "other_product"
    ).when(~in_date_range("sale_date", settings.window), "outside_window")
    enrolled = materialize(
        latest_per_email(plan.enrollment_rows).withColumn("refusal", exclusion_reason)
    )
    attributed = attribute_conversions(enrolled.where(isnull("refusal")), plan.touches)
    outcome = (
        when(isnull("ad_key"), "no_tag")
        .when(~in_reported_cohort(settings).eqNullSafe(True), "other_cohort")
        .when(isnull("ads"), "no_ad")
        .otherwise("counted")
    )
    matched = lookup_join(
        attributed, count_ads_per_key(plan.ad_totals), ["ad_key"], "left"
    )
    return (
        enrolled.join(
            matched.select("email", "ad_key", outcome.alias("outcome")), "email", "left"
        )
        .withColumn("verdict", coalesce("refusal", "outcome", lit("no_touch")))
        .select("email", "product", "sale_date", "ad_key", "verdict")
    )


def off_roster_assignments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return assignments excluded from the funnel by the roster check, with the reason.

    ``last_day`` marks assignments made on the final day of a roster period, which ends at 00:00.
    ``counted_elsewhere`` indicates whether the prospect is still counted under another owner.
    """
    plan = ReportPlan.open(spark, source, settings)
    staff = (
        plan.feeds["roster"]
        .select(normalize_name("lead_owner").alias("owner"))
        .distinct()
    )
    in_period_dates = to_date("assigned_at").between(
        to_date("effective_from"), to_date("effective_to")
    )
    reason = (
        when(count("is_staff") == 0, "unknown_owner")
        .when(count("is_seller") == 0, "other_team")
        .when(F.max(in_period_dates), "last_day")
        .otherwise("outside_period")
    )
    # Each partition has one row per owner, regardless of the prospect's activity count.
    prospect_window = Window.partitionBy("prospect_id")
    return (
        lookup_join(
            plan.assignments, staff.withColumn("is_staff", lit(True)), ["owner"], "left"
        )
        .join(plan.periods.withColumn("is_seller", lit(True)), "owner", "left")
        .groupBy("prospect_id", "owner", "assigned_at")
        .agg(reason.alias("reason"), (count_if(in_roster_period()) > 0).alias("counts"))
        .withColumn("counted_elsewhere", F.max("counts").over(prospect_window))
        .where("NOT counts")
        .drop("counts")
    )


def leads_missing_in_crm(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return paid leads with no email or phone match in the CRM, for sales follow-up."""
    plan = ReportPlan.open(spark, source, settings)
    crm = plan.feeds["crm"]
    # Deduplicate before cleaning, since the CRM log repeats a prospect's contacts on every row.
    known_emails = (
        crm.select(
            explode(array("prospect_email", "mx_alternate_email_id")).alias("email")
        )
        .distinct()
        .withColumn("email", pushdown_barrier(scrub_email("email")))
    )
    known_phones = (
        crm.select("phone")
        .distinct()
        .withColumn(
            "phone", pushdown_barrier(phone_digits("phone", settings.phone_length))
        )
        .where("phone != ''")
        .distinct()
        .withColumn("phone_is_known", lit(True))
    )
    touches = filter_non_empty(plan.touch_history, "email")
    unmatched_touches = lookup_join(touches, known_emails, ["email"], "left_anti")
    return (
        lookup_join(unmatched_touches, known_phones, ["phone"], "left")
        .groupBy("email")
        .agg(
            F.min("touched_at").alias("first_touch_at"),
            F.max("touched_at").alias("last_touch_at"),
            count_distinct("ad_key").alias("ad_keys"),
            F.max("is_qualified").alias("is_qualified"),
            count("phone_is_known").alias("known_phones"),
        )
        .where("known_phones = 0")
        .drop("known_phones")
    )
