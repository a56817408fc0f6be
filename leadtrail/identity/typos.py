"""Detect attribution lost to email typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from leadtrail.functions.text import scrub_email
from leadtrail.operators.similarity import fuzzy_match
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source


def email_typo_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each lead email missing from the CRM with every CRM email at edit distance 1."""
    plan = ReportPlan.open(spark, source, settings)
    crm_emails = materialize(
        plan.feeds["crm"]
        .where(col("prospect_email").contains("@"))
        .groupBy(scrub_email("prospect_email").alias("crm_email"))
        .agg((count("mx_enrolled_on_date") > 0).alias("enrolled"))
    )
    unmatched = materialize(
        plan.touch_history.where(col("email").contains("@"))
        .groupBy(col("email").alias("touch_email"))
        .agg(count("*").alias("touches"))
        .join(crm_emails, col("touch_email") == col("crm_email"), "left")
        .where(isnull("crm_email"))
        .select("touch_email", "touches")
    )
    return (
        fuzzy_match(
            unmatched.select("touch_email"), crm_emails.select("crm_email"), max_edits=1
        )
        .withColumnsRenamed({"probe": "touch_email", "known": "crm_email"})
        .join(unmatched, "touch_email")
        .join(crm_emails, "crm_email")
        .select("touch_email", "crm_email", "touches", "enrolled")
    )
