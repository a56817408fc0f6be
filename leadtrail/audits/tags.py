"""Audit mismatches between delivered ads and the tracking tags recorded on touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from leadtrail.functions.payloads import json_entries
from leadtrail.operators.delivery import (
    count_ads_per_key,
    is_tracked_ad,
    with_row_ad_key,
)
from leadtrail.operators.filters import filter_non_empty, filter_not_null, in_date_range
from leadtrail.operators.ranking import first_per_key
from leadtrail.operators.similarity import fuzzy_match
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

MAX_TAG_EDITS = 2
LEAD_ACTION = "lead"


def unmatched_tags(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ad keys whose paid touches match no report row, with the likely cause.

    A key is ``renamed`` if its ad is reported under another name, ``out_of_scope`` if it ran
    only in other campaigns or on other dates, and ``unknown`` if no ad ever used it.
    """
    plan = ReportPlan.open(spark, source, settings)
    in_scope = is_tracked_ad(settings) & in_date_range("date", settings.window)
    ad_names = (
        plan.feeds["ads"].select("ad_name", in_scope.alias("in_scope")).distinct()
    )
    causes = (
        with_row_ad_key(ad_names)
        .groupBy("ad_key")
        .agg(
            when(F.max("in_scope"), "renamed").otherwise("out_of_scope").alias("cause")
        )
    )
    return (
        filter_not_null(plan.touches, "ad_key")
        .groupBy("ad_key")
        .agg(count("*").alias("touches"), count_distinct("email").alias("leads"))
        .join(count_ads_per_key(plan.ad_totals), "ad_key", "left")
        .where(isnull("ads"))
        .join(causes, "ad_key", "left")
        .select("ad_key", "cause", "touches", "leads")
        .fillna({"cause": "unknown"})
    )


def alias_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest aliases by fuzzy matching each unknown tag to the closest ad name.

    ``equally_near`` above 1 indicates a tie in edit distance that needs manual review.
    """
    plan = ReportPlan.open(spark, source, settings)
    ad_names = with_row_ad_key(plan.feeds["ads"].select("ad_name").distinct())
    known_keys = materialize(
        filter_non_empty(ad_names.select("ad_key").distinct(), "ad_key")
    )
    tags = filter_non_empty(_count_touches_per_key(plan.touch_history), "ad_key")
    unknown_tags = materialize(tags.join(known_keys, "ad_key", "left_anti"))
    matches_by_distance = (
        fuzzy_match(unknown_tags.select("ad_key"), known_keys, MAX_TAG_EDITS)
        .groupBy(col("probe").alias("tag_key"), "distance")
        .agg(F.min("known").alias("suggested_key"), count("*").alias("equally_near"))
    )
    return (
        first_per_key(
            matches_by_distance,
            ["tag_key"],
            "distance",
            "suggested_key",
            "equally_near",
        )
        .join(unknown_tags.withColumnRenamed("ad_key", "tag_key"), "tag_key")
        .select("tag_key", "suggested_key", "distance", "equally_near", "touches")
    )


def platform_lead_gap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare platform-reported leads with recorded paid touches for each ad key."""
    plan = ReportPlan.open(spark, source, settings)
    reported_leads = aggregate(
        "actions",
        lit(0).cast("long"),
        lambda total, action: total + _parse_reported_leads(action),
    )
    actions = json_entries("raw_payload", "actions", "action_type string, value string")
    counts_by_name = (
        plan.feeds["ads"]
        .where(col("platform") == settings.platform)
        .select("ad_name", actions.alias("actions"))
        .groupBy("ad_name")
        .agg(
            count_if(isnull("actions")).alias("unreadable_rows"),
            F.sum(reported_leads).alias("claimed_leads"),
        )
    )
    return (
        with_row_ad_key(counts_by_name)
        .groupBy("ad_key")
        .agg(
            *(F.sum(name).alias(name) for name in ("unreadable_rows", "claimed_leads"))
        )
        .join(_count_touches_per_key(plan.touch_history), "ad_key", "left")
        .fillna(0)
        .withColumn("gap", col("claimed_leads") - col("touches"))
    )


def _count_touches_per_key(touches: DataFrame) -> DataFrame:
    return touches.groupBy("ad_key").agg(count("*").alias("touches"))


def _parse_reported_leads(action: Column) -> Column:
    """Parse a lead action's count; return 0 for other actions or values that aren't 1-9 digits."""
    is_valid = (action["action_type"] == LEAD_ACTION) & action["value"].rlike(
        r"\A[0-9]{1,9}\z"
    )
    return when(is_valid, action["value"].try_cast("long")).otherwise(0)
