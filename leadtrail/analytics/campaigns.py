"""Campaign-level metrics for the report window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from leadtrail.functions.numbers import null_to_zero, rounded_ratio, sum_money
from leadtrail.operators.conversions import attribute_conversions, in_reported_cohort
from leadtrail.operators.delivery import DELIVERY_MEASURES
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import lookup_join, union_all
from leadtrail.operators.reach import ReachIndex
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

ROLLUP_KEY = ("rollup_level", "campaign_name", "ad_group_id")
TOP_ADS = 5


def campaign_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up delivery, leads and conversions by ad group, by campaign and overall.

    Unlike the report's TOTAL row, each row counts distinct people, so the counts are not
    additive across levels.
    """
    plan = ReportPlan.open(spark, source, settings)
    level = col("rollup_level")
    ads = (
        materialize(
            plan.ad_totals.select("ad_key", *ROLLUP_KEY[1:], *DELIVERY_MEASURES)
        )
        .withColumn("rollup_level", explode(lit(["ad_group", "campaign", "total"])))
        .withColumn("campaign_name", when(level != "total", col("campaign_name")))
        .withColumn("ad_group_id", when(level == "ad_group", col("ad_group_id")))
        .withColumn("ads", lit(1))
    )
    groups_by_key = (
        filter_not_null(ads, "ad_key").select("ad_key", *ROLLUP_KEY).distinct()
    )

    touches = materialize(plan.touches.select("ad_key", "email", "phone"))
    audiences = (
        filter_not_null(touches, "ad_key", "email").select("ad_key", "email").distinct()
    )
    leads = ReachIndex(groups_by_key, "ad_key", ROLLUP_KEY).totals(
        audiences.withColumn("leads", lit(1)), "email", ["leads"]
    )
    conversions_by_key = (
        attribute_conversions(plan.sales, touches)
        .where(in_reported_cohort(settings))
        .groupBy("ad_key")
        .agg(F.count("*").alias("conversions"))
    )
    return (
        union_all(
            [ads, leads, lookup_join(groups_by_key, conversions_by_key, ["ad_key"])]
        )
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.sum("ads").alias("ads"),
            sum_money("spend").alias("spend"),
            F.sum("impressions").alias("impressions"),
            F.sum("link_clicks").alias("link_clicks"),
            null_to_zero(F.sum("leads")).alias("leads"),
            null_to_zero(F.sum("conversions")).alias("conversions"),
        )
        .withColumn("cost_per_lead", rounded_ratio("spend", "leads", places=2))
    )


def top_ads_per_campaign(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five ads with the lowest cost per qualified lead in each campaign."""
    plan = ReportPlan.open(spark, source, settings)
    ads = lookup_join(
        plan.ad_totals.where("spend > 0"),
        plan.lead_metrics.where("qualified > 0"),
        ["ad_key"],
    )
    cost_rank_window = Window.partitionBy("campaign_name").orderBy(
        *_high_precision_divide("spend", "qualified"),
        desc("qualified"),
        asc_nulls_last("ad_id"),
    )
    return (
        # Spark applies this limit in each task before the shuffle, so only top rows are shuffled.
        ads.withColumn("place", row_number().over(cost_rank_window))
        .where(col("place") <= TOP_ADS)
        .select("campaign_name", "place", "ad_id", "ad_name", "spend", "qualified")
        .withColumn("cost_per_qualified", rounded_ratio("spend", "qualified", places=0))
    )


def _high_precision_divide(amount: str, count: str) -> list[Column]:
    """Return ``amount / count`` as whole cents and a fractional part with 25 decimal places.

    The result uses two columns because a single decimal cannot hold that precision.
    """
    cents = f"CAST({amount} * 100 AS BIGINT)"
    fraction = (
        f"CAST({cents} % {count} AS DECIMAL(24, 12)) / CAST({count} AS DECIMAL(12, 0))"
    )
    return [expr(f"{cents} DIV {count}"), expr(fraction)]
