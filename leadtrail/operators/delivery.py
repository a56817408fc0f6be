"""Ad delivery metrics: spend, impressions and clicks per ad."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from leadtrail.functions.numbers import null_to_zero, sum_money
from leadtrail.functions.payloads import json_field
from leadtrail.functions.text import pushdown_barrier, normalize_ad_key, normalize_name
from leadtrail.operators.filters import filter_not_null
from leadtrail.settings import Settings

AD_ATTRIBUTE_COLUMNS = (
    "ad_name",
    "ad_group_id",
    "ad_group_name",
    "campaign_id",
    "campaign_name",
    "platform",
)
DELIVERY_MEASURES = ("impressions", "link_clicks", "spend")

DELIVERY_KEY = ("ad_id", "delivery_date")
# For each ad and date, the version that sorts last by these columns is the current one.
VERSION_ORDER = (
    "loaded_at",
    "cost",
    "impressions",
    "outbound_clicks",
    "ad_name",
    "campaign_name",
)


def is_tracked_ad(settings: Settings) -> Column:
    """Check whether a delivery row belongs to the reported platform and campaigns."""
    in_campaigns = col("campaign_name").isin(*settings.campaigns)
    return (col("platform") == settings.platform) & in_campaigns


def ad_delivery(ads: DataFrame, settings: Settings) -> DataFrame:
    """Return delivery rows for tracked ads. Link clicks are outbound (off-platform) clicks."""
    return (
        ads.where(is_tracked_ad(settings))
        .withColumn("campaign_id", json_field("raw_payload", "campaign_id"))
        .withColumnsRenamed({"outbound_clicks": "link_clicks", "cost": "spend"})
        .drop("raw_payload", "inline_link_clicks")
    )


def ad_totals(delivery: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivery to one row per ad. A renamed ad uses the name that sorts first."""
    totals = delivery.groupBy(*by, "ad_id").agg(
        *(F.min(column).alias(column) for column in AD_ATTRIBUTE_COLUMNS),
        F.sum("impressions").alias("impressions"),
        null_to_zero(F.sum("link_clicks")).alias("link_clicks"),
        sum_money("spend").alias("spend"),
    )
    ad_key = normalize_ad_key("ad_name").alias("ad_key")
    return totals.select(
        *by, "ad_id", *AD_ATTRIBUTE_COLUMNS, ad_key, *DELIVERY_MEASURES
    )


def with_row_ad_key(ads: DataFrame) -> DataFrame:
    """Derive ``ad_key`` from each row's own ``ad_name``, dropping rows where the name is null."""
    ad_key = pushdown_barrier(normalize_ad_key("ad_name"))
    return filter_not_null(ads, "ad_name").withColumn("ad_key", ad_key)


def count_ads_per_key(totals: DataFrame) -> DataFrame:
    """Count the ``ads`` that share each ad key in a report."""
    return (
        filter_not_null(totals, "ad_key").groupBy("ad_key").agg(count("*").alias("ads"))
    )


def campaign_per_key(ads: DataFrame) -> DataFrame:
    """Return the lexicographically smallest normalized ``campaign_name`` for each ad key."""
    ad_campaigns = (
        filter_not_null(ads, "campaign_name")
        .select("ad_name", "campaign_name")
        .distinct()
    )
    campaign = F.min(normalize_name("campaign_name")).alias("campaign_name")
    return with_row_ad_key(ad_campaigns).groupBy("ad_key").agg(campaign)


def delivery_versions(ads: DataFrame) -> DataFrame:
    """Select delivery rows with a non-null ad ID and date, as input for ``current_delivery``."""
    return filter_not_null(ads, "ad_id", "date").select(
        "ad_id",
        col("date").alias("delivery_date"),
        *VERSION_ORDER,
        col("loaded_at").alias("first_loaded_at"),
    )


def current_delivery(versions: DataFrame) -> DataFrame:
    """Keep the last loaded version for each ad and date, which fully replaces earlier versions."""
    return (
        versions.groupBy(*DELIVERY_KEY)
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("current"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select(*DELIVERY_KEY, "current.*", "first_loaded_at")
    )
