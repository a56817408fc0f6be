"""Trends in ad spend, leads and ad names over the full history.

Window functions run on data already reduced to one row per key and date, so window partition
size is bounded by the number of dates, even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    expr,
    lag,
    least,
    posexplode,
    size,
    sort_array,
    unix_date,
    when,
)

from leadtrail.functions.numbers import (
    MONEY,
    flag,
    null_to_zero,
    rounded_ratio,
    sum_money,
)
from leadtrail.functions.ordering import descending_time_key
from leadtrail.functions.text import normalize_ad_key
from leadtrail.functions.times import month_start
from leadtrail.operators.delivery import with_row_ad_key
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import union_all
from leadtrail.operators.ranking import first_per_key
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source

MIN_ZERO_LEAD_DAYS = 3
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
ANOMALY_FACTOR = 3


def daily_ad_performance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily and month-to-date spend and leads per ad key."""
    mtd_window = Window.partitionBy("ad_key", month_start("report_date")).orderBy(
        "report_date"
    )
    return (
        compute_daily_metrics(ReportPlan.open(spark, source, settings))
        .withColumns(
            {
                "mtd_spend": F.sum("spend").over(mtd_window).cast(MONEY),
                "mtd_leads": F.sum("new_leads").over(mtd_window),
            }
        )
        .withColumn(
            "mtd_cost_per_lead", rounded_ratio("mtd_spend", "mtd_leads", places=2)
        )
        .drop("new_leads")
    )


def monthly_ad_change(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare spend and leads month over month for each ad key.

    A ``cost_ratio`` above 1 means that the cost per lead increased.
    """
    monthly_metrics = (
        compute_daily_metrics(ReportPlan.open(spark, source, settings))
        .groupBy("ad_key", month_start("report_date").alias("month_start"))
        .agg(sum_money("spend").alias("spend"), F.sum("new_leads").alias("leads"))
    )
    by_month = Window.partitionBy("ad_key").orderBy("month_start")
    is_consecutive = lag("month_start").over(by_month) == add_months("month_start", -1)
    with_previous = monthly_metrics.withColumns(
        {
            "previous_spend": when(is_consecutive, lag("spend").over(by_month)),
            "previous_leads": when(is_consecutive, lag("leads").over(by_month)),
        }
    )
    cost = col("spend").cast("double") / col("leads")
    previous_cost = col("previous_spend").cast("double") / col("previous_leads")
    is_comparable = least("spend", "leads", "previous_spend", "previous_leads") > 0
    return with_previous.withColumn(
        "cost_ratio", when(is_comparable, cost / previous_cost)
    )


def spend_without_leads(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of consecutive days on which an ad key had spend but no leads.

    These indicate broken tracking or wasted spend.
    """
    daily_metrics = compute_daily_metrics(ReportPlan.open(spark, source, settings))
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("ad_key").orderBy("report_date")
    )
    return (
        daily_metrics.where("spend > 0 AND leads = 0")
        .withColumn("run", date_sub("report_date", row_number))
        .groupBy("ad_key", "run")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count("*").cast("int").alias("dry_days"),
            sum_money("spend").alias("spend"),
        )
        .where(col("dry_days") >= MIN_ZERO_LEAD_DAYS)
        .drop("run")
    )


def spend_anomalies(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days when an ad spent over 3x, or under a third of, its trailing two-week median."""
    daily_spend = (
        filter_not_null(Feeds.open(spark, source)["ads"], "ad_id", "date", "cost")
        .groupBy("ad_id", col("date").alias("delivery_date"))
        .agg(sum_money("cost").alias("spend"))
    )
    by_day = Window.partitionBy("ad_id").orderBy(unix_date("delivery_date"))
    recent = sort_array(
        collect_list("spend").over(by_day.rangeBetween(-BASELINE_DAYS, -1))
    )
    median = expr(
        "(get(recent, (size(recent) - 1) DIV 2) + get(recent, size(recent) DIV 2)) / 2"
    )
    spend = col("spend")
    baseline = col("baseline")
    direction = when(spend > baseline * ANOMALY_FACTOR, "spike").when(
        spend * ANOMALY_FACTOR < baseline, "drop"
    )
    return (
        daily_spend.withColumn("recent", recent)
        .withColumns(
            {"baseline": median.cast("decimal(19,3)"), "baseline_days": size("recent")}
        )
        .withColumn("direction", direction)
        .where(col("baseline_days") >= MIN_BASELINE_DAYS)
        .where("baseline > 0 AND direction IS NOT NULL")
        .drop("recent")
    )


def ad_name_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's name history, numbered chronologically.

    ``key_changed`` flags renames after which its leads are attributed to a different ad key.
    """
    ads = filter_not_null(Feeds.open(spark, source)["ads"], "ad_id", "date", "ad_name")
    daily_names = first_per_key(
        ads, ["ad_id", "date"], descending_time_key("loaded_at"), "ad_name"
    )
    by_day = Window.partitionBy("ad_id").orderBy("date")
    is_renamed = ~col("ad_name").eqNullSafe(lag("ad_name").over(by_day))
    previous_key = lag("ad_key").over(Window.partitionBy("ad_id").orderBy("spell_no"))
    return (
        daily_names.withColumn("opens_spell", flag(is_renamed))
        .withColumn("spell_no", F.sum("opens_spell").over(by_day))
        .groupBy("ad_id", "spell_no", "ad_name")
        .agg(
            normalize_ad_key("ad_name").alias("ad_key"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("key_changed", coalesce(previous_key, "ad_key") != col("ad_key"))
    )


def compute_daily_metrics(plan: ReportPlan) -> DataFrame:
    """Compute platform ``spend``, ``leads`` and ``new_leads`` per ad key and date.

    ``new_leads`` counts each lead only on its first touch date in the month. It is additive, so
    a running sum gives month-to-date distinct counts without a self-join.
    """
    platform_ads = plan.feeds["ads"].where(col("platform") == plan.settings.platform)
    ad_spend = with_row_ad_key(filter_not_null(platform_ads, "date")).select(
        "ad_key", col("date").alias("report_date"), "cost"
    )
    daily_leads = (
        filter_not_null(plan.touch_history, "ad_key")
        .groupBy("email", "ad_key", month_start("touch_date"))
        .agg(sort_array(collect_set("touch_date")).alias("dates"))
        .select(
            "ad_key", "email", posexplode("dates").alias("earlier_days", "report_date")
        )
    )
    return (
        union_all([ad_spend, daily_leads])
        .groupBy("ad_key", "report_date")
        .agg(
            sum_money(null_to_zero("cost")).alias("spend"),
            count("email").alias("leads"),
            count(when(col("earlier_days") == 0, col("email"))).alias("new_leads"),
        )
    )
