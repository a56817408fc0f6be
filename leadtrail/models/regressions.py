"""Per-campaign and per-ad linear regressions, fitted in closed form with Spark aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from leadtrail.functions.numbers import null_to_zero
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import lookup_join
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source

MIN_ADS_PER_FIT = 3
MIN_DAYS_PER_FIT = 7
ZERO_TOLERANCE = 1e-9


def spend_response(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ln(leads) = intercept + elasticity * ln(spend) across each campaign's ads.

    An elasticity below 1 means diminishing returns: doubling spend less than doubles the leads.
    """
    plan = ReportPlan.open(spark, source, settings)
    ads = lookup_join(
        plan.ad_totals.where("spend > 0"),
        plan.lead_metrics.where("leads_captured > 0"),
        ["ad_key"],
    )
    x, y = ln("spend"), ln("leads_captured")
    can_fit = (count("*") >= MIN_ADS_PER_FIT) & (F.min(x) < F.max(x))
    has_variance = can_fit & (F.min(y) < F.max(y))
    return ads.groupBy("campaign_name").agg(
        count("*").alias("ads"),
        when(has_variance, regr_intercept(y, x))
        .when(can_fit, F.min(y))
        .alias("intercept"),
        when(has_variance, regr_slope(y, x)).when(can_fit, 0.0).alias("elasticity"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )


def ad_fatigue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress each ad's click-through rate on its age in days. A negative slope indicates fatigue.

    Days are weighted by impressions, since rates based on few impressions are noisy.
    """
    daily_metrics = (
        filter_not_null(Feeds.open(spark, source)["ads"], "ad_id", "date")
        .groupBy("ad_id", "date")
        .agg(
            F.sum("impressions").alias("views"),
            null_to_zero(F.sum("outbound_clicks")).alias("clicks"),
        )
        .where("views > 0")
        .withColumn(
            "age", datediff("date", F.min("date").over(Window.partitionBy("ad_id")))
        )
    )
    # Solve the normal equations with integer-valued decimals so that terms cancel exactly.
    views, clicks, age = (
        col(name).cast("decimal(19,0)") for name in ("views", "clicks", "age")
    )
    w = F.sum(views)
    wx = F.sum(views * age)
    wxx = F.sum(views * age * age)
    wy = 100 * F.sum(clicks)
    wxy = 100 * F.sum(clicks * age)
    determinant = (w * wxx - wx * wx).cast("double")
    return (
        daily_metrics.groupBy("ad_id")
        .agg(
            count("*").cast("int").alias("active_days"),
            F.sum("views").alias("impressions"),
            _snap_to_zero(try_divide(wxx * wy - wx * wxy, determinant)).alias(
                "start_ctr"
            ),
            _snap_to_zero(try_divide(w * wxy - wx * wy, determinant)).alias(
                "daily_change"
            ),
        )
        .where(col("active_days") >= MIN_DAYS_PER_FIT)
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
