"""Time-to-enrollment analysis across all lead ages, beyond the report's two cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    expr,
    product,
    to_date,
    when,
)

from leadtrail.functions.times import month_lag, month_start
from leadtrail.operators.enrollments import prospect_dates
from leadtrail.operators.filters import filter_not_null
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source


def lead_cohort_triangle(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count enrollments by monthly lead cohort and months since lead creation."""
    prospects = prospect_dates(Feeds.open(spark, source)["crm"])
    by_cohort = Window.partitionBy("cohort_month")
    return (
        filter_not_null(prospects, "created_at")
        .groupBy(
            month_start("created_at").alias("cohort_month"),
            month_lag("created_at", "enrolled_at").alias("month_lag"),
        )
        .count()
        .withColumn("cohort_size", F.sum("count").over(by_cohort))
        .where("month_lag >= 0")
        .select(
            "cohort_month", "month_lag", "cohort_size", col("count").alias("enrolled")
        )
        .withColumn(
            "cumulative_enrolled",
            F.sum("enrolled").over(by_cohort.orderBy("month_lag")),
        )
        .withColumn("cumulative_rate", col("cumulative_enrolled") / col("cohort_size"))
    )


def enrollment_survival(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of leads enrolled by each age in days.

    Leads that had not enrolled by the latest CRM activity date are right-censored: they count
    as at risk until that date rather than as leads that never enroll.
    """
    crm = Feeds.open(spark, source)["crm"]
    study_end = crm.agg(to_date(F.max("modified_on"))).scalar()
    sale_date = to_date("enrolled_at")
    counts_by_age = (
        prospect_dates(crm)
        .withColumn("has_enrolled", (sale_date <= study_end).eqNullSafe(True))
        .withColumn(
            "last_seen", when(col("has_enrolled"), sale_date).otherwise(study_end)
        )
        .withColumn("age_days", datediff("last_seen", to_date("created_at")))
        .where("age_days >= 0")
        .groupBy("age_days")
        .agg(
            count_if("has_enrolled").alias("enrolled"),
            count_if(~col("has_enrolled")).alias("censored"),
        )
    )
    # Unpartitioned windows are safe here because the input has only one row per age in days.
    at_risk = F.sum(expr("enrolled + censored")).over(Window.orderBy(desc("age_days")))
    survival_prob = product(expr("1 - enrolled / at_risk")).over(
        Window.orderBy("age_days")
    )
    risk_table = counts_by_age.select(
        "age_days", at_risk.alias("at_risk"), "enrolled", "censored"
    )
    return risk_table.withColumn("enrolled_share", 1 - survival_prob)
