"""The report's funnel metrics, grouped by seller instead of by ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    sequence,
    to_date,
)

from leadtrail.functions.times import date_literal
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.funnel import (
    STAGE_COUNTS,
    STAGE_FLAGS,
    latest_roster_match,
    stage_flags,
)
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.settings import DEFAULTS, DateRange, Settings
from leadtrail.sources.feeds import Source


def owner_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return roster days, assigned prospects and funnel stage counts per rostered seller."""
    plan = ReportPlan.open(spark, source, settings)
    changes = plan.activity.where(col("event") == settings.stage_event)
    counts_by_owner = (
        latest_roster_match(plan.roster_matches)
        .join(
            changes.groupBy("prospect_id").agg(*stage_flags(settings)),
            "prospect_id",
            "left",
        )
        .groupBy("owner")
        .agg(
            F.count("*").alias("assigned"),
            *(
                F.sum(flag).alias(count)
                for flag, count in zip(STAGE_FLAGS, STAGE_COUNTS)
            ),
        )
    )
    return (
        count_roster_days(plan.periods, settings.window)
        .join(counts_by_owner, "owner", "left")
        .fillna(0)
        .withColumn("assigned_per_day", col("assigned") / col("roster_days"))
    )


def count_roster_days(periods: DataFrame, date_range: DateRange) -> DataFrame:
    """Count each owner's distinct roster days in ``date_range``. Periods may overlap."""
    day = col("day")
    days = sequence(
        date_literal(date_range.from_date), date_literal(date_range.to_date)
    )
    return (
        filter_not_null(periods, "owner")
        .withColumn("day", explode(days))
        .where(
            day.between(
                to_date("effective_from"), coalesce(to_date("effective_to"), day)
            )
        )
        .groupBy("owner")
        .agg(count_distinct(day).cast("int").alias("roster_days"))
    )
