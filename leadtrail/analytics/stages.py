"""Prospect progression through the sales funnel stages, across all dates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    transform,
    trunc,
    when,
)

from leadtrail.functions.text import normalize_name
from leadtrail.functions.times import hours_between, month_start
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.funnel import STAGE_COUNTS
from leadtrail.operators.joins import lookup_join, union_all
from leadtrail.operators.medians import exact_median
from leadtrail.operators.timeline import Timeline
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Feeds, Source

FUNNEL_DEADLINE = timedelta(days=30)
STALE_AFTER_DAYS = 14
DELAY_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def prospect_stage_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each prospect's stages as contiguous SCD Type 2 periods for point-in-time lookups."""
    timeline = build_stage_timeline(Feeds.open(spark, source)["crm"], settings)
    history = timeline.with_number_and_next("spell_no", "valid_to", "valid_from")
    return history.rows.select(
        "prospect_id", "spell_no", "stage", "valid_from", "valid_to"
    )


def stage_transitions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the frequency of each stage transition and the hours spent in the source stage."""
    group_cols = ["from_stage", "to_stage"]
    timeline = build_stage_timeline(Feeds.open(spark, source)["crm"], settings)
    transitions = materialize(
        timeline.with_next("next", struct("stage", "valid_from"))
        .rows.where(isnotnull("next"))
        .select(
            "prospect_id",
            col("stage").alias("from_stage"),
            col("next.stage").alias("to_stage"),
            hours_between("valid_from", "next.valid_from").alias("hours"),
        )
    )
    total_exits = F.sum("moves").over(Window.partitionBy("from_stage"))
    return (
        transitions.groupBy(*group_cols)
        .agg(
            count("*").alias("moves"),
            count_distinct("prospect_id").alias("prospects"),
            avg("hours").alias("mean_hours"),
        )
        .withColumn("share", col("moves") / total_exits)
        .join(
            exact_median(transitions, group_cols, "hours", "median_hours"), group_cols
        )
        .select(
            *group_cols, "moves", "prospects", "share", "mean_hours", "median_hours"
        )
    )


def open_prospects_daily(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the sales backlog: the end-of-day prospect count for each open stage.

    Prospects are ``stale`` after more than two weeks in a stage. Counts are running sums of
    deltas emitted only on the dates a period changes a count, so the cost does not depend on
    the length of the period.
    """
    timeline = build_stage_timeline(Feeds.open(spark, source)["crm"], settings)
    period_counts = materialize(
        timeline.with_next("valid_to", "valid_from")
        .rows.select("stage", to_date("valid_from"), to_date("valid_to"))
        .toDF("stage", "entered", "exited")
        .groupBy("stage", "entered", "exited")
        .count()
    )
    stale_from = date_add("entered", STALE_AFTER_DAYS + 1)
    # If a period ends before going stale, use its exit date so that the two deltas cancel out.
    change_dates = period_counts.withColumn("turned_stale", least(stale_from, "exited"))
    change_cols = ["entered", "exited", "turned_stale"]
    daily_deltas = (
        change_dates.unpivot(["stage", "count"], change_cols, "change", "report_date")
        .groupBy("stage", "report_date")
        .pivot("change", change_cols)
        .sum("count")
    )
    open_stages = lit([settings.lead_stage, *settings.funnel_stages])
    date_spine = (
        period_counts.agg(sequence(F.min("entered"), F.max("entered")).alias("dates"))
        .select(explode("dates").alias("report_date"))
        .withColumn("stage", explode(transform(open_stages, normalize_name)))
    )
    running_window = Window.partitionBy("stage").orderBy("report_date")
    return (
        date_spine.join(daily_deltas, ["stage", "report_date"], "left")
        .fillna(0)
        .withColumn("standing", F.sum(expr("entered - exited")).over(running_window))
        .withColumn("stale", F.sum(expr("turned_stale - exited")).over(running_window))
        .drop("turned_stale")
    )


def ordered_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count prospects who reached each stage in order within 30 days, by week of assignment."""
    stage_by_step = dict(
        zip((*STAGE_COUNTS, "enrolled"), _get_full_funnel_stages(settings))
    )
    is_assignment = col("event") == settings.assignment_event
    is_change = col("event") == settings.stage_event
    events = materialize(
        filter_not_null(Feeds.open(spark, source)["crm"], "prospect_id", "modified_on")
        .where(
            is_assignment
            | (is_change & col("current_stage").isin(*stage_by_step.values()))
        )
        .select("prospect_id", "modified_on", "event", "current_stage")
    )
    progress = materialize(
        events.where(is_assignment)
        .groupBy("prospect_id")
        .agg(F.min("modified_on").alias("entered_at"))
        .withColumn("passed_at", col("entered_at"))
    )
    prospects_by_step = {"assigned": progress}
    deadline = col("entered_at") + FUNNEL_DEADLINE
    for step, stage in stage_by_step.items():
        changes = events.where(is_change & (col("current_stage") == stage))
        prospects_by_step[step] = progress = materialize(
            lookup_join(changes, progress, ["prospect_id"])
            .where(col("modified_on").between(col("passed_at"), deadline))
            .groupBy("prospect_id", "entered_at")
            .agg(F.min("modified_on").alias("passed_at"))
        )
    return (
        union_all(
            df.withColumn("step", lit(step)) for step, df in prospects_by_step.items()
        )
        .groupBy(trunc(to_date("entered_at"), "week").alias("week_start"))
        .agg(*(count_if(col("step") == step).alias(step) for step in prospects_by_step))
    )


def approx_stage_delays(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of the hours from lead creation to each stage, by creation month."""
    reached_stage = when(col("event") == settings.stage_event, col("current_stage"))
    stage_entries = [
        struct(
            lit(stage).alias("stage"),
            F.min(when(reached_stage == stage, col("modified_on"))).alias("reached_at"),
        )
        for stage in _get_full_funnel_stages(settings)
    ]
    percentiles = percentile_approx(
        hours_between("created_at", "reached_at"),
        [percent / 100 for percent in DELAY_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return (
        filter_not_null(Feeds.open(spark, source)["crm"], "prospect_id")
        .groupBy("prospect_id")
        .agg(
            F.min("lead_created_on").alias("created_at"),
            array(*stage_entries).alias("arrivals"),
        )
        .select("created_at", inline("arrivals"))
        .where("reached_at >= created_at")
        .groupBy(month_start("created_at").alias("cohort_month"), "stage")
        .agg(
            count("*").alias("prospects"),
            *(
                percentiles[index].alias(f"p{percent}_hours")
                for index, percent in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def build_stage_timeline(crm: DataFrame, settings: Settings) -> Timeline:
    """Build each prospect's ``stage`` timeline by ``valid_from``, dropping consecutive duplicates.

    Timestamp ties are resolved by keeping the maximum stage name, which ensures a total order.
    """
    changes = (
        filter_not_null(crm, "prospect_id", "modified_on", "current_stage")
        .where(col("event") == settings.stage_event)
        .groupBy("prospect_id", col("modified_on").alias("valid_from"))
        .agg(F.max(normalize_name("current_stage")).alias("stage"))
    )
    return (
        Timeline.forwards(changes, ["prospect_id"], "valid_from")
        .with_previous("previous_stage", "stage")
        .where("stage IS DISTINCT FROM previous_stage")
    )


def _get_full_funnel_stages(settings: Settings) -> tuple[str, ...]:
    return (*settings.funnel_stages, settings.enrolled_stage)
