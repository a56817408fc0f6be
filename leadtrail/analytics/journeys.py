"""Time-ordered attribution based on the touches preceding a sale or an assignment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from leadtrail.functions.text import pushdown_barrier, normalize_email, scrub_email
from leadtrail.functions.times import hours_between, time_bucket
from leadtrail.operators.filters import (
    filter_allowed,
    filter_non_empty,
    filter_not_null,
)
from leadtrail.operators.joins import lookup_join
from leadtrail.operators.ranking import first_per_key
from leadtrail.operators.timeline import BLOCK_DURATION, Timeline, as_of_join
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

LOOKBACK = timedelta(days=30)
STEP_ORDER = ("touched_at", "ad_key", "channel")
HALF_LIFE_HOURS = 7 * 24
# Credit given to each of the first and last touches in the position-based model.
FIRST_LAST_TOUCH_CREDIT = 0.4


def conversion_journeys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each buyer's sequence of paid touches in the 30 days up to their first enrollment."""
    steps = build_journey_steps(ReportPlan.open(spark, source, settings))
    numbered_steps = (
        Timeline.forwards(steps, ["email"], *STEP_ORDER).with_number("step_no").rows
    )
    step_counts = steps.groupBy("email").agg(count("*").alias("step_count"))
    detail_cols = ["ad_key", "channel", "touched_at", "enrolled_at", "hours_before"]
    journeys = lookup_join(numbered_steps, step_counts, ["email"])
    return journeys.select("email", "step_no", "step_count", *detail_cols)


def multi_touch_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute enrollments to ad keys using five attribution models."""
    steps = build_journey_steps(ReportPlan.open(spark, source, settings)).withColumns(
        {
            "step": struct(*STEP_ORDER),
            "weight": F.pow(lit(0.5), col("hours_before") / HALF_LIFE_HOURS),
        }
    )
    journey_stats = steps.groupBy("email").agg(
        count("*").alias("length"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.sum("weight").alias("total_weight"),
    )
    num_steps, is_first, is_last = map(
        expr, ("length", "step = first_step", "step = last_step")
    )
    position_credit = (
        when(num_steps <= 2, 1 / num_steps)
        .when(is_first | is_last, FIRST_LAST_TOUCH_CREDIT)
        .otherwise((1 - 2 * FIRST_LAST_TOUCH_CREDIT) / (num_steps - 2))
    )
    return (
        lookup_join(steps, journey_stats, ["email"])
        .groupBy("ad_key")
        .agg(
            count_distinct("email").alias("buyers"),
            count_if(is_first).alias("first_touch"),
            count_if(is_last).alias("last_touch"),
            F.sum(1 / num_steps).alias("linear"),
            F.sum(position_credit).alias("position_based"),
            F.sum(col("weight") / col("total_weight")).alias("time_decay"),
        )
    )


def channel_paths(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate buyers by channel path, such as ``inbound>application``."""
    steps = build_journey_steps(ReportPlan.open(spark, source, settings))
    transitions = (
        Timeline.forwards(steps, ["email"], *STEP_ORDER)
        .with_previous("previous_channel", "channel")
        .where("channel IS DISTINCT FROM previous_channel")
    )
    # Build paths from time-bucketed segments so that no task collects all of a buyer's steps.
    paths = (
        transitions.rows.groupBy(
            "email", time_bucket("touched_at", BLOCK_DURATION).alias("slot")
        )
        .agg(_concat_path("channel", "touched_at", "ad_key").alias("stretch"))
        .groupBy("email")
        .agg(_concat_path("stretch", "slot").alias("path"))
    )
    journey_stats = steps.groupBy("email").agg(
        count("*").alias("length"), F.max("hours_before").alias("hours")
    )
    total_buyers = steps.agg(count_distinct("email")).scalar()
    return (
        paths.join(journey_stats, "email")
        .groupBy("path")
        .agg(
            count("*").alias("buyers"),
            avg("length").alias("mean_steps"),
            avg("hours").alias("mean_hours"),
        )
        .withColumn("share", col("buyers") / total_buyers)
        .select("path", "buyers", "share", "mean_steps", "mean_hours")
    )


def speed_to_lead(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the hours between each prospect's first assignment and the preceding paid touch."""
    plan = ReportPlan.open(spark, source, settings)
    assignments = (
        filter_not_null(plan.feeds["crm"], "prospect_id", "modified_on")
        .where(col("event") == settings.assignment_event)
        .select(
            "prospect_id",
            "modified_on",
            normalize_email("prospect_email").alias("email"),
        )
        .withColumnRenamed("modified_on", "assigned_at")
    )
    earliest = materialize(
        first_per_key(assignments, ["prospect_id"], "assigned_at", "email")
    )
    touches = filter_non_empty(plan.touch_history, "email")
    return (
        as_of_join(earliest, touches, ["email"], "assigned_at", STEP_ORDER)
        .select("prospect_id", "email", "assigned_at", *STEP_ORDER)
        .withColumn("wait_hours", hours_between("touched_at", "assigned_at"))
    )


def get_buyers(crm: DataFrame, settings: Settings) -> DataFrame:
    """Return each ``email`` that bought a reported product, with its earliest ``enrolled_at``."""
    sales = filter_allowed(crm, mx_course_enrolled=settings.products.values())
    first_sales = (
        filter_not_null(sales, "mx_enrolled_on_date")
        .withColumn("email", pushdown_barrier(scrub_email("prospect_email")))
        .groupBy("email")
        .agg(F.min("mx_enrolled_on_date").alias("enrolled_at"))
    )
    return filter_non_empty(first_sales, "email")


def build_journey_steps(plan: ReportPlan) -> DataFrame:
    """Materialize each buyer's distinct touches that have an ad key, within the lookback window."""
    touches = filter_not_null(plan.touch_history, "ad_key").select("email", *STEP_ORDER)
    enrolled_at = col("enrolled_at")
    return materialize(
        lookup_join(touches, get_buyers(plan.feeds["crm"], plan.settings), ["email"])
        .where(col("touched_at").between(enrolled_at - LOOKBACK, enrolled_at))
        .distinct()
        .withColumn("hours_before", hours_between("touched_at", "enrolled_at"))
    )


def _concat_path(column: str, *order_by: str) -> Column:
    """Concatenate a group's ``column`` values with ``>``, sorted by ``order_by``, then by value."""
    return array_join(sort_array(collect_list(struct(*order_by, column)))[column], ">")
