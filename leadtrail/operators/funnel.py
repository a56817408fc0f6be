"""Full-credit attribution: an assigned prospect counts toward every ad key it touched."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from leadtrail.functions.numbers import flag
from leadtrail.functions.ordering import descending_time_key, sort_key
from leadtrail.functions.text import (
    blank_to_null,
    email_join_key,
    normalize_email,
    normalize_name,
    null_to_blank,
    phone_join_key,
    phone_suffix,
)
from leadtrail.functions.times import day_start
from leadtrail.operators.filters import filter_allowed, filter_not_null
from leadtrail.operators.ranking import first_per_key
from leadtrail.operators.reach import ReachIndex
from leadtrail.operators.touches import explode_touch_contacts
from leadtrail.settings import Settings

# Prospect flag columns and report count columns, one per configured funnel stage.
STAGE_FLAGS = ("is_prospect", "is_session_scheduled", "is_session_done")
STAGE_COUNTS = ("prospects", "sessions_scheduled", "sessions_done")
FUNNEL_COUNTS = ("assigned", *STAGE_COUNTS)


def crm_activity(crm: DataFrame, settings: Settings) -> DataFrame:
    """Select CRM rows that have a prospect ID, with lightly normalized owner and contacts."""
    return filter_not_null(crm, "prospect_id").select(
        "prospect_id",
        "modified_on",
        "event",
        "prospect_stage",
        "current_stage",
        normalize_name("lead_owner").alias("owner"),
        normalize_email("prospect_email").alias("email"),
        normalize_email("mx_alternate_email_id").alias("alt_email"),
        null_to_blank(phone_suffix("phone", settings.phone_length)).alias("phone"),
        "loaded_at",
    )


def sales_roster(roster: DataFrame, settings: Settings) -> DataFrame:
    """Return the periods in which each ``owner`` was on the reported course's sales team."""
    team = filter_allowed(
        roster, user_role=[settings.roster_role], course=[settings.roster_course]
    )
    owner = normalize_name("lead_owner").alias("owner")
    return team.select(owner, "effective_from", "effective_to")


def is_assignment(settings: Settings) -> Column:
    """Check whether an activity records a new lead being assigned to its owner."""
    is_relevant_event = col("event").isin(
        settings.assignment_event, settings.stage_event
    )
    return is_relevant_event & (col("prospect_stage") == settings.lead_stage)


def first_assignments(
    activity: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest assignment time for each prospect and owner."""
    return (
        activity.where(is_assignment(settings))
        .groupBy("prospect_id", "owner", *by)
        .agg(F.min("modified_on").alias("assigned_at"))
    )


def in_roster_period() -> Column:
    """Check whether ``assigned_at`` is in a roster period. Both bounds are 00:00 on their date."""
    assigned_at = col("assigned_at")
    not_ended = isnull("effective_to") | (assigned_at <= day_start("effective_to"))
    return (assigned_at >= day_start("effective_from")) & not_ended


def match_roster_period(assignments: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each assignment to all of its owner's roster periods that contain ``assigned_at``."""
    return assignments.join(periods, "owner").where(in_roster_period())


def latest_roster_match(roster_matches: DataFrame) -> DataFrame:
    """Keep one owner per prospect: the one whose roster period started most recently."""
    order_by = (
        descending_time_key("effective_from"),
        "owner",
        "assigned_at",
        "effective_from",
    )
    return first_per_key(roster_matches, ["prospect_id"], *order_by)


def stage_flags(settings: Settings) -> list[Column]:
    """Return aggregates that flag whether each funnel stage was reached, in any order."""
    reached_stage = when(col("event") == settings.stage_event, col("current_stage"))
    return [
        F.max(flag(reached_stage == stage)).alias(name)
        for name, stage in zip(STAGE_FLAGS, settings.funnel_stages)
    ]


def summarize_by_owner(
    activity: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first assignment, earliest contacts and stage flags per prospect and owner.

    ``activity`` may also contain partial summaries, in which case they are merged.
    """
    grouped = activity.groupBy("prospect_id", *by, "owner")
    if "earliest" in activity.columns:
        return grouped.agg(
            F.min("assigned_at").alias("assigned_at"), *_summary_merge_aggregates()
        )
    return grouped.agg(
        F.min(when(is_assignment(settings), col("modified_on"))).alias("assigned_at"),
        F.min(sort_key("modified_on", "email", "alt_email", "phone")).alias("earliest"),
        *stage_flags(settings),
    )


def prospect_contacts(
    activity: DataFrame, periods: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return assigned prospects with stage flags and the contacts from their earliest activity.

    ``activity`` is scanned once and pre-aggregated by prospect and owner before the shuffle.
    The output of ``summarize_by_owner`` may be passed instead of raw activity.
    """
    key_columns = ["prospect_id", *by]
    summaries = summarize_by_owner(activity, settings, by)
    join_condition = (col("owner") == col("seller")) & in_roster_period()
    return (
        summaries.join(
            periods.withColumnRenamed("owner", "seller"), join_condition, "left"
        )
        .groupBy(*key_columns)
        .agg(count("seller").alias("roster_matches"), *_summary_merge_aggregates())
        .where("roster_matches > 0")
        .select(
            *key_columns,
            "earliest.email",
            "earliest.alt_email",
            "earliest.phone",
            *STAGE_FLAGS,
        )
    )


def build_touch_index(touches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ad keys for each email and phone."""
    touch_contacts = explode_touch_contacts(filter_not_null(touches, "ad_key"))
    return touch_contacts.select(*by, "contact", "ad_key").distinct()


def prospect_ad_links(contacts: DataFrame, touch_index: DataFrame) -> DataFrame:
    """Link each prospect to the ad keys it touched, flagging email and phone matches."""
    is_email_match = col("contact").startswith(email_join_key(lit("")))
    return (
        ReachIndex(touch_index, "contact", ["ad_key"])
        .join(explode_prospect_contacts(contacts))
        .groupBy("prospect_id", "ad_key")
        .agg(
            F.max(is_email_match).alias("by_email"),
            F.max(~is_email_match).alias("by_phone"),
        )
    )


def sales_funnel(
    contacts: DataFrame, touch_index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the prospects linked to each ad key and how many of them reached each stage."""
    prospects = (
        explode_prospect_contacts(contacts)
        .withColumn("assigned", lit(1))
        .withColumnsRenamed(dict(zip(STAGE_FLAGS, STAGE_COUNTS)))
    )
    return ReachIndex(touch_index, "contact", ["ad_key"], by).totals(
        prospects, "prospect_id", FUNNEL_COUNTS
    )


def explode_prospect_contacts(contacts: DataFrame) -> DataFrame:
    """Explode email, alternate email and phone into rows, turning an OR join into an equi-join."""
    join_keys = array(
        email_join_key("email"),
        email_join_key(blank_to_null("alt_email")),
        phone_join_key(blank_to_null("phone")),
    )
    return filter_not_null(
        contacts.withColumn("contact", explode(join_keys)), "contact"
    )


def _summary_merge_aggregates() -> list[Column]:
    """Return aggregates that merge summaries into the earliest contacts and all stages reached."""
    return [
        F.min("earliest").alias("earliest"),
        *(F.max(name).alias(name) for name in STAGE_FLAGS),
    ]
