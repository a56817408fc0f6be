"""Marketing touches: signups, form responses and applications, normalized to one schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, lower

from leadtrail.functions.event_times import event_date, event_time
from leadtrail.functions.numbers import flag
from leadtrail.functions.text import (
    blank_to_null,
    email_join_key,
    normalize_email,
    phone_join_key,
    phone_suffix,
    clean_label,
)
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import union_all
from leadtrail.settings import Settings

CHANNEL_BY_FEED = {
    "signups": "signup",
    "inbound": "inbound",
    "applications": "application",
}
TOUCH_FEEDS = tuple(CHANNEL_BY_FEED)
CHANNELS = tuple(CHANNEL_BY_FEED.values())


def union_touches(
    signups: DataFrame, inbound: DataFrame, applications: DataFrame, settings: Settings
) -> DataFrame:
    """Union the three lead sources into a common schema, including unpaid touches.

    ``email`` and ``phone`` are lightly normalized. ``is_paid`` and ``is_tracked`` flag rows from
    a paid source and a tracked form, respectively. ``in_field`` and ``is_qualified`` are derived
    from the ``expertise``, ``experience`` and ``role`` answers, where a form has them.
    """
    return union_all(
        [
            signup_touches(signups, settings),
            inbound_touches(inbound, settings),
            application_touches(applications, settings),
        ]
    )


def signup_touches(signups: DataFrame, settings: Settings) -> DataFrame:
    """Convert signups to touches. The form has no screening questions, so none is qualified."""
    matches_course = col("course_slug") == settings.signup_course
    matches_page = col("marketing_slug") == settings.signup_marketing_slug
    return signups.select(
        *_common_columns("signups", "phone", settings),
        col("course_slug").alias("form"),
        (matches_course & matches_page).alias("is_tracked"),
        lit(0).alias("is_qualified"),
    )


def inbound_touches(inbound: DataFrame, settings: Settings) -> DataFrame:
    """Convert form responses to touches. Working professionals in the target field qualify."""
    experience = col("years_of_work_experience")
    in_field = clean_label("expertise") == settings.inbound_expertise
    is_working = (
        ~experience.isin(*settings.inbound_student_answers) & experience.isNotNull()
    )
    return inbound.select(
        *_common_columns("inbound", "phone_number", settings),
        col("from_source").alias("form"),
        col("from_source").isin(*settings.inbound_forms).alias("is_tracked"),
        "expertise",
        experience.alias("experience"),
        in_field.alias("in_field"),
        flag(in_field & is_working).alias("is_qualified"),
    )


def application_touches(applications: DataFrame, settings: Settings) -> DataFrame:
    """Convert applications to touches. Null experience disqualifies, but a null role does not."""
    course = col("coursestructure_slug")
    experience = col("years_of_work_experience")
    role = col("best_describes_your_current_role")
    in_field = col("area_of_expertise") == settings.application_expertise
    is_working = (
        ~experience.isin(*settings.application_student_answers)
        & experience.isNotNull()
        & ~role.eqNullSafe(settings.student_role)
    )
    return applications.select(
        *_common_columns("applications", "phone", settings),
        course.alias("form"),
        course.isin(*settings.application_courses).alias("is_tracked"),
        col("area_of_expertise").alias("expertise"),
        experience.alias("experience"),
        role.alias("role"),
        in_field.alias("in_field"),
        flag(in_field & is_working).alias("is_qualified"),
    )


def is_paid_source(settings: Settings) -> Column:
    return lower("utm_source").isin(*settings.paid_sources)


def filter_paid(touches: DataFrame) -> DataFrame:
    """Filter to attributable touches: those with a timestamp, a paid source and a tracked form."""
    return touches.where("is_tracked AND is_paid AND touched_at IS NOT NULL")


def explode_touch_contacts(touches: DataFrame) -> DataFrame:
    """Explode to one row per ``contact`` join key, keeping blank emails but not blank phones."""
    contacts = array(email_join_key("email"), phone_join_key(blank_to_null("phone")))
    return filter_not_null(touches.withColumn("contact", explode(contacts)), "contact")


def _common_columns(
    feed: str, phone_col: str, settings: Settings
) -> list[Column | str]:
    return [
        lit(CHANNEL_BY_FEED[feed]).alias("channel"),
        "utm_medium",
        col("email").alias("raw_email"),
        col(phone_col).alias("raw_phone"),
        normalize_email("email").alias("email"),
        phone_suffix(phone_col, settings.phone_length).alias("phone"),
        event_time(feed).alias("touched_at"),
        event_date(feed, settings.local_zone).alias("touch_date"),
        "loaded_at",
        is_paid_source(settings).alias("is_paid"),
    ]
