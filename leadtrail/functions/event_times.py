"""Event time and reporting date expressions for each feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, to_date

from leadtrail.functions.times import local_date

# Event time columns for each incremental feed. The first non-null value is used.
TIME_COLUMNS = {
    "ads": ("date",),
    "signups": ("date_joined",),
    "inbound": ("form_created_at",),
    "applications": (
        "course_user_apply_form_mapping_created_at",
        "source_last_updated_at",
    ),
    "crm": ("modified_on",),
}
LOCALLY_DATED_FEEDS = ("inbound", "applications")


def event_time(feed: str) -> Column:
    return coalesce(*TIME_COLUMNS[feed])


def event_date(feed: str, time_zone: str) -> Column:
    if feed in LOCALLY_DATED_FEEDS:
        return local_date(event_time(feed), time_zone)
    return to_date(event_time(feed))
