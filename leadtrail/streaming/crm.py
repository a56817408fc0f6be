"""Live tables over the CRM feed."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from leadtrail.functions.text import normalize_email
from leadtrail.operators import enrollments, funnel
from leadtrail.operators.filters import filter_non_empty, filter_not_null
from leadtrail.operators.timeline import Timeline
from leadtrail.operators.touches import is_paid_source
from leadtrail.storage.keyed import KeyedTable
from leadtrail.streaming.live_table import LiveTable

FOLLOW_UP_WINDOW = timedelta(days=1)


class LiveEnrollments(LiveTable):
    """The latest enrollment per email and month.

    The streaming state keeps the latest row regardless of product, so a late-arriving older row
    cannot restore a deleted enrollment.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            sale_month date, email string, alt_email string, phone string, product string,
            sale_date date, lead_created_on timestamp_ntz
        """
        return self.keyed_table(
            "enrollments", schema, ["email", "sale_month"], "sale_month"
        )

    def changes(self) -> DataFrame:
        df = enrollments.enrollment_rows(self.feeds["crm"], self.settings)
        return enrollments.latest_per_email(df)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(
            batch, label, keep=enrollments.is_reported_product(self.settings)
        )


class LiveFunnel(LiveTable):
    """Prospects assigned in the reporting window, with their owner and the stages reached.

    A late-arriving earlier assignment can fall outside the owner's roster period, so aggregates
    are stored per prospect and owner, and the prospects affected by a batch are recomputed.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            prospect_id string, owner string, assigned_at timestamp_ntz,
            is_prospect int, is_session_scheduled int, is_session_done int
        """
        return self.keyed_table("prospects", schema, ["prospect_id"])

    def changes(self) -> DataFrame:
        is_assignment = funnel.is_assignment(self.settings)
        assigned_at = F.min(when(is_assignment, col("modified_on"))).alias(
            "assigned_at"
        )
        return (
            self.plan.activity.where(
                is_assignment | (col("event") == self.settings.stage_event)
            )
            .groupBy("prospect_id", "owner")
            .agg(assigned_at, *funnel.stage_flags(self.settings))
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        owners_table = self.keyed_table(
            "owners", self.table.schema, ["prospect_id", "owner"]
        )
        owners_table.upsert(batch, label)
        affected = owners_table.matching(batch.select("prospect_id"))
        assigned = funnel.latest_roster_match(
            funnel.match_roster_period(affected, self.plan.periods)
        )
        updates = (
            affected.groupBy("prospect_id")
            .agg(*(F.max(name).alias(name) for name in funnel.STAGE_FLAGS))
            .join(assigned.drop("effective_from"), "prospect_id", "left")
        )
        self.table.upsert(updates, label, keep=isnotnull("owner"))


class LiveFollowUps(LiveTable):
    """Paid enquiries and whether each was assigned to a seller within a day.

    Without a watermark, a stream-stream join could never emit unmatched enquiries. Instead, both
    feeds are stored in one events table and enquiries close in time to a batch's events are
    recomputed, so a late-arriving assignment updates ``missed`` to ``assigned``.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            email string, form_created_at timestamp_ntz, assigned_at timestamp_ntz, status string
        """
        key = ["email", "form_created_at"]
        return self.keyed_table("enquiries", schema, key, "form_created_at")

    @cached_property
    def events(self) -> KeyedTable:
        schema = "email string, day date, happened_at timestamp_ntz, is_enquiry boolean"
        key = ["email", "day", "happened_at", "is_enquiry"]
        return self.keyed_table("events", schema, key, "day")

    def changes(self) -> DataFrame:
        enquiries = (
            self.feeds["inbound"]
            .where(is_paid_source(self.settings))
            .select(normalize_email("email"), "form_created_at", lit(True))
        )
        assignments = (
            self.feeds["crm"]
            .where(col("event") == self.settings.assignment_event)
            .select(normalize_email("prospect_email"), "modified_on", lit(False))
        )
        events = enquiries.union(assignments).toDF("email", "happened_at", "is_enquiry")
        valid_events = filter_non_empty(filter_not_null(events, "happened_at"), "email")
        return valid_events.withColumn("day", to_date("happened_at"))

    def apply(self, batch: DataFrame, label: str) -> None:
        self.events.upsert(batch.distinct(), label)
        # An enquiry can only match an assignment on the same day or the next.
        adjacent_day = date_add("day", when(col("is_enquiry"), 1).otherwise(-1))
        lookup_keys = batch.select(
            "email", explode(array("day", adjacent_day)).alias("day")
        )
        self.table.merge(
            _match_next_assignments(self.events.matching(lookup_keys)),
            _earliest_follow_up,
            label,
        )


def _match_next_assignments(events: DataFrame) -> DataFrame:
    """Match each enquiry in ``events`` to its first assignment in the follow-up window, if any."""
    by_timestamp = events.groupBy(
        "email", col("happened_at").alias("form_created_at")
    ).agg(
        F.max("is_enquiry").alias("has_enquiry"),
        F.max(when(~col("is_enquiry"), col("happened_at"))).alias("assigned_at"),
    )
    within_window = col("assigned_at") <= col("form_created_at") + FOLLOW_UP_WINDOW
    return (
        Timeline.backwards(by_timestamp, ["email"], "form_created_at")
        .with_last_known("assigned_at", "assigned_at")
        .rows.where("has_enquiry")
        .withColumn("assigned_at", when(within_window, col("assigned_at")))
    )


def _earliest_follow_up(enquiries: DataFrame) -> DataFrame:
    status = when(isnull("assigned_at"), "missed").otherwise("assigned")
    return (
        enquiries.groupBy("email", "form_created_at")
        .agg(F.min("assigned_at").alias("assigned_at"))
        .withColumn("status", status)
    )
