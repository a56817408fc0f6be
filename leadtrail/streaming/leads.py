"""Live tables over the three lead sources."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    to_date,
    when,
)

from leadtrail.functions.numbers import flag
from leadtrail.functions.ordering import sort_key
from leadtrail.functions.text import null_to_blank
from leadtrail.functions.times import hour_start, local_time, month_start, time_bucket
from leadtrail.operators.filters import filter_non_empty, filter_not_null
from leadtrail.operators.leads import (
    lead_conditions,
    with_identity,
    with_leads_generated,
)
from leadtrail.operators.touches import is_paid_source
from leadtrail.storage.keyed import KeyedTable
from leadtrail.streaming.live_table import LiveTable, deduplicate_stream

# Session timeout: inactivity of at least this long ends a visit.
VISIT_GAP = timedelta(minutes=30)


class LiveLeadMetrics(LiveTable):
    """Exact values of the report's six lead counts per ad key and calendar month.

    The streaming state tracks the identities counted in each metric, so a batch adds only new ones.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            month_start date, ad_key string, signups bigint, inbounds bigint, applications bigint,
            leads_captured bigint, leads_generated bigint, qualified bigint
        """
        return self.keyed_table(
            "counts", schema, ["month_start", "ad_key"], "month_start"
        )

    def changes(self) -> DataFrame:
        metrics = array(
            *(when(condition, name) for name, condition in lead_conditions().items())
        )
        memberships = with_identity(self.plan.touch_history).select(
            month_start("touch_date").alias("month_start"),
            "ad_key",
            "identity_key",
            # A touch that matches no metric still produces a row of zeros for its key.
            explode_outer(array_compact(metrics)).alias("counted_in"),
        )
        return deduplicate_stream(memberships)

    def apply(self, batch: DataFrame, label: str) -> None:
        increments = batch.groupBy(*self.table.key).agg(
            *(
                count_if(col("counted_in") == name).alias(name)
                for name in lead_conditions()
            )
        )
        _increment_counts(self.table, with_leads_generated(increments), label)


class LiveHourlyForms(LiveTable):
    """Deduplicated form response counts per local hour and form.

    If responses stop, the form is broken; a rise in ``paid_untagged`` means ads lost UTM tags.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            hour_start timestamp_ntz, from_source string,
            responses bigint, paid bigint, paid_untagged bigint
        """
        return self.keyed_table(
            "counts", schema, ["hour_start", "from_source"], "hour_start"
        )

    def changes(self) -> DataFrame:
        responses = filter_not_null(self.feeds["inbound"], "form_created_at")
        return deduplicate_stream(responses.drop("loaded_at"))

    def apply(self, batch: DataFrame, label: str) -> None:
        hour = hour_start(local_time("form_created_at", self.settings.local_zone))
        is_paid = is_paid_source(self.settings)
        increments = batch.groupBy(hour.alias("hour_start"), "from_source").agg(
            count("*").alias("responses"),
            count_if(is_paid).alias("paid"),
            count_if(is_paid & (null_to_blank("utm_medium") == "")).alias(
                "paid_untagged"
            ),
        )
        _increment_counts(self.table, increments, label)


class LiveVisits(LiveTable):
    """Paid touches sessionized into visits per person, with each visit's first-touch ad key.

    Each new touch starts as a single-touch visit and is merged with stored visits within the
    session gap, so a late touch can merge two visits without rereading earlier touches. Visits
    are keyed and partitioned by end time, so those that ended too early to merge are pruned.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = """
            email string, started_at timestamp_ntz, ended_at timestamp_ntz, touches bigint,
            opening_ad_key string, applied boolean
        """
        return self.keyed_table("visits", schema, ["email", "ended_at"], "ended_at")

    def changes(self) -> DataFrame:
        touches = filter_non_empty(self.plan.touch_history, "email")
        return deduplicate_stream(
            touches.select("email", "touched_at", "channel", "ad_key")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        (since,) = batch.agg(to_date(F.min("touched_at") - VISIT_GAP)).first()
        if since is None:
            return
        new_visits = batch.select(
            "email",
            col("touched_at").alias("started_at"),
            col("touched_at").alias("ended_at"),
            lit(1).alias("touches"),
            col("ad_key").alias("opening_ad_key"),
            (col("channel") == "application").alias("applied"),
        )
        emails = batch.select("email")
        visits = merge_visits(
            self.table.matching(emails, since).unionByName(new_visits)
        )
        self.table.replace(emails, visits, label, since)


def merge_visits(visits: DataFrame) -> DataFrame:
    """Merge each email's visits that overlap or are less than ``VISIT_GAP`` apart.

    Visits that start in the same gap-sized time bucket always merge. Pre-aggregating them limits
    the window input to 48 rows per email and day, even for a hot key like a placeholder address.
    """
    bucketed = _combine(visits.withColumn("part", time_bucket("started_at", VISIT_GAP)))
    window = Window.partitionBy("email").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "opens", flag(col("started_at") >= previous_end + VISIT_GAP)
    )
    return _combine(flagged.withColumn("part", F.sum("opens").over(window)))


def _combine(visits: DataFrame) -> DataFrame:
    """Aggregate to one visit per ``email`` and ``part``."""
    first_touch = F.min(sort_key("started_at", "opening_ad_key"))
    combined = visits.groupBy("email", "part").agg(
        first_touch["started_at"].alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("touches").alias("touches"),
        first_touch["opening_ad_key"].alias("opening_ad_key"),
        F.max("applied").alias("applied"),
    )
    return combined.drop("part")


def _increment_counts(table: KeyedTable, increments: DataFrame, label: str) -> None:
    sums = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in table.key
    ]
    table.merge(increments, lambda df: df.groupBy(*table.key).agg(*sums), label)
