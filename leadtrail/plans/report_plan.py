"""The pipeline of operators that transforms the input tables into the report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadtrail.operators import conversions, delivery, enrollments, funnel, leads
from leadtrail.operators.filters import filter_calendar_month
from leadtrail.operators.joins import broadcast_if_small
from leadtrail.operators.report import assemble_ad_counts, format_report
from leadtrail.operators.tags import build_alias_table, resolve_ad_alias
from leadtrail.operators.touches import TOUCH_FEEDS, union_touches, filter_paid
from leadtrail.scratch import materialize
from leadtrail.settings import Dates, Settings
from leadtrail.sources.feeds import Feeds, Source

# Touch columns required by the lead, conversion and funnel operators.
TOUCH_COLUMNS = ("channel", "ad_key", "email", "phone", "is_qualified")


class ReportInputs(NamedTuple):
    """The cleaned input DataFrames for a report."""

    delivery: DataFrame
    touches: DataFrame
    sales: DataFrame
    activity: DataFrame


class ReportPlan:
    """The report's intermediate DataFrames, each built lazily on first access.

    They cover ``dates``, which defaults to ``settings.window``.
    """

    def __init__(
        self, feeds: Feeds, settings: Settings, dates: Dates | None = None
    ) -> None:
        self.feeds = feeds
        self.settings = settings
        self.dates = dates or settings.window

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, settings: Settings
    ) -> ReportPlan:
        return cls(Feeds.open(spark, source), settings)

    @cached_property
    def corrections(self) -> DataFrame:
        return build_alias_table(self.feeds["aliases"])

    @cached_property
    def periods(self) -> DataFrame:
        return broadcast_if_small(
            funnel.sales_roster(self.feeds["roster"], self.settings)
        )

    @cached_property
    def touch_log(self) -> DataFrame:
        """All paid and unpaid touches from the lead sources, across all dates."""
        return union_touches(*(self.feeds[feed] for feed in TOUCH_FEEDS), self.settings)

    @cached_property
    def touch_history(self) -> DataFrame:
        """Paid touches across all dates."""
        return resolve_ad_alias(filter_paid(self.touch_log), self.corrections)

    @cached_property
    def touches(self) -> DataFrame:
        """Paid touches within the report window."""
        window_touches = union_touches(*map(self._dated, TOUCH_FEEDS), self.settings)
        return resolve_ad_alias(filter_paid(window_touches), self.corrections)

    @cached_property
    def delivery(self) -> DataFrame:
        return delivery.ad_delivery(self._dated("ads"), self.settings)

    @cached_property
    def enrollment_rows(self) -> DataFrame:
        """Enrollment records for the full month, since a later record may change a sale's date."""
        monthly_records = filter_calendar_month(
            self.feeds["crm"], "mx_enrolled_on_date", self.dates
        )
        return enrollments.enrollment_rows(monthly_records, self.settings)

    @cached_property
    def sales(self) -> DataFrame:
        return enrollments.sales_in_window(
            self.enrollment_rows, self.dates, self.settings
        )

    @cached_property
    def activity(self) -> DataFrame:
        return funnel.crm_activity(self._dated("crm"), self.settings)

    @cached_property
    def ad_totals(self) -> DataFrame:
        return delivery.ad_totals(self.delivery)

    @cached_property
    def lead_metrics(self) -> DataFrame:
        return leads.lead_metrics(self.touches)

    @cached_property
    def winners(self) -> DataFrame:
        return conversions.attribute_conversions(self.sales, self.touches)

    @cached_property
    def assignments(self) -> DataFrame:
        return funnel.first_assignments(self.activity, self.settings)

    @cached_property
    def roster_matches(self) -> DataFrame:
        return funnel.match_roster_period(self.assignments, self.periods)

    @cached_property
    def contacts(self) -> DataFrame:
        return funnel.prospect_contacts(self.activity, self.periods, self.settings)

    def rows(self) -> ReportInputs:
        return ReportInputs(self.delivery, self.touches, self.sales, self.activity)

    def outcome_counts(self, inputs: ReportInputs, by: Sequence[str] = ()) -> DataFrame:
        """Combine each ad's delivery totals with its lead, funnel and conversion counts.

        ``inputs`` may cover multiple reports, identified by the grouping columns ``by``. All
        three counts read the touches, so these are materialized to scan and clean them only once.
        """
        touches = materialize(inputs.touches.select(*by, *TOUCH_COLUMNS))
        contacts = funnel.prospect_contacts(
            inputs.activity, self.periods, self.settings, by
        )
        attributed = conversions.attribute_conversions(inputs.sales, touches, by)
        return assemble_ad_counts(
            delivery.ad_totals(inputs.delivery, by),
            leads.lead_metrics(touches, by),
            funnel.sales_funnel(
                contacts, materialize(funnel.build_touch_index(touches, by)), by
            ),
            conversions.count_cohort_conversions(attributed, self.settings, by),
            by=by,
        )

    def report(self) -> DataFrame:
        return format_report(self.outcome_counts(self.rows()), self.settings)

    def _dated(self, feed: str) -> DataFrame:
        return self.feeds.dated(feed, self.dates, self.settings.local_zone)
