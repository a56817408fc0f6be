"""Jobs that build and publish the report.

Each job reads back and returns its output. ``output_dir`` defaults to a scratch directory.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from leadtrail.errors import InvalidRequestError
from leadtrail.functions.times import date_literal, time_literal
from leadtrail.operators.delivery import ad_totals
from leadtrail.operators.funnel import summarize_by_owner
from leadtrail.operators.joins import (
    MAX_BROADCAST_BYTES,
    SLICE_DAY,
    WINDOW_KEY,
    assign_slices,
    assign_windows,
    broadcast_if_small,
    repartition_for_fanout,
)
from leadtrail.operators.report import label_report, format_report, report_columns
from leadtrail.plans import requests
from leadtrail.plans.report_plan import ReportPlan, ReportInputs
from leadtrail.scratch import materialize, new_scratch_dir
from leadtrail.settings import DEFAULTS, DateRanges, ReportWindow, Settings
from leadtrail.sources.feeds import Feeds, Source
from leadtrail.storage.sheets import PublishedSheet
from leadtrail.storage.versions import PublishedPartitions, PublishedTable


def report_sync(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    request_id: int | None = None,
) -> DataFrame:
    """Replace the published report with the requested window's report and refresh metadata.

    Scheduled runs use the latest valid request and leave the published report unchanged if
    there is none. On-demand runs pass a ``request_id`` and fail if that request is invalid.
    """
    feeds = Feeds.open(spark, source)
    window = _requested_window(feeds, request_id)
    if window is None:
        return add_refresh_metadata(_empty_report(spark, settings), settings)

    settings = replace(settings, window=window)
    published = PublishedTable(spark, output_dir or new_scratch_dir(spark, "report"))
    published.replace(
        add_refresh_metadata(ReportPlan(feeds, settings).report(), settings)
    )
    return published.read().orderBy("row_no")


def windowed_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a report for every window with a valid request.

    Reports are written to ``reports``, partitioned by window; only requested partitions are
    replaced. Invalid requests are written to ``refused`` with their raw values and error status.
    """
    output_dir = output_dir or new_scratch_dir(spark, "backfill")
    feeds = Feeds.open(spark, source)
    validated = materialize(requests.validate_requests(feeds["report_control"]))
    rejected = validated.where(col("status") != requests.STATUS_OK).drop(*WINDOW_KEY)
    PublishedTable(spark, f"{output_dir}/refused").replace(rejected)

    windows = requests.requested_windows(validated)
    if windows.isEmpty():
        return windows.unionByName(
            _empty_report(spark, settings), allowMissingColumns=True
        )
    reports = build_reports(feeds, windows, settings)
    published = PublishedPartitions(spark, f"{output_dir}/reports", WINDOW_KEY)
    published.replace(reports)
    return published.read().select(*reports.columns)


def report_sheet_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace the report's CSV sheet, using business-facing headers, and return its cells."""
    report = add_refresh_metadata(
        ReportPlan.open(spark, source, settings).report(), settings
    )
    return export_sheet(
        report, output_dir or new_scratch_dir(spark, "sheet"), settings
    ).read_cells()


def publish_requested_sheet(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    output_dir: str,
    request_id: int | None = None,
) -> PublishedSheet:
    """Like ``report_sync``, but publish only the CSV sheet and its refresh metadata file."""
    feeds = Feeds.open(spark, source)
    window = _requested_window(feeds, request_id)
    if window is None:
        raise InvalidRequestError("no request is valid")
    settings = replace(settings, window=window)
    report = add_refresh_metadata(ReportPlan(feeds, settings).report(), settings)
    return export_sheet(report, output_dir, settings)


def export_sheet(
    report: DataFrame, output_dir: str, settings: Settings
) -> PublishedSheet:
    """Write a new or stored report as a sheet, with its refresh metadata in a sidecar file."""
    from_date, to_date, synced_at = report.select(*WINDOW_KEY, "synced_at").first()
    sync_note = f"Last synced: {synced_at.isoformat()} UTC (range used: {from_date} to {to_date})"
    sheet = PublishedSheet(report.sparkSession, output_dir)
    sheet.replace(
        label_report(report.select("row_no", *report_columns(settings))), sync_note
    )
    return sheet


def build_reports(feeds: Feeds, windows: DataFrame, settings: Settings) -> DataFrame:
    """Build reports for one or more distinct ``windows`` in a single pass over their dates.

    Scan tasks must not hold a copy of their rows for every window, so delivery and activity are
    pre-aggregated by date slice before the fan-out. Touches barely shrink when aggregated, so
    they are rebalanced instead, by email so that a person's duplicates still combine map-side.
    """
    days = windows.select(explode(sequence(*WINDOW_KEY))).distinct().collect()
    plan = ReportPlan(feeds, settings, DateRanges.of_days(day for (day,) in days))
    # Scale down the broadcast threshold: each window expands to up to 31 days in the join.
    window_lookup = broadcast_if_small(windows, MAX_BROADCAST_BYTES // 31)
    delivery = assign_slices(plan.delivery, "date", window_lookup)
    activity = assign_slices(plan.activity, "modified_on", window_lookup)
    # Even hot keys aggregate to one row per (ad, slice) or per (prospect, slice, owner).
    totals = repartition_for_fanout(ad_totals(delivery, [SLICE_DAY]), "ad_id")
    summaries = repartition_for_fanout(
        summarize_by_owner(activity, settings, [SLICE_DAY]), "prospect_id"
    )
    inputs = ReportInputs(
        delivery=assign_windows(totals, SLICE_DAY, window_lookup),
        touches=assign_windows(
            plan.touches.hint("rebalance", "email"), "touch_date", window_lookup
        ),
        sales=assign_windows(plan.sales, "sale_date", window_lookup),
        activity=assign_windows(summaries, SLICE_DAY, window_lookup),
    )
    return format_report(plan.outcome_counts(inputs, WINDOW_KEY), settings, windows)


def add_refresh_metadata(report: DataFrame, settings: Settings) -> DataFrame:
    """Add the window bounds and sync timestamp so that consumers can check freshness."""
    synced_at = settings.synced_at or datetime.now(UTC)
    if synced_at.tzinfo:
        synced_at = synced_at.astimezone(UTC)
    return report.withColumns(
        {
            "from_date": date_literal(settings.window.from_date),
            "to_date": date_literal(settings.window.to_date),
            "synced_at": time_literal(synced_at.replace(microsecond=0, tzinfo=None)),
        }
    )


def _requested_window(feeds: Feeds, request_id: int | None) -> ReportWindow | None:
    validated = requests.validate_requests(feeds["report_control"])
    if request_id is None:
        return requests.get_latest_window(validated)
    return requests.get_request_window(validated, request_id)


def _empty_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return an empty DataFrame with the report schema."""
    return ReportPlan(Feeds.empty(spark), settings).report().limit(0)
