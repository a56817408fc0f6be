"""Test live tables with out-of-order data, failures and replays. All personal data is synthetic."""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadtrail import Settings
from leadtrail.catalog import LIVE_TABLES
from leadtrail.errors import InvalidSettingsError
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.sources.feeds import Feeds
from leadtrail.storage.keyed import KeyedTable
from leadtrail.streaming import live_table
from tests.compare import collect_sorted, session_options
from tests.tables import sale_row, write_table

DEFINITIONS = {
    "report": "ad_performance_report",
    "lead_metrics": "monthly_lead_metrics",
    "campaign_spend": "campaign_spend",
    "hourly_forms": "hourly_forms",
    "enrollments": "monthly_enrollments",
    "funnel": "funnel_state",
    "follow_ups": "form_followup",
    "visits": "visit_sessions",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamingHarness:
    """Write input files to an inbox directory and process them with a new job instance per run."""

    def __init__(self, spark, name: str, lookups_dir: str, base_dir: Path) -> None:
        self.tables = Feeds.open(spark, lookups_dir)
        self.name = name
        self.folder = base_dir

    def job(self):
        feeds = self.tables.arriving_in(f"{self.folder}/inbox")
        return LIVE_TABLES[self.name](feeds, f"{self.folder}/job")

    def drop(self, **rows_by_feed: list[dict]) -> list[Path]:
        paths = [
            self.folder / "inbox" / feed / f"{uuid.uuid4()}.parquet"
            for feed in rows_by_feed
        ]
        for feed, path in zip(rows_by_feed, paths):
            write_table(path, feed, rows_by_feed[feed])
        return paths

    def process(self, **rows_by_feed: list[dict]):
        self.drop(**rows_by_feed)
        job = self.job()
        job.catch_up()
        return job.read()


def test_stale_update_does_not_restore_retracted_enrollment(spark, tables, tmp_path):
    def make_sale_rows(product, day):
        row = {"prospect_email": "a@example.com", "mx_enrolled_on_date": "2024-01-05"}
        return [row | {"mx_course_enrolled": product, "modified_on": f"2024-01-0{day}"}]

    harness = StreamingHarness(spark, "enrollments", tables(), tmp_path)
    assert collect_sorted(harness.process(crm=make_sale_rows("SDE", 5)), "product") == [
        ("SDE",)
    ]
    assert collect_sorted(harness.process(crm=make_sale_rows("OTHER", 7))) == []
    assert collect_sorted(harness.process(crm=make_sale_rows("GEN", 6))) == []


def test_restated_daily_spend_is_removed_from_previous_campaign(
    spark, tables, tmp_path
):
    harness = StreamingHarness(spark, "campaign_spend", tables(), tmp_path)
    harness.process(ads=[{"campaign_name": None}])
    totals_df = harness.process(ads=[{"cost": "7.00", "loaded_at": "2024-02-01"}])
    assert collect_sorted(totals_df, "campaign_name", "ads", "spend") == [
        ("camp_0", 1, Decimal(7))
    ]


def test_late_arriving_pre_roster_assignment_removes_prospect_from_funnel(
    spark, tables, tmp_path
):
    lookups_dir = tables(roster=[{"effective_from": "2024-01-05"}])
    harness = StreamingHarness(spark, "funnel", lookups_dir, tmp_path)
    assert collect_sorted(harness.process(crm=[{}]), "prospect_id") == [("p1",)]
    assert collect_sorted(harness.process(crm=[{"modified_on": "2024-01-04"}])) == []


def test_late_arriving_assignment_marks_missed_enquiry_as_assigned(
    spark, tables, tmp_path
):
    harness = StreamingHarness(spark, "follow_ups", tables(), tmp_path)
    assert collect_sorted(harness.process(inbound=[{"email": "a"}]), "status") == [
        ("missed",)
    ]
    rows_at_deadline = [{"prospect_email": "A", "modified_on": "2024-01-06 10:00"}]
    assert collect_sorted(
        harness.process(crm=rows_at_deadline), "status", "assigned_at"
    ) == [("assigned", datetime(2024, 1, 6, 10))]


def test_late_arriving_touch_merges_sessions_despite_old_file_mtime(
    spark, tables, tmp_path
):
    def make_signups(*times):
        return [{"email": "a", "date_joined": f"2024-01-05 {time}"} for time in times]

    harness = StreamingHarness(spark, "visits", tables(), tmp_path)
    assert collect_sorted(
        harness.process(signups=make_signups("10:00", "10:30")), "touches"
    ) == [(1,), (1,)]
    for path in harness.drop(signups=make_signups("10:29", "10:30")):
        os.utime(path, (1_000_000_000, 1_000_000_000))
    assert collect_sorted(harness.process(), "touches") == [(3,)]


def test_new_touch_skips_month_partitions_of_expired_sessions(spark, tables, tmp_path):
    def make_signups(*times):
        return [{"email": "a", "date_joined": time} for time in times]

    harness = StreamingHarness(spark, "visits", tables(), tmp_path)
    harness.process(signups=make_signups("2023-11-05", "2023-12-31 23:50"))
    (november_file,) = tmp_path.glob("job/visits/*/_part=2023-11-01/*.parquet")
    original_bytes = november_file.read_bytes()
    november_file.write_bytes(b"made unreadable for this test")
    harness.process(signups=make_signups("2024-01-01 00:10"))
    november_file.write_bytes(original_bytes)
    assert collect_sorted(harness.job().read(), "touches") == [(1,), (2,)]


def test_failure_between_table_writes_recovers_without_data_loss(
    spark, tables, tmp_path
):
    harness = StreamingHarness(spark, "campaign_spend", tables(), tmp_path)
    failure_patch = mock.patch.object(
        KeyedTable, "replace", side_effect=RuntimeError("stopped halfway")
    )
    with failure_patch, pytest.raises(StreamingQueryException, match="stopped halfway"):
        harness.process(ads=[{}])
    assert collect_sorted(harness.process(), "ads", "spend") == [(1, Decimal(100))]


def test_missing_column_fails_stream_until_input_file_is_fixed(spark, tables, tmp_path):
    harness = StreamingHarness(
        spark, "campaign_spend", tables(), tmp_path / "with space"
    )
    harness.process(ads=[{}])
    (path,) = harness.drop(ads=[{"ad_id": "a2"}])
    valid_table = pq.read_table(path)
    pq.write_table(valid_table.drop_columns("cost"), path)
    with pytest.raises(
        StreamingQueryException, match=f"{path.name} lacks the columns cost"
    ):
        harness.process()
    assert collect_sorted(harness.job().read(), "ads", "spend") == [(1, Decimal(100))]
    pq.write_table(valid_table, path)
    assert collect_sorted(harness.process(), "ads", "spend") == [(2, Decimal(200))]


def test_rows_outside_reporting_window_do_not_rebuild_report(spark, tables, tmp_path):
    harness = StreamingHarness(spark, "report", tables(), tmp_path)
    for _ in range(2):
        assert collect_sorted(
            harness.process(ads=[{"date": "2023-06-01"}]), "ad_id"
        ) == [("TOTAL",)]
    assert len(harness.job().table.versions()) == 1


def test_report_stores_batch_once_and_prunes_partitions_by_kind(
    spark, tables, tmp_path
):
    harness = StreamingHarness(spark, "report", tables(roster=[{}]), tmp_path)
    harness.drop(
        ads=[{}, {}, {"ad_id": None}], signups=[{"email": "a"}, {}], crm=[sale_row("a")]
    )
    with (
        mock.patch.object(
            live_table, "materialize", side_effect=RuntimeError("copied")
        ),
        mock.patch.object(
            ReportPlan, "outcome_counts", side_effect=OSError("halfway")
        ) as mock_outcome_counts,
        pytest.raises(StreamingQueryException, match="halfway"),
    ):
        harness.process()
    (input_dfs,) = mock_outcome_counts.call_args.args
    scanned_files = [file for df in input_dfs for file in df.inputFiles()]
    assert len(scanned_files) == len(set(scanned_files)) >= len(input_dfs)

    recovered_df = harness.process()
    assert collect_sorted(
        recovered_df, "ad_id", "spend", "leads_captured", "assigned", "conversions"
    ) == [
        (None, 100, 1, 1, 1),
        ("TOTAL", 300, 2, 2, 2),
        ("a1", 200, 1, 1, 1),
    ]


def test_resuming_job_with_different_settings_raises(spark, tables, tmp_path):
    job = StreamingHarness(spark, "enrollments", tables(), tmp_path).job()
    job.catch_up()
    type(job)(job.feeds, job.folder, Settings()).catch_up()
    with pytest.raises(InvalidSettingsError, match="other settings"):
        type(job)(job.feeds, job.folder, Settings(products={"sde": "SDE"})).catch_up()
