from __future__ import annotations

import csv
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from leadtrail import DEFAULTS, Settings
from leadtrail.definitions import build_definition_sql
from leadtrail.errors import InvalidRequestError, MissingColumnsError
from leadtrail.operators.report import COLUMN_LABELS
from leadtrail.plans import publishing
from leadtrail.sources.feeds import FEEDS, Feeds
from leadtrail.sources.landing import land_feeds
from leadtrail.storage import files
from leadtrail.storage.versions import PublishedTable
from tests.compare import assert_same_rows, collect_sorted, run_sql
from tests.tables import stage_change_row

THREE_ADS = [{"ad_id": f"a{day}", "date": f"2024-01-0{day}"} for day in (1, 2, 3)]
REQUESTS = [
    {"request_id": 1},
    {"request_id": 2, "start_day": "2", "end_day": "2"},
    {"request_id": 3, "start_day": "20"},
]


def test_sync_replaces_report_and_preserves_it_on_failure(
    spark, tables, tmp_path, caplog
):
    data_dir = tables(ads=THREE_ADS, report_control=REQUESTS)
    output_dir = str(tmp_path)
    assert (
        publishing.report_sync(
            spark, data_dir, output_dir=output_dir, request_id=1
        ).count()
        == 4
    )

    synced_at = datetime(2024, 3, 16, 3)
    latest_df = publishing.report_sync(
        spark, data_dir, Settings(synced_at=synced_at), output_dir
    )
    refresh_metadata = (date(2024, 1, 2), date(2024, 1, 2), synced_at)
    assert collect_sorted(
        latest_df, "row_no", "ad_id", "from_date", "to_date", "synced_at"
    ) == [
        (1, "a2", *refresh_metadata),
        (2, "TOTAL", *refresh_metadata),
    ]
    assert "request 3 is refused: reversed" in caplog.text

    with pytest.raises(InvalidRequestError, match="reversed"):
        publishing.report_sync(spark, data_dir, output_dir=output_dir, request_id=3)
    with pytest.raises(InvalidRequestError, match="no request 4"):
        publishing.report_sync(spark, data_dir, output_dir=output_dir, request_id=4)

    invalid_schema_dir = tables(ads=THREE_ADS, report_control=REQUESTS)
    crm_path = f"{invalid_schema_dir}/crm.parquet"
    pq.write_table(pq.read_table(crm_path).drop_columns("lead_owner"), crm_path)
    with pytest.raises(MissingColumnsError, match="crm lacks the columns lead_owner"):
        publishing.report_sync(spark, invalid_schema_dir, output_dir=output_dir)

    invalid_request_dir = tables(ads=THREE_ADS, report_control=REQUESTS[2:])
    empty_df = publishing.report_sync(spark, invalid_request_dir, output_dir=output_dir)
    assert (empty_df.dtypes, empty_df.count()) == (latest_df.dtypes, 0)
    assert collect_sorted(PublishedTable(spark, output_dir).read()) == collect_sorted(
        latest_df
    )


def test_synced_at_defaults_to_utc_now_truncated_to_seconds(spark):
    before = datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    row = publishing.add_refresh_metadata(spark.range(1), DEFAULTS).first()
    assert before <= row.synced_at <= datetime.now(UTC).replace(tzinfo=None)
    assert row.synced_at.microsecond == 0


def test_backfill_matches_per_window_reports(spark, awkward_dir):
    requests = run_sql(awkward_dir, build_definition_sql("report_windows")).fetchall()
    windows = {(start, end) for _, status, start, end in requests if status == "ok"}
    expected = []
    for start, end in windows:
        dates_sql = f"SELECT DATE '{start}' AS from_date, DATE '{end}' AS to_date"
        report = run_sql(
            awkward_dir,
            build_definition_sql("ad_performance_report", report_dates=dates_sql),
        )
        expected += [(start, end, *row) for row in report.fetchall()]
    assert len(windows) == 4
    assert_same_rows(
        collect_sorted(publishing.windowed_reports(spark, awkward_dir)), expected
    )


def test_overlapping_windows_handle_nulls_and_duplicates_independently(run):
    # The emails are synthetic.
    crm = [
        {"modified_on": "2024-01-02", "prospect_email": "early"},
        *[{"modified_on": "2024-01-06", "prospect_email": "late"}] * 2,
        stage_change_row("p1", "Prospect", "2024-01-20") | {"lead_owner": None},
        {"prospect_id": None, "prospect_email": "late"},
        {"prospect_id": "p2", "prospect_email": "late", "modified_on": None},
    ]
    ads = [
        {"date": "2024-01-02", "cost": None, "outbound_clicks": None},
        *[{"date": "2024-01-06"}] * 2,
        {"date": "2024-01-20", "ad_name": None},
        {"date": "2024-01-20", "ad_name": None, "ad_id": None},
        {"date": None},
    ]
    day_ranges = [(1, 4), (1, 31), (5, 17), (5, 31)]
    reports_df = run(
        "windowed_reports",
        ads=ads,
        crm=crm,
        signups=[{"email": email} for email in ("early", "late", "late", None)],
        roster=[{"effective_from": "2024-01-05"}],
        report_control=[
            {"request_id": request_id, "start_day": str(start), "end_day": str(end)}
            for request_id, (start, end) in enumerate(day_ranges)
        ],
    )
    ad_metrics_df = reports_df.where("ad_id IS DISTINCT FROM 'TOTAL'").selectExpr(
        "day(from_date)",
        "day(to_date)",
        "ad_id",
        "spend",
        "link_clicks",
        "assigned",
        "prospects",
    )
    assert collect_sorted(ad_metrics_df) == [
        (1, 4, "a1", None, 0, 0, 0),
        (1, 31, None, 100, 10, 0, 0),
        (1, 31, "a1", 300, 30, 0, 0),
        (5, 17, "a1", 200, 20, 1, 0),
        (5, 31, None, 100, 10, 0, 0),
        (5, 31, "a1", 300, 30, 1, 1),
    ]


def test_backfill_overwrites_only_requested_windows(spark, tables, tmp_path):
    output_dir = str(tmp_path)
    publishing.windowed_reports(
        spark, tables(ads=THREE_ADS, report_control=REQUESTS), output_dir=output_dir
    )
    rejected_df = PublishedTable(spark, f"{output_dir}/refused").read()
    assert collect_sorted(rejected_df, "request_id", "start_day", "status") == [
        (3, "20", "reversed")
    ]

    subset_dir = tables(ads=THREE_ADS[:1], report_control=REQUESTS[:1])
    stored_df = publishing.windowed_reports(spark, subset_dir, output_dir=output_dir)
    assert [
        (to_date.day, ad_id)
        for to_date, ad_id in collect_sorted(stored_df, "to_date", "ad_id")
    ] == [
        (2, "TOTAL"),
        (2, "a2"),
        (17, "TOTAL"),
        (17, "a1"),
    ]
    empty_df = publishing.windowed_reports(spark, tables(ads=THREE_ADS))
    assert (empty_df.dtypes, empty_df.count()) == (stored_df.dtypes, 0)


def test_backfill_prunes_partitions_between_windows(spark, tables, tmp_path):
    ads = [
        {"ad_id": day, "date": day}
        for day in ("2023-01-05", "2023-07-05", "2024-01-05")
    ]
    requests = [{"request_id": 1}, {"request_id": 2, "year": "2023"}]
    raw = Feeds.open(spark, tables(ads=ads, report_control=requests))
    landed = land_feeds(raw, str(tmp_path), DEFAULTS)
    (out_of_range_file,) = tmp_path.glob("ads.parquet/event_date=2023-07-05/*.parquet")
    out_of_range_file.write_bytes(b"made unreadable for this test")
    feeds = Feeds(spark, lambda table: landed[table] if table in FEEDS else raw[table])
    reports_df = publishing.windowed_reports(spark, feeds).where("row_no = 1")
    assert collect_sorted(reports_df, "ad_id") == [("2023-01-05",), ("2024-01-05",)]


def test_latest_pointer_resolves_to_last_complete_sheet_and_metadata(
    spark, tables, tmp_path
):
    data_dir = tables(ads=THREE_ADS, report_control=REQUESTS)

    def publish(request_id, day):
        settings = Settings(synced_at=datetime(2024, 3, day, 3))
        publishing.publish_requested_sheet(
            spark, data_dir, settings, str(tmp_path), request_id
        )

    publish(1, day=16)
    publish(2, day=17)
    with pytest.raises(InvalidRequestError, match="reversed"):
        publish(3, day=18)
    with mock.patch.object(files, "create_file", side_effect=OSError), pytest.raises(
        OSError
    ):
        publish(1, day=19)

    latest_dir = tmp_path / (tmp_path / "LATEST").read_text()
    (sheet_path,) = latest_dir.rglob("*.csv")
    rows = csv.reader(sheet_path.read_text().splitlines())
    assert [row[0] for row in rows] == ["Ad ID", "a2", "TOTAL"]
    assert (latest_dir / "stamp.txt").read_text() == (
        "Last synced: 2024-03-17T03:00:00 UTC (range used: 2024-01-02 to 2024-01-02)"
    )


def test_sheet_export_is_readable_by_standard_csv_reader(spark, tables, tmp_path):
    ad_name = ' Two\r\nlines, "quoted" \\ \N{ROCKET} '
    data_dir = tables(ads=[{"ad_name": ad_name}])
    publishing.report_sheet_export(spark, data_dir, output_dir=str(tmp_path))
    (sheet_path,) = Path(tmp_path).rglob("*.csv")
    with sheet_path.open(encoding="utf-8", newline="") as csv_file:
        header, ad_row, total_row = csv.reader(csv_file)
    assert header == list(COLUMN_LABELS.values())
    assert ad_row[:8] == ["a1", ad_name, "", "camp_0", "100.00", "1000", "10", "1.00%"]
    assert total_row[0] == "TOTAL"
