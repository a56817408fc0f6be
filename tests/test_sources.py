"""Test reading, landing and loading source data. All contacts and corrupt records are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import input_file_name, lit

from leadtrail import DEFAULTS, DateRange, Settings
from leadtrail.sources.crm_export import (
    CRM_SCHEMA,
    load_crm_export,
    summarize_load,
    read_crm_export,
    write_crm_export,
)
from leadtrail.sources.feeds import Feeds
from leadtrail.sources.landing import land_feeds
from tests.compare import sort_rows, explain_plan, collect_sorted
from tests.tables import write_table


def test_catalog_tables_are_cast_to_declared_schema(spark):
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW staff_periods AS
        SELECT 'x' AS extra, 7 AS Lead_Owner, TIMESTAMP '2024-01-01 05:00:00Z' AS effective_from,
            DATE '2024-02-01' AS effective_to, 'Sales' AS user_role, 'AI' AS course
        """)
    roster_df = Feeds.from_catalog(spark, {"roster": "staff_periods"})["roster"]
    assert collect_sorted(roster_df) == [
        ("7", datetime(2024, 1, 1, 5), datetime(2024, 2, 1), "Sales", "AI")
    ]


def test_local_date_filter_handles_dst_transition(spark, tables):
    timestamps = [
        "03-10 04:59:59.999999",
        "03-10 05:00",
        "03-11 03:59:59.999999",
        "03-11 04:00",
    ]
    data_dir = tables(
        inbound=[{"email": ts, "form_created_at": f"2024-{ts}"} for ts in timestamps]
    )
    dst_day = DateRange(date(2024, 3, 10), date(2024, 3, 10))
    inbound_df = Feeds.open(spark, data_dir).dated(
        "inbound", dst_day, "America/New_York"
    )
    assert collect_sorted(inbound_df, "email") == [(timestamps[1],), (timestamps[2],)]


def test_landing_preserves_duplicates_appends_late_rows_and_ignores_replays(
    spark, tables, tmp_path
):
    initial_rows = [
        {"event": "a"},
        {"event": "a"},
        {"event": "undated", "modified_on": None},
    ]
    late_rows = [
        {"event": "a", "loaded_at": "2024-01-20"},
        {"event": "old", "modified_on": "2023-12-01", "loaded_at": "2024-01-20"},
    ]
    for batch in (initial_rows[1:], initial_rows, late_rows, initial_rows + late_rows):
        feeds = Feeds.open(spark, tables(crm=batch))
        landed = land_feeds(feeds, str(tmp_path), DEFAULTS)
    assert collect_sorted(landed["crm"], "event_date", "event") == [
        (None, "undated"),
        (date(2023, 12, 1), "old"),
        *[(date(2024, 1, 6), "a")] * 3,
    ]

    filtered_df = Feeds.open(spark, str(tmp_path)).dated("crm", DEFAULTS.window, "UTC")
    assert filtered_df.count() == 3
    assert "PartitionFilters: [isnotnull(event_date" in explain_plan(filtered_df)


def test_landed_and_raw_feeds_match_across_time_zones(spark, tables, tmp_path):
    timestamps = [
        datetime(2024, 1, 15) + timedelta(hours=3 * step) for step in range(40)
    ]
    raw = Feeds.open(
        spark, tables(inbound=[{"form_created_at": ts} for ts in timestamps])
    )
    land_feeds(raw, str(tmp_path), Settings(local_zone="Pacific/Kiritimati"))
    landed = Feeds.open(spark, str(tmp_path))
    day = DateRange(date(2024, 1, 17), date(2024, 1, 17))
    for time_zone in ("UTC", "Pacific/Pago_Pago"):
        expected = collect_sorted(raw.dated("inbound", day, time_zone))
        assert collect_sorted(landed.dated("inbound", day, time_zone)) == expected
        assert len(expected) == 8


def test_landing_ignores_uncommitted_files_from_killed_run(spark, tables, tmp_path):
    uncommitted_dir = (
        tmp_path / "crm.parquet/_temporary/0/task_202401060000_0001_m_000000"
    )
    write_table(uncommitted_dir / "event_date=2024-01-06/part-0.parquet", "crm", [{}])
    landed = land_feeds(Feeds.open(spark, tables(crm=[{}])), str(tmp_path), DEFAULTS)
    assert landed["crm"].count() == 1


def csv_line(**overrides: str) -> str:
    defaults = {"prospect_id": "p1", "modified_on": "2024-01-02 03:04:05.000006"}
    return ",".join((defaults | overrides).get(name, "") for name in CRM_SCHEMA.names)


def test_load_crm_export_casts_types_and_quarantines_invalid_records(spark, tmp_path):
    lines = [
        ",".join(CRM_SCHEMA.names),
        csv_line(event="1", prospect_email='" a,""b""\r\n\\ "'),
        csv_line(event="2", prospect_email='""'),
        csv_line(event="3", modified_on=""),
        csv_line(event="4", modified_on="unknown", prospect_id=""),
        csv_line(event="5", prospect_id=""),
        csv_line(event="6", lead_created_on="2024-02-30"),
        csv_line(event="7") + ",one too many",
    ]
    (tmp_path / "export.csv").write_bytes("\n".join(lines).encode())
    stored_df = load_crm_export(spark, f"{tmp_path}/export.csv", f"{tmp_path}/crm")
    assert collect_sorted(stored_df, "event", "outcome", "prospect_email") == [
        ("1", "loaded", ' a,"b"\r\n\\ '),
        ("2", "loaded", ""),
        ("3", "loaded", None),
        ("4", "bad_time", None),
        ("5", "no_prospect", None),
        ("6", "malformed", None),
        ("7", "malformed", None),
    ]
    assert stored_df.where("event = '1'").first().modified_on == datetime(
        2024, 1, 2, 3, 4, 5, 6
    )
    assert "unknown" in stored_df.where("event = '4'").first().raw_record
    summary_df = summarize_load(stored_df.withColumn("event", lit("all"))).where(
        "outcome = 'loaded'"
    )
    assert collect_sorted(summary_df) == [("loaded", "all", 3, 1, 1, 1, 10)]


def test_write_crm_export_splits_partition_by_records_per_file(spark, tables, tmp_path):
    rows = [{"prospect_id": f"p{i}", "prospect_email": ' a,"b"\n'} for i in range(25)]
    crm_df = Feeds.open(spark, tables(crm=rows))["crm"]
    write_crm_export(crm_df.coalesce(1), f"{tmp_path}/export", records_per_file=10)
    exported_df = read_crm_export(spark, f"{tmp_path}/export")
    exported_rows = exported_df.select(*CRM_SCHEMA.names, input_file_name()).collect()
    assert sorted(Counter(row[-1] for row in exported_rows).values()) == [5, 10, 10]
    assert sort_rows(row[:-1] for row in exported_rows) == collect_sorted(crm_df)


def test_read_crm_export_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",".join(reversed(CRM_SCHEMA.names)) + "\n" + csv_line()
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_crm_export(spark, str(tmp_path)).collect()
