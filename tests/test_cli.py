from __future__ import annotations

import csv

from leadtrail.catalog import QUERIES
from leadtrail.cli import main
from leadtrail.sources.crm_export import CRM_SCHEMA
from leadtrail.storage.versions import PublishedTable
from tests.compare import collect_sorted
from tests.tables import write_table


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_run_writes_result_for_window(spark, tables, tmp_path):
    data_dir = tables(ads=[{}, {"ad_id": "march", "date": "2024-03-01"}])
    window = ["--window", "2024-03-01", "2024-03-02"]
    assert (
        main(
            [
                "run",
                "ad_totals",
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                *window,
            ]
        )
        == 0
    )
    assert collect_sorted(PublishedTable(spark, str(tmp_path)).read(), "ad_id") == [
        ("march",)
    ]


def test_sync_publishes_requested_window_as_table_and_csv(spark, tables, tmp_path):
    data_dir = tables(ads=[{}], report_control=[{"request_id": 1}])
    output_args = ["--output", f"{tmp_path}/table", "--sheet", f"{tmp_path}/sheet"]
    assert main(["sync", "--input", data_dir, *output_args]) == 0
    (csv_path,) = tmp_path.rglob("*.csv")
    rows = list(csv.reader(csv_path.read_text().splitlines()))
    assert [(row[0], len(row)) for row in rows] == [
        ("Ad ID", 29),
        ("a1", 29),
        ("TOTAL", 29),
    ]


def test_sync_rejects_invalid_request_with_reason(spark, tables, tmp_path, capsys):
    data_dir = tables(report_control=[{"request_id": 1, "month": "Jan"}])
    assert (
        main(["sync", "--input", data_dir, "--output", str(tmp_path), "--request", "1"])
        == 2
    )
    assert "request 1 is refused: bad_month" in capsys.readouterr().err


def test_run_reports_missing_table_or_settings_file(spark, tmp_path, capsys):
    run_args = ["run", "ad_totals", "--input", str(tmp_path)]
    assert main(run_args) == 2
    assert "ads cannot be read" in capsys.readouterr().err
    assert main([*run_args, "--settings", f"{tmp_path}/absent.json"]) == 2
    assert "absent.json cannot be read" in capsys.readouterr().err


def test_load_crm_prints_control_totals(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        ",".join(CRM_SCHEMA.names) + "\n" + "x," * (len(CRM_SCHEMA) - 1)
    )
    assert (
        main(
            [
                "load-crm",
                "--input",
                f"{tmp_path}/export.csv",
                "--output",
                f"{tmp_path}/o",
            ]
        )
        == 0
    )
    assert "bad_time" in capsys.readouterr().out


def test_follow_processes_backlog_in_bounded_batches(spark, tables, tmp_path, capsys):
    for ad_id in ("a", "b"):
        write_table(
            tmp_path / "inbox" / "ads" / f"{ad_id}.parquet", "ads", [{"ad_id": ad_id}]
        )
    path_args = [
        "--input",
        tables(),
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/job",
    ]
    assert main(["follow", "campaign_spend", *path_args, "--batch-bytes", "1"]) == 0
    assert "200.00" in capsys.readouterr().out
