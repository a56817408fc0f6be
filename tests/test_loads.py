"""Test that merges are idempotent and independent of load batching and order."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from leadtrail import DEFAULTS
from leadtrail.definitions import build_definition_sql
from leadtrail.loads import merges
from leadtrail.loads.merges import (
    CurrentDelivery,
    LeadLedger,
    ProspectSnapshot,
    split_loads,
)
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.sources.feeds import Feeds
from tests.compare import assert_matches_sql, collect_sorted


def apply_out_of_order(table, df):
    early_df, late_df = split_loads(df, count=2)
    for load_df in (late_df, early_df, late_df):
        table.apply(load_df)


@pytest.mark.parametrize(
    ("table_type", "feed", "result", "unusable"),
    [
        (CurrentDelivery, "ads", "ad_delivery_upsert", "ad_id IS NULL OR date IS NULL"),
        (ProspectSnapshot, "crm", "prospect_snapshot_merge", "prospect_id IS NULL"),
    ],
)
def test_merges_valid_rows_and_quarantines_invalid(
    spark, awkward_dir, tmp_path, table_type, feed, result, unusable
):
    source_df = Feeds.open(spark, awkward_dir)[feed]
    table = table_type(spark, str(tmp_path))
    apply_out_of_order(table, source_df)
    assert_matches_sql(table.read(), awkward_dir, build_definition_sql(result))
    quarantined_df = spark.read.parquet(table.quarantine).drop("reason")
    assert collect_sorted(quarantined_df) == collect_sorted(source_df.where(unusable))


def test_lead_ledger_handles_out_of_order_loads(spark, awkward_dir, tmp_path):
    ledger = LeadLedger(spark, str(tmp_path))
    apply_out_of_order(
        ledger, ReportPlan.open(spark, awkward_dir, DEFAULTS).touch_history
    )
    assert_matches_sql(
        ledger.read(), awkward_dir, build_definition_sql("lead_ledger_merge")
    )


def count_stored_rows(table_dir):
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


@pytest.mark.parametrize(
    "job",
    [
        merges.ad_delivery_upsert,
        merges.prospect_snapshot_merge,
        merges.lead_ledger_merge,
    ],
)
def test_rerun_on_unchanged_input_writes_nothing(spark, tables, tmp_path, job):
    data_dir = tables(ads=[{}, {"ad_id": None}], crm=[{}], signups=[{"email": "a"}])
    first_result = collect_sorted(job(spark, data_dir, output_dir=str(tmp_path)))
    written_paths = set(tmp_path.rglob("*"))
    assert (
        collect_sorted(job(spark, data_dir, output_dir=str(tmp_path)))
        == first_result
        != []
    )
    assert set(tmp_path.rglob("*")) == written_paths


def test_merges_late_arriving_rows_and_writes_only_changes(spark, tables, tmp_path):
    table = CurrentDelivery(spark, str(tmp_path))
    table.catch_up(Feeds.open(spark, tables(ads=[{}]))["ads"])
    ads = [
        {},
        {"ad_id": "grown"},
        {"ad_id": "older", "loaded_at": "2023-12-01 10:59:59"},
    ]
    table.catch_up(Feeds.open(spark, tables(ads=ads))["ads"])
    assert collect_sorted(table.read(), "ad_id") == [("a1",), ("grown",), ("older",)]
    assert count_stored_rows(tmp_path / "table") == 3


@pytest.mark.parametrize("size", [0, 2])
def test_split_loads_preserves_row_count_for_single_timestamp(spark, tables, size):
    ads_df = Feeds.open(spark, tables(ads=[{}] * size))["ads"]
    assert sum(load_df.count() for load_df in split_loads(ads_df)) == size
