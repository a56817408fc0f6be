"""Test that physical plans scale to large and skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from leadtrail import DEFAULTS
from leadtrail.analytics.campaigns import top_ads_per_campaign
from leadtrail.audits import contacts
from leadtrail.operators.delivery import campaign_per_key
from leadtrail.operators.joins import broadcast_if_small, lookup_join
from leadtrail.operators.reach import ReachIndex
from leadtrail.plans.publishing import windowed_reports
from leadtrail.plans.report import ad_outcome_counts
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.sources.feeds import Feeds
from tests.compare import explain_plan, session_options

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def report_plans(spark, data_dir, monkeypatch, job=ad_outcome_counts) -> str:
    """Return the physical plans of a job's checkpointed DataFrames and its final result."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    with session_options(spark, NO_BROADCASTS):
        final_plan = explain_plan(job(spark, data_dir))
    return "\n".join([*plans, final_plan])


def test_report_uses_only_equi_joins_and_no_python_udfs(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(F, "broadcast", lambda df: df)
    plans = report_plans(spark, awkward_dir, monkeypatch)
    assert not re.search("Cartesian|Broadcast|Python|SinglePartition|Window", plans)


def test_report_avoids_redundant_scans_and_shuffles(spark, awkward_dir, monkeypatch):
    plans = report_plans(spark, awkward_dir, monkeypatch)
    assert len(re.findall("ReadSchema: .*prospect_id", plans)) == 2
    assert (
        len(re.findall(r"Arguments: hashpartitioning\(contact#\d+, ad_key#", plans))
        == 1
    )
    assert re.search(r"\) BroadcastHashJoin.*\n.*\nRight keys.*: \[seller#", plans)


def test_backfill_aggregates_or_rebalances_before_window_fan_out(
    spark, awkward_dir, monkeypatch
):
    plans = re.sub(
        r"#\d+", "", report_plans(spark, awkward_dir, monkeypatch, windowed_reports)
    )
    sort_inputs = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", plans)
    (activity_columns,) = (
        columns for columns in sort_inputs if "current_stage" in columns
    )
    assert "from_date" not in activity_columns
    assert "hashpartitioning(slice_day, ad_id, " in plans
    assert re.search(r"hashpartitioning\(email, \d+\), REBALANCE", plans)


@pytest.mark.parametrize(
    ("step", "pushed"),
    [
        ("delivery", "GreaterThanOrEqual(date,2024-01-01)"),
        ("delivery", "EqualTo(platform,Social)"),
        ("touches", "LessThan(date_joined,2024-01-18T00:00)"),
        ("touches", "GreaterThanOrEqual(form_created_at,2023-12-31T18:30)"),
        ("touches", "LessThan(source_last_updated_at,2024-01-17T18:30)"),
        ("activity", "LessThan(modified_on,2024-01-18T00:00)"),
        ("sales", "LessThan(mx_enrolled_on_date,2024-02-01T00:00)"),
    ],
)
def test_report_filters_are_pushed_down_to_scan(spark, awkward_dir, step, pushed):
    plan = explain_plan(getattr(ReportPlan.open(spark, awkward_dir, DEFAULTS), step))
    assert any(
        pushed in line for line in plan.splitlines() if line.startswith("PushedFilters")
    )


def test_raw_payload_is_pruned_when_campaign_id_is_dropped(spark, awkward_dir):
    totals_df = ReportPlan.open(spark, awkward_dir, DEFAULTS).ad_totals
    assert "raw_payload" not in explain_plan(totals_df.drop("campaign_id"))


def test_filter_pushdown_does_not_duplicate_name_normalization(spark, awkward_dir):
    campaigns_df = campaign_per_key(Feeds.open(spark, awkward_dir)["ads"])
    assert explain_plan(campaigns_df.where("ad_key != ''")).count("regexp_replace") == 1


def test_top_ads_are_limited_before_the_shuffle(spark, awkward_dir):
    assert "row_number(), 5, Partial" in explain_plan(
        top_ads_per_campaign(spark, awkward_dir)
    )


def test_lookup_join_uses_skew_join_with_aggregated_lookup(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 1) AS key", "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_options(spark, NO_BROADCASTS | low_skew_thresholds):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        totals_df = joined_df.agg(F.max("count"), F.sum("id"))
        assert totals_df.collect()[0][0] == 40_000
        assert "skew=true" in explain_plan(totals_df)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_table_is_broadcast_only_within_size_limit(spark, max_bytes, is_broadcast):
    with session_options(spark, NO_BROADCASTS):
        joined_df = spark.range(500).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        assert ("Broadcast" in explain_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 100


def test_reach_join_distributes_hot_key_across_partitions_for_small_inputs(spark):
    links_df = spark.range(500, numPartitions=1).selectExpr(
        "'placeholder' AS hub", "id AS target"
    )
    pairs_df = ReachIndex(links_df, "hub", ["target"]).join(
        links_df.withColumnRenamed("target", "member")
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500 * 500
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_reach_totals_avoid_join_explosion_on_placeholder_contact(spark):
    size = 100_000
    links_df = spark.range(size).selectExpr("'placeholder' AS hub", "id AS target")
    members_df = spark.range(size).selectExpr(
        "id AS member", "'placeholder' AS hub", "1 AS people"
    )
    totals_df = ReachIndex(links_df, "hub", ["target"]).totals(
        members_df, "member", ["people"]
    )
    assert tuple(totals_df.agg(count("*"), F.sum("people")).first()) == (
        size,
        size * size,
    )


def test_placeholders_are_aggregated_as_wide_hubs_across_many_windows(spark):
    df = spark.range(365 * 6 * 1000, numPartitions=8).selectExpr(
        "id % 365 AS window",
        "id DIV 365 % 6 AS hub",
        "id DIV (365 * 6) AS target",
        "id AS member",
    )
    reach_index = ReachIndex(df.drop("member"), "hub", ["target"], by=["window"])
    assert reach_index.wide_hubs.count() == 365 * 6
    totals_df = reach_index.totals(
        df.withColumn("people", lit(1)), "member", ["people"]
    )
    assert tuple(totals_df.agg(count("*"), F.sum("people")).first()) == (
        365_000,
        365 * 6 * 10**6,
    )


def test_contact_profile_shuffles_values_once_into_bounded_partitions(
    spark, tables, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(contacts, "CONTACTS_PER_PARTITION", 10)
    # The emails are synthetic.
    data_dir = tables(
        signups=[
            {"email": f"{n}{padding}@x"} for n in range(50) for padding in ("", " ")
        ]
    )
    profile_df = contacts.contact_quality(spark, data_dir)
    shuffle_pattern = (
        r"Arguments: hashpartitioning\(source_table#\d+, kind#\d+, .+, (\d+)\)"
    )
    assert re.findall(
        shuffle_pattern, "\n".join([*plans, explain_plan(profile_df)])
    ) == ["20"]
    email_stats = profile_df.where(
        "source_table = 'signups' AND kind = 'email'"
    ).first()
    assert (email_stats.distinct_light, email_stats.distinct_strict) == (100, 50)
