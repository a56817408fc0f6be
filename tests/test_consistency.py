"""Test cross-job invariants and output stability under irrelevant input changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadtrail.analytics.journeys import channel_paths, multi_touch_attribution
from leadtrail.audits.crm import enrollment_reconciliation
from leadtrail.audits.totals import report_total_overcount
from leadtrail.plans.report import ad_performance_report
from leadtrail.sources.feeds import Feeds
from tests.compare import session_options


@pytest.fixture(scope="module")
def report(spark, awkward_dir):
    return ad_performance_report(spark, awkward_dir).collect()


def test_report_is_invariant_to_duplicates_row_order_and_join_strategy(
    spark, awkward_dir, report
):
    feeds = Feeds.open(spark, awkward_dir)

    def duplicate_and_shuffle(table):
        df = feeds[table]
        df = df if table in ("ads", "aliases") else df.union(df)
        return df.repartition(5, F.hash(*df.columns))

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, shuffle_join_conf):
        assert (
            ad_performance_report(spark, Feeds(spark, duplicate_and_shuffle)).collect()
            == report
        )


def test_funnel_counts_do_not_exceed_parent_counts(report):
    for row in report:
        assert max(row.inbounds, row.applications) <= row.leads_captured
        assert (
            max(row.prospects, row.sessions_scheduled, row.sessions_done)
            <= row.assigned
        )


def test_audits_reconcile_with_total_row(spark, awkward_dir, report):
    overcounts = {
        row.measure: row for row in report_total_overcount(spark, awkward_dir).collect()
    }
    for measure, row in overcounts.items():
        assert 0 < row.people <= row.per_key <= row.reported == report[-1][measure]
    counted_df = enrollment_reconciliation(spark, awkward_dir).where(
        "verdict = 'counted'"
    )
    assert counted_df.count() == overcounts["conversions"].people


def test_every_attribution_model_allocates_one_credit_per_buyer(spark, awkward_dir):
    (buyer_count,) = channel_paths(spark, awkward_dir).agg(F.sum("buyers")).first()
    credits = (
        multi_touch_attribution(spark, awkward_dir)
        .drop("buyers")
        .groupBy()
        .sum()
        .first()
    )
    assert list(credits) == pytest.approx([buyer_count] * 5)
