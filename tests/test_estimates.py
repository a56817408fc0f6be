"""Test approximate and fuzzy-matching queries against exact brute-force results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from leadtrail.analytics import audiences
from leadtrail.analytics.stages import approx_stage_delays
from leadtrail.audits.contacts import frequent_contacts
from leadtrail.identity.typos import email_typo_matches
from leadtrail.sources.feeds import Feeds
from tests.compare import reference_rows, edit_distance, collect_sorted


def test_window_leads_are_estimated_from_stored_sketches(spark, awkward_dir, tmp_path):
    emails = defaultdict(list)
    windows = set(reference_rows(awkward_dir, "report_windows", "from_date, to_date"))
    for key, email, day in reference_rows(
        awkward_dir, "paid_touches", "ad_key, email, touch_date"
    ):
        for from_date, to_date in windows - {(None, None)}:
            if None not in (key, email) and from_date <= day <= to_date:
                emails[from_date, to_date, key].append(email)
    actual = collect_sorted(
        audiences.approx_window_leads(spark, awkward_dir, output_dir=str(tmp_path))
    )
    # Sketches are still exact at a cardinality of a few hundred.
    assert actual == sorted(
        (*key, len(values), len(set(values))) for key, values in emails.items()
    )
    requests = {"report_control": Feeds.open(spark, awkward_dir)["report_control"]}
    from_sketches_df = audiences.estimate_leads_from_sketches(
        spark, Feeds(spark, requests.get), str(tmp_path)
    )
    assert collect_sorted(from_sketches_df) == actual


def test_high_cardinality_sketches_are_compact_and_accurate(spark):
    touches_df = spark.range(300_000).selectExpr(
        "'key' AS ad_key",
        "STRING(id % 100003) AS email",
        "date_add(DATE '2024-01-01', INT(id % 7)) AS touch_date",
    )
    sketches_df = audiences.build_daily_lead_sketches(touches_df)
    window_df = spark.sql(
        "SELECT DATE '2024-01-01' AS from_date, DATE '2024-01-31' AS to_date"
    )
    estimate = audiences.estimate_window_leads(sketches_df, window_df).first()
    assert estimate.leads_estimate == pytest.approx(100_003, rel=0.03)
    assert sketches_df.agg(F.max(length("emails"))).first()[0] < 17_000


def test_stage_delay_percentile_rank_error_is_within_half_percent(spark, each_dir):
    expected = sorted(
        reference_rows(each_dir, "stage_delays", "cohort_month, stage, hours")
    )
    actual = collect_sorted(approx_stage_delays(spark, each_dir))
    assert [row[:3] for row in actual] == [(*row[:2], len(row[2])) for row in expected]
    for (_, _, size, *percentiles), (_, _, delays) in zip(actual, expected):
        for quantile, hours in zip((0.5, 0.9, 0.99), percentiles):
            lower_bound = delays[max(math.floor((quantile - 0.005) * size), 1) - 1]
            upper_bound = delays[
                min(math.ceil((quantile + 0.005) * size) + 1, size) - 1
            ]
            assert lower_bound - 1e-9 <= hours <= upper_bound + 1e-9


def test_finds_frequent_contacts_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    # Synthetic contacts: with 100,000 rows, 200 occurrences make a contact frequent.
    true_counts = {"": 30_000, "edge": 200, "rare": 99}
    emails = [
        f" {email.upper()}"
        for email, count in true_counts.items()
        for _ in range(count)
    ]
    emails += [f"user{i}" for i in range(100_000 - len(emails))]
    data_dir = tables(signups=[{"email": email} for email in [*emails, None]])
    actual = collect_sorted(
        frequent_contacts(spark, data_dir), "contact", "row_estimate", "total"
    )
    assert actual == [
        (key, pytest.approx(true_counts[key], abs=100), 100_000) for key in ("", "edge")
    ]


def test_finds_all_email_typos(spark, awkward_dir):
    enrolled_by_email = defaultdict(bool)
    for email, enrolled_at in reference_rows(
        awkward_dir, "scrubbed_crm", "email, mx_enrolled_on_date"
    ):
        enrolled_by_email[email or ""] |= enrolled_at is not None
    touch_counts = Counter(
        row[0] or "" for row in reference_rows(awkward_dir, "paid_touches", "email")
    )
    expected = [
        (touch_email, crm_email, count, enrolled)
        for touch_email, count in touch_counts.items()
        if "@" in touch_email and touch_email not in enrolled_by_email
        for crm_email, enrolled in enrolled_by_email.items()
        if "@" in crm_email and edit_distance(touch_email, crm_email, 1) == 1
    ]
    assert expected
    assert collect_sorted(email_typo_matches(spark, awkward_dir)) == sorted(expected)
