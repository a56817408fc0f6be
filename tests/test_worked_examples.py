"""Test jobs against hand-computed results. All personal data and malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, collect_sorted
from tests.tables import sale_row, stage_change_row


def test_prospect_is_assigned_to_owner_with_latest_roster_start(run):
    roster = [
        {"lead_owner": "Ann"},
        {"lead_owner": "Bo", "effective_from": "2024-01-05 09:30"},
        {"lead_owner": " CY ", "effective_from": "2024-01-05 09:30"},
        {"lead_owner": "Di", "effective_to": "2024-01-10 23:00"},
        {"lead_owner": "Ed", "effective_from": None},
        {"lead_owner": None},
    ]
    assignments = [
        ("newest", "Ann", "2024-01-09"),
        ("newest", "Cy", "2024-01-06"),
        ("tie", "Cy", "2024-01-06"),
        ("tie", "Bo", "2024-01-07"),
        ("first day", "Bo", "2024-01-05 00:00"),
        ("last day", "Di", "2024-01-10 00:00"),
        ("too late", "Di", "2024-01-10 00:00:01"),
        ("too early", "Bo", "2024-01-04 23:59:59"),
        ("too early", "Bo", "2024-01-06"),
        ("no start", "Ed", "2024-01-06"),
        ("no owner", None, "2024-01-06"),
        (None, "Ann", "2024-01-06"),
    ]
    crm = [
        dict(zip(["prospect_id", "lead_owner", "modified_on"], row))
        for row in assignments
    ]
    effective_from = datetime(2024, 1, 5, 9, 30)
    assert collect_sorted(
        run("assigned_prospects", crm=crm * 2, roster=roster * 2)
    ) == [
        ("first day", "bo", datetime(2024, 1, 5), effective_from),
        ("last day", "di", datetime(2024, 1, 10), datetime(2023, 12, 1)),
        ("newest", "cy", datetime(2024, 1, 6), effective_from),
        ("tie", "bo", datetime(2024, 1, 7), effective_from),
    ]


def test_touch_matches_sale_by_email_then_alternate_email_then_phone(run):
    crm = [
        sale_row("a@x", mx_alternate_email_id="alt@x", phone="5550000001"),
        sale_row("b@x", phone="5550000002"),
        sale_row("", mx_alternate_email_id="", phone=""),
        sale_row("after@x", mx_enrolled_on_date="2024-01-18"),
    ]
    signups = [
        {"email": "A@x", "phone": "5550000001"},
        {"email": "a@x", "date_joined": "2024-01-17 23:59:59"},
        {"email": "a@x", "date_joined": "2024-01-18"},
        {"email": "alt@x", "phone": "5550000001", "utm_medium": None},
        {"email": "kin@x", "phone": "5550000001"},
        {"email": None, "phone": "5550000001"},
        {"email": None, "phone": "5550000002"},
        {"email": " ", "phone": ""},
        {"email": "after@x", "phone": ""},
    ]
    result_df = run("conversion_candidates", crm=crm, signups=signups)
    assert collect_sorted(result_df, "email", "tier", "ad_key", "touches") == [
        ("", 1, "promo", 1),
        ("a@x", 1, "promo", 2),
        ("a@x", 2, None, 1),
        ("a@x", 3, "promo", 2),
    ]


def test_null_email_sale_is_in_month_enrollments_but_not_latest_enrollments(run):
    crm = [
        sale_row("a@x"),
        sale_row(None),
        sale_row("b@x", mx_enrolled_on_date="2024-02-01"),
    ]
    assert collect_sorted(run("month_enrollments", crm=crm), "email") == [
        (None,),
        ("a@x",),
    ]
    assert collect_sorted(run("latest_enrollments", crm=crm), "email") == [("a@x",)]


def test_campaign_rollup_counts_distinct_people_at_each_level(run):
    null_metrics = {"cost": None, "impressions": None, "outbound_clicks": None}
    ads = [
        {"ad_group_id": "g", "cost": "0.01"},
        {"ad_id": "a2", "ad_name": "Other", "cost": "2.00"},
        {"ad_id": "a3", "ad_name": None, "campaign_name": "camp_1", **null_metrics},
    ]
    signups = [
        {"email": "a@x"},
        {"email": "a@x", "utm_medium": "other"},
        {"email": ""},
        {"email": None},
        {"email": "untagged@x", "utm_medium": None},
    ]
    assert collect_sorted(
        run("campaign_rollup", ads=ads, signups=signups, crm=[sale_row("a@x")])
    ) == [
        (
            "ad_group",
            "camp_0",
            None,
            1,
            Decimal("2.00"),
            1000,
            10,
            1,
            1,
            Decimal("2.00"),
        ),
        (
            "ad_group",
            "camp_0",
            "g",
            1,
            Decimal("0.01"),
            1000,
            10,
            2,
            0,
            Decimal("0.01"),
        ),
        ("ad_group", "camp_1", None, 1, None, None, 0, 0, 0, None),
        (
            "campaign",
            "camp_0",
            None,
            2,
            Decimal("2.01"),
            2000,
            20,
            2,
            1,
            Decimal("1.01"),
        ),
        ("campaign", "camp_1", None, 1, None, None, 0, 0, 0, None),
        ("total", None, None, 3, Decimal("2.01"), 2000, 20, 2, 1, Decimal("1.01")),
    ]


def test_restatements_reflect_rows_loaded_after_last_refresh(run):
    late_load = {"loaded_at": "2024-01-18 03:00:01"}
    ads = [
        {"ad_id": None, "impressions": None, "loaded_at": "2024-01-18 03:00"},
        {
            "ad_id": None,
            "impressions": 0,
            "cost": "-1.50",
            "outbound_clicks": 0,
            **late_load,
        },
        {
            "ad_id": "new",
            "ad_name": "New",
            "cost": None,
            "impressions": None,
            **late_load,
        },
    ]
    crm = [
        sale_row("a@x"),
        sale_row(
            "a@x", mx_course_enrolled="OTHER", modified_on="2024-01-30", **late_load
        ),
    ]
    assert collect_sorted(
        run("report_restatements", ads=ads, crm=crm, signups=[{"email": "a@x"}])
    ) == [
        (None, "conversions", 1, 0, -1),
        (None, "impressions", None, 0, 0),
        (None, "spend", 100, Decimal("98.50"), Decimal("-1.50")),
        ("new", "assigned", None, 0, 0),
        ("new", "conversions", None, 0, 0),
        ("new", "leads_captured", None, 0, 0),
        ("new", "link_clicks", None, 10, 10),
        ("new", "qualified", None, 0, 0),
    ]


def test_platform_lead_gap_counts_valid_payloads_and_skips_malformed_entries(run):
    def make_payload(*values: str) -> str:
        entries = ",".join(
            f'{{"value":{value},"action_type":"lead"}}' for value in values
        )
        return f'{{"actions":[{entries}]}}'

    payloads = {
        "digits": make_payload('"002"', "3", '"999999999"'),
        "junk": make_payload("2.0", "1e2", "-1", '"1234567890"', '" 1"', "null", "[4]"),
        "closed early": make_payload("5") + ',"x":1',
        "repeated key": '{"actions":[{"a":1,"a":2},7,"\\"",{"action_type":"lead","value":4}]}',
        "no array": '{"actions":{"action_type":"lead","value":1}}',
        "promo": None,
        None: make_payload("1"),
    }
    ads = [
        {"ad_name": name, "raw_payload": payload} for name, payload in payloads.items()
    ]
    assert collect_sorted(run("platform_lead_gap", ads=ads, signups=[{}, {}])) == [
        ("closed early", 1, 0, 0, 0),
        ("digits", 0, 1_000_000_004, 0, 1_000_000_004),
        ("junk", 0, 0, 0, 0),
        ("no array", 1, 0, 0, 0),
        ("promo", 1, 0, 2, -2),
        ("repeated key", 0, 4, 0, 4),
    ]


def test_contact_quality_reports_zeros_for_empty_feeds(run):
    empty_feeds = ("applications", "crm", "inbound")
    assert collect_sorted(run("contact_quality", signups=[{"email": "a b@x"}])) == [
        *(
            (feed, kind, 0, 0, 0, 0, 0, 0, 0)
            for feed in empty_feeds
            for kind in ("email", "phone")
        ),
        ("signups", "email", 1, 0, 0, 1, 0, 1, 1),
        ("signups", "phone", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_ordered_funnel_requires_sequential_stages_within_conversion_window(run):
    entry_times = {
        "all": "2024-01-01",
        "skips": "2024-01-07 23:59:59",
        "slow": "2024-01-08",
    }
    crm = [
        {"prospect_id": prospect_id, "modified_on": ts}
        for prospect_id, ts in entry_times.items()
    ]
    crm += [
        stage_change_row("all", "Prospect", "2024-01-01"),
        stage_change_row("all", "Session Scheduled", "2024-01-01"),
        stage_change_row("all", "Session Done", "2024-01-02"),
        stage_change_row("all", "Enrolled", "2024-01-31"),
        stage_change_row("skips", "Session Scheduled", "2024-01-08"),
        stage_change_row("skips", "Prospect", "2024-01-09"),
        stage_change_row("skips", "Session Done", "2024-01-10"),
        stage_change_row("slow", "Prospect", None),
        stage_change_row("slow", "Prospect", "2024-02-07 00:00:01"),
        stage_change_row("unassigned", "Prospect", "2024-01-02"),
    ]
    assert collect_sorted(run("ordered_funnel", crm=crm * 2)) == [
        (date(2024, 1, 1), 2, 2, 1, 1, 1),
        (date(2024, 1, 8), 1, 0, 0, 0, 0),
    ]


def test_backlog_counts_open_prospects_per_stage_at_end_of_day(run):
    crm = [
        stage_change_row("stays", "Lead", "2024-01-01 23:59:59"),
        stage_change_row("passes", "Lead", "2024-01-02 08:00"),
        stage_change_row("passes", "Prospect", "2024-01-02 09:00"),
        stage_change_row("passes", "Lost", "2024-01-16"),
        stage_change_row("undated", "Lead", None),
    ]
    daily_rows = collect_sorted(run("open_prospects_daily", crm=crm * 2))
    counts = {(row[0], row[1].day): row[2:] for row in daily_rows}
    assert len(counts) == 4 * 16
    assert {key: value for key, value in counts.items() if any(value)} == {
        **{
            (stage, day): (0, 0, 1, 0)
            for stage in ("lead", "prospect")
            for day in range(3, 16)
        },
        ("lead", 1): (1, 0, 1, 0),
        ("lead", 2): (1, 1, 1, 0),
        ("lead", 16): (0, 0, 1, 1),
        ("prospect", 2): (1, 0, 1, 0),
        ("prospect", 16): (0, 1, 0, 0),
    }


def test_enrollment_survival_accounts_for_right_censored_leads(run):
    lead_dates = [
        ("2024-01-01 23:00", "2024-01-01"),
        ("2024-01-01", "2024-01-03"),
        ("2024-01-04", "2024-01-07"),
        ("2024-01-01", "2024-01-06 23:00"),
        ("2024-01-01", None),
        ("2024-01-02", "2024-01-01"),
        ("2024-01-07", None),
        (None, "2024-01-02"),
    ]
    crm = [
        {
            "prospect_id": str(index),
            "lead_created_on": created_on,
            "mx_enrolled_on_date": enrolled_on,
        }
        for index, (created_on, enrolled_on) in enumerate(lead_dates)
    ]
    expected = [(0, 5, 1, 0, 0.2), (2, 4, 1, 1, 0.4), (5, 2, 1, 1, 0.7)]
    assert_same_rows(collect_sorted(run("enrollment_survival", crm=crm * 2)), expected)


def test_spend_anomaly_requires_over_threefold_change_and_week_of_history(run):
    baseline = ["3.00"] * 7
    costs = {
        "spike": [*baseline, "9.01"],
        "threefold": [*baseline, "9.00"],
        "drop": [*baseline, "0.99"],
        "a third": [*baseline, "1.00"],
        "short": [None, *baseline[1:], "99.00"],
        "long ago": [*baseline, *[None] * 8, "99.00"],
        "even": ["1.00"] * 4 + ["1.01"] * 4 + [None] * 6 + ["-1.00"],
        "zero": ["0.00"] * 7 + ["5.00"],
        None: [*baseline, "99.00"],
    }
    ads = [
        {"ad_id": ad_id, "date": date(2024, 1, day), "cost": cost}
        for ad_id, series in costs.items()
        for day, cost in enumerate(series, start=1)
    ]
    assert collect_sorted(run("spend_anomalies", ads=ads)) == [
        ("drop", date(2024, 1, 8), Decimal("0.99"), 3, 7, "drop"),
        ("even", date(2024, 1, 15), -1, Decimal("1.005"), 8, "drop"),
        ("spike", date(2024, 1, 8), Decimal("9.01"), 3, 7, "spike"),
    ]


def test_ad_fatigue_is_ctr_slope_over_calendar_days(run):
    def make_ad_rows(ad_id: str | None, days: range, slope: int) -> list[dict]:
        return [
            {
                "ad_id": ad_id,
                "date": date(2024, 1, day),
                "outbound_clicks": 50 + slope * day,
            }
            for day in days
        ]

    ads = [
        {"ad_id": "tiring", "date": "2024-01-01", "impressions": None},
        *make_ad_rows("tiring", range(10, 24, 2), slope=-1),
        *make_ad_rows("steady", range(1, 8), slope=0) * 2,
        *make_ad_rows("young", range(1, 7), slope=-1),
        *make_ad_rows(None, range(1, 8), slope=-1),
    ]
    expected = [("steady", 7, 14_000, 5.0, 0.0), ("tiring", 7, 7000, 4.0, -0.1)]
    assert_same_rows(collect_sorted(run("ad_fatigue", ads=ads)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "assigned_prospects",
        "conversion_candidates",
        "campaign_rollup",
        "report_restatements",
        "platform_lead_gap",
        "ordered_funnel",
        "open_prospects_daily",
        "enrollment_survival",
        "spend_anomalies",
        "ad_fatigue",
        "alias_suggestions",
        "markov_attribution",
        "media_mix_budget",
        "probabilistic_contact_match",
    ],
)
def test_empty_input_returns_no_rows(run, name):
    assert run(name).collect() == []
