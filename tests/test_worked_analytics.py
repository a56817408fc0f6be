"""Test trends, journeys and cohorts against hand-computed results. All personal data is synthetic."""

from __future__ import annotations

from datetime import date

from tests.compare import assert_same_rows, collect_sorted
from tests.tables import sale_row, stage_change_row


def test_top_ads_rank_by_exact_cost_then_leads_then_id(run):
    costs = {
        None: "2.50",
        "b": "2.50",
        "a": "2.50",
        "cheap": "2.49",
        "dear": "2.51",
        "free": "0",
    }
    ads = [{"ad_id": ad_id, "cost": cost} for ad_id, cost in costs.items()]
    ads.append({"ad_id": "twice", "ad_name": "Two", "cost": "5.00"})
    inbound = [
        {"email": "a"},
        *({"email": email, "utm_medium": "two"} for email in "ab"),
    ]
    result_df = run("top_ads_per_campaign", ads=ads, inbound=inbound)
    assert collect_sorted(result_df, "place", "ad_id", "cost_per_qualified") == [
        (1, "cheap", 2),
        (2, "twice", 3),
        (3, "a", 3),
        (4, "b", 3),
        (5, None, 3),
    ]


def test_month_over_month_change_compares_only_consecutive_months(run):
    ads = [{"date": day} for day in ("2023-12-31", "2024-01-01", "2024-03-01")]
    signup_dates = [
        ("a", "2023-12-01"),
        ("a", "2024-01-02"),
        ("a", "2024-01-03"),
        ("b", "2024-01-31"),
    ]
    signups = [{"email": email, "date_joined": day} for email, day in signup_dates]
    assert collect_sorted(run("monthly_ad_change", ads=ads, signups=signups)) == [
        ("promo", date(2023, 12, 1), 100, 1, None, None, None),
        ("promo", date(2024, 1, 1), 100, 2, 100, 1, 0.5),
        ("promo", date(2024, 3, 1), 100, 0, None, None, None),
    ]


def test_zero_lead_streak_spans_months_and_ends_on_lead_or_spend_gap(run):
    days = [
        "2024-01-30",
        "2024-01-31",
        *(f"2024-02-0{day}" for day in (1, 2, 3, 4, 6, 7, 9)),
    ]
    ads = [*({"date": day} for day in days), {"date": "2024-02-08", "cost": "0.00"}]
    signups = [{"email": "a", "date_joined": "2024-02-02"}]
    assert collect_sorted(run("spend_without_leads", ads=ads, signups=signups)) == [
        ("promo", date(2024, 1, 30), date(2024, 2, 1), 3, 300)
    ]


def test_ad_name_history_uses_latest_loaded_name(run):
    names = [
        (1, "A-1"),
        (1, "Z"),
        (2, None),
        (4, "A-1"),
        (5, "a 1"),
        (6, "A"),
        (7, "A-1"),
    ]
    ads = [{"date": date(2024, 1, day), "ad_name": name} for day, name in names]
    ads.append({"date": "2024-01-06", "ad_name": "B", "loaded_at": "2024-02-01"})
    history_rows = collect_sorted(run("ad_name_history", ads=ads * 2))
    assert [(*row[1:4], row[4].day, row[5].day, row[6]) for row in history_rows] == [
        (1, "A-1", "a 1", 1, 4, False),
        (2, "a 1", "a 1", 5, 5, False),
        (3, "B", "b", 6, 6, True),
        (4, "A-1", "a 1", 7, 7, True),
    ]


def test_form_performance_counts_sales_on_or_after_response_date(run):
    inbound = [{"email": email} for email in ("same day", "SAME DAY ", "before", "")]
    inbound += [
        {"from_source": None},
        {"from_source": "undated", "form_created_at": None},
    ]
    crm = [
        sale_row(
            "same day", mx_enrolled_on_date="2024-01-05", mx_course_enrolled="OTHER"
        ),
        sale_row("before", mx_enrolled_on_date="2024-01-04 23:59"),
    ]
    assert collect_sorted(run("form_performance", inbound=inbound, crm=crm)) == [
        (None, False, 1, 0, 0, None),
        ("form_0", True, 4, 2, 1, 0.5),
    ]


def test_conversion_journeys_attribution_models_and_channel_paths(run):
    visits = [("a", "2023-12-27"), ("b", "2024-01-03"), ("c", "2024-01-10")]
    visits += [
        ("too early", "2023-12-10 23:59:59"),
        ("too late", "2024-01-10 00:00:01"),
    ]
    signups = [
        {"email": "long", "utm_medium": tag, "date_joined": ts} for tag, ts in visits
    ]
    signups.append({"email": "lone", "utm_medium": "b", "date_joined": "2023-12-11"})
    inbound = [{"email": "long", "utm_medium": "b", "form_created_at": "2024-01-03"}]
    inputs = {
        "signups": signups * 2,
        "inbound": inbound,
        "crm": [sale_row("long"), sale_row("lone")],
    }

    journeys_df = run("conversion_journeys", **inputs)
    assert collect_sorted(
        journeys_df, "email", "step_no", "ad_key", "channel", "hours_before"
    ) == [
        ("lone", 1, "b", "signup", 720),
        ("long", 1, "a", "signup", 336),
        ("long", 2, "b", "inbound", 168),
        ("long", 3, "b", "signup", 168),
        ("long", 4, "c", "signup", 0),
    ]
    expected_credits = [
        ("a", 1, 1, 0, 0.25, 0.4, 1 / 9),
        ("b", 2, 1, 1, 1.5, 1.2, 1 + 4 / 9),
        ("c", 1, 0, 1, 0.25, 0.4, 4 / 9),
    ]
    assert_same_rows(
        collect_sorted(run("multi_touch_attribution", **inputs)), expected_credits
    )
    assert collect_sorted(run("channel_paths", **inputs)) == [
        ("signup", 1, 0.5, 1, 720),
        ("signup>inbound>signup", 1, 0.5, 4, 336),
    ]


def test_speed_to_lead_measures_last_touch_to_first_assignment(run):
    crm = [
        {"prospect_id": email, "prospect_email": email} for email in ("tie", "old", "")
    ]
    crm.append(
        {"prospect_id": "old", "prospect_email": "old", "modified_on": "2024-02-01"}
    )
    touches = [
        *(("tie", tag, "2024-01-06 09:00") for tag in (None, "b", "a")),
        ("old", None, "2023-12-06 08:30"),
        ("old", "after", "2024-01-06 09:00:01"),
        ("", "blank", "2024-01-05"),
    ]
    signups = [
        dict(zip(["email", "utm_medium", "date_joined"], touch)) for touch in touches
    ]
    result_df = run("speed_to_lead", crm=crm, signups=signups)
    assert collect_sorted(result_df, "prospect_id", "ad_key", "wait_hours") == [
        ("", None, None),
        ("old", None, 744.5),
        ("tie", "a", 0),
    ]


def test_stage_history_and_transitions(run):
    changes = [
        (0, "Lead"),
        (1, " LEAD"),
        (2, "Lost"),
        (2, "Prospect"),
        (3, None),
        (5, "Lead"),
    ]
    changes += [(12, "Prospect"), (13, "")]
    crm = [
        stage_change_row("p", stage, f"2024-01-01 {hour:02}:00")
        for hour, stage in changes
    ] * 2
    history_rows = collect_sorted(run("prospect_stage_history", crm=crm))
    assert [
        (*row[1:3], row[3].hour, row[4] and row[4].hour) for row in history_rows
    ] == [
        (1, "lead", 0, 2),
        (2, "prospect", 2, 5),
        (3, "lead", 5, 12),
        (4, "prospect", 12, 13),
        (5, "", 13, None),
    ]
    assert collect_sorted(run("stage_transitions", crm=crm)) == [
        ("lead", "prospect", 2, 1, 1.0, 4.5, 4.5),
        ("prospect", "", 1, 1, 0.5, 1, 1),
        ("prospect", "lead", 1, 1, 0.5, 3, 3),
    ]


def test_cohorts_count_calendar_months_and_skip_sales_before_creation(run):
    sale_dates = ["2023-12-01", "2024-01-01", "2024-03-31", "2023-11-30", None]
    crm = [
        sale_row(str(day), lead_created_on="2023-12-31", mx_enrolled_on_date=day)
        for day in sale_dates
    ]
    result_df = run(
        "lead_cohort_triangle",
        crm=[*crm, *crm, sale_row("undated", lead_created_on=None)],
    )
    assert [row[1:] for row in collect_sorted(result_df)] == [
        (0, 5, 1, 1, 0.2),
        (1, 5, 1, 2, 0.4),
        (3, 5, 1, 3, 0.6),
    ]


def test_owner_scorecard_normalizes_by_distinct_roster_days(run):
    roster = [
        {"effective_to": "2024-01-08"},
        {"effective_from": "2024-01-07 23:00", "effective_to": "2024-01-10 01:00"},
        {"lead_owner": "Idle", "effective_from": "2024-01-17 12:00"},
        {
            "lead_owner": "Reversed",
            "effective_from": "2024-01-09",
            "effective_to": "2024-01-08",
        },
    ]
    crm = [
        {},
        stage_change_row("p1", "Session Done", "2024-01-12")
        | {"lead_owner": "Someone Else"},
    ]
    assert collect_sorted(run("owner_scorecard", crm=crm, roster=roster * 2)) == [
        ("idle", 1, 0, 0, 0, 0, 0.0),
        ("owner 1", 10, 1, 0, 0, 1, 0.1),
    ]


def test_emails_sharing_phone_resolve_to_one_returning_person(run):
    signups = [{"email": email, "phone": "5550000001"} for email in ("a@x", "b@x")]
    signups += [
        {"email": "b@x", "date_joined": "2023-12-31", "utm_medium": None},
        {"email": "na"},
    ]
    result_df = run(
        "person_level_leads", signups=signups, inbound=[{"phone_number": "5550000002"}]
    )
    assert collect_sorted(result_df) == [("promo", 3, 2, 1, 1)]
