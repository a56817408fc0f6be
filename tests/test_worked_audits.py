"""Test audit jobs against hand-computed results. All personal data is synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.compare import assert_same_rows, collect_sorted
from tests.tables import sale_row


def test_touch_filter_audit_reports_first_matching_exclusion_reason(run):
    signup_by_reason = {
        "no_time": {"date_joined": None, "utm_source": None},
        "outside_window": {"date_joined": "2024-01-18", "utm_source": None},
        "unpaid_source": {"utm_source": "sa ", "course_slug": None},
        "other_form": {"course_slug": None, "utm_medium": None},
        "no_tag": {"utm_medium": None},
        "no_ad": {"utm_medium": ""},
        "no_contact": {},
        "phone_only": {"phone": ""},
        "counted": {"email": "", "date_joined": "2024-01-17 23:59:59"},
    }
    result_df = run(
        "touch_filter_audit", ads=[{}], signups=list(signup_by_reason.values()) * 2
    )
    assert_same_rows(
        collect_sorted(result_df),
        [("signup", reason, 2, 1 / 9) for reason in signup_by_reason],
    )


def test_qualification_audit_reports_disqualification_reasons(run):
    inbound = [
        {"expertise": None},
        {"expertise": "software-developers", "email": "a@x"},
        {"expertise": "Design", "years_of_work_experience": None},
        {"years_of_work_experience": None},
        {"years_of_work_experience": "student"},
        {"years_of_work_experience": "Student", "email": ""},
        {"expertise": "Software Developers!", "email": " "},
    ]
    assert [
        row[1:] for row in collect_sorted(run("qualification_audit", inbound=inbound))
    ] == [
        ("near_miss", 1, 1),
        ("no_experience", 1, 0),
        ("no_expertise", 1, 0),
        ("other_field", 1, 0),
        ("qualified", 2, 1),
        ("student", 1, 0),
    ]


def test_classifies_unmatched_tags_and_suggests_aliases(run):
    ads = [
        {},
        {"ad_name": "Promo B"},
        {"ad_id": "a2", "ad_name": "Promo_C", "platform": "Video"},
    ]
    tags = [
        "promo",
        "promo-b",
        "promo c",
        "Promo D",
        "promo d",
        "rpomo",
        "pr",
        "",
        None,
    ]
    signups = [{"utm_medium": tag, "email": "a@x"} for tag in tags]
    assert collect_sorted(run("unmatched_tags", ads=ads, signups=signups)) == [
        ("", "unknown", 1, 1),
        ("pr", "unknown", 1, 1),
        ("promo b", "renamed", 1, 1),
        ("promo c", "out_of_scope", 1, 1),
        ("promo d", "unknown", 2, 1),
        ("rpomo", "unknown", 1, 1),
    ]
    assert collect_sorted(run("alias_suggestions", ads=ads, signups=signups)) == [
        ("promo d", "promo b", 1, 2, 2),
        ("rpomo", "promo", 2, 1, 1),
    ]


def test_shared_ad_key_splits_leads_and_overcounts_report_total(run):
    ads = [
        {"ad_id": None, "cost": "1.00"},
        {"cost": "3.00"},
        {"ad_id": "f1", "ad_name": "Free", "cost": None},
        {"ad_id": "f2", "ad_name": "FREE", "cost": "-5.00"},
        {"ad_id": "alone", "ad_name": "Alone"},
    ]
    signups = [
        {"email": "a@x", "utm_medium": tag} for tag in ("promo", "free", "no such ad")
    ]
    inputs = {
        "ads": ads,
        "signups": signups,
        "inbound": [{"email": ""}],
        "crm": [sale_row("a@x")],
    }
    assert collect_sorted(run("shared_key_allocation", **inputs)) == [
        (None, "promo", 1, 2, 2, 0.5),
        ("a1", "promo", 3, 2, 2, 1.5),
        ("f1", "free", None, 2, 1, 0.5),
        ("f2", "free", -5, 2, 1, 0.5),
    ]
    assert collect_sorted(run("report_total_overcount", **inputs)) == [
        ("assigned", 0, 0, 0),
        ("conversions", 2, 1, 1),
        ("leads_captured", 6, 3, 2),
        ("qualified", 2, 1, 1),
    ]


def test_reconciliation_counts_each_enrollment_or_reports_exclusion_reason(run):
    crm = [
        sale_row(
            "other_product", mx_course_enrolled=None, mx_enrolled_on_date="2024-01-31"
        ),
        sale_row("outside_window", mx_enrolled_on_date="2024-01-18"),
        sale_row("no_touch"),
        sale_row("no_tag", lead_created_on=None),
        sale_row("other_cohort", lead_created_on="2023-11-30"),
        sale_row("no_ad"),
        sale_row("counted", lead_created_on="2023-12-01"),
    ]
    tags = {"no_tag": None, "other_cohort": "lost", "no_ad": "lost", "counted": "promo"}
    signups = [{"email": email, "utm_medium": tag} for email, tag in tags.items()]
    result_rows = collect_sorted(
        run("enrollment_reconciliation", ads=[{}], crm=crm * 2, signups=signups)
    )
    emails = sorted(row["prospect_email"] for row in crm)
    assert [(row[0], *row[3:]) for row in result_rows] == [
        (e, tags.get(e), e) for e in emails
    ]


def test_off_roster_assignments_are_classified_by_reason(run):
    roster = [
        {},
        {"lead_owner": "Ann", "user_role": "sales"},
        {"lead_owner": "Bo", "effective_to": "2024-01-06"},
        {"lead_owner": "Cy", "effective_to": "2024-01-05 23:59"},
    ]
    crm = [{}, {"lead_owner": None}]
    crm += [{"prospect_id": "p2", "lead_owner": owner} for owner in ("Ann", "Bo", "Cy")]
    result_df = run("off_roster_assignments", crm=crm * 2, roster=roster * 2)
    assert collect_sorted(result_df, "owner", "reason", "counted_elsewhere") == [
        (None, "unknown_owner", True),
        ("ann", "other_team", False),
        ("bo", "last_day", False),
        ("cy", "outside_period", False),
    ]


def test_lead_is_missing_only_when_no_contact_matches_crm(run):
    crm = [
        {"prospect_id": None, "mx_alternate_email_id": "A\t@x", "phone": "55500-00001"},
        {},
    ]
    signups = [
        {"email": "a@x"},
        {"email": "b@x"},
        {"email": "b@x", "phone": "5550000001"},
        {
            "email": "c@x",
            "phone": "55500-00001",
            "date_joined": "2023-06-01",
            "utm_medium": None,
        },
        {"email": ""},
    ]
    inbound = [{"email": "c@x", "phone_number": ""}]
    assert collect_sorted(
        run("leads_missing_in_crm", crm=crm, signups=signups, inbound=inbound)
    ) == [("c@x", datetime(2023, 6, 1), datetime(2024, 1, 5, 10), 1, 1)]
