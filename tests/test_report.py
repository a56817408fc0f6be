"""Test the report against hand-calculated results. All people and contacts are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from leadtrail import DEFAULTS, ReportWindow
from leadtrail.errors import AmbiguousAliasError
from leadtrail.plans import drilldowns, report
from tests.compare import collect_sorted, session_options

APPLIED_AT = "course_user_apply_form_mapping_created_at"


def ad_row(ad_id, ad_name, ad_group, campaign, day, cost, impressions, clicks):
    return {
        "ad_id": ad_id,
        "ad_name": ad_name,
        "ad_group_name": ad_group,
        "campaign_name": campaign,
        "date": f"2024-01-{day:02d}",
        "cost": cost,
        "impressions": impressions,
        "outbound_clicks": clicks,
    }


def touch(tag, email, **overrides):
    return {"utm_medium": tag, "email": email, **overrides}


def activity(prospect_id, day, **overrides):
    return {
        "prospect_id": prospect_id,
        "prospect_email": f"{prospect_id}@example.com",
        "modified_on": f"2024-01-{day:02d} 09:00",
        **overrides,
    }


def stage_fields(stage):
    return {"event": "StageChange", "current_stage": stage}


def sale_fields(product="SDE", day=9, created="2024-01-02"):
    return {
        "mx_course_enrolled": product,
        "mx_enrolled_on_date": f"2024-01-{day:02d}",
        "lead_created_on": created,
    }


WORKED_EXAMPLE = {
    "ads": [
        ad_row("a1", "Promo-Ad_0", "g1", "camp_0", 2, "600.00", 6000, 100),
        ad_row("a1", "Promo-Ad_0", "g1", "camp_0", 17, "401.00", 4000, 150),
        ad_row("a1", "Promo-Ad_0", "g1", "camp_0", 18, "999.00", 999, 9),
        ad_row("a2", "Promo-Ad_1", "g1", "camp_0", 3, "2.01", 300, 2),
        ad_row("a3", "promo ad 1", "g2", "camp_1", 3, "50.00", 0, None),
        ad_row("a4", "Promo-Ad_2", "g2", "camp_6", 3, "70.00", 700, 7),
    ],
    "aliases": [{"utm_medium_variant": "legacy_0", "correct_ad_name": "Promo-Ad_0"}],
    "signups": [
        touch("legacy_0", " P1@example.com ", phone="+915550000001", utm_source="SA"),
        touch("promo_ad_1", "alt2@example.com"),
        touch("promo_ad_0", "p9@example.com", utm_source="search"),
    ],
    "inbound": [
        touch("promo-ad-0", "p1@example.com", form_created_at="2023-12-31 18:30"),
        touch("promo-ad-0", "p8@example.com", form_created_at="2024-01-17 18:30"),
        touch("promo-ad-0", None, phone_number="5550000004"),
        touch("promo-ad-1", "other3@example.com", phone_number="5550000003")
        | {"years_of_work_experience": "student"},
    ],
    "applications": [
        touch("PROMO_AD_0", "p1@example.com", source_last_updated_at="2024-01-06")
        | {APPLIED_AT: None},
        touch(
            "promo-ad-1", "p5@example.com", best_describes_your_current_role="Student"
        ),
        touch("promo-ad-0", "p5@example.com", area_of_expertise="Design"),
    ],
    "roster": [{}, {"lead_owner": "owner 2", "effective_to": "2024-01-10"}],
    "crm": [
        # Session done but never scheduled; the sale matches only after strict email normalization.
        activity("p1", 3),
        activity(
            "p1",
            9,
            **stage_fields("Session Done"),
            **sale_fields(),
            prospect_stage="Other",
        )
        | {"prospect_email": "p1@example.com\N{ZERO WIDTH JOINER}"},
        # Assigned after 00:00 on the owner's last day; the conversion matches on alternate email.
        activity("p2", 10, **sale_fields("GEN", 12, "2023-12-20"), lead_owner="Owner 2")
        | {"mx_alternate_email_id": "alt2@example.com"},
        # The phone matches only after strict normalization, so it converts without a funnel link.
        activity(
            "p3", 11, **stage_fields("Prospect"), **sale_fields("SDE", 15, "2023-12-05")
        )
        | {"phone": "55500-00003"},
        # Linked by phone, but unattributed: the touch email and sale alternate email are both null.
        activity(
            "p4", 6, **sale_fields("GEN", 8), phone="5550000004", lead_owner="Owner 2"
        ),
        # Counted in the funnel for two ad keys; enrolled after the report window.
        activity("p5", 8, **stage_fields("Prospect"), **sale_fields("GEN", 20)),
    ],
}

EXPECTED_REPORT = """
row_no              | 1          | 2          | 3          | 4
ad_id               | a1         | a2         | a3         | TOTAL
ad_name             | Promo-Ad_0 | Promo-Ad_1 | promo ad 1 | TOTAL
ad_group_name       | g1         | g1         | g2         | TOTAL
campaign_name       | camp_0     | camp_0     | camp_1     | TOTAL
spend               | 1001.00    | 2.01       | 50.00      | 1053.01
impressions         | 10000      | 300        | 0          | 10300
link_clicks         | 250        | 2          | 0          | 252
ctr_pct             | 2.50%      | 0.67%      | None       | 2.45%
cpm                 | 100.10     | 6.70       | None       | 102.23
cost_per_click      | 4.00       | 1.01       | None       | 4.18
inbounds            | 1          | 1          | 1          | 3
applications        | 2          | 1          | 1          | 4
leads_captured      | 2          | 3          | 3          | 8
cost_per_captured   | 501        | 1          | 17         | 132
leads_generated     | 3          | 2          | 2          | 7
cost_per_generated  | 334        | 1          | 25         | 150
qualified           | 2          | 0          | 0          | 2
cost_per_qualified  | 501        | None       | None       | 527
assigned            | 3          | 1          | 1          | 5
cost_per_assigned   | 334        | 2          | 50         | 211
prospects           | 1          | 1          | 1          | 3
sessions_scheduled  | 0          | 0          | 0          | 0
sessions_done       | 1          | 0          | 0          | 1
m0_sde              | 1          | 0          | 0          | 1
m1_sde              | 0          | 1          | 1          | 2
m0_gen              | 0          | 0          | 0          | 0
m1_gen              | 0          | 1          | 1          | 2
conversions         | 1          | 2          | 2          | 5
cost_per_conversion | 1001       | 1          | 25         | 211
"""


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_worked_example(spark, tables, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = report.ad_performance_report(spark, tables(**WORKED_EXAMPLE))
        actual = [
            list(map(str, column))
            for column in zip(result_df.columns, *result_df.collect())
        ]
    expected_lines = EXPECTED_REPORT.strip().splitlines()
    assert actual == [
        [cell.strip() for cell in line.split("|")] for line in expected_lines
    ]


def test_report_without_ads_has_only_null_total_row(spark, tables):
    result_df = report.ad_performance_report(
        spark, tables(signups=[touch("promo", "a@example.com")])
    )
    assert collect_sorted(result_df) == [(1, *["TOTAL"] * 4, *[None] * 25)]


def test_report_respects_window_campaign_product_and_cohort_settings(spark, tables):
    settings = replace(
        DEFAULTS,
        window=ReportWindow(date(2024, 1, 3), date(2024, 1, 31)),
        campaigns=("camp_1", "camp_6"),
        products={"general": "GEN"},
        cohort_lags=(1, 2),
    )
    result_df = report.ad_performance_report(spark, tables(**WORKED_EXAMPLE), settings)
    assert collect_sorted(
        result_df, "ad_id", "m1_general", "m2_general", "conversions"
    ) == [
        ("TOTAL", 1, 0, 1),
        ("a3", 1, 0, 1),
        ("a4", 0, 0, 0),
    ]


def test_ad_totals_use_min_ad_name_and_preserve_null_spend(spark, tables):
    null_metrics = {"cost": None, "impressions": None, "outbound_clicks": None}
    data_dir = tables(
        ads=[
            {"ad_name": "alpha", **null_metrics},
            {"ad_name": "Beta_\t1", **null_metrics},
        ]
    )
    result_df = report.ad_totals(spark, data_dir)
    assert collect_sorted(
        result_df, "ad_key", "spend", "impressions", "link_clicks"
    ) == [("beta 1", None, None, 0)]


def test_alias_resolution_is_not_transitive(spark, tables):
    chained_aliases = [
        {"utm_medium_variant": a, "correct_ad_name": b} for a, b in ["ab", "bc"]
    ]
    data_dir = tables(
        aliases=chained_aliases, signups=[touch(tag, None) for tag in ["A", "b_", "c"]]
    )
    result_df = drilldowns.tag_resolution(spark, data_dir)
    assert collect_sorted(result_df, "tag_key", "ad_key") == [
        ("a", "b"),
        ("b", "c"),
        ("c", "c"),
    ]


def test_duplicate_aliases_for_tag_are_rejected(spark, tables):
    duplicate_aliases = [
        {"utm_medium_variant": tag, "correct_ad_name": "y"} for tag in ["x-1", "X_1"]
    ]
    with pytest.raises(AmbiguousAliasError, match="'x 1'"):
        drilldowns.tag_resolution(spark, tables(aliases=duplicate_aliases))


def test_lead_metrics_count_captured_and_qualified_leads(spark, tables):
    data_dir = tables(
        inbound=[
            touch("blank emails", "", phone_number="1"),
            touch("blank emails", " ", phone_number="2"),
            touch("emoji", "a", expertise="\N{ROCKET}Software Developers"),
            touch("emoji and space", "a", expertise="\N{ROCKET} Software Developers"),
            touch("no contact", None),
            touch("phone only", None, phone_number="1"),
            touch("wrong case of form", "a", from_source="Form_0"),
            touch(None, "untagged"),
        ]
    )
    assert collect_sorted(
        report.lead_metrics(spark, data_dir), "ad_key", "leads_captured", "qualified"
    ) == [
        ("blank emails", 1, 1),
        ("emoji", 1, 1),
        ("emoji and space", 1, 0),
        ("no contact", 0, 0),
        ("phone only", 0, 1),
    ]


def test_conversion_attribution_rules(spark, tables):
    crm = [
        activity("tier", 9, **sale_fields(), phone="5550000001"),
        activity("tie", 9, **sale_fields()),
        activity("untagged", 9, **sale_fields(), phone="5550000001"),
        activity("old", 9, **sale_fields(created="2023-11-30")),
        activity("switched", 9, **sale_fields()),
        activity("switched", 10, **sale_fields("OTHER")),
        activity("postponed", 9, **sale_fields()),
        activity("postponed", 10, **sale_fields(day=25)),
        activity("undated", 9, **sale_fields("OTHER")),
        activity("undated", 9, **sale_fields("GEN"), modified_on=None),
        activity("hidden\N{ZERO WIDTH SPACE}", 9, **sale_fields()),
    ]
    prospects = ["tier", "tie", "old", "switched", "postponed", "undated", "hidden"]
    signups = [
        *(touch("b", f"{prospect}@example.com") for prospect in prospects),
        touch("a", "relative@example.com", phone="5550000001"),
        touch("a", "tie@example.com"),
        touch(None, "untagged@example.com"),
    ]
    attributed_df = drilldowns.conversion_winners(
        spark, tables(crm=crm, signups=signups)
    )
    assert collect_sorted(attributed_df, "email", "ad_key", "product", "month_lag") == [
        ("old@example.com", "b", "SDE", 2),
        ("tie@example.com", "a", "SDE", 0),
        ("tier@example.com", "b", "SDE", 0),
        ("undated@example.com", "b", "GEN", 0),
        ("untagged@example.com", None, "SDE", 0),
    ]


def test_phone_match_skips_touch_when_email_and_alternate_are_both_null_or_both_empty(
    spark, tables
):
    phone = {"phone": "5550000001"}
    crm = [
        activity(
            name, 9, **sale_fields(), **phone, mx_alternate_email_id=alternate_email
        )
        for name, alternate_email in [
            ("blank", ""),
            ("missing", None),
            ("other", "x@example.com"),
        ]
    ]
    for email_a, email_b, expected in [(None, "", "aba"), ("", None, "baa")]:
        data_dir = tables(
            crm=crm,
            signups=[touch("a", email_a, **phone), touch("b", email_b, **phone)],
        )
        attributions = collect_sorted(
            drilldowns.conversion_winners(spark, data_dir), "email", "ad_key"
        )
        assert "".join(ad_key for _, ad_key in attributions) == expected


def test_funnel_ignores_later_corrections_and_assignments(spark, tables):
    data_dir = tables(
        roster=[{"effective_from": "2024-01-05 12:00"}],
        signups=[
            touch("promo", f"{name}@example.com") for name in ["typo", "early", "plain"]
        ],
        crm=[
            activity("typo", 6, prospect_email="tpyo@example.com"),
            activity("typo", 7),
            activity("early", 4),
            activity("early", 7),
            activity("plain", 5),
        ],
    )
    assert collect_sorted(drilldowns.prospect_ad_links(spark, data_dir)) == [
        ("plain", "promo", True, False)
    ]
