"""Report assembly: counts joined to delivery, ratios, the TOTAL row and column labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from leadtrail.functions.numbers import (
    null_to_zero,
    format_percent,
    rounded_ratio,
    sum_money,
)
from leadtrail.operators.conversions import total_conversions
from leadtrail.operators.funnel import FUNNEL_COUNTS, STAGE_COUNTS
from leadtrail.operators.joins import lookup_join
from leadtrail.operators.leads import LEAD_COUNTS
from leadtrail.operators.ranking import number_rows
from leadtrail.settings import Settings

TOTAL_LABEL = "TOTAL"
NAME_COLUMNS = ("ad_id", "ad_name", "ad_group_name", "campaign_name")
SORT_COLUMNS = ("campaign_name", "ad_name", "ad_id")

# Maps each cost column to the count that spend is divided by.
COST_DENOMINATORS = {
    "cost_per_captured": "leads_captured",
    "cost_per_generated": "leads_generated",
    "cost_per_qualified": "qualified",
    "cost_per_assigned": "assigned",
    "cost_per_conversion": "conversions",
}

# Business-facing labels for the report columns.
COLUMN_LABELS = {
    "ad_id": "Ad ID",
    "ad_name": "Ad Name",
    "ad_group_name": "Ad Group Name",
    "campaign_name": "Campaign Name",
    "spend": "Ad Spend",
    "impressions": "Impressions",
    "link_clicks": "Link Clicks",
    "ctr_pct": "CTR%",
    "cpm": "CPM",
    "cost_per_click": "CPLC",
    "inbounds": "Inbound Requests",
    "applications": "Apply Form Fills",
    "leads_captured": "Leads Captured",
    "cost_per_captured": "CPLC (Lead Captured)",
    "leads_generated": "Leads Generated",
    "cost_per_generated": "CPLG",
    "qualified": "SDE ICP",
    "cost_per_qualified": "Cost per SDE ICP (Rs)",
    "assigned": "Assigned Leads (BDE + SCD)",
    "cost_per_assigned": "CPLA",
    "prospects": "Prospect",
    "sessions_scheduled": "SC",
    "sessions_done": "SD",
    "m0_sde": "M0 RFD (SDE)",
    "m1_sde": "M-1 RFD (SDE)",
    "m0_gen": "M0 RFD (Generalist)",
    "m1_gen": "M-1 RFD (Generalist)",
    "conversions": "Total RFD (All)",
    "cost_per_conversion": "CPRFD",
}


def count_columns(settings: Settings) -> list[str]:
    return [*LEAD_COUNTS, *FUNNEL_COUNTS, *settings.cohorts]


def report_columns(settings: Settings) -> list[str]:
    """Return the published column names in output order."""
    delivery = [
        "spend",
        "impressions",
        "link_clicks",
        "ctr_pct",
        "cpm",
        "cost_per_click",
    ]
    leads = ["inbounds", "applications", "leads_captured", "cost_per_captured"]
    qualification = [
        "leads_generated",
        "cost_per_generated",
        "qualified",
        "cost_per_qualified",
    ]
    funnel = ["assigned", "cost_per_assigned", *STAGE_COUNTS]
    sales = [*settings.cohorts, "conversions", "cost_per_conversion"]
    return [*NAME_COLUMNS, *delivery, *leads, *qualification, *funnel, *sales]


def assemble_ad_counts(
    totals: DataFrame, leads: DataFrame, *outcomes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join counts to ads, filling nulls with zero. Ads sharing a key each get its full counts.

    Every key with an outcome has touches, and therefore a row in ``leads``. The counts are already
    partitioned by key, so they are joined to each other before being joined to the ads.
    """
    join_key = [*by, "ad_key"]
    counts = leads
    for outcome in outcomes:
        counts = counts.join(outcome, join_key, "left")
    count_cols = [name for name in counts.columns if name not in join_key]
    joined = lookup_join(totals, counts, join_key, "left")
    return joined.select(*totals.columns, *count_cols).fillna(0, subset=count_cols)


def media_rates(rows: DataFrame) -> DataFrame:
    """Add click-through rate, cost per thousand impressions (CPM) and cost per click."""
    return rows.withColumns(
        {
            "ctr_pct": format_percent("link_clicks", "impressions"),
            "cpm": rounded_ratio(col("spend") * 1000, "impressions", places=2),
            "cost_per_click": rounded_ratio("spend", "link_clicks", places=2),
        }
    )


def cost_per_outcome(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            cost: rounded_ratio("spend", count, places=0)
            for cost, count in COST_DENOMINATORS.items()
        }
    )


def grand_total(
    counts: DataFrame, settings: Settings, report_keys: DataFrame | None = None
) -> DataFrame:
    """Build the TOTAL row, numbered after the last ad. Its metrics are null if there are no ads."""
    by = [] if report_keys is None else report_keys.columns
    sum_cols = ["impressions", "link_clicks", *count_columns(settings)]
    total = counts.groupBy(*by).agg(
        F.count("*").alias("ads"),
        sum_money("spend").alias("spend"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    if by:
        total = report_keys.join(total, by, "left")
    labels = dict.fromkeys(NAME_COLUMNS, lit(TOTAL_LABEL))
    return total.withColumns({"row_no": null_to_zero("ads") + 1, **labels}).drop("ads")


def format_report(
    counts: DataFrame, settings: Settings, report_keys: DataFrame | None = None
) -> DataFrame:
    """Build the report from per-ad counts, adding row numbers, the TOTAL row and ratios.

    If ``counts`` contains several reports, ``report_keys`` has one row per report.
    """
    by = [] if report_keys is None else report_keys.columns
    base_cols = [
        *NAME_COLUMNS,
        "spend",
        "impressions",
        "link_clicks",
        *count_columns(settings),
    ]
    order = [asc_nulls_last(column) for column in SORT_COLUMNS]
    ads = number_rows(counts.select(*by, *base_cols), order, "row_no", by)
    return (
        ads.unionByName(grand_total(ads, settings, report_keys))
        .transform(total_conversions, settings)
        .transform(media_rates)
        .transform(cost_per_outcome)
        .select(*by, "row_no", *report_columns(settings))
    )


def label_report(report: DataFrame) -> DataFrame:
    return report.withColumnsRenamed(COLUMN_LABELS)
