"""Registry of batch jobs and live tables, keyed by their CLI names."""

from __future__ import annotations

from leadtrail.analytics import (
    audiences,
    campaigns,
    cohorts,
    journeys,
    sellers,
    stages,
    trends,
)
from leadtrail.audits import contacts, crm, tags, totals, touches
from leadtrail.identity import clusters, linkage, typos
from leadtrail.loads import merges
from leadtrail.models import (
    forecast,
    markov,
    media_mix,
    propensity,
    regressions,
    segments,
    smoothing,
)
from leadtrail.plans import drilldowns, publishing, report, requests
from leadtrail.sources import landing
from leadtrail.streaming.crm import LiveEnrollments, LiveFollowUps, LiveFunnel
from leadtrail.streaming.leads import LiveHourlyForms, LiveLeadMetrics, LiveVisits
from leadtrail.streaming.report import LiveReport
from leadtrail.streaming.spend import LiveCampaignSpend

_QUERIES = (
    report.ad_performance_report,
    report.ad_outcome_counts,
    report.ad_totals,
    report.lead_metrics,
    report.conversion_attribution,
    report.sales_funnel,
    publishing.report_sync,
    publishing.windowed_reports,
    publishing.report_sheet_export,
    requests.report_windows,
    drilldowns.ad_delivery,
    drilldowns.tag_resolution,
    drilldowns.paid_touches,
    drilldowns.lead_identities,
    drilldowns.touch_index,
    drilldowns.month_enrollments,
    drilldowns.latest_enrollments,
    drilldowns.conversion_candidates,
    drilldowns.conversion_winners,
    drilldowns.activity_window,
    drilldowns.first_assignments,
    drilldowns.roster_matches,
    drilldowns.assigned_prospects,
    drilldowns.prospect_contacts,
    drilldowns.prospect_ad_links,
    landing.source_landing,
    merges.ad_delivery_upsert,
    merges.prospect_snapshot_merge,
    merges.lead_ledger_merge,
    touches.touch_filter_audit,
    touches.qualification_audit,
    tags.unmatched_tags,
    tags.alias_suggestions,
    tags.platform_lead_gap,
    totals.shared_key_allocation,
    totals.report_total_overcount,
    totals.report_restatements,
    crm.enrollment_reconciliation,
    crm.off_roster_assignments,
    crm.leads_missing_in_crm,
    contacts.contact_quality,
    contacts.frequent_contacts,
    campaigns.campaign_rollup,
    campaigns.top_ads_per_campaign,
    trends.daily_ad_performance,
    trends.monthly_ad_change,
    trends.spend_without_leads,
    trends.spend_anomalies,
    trends.ad_name_history,
    audiences.ad_audience_overlap,
    audiences.form_performance,
    audiences.approx_window_leads,
    journeys.conversion_journeys,
    journeys.multi_touch_attribution,
    journeys.channel_paths,
    journeys.speed_to_lead,
    stages.prospect_stage_history,
    stages.stage_transitions,
    stages.open_prospects_daily,
    stages.ordered_funnel,
    stages.approx_stage_delays,
    cohorts.lead_cohort_triangle,
    cohorts.enrollment_survival,
    sellers.owner_scorecard,
    clusters.identity_clusters,
    clusters.duplicate_prospects,
    clusters.person_level_leads,
    typos.email_typo_matches,
    linkage.probabilistic_contact_match,
    regressions.spend_response,
    regressions.ad_fatigue,
    smoothing.smoothed_qualified_rate,
    segments.ad_segments,
    markov.markov_attribution,
    propensity.enrollment_propensity,
    forecast.lead_forecast,
    media_mix.media_mix_budget,
)
QUERIES = {query.__name__: query for query in _QUERIES}

LIVE_TABLES = {
    "report": LiveReport,
    "lead_metrics": LiveLeadMetrics,
    "campaign_spend": LiveCampaignSpend,
    "hourly_forms": LiveHourlyForms,
    "enrollments": LiveEnrollments,
    "funnel": LiveFunnel,
    "follow_ups": LiveFollowUps,
    "visits": LiveVisits,
}
