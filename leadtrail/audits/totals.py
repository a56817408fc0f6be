"""Audit report totals for double counting and late-arriving data."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from leadtrail.functions.numbers import MONEY, null_to_zero
from leadtrail.functions.times import time_literal
from leadtrail.operators import conversions, enrollments, funnel, leads
from leadtrail.operators.delivery import count_ads_per_key
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import lookup_join, union_all
from leadtrail.plans.report_plan import TOUCH_COLUMNS, ReportPlan, ReportInputs
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

PEOPLE_MEASURES = ("leads_captured", "qualified", "assigned", "conversions")
RESTATED_MEASURES = ("spend", "impressions", "link_clicks", *PEOPLE_MEASURES)


def shared_key_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate leads across ads that share an ad key and are credited with the same leads.

    Leads are split in proportion to spend, or equally if none of the key's ads has any spend.
    """
    plan = ReportPlan.open(spark, source, settings)
    ads = materialize(
        filter_not_null(plan.ad_totals, "ad_key").select("ad_id", "ad_key", "spend")
    )
    weight = greatest("spend", lit(0))
    shared_keys = (
        ads.groupBy("ad_key")
        .agg(count("*").alias("ads_sharing"), F.sum(weight).alias("total_weight"))
        .where("ads_sharing > 1")
        .join(plan.lead_metrics.select("ad_key", "leads_captured"), "ad_key", "left")
        .fillna({"leads_captured": 0})
    )
    share = coalesce(
        try_divide(weight.cast("double"), "total_weight"), 1 / col("ads_sharing")
    )
    return (
        lookup_join(ads, shared_keys, ["ad_key"])
        .withColumn("allocated_leads", col("leads_captured") * share)
        .select(*ads.columns, "ads_sharing", "leads_captured", "allocated_leads")
    )


def report_total_overcount(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much the TOTAL row overcounts people.

    ``reported`` is the TOTAL row's value, ``per_key`` deduplicates ads that share a name,
    and ``people`` also deduplicates people who touched multiple ads.
    """
    plan = ReportPlan.open(spark, source, settings)
    ads_per_key = materialize(count_ads_per_key(plan.ad_totals))
    touches = materialize(
        lookup_join(plan.touches, ads_per_key, ["ad_key"]).select(*TOUCH_COLUMNS)
    )
    index = materialize(funnel.build_touch_index(touches))
    contacts = materialize(plan.contacts)
    converted = materialize(
        plan.winners.where(conversions.in_reported_cohort(settings))
        .groupBy("ad_key")
        .agg(count("*").alias("conversions"))
    )

    per_key = (
        union_all(
            [
                leads.lead_metrics(touches),
                funnel.sales_funnel(contacts, index),
                converted,
            ]
        )
        .join(ads_per_key, "ad_key")
        .unpivot("ads", PEOPLE_MEASURES, "measure", "per_key")
        .withColumn("reported", col("per_key") * col("ads"))
    )
    touch_contacts = index.select("contact").distinct()
    matched = lookup_join(
        funnel.explode_prospect_contacts(contacts), touch_contacts, ["contact"]
    )
    distinct_counts = [
        leads.lead_metrics(touches.withColumn("ad_key", lit("all"))),
        matched.agg(count_distinct("prospect_id").alias("assigned")),
        converted.join(ads_per_key, "ad_key"),
    ]
    people = union_all(distinct_counts).agg(
        *(F.sum(name).alias(name) for name in PEOPLE_MEASURES)
    )
    return (
        union_all([per_key, people.unpivot([], PEOPLE_MEASURES, "measure", "people")])
        .groupBy("measure")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("reported", "per_key", "people")
            )
        )
    )


def report_restatements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return metrics changed by rows loaded after the refresh following the window's last day.

    Both report versions are computed in one pass: on-time rows count toward the early and
    final versions, and late-arriving rows toward the final version only.
    """
    plan = ReportPlan.open(spark, source, settings)
    next_day = settings.window.to_date + timedelta(days=1)
    cutoff = time_literal(datetime.combine(next_day, time(settings.refresh_hour)))
    versions = when(col("loaded_at") <= cutoff, lit(["early", "final"]))

    def explode_versions(df: DataFrame) -> DataFrame:
        return df.withColumn("version", explode(versions.otherwise(lit(["final"]))))

    group_cols = ["version"]
    inputs = ReportInputs(
        delivery=explode_versions(plan.delivery),
        touches=explode_versions(plan.touches),
        sales=enrollments.sales_in_window(
            explode_versions(plan.enrollment_rows), plan.dates, settings, group_cols
        ),
        activity=explode_versions(plan.activity),
    )
    counts = conversions.total_conversions(
        plan.outcome_counts(inputs, group_cols), settings
    )
    early, final = (
        F.max(when(col("version") == name, col("value")))
        .cast(MONEY)
        .alias(f"{name}_value")
        for name in ("early", "final")
    )
    return (
        counts.unpivot(["ad_id", "version"], RESTATED_MEASURES, "measure", "value")
        .groupBy("ad_id", "measure")
        .agg(early, final)
        .where("early_value IS DISTINCT FROM final_value")
        .withColumn(
            "difference",
            (null_to_zero("final_value") - null_to_zero("early_value")).cast(MONEY),
        )
    )
