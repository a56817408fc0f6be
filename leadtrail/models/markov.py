"""Data-driven attribution by removal effects in a Markov chain of campaigns.

Based on Anderl, Becker, von Wangenheim and Schumann, "Mapping the customer journey" (2016).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from leadtrail.analytics.journeys import get_buyers
from leadtrail.errors import NotConvergedError
from leadtrail.operators.delivery import campaign_per_key
from leadtrail.operators.filters import filter_non_empty, filter_not_null
from leadtrail.operators.joins import broadcast_if_small, lookup_join, union_all
from leadtrail.operators.timeline import Timeline
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

NEGLIGIBLE_EFFECT = 1e-9
# Convergence tolerance: the maximum amount by which a removal effect is underestimated.
TOLERANCE = 1e-12
STEPS_PER_PASS = 4
MAX_PASSES = 1000


def markov_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute enrollments to campaigns in proportion to their removal effects."""
    return compute_removal_effects(
        count_transitions(ReportPlan.open(spark, source, settings))
    )


def count_transitions(plan: ReportPlan) -> DataFrame:
    """Count transitions from ``source`` to ``target`` campaign, overall and for buyers only.

    A null source marks the start of a journey. Journeys end at the first sale.
    """
    touches = filter_non_empty(plan.touch_history, "email").select(
        "email", "touched_at", "ad_key"
    )
    campaign_touches = lookup_join(
        touches, campaign_per_key(plan.feeds["ads"]), ["ad_key"]
    )
    steps = (
        lookup_join(
            campaign_touches,
            get_buyers(plan.feeds["crm"], plan.settings),
            ["email"],
            "left",
        )
        .where("enrolled_at IS NULL OR touched_at <= enrolled_at")
        .selectExpr("email", "touched_at", "campaign_name AS target", "enrolled_at")
        .distinct()
    )
    return (
        Timeline.forwards(steps, ["email"], "touched_at", "target")
        .with_previous("source", "target")
        .rows.groupBy("source", "target")
        .agg(count("*").alias("moves"), count("enrolled_at").alias("buyer_moves"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each campaign's ``removal_effect`` and ``credited`` sales.

    Takes the output of ``count_transitions``. The removal effect is the share of sales lost
    without a campaign, i.e. those from journeys that ever visit it. Each such journey has exactly
    one last visit, so the lost sales equal the sales that follow a visit with no later return.
    """
    transitions = materialize(transitions.where("source IS DISTINCT FROM target"))
    campaigns = materialize(_count_arrivals_and_conversions(transitions))
    (total_sales,) = campaigns.agg(F.sum("sales")).first()
    effect = try_divide(F.sum("sales"), lit(total_sales))
    effects = materialize(
        _compute_sales_after_last_visit(transitions, campaigns, total_sales or 0)
        .groupBy(col("origin").alias("campaign_name"))
        .agg(
            when(effect < NEGLIGIBLE_EFFECT, 0.0)
            .otherwise(effect)
            .alias("removal_effect")
        )
    )
    share = try_divide("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    return effects.withColumn("credited", share * lit(total_sales))


def _count_arrivals_and_conversions(transitions: DataFrame) -> DataFrame:
    """Count arrivals and conversions (buyer journeys ending there) per campaign (``source``)."""
    arrivals = transitions.selectExpr(
        "target AS source", "moves AS stays", "buyer_moves AS sales"
    )
    departures = filter_not_null(transitions, "source").selectExpr(
        "source", "-buyer_moves AS sales"
    )
    return (
        union_all([arrivals, departures])
        .groupBy("source")
        .agg(F.sum("stays").alias("stays"), F.sum("sales").alias("sales"))
    )


def _compute_sales_after_last_visit(
    transitions: DataFrame, campaigns: DataFrame, total_sales: int
) -> DataFrame:
    """Compute the expected ``sales`` after the last visit to each ``origin`` campaign.

    Propagates each origin's visits through the chain until they convert, drop off or return to
    the origin. A null ``source`` is the absorbing conversion state. Iteration stops once each
    origin's unabsorbed weight is at most ``TOLERANCE`` times total sales.
    """
    edges = union_all([transitions, campaigns.selectExpr("source", "sales AS moves")])
    transition_probs = lookup_join(edges, campaigns, ["source"]).selectExpr(
        "source", "target", "moves / stays AS share"
    )
    transition_probs = broadcast_if_small(materialize(transition_probs))
    journeys = campaigns.selectExpr(
        "source AS origin", "source", "DOUBLE(stays) AS weight"
    )
    for _ in range(MAX_PASSES):
        for _ in range(STEPS_PER_PASS):
            journeys = (
                lookup_join(journeys, transition_probs, ["source"], "left")
                .where("target IS DISTINCT FROM origin")
                .groupBy("origin", col("target").alias("source"))
                .agg(F.sum(expr("weight * IFNULL(share, 1)")).alias("weight"))
            )
        journeys = materialize(journeys)
        unabsorbed = filter_not_null(journeys, "source").groupBy("origin").sum("weight")
        if (
            not total_sales
            or unabsorbed.where(col("sum(weight)") > TOLERANCE * total_sales).isEmpty()
        ):
            return journeys.where("source IS NULL").selectExpr(
                "origin", "weight AS sales"
            )
    raise NotConvergedError(
        f"journeys are still open after {MAX_PASSES * STEPS_PER_PASS} steps"
    )
