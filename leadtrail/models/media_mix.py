"""Media mix model: fit campaign response curves and optimize the budget allocation.

Spend has a lagged effect and diminishing returns (Jin et al., "Bayesian methods for media mix
modeling with carryover and shape effects", 2017). A campaign's adstock (the ``pressure`` column) is
a geometrically weighted average of its spend to date. Expected daily enrollments are

    ceiling * pressure / (pressure + half_saturation)

The curves reflect historical correlation rather than experimental evidence, so each campaign's
proposed budget is constrained to within a fixed factor of its recent spend.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    to_date,
    try_divide,
    when,
)

from leadtrail.analytics.journeys import build_journey_steps
from leadtrail.functions.numbers import MONEY
from leadtrail.functions.text import normalize_name
from leadtrail.operators.delivery import (
    campaign_per_key,
    current_delivery,
    delivery_versions,
)
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import lookup_join
from leadtrail.operators.ranking import first_per_key
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

BUDGET_DAYS = 30
HOLDOUT_DAYS = 14
# Grid search space: daily adstock retention rates, and half-saturation points around the
# campaign's mean daily spend. Each pass searches a finer grid around the best point so far.
CARRYOVERS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95)
SATURATION_GRIDS = [
    np.logspace(-log2_radius, log2_radius, 17, base=2) for log2_radius in (4, 0.5, 0.06)
]
MAX_CHANGE_FACTOR = 2


def media_mix_budget(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each campaign's response curve and allocate a budget equal to the last 30 days' spend."""
    daily_metrics = build_campaign_daily_metrics(
        ReportPlan.open(spark, source, settings)
    )
    return optimize_budget(fit_response_curves(daily_metrics))


def build_campaign_daily_metrics(plan: ReportPlan) -> DataFrame:
    """Return ``spend`` and ``enrollments`` per campaign for every ``day`` since its first spend.

    Restated delivery is deduplicated. Each sale is attributed equally to the steps of its journey.
    """
    ads = plan.feeds["ads"].where(col("platform") == plan.settings.platform)
    daily_spend = materialize(
        filter_not_null(current_delivery(delivery_versions(ads)), "campaign_name")
        .groupBy(normalize_name("campaign_name"), "delivery_date")
        .agg(greatest(F.sum("cost").cast("double"), lit(0)))
        .toDF("campaign_name", "day", "spend")
    )
    steps = build_journey_steps(plan)
    steps_with_counts = lookup_join(steps, steps.groupBy("email").count(), ["email"])
    daily_enrollments = (
        lookup_join(steps_with_counts, campaign_per_key(ads), ["ad_key"])
        .groupBy("campaign_name", to_date("enrolled_at").alias("day"))
        .agg(F.sum(1 / col("count")).alias("enrollments"))
    )
    last_day = daily_spend.agg(F.max("day")).scalar()
    return (
        daily_spend.groupBy("campaign_name")
        .agg(F.min("day").alias("first_day"))
        .withColumn("days", sequence("first_day", last_day))
        .select("campaign_name", explode("days").alias("day"))
        .join(daily_spend, ["campaign_name", "day"], "left")
        .join(daily_enrollments, ["campaign_name", "day"], "left")
        .fillna(0)
    )


def fit_response_curves(daily_metrics: DataFrame) -> DataFrame:
    """Fit a response curve per campaign to the gap-free output of ``build_campaign_daily_metrics``.

    For fixed shape parameters the least-squares ceiling is a ratio of sums, so one aggregation
    evaluates a whole grid for all campaigns. The last two weeks are held out when selecting the
    shape. ``holdout_error`` is the squared error on the holdout relative to predicting the training
    mean; values above 1 indicate an unreliable curve. The ceiling is then refitted on all days.
    Campaigns with fewer than 14 days of spend before the holdout are fitted on all their days and
    have a null ``holdout_error``.
    """
    saturation = col("level")
    intercept = lit(1.0)
    is_holdout = col("is_held_out")

    def fit_coefficient(feature: Column, fit_mask: Column) -> Column:
        feature = when(fit_mask, feature)
        return try_divide(F.sum(feature * col("enrollments")), F.sum(feature**2))

    def squared_error(feature: Column, eval_mask: Column) -> Column:
        """Return the squared error on ``eval_mask`` after fitting ``feature`` on training days."""
        x = when(eval_mask, feature)
        y = when(eval_mask, col("enrollments"))
        coefficient = fit_coefficient(feature, ~is_holdout)
        return (
            F.sum(y**2) - 2 * coefficient * F.sum(x * y) + coefficient**2 * F.sum(x**2)
        )

    adstock = materialize(_compute_adstock(daily_metrics))
    keys = ["campaign_name", "carryover"]
    result_cols = ["half_saturation", "ceiling", "holdout_error", "recent_spend"]
    best = (
        adstock.where(~is_holdout)
        .groupBy(*keys)
        .agg(avg("spend").alias("half_saturation"))
    )
    recent_spend = F.sum(when(col("days_ago") < BUDGET_DAYS, col("spend")))
    holdout_error = try_divide(
        squared_error(saturation, is_holdout), squared_error(intercept, is_holdout)
    )
    for grid in SATURATION_GRIDS:
        candidate_fits = (
            adstock.join(
                best.where("half_saturation > 0").select(*keys, "half_saturation"), keys
            )
            .withColumn("multiple", explode(lit(grid)))
            .withColumn("half_saturation", col("multiple") * col("half_saturation"))
            .withColumn("level", _saturation(col("pressure")))
            .groupBy(*keys, "half_saturation")
            .agg(
                fit_coefficient(saturation, lit(True)).alias("ceiling"),
                squared_error(saturation, ~is_holdout).alias("error"),
                holdout_error.alias("holdout_error"),
                recent_spend.alias("recent_spend"),
            )
        )
        best = first_per_key(candidate_fits, keys, "error", *result_cols)
    return first_per_key(
        best, ["campaign_name"], col("error"), "carryover", *result_cols
    )


def optimize_budget(curves: DataFrame) -> DataFrame:
    """Reallocate recent spend across campaigns to maximize expected enrollments.

    The optimum equalizes the marginal cost per enrollment across campaigns. Total spend increases
    with that cost, so it is found by a grid search that narrows on each pass.
    """
    curves = materialize(curves)
    low, high = 1e-6, 1e18
    for _ in range(5):
        cost_grid = np.geomspace(low, high, 257)
        excess_spend = (
            curves.withColumn("cost", explode(lit(cost_grid)))
            .groupBy("cost")
            .agg(
                F.sum(
                    _budget_at_marginal_cost(col("cost")) - col("recent_spend")
                ).alias("excess")
            )
        )
        upper_index = min(
            max(excess_spend.where("excess <= 0").count(), 1), len(cost_grid) - 1
        )
        low, high = cost_grid[upper_index - 1 : upper_index + 1].tolist()

    proposed_spend = _budget_at_marginal_cost(lit(low))
    return curves.withColumns(
        {
            "recent_spend": col("recent_spend").cast(MONEY),
            "proposed_spend": proposed_spend.cast(MONEY),
            "expected_at_recent": _expected_enrollments(col("recent_spend")),
            "expected_at_proposed": _expected_enrollments(proposed_spend),
        }
    )


def _compute_adstock(daily_metrics: DataFrame) -> DataFrame:
    """Compute adstock (``pressure``) per campaign, day and carryover from all spend to date."""
    by_campaign = Window.partitionBy("campaign_name")
    cumulative_window = by_campaign.orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carryover = col("carryover")
    adstock = aggregate(
        "spends", lit(0.0), lambda acc, spend: carryover * acc + (1 - carryover) * spend
    )
    is_recent = col("days_ago") < HOLDOUT_DAYS
    can_hold_out = (
        count_if(~is_recent & (col("spend") > 0)).over(by_campaign) >= HOLDOUT_DAYS
    )
    return (
        daily_metrics.withColumn(
            "days_ago", datediff(F.max("day").over(by_campaign), "day")
        )
        .withColumn("is_held_out", is_recent & can_hold_out)
        .withColumn("spends", collect_list("spend").over(cumulative_window))
        .withColumn("carryover", explode(lit(list(CARRYOVERS))))
        .withColumn("pressure", adstock)
        .drop("spends")
    )


def _saturation(adstock: Column) -> Column:
    return adstock / (adstock + col("half_saturation"))


def _expected_enrollments(budget: Column) -> Column:
    return BUDGET_DAYS * col("ceiling") * _saturation(budget / BUDGET_DAYS)


def _budget_at_marginal_cost(marginal_cost: Column) -> Column:
    """Return the budget at ``marginal_cost`` per enrollment, clamped to the allowed range."""
    half_sat = col("half_saturation")
    recent = col("recent_spend")
    budget = BUDGET_DAYS * (sqrt(col("ceiling") * half_sat * marginal_cost) - half_sat)
    return least(
        greatest(budget, recent / MAX_CHANGE_FACTOR), recent * MAX_CHANGE_FACTOR
    )
