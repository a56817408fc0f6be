"""Empirical Bayes smoothing that stabilizes qualification rates for ad keys with few leads."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from leadtrail.operators.leads import dedupe_identities
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

# Lower and upper bounds for the prior's alpha and beta.
WEAKEST, STRONGEST = 0.01, 1000.0
# Enough golden-section iterations to narrow the interval to about 1e-8 of its initial width.
SEARCH_STEPS = 40


def smoothed_qualified_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad key's qualification rate, shrunk toward a prior fitted on all keys."""
    counts = materialize(
        dedupe_identities(ReportPlan.open(spark, source, settings).touches)
        .groupBy("ad_key")
        .agg(count("*").alias("identities"), F.sum("is_qualified").alias("qualified"))
    )
    alpha, beta = fit_beta_prior(counts)
    return counts.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "smoothed_rate": (col("qualified") + alpha)
            / (col("identities") + alpha + beta),
        }
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit a maximum-likelihood beta prior to ``qualified`` successes in ``identities`` trials.

    The likelihood depends only on the histograms of success, failure and trial counts. With n
    identities in total, each has fewer than sqrt(2n) + 1 distinct values, so all three are small
    enough to collect regardless of the number of keys.
    """
    count_columns = ["qualified", "unqualified", "identities"]
    histograms = (
        counts.withColumn("unqualified", col("identities") - col("qualified"))
        .unpivot([], count_columns, "kind", "people")
        .groupBy("kind", "people")
        .count()
        .collect()
    )
    successes, failures, trials = (
        sorted((n, frequency) for kind, n, frequency in histograms if kind == column)
        for column in count_columns
    )

    def optimize_alpha(strength: float) -> tuple[float, float]:
        """Return the optimal alpha and its log-likelihood, given alpha + beta = strength."""
        log_alpha, partial_log_likelihood = _maximize(
            lambda log_alpha: _sum_log_rising_factorials(successes, math.exp(log_alpha))
            + _sum_log_rising_factorials(failures, strength - math.exp(log_alpha)),
            math.log(max(WEAKEST, strength - STRONGEST)),
            math.log(min(STRONGEST, strength - WEAKEST)),
        )
        return math.exp(log_alpha), partial_log_likelihood - _sum_log_rising_factorials(
            trials, strength
        )

    # The likelihood is unimodal in alpha but may be multimodal in strength, so grid search first.
    grid = np.geomspace(2 * WEAKEST, 2 * STRONGEST, 49)
    best_index = int(np.argmax([optimize_alpha(strength)[1] for strength in grid]))
    bracket = grid[max(best_index - 1, 0) : best_index + 2]
    strength, _ = _maximize(
        lambda strength: optimize_alpha(strength)[1], bracket[0], bracket[-1]
    )
    alpha, _ = optimize_alpha(strength)
    return tuple(np.clip([alpha, strength - alpha], WEAKEST, STRONGEST).tolist())


def _sum_log_rising_factorials(histogram: list[tuple[int, int]], base: float) -> float:
    """Sum ln(base * (base + 1) * ... * (base + n - 1)) over counts n, weighted by frequency."""
    offset = math.lgamma(base)
    return sum(
        frequency * (math.lgamma(base + n) - offset) for n, frequency in histogram
    )


def _maximize(
    objective: Callable[[float], float], low: float, high: float
) -> tuple[float, float]:
    """Find the argmax and max of a unimodal function on [low, high] by golden-section search."""
    ratio = (math.sqrt(5) - 1) / 2
    far_bound, near_bound = low, high
    best_x = far_bound + ratio * (near_bound - far_bound)
    best_value = objective(best_x)
    for _ in range(SEARCH_STEPS):
        probe_x = far_bound + ratio * (best_x - far_bound)
        probe_value = objective(probe_x)
        if probe_value > best_value:
            near_bound = best_x
            best_x = probe_x
            best_value = probe_value
        else:
            far_bound, near_bound = near_bound, probe_x
    return best_x, best_value
