"""Unsupervised probabilistic record linkage between touches and CRM prospects.

Following Fellegi and Sunter (1969), candidate pairs are described by their email, phone and time
agreement levels, and are modelled as a mixture of matches and non-matches. Time separates the two
classes: a person is entered into the CRM around the time of their touches, while relatives who
share a phone are as far apart in time as any two random records. The time distribution of each
contact agreement pattern therefore determines its match rate. That rate is divided by the number
of prospects sharing the contact, so placeholder values get a prior close to zero.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    levenshtein,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from leadtrail.errors import NotConvergedError
from leadtrail.functions.text import valid_email, valid_phone
from leadtrail.functions.times import hours_between, time_literal
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import broadcast_if_small, lookup_join, union_all
from leadtrail.operators.similarity import fuzzy_match
from leadtrail.operators.timeline import nearest_join
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize_with_shuffle_cleanup
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source

CONTACT_KINDS = ["email", "phone"]
CONTACT_LEVELS = ["same", "near", "different", "missing"]
# Maximum hours between a touch and the lead's creation for each agreement level.
TIME_LIMITS = {"hour": 1, "day": 24, "week": 7 * 24, "month": 30 * 24}
TIME_LEVELS = [*TIME_LIMITS, "apart", "missing"]
# Assumed match rate for pairs with the same email and the same phone.
FULL_AGREEMENT_SHARE = 0.999
MAX_EM_STEPS = 100_000
# Sentinel for null timestamps, so undated records sort first in the nearest-time join.
MISSING_TIMESTAMP = datetime(1900, 1, 1)


def probabilistic_contact_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidate touch-prospect pairs with their match probability.

    Each touch is looked up by email, by phone and by both. A value missing from the CRM falls
    back to CRM values at edit distance 1. Each lookup returns the prospect created closest in
    time to the touch. ``holders`` is the number of candidates for that lookup.
    """
    plan = ReportPlan.open(spark, source, settings)
    touches = plan.touch_log.select(
        "channel",
        "touched_at",
        valid_email("raw_email").alias("email"),
        valid_phone("raw_phone", settings.phone_length).alias("phone"),
    )
    touches = materialize_with_shuffle_cleanup(touches.distinct(), "touches")
    prospects = materialize_with_shuffle_cleanup(
        _build_prospect_records(plan), "prospects"
    )
    candidates = materialize_with_shuffle_cleanup(
        _compare_candidates(touches, prospects), "pairs"
    )

    pattern = col("email_level") * len(CONTACT_LEVELS) + col("phone_level")
    pair_counts = np.zeros((len(CONTACT_LEVELS) ** 2, len(TIME_LEVELS)))
    weight = F.sum(1 / col("holders"))
    for row, column, count in (
        candidates.groupBy(pattern, "time_level").agg(weight).collect()
    ):
        pair_counts[row, column] = round(count, 6)
    match_rates, bayes_factors = fit_match_model(
        pair_counts, _estimate_time_u_probabilities(touches, prospects)
    )
    prior = lit(match_rates)[pattern] / col("holders")
    return candidates.select(
        *touches.columns,
        "prospect_id",
        lit(CONTACT_LEVELS)[col("email_level")].alias("email_agreement"),
        lit(CONTACT_LEVELS)[col("phone_level")].alias("phone_agreement"),
        lit(TIME_LEVELS)[col("time_level")].alias("time_agreement"),
        "holders",
        _posterior(prior, lit(bayes_factors)[col("time_level")]).alias(
            "match_probability"
        ),
    )


def fit_match_model(
    pair_counts: np.ndarray, u_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the match rate per contact pattern and the Bayes factor per time level.

    Runs expectation-maximisation on pair counts by pattern (rows) and time level (columns).
    Matches share one unknown time distribution, anchored by row 0, where all contacts agree.
    Non-matches follow ``u_probs``. Laplace smoothing keeps the estimates for rare patterns away
    from 0 and 1.
    """
    posteriors = np.full_like(pair_counts, 0.5)
    for _ in range(MAX_EM_STEPS):
        match_counts = pair_counts * posteriors
        bayes_factors = (
            (match_counts.sum(0) + 1) / (match_counts.sum(0) + 1).sum() / u_probs
        )
        match_rates = (match_counts.sum(1) + 1) / (pair_counts.sum(1) + 2)
        match_rates[0] = FULL_AGREEMENT_SHARE
        previous = posteriors
        posteriors = _posterior(match_rates[:, None], bayes_factors)
        if np.allclose(previous, posteriors, rtol=0, atol=1e-9):
            return match_rates, bayes_factors
    raise NotConvergedError(
        f"the match probabilities still move after {MAX_EM_STEPS} steps"
    )


def _posterior(
    prior: np.ndarray | Column, bayes_factor: np.ndarray | Column
) -> np.ndarray | Column:
    return prior * bayes_factor / (prior * bayes_factor + 1 - prior)


def _build_prospect_records(plan: ReportPlan) -> DataFrame:
    """Return one row per distinct prospect, email (primary or alternate) and phone."""
    emails = array(
        "prospect_email", coalesce("mx_alternate_email_id", "prospect_email")
    )
    return (
        filter_not_null(plan.feeds["crm"], "prospect_id")
        .withColumn("address", explode(array_distinct(emails)))
        .groupBy(
            "prospect_id",
            valid_email("address").alias("crm_email"),
            valid_phone("phone", plan.settings.phone_length).alias("crm_phone"),
        )
        .agg(F.min("lead_created_on").alias("created_at"))
    )


def _build_exact_lookups(touches: DataFrame, kinds: list[str]) -> DataFrame:
    """Keep touches with a value for all contact ``kinds`` and add those values as CRM join keys."""
    join_keys = {f"crm_{kind}": col(kind) for kind in kinds}
    return touches.dropna(subset=kinds).withColumns({**join_keys, "spellings": lit(1)})


def _build_fuzzy_lookups(
    touches: DataFrame, prospects: DataFrame, kind: str
) -> DataFrame:
    """Pair unmatched touches with CRM values at edit distance 1, counted in ``spellings``."""
    crm_values = prospects.select(f"crm_{kind}").dropna().distinct()
    unmatched = touches.select(kind).dropna().subtract(crm_values)
    matches = fuzzy_match(unmatched, crm_values, max_edits=1).groupBy(
        col("probe").alias(kind)
    )
    matches = materialize_with_shuffle_cleanup(
        matches.agg(collect_list("known").alias("near")), "spellings"
    )
    return lookup_join(touches, broadcast_if_small(matches), [kind]).select(
        *touches.columns,
        size("near").alias("spellings"),
        explode("near").alias(f"crm_{kind}"),
    )


def _compare_candidates(touches: DataFrame, prospects: DataFrame) -> DataFrame:
    """Generate candidate touch-prospect pairs, keeping the best-agreeing record for each pair."""
    candidates = [
        _find_best_candidates(
            _build_exact_lookups(touches, CONTACT_KINDS), prospects, CONTACT_KINDS
        )
    ]
    for kind in CONTACT_KINDS:
        lookups = [
            _build_exact_lookups(touches, [kind]),
            _build_fuzzy_lookups(touches, prospects, kind),
        ]
        candidates.append(_find_best_candidates(union_all(lookups), prospects, [kind]))
    return (
        union_all(candidates)
        .groupBy(*touches.columns, "prospect_id")
        .agg(F.min("levels").alias("levels"), F.min("holders").alias("holders"))
        .select(*touches.columns, "prospect_id", "holders", "levels.*")
    )


def _find_best_candidates(
    lookups: DataFrame, prospects: DataFrame, kinds: list[str]
) -> DataFrame:
    """Join each lookup to the prospect nearest in time, adding ``levels`` and ``holders``."""
    join_keys = [f"crm_{kind}" for kind in kinds]
    default_ts = time_literal(MISSING_TIMESTAMP)
    queries = lookups.withColumn("asked_at", coalesce("touched_at", default_ts))
    records = prospects.dropna(subset=join_keys).withColumn(
        "held_at", coalesce("created_at", default_ts)
    )
    record_cols = ["held_at", *prospects.drop(*join_keys).columns]
    nearest = filter_not_null(
        nearest_join(queries, records, join_keys, "asked_at", record_cols),
        "prospect_id",
    )

    shared_contacts = records.groupBy(*join_keys).agg(
        count_distinct("prospect_id").alias("holders")
    )
    shared_contacts = broadcast_if_small(
        materialize_with_shuffle_cleanup(
            shared_contacts.where("holders > 1"), "shared-contacts"
        )
    )
    levels = struct(
        *(
            _contact_level(kind, f"crm_{kind}").alias(f"{kind}_level")
            for kind in CONTACT_KINDS
        ),
        _time_level().alias("time_level"),
    )
    candidates = lookup_join(nearest, shared_contacts, join_keys, "left").select(
        *lookups.drop(*join_keys, "spellings").columns,
        "prospect_id",
        levels.alias("levels"),
        (coalesce("holders", lit(1)) * col("spellings")).alias("holders"),
    )
    return materialize_with_shuffle_cleanup(candidates, "lookups")


def _estimate_time_u_probabilities(
    touches: DataFrame, prospects: DataFrame
) -> np.ndarray:
    """Estimate P(time level | non-match), pairing each touch with about one prospect by hash."""
    num_buckets = max(prospects.count(), 1)

    def with_hash_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("lot", pmod(xxhash64(*df.columns), num_buckets))

    random_pairs = with_hash_bucket(touches).join(with_hash_bucket(prospects), "lot")
    counts = np.ones(len(TIME_LEVELS))
    for level, count in random_pairs.groupBy(_time_level()).count().collect():
        counts[level] += count
    return counts / counts.sum()


def _contact_level(touch_col: str, crm_col: str) -> Column:
    """Return the agreement level of two contact columns as an index into ``CONTACT_LEVELS``."""
    distance = levenshtein(touch_col, crm_col, 1)
    level = when(distance < 0, CONTACT_LEVELS.index("different")).otherwise(distance)
    return coalesce(level, lit(CONTACT_LEVELS.index("missing")))


def _time_level() -> Column:
    """Return the ``TIME_LEVELS`` index for the time between a touch and the lead's creation."""
    hours = F.abs(hours_between("touched_at", "created_at"))
    level = sum((hours > limit).cast("int") for limit in TIME_LIMITS.values())
    return coalesce(level, lit(TIME_LEVELS.index("missing")))
