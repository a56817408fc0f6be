"""Test models against brute force, ground truth and holdout data. All people are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from leadtrail import DEFAULTS
from leadtrail.errors import NotConvergedError
from leadtrail.identity import linkage
from leadtrail.identity.linkage import probabilistic_contact_match
from leadtrail.models import markov, media_mix, propensity, segments, smoothing
from leadtrail.models.forecast import lead_forecast
from leadtrail.models.propensity import enrollment_propensity
from leadtrail.models.regressions import spend_response
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import get_shared_dir
from tests.compare import assert_same_rows, reference_rows, create_df, collect_sorted


def journeys_by_brute_force(data_dir):
    campaigns = defaultdict(list)
    for key, name in reference_rows(data_dir, "keyed_ads", "ad_key, campaign_name"):
        if name is not None:
            campaigns[key].append(name.strip(" ").lower())
    purchase_times = dict(
        reference_rows(data_dir, "first_purchases", "email, enrolled_at")
    )
    touches_by_email = defaultdict(set)
    for email, touched_at, key in reference_rows(
        data_dir, "paid_touches", "email, touched_at, ad_key"
    ):
        if (
            email
            and key in campaigns
            and touched_at <= purchase_times.get(email, touched_at)
        ):
            touches_by_email[email].add((touched_at, min(campaigns[key])))
    return [
        [
            "START",
            *(name for _, name in sorted(touches)),
            "WON" if email in purchase_times else "LOST",
        ]
        for email, touches in touches_by_email.items()
    ]


def conversion_probability(journeys, removed_campaign=None):
    transitions = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    outgoing_counts = Counter(state for journey in journeys for state in journey[:-1])
    probabilities = Counter()
    for _ in range(2000):
        previous = probabilities
        probabilities = Counter(WON=1.0)
        for (source, target), count in transitions.items():
            if target != removed_campaign:
                probabilities[source] += (
                    count / outgoing_counts[source] * previous[target]
                )
    return probabilities["START"]


def test_markov_removal_effects(spark, awkward_dir):
    journeys = journeys_by_brute_force(awkward_dir)
    baseline = conversion_probability(journeys)
    campaigns = {name for journey in journeys for name in journey[1:-1]}
    effects = {
        name: 1 - conversion_probability(journeys, name) / baseline
        for name in campaigns
    }
    credit_scale = sum(journey[-1] == "WON" for journey in journeys) / sum(
        effects.values()
    )
    transitions_df = markov.count_transitions(
        ReportPlan.open(spark, awkward_dir, DEFAULTS)
    )
    assert_same_rows(
        collect_sorted(markov.compute_removal_effects(transitions_df)),
        [(name, effect, effect * credit_scale) for name, effect in effects.items()],
    )


def test_markov_effects_are_null_without_conversions(spark, tables):
    data_dir = tables(ads=[{}], signups=[{"email": "a@example.com"}])
    assert collect_sorted(markov.markov_attribution(spark, data_dir)) == [
        ("camp_0", None, None)
    ]


def test_markov_effects_scale_to_thousands_of_campaigns(spark):
    """Each campaign starts four journeys; two transition to the next, and one of those converts."""
    start_df = spark.range(3000).selectExpr(
        "NULL AS source", "id AS target", "4 AS moves"
    )
    next_campaign_df = spark.range(3000).selectExpr("id", "(id + 1) % 3000", "2")
    transitions_df = start_df.union(next_campaign_df).withColumn("buyer_moves", lit(1))
    actual = collect_sorted(markov.compute_removal_effects(transitions_df))
    assert_same_rows(actual, [(campaign, 1.5 / 3000, 1.0) for campaign in range(3000)])


@pytest.mark.parametrize(
    ("module", "limit", "job"),
    [
        (markov, "MAX_PASSES", markov.markov_attribution),
        (segments, "MAX_PASSES", segments.ad_segments),
        (propensity, "MAX_ITERATIONS", enrollment_propensity),
        (
            linkage,
            "MAX_EM_STEPS",
            lambda *_: linkage.fit_match_model(np.eye(2), np.ones(2) / 2),
        ),
    ],
)
def test_fit_raises_when_not_converged(
    spark, awkward_dir, monkeypatch, module, limit, job
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(NotConvergedError):
        job(spark, awkward_dir)


def test_contact_features_apply_to_all_prospects_sharing_contact(spark, tables):
    prospect_counts = {"few@x": 20, "more@x": 21, "placeholder@x": 3000}
    crm = [
        {"prospect_id": f"{email}{i}", "prospect_email": email}
        for email, count in prospect_counts.items()
        for i in range(count)
    ]
    data_dir = tables(
        crm=crm, inbound=[{"email": row["prospect_email"]} for row in crm]
    )
    features_df = propensity.build_prospect_features(
        ReportPlan.open(spark, data_dir, DEFAULTS)
    )
    ((indices, count),) = collect_sorted(features_df.groupBy("answers").count())
    assert (len(indices), count) == (6, len(crm))
    assert (
        propensity._with_features(features_df).first().features.indices.tolist()
        == indices
    )


def test_propensity_meets_holdout_auc_and_is_deterministic(spark, sample_dir):
    scored = collect_sorted(enrollment_propensity(spark, sample_dir))
    assert min(row[1] for row in scored) >= datetime(2024, 1, 10)
    negatives, positives = (
        np.array([row[3] for row in scored if row[2] == label]) for label in (0, 1)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.62
    assert collect_sorted(enrollment_propensity(spark, sample_dir)) == scored


def test_propensity_does_not_leak_future_touches_or_labels(spark, tables):
    def build_prospect(name, created_at, is_enrolled):
        row = {
            "prospect_id": name,
            "prospect_email": f"{name}@x",
            "lead_created_on": created_at,
        }
        return row | {"mx_enrolled_on_date": "2024-02-01" if is_enrolled else None}

    crm = [build_prospect(f"t{i}", "2024-01-05", is_enrolled=i < 20) for i in range(40)]
    crm += [
        build_prospect(name, "2024-01-20", name == "sold")
        for name in ("late", "prompt", "sold")
    ]
    inbound = [
        *({"email": f"t{i}@x"} for i in range(20)),
        {"email": "prompt@x", "form_created_at": "2024-01-21"},
        {"email": "late@x", "form_created_at": "2024-01-21 00:00:00.000001"},
    ]
    scored_df = enrollment_propensity(spark, tables(crm=crm, inbound=inbound))
    scores = dict(collect_sorted(scored_df, "prospect_id", "score"))
    assert 0 < scores["late"] == scores["sold"] < 0.5 < scores["prompt"] < 1


def test_propensity_scores_all_holdout_prospects_on_edge_case_data(spark, awkward_dir):
    prospects = reference_rows(
        awkward_dir, "prospect_dates", "prospect_id, created_at, enrolled_at"
    )
    scored = collect_sorted(enrollment_propensity(spark, awkward_dir))
    assert [row[:3] for row in scored] == sorted(
        (prospect_id, created_at, int(enrolled_at is not None))
        for prospect_id, created_at, enrolled_at in prospects
        if created_at and created_at.date() >= DEFAULTS.score_from
    )
    assert all(0 < row[3] < 1 for row in scored)


def test_propensity_defaults_to_half_without_training_data(spark, tables):
    data_dir = tables(crm=[{"lead_created_on": "2024-02-01"}])
    assert collect_sorted(enrollment_propensity(spark, data_dir), "score") == [(0.5,)]


def test_forecast_outperforms_mean_baseline_on_holdout(spark, sample_dir):
    def poisson_loss(leads, predicted):
        return (leads * math.log(leads / predicted) if leads else 0) - leads + predicted

    daily_rows = reference_rows(
        sample_dir, "daily_ad_performance", "ad_key, report_date, spend, leads"
    )
    train_leads = [
        row[3] for row in daily_rows if row[2] > 0 and row[1] < DEFAULTS.forecast_from
    ]
    holdout = sorted(
        row for row in daily_rows if row[2] > 0 and row[1] >= DEFAULTS.forecast_from
    )
    forecast = collect_sorted(lead_forecast(spark, sample_dir))
    assert [row[:4] for row in forecast] == holdout
    baseline_loss = sum(poisson_loss(row[3], np.mean(train_leads)) for row in forecast)
    assert sum(poisson_loss(*row[3:]) for row in forecast) <= 0.85 * baseline_loss


@pytest.mark.parametrize("past_leads", [0, 3])
def test_forecast_is_positive_and_does_not_leak_future_leads(spark, tables, past_leads):
    ads = [{}, *({"ad_name": name, "date": "2024-02-05"} for name in ("busy", "quiet"))]
    signups = [{"email": str(i)} for i in range(past_leads)]
    signups.append({"email": "a", "utm_medium": "busy", "date_joined": "2024-02-05"})
    with_lead, without_lead = collect_sorted(
        lead_forecast(spark, tables(ads=ads, signups=signups))
    )
    assert (with_lead[3], without_lead[3]) == (1, 0)
    assert 0 < with_lead[4] == without_lead[4] < 10


def test_spend_response_handles_constant_and_insufficient_data(spark, tables):
    costs = {"camp_0": "123", "camp_1": "555", "camp_2": "12"}
    ads = [
        {"ad_id": f"{name}{i}", "campaign_name": name, "cost": cost}
        for name in costs
        for i, cost in enumerate(costs[name])
    ]
    data_dir = tables(ads=ads, signups=[{"email": "a"}, {"email": "b"}])
    assert collect_sorted(spend_response(spark, data_dir)) == [
        ("camp_0", 3, pytest.approx(math.log(2)), 0.0, None),
        ("camp_1", 3, None, None, None),
        ("camp_2", 2, None, None, None),
    ]


def test_segments_converge_and_are_no_worse_than_quadrant_baseline(spark, each_dir):
    actual = collect_sorted(segments.ad_segments(spark, each_dir))
    log_features = np.log([row[1:3] for row in actual])
    labels = np.array([row[3] for row in actual])
    points = (log_features - log_features.mean(0)) / log_features.std(0)

    def compute_squared_distances(clusters):
        return np.array(
            [((points - points[clusters == k].mean(0)) ** 2).sum(1) for k in range(4)]
        )

    def compute_inertia(clusters):
        return compute_squared_distances(clusters)[clusters, range(len(points))].sum()

    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(labels) <= compute_inertia((points >= 0) @ [2, 1])
    assert (compute_squared_distances(labels).argmin(0) == labels).mean() >= 0.98
    assert collect_sorted(segments.ad_segments(spark, each_dir)) == actual


@pytest.mark.parametrize("clicks", [[], [5, 5], [1, 1, 2, 90], [1, 2, 3, 900, 900]])
def test_small_collinear_input_has_one_segment_per_distinct_point(
    spark, tables, clicks
):
    ads = [{"ad_id": str(i), "outbound_clicks": n} for i, n in enumerate(clicks)]
    actual = set(
        collect_sorted(segments.ad_segments(spark, tables(ads=ads)), "ctr", "segment")
    )
    assert len(actual) == len({segment for _, segment in actual}) == len(set(clicks))


def mean_log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    frequencies = Counter(counts).items()
    total = sum(
        frequency * log_beta(k + alpha, n - k + beta)
        for (n, k), frequency in frequencies
    )
    return total / len(counts) - log_beta(alpha, beta)


def assert_optimal_prior(counts, alpha, beta):
    grid = product(np.geomspace(0.01, 1000, 120), repeat=2)
    max_log_likelihood = max(mean_log_likelihood(counts, *point) for point in grid)
    assert 0.01 <= min(alpha, beta) <= max(alpha, beta) <= 1000
    assert mean_log_likelihood(counts, alpha, beta) >= max_log_likelihood - 1e-6


@pytest.mark.parametrize(
    "counts",
    [
        [(5, 0), (9, 0)],
        [(4, 4), (7, 0)],
        [(1000, 300), (2000, 600)],
        [(1, 1)],
        [(9, 1), (8, 6)],
    ],
)
def test_prior_maximizes_likelihood_including_at_bounds(spark, counts):
    counts_df = create_df(spark, "identities bigint, qualified bigint", counts)
    assert_optimal_prior(counts, *smoothing.fit_beta_prior(counts_df))


def test_smoothed_rates_lie_between_observed_rate_and_prior_mean(spark, each_dir):
    actual = collect_sorted(smoothing.smoothed_qualified_rate(spark, each_dir))
    ((alpha, beta),) = {row[3:5] for row in actual}
    assert_optimal_prior([row[1:3] for row in actual], alpha, beta)
    for _, identities, qualified, _, _, rate in actual:
        low, high = sorted([qualified / identities, alpha / (alpha + beta)])
        assert low <= rate <= high


def test_media_mix_recovers_true_curves_and_optimizes_budget(spark):
    rng, rows = random.Random(5), []
    true_params = {"slow": (0.8, 30.0), "swift": (0.0, 20.0), "useless": (0.0, 0.0)}
    for name, (carryover, ceiling) in true_params.items():
        spends = [
            level for level in rng.sample(range(5, 200, 10), 20) for _ in range(6)
        ]
        adstock = 0.0
        for day, spend in enumerate(spends):
            adstock = carryover * adstock + (1 - carryover) * spend
            sales = ceiling * adstock / (adstock + 100) * rng.uniform(0.98, 1.02)
            rows.append((name, date(2024, 1, 1) + timedelta(day), float(spend), sales))
    daily_df = create_df(
        spark, "campaign_name string, day date, spend double, enrollments double", rows
    )
    allocation_df = media_mix.optimize_budget(media_mix.fit_response_curves(daily_df))
    lagged, immediate, no_effect = allocation_df.orderBy("campaign_name").collect()

    for curve in (lagged, immediate):
        carryover, ceiling = true_params[curve.campaign_name]
        assert (curve.carryover, curve.ceiling) == pytest.approx(
            (carryover, ceiling), rel=0.02
        )
        adstock_grid = np.geomspace(1, 10_000)
        response = curve.ceiling * adstock_grid / (adstock_grid + curve.half_saturation)
        assert response == pytest.approx(
            ceiling * adstock_grid / (adstock_grid + 100), rel=0.02
        )
        assert curve.holdout_error < 0.1
    assert no_effect.proposed_spend == no_effect.recent_spend / 2
    budget = float(
        lagged.recent_spend + immediate.recent_spend + no_effect.proposed_spend
    )
    assert float(lagged.proposed_spend + immediate.proposed_spend) == pytest.approx(
        budget, abs=0.02
    )

    def predict_sales(curve, spend):
        return 30 * curve.ceiling * spend / (spend + 30 * curve.half_saturation)

    spend_grid = np.linspace(0, budget, 2001)
    max_sales = max(
        predict_sales(lagged, spend_grid)
        + predict_sales(immediate, budget - spend_grid)
    )
    assert (
        lagged.expected_at_proposed + immediate.expected_at_proposed
        == pytest.approx(max_sales, 1e-4)
    )


def test_media_mix_recovers_params_with_long_carryover_or_short_history(spark):
    rng, rows = random.Random(7), []
    true_params = {"lasting": (200, 0.95, 100.0), "young": (10, 0.3, 1120.0)}
    for name, (num_days, carryover, half_saturation) in true_params.items():
        adstock = 0.0
        for day in range(num_days):
            spend = rng.uniform(10, 270)
            adstock = carryover * adstock + (1 - carryover) * spend
            sales = 30 * adstock / (adstock + half_saturation)
            rows.append((name, date(2024, 1, 1) + timedelta(day), spend, sales))
    daily_df = create_df(
        spark, "campaign_name string, day date, spend double, enrollments double", rows
    )
    long_carryover, short_history = sorted(
        media_mix.fit_response_curves(daily_df).collect()
    )
    for curve in (long_carryover, short_history):
        fitted = (curve.carryover, curve.half_saturation, curve.ceiling)
        assert fitted == pytest.approx(
            (*true_params[curve.campaign_name][1:], 30), rel=0.005
        )
    assert long_carryover.holdout_error < 0.01
    assert short_history.holdout_error is None


def test_proposed_budget_preserves_total_without_reducing_expected_sales(
    spark, awkward_dir
):
    allocation_df = media_mix.media_mix_budget(spark, awkward_dir)
    columns = [
        "recent_spend",
        "proposed_spend",
        "expected_at_recent",
        "expected_at_proposed",
    ]
    recent, proposed, before, after = map(
        sum, zip(*collect_sorted(allocation_df, *columns))
    )
    assert abs(recent - proposed) < 0.1 < recent
    assert after >= before


def test_contact_match_distinguishes_relatives_sharing_phone(spark, tables):
    rng, crm, signups = random.Random(6), [], []

    def sample_timestamp():
        return datetime(2023, 9, 1) + timedelta(hours=rng.randrange(4000))

    for i in range(400):
        name = f"{rng.getrandbits(48):012x}"
        phone = f"{rng.randrange(10**10):010d}"
        created_at = sample_timestamp()
        row = {
            "prospect_id": name,
            "prospect_email": f"{name}@x",
            "lead_created_on": created_at,
        }
        crm.append(row | {"phone": "0000000000" if i % 8 == 7 else phone})
        email = f"{name}@y" if i % 5 == 0 else f"{name}@x"
        signups.append(
            {"email": email, "phone": crm[-1]["phone"], "date_joined": created_at}
        )
        if i % 4 == 0:
            signups.append(
                {
                    "email": f"kin{i}@x",
                    "phone": phone,
                    "date_joined": sample_timestamp(),
                }
            )
    pairs = probabilistic_contact_match(
        spark, tables(crm=crm, signups=signups)
    ).collect()
    match_scores = [
        pair.match_probability for pair in pairs if pair.prospect_id in pair.email
    ]
    non_match_scores = [
        pair.match_probability for pair in pairs if pair.email.startswith("kin")
    ]
    assert (len(match_scores), len(non_match_scores)) == (400, 100)
    assert min(match_scores) > 0.9
    assert np.mean(np.array(non_match_scores) < 0.1) > 0.95


def test_contact_match_scratch_usage_is_under_four_times_input_size(spark, tables):
    rng, crm, signups = random.Random(8), [], []
    for _ in range(10_000):
        email = f"{rng.getrandbits(64):016x}@x"
        phone = f"{rng.randrange(10**10):010d}"
        created_at = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(10**7))
        record = {
            "prospect_email": email,
            "phone": phone,
            "lead_created_on": created_at,
        }
        crm.append(record | {"prospect_id": f"{rng.getrandbits(64):016x}"})
        signups.append({"email": email, "phone": phone, "date_joined": created_at})
    data_dir = tables(crm=crm, signups=signups)

    def list_paths(directory):
        return set(Path(directory.removeprefix("file:")).iterdir())

    def count_bytes(paths):
        all_paths = (file for path in paths for file in [path, *path.rglob("*")])
        return sum(file.stat().st_size for file in all_paths if file.is_file())

    existing_paths = list_paths(get_shared_dir(spark))
    pairs_df = probabilistic_contact_match(spark, data_dir)
    assert count_bytes(
        list_paths(get_shared_dir(spark)) - existing_paths
    ) < 4 * count_bytes(list_paths(data_dir))
    assert pairs_df.count() == len(signups)


def test_contact_match_returns_unique_pairs(spark, awkward_dir):
    pairs = probabilistic_contact_match(spark, awkward_dir).collect()
    assert len({pair[:5] for pair in pairs}) == len(pairs) > 0
    assert all(0 < pair.match_probability < 1 for pair in pairs)


def test_shared_contact_matches_most_likely_prospect_with_lower_probability(
    spark, tables
):
    crm = []
    signups = []
    group_sizes = {"1": 1, "2": 20, "3": 21, "4": 3000}
    for digit, group_size in group_sizes.items():
        email, phone = f"{digit * 3}@x", digit * 10
        for i in range(group_size):
            created_at = datetime(2024, 1, 1) + timedelta(minutes=10 * i)
            record = {
                "prospect_email": email,
                "phone": phone,
                "lead_created_on": created_at,
            }
            crm.append(record | {"prospect_id": f"{email} {created_at:%F %R}"[:-1]})
            joined_at = created_at + timedelta(minutes=4)
            signups.append({"email": email, "phone": phone, "date_joined": joined_at})
    signups.append({"phone": "1111111112", "date_joined": "2023-12-31"})
    pairs = probabilistic_contact_match(
        spark, tables(crm=crm, signups=signups)
    ).collect()

    fuzzy_match, *exact_matches = sorted(pairs, key=lambda pair: pair.touched_at)
    assert (fuzzy_match.prospect_id, fuzzy_match.phone_agreement) == (
        crm[0]["prospect_id"],
        "near",
    )
    assert len(exact_matches) == len(crm)
    assert all(
        f"{p.email} {p.touched_at}".startswith(p.prospect_id) for p in exact_matches
    )
    scores = {pair.holders: pair.match_probability for pair in exact_matches}
    assert scores[1] > scores[20] > scores[21] > 0.95 * scores[20] > 0.1 > scores[3000]
