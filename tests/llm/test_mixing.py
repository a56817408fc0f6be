from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from leadtrail.llm.flow import STEPS_PER_EPOCH, allocate_capped_targets, min_cost_flow
from leadtrail.llm.mixing import Mixture, mix_sources, plan_mix
from leadtrail.llm.queries import TRAINING_MIX
from leadtrail.llm.words import word_count
from tests.compare import create_df, explain_plan, collect_sorted, session_options
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

PATTERNS = [("a",), ("a", "b"), ("b", "c")]


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 40, "d": 50}
    weights = {"a": 3, "b": 1, "c": 2}
    assert allocate_capped_targets(sizes, weights, 225, 2) == {
        "a": 20,
        "b": 125,
        "c": 80,
        "d": 0,
    }
    assert allocate_capped_targets(sizes, weights, 999, 2) == {
        "a": 20,
        "b": 200,
        "c": 80,
        "d": 0,
    }


@given(st.tuples(*[st.integers(0, 2)] * 3), st.tuples(*[st.integers(0, 5)] * 3))
@settings(deadline=None, max_examples=60)
def test_min_cost_max_flow_matches_brute_force(token_counts, demands):
    capacity = dict(zip(PATTERNS, token_counts))
    quotas = dict(zip("abc", demands))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flows(flows: tuple[int, ...]) -> tuple[int, int]:
        node_flow = Counter()
        for arc, flow in zip(arcs, flows):
            node_flow.update(dict.fromkeys(arc, flow))
        limits = {**quotas, **{pattern: 2 * size for pattern, size in capacity.items()}}
        if any(node_flow[node] > limit for node, limit in limits.items()):
            return -1, 0
        units = ((n + 1, capacity[p]) for p in PATTERNS for n in range(node_flow[p]))
        return sum(flows), sum(-n * STEPS_PER_EPOCH // size for n, size in units)

    allocation = min_cost_flow(capacity, quotas, max_epochs=2)
    candidate_flows = product(
        *(range(2 * capacity[pattern] + 1) for pattern, _ in arcs)
    )
    assert score_flows([allocation[s].get(p, 0) for p, s in arcs]) == max(
        map(score_flows, candidate_flows)
    )


def test_sampled_sizes_are_within_half_a_document_of_targets(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["a", "B", "é", "", None]
    rows = [
        (doc_id, rng.choice(sources), rng.randint(0, 200)) for doc_id in range(3000)
    ]
    docs_df = create_df(spark, "doc_id long, source string, tokens long", rows)
    plan_rows = sorted(plan_mix(docs_df, TRAINING_MIX, col("tokens")).collect())

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    weights = dict(zip(["", "B", "a", "hot", "é", None], [3, 1, 2, 3, 1, 2]))
    targets = allocate_capped_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in plan_rows:
        assert row.quotas == [(row.source, sizes[row.source], targets[row.source])]
    assert all(
        abs(sampled_sizes[source] - target) <= 101 for source, target in targets.items()
    )
    assert {row.copies for row in plan_rows if row.source == "hot" and row.size} == {
        1,
        2,
    }

    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan_df = plan_mix(
            docs_df.repartition(5), TRAINING_MIX, col("tokens")
        )
        assert sorted(repartitioned_plan_df.collect()) == plan_rows
    reseeded_plan_df = plan_mix(docs_df, replace(TRAINING_MIX, seed=1), col("tokens"))
    assert sorted(reseeded_plan_df.collect()) != plan_rows


def test_assigns_multi_source_documents_to_minimize_repetition(spark):
    rows = [
        (doc_id, ["web"] if doc_id < 100 else ["web", "code", "web"])
        for doc_id in range(200)
    ]
    docs_df = create_df(
        spark, "doc_id long, tags array<string>", [*rows, (200, []), (201, None)]
    )
    mixture = Mixture({"web": 1, "code": 1}, budget_ratio=200 / 202)
    plan_df = plan_mix(docs_df, mixture, lit(10), "tags")
    expected = [["web"]] * 100 + [["code"]] * 100 + [[], []]
    assert collect_sorted(plan_df, "doc_id", "taken_for") == list(enumerate(expected))
    with pytest.raises(ValueError, match="max_patterns"):
        plan_mix(docs_df, replace(mixture, max_patterns=3), lit(10), "tags")


def test_mix_upsamples_edge_case_rows_unchanged(spark):
    long_text = "word " * 200_000
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, long_text, None),
        (2, None, "s"),
        (3, " ", "blank"),
    ]
    schema = "doc_id long, text string, source string"
    docs_df = with_conflicting_columns(
        create_df(spark, schema, rows), "size", "copies", "pattern"
    )
    mixed_df = mix_sources(
        docs_df, replace(TRAINING_MIX, budget_ratio=2), word_count("text")
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert ") Exchange" not in explain_plan(mixed_df)
    assert (
        collect_sorted(mixed_df, "doc_id", "text", "source")
        == [rows[2]] * 2 + [rows[0]] * 4
    )
    assert_columns_preserved(mixed_df.collect())
    assert (
        mix_sources(
            create_df(spark, schema, []), TRAINING_MIX, word_count("text")
        ).collect()
        == []
    )
