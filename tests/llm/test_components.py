from __future__ import annotations

from collections import defaultdict

import pytest

from leadtrail.llm.components import connected_components
from tests.compare import create_df, collect_sorted


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_finds_chain_star_and_cycle_components(spark, edges_per_task):
    chain = [(node, node + 1) for node in range(-100, 200)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    labels_df = connected_components(
        create_df(spark, "a long, b long", chain + star + cycle), edges_per_task
    )
    members = defaultdict(list)
    for node, component in collect_sorted(labels_df, "node", "component"):
        members[component].append(node)
    expected = [range(-100, 201), range(1000, 1200), range(2000, 2003), [3000]]
    assert sorted(members.values()) == list(map(list, expected))
    assert all(component in nodes for component, nodes in members.items())
