"""Test that every batch query with a SQL definition returns exactly the same rows as the SQL."""

from __future__ import annotations

import pytest

from leadtrail.catalog import QUERIES
from leadtrail.definitions import FILES, build_definition_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in FILES]
REPORT_TABLES = [
    "ad_performance_report",
    "ad_totals",
    "lead_metrics",
    "conversion_attribution",
    "sales_funnel",
    "report_windows",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    rows = assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, build_definition_sql(name)
    )
    assert rows, "the comparison says nothing without rows"


@pytest.mark.parametrize("name", REPORT_TABLES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, build_definition_sql(name)
    )
