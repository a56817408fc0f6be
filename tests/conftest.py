from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from leadtrail.catalog import QUERIES
from leadtrail.session import build_session
from tests.tables import EDGE_CASE_SEED, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        # Results must not depend on the session time zone, so use an arbitrary non-UTC one.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables covering a few thousand people."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables: nulls, blanks, ties, duplicates and shared contacts."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(EDGE_CASE_SEED)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def each_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Factory that writes rows as input tables to a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def run(spark: SparkSession, tables: Callable[..., str]) -> Callable[..., DataFrame]:
    """Callable that runs the named job on the given input rows."""
    return lambda name, **rows: QUERIES[name](spark, tables(**rows))
