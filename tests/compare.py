"""Test helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadtrail.definitions import build_definition_sql

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=non_float_sort_key)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(query)


def reference_rows(data_dir: str, name: str, columns: str) -> list[tuple]:
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({build_definition_sql(name)})"
    ).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> list[tuple]:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, and return the rows."""
    expected = run_sql(data_dir, query)
    types = (str(data_type).lower() for data_type in expected.types)
    columns = list(
        zip(expected.columns, (SPARK_TYPE_NAMES.get(name, name) for name in types))
    )
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    rows = collect_sorted(df)
    assert_same_rows(rows, expected.fetchall())
    return rows


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    for found_row, expected_row in zip(sort_rows(found), sort_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance between two strings, capped at ``limit + 1``."""
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and limit):
        return min(max(len(a), len(b)), limit + 1)
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
