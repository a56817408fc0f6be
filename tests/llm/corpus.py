"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break\N{EM SPACE} \x1c\x85 \x00",
    "😀 é İß",
]
# Names that collide with the operators' intermediate columns, plus two that need quoting.
CONFLICTING_NAMES = [
    "row",
    "id",
    "key",
    "digest",
    "spans",
    "bucket",
    "number",
    "a.b",
    "c `d",
]


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_NAMES, *extra_names])
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_NAMES)


def random_words(rng: random.Random, length: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
