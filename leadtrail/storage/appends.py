"""Append-only tables, such as landed feeds and quarantines."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit

from leadtrail.functions.times import time_literal
from leadtrail.storage import files

# Each write needs a unique attempt ID, or Hadoop also commits files left pending by a killed run.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def append_missing(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Idempotently append the rows of ``df`` that are not yet stored, and return the full table.

    Rows are compared as a multiset, so duplicates within a batch are preserved, a replay adds
    nothing, and a retry completes a partial write. Each batch must be passed in full, in a
    single call. ``partition_by`` must name date columns.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if files.glob_paths(df.sparkSession, path, "[^_.]*"):
        existing_df = reader.parquet(path).where(_load_overlap_filter(df, partition_by))
        # For a new batch, this check scans one column of a few partitions and finds no rows.
        if not existing_df.isEmpty():
            df = df.exceptAll(existing_df.select(*df.columns))
    # Rebalance to write one file per small partition and split large ones across tasks.
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option(ATTEMPT_OPTION, secrets.randbits(30)).parquet(path, mode="append")
    return reader.parquet(path)


def _load_overlap_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a predicate for stored rows within the ``loaded_at`` range and partitions of ``df``."""
    min_loaded_at, max_loaded_at, *partition_values = df.agg(
        F.min("loaded_at"), F.max("loaded_at"), *map(collect_set, partition_by)
    ).first()
    if min_loaded_at is None:
        return lit(False)
    predicate = col("loaded_at").between(
        time_literal(min_loaded_at), time_literal(max_loaded_at)
    )
    for column, dates in zip(partition_by, partition_values):
        predicate &= col(column).isin(dates) | isnull(column)
    return predicate
