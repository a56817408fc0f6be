"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_date,
    to_json,
    xxhash64,
)

WINDOW_KEY = ("from_date", "to_date")
SLICE_DAY = "slice_day"
MAX_BROADCAST_BYTES = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to a lookup table, tolerating skewed join keys in ``df``.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle,
    which is not true of a lookup that was just aggregated by the key. Also joining on the key's
    hash forces that shuffle and keeps downstream steps from inheriting a partitioning by the
    skewed key.
    """
    key_hash = xxhash64(*on)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], num_salts: Column
) -> DataFrame:
    """Equi-join with salting to spread each high-fan-out key across ``num_salts`` tasks.

    Rows of ``left`` are replicated for every salt, and rows of ``right`` are hashed to one salt.
    AQE only considers input sizes, so it would not detect this skew. ``num_salts`` may depend on
    the ``on`` columns.
    """
    join_keys = [*on, "_slice"]
    replicated = left.withColumn("_slice", explode(sequence(lit(0), num_salts - 1)))
    salted = right.withColumn(
        "_slice", pmod(xxhash64(*right.columns), num_salts).cast("int")
    )
    return (
        repartition_for_fanout(replicated, *join_keys)
        .join(repartition_for_fanout(salted, *join_keys), join_keys)
        .drop("_slice")
    )


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out, even if the input is small."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``max_bytes``.

    Intended for small results derived from large tables, whose size Spark would only discover
    after shuffling the other side of the join. The estimate scans ``df``, so it should be cheap
    to read.
    """
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def assign_windows(df: DataFrame, column: str, windows: DataFrame) -> DataFrame:
    """Join each row to every window that contains its date, adding the window's bounds.

    A window has at most 31 days, so it is exploded by day to turn the range join into an equi-join.
    """
    return _join_by_day(df, column, _explode_window_days(windows))


def assign_slices(df: DataFrame, column: str, windows: DataFrame) -> DataFrame:
    """Return each row dated within any window exactly once, with the first day of its slice.

    A *slice* is the set of days that belong to exactly the same windows. Rows can therefore be
    pre-aggregated by ``SLICE_DAY``, so that ``assign_windows`` on that column replicates only
    the aggregates.
    """
    # Two days belong to the same windows if and only if their windows have the same intersection.
    intersections = (
        _explode_window_days(windows)
        .groupBy("_day")
        .agg(F.max("from_date").alias("from_date"), F.min("to_date").alias("to_date"))
    )
    first_day = F.min("_day").over(Window.partitionBy(*WINDOW_KEY))
    return _join_by_day(
        df, column, intersections.select("_day", first_day.alias(SLICE_DAY))
    )


def _explode_window_days(windows: DataFrame) -> DataFrame:
    return windows.select(*WINDOW_KEY, explode(sequence(*WINDOW_KEY)).alias("_day"))


def _join_by_day(df: DataFrame, column: str, days: DataFrame) -> DataFrame:
    return df.withColumn("_day", to_date(column)).join(days, "_day").drop("_day")
