"""Skew-resistant window functions over each key's history.

A plain window sorts all of a key's rows in one task, and hot keys such as the CRM's catch-all
prospect or a placeholder email grow with the data. This module splits each key's history into short
time blocks. Windows run within each block, and only boundary rows are combined across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    last,
    lead,
    lit,
    struct,
    transform,
    when,
)

from leadtrail.functions.numbers import null_to_zero
from leadtrail.functions.ordering import sort_key
from leadtrail.functions.times import time_bucket
from leadtrail.operators.joins import broadcast_if_small, lookup_join, union_all
from leadtrail.scratch import materialize_with_shuffle_cleanup

# A year has 52,560 blocks, which bounds the rows per key that a cross-block task processes.
BLOCK_DURATION = timedelta(minutes=10)
# Up to this many events per key, scanning an array is faster than building a timeline.
MAX_ARRAY_EVENTS = 32


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. The ordering must have no ties within a key."""

    blocked: DataFrame
    key: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def forwards(
        cls, df: DataFrame, key: Sequence[str], time_col: str, *tiebreakers: str
    ) -> Timeline:
        return cls(
            df.withColumn("_block", time_bucket(time_col, BLOCK_DURATION)),
            key,
            [time_col, *tiebreakers],
        )

    @classmethod
    def backwards(cls, df: DataFrame, key: Sequence[str], time_col: str) -> Timeline:
        return cls(
            df.withColumn("_block", -time_bucket(time_col, BLOCK_DURATION)),
            key,
            [desc(time_col)],
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_block")

    def where(self, condition: Column | str) -> Timeline:
        return replace(self, blocked=self.blocked.where(condition))

    def with_previous(self, output_col: str, column: Column | str) -> Timeline:
        """Add the previous row's value of ``column``, or null for a key's first row."""
        return self._with_neighbour(output_col, column, step=-1)

    def with_next(self, output_col: str, column: Column | str) -> Timeline:
        """Add the next row's value of ``column``, or null for a key's last row."""
        return self._with_neighbour(output_col, column, step=1)

    def with_number(self, output_col: str) -> Timeline:
        """Add a 1-based row number within each key."""
        return self._with_running(
            output_col,
            lit(1),
            F.sum,
            lambda count, offset: count + null_to_zero(offset),
        )

    def with_number_and_next(
        self, number_col: str, next_col: str, column: Column | str
    ) -> Timeline:
        """Apply ``with_number`` and ``with_next`` in as many passes as ``with_number`` alone."""
        is_last = col("_is_last")
        row_number = col(number_col)
        in_block_cols = {
            number_col: F.row_number().over(self._in_block()),
            next_col: lead(column).over(self._in_block()),
            "_is_last": self._is_edge(1),
        }
        boundary_window = self._across_blocks(is_last | (row_number == 1))
        preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        cross_block_cols = {
            next_col: when(is_last, lead(column).over(boundary_window)).otherwise(
                col(next_col)
            ),
            "_before": when(
                is_last, F.sum(when(is_last, row_number)).over(preceding_window)
            ),
        }
        offset = F.max("_before").over(Window.partitionBy(*self.key, "_block"))
        result = self.blocked.withColumns(in_block_cols).withColumns(cross_block_cols)
        result = result.withColumn(number_col, row_number + null_to_zero(offset))
        return replace(self, blocked=result.drop("_is_last", "_before"))

    def with_last_known(self, output_col: str, column: str) -> Timeline:
        """Forward-fill ``column`` with its last non-null value up to and including each row."""
        return self._with_running(
            output_col,
            col(column),
            lambda value: last(value, ignorenulls=True),
            coalesce,
        )

    def _with_neighbour(
        self, output_col: str, column: Column | str, step: int
    ) -> Timeline:
        flagged = self.blocked.withColumns(
            {
                output_col: lead(column, step).over(self._in_block()),
                "_looks_out": self._is_edge(step),
                "_looked_at": self._is_edge(-step),
            }
        )
        boundary_window = self._across_blocks(col("_looks_out") | col("_looked_at"))
        neighbour = when(col("_looks_out"), lead(column, step).over(boundary_window))
        result = flagged.withColumn(output_col, neighbour.otherwise(col(output_col)))
        return replace(self, blocked=result.drop("_looks_out", "_looked_at"))

    def _with_running(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Compute a running aggregate per block, then combine it with that of preceding blocks."""
        running_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        block_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_last = col("_is_last")
        preceding_window = self._across_blocks(is_last).rowsBetween(
            Window.unboundedPreceding, -1
        )
        result = (
            self.blocked.withColumns(
                {
                    output_col: aggregate(value).over(running_window),
                    "_is_last": self._is_edge(1),
                }
            )
            .withColumn(
                "_before",
                when(is_last, aggregate(col(output_col)).over(preceding_window)),
            )
            .withColumn(
                output_col, combine(col(output_col), last("_before").over(block_window))
            )
        )
        return replace(self, blocked=result.drop("_is_last", "_before"))

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_block").orderBy(*self.order)

    def _is_edge(self, step: int) -> Column:
        return lead("_block", step).over(self._in_block()).isNull()

    def _across_blocks(self, is_boundary: Column) -> WindowSpec:
        """Return a window over a key's boundary rows. Other rows stay partitioned by block."""
        block_partition = when(~is_boundary, col("_block"))
        return Window.partitionBy(*self.key, block_partition).orderBy(*self.order)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
) -> DataFrame:
    """Left-join each row to its key's latest event at or before ``time_col``.

    The first of ``event_cols`` is the event time, which must not be null. The others break
    ties in ascending order. ``df`` is read twice.
    """
    timeline = Timeline.forwards(
        _build_time_points(df, events, key, time_col, event_cols), key, "_at"
    )
    latest_events = timeline.with_last_known("_event", "_event").rows
    return _join_matched_events(df, latest_events, key, time_col, event_cols)


def nearest_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
) -> DataFrame:
    """Like ``as_of_join``, but match the next event after ``time_col`` if it is nearer.

    Most keys have few events, which are collected into an array and joined once. Only hot keys
    incur the six shuffles of a forward and backward timeline. Both inputs are read several times.
    """
    hot_keys = events.groupBy(*key).agg(F.count("*").alias("_events"))
    hot_keys = materialize_with_shuffle_cleanup(
        hot_keys.where(col("_events") > MAX_ARRAY_EVENTS).select(*key), "busy-keys"
    )
    hot_keys = broadcast_if_small(hot_keys)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            side.join(hot_keys, list(key), how).select(*side.columns)
            for side in (df, events)
        ]

    array_matches = _nearest_join_by_array(
        *filter_inputs("anti"), key, time_col, event_cols
    )
    return array_matches.unionByName(
        _nearest_join_by_timeline(*filter_inputs("semi"), key, time_col, event_cols)
    )


def _nearest_join_by_array(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
) -> DataFrame:
    def with_distance(event: Column) -> Column:
        distance = F.abs(event[event_cols[0]] - col(time_col))
        return struct(distance.alias("distance"), event.alias("event"))

    event_arrays = events.groupBy(*key).agg(
        collect_list(sort_key(*event_cols)).alias("_events")
    )
    nearest = array_min(transform("_events", with_distance))["event"]
    return (
        lookup_join(df, event_arrays, key, "left")
        .withColumn("_event", when(isnotnull(time_col), nearest))
        .select(*df.columns, *(f"_event.{name}" for name in event_cols))
    )


def _nearest_join_by_timeline(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
) -> DataFrame:
    time_points = _build_time_points(df, events, key, time_col, event_cols)
    time_points = (
        Timeline.forwards(time_points, key, "_at")
        .with_last_known("_earlier", "_event")
        .rows
    )
    time_points = (
        Timeline.backwards(time_points, key, "_at")
        .with_last_known("_later", "_event")
        .rows
    )
    earlier = col("_earlier")
    later = col("_later")
    event_time_col = event_cols[0]
    later_is_nearer = (
        later[event_time_col] - col("_at") < col("_at") - earlier[event_time_col]
    )
    nearest = coalesce(when(later_is_nearer, later), earlier, later)
    return _join_matched_events(
        df, time_points.withColumn("_event", nearest), key, time_col, event_cols
    )


def _build_time_points(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and timestamp that has a lookup (``_asked``) or an ``_event``."""
    lookup_times = df.select(
        *key, col(time_col).alias("_at"), lit(True).alias("_asked")
    )
    event_times = events.select(
        *key, col(event_cols[0]).alias("_at"), sort_key(*event_cols).alias("_event")
    )
    return (
        union_all([lookup_times, event_times])
        .groupBy(*key, "_at")
        .agg(F.max("_asked").alias("_asked"), F.min("_event").alias("_event"))
    )


def _join_matched_events(
    df: DataFrame,
    time_points: DataFrame,
    key: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
) -> DataFrame:
    matched_events = time_points.where("_asked AND _event IS NOT NULL").select(
        *key, col("_at").alias(time_col), *(f"_event.{name}" for name in event_cols)
    )
    joined = lookup_join(df, matched_events, [*key, time_col], "left")
    return joined.select(*df.columns, *event_cols)
