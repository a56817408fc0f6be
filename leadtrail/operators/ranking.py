"""First-row selection and row numbering without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from leadtrail.functions.ordering import sort_key
from leadtrail.operators.joins import lookup_join
from leadtrail.scratch import materialize

# monotonically_increasing_id holds a row's position within its partition in the low 33 bits.
POSITION_BITS = 33


def first_per_key(df: DataFrame, key: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the key and the named ``order`` columns of each key's first row (see ``sort_key``).

    Uses an aggregation, so it shuffles one row per key per task and also supports streaming.
    """
    output_cols = [f"_first.{column}" for column in order if isinstance(column, str)]
    return (
        df.groupBy(*key)
        .agg(F.min(sort_key(*order)).alias("_first"))
        .select(*key, *output_cols)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*by, *order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{number}L' for number in offsets)})")[
        partition_id
    ]
    numbered = sorted_df.withColumn(
        output_col, offset + col("_place") % 2**POSITION_BITS
    ).drop("_place")
    if not by:
        return numbered
    group_offsets = numbered.groupBy(*by).agg((F.min(output_col) - 1).alias("_skipped"))
    return (
        lookup_join(numbered, group_offsets, by)
        .withColumn(output_col, col(output_col) - col("_skipped"))
        .drop("_skipped")
    )
