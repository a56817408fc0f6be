"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, floor

from leadtrail.operators.joins import lookup_join

# Bin width grows with the value: each bin spans about 1 / BIN_RESOLUTION of its magnitude.
BIN_RESOLUTION = 4096


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` per key. Keys and values must be non-null.

    Spark's built-in ``median`` collects all of a group's values in one task. This uses a histogram
    to find the bins containing the middle ranks and sorts only their values. ``df`` is read twice.
    """
    binned = df.select(
        *key, value_col, floor(asinh(value_col) * BIN_RESOLUTION).alias("_bin")
    )
    key_window = Window.partitionBy(*key)
    median_bins = (
        binned.groupBy(*key, "_bin")
        .count()
        .withColumn("_size", F.sum("count").over(key_window))
        .withColumn(
            "_below", F.sum("count").over(key_window.orderBy("_bin")) - col("count")
        )
        .where(_contains_median_rank())
        .drop("count")
    )
    bin_window = Window.partitionBy(*key, "_bin").orderBy(value_col)
    return (
        lookup_join(binned, median_bins, [*key, "_bin"])
        .groupBy(*key, "_bin", "_size", "_below", value_col)
        .count()
        .withColumn(
            "_below", col("_below") + F.sum("count").over(bin_window) - col("count")
        )
        .where(_contains_median_rank())
        .groupBy(*key)
        .agg(avg(value_col).alias(output_col))
    )


def _contains_median_rank() -> Column:
    """Return whether at most half of the group is below these rows and at most half above."""
    return col("_size").between(2 * col("_below"), 2 * (col("_below") + col("count")))
