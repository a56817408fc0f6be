"""Hilbert curve clustering of shards, to enable data skipping on any of several columns.

Points adjacent on the curve are close in every dimension, so a contiguous segment covers a narrow
range of each. No Python UDFs are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from leadtrail.llm.frames import pack_rows, unpack_rows
from leadtrail.operators.ranking import number_rows


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break_cols: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` within the shard, all zero-based.

    Each column in ``dimensions``, of any orderable type, is quantized by rank into ``2**bits``
    cells, so skew and outliers do not unbalance the grid. Rows are sorted along the curve and split
    into shards whose row counts differ by at most one. A shard boundary may fall inside a cell, so
    frequent values do not skew shard sizes.

    Nulls sort first. Rows in the same cell are ordered by ``tie_break_cols``, and remaining ties,
    such as duplicate rows, get consecutive positions. With fewer rows than shards, some shards are
    empty. Other columns are preserved unless an output column has the same name.
    """
    if num_shards < 1 or bits < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError("there must be a shard, and a curve index of 1 to 63 bits")
    cells = [_quantize(docs, name, tie_break_cols, bits) for name in dimensions]
    packed_df = pack_rows(
        docs, curve_index=hilbert_index(cells, bits), tie_break=struct(*tie_break_cols)
    )
    numbered_df = number_rows(packed_df, ["curve_index", "tie_break"], "number")

    row_count = lit(max(numbered_df.count(), 1)).cast("long")
    position = col("number") - 1
    shard = _floor_divide(position * num_shards, row_count)
    shard_start = _floor_divide(shard * row_count + num_shards - 1, lit(num_shards))
    sharded_df = numbered_df.withColumns(
        {"shard": shard.cast("int"), "slot": position - shard_start}
    )
    return unpack_rows(sharded_df, "curve_index", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, sorted in curve order to enable row group skipping."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a pruning manifest with each shard's row count and min/max per dimension."""
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute a point's Hilbert index (Skilling, "Programming the Hilbert curve", 2004)."""
    num_axes = len(cells)
    # Each step handles one bit of one axis: the top bit of every axis first, then the next bit.
    steps = sequence(lit(0), lit(num_axes * bits - 1))
    bit_masks = lit([2**bit for bit in reversed(range(bits)) for _ in cells]).cast(
        "array<long>"
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step % num_axes].bitwiseAND(bit_masks[step]) != 0

    def rotate_point(point: Column, step: Column) -> Column:
        """Invert the first axis's lower bits, or swap them with those of the current axis."""
        axis = step % num_axes
        lower_mask = bit_masks[step] - 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(lower_mask)

        def update_coordinate(value: Column, index: Column) -> Column:
            xor_mask = when(~is_bit_set(point, step), swap_mask).when(
                index == 0, lower_mask
            )
            is_affected = (index == 0) | (index == axis)
            return when(is_affected, value.bitwiseXOR(xor_mask.otherwise(0))).otherwise(
                value
            )

        return transform(point, update_coordinate)

    def decode_gray(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + is_bit_set(point, step).cast("long")) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(
        steps, array(*cells).cast("array<long>"), rotate_point, decode_gray
    )


def _quantize(
    docs: DataFrame, col_name: str, tie_break_cols: Sequence[str], bits: int
) -> Column:
    """Map each value to a grid cell using the exact quantiles of its column.

    A value that spans several quantiles is assigned to the middle cell.
    """
    values_df = docs.select(
        col(col_name).alias("value"), xxhash64(*tie_break_cols).alias("salt")
    )
    ranked_df = number_rows(values_df, ["value", "salt"], "rank")
    row_count, num_cells = ranked_df.count(), 2**bits
    ranks = [1 + cell * row_count // num_cells for cell in range(1, num_cells)]
    value_by_rank = dict(
        ranked_df.where(col("rank").isin(ranks)).select("rank", "value").collect()
    )
    quantiles = array(*(lit(value_by_rank.get(rank)) for rank in ranks))
    quantiles = quantiles.cast(
        f"array<{values_df.schema['value'].dataType.simpleString()}>"
    )

    def count_leading(predicate: Callable[[Column], Column]) -> Column:
        """Count the leading quantiles that satisfy ``predicate``, using binary search."""
        return aggregate(
            lit([2**bit for bit in reversed(range(bits))]),
            lit(0),
            lambda acc, step: when(
                predicate(quantiles[acc + step - 1]), acc + step
            ).otherwise(acc),
        )

    value = col(col_name)
    lower_bound = count_leading(
        lambda q: (q < value) | (q.isNull() & value.isNotNull())
    )
    upper_bound = count_leading(lambda q: (q <= value) | q.isNull())
    return shiftright(lower_bound + upper_bound, 1)


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
