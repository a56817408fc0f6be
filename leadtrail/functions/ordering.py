"""Sort key expressions for selecting the first row of a group with ``min``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct

from leadtrail.functions.times import EPOCH, time_literal


def sort_key(*order_by: Column | str) -> Column:
    """Build a struct that sorts by ``order_by`` in ascending order.

    A column passed by name sorts nulls last and becomes a field of that name. An expression
    sorts nulls first.
    """
    fields: list[Column | str] = []
    for position, column in enumerate(order_by):
        if isinstance(column, str):
            fields += [isnull(column).alias(f"_{position}"), column]
        else:
            fields.append(column.alias(f"_{position}"))
    return struct(*fields)


def descending_time_key(timestamp: str) -> Column:
    """Return a key that sorts timestamps descending. In a sort key, nulls rank as newest."""
    return time_literal(EPOCH) - col(timestamp)
