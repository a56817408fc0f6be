"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows without using a Python worker."""
    fields = StructType.fromDDL(schema)
    records = lit(json.dumps([dict(zip(fields.names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records, ArrayType(fields)))
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``pack_rows`` and append ``result_cols``, replacing input columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Arrays computed from a batch are about 20 times the size of its text. Spark reads the setting
    at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty, size-limited Arrow batch.

    ``func`` returns named columns of equal length, which may differ from the batch's length.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(func(batch), result_schema)

    return df.mapInArrow(map_partition, schema)
