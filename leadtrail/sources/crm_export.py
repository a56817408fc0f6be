"""Ingestion of CSV exports of the CRM log, with a quarantine for invalid records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from leadtrail.functions.numbers import null_to_zero
from leadtrail.sources.schemas import SCHEMAS, TEXT, TIME
from leadtrail.storage.sheets import CSV_DIALECT
from leadtrail.storage.versions import VersionedFolder

CRM_SCHEMA = SCHEMAS["crm"]
CRM_TIME_COLUMNS = [field.name for field in CRM_SCHEMA if field.dataType == TIME]
LOADED = "loaded"
# About 20 MB of text, well below Spark's input partition size.
RECORDS_PER_FILE = 100_000


def write_crm_export(
    records: DataFrame, export_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``records`` as CSV files, each with a header and at most ``records_per_file`` rows.

    The files are not splittable, so each must be read in full by a single task.
    """
    writer = records.write.options(**CSV_DIALECT, maxRecordsPerFile=records_per_file)
    writer.csv(export_dir, header=True)


def load_crm_export(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Load an export into a typed table partitioned by ``outcome``, and return that table.

    The ``loaded`` partition holds valid records and the others form the quarantine. All are
    written in a single pass over the CSV files and replace the previous load together.
    """
    records = read_crm_export(spark, export_dir)
    with VersionedFolder(spark, output_dir).new_version("export") as version_dir:
        records.write.partitionBy("outcome").parquet(version_dir)
    return spark.read.schema(records.schema).parquet(version_dir)


def read_crm_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export, cast it to the CRM schema and add each record's validation ``outcome``.

    Unquoted empty fields are null; quoted ones are empty strings. Rejected records keep their
    original values in ``raw_record``. A header mismatch fails the load.
    Quoted fields may contain newlines, so each file is read by one task. Split exports into
    multiple files, as ``write_crm_export`` does.
    """
    raw_schema = StructType(
        [StructField(name, TEXT) for name in [*CRM_SCHEMA.names, "_broken"]]
    )
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        export_dir,
        raw_schema,
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="_broken",
        # Use a random sentinel, since the default would convert empty strings to null.
        nullValue=uuid.uuid4().hex,
    )
    parse_failed = {
        name: isnotnull(name) & _parse_time(name).isNull() for name in CRM_TIME_COLUMNS
    }
    outcome = (
        when(isnotnull("_broken"), "malformed")
        .when(parse_failed["modified_on"], "bad_time")
        .when(isnull("prospect_id"), "no_prospect")
        .when(greatest(*parse_failed.values()), "malformed")
        .otherwise(LOADED)
    )
    raw_record = coalesce("_broken", to_json(struct(*CRM_SCHEMA.names)))
    return (
        raw_df.withColumn("outcome", outcome)
        .withColumn("raw_record", when(col("outcome") != LOADED, raw_record))
        .withColumns({name: _parse_time(name) for name in CRM_TIME_COLUMNS})
        .select(*CRM_SCHEMA.names, "raw_record", "outcome")
    )


def summarize_load(records: DataFrame) -> DataFrame:
    """Compute control totals by outcome and event, for reconciliation with the source system."""
    email = col("prospect_email")
    return records.groupBy("outcome", "event").agg(
        count("*").alias("records"),
        count_distinct("prospect_id").alias("prospects"),
        count_if(email.isNull()).alias("null_emails"),
        count_if(email == "").alias("empty_emails"),
        F.sum(null_to_zero(length(email))).alias("email_chars"),
    )


def _parse_time(column: str) -> Column:
    return col(column).try_cast(TIME)
