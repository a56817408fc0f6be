"""Current enrollments, derived from the CRM activity log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from leadtrail.functions.ordering import descending_time_key
from leadtrail.functions.text import null_to_blank, phone_digits, scrub_email
from leadtrail.functions.times import month_start
from leadtrail.operators.filters import filter_date_range, filter_not_null
from leadtrail.operators.ranking import first_per_key
from leadtrail.settings import Dates, Settings

# Listed in tie-breaking order for rows with the same modification time.
ENROLLMENT_COLUMNS = ("alt_email", "phone", "product", "sale_date", "lead_created_on")


def enrollment_rows(crm: DataFrame, settings: Settings) -> DataFrame:
    """Select CRM rows that record a sale, with strictly normalized contacts."""
    return filter_not_null(crm, "prospect_id", "mx_enrolled_on_date").select(
        month_start("mx_enrolled_on_date").alias("sale_month"),
        scrub_email("prospect_email").alias("email"),
        scrub_email("mx_alternate_email_id").alias("alt_email"),
        null_to_blank(phone_digits("phone", settings.phone_length)).alias("phone"),
        col("mx_course_enrolled").alias("product"),
        to_date("mx_enrolled_on_date").alias("sale_date"),
        "lead_created_on",
        "modified_on",
        "loaded_at",
    )


def latest_per_email(enrollments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each email and sale month, regardless of product."""
    key_columns = [*by, "email", "sale_month"]
    with_email = filter_not_null(enrollments, "email")
    return first_per_key(
        with_email, key_columns, descending_time_key("modified_on"), *ENROLLMENT_COLUMNS
    )


def is_reported_product(settings: Settings) -> Column:
    return col("product").isin(*settings.products.values())


def latest_enrollments(
    enrollments: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return the current enrollments in the reported products.

    The product filter runs after deduplication, so someone who moved to another course no longer
    counts as enrolled.
    """
    return latest_per_email(enrollments, by).where(is_reported_product(settings))


def sales_in_window(
    enrollments: DataFrame, dates: Dates, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return the current enrollments whose sale date falls within ``dates``."""
    return filter_date_range(
        latest_enrollments(enrollments, settings, by), "sale_date", dates
    )


def prospect_dates(crm: DataFrame) -> DataFrame:
    """Return each prospect's earliest ``created_at`` and ``enrolled_at`` across all products."""
    return (
        filter_not_null(crm, "prospect_id")
        .groupBy("prospect_id")
        .agg(
            F.min("lead_created_on").alias("created_at"),
            F.min("mx_enrolled_on_date").alias("enrolled_at"),
        )
    )
