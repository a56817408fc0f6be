"""Declared schemas for all input tables. Timestamps are TIMESTAMP_NTZ values in UTC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, convert_timezone, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from leadtrail.errors import MissingColumnsError

TEXT = StringType()
COUNT = LongType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "ads": _build_schema(
        ad_id=TEXT,
        ad_name=TEXT,
        ad_group_id=TEXT,
        ad_group_name=TEXT,
        raw_payload=TEXT,
        campaign_name=TEXT,
        platform=TEXT,
        date=DateType(),
        cost=DecimalType(18, 2),
        impressions=COUNT,
        inline_link_clicks=COUNT,
        outbound_clicks=COUNT,
        loaded_at=TIME,
    ),
    "signups": _build_schema(
        email=TEXT,
        phone=TEXT,
        utm_source=TEXT,
        utm_medium=TEXT,
        date_joined=TIME,
        course_slug=TEXT,
        marketing_slug=TEXT,
        loaded_at=TIME,
    ),
    "inbound": _build_schema(
        email=TEXT,
        phone_number=TEXT,
        utm_source=TEXT,
        utm_medium=TEXT,
        form_created_at=TIME,
        from_source=TEXT,
        expertise=TEXT,
        years_of_work_experience=TEXT,
        loaded_at=TIME,
    ),
    "applications": _build_schema(
        email=TEXT,
        phone=TEXT,
        utm_source=TEXT,
        utm_medium=TEXT,
        course_user_apply_form_mapping_created_at=TIME,
        source_last_updated_at=TIME,
        coursestructure_slug=TEXT,
        area_of_expertise=TEXT,
        years_of_work_experience=TEXT,
        best_describes_your_current_role=TEXT,
        loaded_at=TIME,
    ),
    "crm": _build_schema(
        prospect_id=TEXT,
        prospect_email=TEXT,
        mx_alternate_email_id=TEXT,
        phone=TEXT,
        modified_on=TIME,
        event=TEXT,
        prospect_stage=TEXT,
        current_stage=TEXT,
        lead_owner=TEXT,
        mx_course_enrolled=TEXT,
        mx_enrolled_on_date=TIME,
        lead_created_on=TIME,
        loaded_at=TIME,
    ),
    "roster": _build_schema(
        lead_owner=TEXT,
        effective_from=TIME,
        effective_to=TIME,
        user_role=TEXT,
        course=TEXT,
    ),
    "aliases": _build_schema(utm_medium_variant=TEXT, correct_ad_name=TEXT),
    "report_control": _build_schema(
        request_id=COUNT, month=TEXT, year=TEXT, start_day=TEXT, end_day=TEXT
    ),
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types.

    Raises on missing columns. Just passing a schema to the reader would fill them with nulls,
    and the report would then publish zeros.
    """
    expected_schema = SCHEMAS[table]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    require_columns(actual_types, table, origin=table)
    if list(df.schema) == list(expected_schema):
        return df
    return df.select(
        *(
            _cast_to_declared_type(field, actual_types[field.name])
            for field in expected_schema
        )
    )


def require_columns(columns: Iterable[str], table: str, origin: str) -> None:
    """Raise unless the ``columns`` found in ``origin`` include every column of ``table``."""
    actual_columns = {name.lower() for name in columns}
    missing = [name for name in SCHEMAS[table].names if name not in actual_columns]
    if missing:
        raise MissingColumnsError(f"{origin} lacks the columns {', '.join(missing)}")


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column:
    value = col(field.name)
    if isinstance(actual_type, TimestampType):
        value = convert_timezone(None, lit("UTC"), value)
    return value.cast(field.dataType).alias(field.name)
