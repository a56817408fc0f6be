"""Report requests: a month, year, start day and end day entered manually in a control table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    format_string,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from leadtrail.errors import InvalidRequestError
from leadtrail.functions.text import null_to_blank
from leadtrail.operators.joins import WINDOW_KEY
from leadtrail.settings import DEFAULTS, ReportWindow, Settings
from leadtrail.sources.feeds import Feeds, Source

log = logging.getLogger(__name__)

STATUS_OK = "ok"
NUMERIC_COLUMNS = ("year", "start_day", "end_day")
# Hardcoded because calendar.month_name is locale-dependent.
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


def report_windows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each report request's validation status and, if valid, its window bounds."""
    validated = validate_requests(Feeds.open(spark, source)["report_control"])
    return validated.select("request_id", "status", *WINDOW_KEY)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``status`` (the first validation error, or ``ok``) and, if valid, the window bounds."""
    required_fields = array("month", *NUMERIC_COLUMNS)
    numeric_fields = array(*map(_strip_whitespace, NUMERIC_COLUMNS))
    year, start_day, end_day = (
        _strip_whitespace(name).try_cast("int") for name in NUMERIC_COLUMNS
    )
    month = array_position(lit(MONTH_NAMES), lower(_strip_whitespace("month"))).cast(
        "int"
    )
    with_dates = requests.withColumns(
        {
            "from_date": _try_make_date(year, month, start_day),
            "to_date": _try_make_date(year, month, end_day),
        }
    )
    status = (
        when(
            exists(required_fields, lambda value: null_to_blank(value) == ""), "missing"
        )
        .when(month == 0, "bad_month")
        .when(
            exists(numeric_fields, lambda value: ~value.rlike(r"\A[+-]?[0-9]+\z")),
            "bad_number",
        )
        .when(isnull("from_date") | isnull("to_date"), "bad_date")
        .when(col("from_date") > col("to_date"), "reversed")
        .otherwise(STATUS_OK)
    )
    return with_dates.withColumn("status", status).withColumns(
        {bound: when(col("status") == STATUS_OK, col(bound)) for bound in WINDOW_KEY}
    )


def requested_windows(requests: DataFrame) -> DataFrame:
    """Return the distinct windows of the ``requests`` that passed validation."""
    return requests.where(col("status") == STATUS_OK).select(*WINDOW_KEY).distinct()


def get_latest_window(requests: DataFrame) -> ReportWindow | None:
    """Return the latest valid request's window, logging newer rejections (one per status)."""
    latest = F.max(struct("request_id", *WINDOW_KEY)).alias("newest")
    latest_by_status = (
        requests.groupBy("status").agg(latest).select("status", "newest.*").collect()
    )
    for request in sorted(
        latest_by_status, key=lambda row: row.request_id, reverse=True
    ):
        if request.status == STATUS_OK:
            return ReportWindow(request.from_date, request.to_date)
        log.warning("request %d is refused: %s", request.request_id, request.status)
    return None


def get_request_window(requests: DataFrame, request_id: int) -> ReportWindow:
    request = requests.where(col("request_id") == request_id).first()
    if request is None:
        raise InvalidRequestError(f"there is no request {request_id}")
    if request.status != STATUS_OK:
        raise InvalidRequestError(f"request {request_id} is refused: {request.status}")
    return ReportWindow(request.from_date, request.to_date)


def _strip_whitespace(cell: str) -> Column:
    return regexp_replace(cell, r"\A\s+|\s+\z", "")


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if they do not form a valid date."""
    date_string = format_string("%04d-%02d-%02d", year, month, day)
    return when(year.between(1, 9999), date_string.try_cast("date"))
