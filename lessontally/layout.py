"""File names, object keys and the CSV header for published reports.

Names and keys are built as strings for a single run, or as column expressions for a table of runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessontally.date_range import DateRange

# Clients depend on this published format: column headers, file name stem and key prefix.
HEADER_COLUMNS = ("Name", "Number of lessons completed", "Date")
REPORT_NAME = "lesson_completion_report"
DEFAULT_PREFIX = "reports"

HEADER = ",".join(HEADER_COLUMNS)

_DATE_GROUP_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Captures the upload date, start date and end date from the end of an object key.
KEY_PATTERN = rf"/{_DATE_GROUP_PATTERN}/{REPORT_NAME}_{_DATE_GROUP_PATTERN}_{_DATE_GROUP_PATTERN}\.csv\z"


def file_name(window: DateRange) -> str:
    """Return the report file name for ``window``."""
    return f"{REPORT_NAME}_{window.start}_{window.end}.csv"


def file_name_column(start: Column, end: Column) -> Column:
    """Return ``file_name`` as a column expression, which is null if either date is null."""
    return F.concat(
        F.lit(f"{REPORT_NAME}_"),
        start.cast("string"),
        F.lit("_"),
        end.cast("string"),
        F.lit(".csv"),
    )


def key_prefix(prefix: str | None) -> str:
    """Return ``prefix`` without trailing slashes, or the default if it is unset or empty."""
    return (prefix or DEFAULT_PREFIX).rstrip("/")


def object_key(prefix: str | None, upload_day: date, name: str) -> str:
    """Return a published file's object key. Its directory is the upload date, not the report date."""
    return "/".join([key_prefix(prefix), upload_day.isoformat(), name])


def object_key_column(prefix: Column, upload_day: Column, name: Column) -> Column:
    """Return ``object_key`` as a column expression."""
    normalized_prefix = F.when(prefix != "", F.rtrim(prefix, F.lit("/"))).otherwise(
        DEFAULT_PREFIX
    )
    return F.concat(
        normalized_prefix, F.lit("/"), upload_day.cast("string"), F.lit("/"), name
    )
