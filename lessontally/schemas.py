"""Schemas for the input tables and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
UTC_TIME = TimestampNTZType()


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


# Natural key: records with the same values in these columns describe the same completion.
COMPLETION_KEY = ("user_id", "lesson_id", "completion_date")

MAX_NAME_LENGTH = 255
MAX_STATUS_LENGTH = 10

LEARNERS_SCHEMA = columns(user_id=LONG, user_name=TEXT, active_status=TEXT)

COMPLETIONS_SCHEMA = columns(
    completion_id=LONG, user_id=LONG, lesson_id=LONG, completion_date=DATE
)

COMPLETION_FEED_SCHEMA = columns(
    *columns(message_id=LONG, received_at=UTC_TIME), *COMPLETIONS_SCHEMA
)

COMPLETION_EXPORT_SCHEMA = columns(line_id=LONG, file_name=TEXT, raw_line=TEXT)

LEARNER_EXPORT_SCHEMA = columns(
    line_id=LONG, user_id=TEXT, user_name=TEXT, active_status=TEXT
)

LEARNER_CHANGES_SCHEMA = columns(
    change_id=LONG,
    changed_at=UTC_TIME,
    user_id=LONG,
    change_kind=TEXT,
    user_name=TEXT,
    active_status=TEXT,
    previous_status=TEXT,
)

SUBSCRIPTIONS_SCHEMA = columns(
    subscription_id=LONG,
    senders=TEXT,
    recipients=TEXT,
    fallback_sender=TEXT,
    fallback_recipients=TEXT,
    mail_subject=TEXT,
    bucket_name=TEXT,
    key_prefix=TEXT,
)

ROSTERS_SCHEMA = columns(subscription_id=LONG, user_id=LONG)

RUNS_SCHEMA = columns(
    run_id=LONG,
    subscription_id=LONG,
    run_kind=TEXT,
    interval_start=UTC_TIME,
    started_at=UTC_TIME,
    start_date=TEXT,
    end_date=TEXT,
)

REPORT_SCHEMA = columns(user_name=TEXT, lessons_completed=LONG, completion_date=DATE)

INPUT_TABLE_SCHEMAS = {
    "learners": LEARNERS_SCHEMA,
    "lesson_completions": COMPLETIONS_SCHEMA,
    "completion_feed": COMPLETION_FEED_SCHEMA,
    "completion_export": COMPLETION_EXPORT_SCHEMA,
    "learner_export": LEARNER_EXPORT_SCHEMA,
    "learner_changes": LEARNER_CHANGES_SCHEMA,
    "report_subscriptions": SUBSCRIPTIONS_SCHEMA,
    "report_rosters": ROSTERS_SCHEMA,
    "report_runs": RUNS_SCHEMA,
}
