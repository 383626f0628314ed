"""Build the lesson report: completed lesson counts by user name and day.

A report is a DataFrame with the columns of ``schemas.REPORT_SCHEMA``. Names are matched exactly, and
users with the same name are aggregated into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally import layout
from lessontally.date_range import DateRange
from lessontally.operators.completions import user_days
from lessontally.operators.learners import active_learners
from lessontally.schemas import REPORT_SCHEMA


def lesson_report(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Build the report for active users, counting each lesson once per user and day."""
    return sum_lessons_by_name(user_days(completions), active_learners(learners))


def build_unfiltered_report(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Build the report for all known users, without deduplication or status filtering."""
    daily_counts = completions.groupBy("user_id", "completion_date").agg(
        F.count("*").alias("lessons")
    )
    return sum_lessons_by_name(daily_counts, learners)


def sum_lessons_by_name(
    daily_counts: DataFrame, users: DataFrame, *group_columns: str
) -> DataFrame:
    """Join ``daily_counts`` to ``users`` and sum ``lessons`` by ``group_columns``, user name and date."""
    return (
        daily_counts.join(users, "user_id")
        .groupBy(*group_columns, "user_name", "completion_date")
        .agg(F.sum("lessons").alias("lessons_completed"))
        .select(*group_columns, *REPORT_SCHEMA.names)
    )


def build_user_report(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Build the report per ``user_id``, so that users with the same name get separate rows."""
    return (
        user_days(completions)
        .join(active_learners(learners), "user_id")
        .withColumnRenamed("lessons", "lessons_completed")
        .select("user_id", *REPORT_SCHEMA.names)
    )


def build_dense_report(
    learners: DataFrame, completions: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return ``lessons`` for every active user and day in ``date_range``, filling missing days with 0.

    Dates are exploded after the join, so the zero-filled rows are never shuffled.
    """
    activity = (
        user_days(completions.filter(date_range.covers()))
        .groupBy("user_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("completion_date", "lessons"))
            ).alias("by_day")
        )
    )
    lesson_count = F.coalesce(F.try_element_at("by_day", "report_date"), F.lit(0))
    return (
        active_learners(learners)
        .join(activity, "user_id", "left")
        .withColumn("report_date", F.explode(date_range.as_array()))
        .select("user_id", "user_name", "report_date", lesson_count.alias("lessons"))
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by date, then by name in code point order."""
    return report.orderBy("completion_date", "user_name")


def format_report_date(report: DataFrame) -> DataFrame:
    """Cast ``completion_date`` to an ISO date string and rename it to ``report_day``."""
    formatted = report.withColumn(
        "completion_date", F.col("completion_date").cast("string")
    )
    return formatted.withColumnRenamed("completion_date", "report_day")


def format_client_report(report: DataFrame) -> DataFrame:
    """Format the report for clients: sorted rows, the published column headers and dates as strings."""
    return format_report_date(sort_report(report).select(*REPORT_SCHEMA.names)).toDF(
        *layout.HEADER_COLUMNS
    )
