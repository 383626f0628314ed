"""Row-level extracts of the two source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, DateLike
from lessontally.operators.completions import (
    latest_records,
    filter_by_users,
    join_learners,
)
from lessontally.operators.learners import active_learners
from lessontally.operators.rosters import member_completions
from lessontally.plans import shared_sql as sql
from lessontally.sources.tables import TableFolder


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and names of the active users counted in reports."""
    return active_learners(TableFolder(spark, data_dir).learners())


ACTIVE_USERS_SQL = f"SELECT * FROM {sql.ACTIVE}"


def active_completions_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-02-10",
    end: DateLike = date(2024, 3, 10),
) -> DataFrame:
    """Return active users' completions in a date range, including duplicates, for auditing a report."""
    tables = TableFolder(spark, data_dir)
    return filter_by_users(
        tables.completions(DateRange(start, end)), active_learners(tables.learners())
    )


ACTIVE_COMPLETIONS_IN_RANGE_SQL = f"""
    SELECT * FROM lesson_completions SEMI JOIN {sql.ACTIVE} USING (user_id)
    WHERE completion_date BETWEEN '2024-02-10' AND '2024-03-10'
"""


def roster_completions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-03-01",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Return completions for the users on each subscription's roster, regardless of status."""
    tables = TableFolder(spark, data_dir)
    return member_completions(
        tables.read("report_rosters"), tables.completions(DateRange(start, end))
    )


ROSTER_COMPLETIONS_SQL = f"""
    SELECT subscription_id, completion_id, user_id, lesson_id, completion_date
    FROM lesson_completions JOIN {sql.MEMBERS} USING (user_id)
    WHERE completion_date BETWEEN '2024-03-01' AND '2024-03-31'
"""


def dedup_latest_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate completions, keeping the latest record per user, lesson and date."""
    return latest_records(TableFolder(spark, data_dir).completions())


DEDUP_LATEST_COMPLETION_SQL = """
    SELECT * FROM lesson_completions
    QUALIFY completion_id = max(completion_id) OVER (PARTITION BY user_id, lesson_id, completion_date)
"""


def completions_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join completions to learners to add each user's name and status."""
    tables = TableFolder(spark, data_dir)
    return join_learners(tables.completions(), tables.learners())


COMPLETIONS_WITH_NAMES_SQL = (
    "SELECT * FROM lesson_completions JOIN learners USING (user_id)"
)
