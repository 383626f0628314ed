"""Learner engagement and lesson usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, DateLike
from lessontally.operators import engagement
from lessontally.plans import shared_sql as sql
from lessontally.sources.tables import TableFolder


def idle_active_users(
    spark: SparkSession, data_dir: str, *, day: DateLike = "2024-03-31"
) -> DataFrame:
    """Return active users with no completions in the 28 days ending on ``day``, and their days idle."""
    tables = TableFolder(spark, data_dir)
    return engagement.idle_learners(
        tables.learners(), tables.completions(), DateRange.ending(day, 28)
    )


IDLE_ACTIVE_USERS_SQL = f"""
    SELECT user_id, user_name, max(completion_date) FILTER (completion_date <= '2024-03-31') AS last_date,
           (DATE '2024-03-31' - last_date)::INT AS idle_days
    FROM {sql.ACTIVE} LEFT JOIN lesson_completions USING (user_id)
    GROUP BY user_id, user_name
    HAVING count(*) FILTER (completion_date BETWEEN '2024-03-04' AND '2024-03-31') = 0
"""


def learner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lesson counts per active user: total, new, rolling 7-day and cumulative distinct."""
    tables = TableFolder(spark, data_dir)
    return engagement.daily_progress(tables.learners(), tables.completions())


LEARNER_PROGRESS_SQL = f"""
    WITH takes AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, lesson_id ORDER BY completion_date) AS take
        FROM {sql.DISTINCT_COMPLETIONS} SEMI JOIN {sql.ACTIVE} USING (user_id)
    )
    SELECT DISTINCT user_id, completion_date, count(*) OVER that_day AS lessons,
           count(*) FILTER (take = 1) OVER that_day AS new_lessons,
           count(*) OVER (so_far RANGE INTERVAL 6 DAYS PRECEDING) AS lessons_7_days,
           count(DISTINCT lesson_id) OVER so_far AS lessons_so_far
    FROM takes
    WINDOW that_day AS (PARTITION BY user_id, completion_date),
           so_far AS (PARTITION BY user_id ORDER BY completion_date)
"""


def learning_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2023-12-04",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Compute each active user's longest daily learning streak and current streak as of ``end``."""
    tables = TableFolder(spark, data_dir)
    date_range = DateRange(start, end)
    return engagement.streaks(
        tables.learners(), tables.completions(date_range), date_range.end
    )


LEARNING_STREAKS_SQL = f"""
    WITH days AS (
        SELECT DISTINCT user_id, completion_date AS day
        FROM lesson_completions SEMI JOIN {sql.ACTIVE} USING (user_id)
        WHERE completion_date BETWEEN '2023-12-04' AND '2024-03-31'
    ), runs AS (
        SELECT starts.user_id, starts.day AS first_day, ends.day AS last_day,
               (last_day - first_day + 1)::INT AS length
        FROM (FROM days EXCEPT SELECT user_id, day + 1 FROM days) starts
        ASOF JOIN (FROM days EXCEPT SELECT user_id, day - 1 FROM days) ends
            ON starts.user_id = ends.user_id AND starts.day <= ends.day
    )
    SELECT user_id, sum(length)::INT AS active_days, count(*)::INT AS streaks, max(length) AS longest_days,
           first(first_day ORDER BY length DESC, first_day) AS longest_start,
           max(if(last_day = '2024-03-31', length, 0)) AS current_days
    FROM runs GROUP BY user_id
"""


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2023-12-04",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week in the date range."""
    return engagement.weekly_retention(
        TableFolder(spark, data_dir).completions(DateRange(start, end))
    )


COHORT_RETENTION_SQL = """
    WITH weeks AS (
        SELECT user_id, date_trunc('week', completion_date)::DATE AS week,
               min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM lesson_completions WHERE completion_date BETWEEN '2023-12-04' AND '2024-03-31'
    ), sizes AS (
        SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(DISTINCT user_id) AS users,
           cohort_size, users / cohort_size AS retention
    FROM weeks JOIN sizes USING (cohort_week)
    GROUP BY cohort_week, week, cohort_size
"""


def lesson_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lesson's distinct users, retakes, duplicate records and peak date."""
    return engagement.lesson_statistics(TableFolder(spark, data_dir).completions())


LESSON_SUMMARY_SQL = """
    WITH annotated AS (
        SELECT *, count(DISTINCT completion_date) OVER (PARTITION BY lesson_id, user_id) AS user_dates,
               count(DISTINCT user_id) OVER (PARTITION BY lesson_id, completion_date) AS date_users
        FROM lesson_completions
    )
    SELECT lesson_id, count(DISTINCT (user_id, completion_date)) AS completions,
           count(*) - completions AS duplicate_rows, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (user_dates > 1) AS retaking_users,
           first(completion_date ORDER BY date_users DESC, completion_date) AS peak_date,
           max(date_users) AS peak_users
    FROM annotated GROUP BY lesson_id
"""
