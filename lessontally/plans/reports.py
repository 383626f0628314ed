"""The lesson report and its variants, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, DateLike
from lessontally.operators import report, rosters
from lessontally.operators.learners import activity_while_active, status_periods
from lessontally.plans import shared_sql as sql
from lessontally.sources.tables import TableFolder


def report_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-01-01",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Return the lesson report with client-facing headers and sort order, without writing a file."""
    tables = TableFolder(spark, data_dir)
    completions = tables.completions(DateRange(start, end))
    return report.format_client_report(
        report.lesson_report(tables.learners(), completions)
    )


REPORT_RANGE_SQL = f"""
    SELECT user_name AS "Name", lessons_completed AS "Number of lessons completed", report_day AS "Date"
    FROM ({sql.report("completion_date BETWEEN '2024-01-01' AND '2024-03-31'")})
    ORDER BY report_day, user_name
"""


def daily_counts_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per user name and date, in report order, without status filtering or deduplication."""
    tables = TableFolder(spark, data_dir)
    counts = report.build_unfiltered_report(tables.learners(), tables.completions())
    return report.format_report_date(report.sort_report(counts))


DAILY_COUNTS_UNFILTERED_SQL = """
    SELECT user_name, count(*) AS lessons_completed, completion_date::VARCHAR AS report_day
    FROM lesson_completions JOIN learners USING (user_id)
    GROUP BY user_name, completion_date
    ORDER BY completion_date, user_name
"""


def report_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-01-15",
    end: DateLike = "2024-03-10",
) -> DataFrame:
    """Build the report by user ID and date so that users with the same name are counted separately."""
    tables = TableFolder(spark, data_dir)
    completions = tables.completions(DateRange(start, end))
    return report.format_report_date(
        report.build_user_report(tables.learners(), completions)
    )


REPORT_PER_USER_SQL = f"""
    SELECT user_id, user_name, count(DISTINCT lesson_id) AS lessons_completed,
           completion_date::VARCHAR AS report_day
    FROM lesson_completions JOIN {sql.ACTIVE} USING (user_id)
    WHERE completion_date BETWEEN '2024-01-15' AND '2024-03-10'
    GROUP BY ALL
"""


def dense_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-02-26",
    end: DateLike = "2024-03-10",
) -> DataFrame:
    """Return lesson counts for every active user and date, zero-filling days with no activity."""
    tables = TableFolder(spark, data_dir)
    return report.build_dense_report(
        tables.learners(), tables.completions(), DateRange(start, end)
    )


DENSE_DAILY_REPORT_SQL = f"""
    WITH grid AS (
        SELECT *, DATE '2024-02-26' + unnest(range(14))::INT AS completion_date FROM {sql.ACTIVE}
    )
    SELECT user_id, user_name, completion_date AS report_date, count(DISTINCT lesson_id) AS lessons
    FROM grid LEFT JOIN lesson_completions USING (user_id, completion_date)
    GROUP BY ALL
"""


def learner_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's active, inactive and deleted periods from the change log."""
    return status_periods(TableFolder(spark, data_dir).read("learner_changes"))


LEARNER_STATUS_PERIODS_SQL = """
    WITH instants AS (
        SELECT user_id, changed_at,
               CASE WHEN change_kind = 'delete' THEN 'deleted'
                    WHEN lower(active_status) = 'active' THEN 'active' ELSE 'inactive' END AS state
        FROM learner_changes
        QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
    ), starts AS (
        SELECT * FROM instants
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY changed_at)
    )
    SELECT user_id, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to, state
    FROM starts
"""


def report_as_of_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lessons for users active as of the end of each day, regardless of current status."""
    tables = TableFolder(spark, data_dir)
    return activity_while_active(
        tables.learners(), tables.read("learner_changes"), tables.completions()
    )


REPORT_AS_OF_STATUS_SQL = """
    WITH days AS (
        SELECT user_id, completion_date, count(DISTINCT lesson_id) AS lessons
        FROM lesson_completions GROUP BY ALL
    ), logged AS (
        SELECT user_id, completion_date, lessons,
               list(active_status ORDER BY changed_at, change_id)
                   FILTER (changed_at < completion_date + 1) AS earlier,
               list(previous_status ORDER BY changed_at, change_id)
                   FILTER (change_id IS NOT NULL) AS previous
        FROM days LEFT JOIN learner_changes USING (user_id) GROUP BY ALL
    )
    SELECT user_id, completion_date, lessons,
           coalesce(lower(active_status) = 'active', false) AS active_now
    FROM logged LEFT JOIN learners USING (user_id)
    WHERE 'active' = lower(CASE WHEN len(earlier) > 0 THEN earlier[-1]
                                WHEN len(previous) > 0 THEN previous[1] ELSE active_status END)
"""


def report_period_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-01-01",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Count each subscription's completions, learners and lessons by week, month and quarter."""
    tables = TableFolder(spark, data_dir)
    completions = tables.completions(DateRange(start, end))
    return rosters.period_totals(
        tables.read("report_rosters"), tables.learners(), completions
    )


REPORT_PERIOD_TOTALS_SQL = f"""
    SELECT subscription_id, grain, date_trunc(grain, completion_date)::DATE AS period_start,
           count(*) AS completions, count(DISTINCT user_id) AS users,
           count(DISTINCT lesson_id) AS distinct_lessons
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM {sql.ROSTER_ACTIVITY})
    WHERE completion_date BETWEEN '2024-01-01' AND '2024-03-31'
    GROUP BY ALL
"""


def roster_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-03-01",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Return the top three users on each roster by completion count, including ties."""
    tables = TableFolder(spark, data_dir)
    completions = tables.completions(DateRange(start, end))
    return rosters.leaderboard(
        tables.read("report_rosters"), tables.learners(), completions
    )


ROSTER_LEADERBOARD_SQL = f"""
    WITH scores AS (
        SELECT subscription_id, user_id, user_name, count(*) AS completions FROM {sql.ROSTER_ACTIVITY}
        WHERE completion_date BETWEEN '2024-03-01' AND '2024-03-31' GROUP BY ALL
    )
    SELECT *, (rank() OVER (PARTITION BY subscription_id ORDER BY completions DESC))::INT AS place,
           completions / sum(completions) OVER (PARTITION BY subscription_id) AS roster_share
    FROM scores QUALIFY place <= 3
"""
