"""Queries over the log of report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.jobs.run_requests import RunReports
from lessontally.operators.report import format_report_date
from lessontally.operators.runs import (
    outdated_runs,
    schedule_gaps,
    surviving_uploads,
    with_windows,
)
from lessontally.plans import shared_sql as sql
from lessontally.scratch import new_temp_path
from lessontally.sources.tables import TableFolder


def resolve_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's date bounds and derive its reporting window and file name."""
    run_windows = with_windows(TableFolder(spark, data_dir).read("report_runs"))
    return run_windows.select(
        "run_id", "outcome", "window_start", "window_end", "file_name"
    )


RESOLVE_RUN_WINDOWS_SQL = f"""
    SELECT run_id, outcome, window_start, window_end, file_name FROM {sql.RUN_WINDOWS}
"""


def requested_reports(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build a report for each valid run in the log, using that run's roster and date range."""
    tables = TableFolder(spark, data_dir)
    job = RunReports(spark, work_dir or new_temp_path(spark, "run-reports"))
    job.answer(
        tables.read("report_runs"),
        tables.read("report_rosters"),
        tables.learners(),
        tables.completions(),
    )
    return format_report_date(job.reports.read())


REQUESTED_REPORTS_SQL = f"""
    SELECT run_id, user_name, count(*) AS lessons_completed, completion_date::VARCHAR AS report_day
    FROM {sql.RUN_WINDOWS} JOIN {sql.ROSTER_ACTIVITY} USING (subscription_id)
    WHERE completion_date BETWEEN window_start AND window_end
    GROUP BY ALL
"""


def published_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published object key with the last run that uploaded to it."""
    tables = TableFolder(spark, data_dir)
    return surviving_uploads(
        tables.read("report_runs"), tables.read("report_subscriptions")
    )


PUBLISHED_OBJECTS_SQL = f"""
    SELECT bucket_name,
           rtrim(coalesce(nullif(key_prefix, ''), 'reports'), '/')
               || '/' || started_at::DATE || '/' || file_name AS object_key,
           count(*) AS uploads, count(DISTINCT subscription_id) AS subscriptions,
           last(run_id ORDER BY started_at, run_id) AS last_run_id
    FROM {sql.RUN_WINDOWS} JOIN report_subscriptions USING (subscription_id)
    WHERE is_valid AND bucket_name <> ''
    GROUP BY ALL
"""


def missed_schedule_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each subscription's scheduled runs as date ranges to backfill."""
    return schedule_gaps(TableFolder(spark, data_dir).read("report_runs"))


MISSED_SCHEDULE_DAYS_SQL = """
    WITH covered AS (
        SELECT subscription_id, interval_start::DATE AS day FROM report_runs WHERE run_kind = 'scheduled'
    ), due AS (
        SELECT subscription_id,
               unnest(generate_series(min(day), (SELECT max(day) FROM covered), INTERVAL 1 DAY))::DATE AS day
        FROM covered GROUP BY subscription_id
    ), missed AS (
        SELECT *, day - (row_number() OVER (PARTITION BY subscription_id ORDER BY day))::INT AS gap
        FROM (FROM due EXCEPT FROM covered)
    )
    SELECT subscription_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missed_days
    FROM missed GROUP BY subscription_id, gap
"""


def runs_to_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered reports made stale by late-arriving completions, with the date ranges to rerun."""
    tables = TableFolder(spark, data_dir)
    runs = tables.read("report_runs")
    rosters = tables.read("report_rosters")
    return outdated_runs(
        runs, rosters, tables.learners(), tables.read("completion_feed")
    )


RUNS_TO_REPEAT_SQL = f"""
    WITH arrivals AS (
        SELECT subscription_id, user_id, lesson_id, completion_date, min(received_at) AS received_at
        FROM {sql.VALID_FEED} JOIN {sql.ACTIVE} USING (user_id) JOIN {sql.MEMBERS} USING (user_id)
        GROUP BY ALL
    ), last_chances AS (
        FROM arrivals JOIN {sql.RUN_WINDOWS} USING (subscription_id)
        WHERE completion_date BETWEEN window_start AND window_end
        QUALIFY 1 = row_number() OVER (PARTITION BY subscription_id, user_id, lesson_id, completion_date
                                       ORDER BY started_at DESC, run_id DESC)
    )
    SELECT run_id, subscription_id, count(*) AS missed_completions,
           min(completion_date) AS rerun_start, max(completion_date) AS rerun_end
    FROM last_chances WHERE received_at > started_at GROUP BY ALL
"""
