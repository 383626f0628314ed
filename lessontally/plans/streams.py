"""Streaming jobs that run until they have processed all available data in their source tables.

Rerunning a plan with the same ``work_dir`` resumes from its checkpoint and reads only new files. With
a trigger interval ``every``, such as ``"5 minutes"``, it keeps running until it is stopped.
``files_per_batch`` splits a backlog into micro-batches, oldest file first, with a checkpoint after each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.operators.report import format_report_date
from lessontally.plans import shared_sql as sql
from lessontally.scratch import new_temp_path
from lessontally.sources.tables import TableFolder
from lessontally.streaming.closed_days import ClosedDayReport
from lessontally.streaming.ingestion import ExportIngest, FeedIngest
from lessontally.streaming.job import await_queries
from lessontally.streaming.live_reports import LiveReport, LiveUserCounts
from lessontally.streaming.requests import ReportRequestProcessor

FILES_PER_BATCH = 1000


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Build the report for every closed day in the feed, including messages up to one day late."""
    tables = TableFolder(spark, data_dir)
    job = ClosedDayReport(
        spark, work_dir or new_temp_path(spark, "closed-days"), tables.learners
    )
    job.catch_up(tables.stream("completion_feed", files_per_batch))
    if every:
        await_queries(job.follow(tables.stream("completion_feed"), every))
    return format_report_date(job.report.read())


STREAM_DAILY_REPORT_SQL = f"""
    WITH accepted AS (
        FROM {sql.VALID_FEED} WHERE received_at::DATE - completion_date BETWEEN 0 AND 1
    )
    {sql.report("completion_date + 3 <= (SELECT max(completion_date) FROM accepted)", "accepted")}
"""


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert daily counts per active user from the feed, with no cutoff for late messages."""
    tables = TableFolder(spark, data_dir)
    job = LiveUserCounts(
        spark, work_dir or new_temp_path(spark, "live-counts"), tables.learners
    )
    await_queries(job.start(tables.stream("completion_feed", files_per_batch), every))
    return job.counts.read()


STREAM_REPORT_UPSERT_SQL = f"""
    SELECT user_id, user_name, completion_date, count(DISTINCT lesson_id) AS lessons,
           max(received_at) AS last_received_at
    FROM {sql.VALID_FEED} JOIN {sql.ACTIVE} USING (user_id)
    GROUP BY ALL
"""


def stream_report_with_user_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the report from the feed and the user change stream, restating historical rows."""
    tables = TableFolder(spark, data_dir)
    job = LiveReport(
        spark, work_dir or new_temp_path(spark, "live-report"), tables.learners
    )
    feed = tables.stream("completion_feed", files_per_batch)
    await_queries(
        job.start(feed, tables.stream("learner_changes", files_per_batch), every)
    )
    return format_report_date(job.report.read().drop("batch_id"))


STREAM_REPORT_WITH_USER_CHANGES_SQL = sql.report(
    "lower(active_status) = 'active' AND user_name IS NOT NULL",
    sql.VALID_FEED,
    sql.CURRENT_LEARNERS,
)


def stream_dedup_completions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the feed into a deduplicated completions table, accepting messages up to a week late."""
    job = FeedIngest(spark, work_dir or new_temp_path(spark, "feed-ingest"))
    await_queries(
        job.start(
            TableFolder(spark, data_dir).stream("completion_feed", files_per_batch),
            every,
        )
    )
    return job.completions.read()


STREAM_DEDUP_COMPLETIONS_SQL = f"""
    SELECT max(completion_id) AS completion_id, user_id, lesson_id, completion_date,
           min(received_at) AS first_received_at
    FROM {sql.VALID_FEED}
    WHERE completion_id IS NOT NULL AND received_at::DATE - completion_date BETWEEN 0 AND 7
    GROUP BY ALL
"""


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest export lines incrementally and return the ledger of per-file ingestion statistics."""
    job = ExportIngest(spark, work_dir or new_temp_path(spark, "export-ingest"))
    await_queries(
        job.start(
            TableFolder(spark, data_dir).stream("completion_export", files_per_batch),
            every,
        )
    )
    return job.ledger()


STREAM_EXPORT_INGEST_SQL = f"""
    SELECT file_name, count(*) FILTER (fault IN ('blank', 'header')) AS skipped,
           count(*) FILTER (fault IS NULL) AS accepted, count(*) - skipped - accepted AS rejected,
           min(completion_date) FILTER (fault IS NULL) AS first_date,
           max(completion_date) FILTER (fault IS NULL) AS last_date
    FROM {sql.EXPORT_LINES} GROUP BY file_name
"""


def stream_run_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Process each manual run request once as it appears in the run log, and return the outcomes."""
    tables = TableFolder(spark, data_dir)
    job = ReportRequestProcessor(work_dir or new_temp_path(spark, "requests"), tables)
    await_queries(job.start(tables.stream("report_runs", files_per_batch), every))
    return job.outcomes.read().select("run_id", "status", "report_rows", "lessons")


STREAM_RUN_REQUESTS_SQL = f"""
    SELECT run_id, if(is_valid, 'done', 'rejected') AS status,
           if(is_valid, count(DISTINCT (user_name, completion_date)) FILTER (lesson_id IS NOT NULL), NULL)
               AS report_rows,
           if(is_valid, count(lesson_id), NULL) AS lessons
    FROM {sql.RUN_WINDOWS} runs LEFT JOIN {sql.ROSTER_ACTIVITY} activity
        ON runs.subscription_id = activity.subscription_id
       AND completion_date BETWEEN window_start AND window_end
    WHERE run_kind = 'manual'
    GROUP BY run_id, is_valid
"""
