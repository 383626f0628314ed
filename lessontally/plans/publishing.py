"""Report runs that write CSV files. Each plan reads its output back and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally import layout
from lessontally.date_range import DateRange, DateLike
from lessontally.jobs.report_run import Destination, MailSettings, run_report
from lessontally.operators.report import lesson_report, format_report_date
from lessontally.plans import shared_sql as sql
from lessontally.scratch import new_temp_path
from lessontally.session import limit_partition_size
from lessontally.sinks.report_csv import write_report_file, write_report_folder
from lessontally.sources.csv_records import read_records
from lessontally.sources.report_files import (
    ReportArchive,
    read_numbered_report,
    read_report,
)
from lessontally.sources.tables import TableFolder

# Placeholder addresses. ``run_report`` and the ``report`` command take real ones.
EXAMPLE_MAIL = MailSettings(
    senders="reports@example.com", recipients="training@example.com"
)


def daily_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: DateLike = "2024-03-15",
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the nightly report for the previous day and return its rows with the object key."""
    destination = _build_destination(spark, work_dir)
    run = run_report(
        TableFolder(spark, data_dir), destination, EXAMPLE_MAIL, run_day=run_day
    )
    report = format_report_date(read_report(spark, run.published_path))
    return report.withColumn("object_key", F.lit(run.object_key))


DAILY_REPORT_JOB_SQL = f"""
    SELECT *, 'reports/2024-03-15/lesson_completion_report_2024-03-14_2024-03-14.csv' AS object_key
    FROM ({sql.report("completion_date = '2024-03-14'")})
"""


def range_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: DateLike = "2024-04-01",
    start: DateLike = "2024-01-15",
    end: DateLike = "2024-03-10",
    work_dir: str | None = None,
) -> DataFrame:
    """Publish an on-demand report for a date range as a single file and return its rows."""
    source = TableFolder(spark, data_dir)
    destination = _build_destination(spark, work_dir)
    run = run_report(
        source,
        destination,
        EXAMPLE_MAIL,
        run_day=run_day,
        start_date=start,
        end_date=end,
    )
    return format_report_date(read_report(spark, run.published_path))


RANGE_REPORT_JOB_SQL = sql.report(
    "completion_date BETWEEN '2024-01-15' AND '2024-03-10'"
)


def empty_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: DateLike = "2024-04-01",
    start: DateLike = "2022-05-01",
    end: DateLike = "2022-05-31",
) -> DataFrame:
    """Publish a report for a date range with no activity and return its object key, header and row count."""
    source = TableFolder(spark, data_dir)
    destination = _build_destination(spark)
    run_report(
        source,
        destination,
        EXAMPLE_MAIL,
        run_day=run_day,
        start_date=start,
        end_date=end,
    )
    files = ReportArchive(spark, destination.storage_root).inventory()
    return files.select("object_key", "header", F.col("report_rows").alias("data_rows"))


EMPTY_REPORT_JOB_SQL = f"""
    SELECT 'reports/2024-04-01/lesson_completion_report_2022-05-01_2022-05-31.csv' AS object_key,
           {sql.CSV_HEADER} AS header, count(*) AS data_rows
    FROM ({sql.report("completion_date BETWEEN '2022-05-01' AND '2022-05-31'")})
"""


def report_csv_file(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-03-01",
    end: DateLike = "2024-03-31",
    work_dir: str | None = None,
) -> DataFrame:
    """Write the report to a single named CSV file and return its raw records, numbered from the header."""
    tables = TableFolder(spark, data_dir)
    date_range = DateRange(start, end)
    path = f"{work_dir or new_temp_path(spark, 'report-file')}/{layout.file_name(date_range)}"
    write_report_file(
        lesson_report(tables.learners(), tables.completions(date_range)), path
    )
    return read_records(spark, path).select("record_no", "record")


REPORT_CSV_FILE_SQL = f"""
    SELECT 0::BIGINT AS record_no, {sql.CSV_HEADER} AS record
    UNION ALL
    SELECT row_number() OVER (ORDER BY report_day, user_name),
           {sql.CSV_NAME} || ',' || lessons_completed || ',' || report_day
    FROM ({sql.report("completion_date BETWEEN '2024-03-01' AND '2024-03-31'")})
"""


def report_csv_folder(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the full-history report as CSV part files and return each row with its position and file."""
    tables = TableFolder(spark, data_dir)
    completions = tables.completions()
    with limit_partition_size(completions):
        report = lesson_report(tables.learners(), completions)
        report_dir = write_report_folder(
            report, work_dir or new_temp_path(spark, "export")
        )
    return format_report_date(read_numbered_report(spark, report_dir))


def _build_destination(spark: SparkSession, work_dir: str | None = None) -> Destination:
    root = work_dir or new_temp_path(spark, "report-run")
    return Destination(work_dir=root, storage_root=f"{root}/storage")
