"""Plans that load raw exports into typed tables and build the report from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.jobs.export_loads import ExportLoader
from lessontally.operators.constraints import (
    COMPLETION_CONSTRAINTS,
    LEARNER_CONSTRAINTS,
    count_violations,
)
from lessontally.operators.report import format_report_date
from lessontally.plans import shared_sql as sql
from lessontally.scratch import new_temp_path
from lessontally.sources.report_files import read_report
from lessontally.sources.tables import TableFolder


def load_completion_export(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the completion export into a typed table and return each line's load outcome."""
    loader = ExportLoader(spark, work_dir or new_temp_path(spark, "exports"))
    return loader.load_completions(
        TableFolder(spark, data_dir).read("completion_export")
    )


LOAD_COMPLETION_EXPORT_SQL = f"""
    SELECT line_id,
           if(line_id = max(line_id) OVER (PARTITION BY completion_id), 'loaded', 'superseded') AS outcome,
           completion_id, user_id, lesson_id, completion_date
    FROM {sql.EXPORT_LINES} WHERE fault IS NULL
    UNION ALL BY NAME
    SELECT line_id, fault AS outcome FROM {sql.EXPORT_LINES} WHERE fault IS NOT NULL
"""


def load_learner_export(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the learner export into a typed table and return each row's load outcome."""
    loader = ExportLoader(spark, work_dir or new_temp_path(spark, "exports"))
    return loader.load_learners(TableFolder(spark, data_dir).read("learner_export"))


LOAD_LEARNER_EXPORT_SQL = f"""
    WITH checked AS (
        SELECT line_id, {sql.parse_strict_id("user_id")} AS id, user_name, active_status,
               CASE WHEN id IS NULL THEN 'bad_id'
                    WHEN user_name IS NULL OR active_status IS NULL THEN 'missing_value'
                    WHEN length(user_name) > 255 OR length(active_status) > 10 THEN 'too_long'
               END AS fault
        FROM learner_export
    )
    SELECT line_id, if(line_id = max(line_id) OVER (PARTITION BY id), 'loaded', 'superseded') AS outcome,
           id AS user_id, user_name, active_status
    FROM checked WHERE fault IS NULL
    UNION ALL BY NAME
    SELECT line_id, fault AS outcome FROM checked WHERE fault IS NOT NULL
"""


def report_from_exports(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build the report from file exports as a fallback when the databases are unavailable."""
    tables = TableFolder(spark, data_dir)
    loader = ExportLoader(spark, work_dir or new_temp_path(spark, "exports"))
    report_dir = loader.write_report(
        tables.read("learner_export"), tables.read("completion_export")
    )
    return format_report_date(read_report(spark, report_dir))


REPORT_FROM_EXPORTS_SQL = sql.report(
    "lower(active_status) = 'active'",
    source=f"(FROM ({LOAD_COMPLETION_EXPORT_SQL}) WHERE outcome = 'loaded')",
    users=f"(FROM ({LOAD_LEARNER_EXPORT_SQL}) WHERE outcome = 'loaded')",
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each source table constraint in the learner export and completion feed."""
    tables = TableFolder(spark, data_dir)
    learner_violations = count_violations(
        tables.read("learner_export"), "learner_export", LEARNER_CONSTRAINTS
    )
    feed_violations = count_violations(
        tables.read("completion_feed"), "completion_feed", COMPLETION_CONSTRAINTS
    )
    return learner_violations.unionByName(feed_violations)


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           {violations_expr} AS violations, count(*) AS rows_checked
    FROM (SELECT {column} AS value FROM {table})
    """
    for table, columns, rule, violations_expr in [
        (
            "learner_export",
            "user_id user_name active_status",
            "not_null",
            "count(*) - count(value)",
        ),
        ("learner_export", "user_id", "unique", "count(value) - count(DISTINCT value)"),
        (
            "learner_export",
            "user_name",
            "max_length",
            "count(*) FILTER (length(value) > 255)",
        ),
        (
            "learner_export",
            "active_status",
            "max_length",
            "count(*) FILTER (length(value) > 10)",
        ),
        (
            "completion_feed",
            "completion_id user_id",
            "not_null",
            "count(*) - count(value)",
        ),
        (
            "completion_feed",
            "lesson_id completion_date",
            "not_null",
            "count(*) - count(value)",
        ),
        (
            "completion_feed",
            "completion_id",
            "unique",
            "count(value) - count(DISTINCT value)",
        ),
    ]
    for column in columns.split()
)
