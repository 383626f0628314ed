"""The materialized report table, refreshed and backfilled by daily partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.date_range import DateRange
from lessontally.jobs.report_run import ReportSource
from lessontally.operators.report import lesson_report
from lessontally.schemas import DATE, INT, LONG, REPORT_SCHEMA, columns
from lessontally.sinks.tables import AppendOnlyTable, PartitionedTable

FINISHED_DAYS_SCHEMA = columns(
    report_date=DATE, attempt=INT, report_rows=LONG, lessons=LONG
)


class ReportTable:
    """The day-partitioned ``report`` table under ``work_dir`` and its backfill checkpoint, ``finished_days``."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/report_table"
        self.report = PartitionedTable(spark, f"{root}/report", REPORT_SCHEMA)
        self.finished_days = AppendOnlyTable(
            spark, f"{root}/finished_days", FINISHED_DAYS_SCHEMA
        )

    def rebuild(self, report: DataFrame) -> None:
        """Overwrite the whole table with ``report`` and clear the backfill checkpoint."""
        self.finished_days.clear()
        self.report.replace(report)

    def refresh(self, source: ReportSource, window: DateRange) -> None:
        """Recompute the partitions in ``window``, clearing those that no longer have any rows."""
        report = lesson_report(
            source.learners(active_only=True), source.completions(window)
        )
        self.report.replace_partitions(report, window)

    def backfill(
        self,
        source: ReportSource,
        window: DateRange,
        *,
        days_per_step: int = 31,
        max_days: int | None = None,
    ) -> list[date]:
        """Backfill the unfinished days in ``window``, oldest first, and return the days processed.

        Progress is checkpointed after each step, so an interruption loses at most one step. ``max_days``
        limits the days per attempt, so a long backfill can span several maintenance windows.
        """
        attempt_by_day = dict(
            self.finished_days.read().select("report_date", "attempt").collect()
        )
        attempt = max(attempt_by_day.values(), default=0) + 1
        pending_days = [day for day in window if day not in attempt_by_day][:max_days]
        for offset in range(0, len(pending_days), days_per_step):
            days = pending_days[offset : offset + days_per_step]
            completions = source.completions(DateRange(days[0], days[-1]))
            completions = completions.filter(F.col("completion_date").isin(days))
            self.report.replace_partitions(
                lesson_report(source.learners(active_only=True), completions), days
            )
            self._record_finished(days, attempt)
        return pending_days

    def _record_finished(self, days: list[date], attempt: int) -> None:
        report = self.report.read_partitions(days)
        date_spine = report.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(days)).alias("completion_date")
        )
        totals = (
            date_spine.unionByName(report, allowMissingColumns=True)
            .groupBy(F.col("completion_date").alias("report_date"))
            .agg(
                F.count("lessons_completed").alias("report_rows"),
                F.zeroifnull(F.sum("lessons_completed")).alias("lessons"),
            )
        )
        self.finished_days.append(totals.withColumn("attempt", F.lit(attempt)))
