"""Streaming job that processes manual report requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontally.jobs.run_requests import RUN_REPORTS
from lessontally.operators.runs import MANUAL, is_valid_run, run_reports, with_windows
from lessontally.schemas import LONG, TEXT, columns
from lessontally.scratch import materialize
from lessontally.sinks.tables import BatchTable
from lessontally.sources.tables import TableFolder
from lessontally.streaming.job import start_foreach_batch

OUTCOMES_SCHEMA = columns(
    run_id=LONG, status=TEXT, report_rows=LONG, lessons=LONG, reason=TEXT
)


class ReportRequestProcessor:
    """Writes report rows for valid requests to ``reports`` and the status of every request to ``outcomes``.

    Each request is processed against the state of ``tables`` on arrival and marked ``done`` or ``rejected``.
    A resubmitted request is skipped and keeps its original result.
    """

    def __init__(self, work_dir: str, tables: TableFolder) -> None:
        root = f"{work_dir}/requests"
        self._checkpoint = f"{root}/checkpoint"
        self._tables = tables
        self.reports = BatchTable(tables.spark, f"{root}/run_reports", RUN_REPORTS)
        self.outcomes = BatchTable(tables.spark, f"{root}/outcomes", OUTCOMES_SCHEMA)

    def start(self, runs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Only manual runs are processed."""
        requests = runs.filter(F.col("run_kind") == MANUAL)
        return start_foreach_batch(requests, self._answer, self._checkpoint, every)

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        processed = self.outcomes.read().filter(F.col("batch_id") < batch_id)
        pending_runs = materialize(
            with_windows(requests.distinct().join(processed, "run_id", "left_anti")),
            "requests",
        )
        tables = self._tables
        report_rows = run_reports(
            pending_runs,
            tables.read("report_rosters"),
            tables.learners(),
            tables.completions(),
        )
        run_stats = (
            self.reports.write(report_rows, batch_id)
            .groupBy("run_id")
            .agg(
                F.count("*").alias("report_rows"),
                F.sum("lessons_completed").alias("lessons"),
            )
        )
        is_valid = is_valid_run()
        outcomes = pending_runs.join(run_stats, "run_id", "left").withColumns(
            {
                "status": F.when(is_valid, "done").otherwise("rejected"),
                "report_rows": F.when(is_valid, F.zeroifnull("report_rows")),
                "lessons": F.when(is_valid, F.zeroifnull("lessons")),
                "reason": F.when(~is_valid, F.col("outcome")),
            }
        )
        self.outcomes.write(outcomes, batch_id)
