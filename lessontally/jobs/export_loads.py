"""Load raw learner and completion exports. Invalid lines are quarantined and never fail the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally import schemas
from lessontally.operators.exports import (
    validate_completion_lines,
    validate_learner_rows,
    get_invalid_lines,
    get_latest_valid_records,
    classify_line_outcomes,
)
from lessontally.operators.report import lesson_report
from lessontally.schemas import COMPLETIONS_SCHEMA, LEARNERS_SCHEMA, LONG, TEXT, columns
from lessontally.session import limit_partition_size
from lessontally.sinks.report_csv import write_report_folder
from lessontally.sinks.tables import UnpartitionedTable, PartitionedTable


class ExportLoader:
    """Load exports into typed tables and quarantine tables under ``work_dir``.

    Each load takes a full export and overwrites the previous one, so reruns are idempotent. Every
    stored row retains its source ``line_id``.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/export_loads"
        self._root = root
        self.learners = UnpartitionedTable(
            spark, f"{root}/learners", columns(*LEARNERS_SCHEMA, line_id=LONG)
        )
        self.completions = PartitionedTable(
            spark, f"{root}/completions", columns(*COMPLETIONS_SCHEMA, line_id=LONG)
        )
        self.learner_quarantine = UnpartitionedTable(
            spark,
            f"{root}/learner_quarantine",
            columns(*schemas.LEARNER_EXPORT_SCHEMA, reason=TEXT),
        )
        self.completion_quarantine = UnpartitionedTable(
            spark,
            f"{root}/completion_quarantine",
            columns(*schemas.COMPLETION_EXPORT_SCHEMA, reason=TEXT),
        )

    def load_learners(self, export_df: DataFrame) -> DataFrame:
        """Load a learner export and return the outcome of each row."""
        validated_df = self._screen_learners(export_df)
        self.learners.replace(get_latest_valid_records(validated_df, LEARNERS_SCHEMA))
        return classify_line_outcomes(validated_df, self.learners.read())

    def load_completions(self, export_df: DataFrame) -> DataFrame:
        """Load a completion export and return the outcome of each line."""
        validated_df = self._screen_completions(export_df)
        self.completions.replace(
            get_latest_valid_records(validated_df, COMPLETIONS_SCHEMA)
        )
        return classify_line_outcomes(validated_df, self.completions.read())

    def write_report(
        self, learner_export_df: DataFrame, completion_export_df: DataFrame
    ) -> str:
        """Write the CSV report directly from the valid rows of both exports and return its directory."""
        learners = get_latest_valid_records(
            self._screen_learners(learner_export_df), LEARNERS_SCHEMA
        )
        completions = get_latest_valid_records(
            self._screen_completions(completion_export_df), COMPLETIONS_SCHEMA
        )
        with limit_partition_size(completion_export_df):
            return write_report_folder(lesson_report(learners, completions), self._root)

    def _screen_learners(self, export_df: DataFrame) -> DataFrame:
        validated_df = validate_learner_rows(export_df)
        self.learner_quarantine.replace(get_invalid_lines(validated_df))
        return validated_df

    def _screen_completions(self, export_df: DataFrame) -> DataFrame:
        validated_df = validate_completion_lines(export_df)
        self.completion_quarantine.replace(get_invalid_lines(validated_df))
        return validated_df
