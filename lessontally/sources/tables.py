"""Readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.date_range import DateRange
from lessontally.functions.text import is_active
from lessontally.schemas import INPUT_TABLE_SCHEMAS
from lessontally.sources.landing import read_parquet_stream


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each input table as a file or subdirectory named ``<name>.parquet``.

    ``elsewhere`` maps table names to path overrides, such as another job's output path.
    """

    spark: SparkSession
    path: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = INPUT_TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self._location(name))
            .select(*schema.names)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing files, followed by new files as they arrive."""
        return read_parquet_stream(
            self.spark, self._location(name), INPUT_TABLE_SCHEMAS[name], files_per_batch
        )

    def learners(self, active_only: bool = False) -> DataFrame:
        """Read the current user table, optionally filtered to active users."""
        learners = self.read("learners")
        return (
            learners.filter(is_active(F.col("active_status")))
            if active_only
            else learners
        )

    def completions(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the completion records, optionally filtered to ``date_range``."""
        completions = self.read("lesson_completions")
        return (
            completions
            if date_range is None
            else completions.filter(date_range.covers())
        )

    def completions_after(self, completion_id: int | None) -> DataFrame:
        """Read the completion records with an id above ``completion_id``, or all records if it is ``None``."""
        completions = self.completions()
        if completion_id is None:
            return completions
        return completions.filter(F.col("completion_id") > completion_id)

    def _location(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.path.rstrip('/')}/{name}.parquet")
