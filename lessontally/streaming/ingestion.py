"""Streaming ingestion of the completion feed and export files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontally.functions.conditions import message_rejection_reason
from lessontally.operators.exports import (
    validate_completion_lines,
    get_invalid_lines,
    compute_file_stats,
    is_rejected,
)
from lessontally.schemas import (
    COMPLETION_FEED_SCHEMA,
    COMPLETION_KEY,
    COMPLETIONS_SCHEMA,
    DATE,
    LONG,
    TEXT,
    UTC_TIME,
    columns,
)
from lessontally.sinks.tables import BatchTable, PartitionedTable
from lessontally.sinks.upserts import UpsertTable
from lessontally.streaming.job import start_foreach_batch

FILE_STATS_SCHEMA = columns(
    file_name=TEXT,
    skipped=LONG,
    accepted=LONG,
    rejected=LONG,
    first_date=DATE,
    last_date=DATE,
)


class FeedIngest:
    """Upserts the latest record per user, lesson and day into ``completions``.

    Messages that are incomplete, future-dated or more than ``late_days`` late go to ``quarantine``.
    Each batch writes only its own records, without reading existing ones.
    """

    def __init__(self, spark: SparkSession, work_dir: str, late_days: int = 7) -> None:
        root = f"{work_dir}/feed_ingest"
        self._checkpoint = f"{root}/checkpoint"
        self._late_days = late_days
        self.completions = UpsertTable(
            spark,
            f"{root}/completions",
            columns(*COMPLETIONS_SCHEMA, first_received_at=UTC_TIME),
            _deduplicate_completions,
        )
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", columns(*COMPLETION_FEED_SCHEMA, reason=TEXT)
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint."""
        return start_foreach_batch(feed, self._land, self._checkpoint, every)

    def _land(self, messages: DataFrame, batch_id: int) -> None:
        validated = messages.withColumn(
            "reason",
            message_rejection_reason(COMPLETIONS_SCHEMA.names, self._late_days),
        )
        is_valid = F.col("reason").isNull()
        self.quarantine.write(validated.filter(~is_valid), batch_id)
        records = validated.filter(is_valid).select(
            *COMPLETIONS_SCHEMA.names, F.col("received_at").alias("first_received_at")
        )
        self.completions.upsert(_deduplicate_completions(records))


class ExportIngest:
    """Appends valid export lines to ``completions`` and rejected lines to ``quarantine``.

    The stream must have ``file_name`` and ``raw_line`` columns. Lines are not deduplicated.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/export_ingest"
        self._checkpoint = f"{root}/checkpoint"
        self._tallies = BatchTable(spark, f"{root}/ledger", FILE_STATS_SCHEMA)
        self.completions = PartitionedTable(
            spark,
            f"{root}/completions",
            columns(*COMPLETIONS_SCHEMA, batch_id=LONG),
            slice_column="batch_id",
        )
        self.quarantine = BatchTable(
            spark,
            f"{root}/quarantine",
            columns(file_name=TEXT, raw_line=TEXT, reason=TEXT),
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint."""
        return start_foreach_batch(lines, self._land, self._checkpoint, every)

    def ledger(self) -> DataFrame:
        """Return ingestion statistics per file, aggregated across all batches."""
        return (
            self._tallies.read()
            .groupBy("file_name")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("skipped", "accepted", "rejected")
                ),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )

    def _land(self, lines: DataFrame, batch_id: int) -> None:
        validated = validate_completion_lines(lines)
        accepted = validated.filter(F.col("fault").isNull())
        self.completions.overwrite(
            accepted.select("record.*", F.lit(batch_id).alias("batch_id"))
        )
        self.quarantine.write(
            get_invalid_lines(validated.filter(is_rejected())), batch_id
        )
        self._tallies.write(compute_file_stats(validated), batch_id)


def _deduplicate_completions(records: DataFrame) -> DataFrame:
    return records.groupBy(*COMPLETION_KEY).agg(
        F.max("completion_id").alias("completion_id"),
        F.min("first_received_at").alias("first_received_at"),
    )
