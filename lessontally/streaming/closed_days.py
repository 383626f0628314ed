"""Streaming job that emits each day's report from the completion feed once the day has closed.

Files arrive out of order and a watermark advances in read order, so it would close days whose messages
are still in the backlog. State for open days is stored in a table instead, and days are closed only
after all available input has been ingested.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontally.functions.conditions import message_rejection_reason
from lessontally.operators.learners import active_learners
from lessontally.operators.report import sum_lessons_by_name
from lessontally.schemas import (
    COMPLETION_FEED_SCHEMA,
    COMPLETION_KEY,
    REPORT_SCHEMA,
    TEXT,
    columns,
)
from lessontally.sinks.tables import DATE_COLUMN, BatchTable, PartitionedTable
from lessontally.sinks.upserts import UpsertTable
from lessontally.storage import StoragePath
from lessontally.streaming.job import start_foreach_batch, await_queries
from lessontally.streaming.seen import (
    COMPLETION_BITMAP_SCHEMA,
    counted,
    build_completion_bitmaps,
    united,
)


class ClosedDayReport:
    """Writes each closed day to ``report`` and quarantines rejected messages in ``set_aside``.

    A message is accepted if it is at most ``late_days`` late. A day is closed and evicted from ``open_days``
    once an accepted message is dated at least ``late_days`` + 2 days after it. An otherwise on-time message
    that arrives after that is rejected as ``day_closed``. ``learners`` is called whenever days are written,
    so each day uses the names and statuses as of the time it closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        learners: Callable[[], DataFrame],
        late_days: int = 1,
    ) -> None:
        root = f"{work_dir}/closed_days"
        self._checkpoint = f"{root}/checkpoint"
        self._last_closed = StoragePath(spark, f"{root}/last_closed_day")
        self._learners = learners
        self._late_days = late_days
        self.report = PartitionedTable(spark, f"{root}/report", REPORT_SCHEMA)
        self.open_days = UpsertTable(
            spark, f"{root}/open_days", COMPLETION_BITMAP_SCHEMA, united
        )
        self.set_aside = BatchTable(
            spark, f"{root}/set_aside", columns(*COMPLETION_FEED_SCHEMA, reason=TEXT)
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Ingest all available input, in batches of any size and order, then close the days that are due."""
        await_queries(start_foreach_batch(feed, self._take_in, self._checkpoint))
        self._close_days()

    def follow(self, feed: DataFrame, every: str) -> StreamingQuery:
        """Start a long-running query that closes days after each batch. ``feed`` must not limit its batch size."""

        def ingest_and_close_days(messages: DataFrame, batch_id: int) -> None:
            self._take_in(messages, batch_id)
            self._close_days()

        return start_foreach_batch(feed, ingest_and_close_days, self._checkpoint, every)

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        # Skip a replayed batch so it is not validated against days that its first attempt closed.
        if self.set_aside.has(batch_id):
            return
        day_closed_reason = F.when(
            F.col(DATE_COLUMN) <= F.lit(self._last_closed_day()), "day_closed"
        )
        reason = F.coalesce(
            message_rejection_reason(COMPLETION_KEY, self._late_days), day_closed_reason
        )
        validated = messages.withColumn("reason", reason).persist()
        try:
            self.open_days.upsert(
                build_completion_bitmaps(validated.filter(F.col("reason").isNull()))
            )
            self.set_aside.write(
                validated.filter(F.col("reason").isNotNull()), batch_id
            )
        finally:
            validated.unpersist()

    def _close_days(self) -> None:
        days = sorted(self.open_days.partitions())
        last_closed = self._last_closed_day()
        expired_days = [
            day for day in days if days[-1] - day >= timedelta(days=self._late_days + 2)
        ]
        if days_to_close := [
            day for day in expired_days if last_closed is None or day > last_closed
        ]:
            daily_counts = counted(
                united(self.open_days.read_partitions(days_to_close))
            )
            self.report.overwrite(
                sum_lessons_by_name(daily_counts, active_learners(self._learners()))
            )
            self._last_closed.write_text(days_to_close[-1].isoformat())
            self.open_days.clear_partitions(expired_days)

    def _last_closed_day(self) -> date | None:
        text = self._last_closed.read_text()
        return date.fromisoformat(text) if text else None
