"""Incrementally updated reports that accept arbitrarily late messages and user changes.

State can never be evicted, so the completions seen so far are stored in a table rather than Spark's state
store. Each batch looks up only the users it references and writes only the rows it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lessontally.operators.learners import (
    LEARNER_VERSIONS_SCHEMA,
    active_learners,
    versions_to_snapshot,
    snapshot_to_versions,
    changes_to_versions,
    newest_versions,
)
from lessontally.operators.report import sum_lessons_by_name
from lessontally.schemas import DATE, INT, LONG, REPORT_SCHEMA, TEXT, UTC_TIME, columns
from lessontally.scratch import materialize
from lessontally.sinks.tables import DATE_COLUMN, BatchTable
from lessontally.sinks.upserts import (
    USER_BUCKET,
    CombineFn,
    UpsertTable,
    with_user_bucket,
)
from lessontally.storage import StoragePath
from lessontally.streaming.job import start_foreach_batch
from lessontally.streaming.seen import (
    COMPLETION_BITMAP_SCHEMA,
    USER_DAY_KEY,
    counted,
    build_completion_bitmaps,
    united,
)

USER_COUNTS_SCHEMA = columns(
    user_id=LONG,
    user_name=TEXT,
    completion_date=DATE,
    lessons=LONG,
    last_received_at=UTC_TIME,
)

_USER_KEY = [USER_BUCKET, "user_id"]
_REPORT_KEY = ["user_name", DATE_COLUMN]


class LiveUserCounts:
    """Maintains ``counts``, the distinct lesson count per active user and day, from the completion feed."""

    def __init__(
        self, spark: SparkSession, work_dir: str, learners: Callable[[], DataFrame]
    ) -> None:
        root = f"{work_dir}/live_counts"
        self._checkpoint = f"{root}/checkpoint"
        self._learners = learners
        self._seen = UpsertTable(
            spark, f"{root}/seen", COMPLETION_BITMAP_SCHEMA, united
        )
        self.counts = UpsertTable(
            spark, f"{root}/counts", USER_COUNTS_SCHEMA, _get_max_counts
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Messages may arrive out of order."""
        return start_foreach_batch(feed, self._revise, self._checkpoint, every)

    def _revise(self, messages: DataFrame, batch_id: int) -> None:
        new_bitmaps = materialize(build_completion_bitmaps(messages), "arrived")
        self._seen.upsert(new_bitmaps)
        daily_counts = counted(
            self._seen.matching(new_bitmaps.select(*USER_DAY_KEY).distinct())
        )
        self.counts.upsert(
            daily_counts.join(active_learners(self._learners()), "user_id")
        )


class LiveReport:
    """Maintains ``report`` from the completion feed and the user table's change log.

    Renaming, deactivating or deleting a user updates every day on which they completed a lesson.
    Completions are stored even for unknown users, so those that arrive before the user record still count.

    ``revisions`` holds the rows each batch changed, with 0 lessons marking a deleted row. It acts as a
    write-ahead log: it is written before any other table, so an interrupted batch is recovered from it.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, learners: Callable[[], DataFrame]
    ) -> None:
        root = f"{work_dir}/live_report"
        self._checkpoint = StoragePath(spark, f"{root}/checkpoint")
        self._initial_learners = learners
        self._users = _create_user_bucketed_table(
            spark, f"{root}/users", LEARNER_VERSIONS_SCHEMA, newest_versions
        )
        self._seen = _create_user_bucketed_table(
            spark, f"{root}/seen", COMPLETION_BITMAP_SCHEMA, united
        )
        self.revisions = BatchTable(spark, f"{root}/revisions", REPORT_SCHEMA)
        self.report = UpsertTable(
            spark, f"{root}/report", self.revisions.schema, _get_latest_revisions
        )

    def start(
        self, feed: DataFrame, changes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. One query reads both streams, so the tables have a single writer."""
        if not self._checkpoint.exists():
            self._users.replace(
                with_user_bucket(snapshot_to_versions(self._initial_learners()))
            )
        events = feed.unionByName(changes, allowMissingColumns=True)
        return start_foreach_batch(events, self._revise, self._checkpoint.uri, every)

    def _revise(self, events: DataFrame, batch_id: int) -> None:
        versions = changes_to_versions(events.filter(F.col("change_id").isNotNull()))
        user_updates = materialize(
            with_user_bucket(newest_versions(versions)), "changed"
        )
        new_bitmaps = materialize(
            with_user_bucket(build_completion_bitmaps(events)), "arrived"
        )
        if not self.revisions.has(batch_id):
            deltas = materialize(
                self._differences(new_bitmaps, user_updates), "differences"
            )
            existing_rows = self.report.matching(deltas.select(*_REPORT_KEY)).drop(
                "batch_id"
            )
            self.revisions.write(_sum_reports(existing_rows, deltas), batch_id)
        self.report.upsert(self.revisions.read_batch(batch_id))
        self._seen.upsert(new_bitmaps)
        self._users.upsert(user_updates)

    def _differences(
        self, new_bitmaps: DataFrame, user_updates: DataFrame
    ) -> DataFrame:
        """Compute report deltas: the affected users' lesson counts after the batch minus their counts before it."""
        user_days = new_bitmaps.select(*_USER_KEY, DATE_COLUMN).distinct()
        updated_keys = user_updates.select(*_USER_KEY)
        users = materialize(
            self._users.matching(
                user_days.drop(DATE_COLUMN).union(updated_keys).distinct()
            ),
            "known-users",
        )
        # A user update affects all of that user's days, while a message affects only its completion date.
        bitmaps = self._seen.matching(updated_keys).union(
            self._seen.matching(user_days.join(updated_keys, _USER_KEY, "left_anti"))
        )
        bitmaps = materialize(bitmaps, "known-completions")
        retractions = _build_report(bitmaps, users).withColumn(
            "lessons_completed", -F.col("lessons_completed")
        )
        additions = _build_report(
            united(bitmaps.unionByName(new_bitmaps)),
            newest_versions(users.unionByName(user_updates)),
        )
        return _sum_reports(retractions, additions).filter(
            F.col("lessons_completed") != 0
        )


def _create_user_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, combine: CombineFn
) -> UpsertTable:
    bucketed_schema = columns(*schema, **{USER_BUCKET: INT})
    return UpsertTable(
        spark,
        path,
        bucketed_schema,
        lambda df: with_user_bucket(combine(df)),
        USER_BUCKET,
    )


def _build_report(bitmaps: DataFrame, versions: DataFrame) -> DataFrame:
    return sum_lessons_by_name(
        counted(bitmaps), active_learners(versions_to_snapshot(versions))
    )


def _sum_reports(report: DataFrame, other: DataFrame) -> DataFrame:
    return (
        report.unionByName(other)
        .groupBy(*_REPORT_KEY)
        .agg(F.sum("lessons_completed").alias("lessons_completed"))
    )


def _get_max_counts(counts: DataFrame) -> DataFrame:
    """Return the maximum count per user and day. Counts never decrease, so this is the current value."""
    max_row = F.max(F.struct("lessons", "last_received_at", "user_name")).alias(
        "highest"
    )
    return counts.groupBy(*USER_DAY_KEY).agg(max_row).select(*USER_DAY_KEY, "highest.*")


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    latest = revisions.groupBy(*_REPORT_KEY).agg(
        F.max_by("lessons_completed", "batch_id").alias("lessons_completed"),
        F.max("batch_id").alias("batch_id"),
    )
    return latest.filter(F.col("lessons_completed") > 0)
