"""Incrementally maintained replicas of the two source tables."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.functions.conditions import all_not_null
from lessontally.operators.completions import latest_records
from lessontally.operators.learners import (
    LEARNER_VERSIONS_SCHEMA,
    versions_to_snapshot,
    snapshot_to_versions,
    changes_to_versions,
    newest_versions,
)
from lessontally.schemas import (
    COMPLETION_FEED_SCHEMA,
    COMPLETION_KEY,
    COMPLETIONS_SCHEMA,
    INT,
    LONG,
    columns,
)
from lessontally.sinks.tables import (
    DATE_COLUMN,
    AppendOnlyTable,
    PartitionedTable,
    SnapshotTable,
)
from lessontally.sinks.upserts import RewritableTable


class CompletionExtract:
    """An incremental extract of the completions table, partitioned by day.

    Each run writes its own slice of each partition and updates the bookmark last. An interrupted run
    is retried with the same run number and overwrites its partial output. Source ids must increase
    monotonically: a late-arriving row with an id below the bookmark is missed.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/completion_extract"
        schema = columns(*COMPLETIONS_SCHEMA, run_no=INT)
        self.table = PartitionedTable(
            spark, f"{root}/completions", schema, slice_column="run_no"
        )
        self._bookmark = self.table.folder / "_bookmark.json"

    def run(
        self, read_completions_after: Callable[[int | None], DataFrame]
    ) -> int | None:
        """Extract new rows and return the high-water mark, the highest id extracted so far.

        ``read_completions_after`` returns the source rows above a given id, or all rows for ``None``.
        """
        state = json.loads(self._bookmark.read_text() or "{}")
        run_no = state.get("run_no", 0) + 1
        highest_id = state.get("highest_id")
        new_rows = read_completions_after(highest_id)
        (max_new_id,) = new_rows.agg(F.max("completion_id")).first()
        if max_new_id is not None:
            # The source can grow between reads, so cap the extract at the id saved in the bookmark.
            highest_id = max_new_id
            bounded_rows = new_rows.filter(F.col("completion_id") <= highest_id)
            self.table.overwrite(bounded_rows.withColumn("run_no", F.lit(run_no)))
        self._bookmark.write_text(
            json.dumps({"run_no": run_no, "highest_id": highest_id})
        )
        return highest_id


class CompletionReplica:
    """The latest record of every completion, seeded from the source and updated from the feed."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/completion_replica"
        self.table = RewritableTable(
            spark, f"{root}/completions", columns(*COMPLETIONS_SCHEMA, seeded_id=LONG)
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{root}/quarantine", COMPLETION_FEED_SCHEMA
        )
        self._seeded = self.table.folder / "_seeded"

    def is_seeded(self) -> bool:
        """Return whether the initial load has completed."""
        return self._seeded.exists()

    def seed(self, completions: DataFrame) -> None:
        """Overwrite the replica with a full load of the source table."""
        self.table.replace(
            latest_records(completions).withColumn("seeded_id", F.col("completion_id"))
        )
        self._seeded.write_text("")

    def merge(self, feed: DataFrame) -> None:
        """Upsert complete messages and quarantine incomplete ones. This operation is idempotent."""
        is_complete = all_not_null(COMPLETIONS_SCHEMA.names)
        # A single pass finds both the partitions to update and the full messages to quarantine.
        day = F.when(is_complete, F.col(DATE_COLUMN))
        message = F.when(~is_complete, F.struct(*feed.columns))
        summary = feed.select(
            day.alias(DATE_COLUMN), message.alias("incomplete")
        ).distinct()
        pending = summary.join(
            self.quarantine.read(),
            F.col("incomplete.message_id") == F.col("message_id"),
            "left_anti",
        )
        days = self.table.partitions_of(pending, during=self._set_aside)
        updates = feed.filter(is_complete).select(
            *COMPLETIONS_SCHEMA.names, F.lit(None).cast(LONG).alias("seeded_id")
        )
        self.table.merge(updates, _get_max_ids, days)

    def read(self) -> DataFrame:
        """Return each record with its merge action: ``inserted``, ``updated`` or ``kept``."""
        action = (
            F.when(F.col("seeded_id").isNull(), "inserted")
            .when(F.col("completion_id") > F.col("seeded_id"), "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *COMPLETIONS_SCHEMA.names, action.alias("action")
        )

    def _set_aside(self, summary: DataFrame) -> None:
        self.quarantine.append(
            summary.filter(F.col("incomplete").isNotNull()).select("incomplete.*")
        )


class LearnerReplica:
    """The user table, seeded from the source and updated from its change log."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/learner_replica"
        self.table = SnapshotTable(spark, f"{root}/learners", LEARNER_VERSIONS_SCHEMA)

    def is_seeded(self) -> bool:
        """Return whether the initial load has completed."""
        return self.table.exists()

    def seed(self, learners: DataFrame) -> None:
        """Overwrite the replica with a full load of the source table."""
        self.table.replace(snapshot_to_versions(learners))

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes, tolerating duplicate and out-of-order changes."""
        self.table.replace(
            newest_versions(self.table.read().unionByName(changes_to_versions(changes)))
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of users, each with the id of their latest change."""
        return versions_to_snapshot(self.table.read())


def _get_max_ids(records: DataFrame) -> DataFrame:
    return records.groupBy(*COMPLETION_KEY).agg(
        F.max("completion_id").alias("completion_id"),
        F.max("seeded_id").alias("seeded_id"),
    )
