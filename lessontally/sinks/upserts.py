"""Partitioned tables that support in-place rewrites and upserts. Concurrent writers are not supported."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lessontally.sinks.tables import (
    DATE_COLUMN,
    UnpartitionedTable,
    PartitionValue,
    PartitionedTable,
)
from lessontally.storage import StoragePath

# Reduces a DataFrame to one row per key. Duplicate input rows must not affect the result.
CombineFn = Callable[[DataFrame], DataFrame]

USER_BUCKET = "user_bucket"
_NUM_USER_BUCKETS = 32


def with_user_bucket(df: DataFrame) -> DataFrame:
    """Add the hash bucket column used to partition tables that are looked up by user."""
    return df.withColumn(
        USER_BUCKET, F.pmod(F.xxhash64("user_id"), F.lit(_NUM_USER_BUCKETS)).cast("int")
    )


class RewritableTable(PartitionedTable):
    """A table whose partitions can be overwritten with data derived from them.

    Swapping a directory is not atomic, and the table holds the only copy of its data. New rows are
    therefore staged and their partitions marked as pending first, so an interrupted swap can be resumed.
    """

    def rewrite(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows."""
        self._complete_swap()
        if partitions:
            self._staged.replace(transform(self.read_partitions(partitions)))
            self._pending.write_text(" ".join(map(str, partitions)))
            self._complete_swap()

    def merge(
        self,
        updates: DataFrame,
        combine: CombineFn,
        partitions: Collection[PartitionValue] | None = None,
    ) -> None:
        """Upsert ``updates`` by rewriting the affected partitions. Pass them all as ``partitions`` to save a scan."""
        if partitions is None:
            partitions = self.partitions_of(updates)
        self.rewrite(
            partitions, lambda existing: combine(existing.unionByName(updates))
        )

    def _complete_swap(self) -> None:
        if pending := self._pending.read_text().split():
            self.replace_partitions(self._staged.read(), set(map(self._parse, pending)))
            self._pending.write_text("")
        self._staged.clear()

    @property
    def _staged(self) -> UnpartitionedTable:
        return UnpartitionedTable(
            self.spark, (self.folder / "_staged/rows").uri, self.schema
        )

    @property
    def _pending(self) -> StoragePath:
        return self.folder / "_pending"


class UpsertTable(RewritableTable):
    """A merge-on-read table for frequent, small upserts: updates are appended, and ``read`` applies ``combine``.

    A partition is compacted to one row per key only after more than ``max_appends`` appends.
    Call ``compact`` before exposing the files to a reader that does not go through this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: CombineFn,
        column: str = DATE_COLUMN,
        max_appends: int = 32,
    ) -> None:
        super().__init__(spark, path, schema, column)
        self._combine = combine
        self._max_appends = max_appends

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(super().read())

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys``, which must include the partition column."""
        return self._current(
            self.read_partitions(self.partitions_of(keys)).join(
                keys, keys.columns, "left_semi"
            )
        )

    def upsert(self, updates: DataFrame) -> None:
        """Append ``updates`` and compact partitions as needed. This operation is idempotent."""
        self._complete_swap()
        affected_partitions = self._write(updates, "append")
        self.compact(
            [
                value
                for value in affected_partitions
                if self._appends(value) > self._max_appends
            ]
        )

    def compact(self, partitions: Collection[PartitionValue]) -> None:
        """Rewrite ``partitions``, keeping only the current row for each key."""
        self.rewrite(partitions, self._combine)

    def _current(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.schema.names)

    def _appends(self, value: PartitionValue) -> int:
        """Count the writes to a partition from its file names, which follow ``part-<task>-<write ID>``."""
        file_names = self._partition_folder(value).list_names()
        return len(
            {name.split("-")[2] for name in file_names if name.startswith("part-")}
        )
