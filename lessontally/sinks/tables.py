"""Parquet tables that jobs update in place. Concurrent writers are not supported."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Container
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lessontally.schemas import DATE, LONG, columns, conform_to_schema
from lessontally.session import parallelize_file_writes
from lessontally.storage import StoragePath, escape_glob

DATE_COLUMN = "completion_date"

PartitionValue = date | int


class Table:
    """A Parquet directory with an explicit schema. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._load(self.folder) if self.folder.exists() else self._empty()

    def clear(self) -> None:
        """Truncate the table, leaving no data files."""
        if any("_SUCCESS" not in name for name in self.folder.list_names()):
            writer = (
                self._empty()
                .withColumn("unused", F.lit(0))
                .write.option("partitionOverwriteMode", "static")
            )
            writer.parquet(self.folder.uri, mode="overwrite", partitionBy="unused")

    def _load(self, base_path: StoragePath, *partition_dirs: StoragePath) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", base_path.uri)
        paths = (escape_glob(path.uri) for path in partition_dirs or [base_path])
        return reader.parquet(*paths).select(*self.schema.names)

    def _empty(self) -> DataFrame:
        return self.spark.range(0).select(
            *(
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
        )


class UnpartitionedTable(Table):
    """An unpartitioned table that is fully overwritten on each write."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        conform_to_schema(df, self.schema).write.parquet(
            self.folder.uri, mode="overwrite"
        )


class AppendOnlyTable(Table):
    """An append-only table."""

    def append(self, df: DataFrame) -> None:
        """Append ``df`` in a new subdirectory.

        In a shared directory, Spark would also commit task output left behind by a killed append.
        """
        conform_to_schema(df, self.schema).write.parquet(
            (self.folder / f"append={uuid.uuid4()}").uri
        )


class SnapshotTable(Table):
    """A table whose next snapshot is derived from its current one.

    Writes alternate between two directories and a marker file points to the committed one, so an
    interrupted write leaves the previous snapshot active.
    """

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self._marker.exists()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        active_dir = self._marker.read_text()
        return self._load(self.folder / active_dir) if active_dir else self._empty()

    def replace(self, df: DataFrame) -> None:
        """Commit ``df`` as the current snapshot."""
        inactive_dir = "even" if self._marker.read_text() == "odd" else "odd"
        conform_to_schema(df, self.schema).write.parquet(
            (self.folder / inactive_dir).uri, mode="overwrite"
        )
        self._marker.write_text(inactive_dir)

    @property
    def _marker(self) -> StoragePath:
        return self.folder / "_current"


class BatchTable(Table):
    """A table partitioned by batch ID. A retried batch overwrites its previous attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, columns(*schema, batch_id=LONG))
        self._batch_schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` and return the rows read back from storage."""
        batch_dir = self._batch_folder(batch_id)
        conform_to_schema(df, self._batch_schema).write.parquet(
            batch_dir.uri, mode="overwrite"
        )
        (batch_dir / "_complete").write_text("")
        return self.read_batch(batch_id).drop("batch_id")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was fully written."""
        return (self._batch_folder(batch_id) / "_complete").exists()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a previously written batch."""
        return self._load(self.folder, self._batch_folder(batch_id))

    def _batch_folder(self, batch_id: int) -> StoragePath:
        return self.folder / f"batch_id={batch_id}"


class PartitionedTable(Table):
    """A table partitioned by ``column``, which holds dates or a bounded range of integers.

    With a ``slice_column``, each partition is subpartitioned by that column, and ``overwrite`` replaces
    individual subpartitions. A numbered run can then add rows to any partition idempotently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str = DATE_COLUMN,
        slice_column: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._column = column
        self._partition_columns = (
            [column] if slice_column is None else [column, slice_column]
        )
        self._parse = date.fromisoformat if schema[column].dataType == DATE else int

    def partitions(self) -> list[PartitionValue]:
        """List the partition values that have a directory."""
        split_names = (name.partition("=") for name in self.folder.list_names())
        return [
            self._parse(value)
            for column, _, value in split_names
            if column == self._column
        ]

    def partitions_of(
        self, df: DataFrame, during: Callable[[DataFrame], None] | None = None
    ) -> set[PartitionValue]:
        """Collect the distinct partition values in ``df``. Their count does not grow with data volume.

        ``during`` is an optional write callback that runs on ``df`` while an observation collects the non-null
        values. It may filter rows but must not shuffle them: Spark drops observed metrics on an empty shuffle.
        """
        if during is None:
            return {value for (value,) in df.select(self._column).distinct().collect()}
        observation = Observation()
        during(df.observe(observation, F.collect_set(self._column).alias("values")))
        return set(observation.get["values"])

    def read_partitions(self, partitions: Container[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partition_dirs = [
            self._partition_folder(value)
            for value in self.partitions()
            if value in partitions
        ]
        return (
            self._load(self.folder, *partition_dirs)
            if partition_dirs
            else self._empty()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def overwrite(self, df: DataFrame) -> set[PartitionValue]:
        """Overwrite only the partitions or subpartitions in ``df``, and return the partition values written."""
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def replace_partitions(
        self, df: DataFrame, partitions: Container[PartitionValue]
    ) -> None:
        """Replace ``partitions`` with ``df``. Unlike ``overwrite``, this truncates those with no rows in ``df``."""
        written = self.overwrite(df)
        self.clear_partitions(
            [
                value
                for value in self.partitions()
                if value in partitions and value not in written
            ]
        )

    def clear_partitions(self, values: list[PartitionValue]) -> None:
        """Truncate the given partitions. Spark clears one directory per write, so the writes run concurrently."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    Table.clear,
                    (
                        Table(self.spark, self._partition_folder(v).uri, self.schema)
                        for v in values
                    ),
                )
            )

    def _partition_folder(self, value: PartitionValue) -> StoragePath:
        return self.folder / f"{self._column}={value}"

    def _write(self, df: DataFrame, mode: str, **options: str) -> set[PartitionValue]:
        """Rebalance and write ``df``, so each small partition goes to one task and skewed ones are split."""
        observation = Observation()
        rebalanced = conform_to_schema(df, self.schema).hint("rebalance", self._column)
        writer = rebalanced.observe(
            observation, F.collect_set(self._column).alias("values")
        ).write.options(**options)
        with parallelize_file_writes(df.sparkSession):
            writer.parquet(
                self.folder.uri, mode=mode, partitionBy=self._partition_columns
            )
        return set(observation.get["values"])
