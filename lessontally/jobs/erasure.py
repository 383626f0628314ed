"""Erase users who were deleted in the source system from the replicated tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.operators.learners import deleted_users
from lessontally.schemas import INPUT_TABLE_SCHEMAS, INT, LONG, TEXT, columns
from lessontally.scratch import materialize, scratch_scope
from lessontally.sinks.tables import BatchTable, PartitionValue
from lessontally.sinks.upserts import USER_BUCKET, RewritableTable, with_user_bucket
from lessontally.sources.tables import TableFolder
from lessontally.storage import StoragePath

TABLES_WITH_USERS = (
    "learners",
    "lesson_completions",
    "completion_feed",
    "report_rosters",
)
ERASURE_LOG_SCHEMA = columns(table_name=TEXT, user_id=LONG, rows_erased=LONG)


@dataclass(frozen=True)
class PostErasureStats:
    """The ``buckets`` scanned by an erasure and per-table ``totals`` of the rows and users remaining in them."""

    buckets: set[PartitionValue]
    totals: DataFrame


class UserErasure:
    """Erase users from ``tables`` and log the deleted row counts per table and user in ``record``.

    The tables are hash-partitioned by user, so an erasure rewrites only the affected partitions.
    ``record`` acts as a write-ahead log: each batch is logged first and then applied from the log, so
    retrying an interrupted erasure neither loses counts nor double-counts.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        root = f"{work_dir}/erasure"
        self._spark = spark
        self._last_finished = StoragePath(spark, f"{root}/last_finished")
        self.record = BatchTable(spark, f"{root}/record", ERASURE_LOG_SCHEMA)
        self.tables = {
            name: RewritableTable(
                spark,
                f"{root}/{name}",
                columns(*INPUT_TABLE_SCHEMAS[name], user_bucket=INT),
                USER_BUCKET,
            )
            for name in TABLES_WITH_USERS
        }

    def is_seeded(self) -> bool:
        """Check whether the initial load of the replicas has completed."""
        return self._last_finished.exists()

    def seed(self, source: TableFolder) -> None:
        """Load full copies of the source tables, preserving the existing erasure log."""
        for name, table in self.tables.items():
            table.replace(with_user_bucket(source.read(name)))
        self._last_finished.write_text(self._last_finished.read_text() or "0")

    def erase(self, changes: DataFrame) -> PostErasureStats:
        """Delete all rows for users whose latest change is a deletion. Other rows are unchanged."""
        batch_id = int(self._last_finished.read_text()) + 1
        if self.record.has(batch_id):
            self._carry_out(batch_id)
            batch_id += 1
        with scratch_scope(self._spark):
            deleted_df = materialize(
                with_user_bucket(deleted_users(changes)), "deleted-users"
            )
            buckets = self.tables["learners"].partitions_of(deleted_df)
            user_counts_df = self._rows_per_user(
                lambda table: table.read_partitions(buckets), "rows"
            )
            erased_df, retained_df = _count_erased_and_retained(
                user_counts_df, deleted_df
            )
            # Repartition and sort to minimize the log's size, which Spark uses to choose the delete's join strategy.
            self.record.write(
                erased_df.repartition("user_id").sortWithinPartitions(
                    "table_name", "user_id"
                ),
                batch_id,
            )
            # Collect the totals (one row per table) to the driver so they outlive the scratch directory.
            stats = PostErasureStats(
                buckets,
                self._spark.createDataFrame(retained_df.toArrow(), retained_df.schema),
            )
        self._carry_out(batch_id)
        return stats

    def summary(self, stats: PostErasureStats | None = None) -> DataFrame:
        """Return per-table counts of the rows and users erased across all runs, and of those remaining.

        Pass an erasure's ``stats`` to avoid rescanning its buckets, provided the tables have not changed since.
        """

        def aggregate_by_table(df: DataFrame, suffix: str) -> DataFrame:
            row_count = F.sum(f"rows_{suffix}")
            user_count = F.count_distinct("user_id")
            return df.groupBy("table_name").agg(
                row_count.alias(f"rows_{suffix}"), user_count.alias(f"users_{suffix}")
            )

        names_df = self._spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.tables))).alias("table_name")
        )
        needs_scan = ~F.col(USER_BUCKET).isin(stats.buckets if stats else [])
        retained_df = self._rows_per_user(
            lambda table: table.read().filter(needs_scan), "rows_left"
        )
        dfs = [
            names_df,
            aggregate_by_table(self.record.read(), "erased"),
            aggregate_by_table(retained_df, "left"),
        ]
        if stats:
            # Each user belongs to exactly one bucket, so distinct user counts are also additive.
            dfs.append(stats.totals)
        counts_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        agg_exprs = (
            F.sum(name).alias(name)
            for name in ("rows_erased", "users_erased", "rows_left", "users_left")
        )
        return counts_df.groupBy("table_name").agg(*agg_exprs).fillna(0)

    def _carry_out(self, batch_id: int) -> None:
        log_df = with_user_bucket(self.record.read_batch(batch_id))
        for name, table in self.tables.items():
            _delete_user_rows(log_df.filter(F.col("table_name") == name), table)
        self._last_finished.write_text(str(batch_id))

    def _rows_per_user(
        self, read: Callable[[RewritableTable], DataFrame], count_col: str
    ) -> DataFrame:
        dfs = (
            read(table).select(F.lit(name).alias("table_name"), "user_id")
            for name, table in self.tables.items()
        )
        return (
            reduce(DataFrame.union, dfs)
            .groupBy("table_name", "user_id")
            .agg(F.count("*").alias(count_col))
        )


def _count_erased_and_retained(
    user_counts_df: DataFrame, deleted_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute erased row counts per table and user, and retained totals per table, in a single pass."""
    counts_df = (
        user_counts_df.join(
            deleted_df.select(F.col("user_id").alias("deleted_id")),
            F.col("user_id") == F.col("deleted_id"),
            "left",
        )
        .groupBy("table_name", "deleted_id")
        .agg(F.sum("rows").alias("rows"), F.count("user_id").alias("users"))
    )
    counts_df = materialize(counts_df, "erasure-counts")
    is_retained = F.isnull("deleted_id")
    return (
        counts_df.filter(~is_retained).selectExpr(
            "table_name", "deleted_id AS user_id", "rows AS rows_erased"
        ),
        counts_df.filter(is_retained).selectExpr(
            "table_name", "rows AS rows_left", "users AS users_left"
        ),
    )


def _delete_user_rows(users_df: DataFrame, table: RewritableTable) -> None:
    table.rewrite(
        table.partitions_of(users_df),
        lambda df: df.join(users_df, "user_id", "left_anti"),
    )
