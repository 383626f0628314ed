"""Skew-resistant alternatives to window functions, for keys with too many rows for one task.

Spark splits skewed join partitions automatically, but never splits a window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.functions.conditions import all_not_null
from lessontally.scratch import materialize

# Maximum number of tasks that a single key can be distributed across.
NUM_SALT_BUCKETS = 1024


def with_group_min(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` over rows with the same non-null ``keys``.

    Groups are salted by ``value_col``, so it should have high cardinality within each group.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(value_col), F.lit(NUM_SALT_BUCKETS))
    )
    group_mins = (
        salted.groupBy(*keys, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return salted.join(group_mins, [*keys, "_salt"]).drop("_salt")


def with_lag_and_lead(
    df: DataFrame, value_col: str, *, key: str, order: Sequence[str], block: Column
) -> DataFrame:
    """Add ``previous`` and ``next``, the lag and lead of ``value_col`` per ``key``, sorted by ``order``.

    ``value_col`` must be non-null, and ``order`` must be unique within a key. ``block`` is a non-null
    expression that splits a key's sorted rows into contiguous ranges, such as the hour of a timestamp.
    Each block is sorted independently, and only its first and last rows enter the cross-block window.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(*order)
    blocks = df.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(value_col).over(block_window),
            "next": F.lead(value_col).over(block_window),
        }
    )
    is_interior = all_not_null(["previous", "next"])
    key_window = Window.partitionBy(key).orderBy(*order)
    boundary_rows = blocks.filter(~is_interior).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value_col).over(key_window)),
            "next": F.coalesce("next", F.lead(value_col).over(key_window)),
        }
    )
    return blocks.filter(is_interior).unionByName(boundary_rows).drop("_block")


def with_following_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over following rows with the same ``keys``, sorted by ``order``.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in it, such as the minute of a
    timestamp. Each block is sorted independently, and only its total enters the cross-block window.
    """

    def sum_after(column: str, partition_by: Sequence[str], order_by: str) -> Column:
        desc_window = Window.partitionBy(*partition_by).orderBy(F.desc(order_by))
        return F.sum(column).over(
            desc_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    blocks = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_totals = blocks.groupBy(*block_keys).agg(F.sum(value_col).alias("_total"))
    offsets = block_totals.select(
        *block_keys, sum_after("_total", keys, "_block").alias("_carried")
    )
    summed = blocks.join(offsets, block_keys).withColumn(
        output_col, F.col("_carried") + sum_after(value_col, block_keys, order)
    )
    return summed.select(*df.columns, output_col)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without a single-partition sort. ``order`` must be unique."""
    # Range boundaries are sampled, so materialize the result to give both branches the same partitioning.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
    ]
    offset = F.lit(offsets).cast("array<bigint>")[F.col("_range")]
    local_row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return partitioned.withColumn(output_col, offset + local_row_number).drop("_range")


def explode_sequence(
    df: DataFrame, start: Column, end: Column, output_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Long sequences are split into chunks, which are distributed by count because their byte size understates the work.
    """
    chunks = df.withColumn(
        "_page", F.explode(F.sequence(start, end, F.lit(chunk_size)))
    )
    partitioned = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    chunk_values = F.sequence("_page", F.least(F.col("_page") + chunk_size - 1, end))
    return partitioned.withColumn(output_col, F.explode(chunk_values)).drop("_page")
