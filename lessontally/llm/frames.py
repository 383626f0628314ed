"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.scratch import new_scratch_path, scratch_scope
from lessontally.session import overridden

_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its result is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Small row groups bound reader memory: a row can be megabytes, and a read batch never exceeds a row group.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
}

# The data type of ``row_key``.
ROW_KEY_TYPE = "struct<doc_id long, text_hash long>"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage so the result survives executor loss."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that is cleaned up on exit, yielding a function that saves one result outside it."""
    path = new_scratch_path(spark, purpose)
    with scratch_scope(spark):
        yield lambda rows: _materialize_to_parquet(rows, path)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``summary``, which has one row per ``key``, using null-safe equality.

    A null-safe join reshuffles both sides, even if one was just aggregated by the join key. Adaptive
    query execution needs that shuffle to split skewed partitions of ``rows``.
    """
    summary_key = unique_column_name(rows, "summary_key")
    renamed = summary.withColumnRenamed(key, summary_key)
    return rows.join(renamed, F.col(key).eqNullSafe(F.col(summary_key)), how).drop(
        summary_key
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text(), *extra_cols
    )


def row_key() -> Column:
    """Return a compact, non-null join key that distinguishes documents even with duplicate or null ids."""
    # Make all fields nullable to match materialized tables. Otherwise a join adds a cast and loses its partitioning.
    return F.struct("doc_id", F.xxhash64(sanitized_text())).cast(ROW_KEY_TYPE)


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping other values, null ids and conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).select(
        "doc_id", F.col("label").cast("int")
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even when it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with overridden(rows.sparkSession, _MATERIALIZE_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
