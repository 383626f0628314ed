"""Read and number CSV records, preserving their raw text.

A quoted name can contain a newline, which forces Spark's CSV source to read each file in one task
regardless of its size. This module uses regular text splits instead. The quote count before a split
shows whether it starts inside a quoted field, which is enough to delimit and number its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lessontally.functions.csv_records import FIELD_PATTERN
from lessontally.scratch import materialize
from lessontally.session import limit_partition_size

_SPLIT_KEY = ["split_start", "path"]
_RECORD_KEY = ["path", "record_no", "earlier_rows"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV record, with ``path``, zero-based ``record_no``, ``earlier_rows`` and ``record``.

    ``earlier_rows`` counts the non-header records in files of the same directory that sort earlier by
    name. A stray quote or an unterminated quoted field fails the read before multiline records are merged.
    """
    raw_lines = spark.read.text(path, lineSep="\n")
    # Split boundaries depend on the cluster size at scan time, so number the lines in a single scan.
    with limit_partition_size(raw_lines):
        lines = materialize(_number_lines(raw_lines), "csv-lines")
    ends_in_quotes = F.col("starts_quoted") != F.col("parity")
    starts_in_quotes = ends_in_quotes != (F.col("quotes") % 2 == 1)
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "line", F.when(ends_in_quotes, '"')
    )
    is_valid = (F.col("quotes") == 0) | balanced_line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    )
    lines = (
        lines.join(materialize(_compute_split_offsets(lines), "csv-splits"), _SPLIT_KEY)
        .withColumn(
            "record_no",
            F.col("records_before") + _count_record_ends("line_no", "odd_lines_before"),
        )
        .withColumn(
            "line", F.when(is_valid, F.col("line")).otherwise(raise_malformed_record())
        )
    )
    is_fragment = starts_in_quotes | ends_in_quotes
    fragments = F.sort_array(F.collect_list(F.struct("split_start", "line_no", "line")))
    multiline_records = (
        lines.filter(is_fragment)
        .groupBy(*_RECORD_KEY)
        .agg(F.array_join(fragments["line"], "\n"))
    )
    return (
        lines.filter(~is_fragment)
        .select(*_RECORD_KEY, F.col("line").alias("record"))
        .union(multiline_records)
    )


def raise_malformed_record() -> Column:
    """Return an expression that raises an error with the current record number and file path."""
    return F.raise_error(
        F.format_string("record %d of %s is damaged", "record_no", "path")
    )


def _number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the lines within each split and add the parity of the split's running quote count."""
    lines = raw_lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
        (
            F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
        ).alias("quotes"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    return (
        lines.withColumn("line_no", F.row_number().over(split_window) - 1)
        .withColumn("parity", _running_sum(F.col("quotes"), split_window) % 2)
        .withColumn(
            "odd_lines_before", _exclusive_running_sum(F.col("parity"), split_window)
        )
        .drop("position")
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """For each split, compute whether it starts inside quotes and how many records end before it."""
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.sum("parity").alias("odd_lines"),
            F.sum("quotes").alias("quotes"),
        )
        .withColumn("folder", F.regexp_replace("path", "[^/]*$", ""))
        .repartition("folder")
    )
    by_file = Window.partitionBy("folder", "path")
    by_folder = Window.partitionBy("folder")
    file_window = by_file.orderBy("split_start")
    folder_window = by_folder.orderBy("path", "split_start")
    record_count = _count_record_ends("lines", "odd_lines")
    row_count = record_count - (F.col("split_start") == 0).cast("int")
    unpaired_quote_error = F.raise_error(
        F.format_string("%s is damaged: it has an unpaired quote", "path")
    )
    starts_quoted = F.when(
        F.sum("quotes").over(by_file) % 2 == 0,
        _exclusive_running_sum(F.col("quotes"), file_window) % 2,
    )
    return splits.withColumn(
        "starts_quoted", starts_quoted.otherwise(unpaired_quote_error)
    ).select(
        *_SPLIT_KEY,
        "starts_quoted",
        _exclusive_running_sum(record_count, file_window).alias("records_before"),
        (
            _exclusive_running_sum(row_count, folder_window)
            - _exclusive_running_sum(row_count, file_window)
        ).alias("earlier_rows"),
    )


def _count_record_ends(line_count_col: str, odd_count_col: str) -> Column:
    """Count the lines in a split prefix that end outside quotes, given its total and odd-parity line counts."""
    even_count = F.col(line_count_col) - F.col(odd_count_col)
    return F.when(F.col("starts_quoted") == 1, F.col(odd_count_col)).otherwise(
        even_count
    )


def _running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return _running_sum(value, window) - value
