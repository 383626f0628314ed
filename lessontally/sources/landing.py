"""Streaming readers for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lessontally.storage import StoragePath


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest file first."""
    location = StoragePath(spark, path)
    if location.is_file():
        # The file stream source accepts only directories and globs, so match a single file with a glob.
        path = (location.parent / f"{{{location.name}}}").uri
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_export_line_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the text files in ``landing_dir`` as ``file_name`` and ``raw_line``."""
    lines = _build_stream_reader(spark, files_per_batch).text(landing_dir, lineSep="\n")
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
