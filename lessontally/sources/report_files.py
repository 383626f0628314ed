"""Readers that load published report files as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally import layout
from lessontally.functions.csv_records import parse_report_record
from lessontally.functions.text import parse_date
from lessontally.schemas import REPORT_SCHEMA
from lessontally.sources.csv_records import raise_malformed_record, read_records
from lessontally.storage import escape_glob


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report file, or directory of report files, at ``path``."""
    return _parse_data_rows(read_records(spark, escape_glob(path))).select(
        *REPORT_SCHEMA.names
    )


def read_numbered_report(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory export, adding ``file_name`` and ``row_no`` columns.

    Row numbers start at 1 and continue across files in file name order.
    """
    row_no = (F.col("earlier_rows") + F.col("record_no")).alias("row_no")
    rows = _parse_data_rows(read_records(spark, escape_glob(directory)))
    return rows.select(row_no, *REPORT_SCHEMA.names, _file_name().alias("file_name"))


class ReportArchive:
    """Reader for all report files published under a storage root and prefix."""

    def __init__(
        self, spark: SparkSession, storage_root: str, prefix: str | None = None
    ) -> None:
        directory = escape_glob(f"{storage_root}/{layout.key_prefix(prefix)}")
        self._spark = spark
        self._prefix = prefix
        self._files = (
            f"{directory}/????-??-??/{layout.REPORT_NAME}_????-??-??_????-??-??.csv"
        )

    def inventory(self) -> DataFrame:
        """Return each file's ``object_key``, ``header``, row count (``report_rows``) and total ``lessons``."""
        object_key = layout.object_key_column(
            F.lit(self._prefix), _extract_date_from_key(1), _file_name()
        )
        return (
            _parse_fields(read_records(self._spark, self._files))
            .groupBy("path")
            .agg(
                F.max(F.when(F.col("record_no") == 0, F.col("record"))).alias("header"),
                F.count("lessons_completed").alias("report_rows"),
                F.zeroifnull(F.sum("lessons_completed")).alias("lessons"),
            )
            .select(object_key.alias("object_key"), "header", "report_rows", "lessons")
        )

    def latest_rows(self) -> DataFrame:
        """Return each date's rows from the latest upload covering that date, with its ``upload_day``.

        Date coverage comes from the object keys, so a later upload with no rows for a date clears that date.
        Ties on upload day are broken by the latest file modification time.
        """
        rows = _parse_data_rows(read_records(self._spark, self._files))
        all_dates = rows.agg(F.collect_set("completion_date")).scalar()
        covered_dates = F.filter(
            "calendar", lambda day: day.between(F.col("first_day"), F.col("last_day"))
        )
        upload = F.struct(
            _extract_date_from_key(1).alias("upload_day"), "modificationTime", "path"
        )
        upload_coverage = (
            self._spark.read.load(self._files, "binaryFile")
            .select(F.col("_metadata.file_path").alias("path"), "modificationTime")
            .withColumns(
                {
                    "first_day": _extract_date_from_key(2),
                    "last_day": _extract_date_from_key(3),
                    "calendar": all_dates,
                }
            )
            .select(
                upload.alias("upload"),
                F.explode(covered_dates).alias("completion_date"),
            )
        )
        latest_uploads = (
            upload_coverage.groupBy("completion_date")
            .agg(F.max("upload").alias("upload"))
            .select("completion_date", "upload.path", "upload.upload_day")
        )
        return rows.join(latest_uploads, ["path", "completion_date"]).select(
            *REPORT_SCHEMA.names, "upload_day"
        )


def _parse_data_rows(records: DataFrame) -> DataFrame:
    return _parse_fields(records).filter(F.col("record_no") > 0)


def _parse_fields(records: DataFrame) -> DataFrame:
    """Add the parsed report columns, which are null for header rows. A malformed record fails the read."""
    fields = parse_report_record(F.col("record"))
    malformed_error = raise_malformed_record()
    return records.withColumns(
        {
            name: F.when(F.col("record_no") > 0, F.coalesce(value, malformed_error))
            for name, value in fields.items()
        }
    )


def _file_name() -> Column:
    return F.substring_index("path", "/", -1)


def _extract_date_from_key(group: int) -> Column:
    return parse_date(F.regexp_extract("path", layout.KEY_PATTERN, group))
