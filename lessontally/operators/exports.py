"""Validate raw text exports against the source table schemas. Values are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lessontally.functions.conditions import all_not_null
from lessontally.functions.text import DATE_PATTERN, ID_PATTERN, parse_id
from lessontally.schemas import COMPLETIONS_SCHEMA, MAX_NAME_LENGTH, MAX_STATUS_LENGTH

# Error codes for lines that contain no data and so need no repair.
IGNORABLE_ERRORS = ("blank", "header")


def validate_completion_lines(export: DataFrame) -> DataFrame:
    """Add an error code (``fault``) to invalid lines and a typed ``record`` to valid ones.

    The error code is the first match among ``blank``, ``header``, ``field_count``, ``bad_id`` and
    ``bad_date``. One trailing carriage return is allowed.
    """
    line = F.col("raw_line")
    header = ",".join(COMPLETIONS_SCHEMA.names)
    ids_pattern = f"(?:{ID_PATTERN},){{3}}"
    parsed_date = F.try_to_date(F.substring_index(line, ",", -1))
    # Nearly all lines are well formed and short-circuit on the first condition.
    error_code = (
        F.when(
            line.rlike(rf"\A{ids_pattern}{DATE_PATTERN}\r?\z")
            & parsed_date.isNotNull(),
            F.lit(None),
        )
        .when(line.isNull() | line.isin("", "\r"), "blank")
        .when(line.isin(header, header + "\r"), "header")
        .when(F.regexp_count(line, F.lit(",")) != 3, "field_count")
        .when(~line.rlike(rf"\A{ids_pattern}"), "bad_id")
        .otherwise("bad_date")
    )
    *id_cols, date_col = COMPLETIONS_SCHEMA.names
    parsed_ids = (
        F.substring_index(F.substring_index(line, ",", position), ",", -1)
        .try_cast("bigint")
        .alias(name)
        for position, name in enumerate(id_cols, start=1)
    )
    return _with_validation_result(
        export, error_code, F.struct(*parsed_ids, parsed_date.alias(date_col))
    )


def validate_learner_rows(export: DataFrame) -> DataFrame:
    """Add an error code (``fault``) to invalid rows and a typed ``record`` to valid ones.

    The error code is the first match among ``bad_id``, ``missing_value`` and ``too_long``.
    """
    user_id = parse_id(F.col("user_id"))
    error_code = (
        F.when(user_id.isNull(), "bad_id")
        .when(~all_not_null(["user_name", "active_status"]), "missing_value")
        .when(F.length("user_name") > MAX_NAME_LENGTH, "too_long")
        .when(F.length("active_status") > MAX_STATUS_LENGTH, "too_long")
    )
    return _with_validation_result(
        export,
        error_code,
        F.struct(user_id.alias("user_id"), "user_name", "active_status"),
    )


def is_rejected() -> Column:
    """Return a predicate matching lines that failed validation with a non-ignorable error."""
    return ~F.col("fault").isin(*IGNORABLE_ERRORS)


def get_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw values and failure ``reason``."""
    return (
        validated.filter(F.col("fault").isNotNull())
        .drop("record")
        .withColumnRenamed("fault", "reason")
    )


def get_latest_valid_records(validated: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid record with the highest ``line_id`` for each key (the first column of ``schema``)."""
    key_col, *value_cols = schema.names
    return (
        validated.filter(F.col("fault").isNull())
        .select("line_id", "record.*")
        .groupBy(key_col)
        .agg(
            *(F.max_by(name, "line_id").alias(name) for name in value_cols),
            F.max("line_id").alias("line_id"),
        )
    )


def classify_line_outcomes(validated: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return each line's typed values and ``outcome``: its error code, ``superseded`` or ``loaded``."""
    loaded_lines = loaded.select("line_id", F.lit("loaded").alias("kept"))
    return validated.join(loaded_lines, "line_id", "left").select(
        "line_id",
        F.coalesce("fault", "kept", F.lit("superseded")).alias("outcome"),
        "record.*",
    )


def compute_file_stats(validated: DataFrame) -> DataFrame:
    """Count skipped, accepted and rejected lines per file, with the date range of its accepted lines."""
    return validated.groupBy("file_name").agg(
        F.count_if(F.col("fault").isin(*IGNORABLE_ERRORS)).alias("skipped"),
        F.count_if(F.col("fault").isNull()).alias("accepted"),
        F.count_if(is_rejected()).alias("rejected"),
        F.min("record.completion_date").alias("first_date"),
        F.max("record.completion_date").alias("last_date"),
    )


def _with_validation_result(
    export: DataFrame, error_code: Column, record: Column
) -> DataFrame:
    return export.withColumn("fault", error_code).withColumn(
        "record", F.when(F.col("fault").isNull(), record)
    )
