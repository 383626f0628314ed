"""Streaming completion state, stored as lesson bitmaps per user and day so that updates are idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.functions.bitmaps import (
    lesson_bitmap_agg,
    bitmap_cardinality_agg,
    lesson_word_index,
    bitmap_union_agg,
)
from lessontally.operators.completions import drop_incomplete_messages
from lessontally.schemas import DATE, LONG, UTC_TIME, columns

COMPLETION_BITMAP_SCHEMA = columns(
    user_id=LONG, completion_date=DATE, word=LONG, bits=LONG, last_received_at=UTC_TIME
)

USER_DAY_KEY = ["user_id", "completion_date"]


def build_completion_bitmaps(messages: DataFrame) -> DataFrame:
    """Aggregate ``messages`` into lesson bitmaps per user and day, dropping incomplete messages."""
    return (
        drop_incomplete_messages(messages)
        .groupBy(*USER_DAY_KEY, lesson_word_index())
        .agg(lesson_bitmap_agg(), _max_received_at("received_at"))
    )


def united(seen: DataFrame) -> DataFrame:
    """Merge bitmaps into one row per user, day and word index."""
    return seen.groupBy(*USER_DAY_KEY, "word").agg(
        bitmap_union_agg(), _max_received_at()
    )


def counted(seen: DataFrame) -> DataFrame:
    """Return the distinct ``lessons`` count and ``last_received_at`` per user and day.

    The input bitmaps must already be merged, as by ``united``.
    """
    return seen.groupBy(*USER_DAY_KEY).agg(
        bitmap_cardinality_agg().alias("lessons"), _max_received_at()
    )


def _max_received_at(column: str = "last_received_at") -> Column:
    return F.max(column).alias("last_received_at")
