"""Filter, deduplicate and aggregate completion records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally.functions.bitmaps import (
    lesson_bitmap_agg,
    bitmap_cardinality_agg,
    lesson_word_index,
)
from lessontally.functions.conditions import all_not_null
from lessontally.schemas import COMPLETION_KEY


def filter_by_users(completions: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``, using a semi join to avoid duplicating them."""
    matched = completions.join(users.select("user_id"), "user_id", "left_semi")
    return matched.select(*completions.columns)


def filter_by_user_ids(completions: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Filter by a short list of user ids, with predicate pushdown. An empty list matches no rows."""
    return completions.filter(F.col("user_id").isin(list(user_ids)))


def join_learners(completions: DataFrame, learners: DataFrame) -> DataFrame:
    """Inner join completions to learners, appending the learner columns.

    With a shuffle hash join, a task holds one partition of learners and streams completions unsorted, even under skew.
    """
    learner_cols = [name for name in learners.columns if name != "user_id"]
    return completions.join(learners.hint("shuffle_hash"), "user_id").select(
        *completions.columns, *learner_cols
    )


def drop_incomplete_messages(messages: DataFrame) -> DataFrame:
    """Drop feed messages with a null user, lesson or date."""
    return messages.filter(all_not_null(COMPLETION_KEY))


def latest_records(completions: DataFrame) -> DataFrame:
    """Deduplicate by user, lesson and date, keeping the row with the highest ``completion_id``.

    Uses an aggregate rather than a window so partial aggregation removes duplicates before the shuffle.
    """
    value_cols = [
        name
        for name in completions.columns
        if name not in ("completion_id", *COMPLETION_KEY)
    ]
    latest = completions.groupBy(*COMPLETION_KEY).agg(
        F.max("completion_id").alias("completion_id"),
        *(F.max_by(name, "completion_id").alias(name) for name in value_cols),
    )
    return latest.select(*completions.columns)


def build_lesson_bitmaps(completions: DataFrame) -> DataFrame:
    """Build a lesson bitmap (``bits``) and a row count (``records``) per user, date and bitmap ``word``.

    This is the only full-size shuffle in most queries. Partial aggregation removes duplicates first,
    and the grouping key spreads even the highest-volume user across many tasks.
    """
    return completions.groupBy("user_id", "completion_date", lesson_word_index()).agg(
        lesson_bitmap_agg(), F.count("*").alias("records")
    )


def user_days(completions: DataFrame) -> DataFrame:
    """Count distinct ``lessons`` and total ``records`` (including duplicates) per user and date.

    The result has at most one row per user per day, so joins and windows on ``user_id`` are safe from skew.
    """
    return (
        build_lesson_bitmaps(completions)
        .groupBy("user_id", "completion_date")
        .agg(
            bitmap_cardinality_agg().alias("lessons"), F.sum("records").alias("records")
        )
    )


def compute_user_totals(completions: DataFrame) -> DataFrame:
    """Compute ``source_rows``, distinct ``completions``, ``first_date`` and ``last_date`` per user."""
    return (
        build_lesson_bitmaps(completions)
        .groupBy("user_id")
        .agg(
            F.sum("records").alias("source_rows"),
            bitmap_cardinality_agg().alias("completions"),
            F.min("completion_date").alias("first_date"),
            F.max("completion_date").alias("last_date"),
        )
    )
