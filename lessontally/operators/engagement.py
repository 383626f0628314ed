"""Learner and lesson engagement metrics over time.

Every window partition in this module has at most one row per calendar day, so it stays small
regardless of how many records a user or lesson has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.date_range import DateRange
from lessontally.functions.bitmaps import bitmap_cardinality_agg
from lessontally.operators.completions import build_lesson_bitmaps, filter_by_users
from lessontally.operators.learners import active_learners


def idle_learners(
    learners: DataFrame, completions: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return active users with no completions in ``date_range``, with their last earlier completion date, if any."""
    last_activity = (
        completions.filter(F.col("completion_date") <= date_range.end)
        .groupBy("user_id")
        .agg(F.max("completion_date").alias("last_date"))
    )
    return (
        active_learners(learners)
        .join(last_activity, "user_id", "left")
        .filter(F.col("last_date").isNull() | (F.col("last_date") < date_range.start))
        .withColumn("idle_days", F.datediff(F.lit(date_range.end), "last_date"))
    )


def daily_progress(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Compute daily, first-time, rolling 7-day and cumulative distinct lesson counts per active user and date."""
    prior_days_window = (
        Window.partitionBy("user_id", "word")
        .orderBy("completion_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unseen_mask = F.bitwise_not(F.zeroifnull(F.bit_or("bits").over(prior_days_window)))
    daily_counts = (
        build_lesson_bitmaps(completions)
        .withColumn("new_lessons", F.bit_count(F.col("bits").bitwiseAND(unseen_mask)))
        .groupBy("user_id", "completion_date")
        .agg(
            bitmap_cardinality_agg().alias("lessons"),
            F.sum("new_lessons").alias("new_lessons"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    running_totals = {
        "lessons_7_days": F.sum("lessons").over(
            user_window.rangeBetween(-6, Window.currentRow)
        ),
        "lessons_so_far": F.sum("new_lessons").over(user_window),
    }
    return (
        filter_by_users(daily_counts, active_learners(learners))
        .withColumn("day_no", F.unix_date("completion_date"))
        .withColumns(running_totals)
        .drop("day_no")
    )


def streaks(learners: DataFrame, completions: DataFrame, today: date) -> DataFrame:
    """Summarize each active user's consecutive-day streaks, including the longest and the one containing ``today``."""
    active_dates = completions.select("user_id", "completion_date").distinct()
    # Gaps and islands: the date minus its per-user row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("completion_date")
    )
    user_streaks = (
        filter_by_users(active_dates, active_learners(learners))
        .withColumn("streak", F.date_sub("completion_date", row_number))
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("completion_date").alias("start"),
            F.bool_or(F.col("completion_date") == today).alias("is_current"),
        )
    )
    return user_streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        _earliest_peak_day("start", "days").alias("longest_start"),
        F.max(F.when(F.col("is_current"), F.col("days")).otherwise(0)).alias(
            "current_days"
        ),
    )


def weekly_retention(completions: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week of their first completion."""
    cohorts = (
        completions.select("user_id", F.trunc("completion_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("users"))
    )
    # Every user appears in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("users") / cohort_size}
    )


def lesson_statistics(completions: DataFrame) -> DataFrame:
    """Count each lesson's completions, duplicate records, users and users who retook it, and find its peak day."""
    user_stats = (
        completions.groupBy("lesson_id", "user_id")
        .agg(
            F.count("*").alias("records"),
            (F.min("completion_date") < F.max("completion_date")).alias("retook"),
        )
        .groupBy("lesson_id")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("users"),
            F.count_if("retook").alias("retaking_users"),
        )
    )
    volume_stats = (
        completions.groupBy("lesson_id", "completion_date")
        .agg(F.count_distinct("user_id").alias("users"))
        .groupBy("lesson_id")
        .agg(
            F.sum("users").alias("completions"),
            _earliest_peak_day("completion_date", "users").alias("peak_date"),
            F.max("users").alias("peak_users"),
        )
    )
    duplicate_rows = (F.col("records") - F.col("completions")).alias("duplicate_rows")
    return user_stats.join(volume_stats, "lesson_id").select(
        "lesson_id",
        "completions",
        duplicate_rows,
        "users",
        "retaking_users",
        "peak_date",
        "peak_users",
    )


def _earliest_peak_day(date_col: str, count_col: str) -> Column:
    """Return the ``date_col`` value with the highest ``count_col`` in a group, taking the earliest on a tie.

    Both are packed into one numeric key because ordering by a struct would force a sort-based aggregation.
    """
    return F.max_by(
        date_col,
        F.col(count_col).cast("bigint") * date.max.toordinal() - F.unix_date(date_col),
    )
