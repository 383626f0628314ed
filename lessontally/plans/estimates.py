"""Sketch-based approximate aggregations that shuffle far less data than their exact equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessontally.date_range import DateRange, DateLike
from lessontally.jobs.user_sketches import UserSketches
from lessontally.operators import sketches
from lessontally.scratch import new_temp_path
from lessontally.sources.tables import TableFolder

ROLLING_WINDOW_DAYS = (1, 7, 28)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_THRESHOLD = 0.001


def approx_active_learners(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2024-01-01",
    end: DateLike = "2024-03-31",
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active learner counts by merging stored daily sketches."""
    tables = TableFolder(spark, data_dir)
    date_range = DateRange(start, end)
    refresh_range = DateRange.ending(
        date_range.end, len(date_range) + max(ROLLING_WINDOW_DAYS) - 1
    )
    sketch_store = UserSketches(spark, work_dir or new_temp_path(spark, "sketches"))
    sketch_store.refresh(tables.learners(), tables.completions(), refresh_range)
    return sketches.estimate_rolling_distinct_users(
        sketch_store.table.read(), date_range, ROLLING_WINDOW_DAYS
    )


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of per-user daily lesson counts for each week."""
    tables = TableFolder(spark, data_dir)
    return sketches.estimate_weekly_count_quantiles(
        tables.learners(), tables.completions(), QUANTILES
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and lessons that each account for at least 0.1% of all records."""
    completions = TableFolder(spark, data_dir).completions()
    return sketches.find_heavy_hitters(
        completions, ["user_id", "lesson_id"], HEAVY_HITTER_THRESHOLD
    )
