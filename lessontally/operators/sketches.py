"""Approximate aggregations using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally.date_range import DateRange
from lessontally.operators.completions import filter_by_users, user_days
from lessontally.operators.learners import active_learners

# 2^14 HyperLogLog registers take 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Sketches are pre-aggregated into this many groups so that no single task merges one from every scan task.
_MERGE_GROUPS = 256


def build_daily_user_sketches(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of the active users who completed a lesson."""
    return (
        filter_by_users(completions, active_learners(learners))
        .groupBy("completion_date")
        .agg(F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"))
    )


def estimate_rolling_distinct_users(
    sketches: DataFrame, date_range: DateRange, span_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct ``users`` over rolling windows of ``span_days`` days ending on each ``report_date``."""
    window_start = F.date_sub("report_date", F.col("span_days") - 1)
    date_spine = (
        sketches.sparkSession.range(1, numPartitions=1)
        .select(F.explode(date_range.as_array()).alias("report_date"))
        .withColumn("span_days", F.explode(F.lit(list(span_days))))
        .withColumn(
            "completion_date", F.explode(F.sequence(window_start, "report_date"))
        )
    )
    return (
        date_spine.join(sketches, "completion_date", "left")
        .groupBy("report_date", "span_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )


def estimate_weekly_count_quantiles(
    learners: DataFrame, completions: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named ``quantiles`` of active users' daily lesson counts for each week."""
    estimates = F.percentile_approx(
        "lessons", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_by_users(user_days(completions), active_learners(learners))
        .groupBy(F.trunc("completion_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("user_days"),
            F.max("lessons").alias("max_lessons"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, key_columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find key values that occur in at least ``min_share`` of the rows, in one scan without shuffling keys.

    Every such value is returned, and none below half that share. A frequent-items sketch tracking
    n values has a count error under 3.5 / n of the rows, so the size chosen here keeps the error
    below a quarter of ``min_share``. The filter threshold is midway between the two bounds.
    """
    max_tracked = F.lit(math.ceil(14 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketches = (
        F.call_function("approx_top_k_accumulate", F.col(key), max_tracked).alias(key)
        for key in key_columns
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        df.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(key_columns), "key_name", "sketch")
        .groupBy("key_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
        .select(
            "rows", "key_name", F.inline("top").alias("key_value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("rows"))
        .drop("rows")
    )
