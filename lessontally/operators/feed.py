"""Completeness and latency checks for the completion message feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.date_range import DateRange
from lessontally.functions.conditions import arrival_lag_days
from lessontally.operators.completions import drop_incomplete_messages
from lessontally.operators.learners import active_learners
from lessontally.schemas import COMPLETION_KEY


def get_first_arrivals(feed: DataFrame) -> DataFrame:
    """Return one row per completion, with the ``lag_days`` of its earliest message."""
    return (
        drop_incomplete_messages(feed)
        .groupBy(*COMPLETION_KEY)
        .agg(F.min(arrival_lag_days()).alias("lag_days"))
    )


def lag_histogram(feed: DataFrame) -> DataFrame:
    """Count completions per arrival lag, with the cumulative share received within that lag."""
    histogram = (
        get_first_arrivals(feed)
        .groupBy("lag_days")
        .agg(F.count("*").alias("completions"))
    )
    # The unpartitioned window stays small: one row per distinct lag, bounded by the date span.
    lag_window = Window.orderBy("lag_days")
    total_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("completions").over(lag_window) / F.sum(
        "completions"
    ).over(total_window)
    return histogram.withColumn("cumulative_share", cumulative_share)


def late_corrections(learners: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``reported`` and ``corrected`` counts for rows a midnight run undercounts due to late-arriving data."""
    return (
        get_first_arrivals(feed)
        .groupBy("user_id", "completion_date")
        .agg(
            F.count_if(F.col("lag_days") <= 0).alias("in_time"),
            F.count("*").alias("lessons"),
        )
        .join(active_learners(learners), "user_id")
        .groupBy("user_name", "completion_date")
        .agg(F.sum("in_time").alias("reported"), F.sum("lessons").alias("corrected"))
        .filter(F.col("corrected") > F.col("reported"))
    )


def discrepancies(
    completions: DataFrame, feed: DataFrame, date_range: DateRange
) -> DataFrame:
    """Reconcile feed and source, flagging ids as ``missing_in_feed``, ``missing_in_source`` or ``differs``.

    An id is checked, using all of its rows, if either side dates it within ``date_range``. Outside that
    range, the source scan is limited to ids between the feed's minimum and maximum in-range ids.
    """
    feed = feed.filter(F.col("completion_id").isNotNull())
    min_id, max_id = (
        feed.filter(date_range.covers())
        .agg(F.min("completion_id"), F.max("completion_id"))
        .first()
    )
    in_id_range = F.col("completion_id").between(F.lit(min_id), F.lit(max_id))
    source = completions.filter(date_range.covers() | in_id_range)
    feed_summary = (
        feed.select("message_id", "completion_id", *COMPLETION_KEY)
        .distinct()
        .groupBy("completion_id")
        .agg(
            F.count("*").alias("messages"),
            F.struct(*map(_common_value_or_null, COMPLETION_KEY)).alias("content"),
            F.bool_or(date_range.covers()).alias("sent_in_window"),
        )
    )
    discrepancy_type = (
        F.when(F.col("messages").isNull(), "missing_in_feed")
        .when(F.col("in_source").isNull(), "missing_in_source")
        .when(~F.struct(*COMPLETION_KEY).eqNullSafe(F.col("content")), "differs")
    )
    return (
        source.withColumn("in_source", F.lit(True))
        .join(feed_summary, "completion_id", "full")
        .filter(date_range.covers() | F.col("sent_in_window"))
        .select(
            "completion_id",
            discrepancy_type.alias("finding"),
            F.zeroifnull("messages").alias("messages"),
        )
        .filter(F.col("finding").isNotNull())
    )


def _common_value_or_null(name: str) -> Column:
    """Return the column value shared by all rows in a group, or null if values differ or any is null."""
    is_consistent = (F.min(name) == F.max(name)) & (F.count(name) == F.count("*"))
    return F.when(is_consistent, F.min(name)).alias(name)
