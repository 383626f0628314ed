"""Forecast daily lesson volume per subscription for the next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.date_range import DateRange
from lessontally.functions.conditions import sum_where
from lessontally.scratch import materialize

_WEEKDAYS = range(7)
# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.6
# Lesson count at which a subscription's own weekday seasonality and the global one get equal weight.
_SEASONALITY_PRIOR_LESSONS = 300


def weekly_forecast(
    subscriptions: DataFrame, daily_totals: DataFrame, cutoff: date
) -> DataFrame:
    """Return a daily ``forecast`` per subscription for the seven days after ``cutoff``.

    ``daily_totals`` holds ``lessons`` per subscription and day; dates after ``cutoff`` are ignored.
    The forecast is a weekly level multiplied by each weekday's share. The level is an exponentially
    weighted average over all weeks in which any subscription had lessons.
    Weekday shares of low-volume subscriptions are smoothed towards the global shares.
    """
    history = daily_totals.filter(F.col("completion_date") <= cutoff)
    weeks_ago = F.floor(F.datediff(F.lit(cutoff), "completion_date") / 7)
    lessons = F.col("lessons")
    weekday_totals = (
        sum_where(F.weekday("completion_date") == day, lessons) for day in _WEEKDAYS
    )
    profiles = history.groupBy("subscription_id").agg(
        F.sum(lessons * F.pow(F.lit(_WEEKLY_DECAY), weeks_ago)).alias("weighted"),
        F.collect_set(weeks_ago).alias("weeks"),
        F.sum(lessons).alias("lessons"),
        F.array(*weekday_totals).alias("by_weekday"),
    )
    profiles = materialize(profiles, "volume-profiles")

    active_weeks = profiles.select(F.explode("weeks")).distinct().collect()
    level = F.try_divide(
        "weighted", F.lit(sum(_WEEKLY_DECAY**week for (week,) in sorted(active_weeks)))
    )
    weekday = F.weekday("report_date")
    prior_lessons = (
        _SEASONALITY_PRIOR_LESSONS * _global_weekday_shares(profiles)[weekday]
    )
    weekday_share = (F.col("by_weekday")[weekday] + prior_lessons) / (
        lessons + _SEASONALITY_PRIOR_LESSONS
    )
    return (
        subscriptions.join(profiles, "subscription_id", "left")
        .withColumn("report_date", F.explode(get_forecast_window(cutoff).as_array()))
        .select(
            "subscription_id",
            "report_date",
            F.zeroifnull(level * weekday_share).alias("forecast"),
        )
    )


def with_actuals(forecast: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add each day's ``actual`` total to the forecast, for detecting anomalous reports."""
    actuals = daily_totals.withColumnsRenamed(
        {"completion_date": "report_date", "lessons": "actual"}
    )
    return forecast.join(actuals, ["subscription_id", "report_date"], "left").select(
        "subscription_id",
        "report_date",
        F.zeroifnull("actual").alias("actual"),
        "forecast",
    )


def get_forecast_window(cutoff: date) -> DateRange:
    """Return the date range covered by a forecast made at ``cutoff``."""
    return DateRange.ending(cutoff + timedelta(weeks=1), 7)


def _global_weekday_shares(profiles: DataFrame) -> Column:
    """Return an array of each weekday's share of lessons across all subscriptions."""
    weekday_totals = profiles.agg(
        *(F.zeroifnull(F.sum(F.col("by_weekday")[day])) for day in _WEEKDAYS)
    ).first()
    return F.lit([lessons / max(sum(weekday_totals), 1) for lessons in weekday_totals])
