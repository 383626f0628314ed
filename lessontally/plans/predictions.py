"""Models trained on completions up to a cutoff date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.date_range import DateRange, DateLike, as_date
from lessontally.models import forecast, lapse, recommendations, segments
from lessontally.operators.learners import active_learners
from lessontally.operators.rosters import daily_totals
from lessontally.sources.tables import TableFolder


def lapse_risk_model(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = "2024-03-17"
) -> DataFrame:
    """Predict each recent learner's risk of two weeks of inactivity and include the actual outcome."""
    completions = TableFolder(spark, data_dir).completions()
    cutoff_date = as_date(cutoff)
    scores = lapse.with_lapse_outcome(
        lapse.predict_lapse_risk(completions, cutoff_date), completions, cutoff_date
    )
    return scores.select("user_id", "idle_days", "lapsed", "risk")


def next_lesson_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = "2024-03-17"
) -> DataFrame:
    """Recommend five lessons each active user has not yet completed, ranked by likelihood."""
    tables = TableFolder(spark, data_dir)
    history = tables.completions().filter(F.col("completion_date") <= as_date(cutoff))
    return recommendations.suggest_lessons(active_learners(tables.learners()), history)


def learner_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2023-12-04",
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Cluster active learners into four segments by frequency, volume and weekend activity."""
    tables = TableFolder(spark, data_dir)
    features = segments.compute_activity_features(
        tables.learners(), tables.completions(DateRange(start, end))
    )
    return segments.with_segment(features)


def roster_volume_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = "2024-03-24"
) -> DataFrame:
    """Forecast each subscription's daily lessons for the seven days after the cutoff and include actuals."""
    tables = TableFolder(spark, data_dir)
    cutoff_date = as_date(cutoff)
    rosters = tables.read("report_rosters")
    totals = daily_totals(rosters, tables.learners(), tables.completions())
    predictions = forecast.weekly_forecast(
        rosters.select("subscription_id").distinct(), totals, cutoff_date
    )
    return forecast.with_actuals(
        predictions, totals.filter(forecast.get_forecast_window(cutoff_date).covers())
    )
