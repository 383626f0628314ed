"""Recommend new lessons to each learner.

Learners work through courses in order, so the model is a Markov chain built from the transition counts
between consecutive first completions. A user's recommendations are the most likely successors of their
latest first-time lesson, falling back to the most popular lessons when there are too few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.operators.links import lesson_steps
from lessontally.operators.skew import with_global_row_number, explode_sequence
from lessontally.scratch import materialize
from lessontally.session import limit_partition_size


def suggest_lessons(users: DataFrame, history: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend ``top_n`` lessons, ranked by ``place``, for each of ``users`` with any history.

    Candidates are lessons in ``history`` that the user has not completed. A user gets fewer
    recommendations only if there are not enough candidates.

    For a user who has completed k lessons, the best candidates are in the first k + ``top_n`` entries of a
    ranking. Truncating there is lossless, and the cost scales with the history rather than users times lessons.
    """
    with limit_partition_size(history):
        first_completions = materialize(_get_first_completions(history), "first-takes")
        top_lessons = _top_n_per_user(
            _generate_candidates(users, first_completions, top_n),
            F.col("position"),
            top_n,
        )
        return materialize(
            top_lessons.select("user_id", "place", "lesson_id"), "suggestions"
        )


def _generate_candidates(
    users: DataFrame, first_completions: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of each user's ``top_n`` uncompleted lessons, each with its best ``position``."""
    rankings = _build_lesson_rankings(first_completions)
    position_bounds = rankings.groupBy("source").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    latest_lesson = F.max_by("lesson_id", F.struct("completion_date", "completion_id"))
    user_ranges = (
        first_completions.groupBy("user_id")
        .agg(latest_lesson.alias("latest"), (F.count("*") + top_n).alias("depth"))
        .join(users, "user_id", "left_semi")
        .withColumn("chart", F.explode(F.array("latest", F.lit(None))))
        .join(position_bounds, F.col("chart").eqNullSafe(F.col("source")))
    )
    max_position = F.least("last", F.col("first") + F.col("depth") - 1)
    return (
        explode_sequence(user_ranges, F.col("first"), max_position, "position")
        .join(rankings, "position")
        .join(first_completions, ["user_id", "lesson_id"], "left_anti")
        .groupBy("user_id", "lesson_id")
        .agg(F.min("position").alias("position"))
    )


def _get_first_completions(history: DataFrame) -> DataFrame:
    """Return the first completion per user and lesson. Retakes carry no signal about new lessons."""
    return history.groupBy("user_id", "lesson_id").agg(
        F.min("completion_date").alias("completion_date"),
        F.min("completion_id").alias("completion_id"),
    )


def _build_lesson_rankings(first_completions: DataFrame) -> DataFrame:
    """Rank each ``source`` lesson's successors by frequency, then all lessons by popularity under a null source.

    ``position`` is global across rankings, so sorting a lesson with many successors is spread over many tasks.
    """
    transitions = materialize(lesson_steps(first_completions), "lesson-steps")
    popularity = transitions.groupBy("target").agg(F.sum("weight").alias("weight"))
    entries = transitions.filter(F.col("source").isNotNull()).unionByName(
        popularity, allowMissingColumns=True
    )
    ranked = with_global_row_number(
        entries,
        [F.asc_nulls_last("source"), F.desc("weight"), F.col("target")],
        "position",
    )
    return materialize(
        ranked.select("source", "position", F.col("target").alias("lesson_id")),
        "charts",
    )


def _top_n_per_user(df: DataFrame, order_by: Column, top_n: int) -> DataFrame:
    """Return each user's first ``top_n`` rows, ranked in ``place``. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= top_n)
