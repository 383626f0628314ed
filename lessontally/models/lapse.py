"""Predict which recently active learners will lapse (churn) in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessontally.functions.conditions import sum_where
from lessontally.scratch import materialize

RECENT_WEEKS = 4
HORIZON_WEEKS = 2


def predict_lapse_risk(
    completions: DataFrame,
    cutoff: date,
    *,
    weekly_decay: float = 0.8,
    prior_examples: float = 50,
) -> DataFrame:
    """Return ``idle_days`` and ``risk`` for each user with a completion in the four weeks up to ``cutoff``.

    The risk is the probability of no completion in the next two weeks. The baseline odds are the ratio of
    the current idle period to that horizon. A logistic regression adjusts the baseline, trained on all
    earlier weekly snapshots with each week weighted ``weekly_decay`` times as much as the next.
    ``prior_examples`` regularizes the coefficients towards zero, so short histories need no special case.
    Completions after ``cutoff`` are ignored.
    """
    history = completions.filter(F.col("completion_date") <= cutoff)
    week = F.col("weeks_ago")
    # The snapshot from the week before the cutoff is censored: only part of its horizon has been observed.
    horizon_days = 7 * F.when(week.between(1, HORIZON_WEEKS), week).otherwise(
        HORIZON_WEEKS
    )
    snapshots = materialize(
        _build_weekly_snapshots(history, cutoff), "lapse-snapshots"
    ).withColumns(
        {
            "features": array_to_vector(F.array(*_feature_columns())),
            "offset": F.log((F.col("idle_days") + 1) / horizon_days),
        }
    )
    label = F.col("lapsed").cast("double").alias("label")
    weight = F.pow(F.lit(weekly_decay), week).alias("weight")
    training_data = snapshots.filter(week > 0).select(
        "features", "offset", label, weight
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="offset",
        weightCol="weight",
        fitIntercept=False,
        tol=1e-3,
    )
    model = regression.fit(
        training_data.union(
            _build_prior_examples(completions.sparkSession, prior_examples)
        )
    )
    # Round for reproducibility: the last digits depend on the order in which partial sums are merged.
    risk = F.round("prediction", 6).alias("risk")
    return model.transform(snapshots.filter(week == 0)).select(
        "user_id", "idle_days", risk
    )


def with_lapse_outcome(
    predictions: DataFrame, completions: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``lapsed``, true if the user had no completions in the two weeks after ``cutoff``."""
    in_horizon = F.col("completion_date").between(
        cutoff + timedelta(days=1), cutoff + timedelta(weeks=HORIZON_WEEKS)
    )
    retained_users = (
        completions.filter(in_horizon)
        .select("user_id", F.lit(False).alias("lapsed"))
        .distinct()
    )
    return predictions.join(retained_users, "user_id", "left").fillna({"lapsed": True})


def _build_weekly_snapshots(completions: DataFrame, cutoff: date) -> DataFrame:
    """Build end-of-week snapshots of recently active learners, with activity to date and a ``lapsed`` label."""
    age_days = F.datediff(F.lit(cutoff), "completion_date")
    snapshot_week = F.col("weeks_ago")
    activity_week = F.col("own_week")
    snapshot_weeks = F.sequence(
        F.greatest(activity_week - RECENT_WEEKS + 1, F.lit(0)), activity_week
    )
    user_window = Window.partitionBy("user_id").orderBy(-snapshot_week)
    return (
        completions.select("user_id", age_days.alias("age"))
        .groupBy("user_id", F.floor(F.col("age") / 7).cast("int").alias("own_week"))
        .agg(
            F.min("age"),
            F.max("age"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, age % 7)"))),
        )
        .toDF("user_id", "own_week", "newest", "oldest", "days")
        .withColumn("weeks_ago", F.explode(snapshot_weeks))
        .groupBy("user_id", snapshot_week)
        .agg(
            F.min("newest").alias("newest"),
            F.max("oldest").alias("oldest"),
            F.sum("days").alias("recent_days"),
            sum_where(activity_week == snapshot_week, F.col("days")).alias("week_days"),
        )
        .select(
            "user_id",
            snapshot_week,
            (F.col("newest") - 7 * snapshot_week).alias("idle_days"),
            (F.max("oldest").over(user_window) - 7 * snapshot_week).alias("known_days"),
            F.sum("week_days").over(user_window).alias("active_days"),
            "recent_days",
            "week_days",
            (
                F.zeroifnull(
                    F.sum("week_days").over(user_window.rangeBetween(1, HORIZON_WEEKS))
                )
                == 0
            ).alias("lapsed"),
        )
    )


def _feature_columns() -> list[Column]:
    idle_days = F.col("idle_days")
    # Activity rate before the current idle period. Inactivity is a stronger signal for frequent users.
    activity_rate = F.col("active_days") / (F.col("known_days") - idle_days + 7)
    activity_features = [
        F.log("active_days"),
        F.log("recent_days"),
        F.log1p("week_days"),
    ]
    return [
        F.lit(1.0),
        F.log1p(idle_days),
        F.log(activity_rate),
        F.log1p(idle_days * activity_rate),
        *activity_features,
    ]


def _build_prior_examples(spark: SparkSession, weight: float) -> DataFrame:
    """Build one positive and one negative one-hot example per feature, acting as a zero-centered prior."""
    num_features = len(_feature_columns())
    row_id = F.col("id")
    features = array_to_vector(
        F.array(
            *((row_id % num_features == i).cast("double") for i in range(num_features))
        )
    )
    label = (row_id < num_features).cast("double")
    return spark.range(2 * num_features, numPartitions=1).select(
        features, F.lit(0.0), label, F.lit(weight / 2)
    )
