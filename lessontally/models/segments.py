"""Segment learners by clustering their activity features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.functions.conditions import sum_where
from lessontally.operators.completions import filter_by_users, user_days
from lessontally.operators.learners import active_learners
from lessontally.scratch import materialize

_SATURDAY = 5


def compute_activity_features(learners: DataFrame, completions: DataFrame) -> DataFrame:
    """Compute ``active_days``, ``lessons_per_day`` and ``weekend_share`` per active user with completions."""
    weekend_lessons = sum_where(
        F.weekday("completion_date") >= _SATURDAY, F.col("lessons")
    )
    user_features = (
        user_days(completions)
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.avg("lessons").alias("lessons_per_day"),
            (weekend_lessons / F.sum("lessons")).alias("weekend_share"),
        )
    )
    return filter_by_users(user_features, active_learners(learners))


def with_segment(
    user_features: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment``, numbered from the least to the most frequently active learners.

    Active days and lessons per day are log-transformed, and all three features are scaled to equal variance.
    """
    user_features = materialize(user_features, "habits")
    if user_features.isEmpty():
        return user_features.withColumn("segment", F.lit(0))
    feature_cols = [
        F.log("active_days"),
        F.log("lessons_per_day"),
        F.col("weekend_share"),
    ]
    scaled = user_features.withColumn(
        "features", _scale_to_unit_variance(user_features, feature_cols)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(scaled)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(scaled).select(
        *user_features.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _scale_to_unit_variance(df: DataFrame, feature_cols: list[Column]) -> Column:
    """Return a vector of ``feature_cols`` scaled to unit variance over ``df``. Constant features become 0."""
    stddevs = df.agg(
        *(F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled_cols = (
        col / stddev if stddev else F.lit(0.0)
        for col, stddev in zip(feature_cols, stddevs)
    )
    return array_to_vector(F.array(*scaled_cols))
