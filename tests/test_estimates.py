"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lessontally import DateRange
from lessontally.jobs.user_sketches import UserSketches
from lessontally.operators.sketches import (
    find_heavy_hitters,
    estimate_rolling_distinct_users,
)
from lessontally.plans import estimates
from lessontally.plans.shared_sql import ACTIVE
from lessontally.schemas import COMPLETIONS_SCHEMA, LEARNERS_SCHEMA
from lessontally.session import overridden
from tests.support import make_df, march, collect_sorted_rows, query_duckdb_rows

ACTIVE_COMPLETIONS = f"lesson_completions SEMI JOIN {ACTIVE} USING (user_id)"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_learner_estimates_are_within_five_percent(spark, data_dir):
    daily_users_sql = (
        f"SELECT completion_date, list(user_id) FROM {ACTIVE_COMPLETIONS} GROUP BY 1"
    )
    users_by_day = dict(query_duckdb_rows(data_dir, daily_users_sql))
    rows = collect_sorted_rows(estimates.approx_active_learners(spark, data_dir))
    assert len(rows) == 273
    for day, window_days, estimate in rows:
        exact = len(
            {
                user
                for days_ago in range(window_days)
                for user in users_by_day.get(day - timedelta(days=days_ago), [])
            }
        )
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_refresh_recomputes_sketches_only_for_changed_days(spark, tmp_path):
    sketches = UserSketches(spark, str(tmp_path))
    date_range = DateRange(march(1), march(3))

    def refresh(statuses, records):
        learners_df = make_df(
            spark,
            LEARNERS_SCHEMA,
            [(user, "x", status) for user, status in enumerate(statuses)],
        )
        changed_days = sketches.refresh(
            learners_df, make_df(spark, COMPLETIONS_SCHEMA, records), date_range
        )
        user_counts = [
            row[2]
            for row in collect_sorted_rows(
                estimate_rolling_distinct_users(sketches.table.read(), date_range, [1])
            )
        ]
        return [day.day for day in changed_days], user_counts

    records = [(day, 0, 5, march(day)) for day in (1, 2, 3)]
    late_record = (4, 1, 5, march(2))
    assert refresh(["active", "active"], records) == ([1, 2, 3], [1, 1, 1])
    assert refresh(["active", "active"], records) == ([], [1, 1, 1])
    assert refresh(["active", "active"], [*records[:2], late_record]) == (
        [2, 3],
        [1, 2, 0],
    )
    assert refresh(["gone", "active"], [*records[:2], late_record]) == (
        [1, 2],
        [0, 1, 0],
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    counts_by_week_sql = f"""
        SELECT date_trunc('week', completion_date)::DATE, list(lessons)
        FROM (SELECT user_id, completion_date, count(DISTINCT lesson_id) AS lessons
              FROM {ACTIVE_COMPLETIONS} GROUP BY ALL)
        GROUP BY 1
    """
    counts_by_week = dict(query_duckdb_rows(data_dir, counts_by_week_sql))
    rows = collect_sorted_rows(estimates.approx_daily_count_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (week, len(counts), max(counts)) for week, counts in counts_by_week.items()
    )
    for week, size, _, *quantile_estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            assert estimate in counts_by_week[week]
            assert (
                sum(value < estimate for value in counts_by_week[week]) / size
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in counts_by_week[week]) / size
                >= quantile - 0.005
            )


def assert_heavy_hitters(estimated_counts, exact_counts, min_share):
    threshold = min_share * sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= threshold
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= threshold / 2
        assert abs(estimate - exact_counts[key]) <= threshold / 2


def test_finds_all_user_and_lesson_heavy_hitters(spark, data_dir):
    rows = collect_sorted_rows(estimates.approx_heavy_keys(spark, data_dir))
    for column in ("user_id", "lesson_id"):
        exact_counts = dict(
            query_duckdb_rows(
                data_dir,
                f"SELECT {column}, count(*) FROM lesson_completions GROUP BY 1",
            )
        )
        assert_heavy_hitters(
            {key: count for name, key, count in rows if name == column},
            exact_counts,
            0.001,
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 3 == 0, -2)
        .when(row_id % 203 == 1, -3)
    )
    df = spark.range(200_000, numPartitions=3).select(
        key.otherwise(row_id).alias("key")
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        estimated_counts = {
            key: count
            for _, key, count in collect_sorted_rows(
                find_heavy_hitters(df, ["key"], 0.01)
            )
        }
    assert estimated_counts.keys() == {-1, -2}
    assert_heavy_hitters(
        estimated_counts, Counter(df.toArrow()["key"].to_pylist()), 0.01
    )
