"""Tests that evaluate models on a holdout period and check for leakage of future data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessontally import TableFolder
from lessontally.models.forecast import weekly_forecast
from lessontally.models.lapse import predict_lapse_risk, with_lapse_outcome
from lessontally.models.recommendations import suggest_lessons
from lessontally.plans import predictions
from lessontally.plans.shared_sql import ACTIVE, DISTINCT_COMPLETIONS, ROSTER_ACTIVITY
from lessontally.schemas import COMPLETIONS_SCHEMA, DATE, LEARNERS_SCHEMA, LONG, columns
from tests.support import (
    assert_matches_sql,
    make_df,
    march,
    collect_sorted_rows,
    query_duckdb_rows,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_lapse_risk_covers_every_recent_learner(spark, data_dir):
    risks_df = predictions.lapse_risk_model(spark, data_dir)
    expected_sql = """
        SELECT user_id,
               min(DATE '2024-03-17' - completion_date) FILTER (completion_date <= '2024-03-17')::INT
                   AS idle_days,
               max(completion_date) <= '2024-03-17' AS lapsed
        FROM lesson_completions WHERE completion_date BETWEEN '2024-02-19' AND '2024-03-31'
        GROUP BY user_id HAVING idle_days IS NOT NULL
    """
    assert_matches_sql(risks_df.drop("risk"), data_dir, expected_sql)
    assert all(0 <= row.risk <= 1 for row in risks_df.collect())


def test_lapse_risk_beats_idle_days_baseline_and_is_calibrated(spark, sample_dir):
    risks_pdf = predictions.lapse_risk_model(spark, sample_dir).toArrow().to_pandas()
    assert (
        area_under_curve(risks_pdf.risk, risks_pdf.lapsed)
        > area_under_curve(risks_pdf.idle_days, risks_pdf.lapsed) + 0.02
    )
    assert risks_pdf.risk.mean() == pytest.approx(risks_pdf.lapsed.mean(), abs=0.05)


def test_lapse_risk_ignores_future_data(spark, sample_dir):
    completions_df = TableFolder(spark, sample_dir).completions()
    history_df = completions_df.where(F.col("completion_date") <= march(17))
    assert collect_sorted_rows(
        predict_lapse_risk(completions_df, march(17))
    ) == collect_sorted_rows(predict_lapse_risk(history_df, march(17)))


def test_lapse_risk_beats_idle_days_baseline_with_two_weeks_of_history(
    spark, sample_dir
):
    completions_df = (
        TableFolder(spark, sample_dir)
        .completions()
        .where(F.col("completion_date") >= march(4))
    )
    risks_pdf = (
        with_lapse_outcome(
            predict_lapse_risk(completions_df, march(17)), completions_df, march(17)
        )
        .toArrow()
        .to_pandas()
    )
    assert (
        area_under_curve(risks_pdf.risk, risks_pdf.lapsed)
        > area_under_curve(risks_pdf.idle_days, risks_pdf.lapsed) + 0.02
    )
    assert risks_pdf.risk.mean() == pytest.approx(risks_pdf.lapsed.mean(), abs=0.1)


def test_lapse_risk_without_training_data_increases_with_idle_days(spark):
    completions_df = make_df(
        spark, COMPLETIONS_SCHEMA, [(1, 1, 5, march(16)), (2, 2, 5, march(12))]
    )
    assert collect_sorted_rows(predict_lapse_risk(completions_df, march(17))) == [
        (1, 1, 2 / 16),
        (2, 5, 6 / 20),
    ]


def test_lapse_risk_uses_full_history(spark):
    recent_records = [
        (user, user, 5, march(17) - timedelta(days=days_ago))
        for user in (1, 2)
        for days_ago in (3, 30)
    ]
    completions_df = make_df(
        spark,
        COMPLETIONS_SCHEMA,
        [*recent_records, (9, 1, 5, march(17) - timedelta(days=400))],
    )
    assert (
        len(
            {
                risk
                for _, _, risk in collect_sorted_rows(
                    predict_lapse_risk(completions_df, march(17))
                )
            }
        )
        == 2
    )


def get_lessons_by_user(data_dir, condition):
    query = f"SELECT user_id, list(lesson_id) FROM lesson_completions WHERE {condition} GROUP BY 1"
    rows = query_duckdb_rows(data_dir, query)
    return {user: set(lessons) for user, lessons in rows}


def get_validated_recommendations(spark, data_dir, history):
    """Return recommendations by user, asserting they are complete, distinct and not already taken."""
    catalogue = set().union(*history.values())
    recommendations = defaultdict(list)
    for user, rank, lesson in collect_sorted_rows(
        predictions.next_lesson_recommendations(spark, data_dir)
    ):
        recommendations[user].append(lesson)
        assert rank == len(set(recommendations[user]))
        assert lesson in catalogue - history[user]
    active_users = {user for user, _ in query_duckdb_rows(data_dir, f"FROM {ACTIVE}")}
    expected_counts = {
        user: min(5, len(catalogue - history[user]))
        for user in active_users & history.keys()
    }
    assert Counter(
        {user: len(lessons) for user, lessons in recommendations.items()}
    ) == Counter(expected_counts)
    return recommendations


def test_recommendations_are_complete_when_few_lessons_remain(spark, awkward_dir):
    history = get_lessons_by_user(awkward_dir, "completion_date <= '2024-03-17'")
    assert get_validated_recommendations(spark, awkward_dir, history)


def test_recommendation_hit_rate_exceeds_eighty_percent(spark, sample_dir):
    history = get_lessons_by_user(sample_dir, "completion_date <= '2024-03-17'")
    holdout = get_lessons_by_user(
        sample_dir, "completion_date BETWEEN '2024-03-18' AND '2024-03-31'"
    )
    hits = [
        not holdout[user].isdisjoint(lessons)
        for user, lessons in get_validated_recommendations(
            spark, sample_dir, history
        ).items()
        if holdout.get(user, set()) - history[user]
    ]
    assert len(hits) > 100
    assert np.mean(hits) > 0.8


def test_recommendations_rank_by_lesson_sequence_then_popularity(spark):
    paths = {1: [30], 2: [30, 10, 20], 3: [50], 4: [50], 5: [40], 6: [60]}
    completions = [
        (user, lesson) for user, lessons in paths.items() for lesson in lessons
    ]
    records = [
        (completion_id, *completion, march(1))
        for completion_id, completion in enumerate(completions)
    ]
    recommendations_df = suggest_lessons(
        make_df(spark, LEARNERS_SCHEMA, [(1,), (9,)]),
        make_df(spark, COMPLETIONS_SCHEMA, records),
        4,
    )
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, 10),
        (1, 2, 50),
        (1, 3, 20),
        (1, 4, 40),
    ]


def test_recommendations_keep_rare_successors_of_hub_lesson(spark):
    # User 0's latest lesson is the hub; they have completed all but two of its 200 equally likely successors.
    paths = {
        0: [*range(101, 299), 1],
        **{user: [1, 100 + user] for user in range(1, 201)},
        500: [7],
        501: [7],
    }
    completions = [
        (user, lesson) for user, lessons in paths.items() for lesson in lessons
    ]
    history_df = make_df(
        spark,
        COMPLETIONS_SCHEMA,
        [
            (completion_id, *completion, march(1))
            for completion_id, completion in enumerate(completions)
        ],
    )
    assert collect_sorted_rows(
        suggest_lessons(make_df(spark, LEARNERS_SCHEMA, [(0,)]), history_df, 3)
    ) == [(0, 1, 299), (0, 2, 300), (0, 3, 7)]


def test_segment_features_match_sql_and_clustering_converges(spark, data_dir):
    segments_df = predictions.learner_segments(spark, data_dir)
    features_sql = f"""
        SELECT user_id, count(DISTINCT completion_date)::INT AS active_days,
               count(*) / active_days AS lessons_per_day,
               count(*) FILTER (isodow(completion_date) > 5) / count(*) AS weekend_share
        FROM {DISTINCT_COMPLETIONS} SEMI JOIN {ACTIVE} USING (user_id)
        WHERE completion_date BETWEEN '2023-12-04' AND '2024-03-31' GROUP BY user_id
    """
    assert_matches_sql(segments_df.drop("segment"), data_dir, features_sql)

    users_pdf = segments_df.toArrow().to_pandas()
    features = np.column_stack(
        [
            np.log(users_pdf.active_days),
            np.log(users_pdf.lessons_per_day),
            users_pdf.weekend_share,
        ]
    )
    features /= features.std(axis=0)
    assert set(users_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_identical_learners_share_one_segment(spark, tmp_path):
    learners = [(user, "twin", "active") for user in range(7)]
    records = [
        (user * 10 + day, user, 5, march(day)) for user in range(7) for day in (1, 2, 4)
    ]
    data_dir = write_tables(tmp_path, learners=learners, lesson_completions=records)
    assert [
        row.segment for row in predictions.learner_segments(spark, data_dir).collect()
    ] == [0] * 7


def get_roster_totals(data_dir):
    query = f"SELECT subscription_id, completion_date, count(*) FROM {ROSTER_ACTIVITY} GROUP BY ALL"
    rows = query_duckdb_rows(data_dir, query)
    return Counter(
        {(subscription_id, day): total for subscription_id, day, total in rows}
    )


def test_forecast_covers_every_roster_and_day(spark, data_dir):
    totals = get_roster_totals(data_dir)
    subscriptions = query_duckdb_rows(
        data_dir, "SELECT DISTINCT subscription_id FROM report_rosters ORDER BY 1"
    )
    expected_keys = [
        (subscription_id, march(day))
        for (subscription_id,) in subscriptions
        for day in range(25, 32)
    ]
    rows = collect_sorted_rows(predictions.roster_volume_forecast(spark, data_dir))
    assert [row[:3] for row in rows] == [(*key, totals[key]) for key in expected_keys]
    assert all(0 <= row[3] < float("inf") for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    totals = get_roster_totals(sample_dir)
    loss = 0
    naive_loss = 0
    for subscription_id, day, actual, forecast in collect_sorted_rows(
        predictions.roster_volume_forecast(spark, sample_dir)
    ):
        scale = 1 + np.mean(
            [
                totals[subscription_id, march(24) - timedelta(days=days_ago)]
                for days_ago in range(28)
            ]
        )
        loss += (actual - forecast) ** 2 / scale
        naive_loss += (
            actual - totals[subscription_id, day - timedelta(weeks=1)]
        ) ** 2 / scale
    assert loss < 0.7 * naive_loss


@pytest.mark.parametrize("weeks", [1, 8, 30])
def test_forecast_reproduces_weekly_pattern_and_ignores_future_data(spark, weeks):
    history_days = [
        march(24) - timedelta(days=days_ago) for days_ago in range(7 * weeks)
    ]
    rows = [
        *((1, day, 10 * day.weekday()) for day in history_days),
        (1, march(26), 10**6),
    ]
    totals_df = make_df(
        spark, columns(subscription_id=LONG, completion_date=DATE, lessons=LONG), rows
    )
    forecast_df = weekly_forecast(
        totals_df.select("subscription_id").distinct(), totals_df, march(24)
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [0, 10, 20, 30, 40, 50, 60]
    )


def test_forecast_uses_full_history(spark):
    rows = [(1, march(24) - timedelta(weeks=20), 700)]
    totals_df = make_df(
        spark, columns(subscription_id=LONG, completion_date=DATE, lessons=LONG), rows
    )
    assert (
        collect_sorted_rows(
            weekly_forecast(totals_df.select("subscription_id"), totals_df, march(24))
        )[-1][2]
        > 0
    )
