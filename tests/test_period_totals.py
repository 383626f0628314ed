"""Tests for period totals with overlapping rosters and duplicate completions.

All people and records are synthetic.
"""

import re
from datetime import date
from lessontally.plans.reports import REPORT_PERIOD_TOTALS_SQL, report_period_totals
from lessontally.scratch import materialize
from tests.support import assert_matches_sql, march, write_tables


def active(*users):
    return [(user, "Ida", "active") for user in users]


def add_completion_ids(completions):
    return [
        (completion_id, *completion)
        for completion_id, completion in enumerate(completions)
    ]


def test_totals_match_sql_for_overlapping_rosters_across_month_boundary(
    spark, tmp_path
):
    days = [date(2024, 2, 20), date(2024, 2, 28), date(2024, 2, 29), march(1), march(4)]
    shared_user_completions = [
        (1, lesson + day.day, day) for day in days for lesson in (0, 1, 64, 200)
    ]
    other_completions = [
        (2, 28, days[2]),
        (2, 28, march(1)),
        (2, 1, march(1)),
        (3, 1, march(2)),
        (3, 900, march(20)),
    ]
    data_dir = write_tables(
        tmp_path,
        learners=active(1, 2, 3),
        lesson_completions=add_completion_ids(
            shared_user_completions + other_completions * 2
        ),
        report_rosters=[
            *((subscription_id, 1) for subscription_id in range(6)),
            (0, 2),
            (0, 3),
            (1, 3),
            (9, 2),
        ],
    )
    assert_matches_sql(
        report_period_totals(spark, data_dir), data_dir, REPORT_PERIOD_TOTALS_SQL
    )
