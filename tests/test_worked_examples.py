"""Test plans against hand-calculated results. All people, buckets and corrupted values are synthetic."""

from datetime import date, datetime

import pytest

from lessontally.plans import (
    audits,
    delivery,
    engagement,
    extracts,
    loading,
    reports,
    runs,
)
from tests.support import march, collect_sorted_rows, write_tables

format_file_name = "lesson_completion_report_{}_{}.csv".format
FEBRUARY_29 = date(2024, 2, 29)

LEARNERS = [
    (1, "Ida", "active"),
    (2, "Ida", "ACTIVE"),
    (3, "Uli", "active"),
    (4, "Pat", "\xa0active"),
    (5, "Ina", ""),
    (6, "Idle", "active"),
]
# March 3 is a Sunday. Record 3 duplicates record 2, and users 8 and 9 are missing from LEARNERS.
COMPLETIONS = [
    (1, 1, 10, march(3)),
    (2, 1, 10, march(4)),
    (3, 1, 10, march(4)),
    (4, 1, 11, march(4)),
    (5, 1, 12, march(10)),
    (6, 2, 10, march(4)),
    (7, 2, 99, march(4)),
    (8, 3, 11, FEBRUARY_29),
    (9, 4, 10, march(4)),
    (10, 8, 10, march(3)),
    (11, 8, 10, march(3)),
    (12, 9, 12, march(11)),
]
CHANGES = [
    (1, march(1, 9), 8, "delete", None, None, "active"),
    (2, march(2, 9), 8, "insert", "Back", "active", None),
    (3, march(4, 0), 8, "delete", None, None, "active"),
    (3, march(4, 0), 8, "delete", None, None, "active"),
    (4, march(4, 0), 1, "update", "Ida", "paused", "paused"),
    (5, march(4, 0), 1, "update", "Ida", "active", "paused"),
    (6, march(9, 0), 1, "update", "Ida B", "Active", "active"),
]
# Subscription 30 was cancelled, and subscription 40 has an empty roster.
ROSTERS = [
    (20, 1),
    (20, 1),
    (20, 2),
    (20, None),
    (20, None),
    (20, 4),
    (20, 9),
    (30, 3),
    (30, 2),
]


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("school"),
        learners=LEARNERS,
        lesson_completions=COMPLETIONS,
        learner_changes=CHANGES,
        report_rosters=ROSTERS,
        report_subscriptions=[(20,), (40,)],
    )


EXAMPLES = [
    (
        audits.report_funnel_audit,
        {},
        [
            (FEBRUARY_29, 1, 0, 0, 0, 1, 1),
            (march(3), 3, 2, 0, 0, 1, 1),
            (march(4), 6, 0, 1, 1, 4, 1),
            (march(10), 1, 0, 0, 0, 1, 1),
            (march(11), 1, 1, 0, 0, 0, 0),
        ],
    ),
    (audits.namesake_collisions, {}, [("Ida", march(4), 2, 4, 1, 2)]),
    (
        audits.orphan_completions,
        {},
        [
            (8, 2, 1, march(3), march(3), march(4)),
            (9, 1, 1, march(11), march(11), None),
        ],
    ),
    (
        audits.status_value_audit,
        {},
        [
            ("", "excluded", 1, 0),
            ("ACTIVE", "counted", 1, 2),
            ("active", "counted", 3, 5),
            ("\xa0active", "padded", 1, 1),
        ],
    ),
    (
        audits.roster_health,
        {},
        [
            (20, True, 7, 2, 1, 1, 1, 2),
            (30, False, 2, 0, 0, 0, 0, 2),
            (40, True, 0, 0, 0, 0, 0, 0),
        ],
    ),
    (audits.unreported_learners, {}, [(3, "Uli", 1, FEBRUARY_29, FEBRUARY_29)]),
    (
        audits.unreported_learners,
        {"end": FEBRUARY_29},
        [(3, "Uli", 1, FEBRUARY_29, FEBRUARY_29)],
    ),
    (audits.unreported_learners, {"start": march(1)}, []),
    (
        engagement.idle_active_users,
        {},
        [(3, "Uli", FEBRUARY_29, 31), (6, "Idle", None, None)],
    ),
    (
        engagement.learner_progress,
        {},
        [
            (1, march(3), 1, 1, 1, 1),
            (1, march(4), 2, 1, 3, 2),
            (1, march(10), 1, 1, 3, 3),
            (2, march(4), 2, 2, 2, 2),
            (3, FEBRUARY_29, 1, 1, 1, 1),
        ],
    ),
    (
        engagement.cohort_retention,
        {},
        [
            (date(2024, 2, 26), 0, 3, 3, 1.0),
            (date(2024, 2, 26), 1, 1, 3, 1 / 3),
            (march(4), 0, 2, 2, 1.0),
            (march(11), 0, 1, 1, 1.0),
        ],
    ),
    (
        engagement.lesson_summary,
        {},
        [
            (10, 5, 2, 4, 1, march(4), 3),
            (11, 2, 0, 2, 0, FEBRUARY_29, 1),
            (12, 2, 0, 2, 0, march(10), 1),
            (99, 1, 0, 1, 0, march(4), 1),
        ],
    ),
    (
        reports.report_period_totals,
        {},
        [
            (20, "month", march(1), 6, 2, 4),
            (20, "quarter", date(2024, 1, 1), 6, 2, 4),
            (20, "week", date(2024, 2, 26), 1, 1, 1),
            (20, "week", march(4), 5, 2, 4),
            (30, "month", date(2024, 2, 1), 1, 1, 1),
            (30, "month", march(1), 2, 1, 2),
            (30, "quarter", date(2024, 1, 1), 3, 2, 3),
            (30, "week", date(2024, 2, 26), 1, 1, 1),
            (30, "week", march(4), 2, 1, 2),
        ],
    ),
    (
        reports.dense_daily_report,
        {"start": march(3), "end": march(4)},
        [
            (user_id, name, march(day), lesson_count)
            for user_id, name, counts in (
                (1, "Ida", (1, 2)),
                (2, "Ida", (0, 2)),
                (3, "Uli", (0, 0)),
                (6, "Idle", (0, 0)),
            )
            for day, lesson_count in zip((3, 4), counts)
        ],
    ),
    (
        reports.report_as_of_status,
        {},
        [
            (1, march(4), 2, True),
            (1, march(10), 1, True),
            (2, march(4), 2, True),
            (3, FEBRUARY_29, 1, True),
            (8, march(3), 1, False),
        ],
    ),
    (
        reports.learner_status_periods,
        {},
        [
            (1, march(4, 0), None, "active"),
            (8, march(1, 9), march(2, 9), "deleted"),
            (8, march(2, 9), march(4, 0), "active"),
            (8, march(4, 0), None, "deleted"),
        ],
    ),
    (
        extracts.active_completions_in_range,
        {"start": "2024-03-04", "end": march(10)},
        COMPLETIONS[1:7],
    ),
    (
        extracts.completions_with_names,
        {},
        [(*row, *LEARNERS[row[1] - 1][1:]) for row in COMPLETIONS[:9]],
    ),
    (
        extracts.roster_completions,
        {},
        [(20, *COMPLETIONS[index]) for index in (0, 1, 2, 3, 4, 5, 6, 8, 11)]
        + [(30, *row) for row in COMPLETIONS[5:7]],
    ),
    (
        delivery.subscription_attachments,
        {"day": march(4)},
        [
            (20, 1, "Name,Number of lessons completed,Date\nIda,4,2024-03-04\n"),
            (40, 0, "Name,Number of lessons completed,Date\n"),
        ],
    ),
]


@pytest.mark.parametrize(("plan", "options", "expected"), EXAMPLES)
def test_plan_returns_expected_rows_for_sample_school(
    spark, school, plan, options, expected
):
    assert collect_sorted_rows(plan(spark, school, **options)) == expected


def test_counts_violations_per_constraint(spark, tmp_path):
    users = [
        (1, "7", "😀" * 255, "x" * 10),
        (2, "07", "x" * 256, " " * 11),
        (3, "7", "", None),
    ]
    users += [(4, None, None, ""), (5,)]
    feed = [(1, march(1, 0), 5, 1, None, march(1))] * 3 + [
        (2, march(1, 0)),
        (3, march(1, 0), None, 1, 1),
    ]
    data_dir = write_tables(tmp_path, learner_export=users, completion_feed=feed)
    assert collect_sorted_rows(loading.constraint_violations(spark, data_dir)) == [
        ("completion_feed", "completion_date", "not_null", 2, 5),
        ("completion_feed", "completion_id", "not_null", 2, 5),
        ("completion_feed", "completion_id", "unique", 2, 5),
        ("completion_feed", "lesson_id", "not_null", 4, 5),
        ("completion_feed", "user_id", "not_null", 1, 5),
        ("learner_export", "active_status", "max_length", 1, 5),
        ("learner_export", "active_status", "not_null", 2, 5),
        ("learner_export", "user_id", "not_null", 2, 5),
        ("learner_export", "user_id", "unique", 1, 5),
        ("learner_export", "user_name", "max_length", 1, 5),
        ("learner_export", "user_name", "not_null", 2, 5),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark, tmp_path):
    days = [(1, march(day)) for day in (1, 2, 2, 9, 30, 31)] + [
        (1, date(2024, 4, 1)),
        (3, march(30)),
        (4, march(31)),
    ]
    records = [
        (completion_id, user_id, 5, day)
        for completion_id, (user_id, day) in enumerate(days)
    ]
    df = engagement.learning_streaks(
        spark, write_tables(tmp_path, learners=LEARNERS, lesson_completions=records)
    )
    assert collect_sorted_rows(df) == [
        (1, 5, 3, 2, march(1), 2),
        (3, 1, 1, 1, march(30), 0),
    ]


def test_leaderboard_ties_share_rank_and_skip_next_rank(spark, tmp_path):
    scores = {1: 4, 2: 2, 3: 2, 6: 1}
    records = [
        (10 * user_id + i, user_id, i, march(31))
        for user_id, score in scores.items()
        for i in range(score)
    ]
    rosters = [(7, user_id) for user_id in scores]
    data_dir = write_tables(
        tmp_path, learners=LEARNERS, lesson_completions=records, report_rosters=rosters
    )
    assert collect_sorted_rows(reports.roster_leaderboard(spark, data_dir)) == [
        (7, 1, "Ida", 4, 1, 4 / 9),
        (7, 2, "Ida", 2, 2, 2 / 9),
        (7, 3, "Uli", 2, 2, 2 / 9),
    ]


@pytest.fixture(scope="module")
def late_feed(tmp_path_factory):
    messages = [
        (1, datetime(2024, 3, 11, 23, 59, 59), 1, 1, 10, march(11)),
        (2, march(13, 0), 1, 1, 10, march(11)),
        (3, march(12, 0), 2, 2, 10, march(11)),
        (3, march(12, 0), 2, 2, 10, march(11)),
        (4, march(14, 5), 3, 3, 11, march(12)),
        (5, march(14, 6), 3, 3, None, march(12)),
        (6, march(11, 0), 9, 1, 12, march(12)),
        (7, march(12, 1), None, 1, 13, march(11)),
    ]
    source_rows = [(1, 1, 10, march(11)), (2, 2, 10, march(11)), (3, 3, 11, march(12))]
    source_rows += [(4, 1, 1, march(31)), (5, 1, 1, march(10))]
    run_log = [
        (1, 20, "scheduled", march(11, 0), march(12, 0)),
        (2, 30, "scheduled", march(12, 0), march(13, 0)),
        (3, 30, "manual", march(1, 0), march(15, 0), "2024-03-12", "2024-03-12"),
        (4, 40, "manual", march(1, 0), march(11, 12), "2000-01-01", "9999-12-31"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("late"),
        learners=LEARNERS,
        completion_feed=messages,
        lesson_completions=source_rows,
        report_rosters=[*ROSTERS, (40, 2), (40, 3)],
        report_runs=run_log,
    )


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (
            audits.restate_late_days,
            [("Ida", march(11), 1, 3), ("Uli", march(12), 0, 1)],
        ),
        (
            audits.arrival_lag_profile,
            [(-1, 1, 0.2), (0, 1, 0.4), (1, 2, 0.8), (2, 1, 1.0)],
        ),
        (
            audits.reconcile_feed_with_source,
            [(3, "differs", 2), (4, "missing_in_feed", 0), (9, "missing_in_source", 1)],
        ),
        # A message arriving exactly at run 1's start time is not late, and run 3 has backfilled run 2.
        (
            runs.runs_to_repeat,
            [(1, 20, 1, march(11), march(11)), (4, 40, 2, march(11), march(12))],
        ),
    ],
)
def test_plan_returns_expected_rows_for_late_arriving_data(
    spark, late_feed, plan, expected
):
    assert collect_sorted_rows(plan(spark, late_feed)) == expected


def test_run_bounds_are_validated_without_normalization(spark, tmp_path):
    bounds = [(None, ""), ("", "2024-03-09"), ("2024-02-29",) * 2]
    bounds += [("2024-03-02", "2024-03-01"), ("2023-02-29",), (" 2024-03-01",)]
    run_log = [
        (i, 1, "manual", march(5, 23), march(6, 0), *run_bounds)
        for i, run_bounds in enumerate(bounds)
    ]
    assert collect_sorted_rows(
        runs.resolve_run_windows(spark, write_tables(tmp_path, report_runs=run_log))
    ) == [
        (0, "default_day", march(5), march(5), format_file_name(march(5), march(5))),
        (
            1,
            "lone_bound_ignored",
            march(5),
            march(5),
            format_file_name(march(5), march(5)),
        ),
        (
            2,
            "range",
            FEBRUARY_29,
            FEBRUARY_29,
            format_file_name(FEBRUARY_29, FEBRUARY_29),
        ),
        (3, "reversed", None, None, None),
        (4, "bad_date", None, None, None),
        (5, "bad_date", None, None, None),
    ]


def test_published_objects_keep_latest_upload_per_key(spark, tmp_path):
    destinations = [("b", None), ("b", "reports//"), ("b", "/"), ("", "x")]
    subscriptions = [
        (sub_id, *[None] * 5, *destination)
        for sub_id, destination in enumerate(destinations)
    ]
    run_starts = [(9, 0, 1), (5, 0, 2), (6, 1, 2), (1, 2, 1), (2, 3, 1), (3, 99, 1)]
    run_log = [
        (run_id, sub_id, "scheduled", march(5, 0), march(6, hour))
        for run_id, sub_id, hour in run_starts
    ]
    run_log.append((20, 0, "manual", march(5, 0), march(6, 9), "soon"))
    data_dir = write_tables(
        tmp_path, report_runs=run_log, report_subscriptions=subscriptions
    )
    file_name = format_file_name(march(5), march(5))
    assert collect_sorted_rows(runs.published_objects(spark, data_dir)) == [
        ("b", f"/2024-03-06/{file_name}", 1, 1, 1),
        ("b", f"reports/2024-03-06/{file_name}", 3, 2, 6),
    ]


def test_schedule_gaps_extend_to_latest_scheduled_day_across_subscriptions(
    spark, tmp_path
):
    run_specs = [
        (1, 1, "scheduled"),
        (1, 1, "scheduled"),
        (1, 2, "manual"),
        (1, 4, "scheduled"),
    ]
    run_specs += [(2, 5, "scheduled"), (3, 9, "manual")]
    run_log = [
        (i, sub_id, kind, march(day, 6), march(day + 1, 0))
        for i, (sub_id, day, kind) in enumerate(run_specs)
    ]
    df = runs.missed_schedule_days(spark, write_tables(tmp_path, report_runs=run_log))
    assert collect_sorted_rows(df) == [
        (1, march(2), march(3), 2),
        (1, march(5), march(5), 1),
    ]
