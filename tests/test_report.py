"""Tests for lesson report filtering, deduplication and aggregation. All people are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lessontally import DateRange, lesson_report
from lessontally.operators.completions import (
    latest_records,
    filter_by_user_ids,
    filter_by_users,
)
from lessontally.operators.learners import active_learners
from lessontally.operators.report import (
    build_unfiltered_report,
    build_user_report,
    format_client_report,
)
from lessontally.schemas import (
    COMPLETIONS_SCHEMA,
    INT,
    LEARNERS_SCHEMA,
    TEXT,
    UTC_TIME,
    columns,
    conform_to_schema,
)
from tests.support import make_df, march, collect_sorted_rows

USERS = [
    (1, "Noor Vale", "active"),
    (2, "Noor Vale", "ACTIVE"),
    (3, "ada", "Active"),
    (4, "Østen", "active"),
    (5, "Left", "inactive"),
    (6, "Idle", "active"),
]
RECORDS = [
    (1, 1, 70, march(1)),
    (9, 1, 70, march(1)),
    (2, 1, 70, march(1)),
    (3, 2, 70, march(1)),
    (4, 1, 70, march(2)),
    (5, 4, 71, march(2)),
    (6, 3, 71, march(2)),
    (7, 5, 71, march(2)),
    (8, 99, 71, march(2)),
]


@pytest.fixture
def learners(spark):
    return make_df(spark, LEARNERS_SCHEMA, USERS)


@pytest.fixture
def completions(spark):
    return make_df(spark, COMPLETIONS_SCHEMA, RECORDS)


def test_report_has_expected_schema_order_and_counts(learners, completions):
    report_df = format_client_report(lesson_report(learners, completions))
    assert report_df.columns == ["Name", "Number of lessons completed", "Date"]
    assert [dtype for _, dtype in report_df.dtypes] == ["string", "bigint", "string"]
    assert [tuple(row) for row in report_df.collect()] == [
        ("Noor Vale", 2, "2024-03-01"),
        ("Noor Vale", 1, "2024-03-02"),
        ("ada", 1, "2024-03-02"),
        ("Østen", 1, "2024-03-02"),
    ]


def test_user_report_separates_users_with_same_name(learners, completions):
    first_day_df = completions.filter(DateRange.ending(march(1)).covers())
    assert collect_sorted_rows(build_user_report(learners, first_day_df)) == [
        (1, "Noor Vale", 1, march(1)),
        (2, "Noor Vale", 1, march(1)),
    ]


def test_unfiltered_report_counts_duplicates_and_inactive_users(learners, completions):
    assert collect_sorted_rows(build_unfiltered_report(learners, completions)) == [
        ("Left", 1, march(2)),
        ("Noor Vale", 1, march(2)),
        ("Noor Vale", 4, march(1)),
        ("ada", 1, march(2)),
        ("Østen", 1, march(2)),
    ]


def test_active_status_match_is_case_insensitive_but_otherwise_exact(spark):
    non_matching_statuses = [
        "active ",
        " active",
        "active\n",
        "actıve",
        "ACTİVE",
        "inactive",
        "",
        None,
    ]
    statuses = ["active", "aCTiVe", *non_matching_statuses]
    learners_df = make_df(
        spark,
        LEARNERS_SCHEMA,
        [(user, "x", status) for user, status in enumerate(statuses)],
    )
    assert collect_sorted_rows(active_learners(learners_df)) == [(0, "x"), (1, "x")]


def test_deduplication_keeps_latest_record_with_extra_columns(completions):
    latest_df = latest_records(
        completions.withColumn("note", F.col("completion_id") * 10)
    )
    assert (9, 1, 70, march(1), 90) in collect_sorted_rows(latest_df)
    assert [row[0] for row in collect_sorted_rows(latest_df)] == [3, 4, 5, 6, 7, 8, 9]
    assert collect_sorted_rows(latest_records(latest_df)) == collect_sorted_rows(
        latest_df
    )


def test_filters_users_by_id_list_or_dataframe(spark, completions):
    duplicated_users_df = make_df(spark, LEARNERS_SCHEMA, [(2,), (2,), (99,)])
    expected = [RECORDS[3], RECORDS[8]]
    assert collect_sorted_rows(filter_by_user_ids(completions, [2, 99])) == expected
    assert (
        collect_sorted_rows(filter_by_users(completions, duplicated_users_df))
        == expected
    )
    assert collect_sorted_rows(filter_by_user_ids(completions, [])) == []


def test_conform_to_schema_reorders_and_casts_columns(spark):
    source_schema = columns(
        completion_date=UTC_TIME,
        extra=TEXT,
        LESSON_ID=INT,
        user_id=INT,
        completion_id=TEXT,
    )
    conformed_df = conform_to_schema(
        make_df(spark, source_schema, [(march(1, 23), "x", 3, 2, "1")]),
        COMPLETIONS_SCHEMA,
    )
    assert conformed_df.schema == COMPLETIONS_SCHEMA
    assert collect_sorted_rows(conformed_df) == [(1, 2, 3, march(1))]


STATUSES = st.sampled_from(["active", "Active", "no"])
LESSON_IDS = st.integers(-130, 130) | st.sampled_from(
    [-(2**63), 2**63 - 1, 2**32, 2**32 + 64]
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    users=st.lists(st.tuples(st.sampled_from("aAb"), STATUSES), max_size=4),
    records=st.lists(
        st.tuples(st.integers(0, 4), LESSON_IDS, st.dates(march(1), march(2))),
        min_size=30,
    ),
)
def test_report_matches_reference_counts_despite_duplicates(spark, users, records):
    active_user_names = {
        user: name for user, (name, status) in enumerate(users) if status != "no"
    }
    expected_counts = Counter(
        (active_user_names[user], day)
        for user, _, day in set(records)
        if user in active_user_names
    )
    report_df = lesson_report(
        make_df(
            spark, LEARNERS_SCHEMA, [(user, *row) for user, row in enumerate(users)]
        ),
        make_df(
            spark,
            COMPLETIONS_SCHEMA,
            [
                (completion_id, *row)
                for completion_id, row in enumerate(records + records[::-2])
            ],
        ),
    )
    assert collect_sorted_rows(report_df) == sorted(
        (name, count, day) for (name, day), count in expected_counts.items()
    )


def test_date_range_treats_string_and_date_bounds_as_equivalent():
    date_range = DateRange("2024-02-28", datetime(2024, 3, 1, 23))
    assert date_range == DateRange(date(2024, 2, 28), "2024-03-01")
    assert list(date_range) == [date(2024, 2, 28), date(2024, 2, 29), march(1)]


@pytest.mark.parametrize(
    "bad", ["2024-3-1", "20240301", "2024-02-30", "2024-03-01\n", "yesterday"]
)
def test_rejects_malformed_start_date_even_without_end_date(bad):
    with pytest.raises(ValueError, match="not a date"):
        DateRange.for_run("2024-03-15", start=bad)


@pytest.mark.parametrize(
    "bounds", [(None, None), ("", ""), ("2024-01-01", None), ("", "2024-01-01")]
)
def test_date_range_defaults_to_previous_day_when_either_bound_is_missing(
    bounds, caplog
):
    assert DateRange.for_run("2024-03-01", *bounds) == DateRange(
        "2024-02-29", "2024-02-29"
    )
    assert ("lone bound" in caplog.text) == any(bounds)
