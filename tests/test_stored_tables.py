"""Tests for table maintenance jobs: idempotency, failure recovery and preservation of unaffected data.

All users and corrupt lines are synthetic.
"""

import shutil
from unittest import mock

import pytest

from lessontally import DateRange, TableFolder, schemas
from lessontally.jobs.erasure import UserErasure
from lessontally.jobs.export_loads import ExportLoader
from lessontally.jobs.replicas import (
    CompletionExtract,
    CompletionReplica,
    LearnerReplica,
)
from lessontally.jobs.report_table import ReportTable
from lessontally.operators.completions import latest_records
from lessontally.plans.maintenance import erase_deleted_users
from lessontally.sinks.tables import BatchTable, AppendOnlyTable, PartitionedTable
from lessontally.sinks.upserts import RewritableTable, UpsertTable
from lessontally.storage import StoragePath
from tests.support import (
    list_files_recursive,
    make_df,
    append_table_file,
    march,
    collect_sorted_rows,
    stopping_at,
    count_rows_per_file,
    write_tables,
)

RECORDS = [
    (1, 1, 5, march(1)),
    (2, 1, 5, march(2)),
    (3, 1, 6, march(2)),
    (4, 1, 5, march(4)),
]


@pytest.fixture
def source(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", learners=[(1, "Ida", "active")], lesson_completions=RECORDS
    )
    return TableFolder(spark, data_dir)


def get_partition_dir(work_dir, day):
    (partition_dir,) = work_dir.rglob(f"completion_date={march(day)}")
    return partition_dir


def test_refresh_overwrites_or_clears_only_partitions_in_range(spark, source, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.report.replace(
        make_df(
            spark,
            schemas.REPORT_SCHEMA,
            [("stale", 9, march(day)) for day in (1, 2, 3)],
        )
    )
    unaffected_files = list_files_recursive(get_partition_dir(tmp_path, 1))
    for _ in range(2):
        table.refresh(source, DateRange(march(2), "9999-12-31"))
        stored_rows = collect_sorted_rows(table.report.read())
        assert stored_rows == [
            ("Ida", 1, march(4)),
            ("Ida", 2, march(2)),
            ("stale", 9, march(1)),
        ]
    assert list_files_recursive(get_partition_dir(tmp_path, 1)) == unaffected_files


def test_refresh_can_empty_the_whole_table(spark, source, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.report.replace(
        make_df(spark, schemas.REPORT_SCHEMA, [("stale", 9, march(3))])
    )
    table.refresh(source, DateRange.ending(march(3)))
    assert collect_sorted_rows(table.report.read()) == []


def test_backfill_resumes_from_checkpoint_and_overwrites_partial_output(
    spark, source, tmp_path
):
    date_range = DateRange(march(1), march(4))
    assert ReportTable(spark, str(tmp_path)).backfill(
        source, date_range, max_days=1
    ) == [march(1)]
    backfilled_files = list_files_recursive(get_partition_dir(tmp_path, 1))

    table = ReportTable(spark, str(tmp_path))
    with stopping_at(AppendOnlyTable, "append"):
        table.backfill(source, date_range)
    table.report.overwrite(
        make_df(
            spark,
            schemas.REPORT_SCHEMA,
            [("leftover", 9, march(day)) for day in (2, 3)],
        )
    )

    assert table.backfill(source, date_range, days_per_step=2) == [
        march(2),
        march(3),
        march(4),
    ]
    assert table.backfill(source, date_range) == []
    assert collect_sorted_rows(table.report.read()) == [
        ("Ida", 1, march(1)),
        ("Ida", 1, march(4)),
        ("Ida", 2, march(2)),
    ]
    assert collect_sorted_rows(table.finished_days.read()) == [
        (march(1), 1, 1, 1),
        (march(2), 2, 1, 2),
        (march(3), 2, 0, 0),
        (march(4), 2, 1, 1),
    ]
    assert list_files_recursive(get_partition_dir(tmp_path, 1)) == backfilled_files


def test_backfill_after_rebuild_restores_missing_partitions(spark, source, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    date_range = DateRange(march(1), march(2))
    table.backfill(source, date_range)
    table.rebuild(make_df(spark, schemas.REPORT_SCHEMA, [("other", 9, march(9))]))
    assert table.backfill(source, date_range) == list(date_range)
    assert collect_sorted_rows(table.report.read()) == [
        ("Ida", 1, march(1)),
        ("Ida", 2, march(2)),
        ("other", 9, march(9)),
    ]


def test_extract_retry_does_not_lose_or_duplicate_rows(spark, source, tmp_path):
    extract = CompletionExtract(spark, str(tmp_path))
    assert extract.run(source.completions_after) == 4
    late_rows = [(7, 1, 5, march(1)), (8, 1, 9, march(2))]
    append_table_file(source.path, "lesson_completions", late_rows[:1])
    with stopping_at(PartitionedTable, "overwrite", after=True):
        extract.run(source.completions_after)
    append_table_file(source.path, "lesson_completions", late_rows[1:])
    for _ in range(2):
        assert (
            CompletionExtract(spark, str(tmp_path)).run(source.completions_after) == 8
        )
    assert collect_sorted_rows(extract.table.read()) == [
        *((*row, 1) for row in RECORDS),
        *((*row, 2) for row in late_rows),
    ]


MESSAGES = [
    (1, march(9, 0), 20, 1, 5, march(2)),
    (2, march(9, 0), 21, 1, 5, march(9)),
    (3, march(9, 0), 0, 1, 5, march(1)),
    (4, march(9, 0), 22, None, 5, march(1)),
]
EXPECTED_MERGED_ROWS = [
    (1, 1, 5, march(1), "kept"),
    (3, 1, 6, march(2), "kept"),
    (4, 1, 5, march(4), "kept"),
    (20, 1, 5, march(2), "updated"),
    (21, 1, 5, march(9), "inserted"),
]


def test_feed_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, source, tmp_path
):
    replica = CompletionReplica(spark, str(tmp_path))
    replica.seed(source.completions())
    unaffected_files = list_files_recursive(get_partition_dir(tmp_path, 4))
    for _ in range(2):
        replica.merge(make_df(spark, schemas.COMPLETION_FEED_SCHEMA, MESSAGES * 2))
        assert collect_sorted_rows(replica.read()) == EXPECTED_MERGED_ROWS
        assert collect_sorted_rows(replica.quarantine.read()) == MESSAGES[3:]
    assert list_files_recursive(get_partition_dir(tmp_path, 4)) == unaffected_files
    assert sum(count_rows_per_file(replica.table.folder.uri).values()) == len(
        EXPECTED_MERGED_ROWS
    )


def with_read_counter(df, accumulator):
    """Wrap ``df`` so that each evaluation adds the number of rows read to ``accumulator``."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_feed_merge_finds_affected_partitions_without_extra_scan(
    spark, source, tmp_path
):
    replica = CompletionReplica(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    replica.seed(source.completions())
    replica.merge(
        with_read_counter(
            make_df(spark, schemas.COMPLETION_FEED_SCHEMA, MESSAGES), rows_read
        )
    )
    assert collect_sorted_rows(replica.read()) == EXPECTED_MERGED_ROWS
    assert rows_read.value == 2 * len(MESSAGES)


def test_feed_merge_handles_empty_valid_and_all_invalid_batches(spark, tmp_path):
    replica = CompletionReplica(spark, str(tmp_path))
    null_key_records = [(30, None, 5, march(2)), (31, 1, None, march(2))]
    replica.seed(
        make_df(spark, schemas.COMPLETIONS_SCHEMA, RECORDS + null_key_records * 2)
    )
    unaffected_files = list_files_recursive(get_partition_dir(tmp_path, 4))
    null_message = (None,) * 6
    same_id_messages = [
        (8, march(9, 0), None, 1, 5, march(4)),
        (8, march(9, 0), 40, 1, 5, None),
    ]
    for batch in (
        [],
        MESSAGES[:3],
        [null_message, *same_id_messages] * 2,
        [],
        [null_message, *same_id_messages],
        MESSAGES[:3],
    ):
        replica.merge(make_df(spark, schemas.COMPLETION_FEED_SCHEMA, batch))
    assert collect_sorted_rows(replica.read()) == [
        *EXPECTED_MERGED_ROWS,
        *((*record, "kept") for record in null_key_records),
    ]
    assert collect_sorted_rows(replica.quarantine.read()) == [
        null_message,
        null_message,
        *same_id_messages,
    ]
    assert list_files_recursive(get_partition_dir(tmp_path, 4)) == unaffected_files


def test_feed_merge_recovers_partition_lost_during_overwrite(spark, source, tmp_path):
    replica = CompletionReplica(spark, str(tmp_path))
    feed_df = make_df(spark, schemas.COMPLETION_FEED_SCHEMA, MESSAGES)
    replica.seed(source.completions())

    def delete_partition_and_fail(self, df):
        shutil.rmtree(get_partition_dir(tmp_path, 2))
        raise RuntimeError("power cut")

    with mock.patch.object(
        PartitionedTable, "overwrite", delete_partition_and_fail
    ), pytest.raises(RuntimeError, match="power"):
        replica.merge(feed_df)
    CompletionReplica(spark, str(tmp_path)).merge(feed_df)
    assert collect_sorted_rows(replica.read()) == EXPECTED_MERGED_ROWS


def test_learner_merge_handles_out_of_order_changes_and_recovers_from_failure(
    spark, source, tmp_path
):
    newer_changes = [
        (5, march(2, 0), 1, "delete"),
        (6, march(2, 0), 2, "insert", "New", None),
        (7, march(2, 0), 3, "delete"),
    ]
    older_changes = [
        (9, march(1, 0), 1, "update", "Back", "active"),
        (4, march(2, 0), 2, "update", "Old", "active"),
    ]
    replica = LearnerReplica(spark, str(tmp_path))
    replica.seed(source.learners())
    with stopping_at(StoragePath, "write_text"):
        replica.merge(make_df(spark, schemas.LEARNER_CHANGES_SCHEMA, newer_changes))
    assert collect_sorted_rows(replica.read()) == [(1, "Ida", "active", None)]
    for changes in (newer_changes, older_changes, newer_changes):
        replica.merge(make_df(spark, schemas.LEARNER_CHANGES_SCHEMA, changes))
        assert collect_sorted_rows(replica.read()) == [(2, "New", None, 6)]


def test_completion_load_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    header = "completion_id,user_id,lesson_id,completion_date"
    lines = [header, "1,2,3,2024-03-01", "01,2,4,2024-03-02\r", "", "x,y"]
    export_df = make_df(
        spark,
        schemas.COMPLETION_EXPORT_SCHEMA,
        [(n, "a.csv", line) for n, line in enumerate(lines)],
    )
    loader = ExportLoader(spark, str(tmp_path))
    for _ in range(2):
        outcomes = [
            outcome
            for _, outcome, *_ in collect_sorted_rows(
                loader.load_completions(export_df)
            )
        ]
        assert outcomes == ["header", "superseded", "loaded", "blank", "field_count"]
        assert collect_sorted_rows(loader.completions.read()) == [
            (1, 2, 4, march(2), 2)
        ]
        assert collect_sorted_rows(loader.completion_quarantine.read()) == [
            (0, "a.csv", lines[0], "header"),
            (3, "a.csv", "", "blank"),
            (4, "a.csv", "x,y", "field_count"),
        ]
    assert get_partition_dir(tmp_path, 2).is_dir()


def test_learner_load_overwrites_table_and_invalid_row_does_not_supersede_valid_row(
    spark, tmp_path
):
    loader = ExportLoader(spark, str(tmp_path))
    loader.load_learners(
        make_df(spark, schemas.LEARNER_EXPORT_SCHEMA, [(1, "3", "Gone", "active")])
    )
    loader.load_learners(
        make_df(
            spark,
            schemas.LEARNER_EXPORT_SCHEMA,
            [(1, "07", "", ""), (2, "7", None, "active")],
        )
    )
    assert collect_sorted_rows(loader.learners.read()) == [(7, "", "", 1)]
    assert collect_sorted_rows(loader.learner_quarantine.read()) == [
        (2, "7", None, "active", "missing_value")
    ]


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/table", schemas.ROSTERS_SCHEMA)
    table.append(make_df(spark, schemas.ROSTERS_SCHEMA, [(1, 1)]))
    # Move the file back under _temporary to simulate a job killed between task commit and job commit.
    (file,) = tmp_path.rglob("*.parquet")
    task_dir = file.parent / "_temporary/0/task_202403150000_0001_m_000000"
    task_dir.mkdir(parents=True)
    file.rename(task_dir / file.name)

    assert collect_sorted_rows(table.read()) == []
    table.append(make_df(spark, schemas.ROSTERS_SCHEMA, [(1, 1)]))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_upserts_append_until_partition_reaches_compaction_threshold(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), schemas.COMPLETIONS_SCHEMA, latest_records, max_appends=2
    )
    table.upsert(make_df(spark, schemas.COMPLETIONS_SCHEMA, RECORDS))
    unaffected_files = list_files_recursive(get_partition_dir(tmp_path, 2))
    physical_row_counts = []
    for completion_id in (11, 12):
        table.upsert(
            make_df(
                spark, schemas.COMPLETIONS_SCHEMA, [(completion_id, 1, 5, march(1))]
            )
        )
        assert collect_sorted_rows(table.read()) == [
            *RECORDS[1:],
            (completion_id, 1, 5, march(1)),
        ]
        physical_row_counts.append(sum(count_rows_per_file(tmp_path).values()))
    assert physical_row_counts == [5, 4]
    assert list_files_recursive(get_partition_dir(tmp_path, 2)) == unaffected_files


@pytest.mark.parametrize(
    "stop",
    [
        (BatchTable, "write"),
        (PartitionedTable, "overwrite"),
        (RewritableTable, "rewrite"),
    ],
)
def test_erasure_removes_only_deleted_users_after_failure_at_any_step(
    spark, tmp_path, stop
):
    data_dir = write_tables(
        tmp_path / "in",
        learners=[(1, "Ida", "active"), (2, "Ida", "inactive")],
        lesson_completions=[*RECORDS, (9, 2, 5, march(1)), (10, 3, 5, march(1))],
        report_rosters=[(7, 1), (7, 1), (7, 2), (7, 2), (7, None)],
    )
    reinserted_user_changes = [
        (3, march(1, 0), 2, "insert", "Ida", "inactive"),
        (2, march(1, 0), 2, "delete"),
    ]
    changes_df = make_df(
        spark,
        schemas.LEARNER_CHANGES_SCHEMA,
        [*reinserted_user_changes, *[(1, march(2, 0), 1, "delete")] * 2],
    )
    erasure = UserErasure(spark, f"{tmp_path}/work")
    erasure.seed(TableFolder(spark, data_dir))
    with stopping_at(*stop, after=True):
        erasure.erase(changes_df)
    erasure.erase(changes_df)

    assert collect_sorted_rows(erasure.summary()) == [
        ("completion_feed", 0, 0, 0, 0),
        ("learners", 1, 1, 1, 1),
        ("lesson_completions", 4, 1, 2, 2),
        ("report_rosters", 2, 1, 3, 1),
    ]
    expected_audit_rows = [
        ("learners", 1, 1, 1),
        ("lesson_completions", 1, 4, 1),
        ("report_rosters", 1, 2, 1),
    ]
    assert collect_sorted_rows(erasure.record.read()) == expected_audit_rows
    assert [
        sum(count_rows_per_file(table.folder.uri).values())
        for table in erasure.tables.values()
    ] == [1, 2, 0, 3]


def test_erasure_summary_does_not_rescan_processed_buckets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        report_rosters=[(7, user_id) for user_id in range(1000)] * 2,
        learner_changes=[
            (user_id, march(1, 0), user_id, "delete") for user_id in range(600)
        ],
    )
    summary_df = erase_deleted_users(spark, data_dir, work_dir=f"{tmp_path}/work")
    # Every bucket contained a deleted user. Corrupt the files so that any rescan fails.
    files = list(tmp_path.glob("work/erasure/report_rosters/user_bucket=*/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))
    assert collect_sorted_rows(summary_df)[-1] == (
        "report_rosters",
        1200,
        600,
        800,
        400,
    )


def test_erasure_remaining_counts_match_recount_with_null_and_duplicate_user_ids(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        report_rosters=[(7, user_id) for user_id in (None, *range(100))] * 2,
    )
    erasure = UserErasure(spark, f"{tmp_path}/work")
    erasure.seed(TableFolder(spark, data_dir))
    empty_summaries = [
        (name, 0, 0, 0, 0)
        for name in ("completion_feed", "learners", "lesson_completions")
    ]
    steps = [
        ([], (0, 0, 202, 100)),
        ([1, 1, 2], (4, 2, 198, 98)),
        ([None, 2, 3, 999], (6, 3, 196, 97)),
    ]
    for user_ids, expected_counts in steps:
        changes_df = make_df(
            spark,
            schemas.LEARNER_CHANGES_SCHEMA,
            [(user_id, march(1, 0), user_id, "delete") for user_id in user_ids],
        )
        remaining_counts = erasure.erase(changes_df)
        assert collect_sorted_rows(erasure.summary()) == [
            *empty_summaries,
            ("report_rosters", *expected_counts),
        ]
        assert collect_sorted_rows(erasure.summary(remaining_counts)) == [
            *empty_summaries,
            ("report_rosters", *expected_counts),
        ]
