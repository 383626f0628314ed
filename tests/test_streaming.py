"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from lessontally import TableFolder
from lessontally.plans import shared_sql, streams
from lessontally.plans.runs import REQUESTED_REPORTS_SQL
from lessontally.scratch import get_checkpoint_dir
from lessontally.session import overridden
from lessontally.sinks.tables import BatchTable, PartitionedTable
from lessontally.sinks.upserts import UpsertTable
from lessontally.sources.landing import read_export_line_stream
from lessontally.streaming.closed_days import ClosedDayReport
from lessontally.streaming.ingestion import ExportIngest, FeedIngest
from lessontally.streaming.job import await_queries
from lessontally.streaming.requests import ReportRequestProcessor
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    append_table_file,
    march,
    collect_sorted_rows,
    query_duckdb_rows,
    stopping_at,
    count_rows_per_file,
    write_tables,
)

FEED = ["completion_feed"]
DAY_WRITE = (PartitionedTable, "overwrite")
BATCH_WRITE = (BatchTable, "write")
UPSERT = (UpsertTable, "upsert")


def run_with_restart(spark, tmp_path, plan, streaming_table_names, failure_point):
    """Run ``plan`` over three input chunks, inject one failure in the second, and check the result against SQL."""
    tables = awkward_tables.generate_tables(seed=11)
    tables["completion_feed"].sort(key=lambda message: message[1])
    static_tables = {
        name: rows for name, rows in tables.items() if name not in streaming_table_names
    }
    data_dir = write_tables(tmp_path / "in", **static_tables)
    for chunk_index in range(3):
        for name in streaming_table_names:
            rows = tables[name]
            append_table_file(
                data_dir,
                name,
                rows[len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3],
            )
        if chunk_index == 1:
            with stopping_at(*failure_point, after=True):
                plan(spark, data_dir, work_dir=str(tmp_path))
        result_df = plan(spark, data_dir, work_dir=str(tmp_path))
    assert_matches_sql(
        result_df, data_dir, getattr(streams, f"{plan.__name__.upper()}_SQL")
    )
    return TableFolder(spark, data_dir)


def count(tables, from_clause):
    ((row_count,),) = query_duckdb_rows(
        tables.path, f"SELECT count(*) FROM {from_clause}"
    )
    return row_count


def test_closed_day_report_resumes(spark, tmp_path):
    tables = run_with_restart(
        spark, tmp_path, streams.stream_daily_report, FEED, DAY_WRITE
    )
    accepted_sql = (
        f"{shared_sql.VALID_FEED} WHERE received_at::DATE - completion_date IN (0, 1)"
    )
    quarantine_df = ClosedDayReport(
        spark, str(tmp_path), tables.learners
    ).set_aside.read()
    assert quarantine_df.count() == count(tables, "completion_feed") - count(
        tables, accepted_sql
    )


def test_live_user_counts_resume(spark, tmp_path):
    run_with_restart(spark, tmp_path, streams.stream_report_upsert, FEED, UPSERT)


def test_live_report_resumes(spark, tmp_path):
    streaming_table_names = ["completion_feed", "learner_changes"]
    run_with_restart(
        spark,
        tmp_path,
        streams.stream_report_with_user_changes,
        streaming_table_names,
        UPSERT,
    )


def test_feed_ingest_resumes(spark, tmp_path):
    tables = run_with_restart(
        spark, tmp_path, streams.stream_dedup_completions, FEED, UPSERT
    )
    accepted_sql = f"""
        {shared_sql.VALID_FEED}
        WHERE completion_id IS NOT NULL AND received_at::DATE - completion_date BETWEEN 0 AND 7
    """
    quarantine_df = FeedIngest(spark, str(tmp_path)).quarantine.read()
    assert quarantine_df.count() == count(tables, "completion_feed") - count(
        tables, accepted_sql
    )


def test_export_ingest_resumes(spark, tmp_path):
    tables = run_with_restart(
        spark,
        tmp_path,
        streams.stream_export_ingest,
        ["completion_export"],
        BATCH_WRITE,
    )
    job = ExportIngest(spark, str(tmp_path))
    lines_sql = shared_sql.EXPORT_LINES
    assert job.completions.read().count() == count(
        tables, f"{lines_sql} WHERE fault IS NULL"
    )
    assert job.quarantine.read().count() == count(
        tables, f"{lines_sql} WHERE fault NOT IN ('blank', 'header')"
    )


def test_request_processor_resumes_and_deduplicates_resent_requests(spark, tmp_path):
    tables = run_with_restart(
        spark, tmp_path, streams.stream_run_requests, ["report_runs"], BATCH_WRITE
    )
    manual_runs_sql = "(FROM report_runs WHERE run_kind = 'manual')"
    reports_sql = (
        f"({REQUESTED_REPORTS_SQL}) SEMI JOIN {manual_runs_sql} USING (run_id)"
    )
    expected_counts = count(tables, manual_runs_sql), count(tables, reports_sql)

    append_table_file(
        tables.path,
        "report_runs",
        awkward_tables.generate_tables(seed=11)["report_runs"],
    )
    processor = ReportRequestProcessor(str(tmp_path), tables)
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).glob("*/*"))
    await_queries(processor.start(tables.stream("report_runs")))
    assert (
        processor.outcomes.read().count(),
        processor.reports.read().count(),
    ) == expected_counts
    assert set(Path(get_checkpoint_dir(spark)).glob("*/*")) == checkpoints_before


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_day_closes_after_three_days_and_its_state_is_evicted(spark, tmp_path, zone):
    tables = TableFolder(
        spark, write_tables(tmp_path / "in", learners=[(1, "Ida", "active")])
    )
    batches = [
        [(1, march(1, 9), 1, 1, 5, march(1)), (2, march(1, 9), 2, 1, 5, march(30))],
        [(3, march(2, 0), 3, 1, 5, march(2)), (4, march(2, 1), 4, 1, None, march(2))],
        [(5, march(2, 23), 5, 1, 6, march(1)), (6, march(2, 23), 6, 1, 5, march(1))],
        [(7, march(3, 0), 7, 1, 7, march(1)), (8, march(4, 0), 8, 999, 5, march(4))],
    ]
    for messages in batches:
        append_table_file(tables.path, "completion_feed", messages)
    job = ClosedDayReport(spark, str(tmp_path), tables.learners)
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        job.catch_up(tables.stream("completion_feed", files_per_batch=1))

    assert collect_sorted_rows(job.report.read()) == [("Ida", 2, march(1))]
    assert collect_sorted_rows(job.open_days.read().select("completion_date")) == [
        (march(2),),
        (march(4),),
    ]
    reasons = collect_sorted_rows(job.set_aside.read().select("message_id", "reason"))
    assert reasons == [(2, "future_dated"), (4, "incomplete"), (7, "late")]


def test_out_of_order_backlog_matches_batch_report_across_micro_batches(
    spark, tmp_path
):
    tables = awkward_tables.generate_tables(seed=11)
    data_dir = write_tables(tmp_path / "in", learners=tables["learners"])
    for chunk_index in range(4):
        append_table_file(
            data_dir, "completion_feed", tables["completion_feed"][chunk_index::4]
        )
    report_df = streams.stream_daily_report(spark, data_dir, files_per_batch=1)
    assert_matches_sql(report_df, data_dir, streams.STREAM_DAILY_REPORT_SQL)


def test_on_time_message_ingested_after_day_closes_is_quarantined(spark, tmp_path):
    tables = TableFolder(
        spark, write_tables(tmp_path / "in", learners=[(1, "Ida", "active")])
    )
    job = ClosedDayReport(spark, str(tmp_path), tables.learners)
    append_table_file(
        tables.path,
        "completion_feed",
        [(day, march(day, 9), day, 1, 5, march(day)) for day in (1, 4)],
    )
    with stopping_at(UpsertTable, "clear_partitions"):
        await_queries(job.follow(tables.stream("completion_feed"), "100 milliseconds"))

    append_table_file(
        tables.path, "completion_feed", [(9, march(1, 10), 9, 1, 6, march(1))]
    )
    job.catch_up(tables.stream("completion_feed"))
    assert collect_sorted_rows(job.report.read()) == [("Ida", 1, march(1))]
    assert collect_sorted_rows(job.set_aside.read().select("message_id", "reason")) == [
        (9, "day_closed")
    ]


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_report_upsert,
        streams.stream_dedup_completions,
        streams.stream_report_with_user_changes,
    ],
)
def test_late_message_and_user_rename_do_not_rewrite_entire_partition(
    spark, tmp_path, plan
):
    user_ids = range(2000)
    work_dir = f"{tmp_path}/work"
    data_dir = write_tables(
        tmp_path / "in",
        learners=[(user_id, f"name {user_id}", "active") for user_id in user_ids],
        completion_feed=[
            (user_id, march(1, 9), user_id, user_id, 5, march(1))
            for user_id in user_ids
        ],
    )
    plan(spark, data_dir, work_dir=work_dir)
    files_before = count_rows_per_file(work_dir)
    append_table_file(
        data_dir, "completion_feed", [(5000, march(6, 9), 5000, 1, 6, march(1))]
    )
    append_table_file(
        data_dir, "learner_changes", [(1, march(6, 9), 2, "update", "name 3", "active")]
    )
    result_df = plan(spark, data_dir, work_dir=work_dir)
    assert_matches_sql(
        result_df, data_dir, getattr(streams, f"{plan.__name__.upper()}_SQL")
    )
    assert (
        0
        < sum(
            row_count
            for path, row_count in count_rows_per_file(work_dir).items()
            if path not in files_before
        )
        <= 8
    )


def test_open_day_state_is_retained_when_no_users_are_active(spark, tmp_path):
    tables = TableFolder(
        spark, write_tables(tmp_path / "in", learners=[(1, "Ida", "active")])
    )
    for day, learners_df in ((1, tables.learners().limit(0)), (4, tables.learners())):
        append_table_file(
            tables.path,
            "completion_feed",
            [(day, march(day, 9), day, 1, 5, march(day))],
        )
        job = ClosedDayReport(spark, str(tmp_path), lambda df=learners_df: df)
        job.catch_up(tables.stream("completion_feed"))
    assert collect_sorted_rows(job.report.read()) == [("Ida", 1, march(1))]


def test_user_changes_update_and_delete_historical_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", learners=[(1, "Ida", "active")])

    def append_and_collect_report(table_name, rows):
        append_table_file(data_dir, table_name, rows)
        return collect_sorted_rows(
            streams.stream_report_with_user_changes(
                spark, data_dir, work_dir=str(tmp_path)
            )
        )

    messages = [
        (1, march(1, 9), 1, 1, 5, march(1)),
        (2, march(2, 9), 2, 2, 5, march(2)),
    ]
    assert append_and_collect_report("completion_feed", messages) == [
        ("Ida", 1, "2024-03-01")
    ]
    changes = [
        (1, march(3, 0), 1, "update", "Ida B", "active"),
        (2, march(3, 0), 2, "insert", "Uli", "ACTIVE"),
    ]
    assert append_and_collect_report("learner_changes", changes) == [
        ("Ida B", 1, "2024-03-01"),
        ("Uli", 1, "2024-03-02"),
    ]
    changes = [
        (3, march(4, 0), 1, "delete"),
        (4, march(4, 0), 2, "update", "Uli", "inactive"),
    ]
    assert append_and_collect_report("learner_changes", changes) == []


def test_export_files_can_be_ingested_as_plain_text(spark, tmp_path):
    # All lines, including the corrupt one, are synthetic test data.
    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()
    header = b"completion_id,user_id,lesson_id,completion_date"
    (landing_dir / "a.csv").write_bytes(header + b"\r\n1,2,3,2024-03-01\r\n")
    (landing_dir / "b.csv").write_bytes(b"broken\n\n2,2,3,2024-03-02")
    job = ExportIngest(spark, str(tmp_path))
    query = job.start(
        read_export_line_stream(spark, str(landing_dir), files_per_batch=1),
        every="100 milliseconds",
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(job.ledger()) == [
        ("a.csv", 1, 1, 0, march(1), march(1)),
        ("b.csv", 1, 1, 1, march(2), march(2)),
    ]
    assert collect_sorted_rows(job.quarantine.read().drop("batch_id")) == [
        ("b.csv", "broken", "field_count")
    ]
