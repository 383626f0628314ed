"""Tests for the daily subscription delivery job. All people, addresses and buckets are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from lessontally import TableFolder
from lessontally.jobs import delivery
from lessontally.plans.delivery import (
    DELIVERY_OUTBOX_SQL,
    SUBSCRIPTION_ATTACHMENTS_SQL,
    subscription_daily_delivery,
)
from lessontally.session import overridden
from lessontally.sinks.outbox import Outbox
from lessontally.sinks.tables import AppendOnlyTable
from tests.support import (
    list_files_recursive,
    march,
    collect_sorted_rows,
    query_duckdb_rows,
    stopping_at,
    write_tables,
)

FILE_NAME = "lesson_completion_report_2024-03-14_2024-03-14.csv"


@pytest.fixture
def deliver(spark, tmp_path):
    destinations = [
        ("one", None),
        ("two", "team/"),
        (None, None),
        ("../one", None),
        ("one", "../../elsewhere"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        learners=[(1, "Ida", "active")],
        lesson_completions=[(1, 1, 5, march(14))],
        report_rosters=[
            (subscription_id, 1) for subscription_id in range(len(destinations))
        ],
        report_subscriptions=[
            (
                subscription_id,
                "from@example.com",
                "to@example.com",
                None,
                None,
                None,
                *destination,
            )
            for subscription_id, destination in enumerate(destinations)
        ],
    )

    def run():
        summary_df = subscription_daily_delivery(
            spark, data_dir, work_dir=f"{tmp_path}/work"
        )
        return [
            (row.upload_status, row.mail_status)
            for row in summary_df.orderBy("subscription_id").collect()
        ]

    return run


def test_each_subscription_gets_report_upload_and_mail(spark, awkward_dir, tmp_path):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        summary = subscription_daily_delivery(
            spark, awkward_dir, work_dir=str(tmp_path)
        ).collect()
    reports = {
        subscription_id: rest
        for subscription_id, *rest in query_duckdb_rows(
            awkward_dir, SUBSCRIPTION_ATTACHMENTS_SQL
        )
    }
    statuses = {
        subscription_id: status
        for subscription_id, status, *_ in query_duckdb_rows(
            awkward_dir, DELIVERY_OUTBOX_SQL
        )
    }
    assert {row.subscription_id: row.mail_status for row in summary} == statuses
    assert all(row.report_rows == reports[row.subscription_id][0] for row in summary)

    rows_with_object_key = (row for row in summary if row.object_key)
    uploads = {
        f"{row.bucket_name}/{row.object_key}": row.subscription_id
        for row in rows_with_object_key
    }
    assert len(uploads) == sum(row.upload_status == "published" for row in summary) > 20
    assert list_files_recursive(tmp_path / "storage") == sorted(uploads)
    for key, subscription_id in uploads.items():
        assert (tmp_path / "storage" / key).read_bytes().decode() == reports[
            subscription_id
        ][1]

    messages = spark.read.parquet(f"{tmp_path}/outbox/messages").collect()
    assert len(messages) == list(statuses.values()).count("ready") > 5
    for message in messages:
        attachment_text = (
            Path(message.attachment_uri.removeprefix("file:")).read_bytes().decode()
        )
        assert attachment_text == reports[message.subscription_id][1]


def test_invalid_storage_settings_skip_upload_but_queue_mail(deliver, tmp_path):
    upload_statuses = [
        "published",
        "published",
        "no_bucket",
        "bad_bucket",
        "bad_prefix",
    ]
    assert deliver() == [(status, "ready") for status in upload_statuses]
    assert list_files_recursive(tmp_path / "work/storage") == [
        f"one/reports/2024-03-15/0/{FILE_NAME}",
        f"two/team/2024-03-15/1/{FILE_NAME}",
    ]


def test_rerun_retries_only_failed_upload(deliver, tmp_path):
    blocking_file = tmp_path / "work/storage/two"
    blocking_file.parent.mkdir(parents=True)
    blocking_file.write_text("a file where the bucket should be")
    assert deliver()[:2] == [("published", "ready"), ("failed", "ready")]

    published_file = tmp_path / f"work/storage/one/reports/2024-03-15/0/{FILE_NAME}"
    original_mtime = published_file.stat().st_mtime_ns
    blocking_file.unlink()
    assert deliver()[:2] == [("published", "ready"), ("published", "ready")]
    assert published_file.stat().st_mtime_ns == original_mtime


@pytest.mark.parametrize("after", [False, True])
def test_rerun_after_crash_at_queue_step_queues_each_message_once(
    spark, deliver, tmp_path, after
):
    with stopping_at(Outbox, "queue", after=after):
        deliver()
    assert [mail_status for _, mail_status in deliver()] == ["ready"] * 5
    assert spark.read.parquet(f"{tmp_path}/work/outbox/messages").count() == 5


def run_delivery(spark, base_dir, **job_options):
    tables = TableFolder(spark, f"{base_dir}/in")
    job = delivery.DailyDelivery(spark, f"{base_dir}/work", march(14), **job_options)
    subscription_tables = tables.read("report_subscriptions"), tables.read(
        "report_rosters"
    )
    job.run(
        *subscription_tables,
        tables.learners(),
        tables.completions(),
        f"{base_dir}/work/storage",
    )
    return job


def test_rerun_after_crash_while_saving_skips_completed_files(spark, deliver, tmp_path):
    def get_report_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "work/reports").rglob("*.csv")
        }

    with stopping_at(AppendOnlyTable, "append", after=True):
        run_delivery(spark, tmp_path, files_per_step=3)
    first_step_mtimes = get_report_mtimes()
    assert 0 < len(first_step_mtimes) < 5

    assert run_delivery(spark, tmp_path, files_per_step=3).summary().count() == 5
    final_mtimes = get_report_mtimes()
    assert len(final_mtimes) == 5 and first_step_mtimes.items() <= final_mtimes.items()
    deliver()
    assert get_report_mtimes() == final_mtimes


def test_large_roster_report_is_written_in_parts_with_identical_content(
    spark, tmp_path
):
    users = range(90)
    write_tables(
        tmp_path / "in",
        learners=[(user, f"Doe, {user:02}", "active") for user in users],
        lesson_completions=[(user, user, 5, march(14)) for user in users],
        report_rosters=[
            *((subscription_id, user) for user in users for subscription_id in (0, 1)),
            (2, 0),
            (2, 1),
        ],
        report_subscriptions=[
            (subscription_id, *[None] * 5, bucket)
            for subscription_id, bucket in enumerate(["one", "two", "one"])
        ],
    )
    (tmp_path / "work/storage").mkdir(parents=True)
    (tmp_path / "work/storage/two").write_text("a file where the bucket should be")
    with mock.patch.object(
        delivery, "write_report_file", wraps=delivery.write_report_file
    ) as write_report_spy:
        summary_df = run_delivery(spark, tmp_path, rows_per_task=10).summary()
    assert write_report_spy.call_count == 2
    outcomes = [row[:4] for row in collect_sorted_rows(summary_df)]
    assert outcomes == [
        (0, 90, 90, "published"),
        (1, 90, 90, "failed"),
        (2, 2, 2, "published"),
    ]
    lines = [
        "Name,Number of lessons completed,Date\n",
        *(f'"Doe, {user:02}",1,2024-03-14\n' for user in users),
    ]
    for subscription_id, expected_lines in ((0, lines), (2, lines[:3])):
        assert (
            tmp_path
            / f"work/storage/one/reports/2024-03-15/{subscription_id}/{FILE_NAME}"
        ).read_text() == "".join(expected_lines)
