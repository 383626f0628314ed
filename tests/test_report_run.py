"""End-to-end tests for the report job through the Python API and the CLI.

All names and email addresses are fictional.
"""

import json
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest

from lessontally import Destination, MailSettings, TableFolder, run_report
from lessontally.cli import main
from lessontally.jobs.report_run import DeliveryError
from lessontally.jobs.report_table import ReportTable
from lessontally.plans.maintenance import merge_completion_feed
from lessontally.streaming.ingestion import ExportIngest
from tests.support import (
    list_files_recursive,
    append_table_file,
    march,
    collect_sorted_rows,
    write_tables,
)

HEADER = "Name,Number of lessons completed,Date\n"
FILE_NAME = "lesson_completion_report_2024-03-14_2024-03-14.csv"
MAIL = MailSettings(
    senders='["from@example.com", "unused"]', recipients="a@example.com,b@example.com"
)


@pytest.fixture
def source(spark, tmp_path):
    completions = [(1, 1, 5, march(13)), (2, 1, 5, march(14)), (3, 1, 6, march(14))]
    data_dir = write_tables(
        tmp_path / "in", learners=[(1, "Ida", "active")], lesson_completions=completions
    )
    return TableFolder(spark, data_dir)


@pytest.fixture
def destination(tmp_path):
    return Destination(f"{tmp_path}/work", f"{tmp_path}/bucket", "daily//")


def read_outbox_messages(spark, destination):
    return spark.read.parquet(f"{destination.work_dir}/outbox/messages").collect()


def test_run_saves_and_publishes_report_and_queues_one_email(
    spark, source, destination
):
    run = run_report(source, destination, MAIL, run_day="2024-03-15")
    assert run.object_key == f"daily/2024-03-15/{FILE_NAME}"
    assert list_files_recursive(destination.storage_root) == [run.object_key]
    assert Path(run.saved_path).read_text() == HEADER + "Ida,2,2024-03-14\n"
    assert Path(run.published_path).read_bytes() == Path(run.saved_path).read_bytes()
    (message,) = read_outbox_messages(spark, destination)
    assert (message.sender, message.mail_to) == (
        "from@example.com",
        "a@example.com, b@example.com",
    )
    assert message.recipients == ["a@example.com", "b@example.com"]
    assert (message.subject, message.attachment) == (
        "Lesson Completion Report",
        FILE_NAME,
    )
    assert message.attachment_uri == f"file:{run.saved_path}"


def test_rerun_overwrites_file_without_queuing_duplicate_email(
    spark, source, destination
):
    run_report(source, destination, MAIL, run_day="2024-03-15")
    append_table_file(source.path, "lesson_completions", [(4, 1, 7, march(14))])
    run = run_report(source, destination, MAIL, run_day="2024-03-15")
    assert list_files_recursive(destination.storage_root) == [run.object_key]
    assert Path(run.published_path).read_text() == HEADER + "Ida,3,2024-03-14\n"
    assert len(read_outbox_messages(spark, destination)) == 1


def test_clients_sharing_work_dir_get_separate_files_and_emails(
    spark, source, destination
):
    first_run = run_report(source, destination, MAIL, run_day="2024-03-15")
    append_table_file(source.path, "lesson_completions", [(4, 1, 7, march(14))])
    other_mail_settings = replace(
        MAIL, recipients='["Doe, J <j@example.com>", "k@example.com"]'
    )
    for _ in range(2):
        second_run = run_report(
            source,
            replace(destination, prefix="other"),
            other_mail_settings,
            run_day="2024-03-15",
        )
    assert Path(first_run.saved_path).read_text() == HEADER + "Ida,2,2024-03-14\n"
    assert Path(second_run.saved_path).read_text() == HEADER + "Ida,3,2024-03-14\n"
    assert sorted(
        (message.recipients, message.attachment_uri)
        for message in read_outbox_messages(spark, destination)
    ) == [
        (["Doe, J <j@example.com>", "k@example.com"], f"file:{second_run.saved_path}"),
        (["a@example.com", "b@example.com"], f"file:{first_run.saved_path}"),
    ]


def test_empty_report_is_published_under_current_date_and_queues_email(
    spark, source, destination
):
    date_before_run = datetime.now(timezone.utc).date()
    run = run_report(source, destination, MAIL)
    assert date_before_run <= run.run_day <= datetime.now(timezone.utc).date()
    assert Path(run.published_path).read_text() == HEADER
    assert len(read_outbox_messages(spark, destination)) == 1


def test_failed_upload_does_not_block_email(spark, source, destination):
    Path(destination.storage_root).write_text("a file where the bucket should be")
    with pytest.raises(DeliveryError) as exc_info:
        run_report(source, destination, MAIL, run_day="2024-03-15")
    assert list(exc_info.value.failures) == ["upload"]
    assert len(read_outbox_messages(spark, destination)) == 1


def test_invalid_recipient_does_not_block_upload(source, destination):
    mail_settings = MailSettings(
        senders="from@example.com", recipients="a@example.com, nobody"
    )
    with pytest.raises(
        DeliveryError, match="invalid_recipient: 'nobody', item 1 of recipients"
    ) as exc_info:
        run_report(source, destination, mail_settings, run_day="2024-03-15")
    assert list_files_recursive(destination.storage_root) == [
        exc_info.value.run.object_key
    ]
    assert list_files_recursive(destination.work_dir) == [
        f"reports/{destination.client}/{FILE_NAME}"
    ]


@pytest.mark.parametrize("start", ["2024-03-15", "2024-13-01"])
def test_invalid_date_range_is_rejected_before_reading_source(
    destination, tmp_path, start
):
    with pytest.raises(ValueError):
        run_report(None, destination, MAIL, start_date=start, end_date="2024-03-14")
    assert list_files_recursive(tmp_path) == []


def test_destination_rejects_path_traversal_in_prefix():
    with pytest.raises(ValueError, match="out of the storage root"):
        Destination("work", "bucket", "a/../../b")


def test_report_command_prints_object_key(source, tmp_path, capsys):
    path_args = f"--data-dir {source.path} --work-dir {tmp_path} --storage-root {tmp_path}/bucket"
    command = ["report", *path_args.split()]
    assert (
        main(
            [
                *command,
                "--run-day",
                "2024-03-15",
                "--start",
                "",
                "--end",
                "",
                "--no-mail",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == f"reports/2024-03-15/{FILE_NAME}\n"
    assert main([*command, "--recipients", "a@example.com"]) == 1
    assert "missing_sender" in capsys.readouterr().err
    assert main([*command, "--start", "2024-03-02", "--end", "2024-03-01"]) == 2
    assert "reversed" in capsys.readouterr().err

    assert (
        main(
            f"consolidate --storage-root {tmp_path}/bucket --work-dir {tmp_path}".split()
        )
        == 0
    )
    assert collect_sorted_rows(
        ReportTable(source.spark, str(tmp_path)).report.read()
    ) == [("Ida", 2, march(14))]


def test_report_command_reports_missing_addresses_and_accepts_fallbacks(
    spark, source, destination, capsys
):
    path_args = f"--data-dir {source.path} --work-dir {destination.work_dir} --storage-root {destination.storage_root}"
    assert main(f"report {path_args}".split()) == 1
    stderr = capsys.readouterr().err
    assert (
        "senders or fallback_sender" in stderr
        and "recipients or fallback_recipients" in stderr
    )
    assert (
        main(
            f"report {path_args} --fallback-sender s@example.com --fallback-recipients r@example.com,".split()
        )
        == 0
    )
    (message,) = read_outbox_messages(spark, destination)
    assert (message.sender, message.recipients) == ("s@example.com", ["r@example.com"])


def test_check_mail_command_reports_all_invalid_addresses(spark, capsys):
    assert (
        main("check_mail --senders s@example.com --recipients r@example.com".split())
        == 0
    )
    assert (
        main(
            "check_mail --fallback-sender s@host --recipients one,r@example.com,two".split()
        )
        == 2
    )
    assert capsys.readouterr().err == (
        "lessontally: the mail settings were rejected (invalid_sender: 's@host', item 0 of fallback_sender; "
        "invalid_recipient: 'one', item 0 of recipients; invalid_recipient: 'two', item 2 of recipients)\n"
    )


def test_merge_command_applies_batch_to_replica_without_reseeding(
    spark, source, tmp_path
):
    append_table_file(
        tmp_path, "completion_feed", [(1, march(20, 0), 9, 1, 5, march(20))]
    )
    command = f"merge completion_feed {tmp_path}/completion_feed.parquet --work-dir {tmp_path}/work".split()
    assert main(command) == 2
    merge_completion_feed(spark, source.path, work_dir=f"{tmp_path}/work")
    assert main(command) == 0
    replica_df = merge_completion_feed(spark, source.path, work_dir=f"{tmp_path}/work")
    assert collect_sorted_rows(replica_df.select("completion_id", "action")) == [
        (1, "kept"),
        (2, "kept"),
        (3, "kept"),
        (9, "inserted"),
    ]


def test_table_commands_report_progress(source, tmp_path, capsys):
    path_args = f"--data-dir {source.path} --work-dir {tmp_path}/work"
    assert (
        main(
            f"backfill {path_args} --start 2024-03-12 --end 2024-03-14 --max-days 2".split()
        )
        == 0
    )
    assert main(f"refresh {path_args} --start 2024-03-14 --end 2024-03-14".split()) == 0
    assert main(f"extract {path_args}".split()) == 0
    assert capsys.readouterr().out == "finished 2 days\nhighest copied id: 3\n"
    report_df = ReportTable(source.spark, f"{tmp_path}/work").report.read()
    assert collect_sorted_rows(report_df) == [
        ("Ida", 1, march(13)),
        ("Ida", 2, march(14)),
    ]


def test_query_command_passes_options_to_plan(spark, source, tmp_path):
    date_args = "--start 2024-03-14 --end 2024-03-20"
    assert (
        main(
            f"query report_per_user --data-dir {source.path} {date_args} --output {tmp_path}/out".split()
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "Ida", 2, "2024-03-14")
    ]


def test_trace_command_lists_records_for_given_users(spark, source, tmp_path):
    filter_args = "--start 2024-03-13 --end 2024-03-13 --user-ids 1 7"
    assert (
        main(
            f"trace --data-dir {source.path} {filter_args} --output {tmp_path}/out".split()
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, 1, 5, march(13))
    ]


def test_ingest_command_processes_each_file_once(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for completion_id in (1, 2):
        (tmp_path / f"landing/{completion_id}.csv").write_text(
            f"{completion_id},1,5,2024-03-01\n"
        )
        assert (
            main(
                f"ingest --landing-dir {tmp_path}/landing --work-dir {tmp_path}".split()
            )
            == 0
        )
    assert [
        row[0]
        for row in collect_sorted_rows(
            ExportIngest(spark, str(tmp_path)).completions.read()
        )
    ] == [1, 2]


def test_database_config_reports_missing_environment_variable(tmp_path, capsys):
    table_config = {
        "url": "jdbc:example:",
        "table": "t",
        "options": {"password": "$UNSET_FOR_THIS_TEST"},
    }
    (tmp_path / "databases.json").write_text(
        json.dumps({"learners": table_config, "completions": table_config})
    )
    with pytest.raises(SystemExit):
        main(
            f"extract --databases {tmp_path}/databases.json --work-dir {tmp_path}".split()
        )
    assert "UNSET_FOR_THIS_TEST" in capsys.readouterr().err
