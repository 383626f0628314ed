"""Tests for writing and reading report files. All names are fictional."""

import csv
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lessontally import DateRange, layout, task_files
from lessontally.plans import shared_sql
from lessontally.plans.publishing import report_csv_folder
from lessontally.schemas import REPORT_SCHEMA
from lessontally.session import overridden
from lessontally.sinks.joined_files import concatenate_files
from lessontally.sinks.report_csv import write_report_file, write_report_folder
from lessontally.sources.csv_records import read_records
from lessontally.sources.report_files import (
    ReportArchive,
    read_numbered_report,
    read_report,
)
from lessontally.storage import StoragePath
from tests.awkward_tables import NAMES
from tests.support import (
    assert_matches_sql,
    list_files_recursive,
    make_df,
    march,
    collect_sorted_rows,
)

ROWS = [
    (name, day * 7, march(day))
    for day in range(1, 9)
    for name in sorted({*NAMES, "nul\0byte"})
]
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def read_csv_rows(path):
    with open(path, encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["Name", "Number of lessons completed", "Date"]
    return [tuple(record) for record in records]


def stringify_rows(rows):
    return [(name, str(count), str(day)) for name, count, day in rows]


def test_report_file_matches_expected_bytes(spark, tmp_path):
    names = [
        "zed",
        "",
        " pad ",
        'say "hi"',
        "a,b",
        "x\ny",
        "x\ry",
        "#N/A",
        "back\\slash",
        "Ünal",
    ]
    rows = [("first", 12, march(1)), *((name, 1, march(2)) for name in names)]
    write_report_file(make_df(spark, REPORT_SCHEMA, rows), f"{tmp_path}/new/report.csv")
    assert list_files_recursive(tmp_path) == ["new/report.csv"]
    assert (tmp_path / "new/report.csv").read_bytes().decode() == (
        "Name,Number of lessons completed,Date\n"
        "first,12,2024-03-01\n"
        '"",1,2024-03-02\n'
        " pad ,1,2024-03-02\n"
        "#N/A,1,2024-03-02\n"
        '"a,b",1,2024-03-02\n'
        "back\\slash,1,2024-03-02\n"
        '"say ""hi""",1,2024-03-02\n'
        '"x\ny",1,2024-03-02\n'
        '"x\ry",1,2024-03-02\n'
        "zed,1,2024-03-02\n"
        "Ünal,1,2024-03-02\n"
    )


@pytest.mark.parametrize("store", ["mounted", "linking", "plain"])
def test_part_files_are_concatenated_in_order_on_any_file_system(
    spark, tmp_path, monkeypatch, store
):
    monkeypatch.setattr(task_files, "is_mounted", lambda uri: store == "mounted")
    monkeypatch.setattr(StoragePath, "can_link_blocks", lambda self: store == "linking")
    with overridden(spark, MANY_PARTITIONS_CONF):
        write_report_file(
            make_df(spark, REPORT_SCHEMA, ROWS[::-1]), f"{tmp_path}/report.csv"
        )
    assert read_csv_rows(tmp_path / "report.csv") == stringify_rows(ROWS)

    (tmp_path / "empty").touch()
    report_path, empty_path, output_path = (
        StoragePath(spark, f"{tmp_path}/{name}")
        for name in ("report.csv", "empty", "twice")
    )
    concatenate_files(
        [empty_path, report_path, empty_path, report_path, empty_path],
        output_path,
        part_bytes=2000,
    )
    assert (tmp_path / "twice").read_bytes() == 2 * (
        tmp_path / "report.csv"
    ).read_bytes()
    assert list_files_recursive(tmp_path) == ["empty", "report.csv", "twice"]


def test_copy_runs_one_task_per_part(spark, tmp_path):
    (tmp_path / "source").write_bytes(content := bytes(range(250)) * 4)
    spark.sparkContext.addJobTag("copy")
    concatenate_files(
        [StoragePath(spark, f"{tmp_path}/source")],
        StoragePath(spark, f"{tmp_path}/copy"),
        part_bytes=300,
    )
    spark.sparkContext.clearJobTags()
    tracker = spark.sparkContext.statusTracker()
    (job_id,) = spark._jsc.sc().statusTracker().getJobIdsForTag("copy")
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ] == [4]
    assert (tmp_path / "copy").read_bytes() == content


def test_copy_task_failure_preserves_existing_file(spark, tmp_path, monkeypatch):
    (tmp_path / "source").write_text("new")
    (tmp_path / "copy").write_text("earlier")
    monkeypatch.setattr(StoragePath, "size", lambda self: 6)
    with pytest.raises(Exception, match="has become shorter"):
        concatenate_files(
            [StoragePath(spark, f"{tmp_path}/source")],
            StoragePath(spark, f"{tmp_path}/copy"),
        )
    assert list_files_recursive(tmp_path) == ["copy", "source"]
    assert (tmp_path / "copy").read_text() == "earlier"


def test_overwrite_replaces_only_target_file(spark, tmp_path):
    (tmp_path / "other.csv").write_text("untouched")
    write_report_file(make_df(spark, REPORT_SCHEMA, ROWS), f"{tmp_path}/report.csv")
    write_report_file(make_df(spark, REPORT_SCHEMA, []), f"{tmp_path}/report.csv")
    assert read_csv_rows(tmp_path / "report.csv") == []
    assert (tmp_path / "other.csv").read_text() == "untouched"


def test_failed_write_preserves_existing_file(spark, tmp_path):
    report_df = make_df(spark, REPORT_SCHEMA, ROWS)
    write_report_file(report_df, f"{tmp_path}/report.csv")
    failing_df = report_df.withColumn(
        "lessons_completed", F.raise_error("source lost").cast("bigint")
    )
    with pytest.raises(Exception, match="source lost"):
        write_report_file(failing_df, f"{tmp_path}/report.csv")
    assert list_files_recursive(tmp_path) == ["report.csv"]
    assert read_csv_rows(tmp_path / "report.csv") == stringify_rows(ROWS)


def test_report_round_trips_with_special_characters_in_path(spark, tmp_path):
    path = f"{tmp_path}/team [a] {{b}} 100%/report.csv"
    write_report_file(make_df(spark, REPORT_SCHEMA, ROWS), path)
    assert collect_sorted_rows(read_report(spark, path)) == sorted(ROWS)


@pytest.mark.parametrize("split_bytes", [23, 200])
def test_split_read_matches_unsplit_read(spark, tmp_path, split_bytes):
    write_report_file(make_df(spark, REPORT_SCHEMA, ROWS[:70]), f"{tmp_path}/a.csv")
    write_report_file(make_df(spark, REPORT_SCHEMA, ROWS[70:100]), f"{tmp_path}/b.csv")
    unsplit_rows = collect_sorted_rows(read_records(spark, str(tmp_path)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        split_df = read_records(spark, str(tmp_path))
    assert len(unsplit_rows) == 102
    assert collect_sorted_rows(split_df) == unsplit_rows


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
@pytest.mark.parametrize(
    "names", [['Al 5" Bo'], ['Al 5" Bo', 'Cy 6" Do'], ['"Al', '"Cy'], ["Vale, Noor"]]
)
def test_read_fails_on_malformed_names_for_any_split_size(
    spark, tmp_path, split_bytes, names
):
    # Simulate a file whose names were edited by hand.
    lines = [
        f"{row_name},1,2024-03-01\n"
        for name in names
        for row_name in [name, *["Ida"] * 30]
    ]
    (tmp_path / "report.csv").write_text("".join([layout.HEADER + "\n", *lines]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        with pytest.raises(Exception, match="report.csv is damaged"):
            read_report(spark, f"{tmp_path}/report.csv").collect()


def test_folder_export_is_sorted_across_part_files(spark, tmp_path):
    with overridden(spark, MANY_PARTITIONS_CONF):
        export_dir = write_report_folder(
            make_df(spark, REPORT_SCHEMA, ROWS[::-1]), str(tmp_path)
        )
    files = sorted(Path(export_dir).glob("*.csv"))
    assert len(files) > 4
    assert [row for file in files for row in read_csv_rows(file)] == stringify_rows(
        ROWS
    )
    file_names = [file.name for file in files for _ in read_csv_rows(file)]
    expected = [
        (row_number, *row, file_name)
        for row_number, (row, file_name) in enumerate(zip(ROWS, file_names), start=1)
    ]
    assert collect_sorted_rows(read_numbered_report(spark, export_dir)) == expected


def test_folder_export_fully_replaces_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("untouched")
    with overridden(spark, MANY_PARTITIONS_CONF):
        write_report_folder(make_df(spark, REPORT_SCHEMA, ROWS), str(tmp_path))
    export_dir = write_report_folder(
        make_df(spark, REPORT_SCHEMA, ROWS[:1]), str(tmp_path)
    )
    assert collect_sorted_rows(read_report(spark, export_dir)) == ROWS[:1]
    assert (tmp_path / "notes.txt").exists()


def test_history_export_numbers_rows_in_report_order(spark, awkward_dir):
    row_number_sql = "row_number() OVER (ORDER BY report_day, user_name) AS row_no"
    expected_sql = f"SELECT {row_number_sql}, * FROM ({shared_sql.report()})"
    with overridden(spark, MANY_PARTITIONS_CONF):
        assert_matches_sql(
            report_csv_folder(spark, awkward_dir).drop("file_name"),
            awkward_dir,
            expected_sql,
        )


def test_archive_read_fails_on_corrupt_file(spark, tmp_path):
    # Simulate a file truncated in the middle of its last record.
    path = tmp_path / layout.object_key(
        None, march(2), layout.file_name(DateRange.ending(march(1)))
    )
    path.parent.mkdir(parents=True)
    path.write_text(f"{layout.HEADER}\nIda,1,2024-03-01\nUli,")
    with pytest.raises(Exception, match=f"record 2 of .*{path.name} is damaged"):
        ReportArchive(spark, str(tmp_path)).latest_rows().collect()


def test_archive_uses_latest_upload_for_each_day(spark, tmp_path):
    uploads = [
        (
            4,
            DateRange(march(1), march(3)),
            [("old", 1, march(day)) for day in (1, 2, 3)],
        ),
        (5, DateRange.ending(march(2)), []),
        (6, DateRange.ending(march(3)), [("morning", 2, march(3))]),
        (6, DateRange(march(3), "9999-12-31"), [("evening", 3, march(3))]),
    ]
    for mtime, (upload_day, date_range, rows) in enumerate(uploads):
        path = tmp_path / layout.object_key(
            "my team", march(upload_day), layout.file_name(date_range)
        )
        write_report_file(make_df(spark, REPORT_SCHEMA, rows), str(path))
        os.utime(path, (mtime, mtime))
    assert collect_sorted_rows(
        ReportArchive(spark, str(tmp_path), "my team/").latest_rows()
    ) == [
        ("evening", 3, march(3), march(6)),
        ("old", 1, march(1), march(4)),
    ]


@pytest.mark.parametrize(
    ("prefix", "folder"),
    [(None, "reports"), ("", "reports"), ("a/b//", "a/b"), ("/", ""), ("/a/ ", "/a/ ")],
)
def test_object_key_column_matches_python_implementation(spark, prefix, folder):
    file_name_col = layout.file_name_column(F.lit(march(1)), F.lit(march(2)))
    key_col = layout.object_key_column(F.lit(prefix), F.lit(march(9)), file_name_col)
    (spark_key,) = spark.range(1).select(key_col).first()
    python_key = layout.object_key(
        prefix, march(9), layout.file_name(DateRange(march(1), march(2)))
    )
    assert spark_key == python_key
    assert (
        python_key
        == f"{folder}/2024-03-09/lesson_completion_report_2024-03-01_2024-03-02.csv"
    )
