"""Write the report as a single named CSV file, or as a directory of part files for large reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lessontally import layout
from lessontally.functions.csv_records import format_report_record
from lessontally.operators.report import sort_report, format_client_report
from lessontally.sinks.joined_files import concatenate_files
from lessontally.storage import StoragePath

# Write one uncompressed file per sorted partition, regardless of session defaults.
_TEXT_WRITE_OPTIONS = {"compression": "none", "maxRecordsPerFile": 0, "lineSep": "\n"}


def write_report_file(report: DataFrame, path: str) -> None:
    """Write ``report`` as one UTF-8 file sorted by date and name. Output is byte-for-byte deterministic.

    Executors sort and write the part files in parallel, then concatenate them in parallel. An existing
    file at ``path`` stays readable until the new one is complete.
    """
    target = StoragePath(report.sparkSession, path)
    with target.parent.staging() as staging_dir:
        parts_dir = staging_dir / "pieces"
        records = sort_report(report).select(format_report_record())
        records.write.options(**_TEXT_WRITE_OPTIONS).text(parts_dir.uri)
        header_file = parts_dir / "header"
        header_file.write_text(layout.HEADER + "\n")
        part_names = sorted(
            (n for n in parts_dir.list_names() if n.startswith("part-")),
            key=_parse_part_number,
        )
        concatenate_files(
            [header_file, *(parts_dir / name for name in part_names)], target
        )


def write_report_folder(report: DataFrame, output_dir: str) -> str:
    """Write ``report`` as CSV part files whose names sort in report order, and return their directory.

    The files go in a dedicated subdirectory of ``output_dir``, which each export overwrites.
    """
    report_dir = f"{output_dir}/{layout.REPORT_NAME}"
    format_client_report(report).write.options(**_TEXT_WRITE_OPTIONS).csv(
        report_dir,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return report_dir


def _parse_part_number(name: str) -> int:
    return int(name.split("-")[1])
