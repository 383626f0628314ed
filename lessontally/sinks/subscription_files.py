"""Write and upload one named report file per subscription on the executors.

Spark's built-in writers cannot set file names, so tasks write through Arrow file systems. Each file is
written by a single task; ``report_csv.write_report_file`` produces identical output with multiple tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally import layout, task_files
from lessontally.functions.csv_records import format_report_record
from lessontally.schemas import LONG, TEXT, columns
from lessontally.shipping import ship_package

RECEIPTS_SCHEMA = columns(subscription_id=LONG, report_rows=LONG, lessons=LONG)


def save_subscription_files(targets: DataFrame, reports: DataFrame) -> DataFrame:
    """Write each target's report as CSV to its ``attachment_uri``, and return its row and lesson counts.

    ``targets`` must have a row for every subscription in ``reports``. Files are written lazily, when the
    result is evaluated. Rows are sorted by Spark and streamed into the file, so no report is held in
    memory. Each file is moved into place only when complete, which makes task retries safe.
    """
    ship_package(targets.sparkSession)
    # A target row has a null date, so it sorts first in its subscription and serves as the header line.
    headers = targets.select(
        "subscription_id", "attachment_uri", F.lit(layout.HEADER).alias("record")
    )
    line = F.concat("record", F.lit("\n")).alias("line")
    return (
        headers.unionByName(
            reports.withColumn("record", format_report_record()),
            allowMissingColumns=True,
        )
        .repartition("subscription_id")
        .sortWithinPartitions("subscription_id", "completion_date", "user_name")
        .select("subscription_id", "attachment_uri", line, "lessons_completed")
        .mapInArrow(_save_files, RECEIPTS_SCHEMA)
    )


def upload_files(targets: DataFrame) -> DataFrame:
    """Copy each ``attachment_uri`` to its ``upload_uri``, if not null, when the result is evaluated.

    Returns ``targets`` with an ``upload_error`` column. A failed upload does not stop the others.
    """
    ship_package(targets.sparkSession)
    return targets.repartition("subscription_id").mapInArrow(
        _upload_files, columns(*targets.schema, upload_error=TEXT)
    )


def _save_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = chain.from_iterable(map(_split_by_subscription, batches))
    for subscription_id, subscription_batches in groupby(
        slices, lambda batch: batch["subscription_id"][0].as_py()
    ):
        first_batch = next(subscription_batches)
        row_count = 0
        lesson_count = 0
        with task_files.replacing(first_batch["attachment_uri"][0].as_py()) as stream:
            for batch in chain([first_batch], subscription_batches):
                joined_lines = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(batch)], batch["line"]), ""
                )
                stream.write(joined_lines[0].as_buffer())
                counts = batch["lessons_completed"].drop_null().to_numpy()
                row_count, lesson_count = (
                    row_count + len(counts),
                    lesson_count + counts.sum(),
                )
        yield pa.record_batch(
            [[subscription_id], [row_count], [lesson_count]],
            names=RECEIPTS_SCHEMA.names,
        )


def _split_by_subscription(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    _, offsets = np.unique(batch["subscription_id"], return_index=True)
    return (batch[start:end] for start, end in pairwise([*offsets, len(batch)]))


def _upload_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = map(
            _upload,
            batch["attachment_uri"].to_pylist(),
            batch["upload_uri"].to_pylist(),
        )
        yield batch.append_column("upload_error", pa.array(errors, pa.string()))


def _upload(source_uri: str, target_uri: str | None) -> str | None:
    try:
        if target_uri is not None:
            task_files.write(target_uri, task_files.read_chunks(source_uri))
    except (OSError, pa.ArrowException) as error:
        return str(error)
    return None
