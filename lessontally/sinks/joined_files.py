"""Concatenate files into one named file on the executors. The driver handles only paths and sizes."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import SparkSession

from lessontally import task_files
from lessontally.shipping import ship_package
from lessontally.storage import StoragePath

PART_BYTES = 128 << 20


def concatenate_files(
    sources: Sequence[StoragePath], target: StoragePath, part_bytes: int = PART_BYTES
) -> None:
    """Concatenate ``sources`` into ``target``, or copy a single source. Works across file systems.

    Each task writes ``part_bytes`` of the target, either at an offset on a mounted file system or as a
    part file for HDFS-style block concatenation. If neither is supported, one task streams the whole file.
    An existing file at ``target`` stays in place until the new one is complete.
    """
    source_uris = [source.qualified() for source in sources]
    offsets = [0, *accumulate(source.size() for source in sources)]
    total_bytes = offsets[-1]

    def read_part(part: int, length: int = part_bytes) -> Iterator[bytes]:
        start = part * length
        end = min((part + 1) * length, total_bytes)
        for index in range(bisect_right(offsets, start) - 1, bisect_left(offsets, end)):
            read_start = max(start, offsets[index])
            read_end = min(end, offsets[index + 1])
            yield from task_files.read_chunks(
                source_uris[index], read_start - offsets[index], read_end - read_start
            )

    num_parts = math.ceil(total_bytes / part_bytes)
    with target.replacement() as temp_file:
        uri = temp_file.qualified()
        if num_parts and task_files.is_mounted(uri):
            _run_on_executors(
                target.spark,
                num_parts,
                lambda part: task_files.write_at(
                    uri, part * part_bytes, read_part(part)
                ),
            )
        elif num_parts and temp_file.can_link_blocks():
            _run_on_executors(
                target.spark,
                num_parts,
                lambda part: task_files.write(f"{uri}-{part}", read_part(part)),
            )
            temp_file.link_blocks(
                [
                    StoragePath(target.spark, f"{uri}-{part}")
                    for part in range(num_parts)
                ]
            )
        else:
            _run_on_executors(
                target.spark,
                1,
                lambda part: task_files.write(uri, read_part(part, total_bytes)),
            )


def _run_on_executors(
    spark: SparkSession, num_tasks: int, task_fn: Callable[[int], None]
) -> None:
    ship_package(spark)
    spark.range(num_tasks, numPartitions=num_tasks).foreach(lambda row: task_fn(row.id))
