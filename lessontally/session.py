"""SparkSession setup and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Row-level joins rely on adaptive query execution to split partitions skewed by high-volume users.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each application has only one session, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Upper bounds, in compressed bytes, that ``limit_partition_size`` applies to each setting.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}
_ROWS_PER_PARTITION = 300_000

# Spark pads part file numbers to five digits. Beyond that, file names would not sort in partition order.
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``. Resource sizing is left to the cluster config."""
    builder = SparkSession.builder.appName("lessontally").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parallelize_file_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep small shuffles spread across all cores, for writes dominated by per-file overhead.

    Has no effect if the session already sets a minimum partition size.
    """
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return overridden(
        spark, {} if spark.conf.get(min_size_key, None) else {min_size_key: "1k"}
    )


def limit_partition_size(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes so the number of tasks scales with ``df``. Triggers one count.

    Spark sizes partitions by compressed bytes. A row of a few IDs takes about 10 bytes compressed, but
    about 100 in every sort and hash table of its stage. Only actions run inside the block are affected,
    and session settings that already produce smaller partitions are preserved.
    """
    spark = df.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    settings = {
        name: min(_parse_byte_size(spark.conf.get(name)), limit)
        for name, limit in _SMALL_PARTITION_CONF.items()
    }
    required_partitions = min(df.count() // _ROWS_PER_PARTITION + 1, _MAX_PARTITIONS)
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), required_partitions
    )
    return overridden(spark, {name: str(value) for name, value in settings.items()})


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``1024``, ``16k`` or ``64MB`` to a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
