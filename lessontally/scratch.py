"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lessontally.storage import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lessontally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/lessontally/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a temporary directory that is deleted on exit.

    Results must be written or collected before the block ends.
    """
    with StoragePath(spark, get_checkpoint_dir(spark)).staging() as staging_dir:
        token = _scope_dir.set(staging_dir.uri)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up with the innermost ``scratch_scope``, if there is one."""
    scope_dir = _scope_dir.get()
    return (
        f"{scope_dir}/{purpose}-{uuid.uuid4().hex}"
        if scope_dir
        else new_temp_path(spark, purpose)
    )


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage and lets the planner choose join strategies from the actual data size.
    It also enables skew join optimization, which Spark does not apply to the output of an aggregate.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
