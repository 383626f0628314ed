"""Distribute this package to Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from lessontally.scratch import new_temp_path
from lessontally.storage import StoragePath

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            zip_path = (
                StoragePath(spark, new_temp_path(spark, "source"))
                / f"{__package__}-source.zip"
            )
            zip_path.write_bytes(_zip_package_source())
            spark.sparkContext.addPyFile(zip_path.qualified())
            _shipped_contexts.add(spark.sparkContext)


def _zip_package_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        entries = [(__package__, resources.files(__package__))]
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
