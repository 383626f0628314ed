"""File operations that the DataFrame API lacks, for any file system Spark supports.

This is the only module that calls the Hadoop API directly. It handles paths and small state files;
report content is copied by Spark tasks in ``sinks.joined_files``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or directory identified by a path or URI such as ``s3a://bucket/reports``."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name.lstrip('/')}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, resolved against the cluster's default file system."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def list_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read a small state file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small state file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically, so readers see either the old or the new content."""
        with self.replacement() as temp_file, closing(temp_file._create()) as stream:
            stream.write(content)

    def can_link_blocks(self) -> bool:
        """Return whether the file system can concatenate files without copying data, as HDFS does."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def link_blocks(self, parts: Sequence[StoragePath]) -> None:
        """Create this file by concatenating staged ``parts``, which must be non-empty and in its directory."""
        self._create().close()
        self._fs.concat(
            self._path,
            self._java_array(self._hadoop("fs.Path"), [part._path for part in parts]),
        )

    @contextmanager
    def staging(self, keep_on_error: bool = False) -> Iterator[StoragePath]:
        """Yield a new staging subdirectory that is hidden from Spark readers and deleted on exit."""
        staging_dir = self / f".staging-{uuid.uuid4().hex}"
        staging_dir._fs.mkdirs(staging_dir._path)
        succeeded = False
        try:
            yield staging_dir
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                staging_dir._fs.delete(staging_dir._path, True)

    @contextmanager
    def replacement(self) -> Iterator[StoragePath]:
        """Yield a temporary file path in a staging directory, then rename it over this file on success."""
        with self.parent.staging() as staging_dir:
            temp_file = staging_dir / "draft"
            yield temp_file
            temp_file._move_over(self)

    def _move_over(self, target: StoragePath) -> None:
        rename_options = self._hadoop("fs.Options$Rename")
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(
            self._path,
            target._path,
            self._java_array(rename_options, [rename_options.OVERWRITE]),
        )

    def _create(self):
        return self._fs.create(self._path, False)

    def _java_array(self, java_class, items: Sequence):
        array = self.spark.sparkContext._gateway.new_array(java_class, len(items))
        array[:] = items
        return array

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    @property
    def _settings(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        file_system = self._path.getFileSystem(self._settings)
        # Use the raw local file system to avoid writing a checksum file next to every published report.
        return (
            file_system.getRaw()
            if file_system.getUri().getScheme() == "file"
            else file_system
        )
