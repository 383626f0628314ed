"""File access from inside tasks, which have Arrow's file systems in place of Hadoop's."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import cache

import pyarrow as pa
from pyarrow import fs

_CHUNK_BYTES = 8 << 20


def is_mounted(uri: str) -> bool:
    """Whether a qualified URI names a path of the operating system, such as a network mount."""
    return uri.startswith("file:")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified URI, and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    store, bucket = _get_remote_filesystem(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return store, f"{bucket.rstrip('/')}/{path}"


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """A stream whose content takes the file's place when the block ends, so retries are harmless."""
    store, path = resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    store.create_dir(folder)
    try:
        with store.open_output_stream(
            draft, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        store.move(draft, path)
    except BaseException:
        with suppress(OSError):
            store.delete_file(draft)
        raise


def write(uri: str, chunks: Iterable[bytes]) -> None:
    """Set the content of a file."""
    with replacing(uri) as stream:
        for chunk in chunks:
            stream.write(chunk)


def write_at(uri: str, offset: int, chunks: Iterable[bytes]) -> None:
    """Write into a mounted file from ``offset`` on, while other tasks write its other parts."""
    with open(
        os.open(resolve_filesystem(uri)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as stream:
        stream.seek(offset)
        stream.writelines(chunks)


def read_chunks(
    uri: str, offset: int = 0, length: int | None = None
) -> Iterator[bytes]:
    """``length`` bytes of a file from ``offset`` on, or all that follow, a few megabytes at a time."""
    store, path = resolve_filesystem(uri)
    with store.open_input_file(path) as source:
        end = source.size() if length is None else offset + length
        if end > source.size():
            raise OSError(f"{uri} has become shorter than {end} bytes")
        for start in range(offset, end, _CHUNK_BYTES):
            yield source.read_at(min(_CHUNK_BYTES, end - start), start)


def read_buffer(uri: str) -> pa.Buffer:
    """A file's bytes: memory-mapped if it is mounted, and fetched otherwise."""
    store, path = resolve_filesystem(uri)
    with store.open_input_file(path) as source:
        return source.read_buffer()


@cache
def _get_remote_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)
