"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from lessontally import task_files


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def list_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def list_element_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its list."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def reduce_lists(
    values: np.ndarray, counts: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default). Empty lists yield zero; booleans are treated as integers."""
    result = np.zeros(len(counts), np.int64 if values.dtype == bool else values.dtype)
    non_empty = counts > 0
    result[non_empty] = ufunc.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], dtype=result.dtype
    )
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hashing for mostly distinct integers."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def encode_byte_stream_split(values: np.ndarray) -> bytes:
    """Encode integers of up to 32 bits as one stream per byte position, which improves compression."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def decode_byte_stream_split(data: bytes) -> np.ndarray:
    """Decode integers encoded by ``encode_byte_stream_split``."""
    return (
        np.column_stack(list(np.frombuffer(data, np.uint8).reshape(4, -1)))
        .ravel()
        .view("<i4")
    )


def save_arrays(
    uri: str, arrays: Mapping[str, np.ndarray], compression: str | None = None
) -> None:
    """Write named one-dimensional arrays to an Arrow file. Compressed files are fully decompressed on read."""
    batch = pa.record_batch(
        {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
    )
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with task_files.replacing(uri) as stream, pa.ipc.new_file(
        stream, batch.schema, options=options
    ) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a file written by ``save_arrays`` and return its arrays as read-only views."""
    batch = pa.ipc.open_file(task_files.read_buffer(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
