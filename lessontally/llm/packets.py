"""Count and look up integer keys that are range-partitioned across shards.

Each block of documents sorts its distinct keys and packs each shard's range into a single row, a
packet of raw integers. This costs a few bytes per key, compared with dozens for one row per key,
and each key is shuffled once per block regardless of how often it occurs.

Payloads are split into byte planes: the first byte of every row, then the second, and so on. Most planes
are nearly constant, so shuffle compression all but eliminates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData

from lessontally.llm.arrays import counts_to_offsets, run_start_mask

PACKET_SCHEMA = "shard int, block long, keys long, payload binary"

# Every task holds all shard boundaries in memory; this limits them to 8 MB per key column.
MAX_SHARDS = 1 << 20

# Minimum number of new keys that a shard buffers before an intermediate merge.
_KEYS_PER_MERGE = 1 << 20


def decode_payloads(
    packets: pa.Table | pa.RecordBatch, dtype: DTypeLike, width: int
) -> np.ndarray:
    """Decode the packet payloads and concatenate their rows."""
    offsets = counts_to_offsets(packets["keys"].to_numpy()).tolist()
    row_size = width * np.dtype(dtype).itemsize
    row_bytes = np.empty((offsets[-1], row_size), np.uint8)
    for payload, (start, end) in zip(packets["payload"], pairwise(offsets)):
        row_bytes[start:end] = (
            np.frombuffer(payload.as_buffer(), np.uint8).reshape(row_size, -1).T
        )
    return row_bytes.view(dtype)


def partition_into_packets(
    block_id: int, rows: np.ndarray, split_points: np.ndarray
) -> pa.RecordBatch:
    """Build the packets that route ``rows[split_points[i - 1]:split_points[i]]`` to shard i."""
    sizes = np.diff(split_points, prepend=0, append=len(rows))
    shard_ids = np.flatnonzero(sizes).astype(np.int32)
    key_counts = sizes[shard_ids]
    block_ids = np.full(len(shard_ids), block_id)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "block": block_ids,
            "keys": key_counts,
            "payload": _encode_payloads(rows, key_counts),
        }
    )


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of non-negative integers, and a mask of run starts in sorted order."""
    keys = np.subtract(
        columns[0], columns[0].min() if len(columns[0]) else 0, dtype=np.int64
    )
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column
    order = np.argsort(keys)
    return order, run_start_mask(keys[order])


def count_by_shard(
    packets: DataFrame,
    num_shards: int,
    dtype: DTypeLike,
    width: int,
    finalise: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum counts by their ``width`` key columns, then call ``finalise(shard, keys, counts)`` for every shard."""

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = [np.empty((0, width + 1), dtype)]
        for batch in batches:
            partial_counts.append(decode_payloads(batch, dtype, width + 1))
            if sum(map(len, partial_counts[1:])) > max(
                _KEYS_PER_MERGE, len(partial_counts[0])
            ):
                partial_counts = [_merge_counts(partial_counts)]
        totals = _merge_counts(partial_counts)
        partial_counts.clear()
        yield finalise(key[0].as_py(), totals[:, :-1], totals[:, -1])

    empty_packets = packets.sparkSession.range(0, num_shards, 1, 1).selectExpr(
        "int(id)", "0L", "0L", "X''"
    )
    return _group_by_shard(packets.union(empty_packets), num_shards).applyInArrow(
        aggregate_shard, schema
    )


def query_shards(
    packets: DataFrame,
    num_shards: int,
    dtype: DTypeLike,
    width: int,
    open_shard: Callable[[int], Callable],
) -> DataFrame:
    """Replace each key with its result row from ``open_shard(shard)(keys)``.

    When ordered by shard, a block's results align with its input keys.
    """

    def query_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        look_up = open_shard(key[0].as_py())
        for batch in batches:
            results = _encode_payloads(
                look_up(decode_payloads(batch, dtype, width)), batch["keys"].to_numpy()
            )
            yield batch.drop_columns("payload").append_column("payload", results)

    return _group_by_shard(packets, num_shards).applyInArrow(query_shard, PACKET_SCHEMA)


def _group_by_shard(packets: DataFrame, num_shards: int) -> GroupedData:
    """Group packets with one partition per shard. Hash partitioning would skew shards across tasks."""
    return packets.repartitionById(num_shards, "shard").groupBy("shard")


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    *keys, counts = (
        np.concatenate(column) for column in zip(*(part.T for part in partial_counts))
    )
    order, is_run_start = sort_rows(keys)
    starts = np.flatnonzero(is_run_start)
    cumulative = counts_to_offsets(counts[order])
    first_rows = order[starts]
    return np.stack(
        [
            *(column[first_rows] for column in keys),
            np.diff(cumulative[starts], append=cumulative[-1]),
        ]
    ).T


def _encode_payloads(rows: np.ndarray, rows_per_packet: np.ndarray) -> pa.Array:
    row_bytes = rows.ravel().view(np.uint8).reshape(-1, rows.shape[1] * rows.itemsize)
    offsets = counts_to_offsets(rows_per_packet).tolist()
    return pa.array(
        [row_bytes[start:end].T.copy().tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )
