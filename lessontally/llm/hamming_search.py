"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m 16-bit segments, with one hash table per segment. Codes that differ in fewer
than m * (r + 1) bits differ in at most r bits of some segment, so probing every table up to radius r
finds them all. See Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014).

Rows are indexed in shards of bounded size, and the search radius grows with each pass. After a pass,
the per-shard results are merged. A query is complete once its global k-th distance falls within the
range that has been searched exhaustively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.llm.arrays import (
    mmap_arrays,
    counts_to_offsets,
    list_element_positions,
    save_arrays,
    sorted_distinct,
)
from lessontally.llm.frames import stored, workspace
from lessontally.scratch import new_scratch_path
from lessontally.shipping import ship_package
from lessontally.storage import StoragePath

_SEGMENT_BITS = 16
_KEYS = np.arange(1 << _SEGMENT_BITS)
_MASKS_BY_RADIUS = [
    _KEYS[np.bitwise_count(_KEYS) == radius] for radius in range(_SEGMENT_BITS + 1)
]
# Radii probed in each pass. Small radii are cheap, and few queries reach the large ones.
_RADII_BY_PASS = (
    range(0, 3),
    range(3, 4),
    range(4, 5),
    range(5, 7),
    range(7, _SEGMENT_BITS + 1),
)


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if positive, zero-padded to whole bytes.

    A null or NaN component is encoded as 0. A null vector produces a null code.
    """

    def encode_hex_byte(offset: Column) -> Column:
        bits = (F.nanvl(F.get(vector, offset + bit), F.lit(0)) > 0 for bit in range(8))
        value = sum(
            F.when(is_set, 128 >> bit).otherwise(0) for bit, is_set in enumerate(bits)
        )
        return F.lpad(F.hex(value), 2, "0")

    offsets = F.sequence(F.lit(0), F.greatest(F.size(vector) - 1, F.lit(0)), F.lit(8))
    return F.when(
        vector.isNotNull(),
        F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), "")),
    )


def nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    rows_per_shard: int = 1 << 20,
    queries_per_block: int = 256,
) -> DataFrame:
    """Find each query's ``k`` nearest rows by Hamming distance, excluding the row with the query's id.

    Both inputs need an integer ``id`` and a binary ``code``; shorter codes are zero-padded.
    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``distance``. Ties go to the lower id.
    Rows with a null id or code are dropped, and duplicate ids keep their lowest code. If there are
    fewer than ``k`` other rows, all of them are returned. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    with workspace(spark, "neighbours") as persist_result:
        # Only the k + 1 lowest ids per code can appear in a result; the rest lose every tie-break.
        corpus = stored(
            _top_n_per_group(_deduplicate_codes(corpus), ["code"], ["id"], k + 1).drop(
                "rank"
            ),
            "codes",
        )
        pending = stored(
            _deduplicate_codes(queries).withColumn("bound", F.lit(None).cast("long")),
            "queries",
        )
        row_count, query_count = corpus.count(), pending.count()
        max_code_bytes = (
            corpus.select("code")
            .union(pending.select("code"))
            .agg(F.max(F.length("code")))
            .first()[0]
        )
        num_segments = math.ceil((max_code_bytes or 1) / 2)
        num_shards = math.ceil(row_count / rows_per_shard)
        folder = StoragePath(spark, new_scratch_path(spark, "code-index")).qualified()
        shard_ids = _write_index(corpus, folder, max(num_shards, 1), num_segments)

        top_k = spark.createDataFrame(
            [], "query_id long, neighbour_id long, distance long, rank int"
        ).limit(0)
        for radii in _RADII_BY_PASS:
            if not query_count or not shard_ids:
                break
            num_blocks = math.ceil(query_count / queries_per_block)
            hits = _probe_shards(
                pending, num_blocks, folder, shard_ids, num_segments, radii, k
            ).union(top_k.drop("rank"))
            top_k = stored(
                _top_n_per_group(
                    hits.distinct(), ["query_id"], ["distance", "neighbour_id"], k
                ),
                "best",
            )
            bounds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS id", "distance AS bound"
            )
            is_pending = F.col("bound").isNull() | (
                F.col("bound") >= num_segments * radii.stop
            )
            pending = stored(
                pending.drop("bound").join(bounds, "id", "left").filter(is_pending),
                "queries",
            )
            query_count = pending.count()
        return persist_result(
            top_k.select("query_id", "rank", "neighbour_id", "distance")
        )


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(F.col("id").cast("long"), "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit both before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _as_segments(codes: list[bytes], num_segments: int) -> np.ndarray:
    return (
        np.array(codes, f"S{2 * num_segments}")
        .view(np.uint16)
        .reshape(-1, num_segments)
    )


def _segment_lookup_keys(codes: np.ndarray) -> np.ndarray:
    """Convert segment values to keys into the concatenated per-segment hash tables."""
    return codes + (np.arange(codes.shape[-1]) << _SEGMENT_BITS)


def _write_index(
    corpus: DataFrame, folder: str, num_shards: int, num_segments: int
) -> list[int]:
    """Write each shard's ids, codes and hash tables to a file, and return the non-empty shard ids."""

    def write_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        codes = _as_segments(table["code"].to_pylist(), num_segments)
        keys = _segment_lookup_keys(codes).ravel()
        arrays = {
            "ids": table["id"].to_numpy(),
            "codes": codes.ravel(),
            "bucket_starts": counts_to_offsets(
                np.bincount(keys, minlength=num_segments << _SEGMENT_BITS)
            ).astype(np.int32),
            "bucket_rows": (np.argsort(keys) // num_segments).astype(np.int32),
        }
        save_arrays(f"{folder}/{table['shard'][0]}.arrow", arrays)
        return table.select(["shard"])[:1]

    sharded = corpus.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)))
    return [
        row.shard
        for row in sharded.groupBy("shard")
        .applyInArrow(write_shard, "shard long")
        .collect()
    ]


def _probe_shards(
    queries: DataFrame,
    num_blocks: int,
    folder: str,
    shard_ids: list[int],
    num_segments: int,
    radii: range,
    k: int,
) -> DataFrame:
    """Run every block of queries against every shard at the given radii."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            index = mmap_arrays(f"{folder}/{pair['shard']}.arrow")
            hits = np.concatenate(
                [
                    _search_shard(index, query, num_segments, radii, k)
                    for query in pair["queries"]
                ]
            )
            yield pa.record_batch(
                list(hits.T.copy()), names=["query_id", "neighbour_id", "distance"]
            )

    block_shard_pairs = (
        queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(num_blocks)))
        .agg(F.collect_list(F.struct("id", "code", "bound")).alias("queries"))
        .select("queries", F.explode(F.lit(shard_ids)).alias("shard"))
    )
    # Each (block, shard) pair is small but compute-heavy, so repartition by pair count rather than data size.
    num_partitions = min(
        num_blocks * len(shard_ids),
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return block_shard_pairs.repartition(num_partitions).mapInArrow(
        search_partition, "query_id long, neighbour_id long, distance long"
    )


def _search_shard(
    index: Mapping[str, np.ndarray],
    query: dict,
    num_segments: int,
    radii: range,
    k: int,
) -> np.ndarray:
    """Return up to ``k`` nearest rows at distances not covered by smaller radii, as (query id, row id, distance)."""
    ids = index["ids"]
    codes = index["codes"].reshape(-1, num_segments)
    query_code = _as_segments([query["code"]], num_segments)[0]
    max_distance = (
        num_segments * _SEGMENT_BITS if query["bound"] is None else query["bound"]
    )
    top_k = np.empty(0, np.int64)
    for radius in radii:
        min_distance = num_segments * radius
        if max_distance < min_distance:
            break
        # Each additional segment probed at this radius covers one more bit of distance.
        keys = (
            _segment_lookup_keys(query_code)[: max_distance - min_distance + 1, None]
            ^ _MASKS_BY_RADIUS[radius]
        ).ravel()
        starts = index["bucket_starts"][keys]
        sizes = index["bucket_starts"][keys + 1] - starts
        row_indices = index["bucket_rows"][
            np.repeat(starts, sizes) + list_element_positions(sizes)
        ]
        distances = np.bitwise_count(codes.take(row_indices, axis=0) ^ query_code).sum(
            axis=1, dtype=np.int64
        )
        is_hit = (
            (distances >= min_distance)
            & (distances <= max_distance)
            & (ids[row_indices] != query["id"])
        )
        top_k = sorted_distinct(
            np.concatenate([top_k, distances[is_hit] * len(ids) + row_indices[is_hit]])
        )[:k]
        if len(top_k) == k:
            max_distance = top_k[-1] // len(ids)
    distances, row_indices = np.divmod(top_k, len(ids))
    return np.column_stack(
        [np.full(len(top_k), query["id"]), ids[row_indices], distances]
    )
