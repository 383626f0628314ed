"""Near-duplicate detection using MinHash LSH banding, verified against full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share a bucket.
3. Each bucket member is compared only with the bucket's leader: first by signature, then by exact Jaccard
   similarity. The leader is the member with the largest total size of shared buckets across all bands,
   which is typically the original of many copies.
4. If a bucket's remaining members still span several components, ``set_links`` finds any missing edges
   between them. Buckets are never capped or expanded into all pairs.

The false negative rate is about 5 in a million for a pair at similarity 0.8, and far lower for closer pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.llm.arrays import to_list_array, mix, reduce_lists, sorted_distinct
from lessontally.llm.bit_filter import BitFilter
from lessontally.llm.components import connected_components, with_component
from lessontally.llm.frames import (
    ROW_KEY_TYPE,
    join_summary,
    row_key,
    stored,
    select_texts,
    unique_column_name,
    workspace,
)
from lessontally.llm.set_links import find_cross_component_edges
from lessontally.llm.words import grams, tokenise_on_whitespace, iter_text_chunks
from lessontally.shipping import ship_package

BANDS = 32
HASHES_PER_BAND = 5

_HASHES = BANDS * HASHES_PER_BAND
# Multiply-add-shift hashing of 32-bit keys is strongly universal (Dietzfelbinger, 1996).
_MULTIPLIERS, _INCREMENTS = mix(
    mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64))
).reshape(2, -1)
# The signature prefilter rejects a pair only if it falls more than this many standard errors below the threshold.
_SIGNATURE_MARGIN = 5


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, with A to Z
    lowercased, or its entire word sequence if that is shorter. Documents are linked if their Jaccard
    similarity is at least ``min_percent`` percent; the banding is tuned for 80 and above. ``component_id``
    is the lowest id in the connected component, and ``kept`` marks the document with that id.

    Text that is null or has no words has an empty set and is never linked. Rows that share an id are
    separate documents, and duplicate rows get identical results. ``component_id`` is null only if all ids
    in the component are null. Long texts are not truncated, other columns are ignored, and empty input
    produces no rows.
    """
    return _cluster_near_duplicates(docs, shingle_words, min_percent).drop("row")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` cluster, preserving all columns."""
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "copy")
    clusters = _cluster_near_duplicates(docs, shingle_words, min_percent)
    representative_keys = clusters.filter(F.col("row").isNotNull()).select(
        F.col("row").alias(key_col)
    )
    window = Window.partitionBy(key_col).orderBy(F.lit(0))
    representatives = docs.withColumn(key_col, row_key()).join(
        representative_keys, key_col, "left_semi"
    )
    return (
        representatives.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, along with the count per text."""
    hashes, counts = grams(
        tokenise_on_whitespace(texts), range(shingle_words), keep_short=True
    )
    shingle_sets = [
        sorted_distinct(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each shingle set. Empty sets get all zeros."""
    keys = shingles >> 32
    hashed = np.empty_like(shingles)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    min_hashes = np.empty((_HASHES, len(offsets)), np.uint64)
    for multiplier, increment, min_hash_row in zip(
        _MULTIPLIERS, _INCREMENTS, min_hashes
    ):
        np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
        np.minimum.reduceat(hashed, offsets, out=min_hash_row)
    signatures = np.zeros((len(sizes), _HASHES), np.uint32)
    signatures[sizes > 0] = min_hashes.T >> 32
    return signatures


def compute_band_keys(signatures: np.ndarray) -> np.ndarray:
    """Hash each band of each signature, together with its band number, to a 64-bit bucket key."""
    keys = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(signatures), 1))
    for offset in range(HASHES_PER_BAND):
        keys = mix(keys + signatures[:, offset::HASHES_PER_BAND])
    return keys.view(np.int64)


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the ``near_duplicate_groups`` columns plus ``row``: the row key for cluster representatives, else null."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent above 0 and at most 100"
        )
    ship_package(docs.sparkSession)
    texts = select_texts(docs, row_key().alias("row")).drop("doc_id")
    with workspace(docs.sparkSession, "near-duplicates") as persist_result:
        sketches = stored(_compute_sketches(texts, shingle_words), "sketches")
        nodes = stored(_deduplicate_sketches(sketches), "classes")
        members = stored(_shared_bucket_members(nodes), "bucket-members")
        colliding_nodes = nodes.join(
            members.groupBy("node").agg(F.sum("size").alias("company")), "node"
        )
        colliding_nodes = stored(
            colliding_nodes.select("node", "row", "signature", "company"), "sharing"
        )
        followers = stored(
            _assign_bucket_leaders(members, colliding_nodes), "followers"
        )
        candidates = stored(
            _with_shingle_sets(colliding_nodes, texts, shingle_words), "candidates"
        )

        initial_components = connected_components(
            _verify_leader_pairs(followers, candidates, min_percent)
        )
        unresolved = candidates.join(
            _find_multi_component_bucket_nodes(followers, initial_components), "node"
        )
        cross_edges = find_cross_component_edges(
            unresolved.select("node", "component", "shingles"), min_percent
        )

        labelled = with_component(
            nodes.select("digest", "row", "node"), initial_components, "node", "star"
        )
        labelled = stored(
            with_component(
                labelled, connected_components(cross_edges), "star", "component"
            ),
            "labels",
        )
        representatives = labelled.groupBy("component").agg(
            _min_row_key().alias("first")
        )
        representative_by_digest = join_summary(
            labelled, representatives, "component"
        ).select("digest", "first")
        representative = F.coalesce("first", "row")
        return persist_result(
            join_summary(sketches, representative_by_digest, "digest", "left").select(
                F.col("row.doc_id"),
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                F.col("row.doc_id").eqNullSafe(representative["doc_id"]).alias("kept"),
                F.when(F.col("row") == representative, F.col("row")).alias("row"),
            )
        )


def _min_row_key() -> Column:
    return F.min(F.struct(F.col("row.doc_id").isNull(), "row"))["row"]


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, 128-bit set digest, LSH ``buckets`` and one-byte-per-hash ``signature``."""

    def to_lists(matrix: np.ndarray) -> pa.ListArray:
        return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 18):
            shingles, sizes = compute_shingle_sets(chunk["text"], shingle_words)
            digest_halves = [
                reduce_lists(hashes, sizes).view(np.int64)
                for hashes in (shingles, mix(shingles))
            ]
            signatures = compute_signatures(shingles, sizes)
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "n_shingles": sizes,
                    "digest": pa.StructArray.from_arrays(
                        digest_halves, ["left", "right"]
                    ),
                    "buckets": to_lists(compute_band_keys(signatures)),
                    "signature": to_lists(signatures.astype(np.int8)),
                }
            )

    digest_type = "struct<left long, right long>"
    array_fields = "buckets array<long>, signature array<byte>"
    return texts.mapInArrow(
        sketch_partition,
        f"row {ROW_KEY_TYPE}, n_shingles long, digest {digest_type}, {array_fields}",
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep one row per distinct, non-empty shingle set and assign it a ``node`` id."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            _min_row_key().alias("row"),
            *(F.first(name).alias(name) for name in ("buckets", "signature")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket ``size`` for buckets with more than one member."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return join_summary(members, bucket_sizes.filter(F.col("size") > 1), "bucket")


def _assign_bucket_leaders(members: DataFrame, colliding_nodes: DataFrame) -> DataFrame:
    """Pick a leader per bucket and return ``bucket``, ``node`` and ``leader`` for every other member."""
    leader = F.max(F.struct("company", "node"))["node"].alias("leader")
    leaders = members.join(colliding_nodes, "node").groupBy("bucket").agg(leader)
    return join_summary(members.drop("size"), leaders, "bucket").filter(
        F.col("node") != F.col("leader")
    )


def _with_shingle_sets(
    colliding_nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``node``, ``signature`` and the full ``shingles`` set for nodes that share a bucket."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = compute_shingle_sets(chunk["text"], shingle_words)
            yield chunk.drop_columns("text").append_column(
                "shingles", to_list_array(shingles.view(np.int64), sizes)
            )

    prefiltered = texts.filter(
        BitFilter(colliding_nodes, F.xxhash64("row")).condition(F.xxhash64("row"))
    )
    candidate_texts = colliding_nodes.join(prefiltered, "row").dropDuplicates(["row"])
    schema = "node long, signature array<byte>, shingles array<long>"
    return candidate_texts.select("node", "signature", "text").mapInArrow(
        shingle_partition, schema
    )


def _verify_leader_pairs(
    followers: DataFrame, candidates: DataFrame, min_percent: int
) -> DataFrame:
    """Return the leader-follower pairs that pass the signature prefilter and the exact Jaccard check."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = candidates.select("node", column)
        # Join on the leader last so that Spark splits a skewed leader key by the byte size of its followers' sets.
        return pairs.join(values.toDF("node", "ours"), "node").join(
            values.toDF("leader", "theirs"), "leader"
        )

    threshold = min_percent / 100
    min_matches = _HASHES * threshold - _SIGNATURE_MARGIN * math.sqrt(
        _HASHES * threshold * (1 - threshold)
    )
    num_matches = F.size(
        F.array_remove(
            F.zip_with("ours", "theirs", lambda left, right: left == right), False
        )
    )
    prefiltered = join_pair_values(
        followers.select("leader", "node").distinct(), "signature"
    ).filter(num_matches >= min_matches)

    overlap = F.size(F.array_intersect("ours", "theirs")).cast("long")
    is_similar = (100 + min_percent) * overlap >= min_percent * (
        F.size("ours").cast("long") + F.size("theirs")
    )
    return (
        join_pair_values(prefiltered.select("leader", "node"), "shingles")
        .filter(is_similar)
        .select("leader", "node")
    )


def _find_multi_component_bucket_nodes(
    followers: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``node`` and ``component`` for followers that share a bucket with a follower in another component."""
    labelled = with_component(
        followers.select("bucket", "node"), components, "node", "component"
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_divided")
    )
    return (
        join_summary(labelled, bucket_flags.filter("is_divided"), "bucket")
        .select("node", "component")
        .distinct()
    )
