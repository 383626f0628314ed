"""Exact Jaccard similarity search for edges between components of sets, without enumerating pairs.

Two similar sets must share one of their rarest elements (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006), and both must have enough elements remaining from that position (the positional filter of
Xiao et al., 2008). These filters prune documents that share only boilerplate or a template.

Candidate sets that share a shingle form a group. Overlapping groups form a cluster, which is compared as
a single group only if that shuffles fewer shingles than comparing its groups separately. Each group is
compared in tiles of bounded size, skipping comparisons within its largest component, so a very large
component of duplicates is only compared with the sets outside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.functions.conditions import sum_where
from lessontally.llm.arrays import counts_to_offsets, sorted_distinct
from lessontally.llm.components import connected_components, with_component
from lessontally.llm.frames import join_summary, stored
from lessontally.shipping import ship_package

# Fixed comparison cost per set, added to its size and measured in shingles.
_PER_SET_OVERHEAD = 64


def find_cross_component_edges(
    sets: DataFrame, min_percent: int, shingles_per_chunk: int = 1 << 17
) -> DataFrame:
    """Return edges that connect all components whose sets have Jaccard similarity of at least ``min_percent``.

    Each row of ``sets`` has a unique ``node``, its current ``component`` and its distinct, non-empty ``shingles``.
    """
    ship_package(sets.sparkSession)
    sets = stored(sets, "unsettled")
    candidates = stored(_prefix_filter_candidates(sets, min_percent), "meetings")
    tiles = _select_cheapest_tiling(
        stored(
            _assign_tiles(_build_candidate_groups(candidates), shingles_per_chunk),
            "tiles",
        )
    ).join(sets, "node")
    other_chunk = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    return (
        tiles.select(
            "group", "chunk", "component", "shingles", other_chunk.alias("other")
        )
        .withColumns(
            {"left": F.least("chunk", "other"), "right": F.greatest("chunk", "other")}
        )
        .groupBy("group", "left", "right")
        .applyInArrow(
            lambda tile: _compare_tile(tile, min_percent), "component long, joins long"
        )
    )


def _prefix_filter_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each ``node`` with every ``shingle`` on which it may match a similar set in another component."""

    def filter_cross_component(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
        component_bounds = F.min("component").alias("lowest"), F.max("component").alias(
            "highest"
        )
        shingle_stats = postings.groupBy("shingle").agg(*component_bounds, *extra_aggs)
        return join_summary(
            postings,
            shingle_stats.filter(F.col("lowest") < F.col("highest")),
            "shingle",
        )

    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("node", "component", size, "shingles").withColumn(
        "shingle", F.explode("shingles")
    )
    # Shingles found in only one component count as the rarest, so rank the rest from the most frequent.
    rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("sets"), "shingle"))
        .cast("long")
    )
    # If this is the rarest shingle that two sets share, their overlap is at most its rank. That puts an
    # upper bound on the size of a matching set.
    max_match_size = F.floor((100 + min_percent) * rank / min_percent) - F.col("size")
    ranked = filter_cross_component(
        postings.drop("shingles"), F.count("*").alias("sets")
    ).withColumn("room", max_match_size)
    prefixes = ranked.filter(100 * F.col("room") >= min_percent * F.col("size"))
    prefixes = stored(
        prefixes.select("node", "component", "size", "shingle", "room"), "prefixes"
    )
    candidates = filter_cross_component(
        prefixes, F.min("size").alias("least_size"), F.max("room").alias("most_room")
    )
    within_size_bounds = (F.col("least_size") <= F.col("room")) & (
        F.col("size") <= F.col("most_room")
    )
    return candidates.filter(within_size_bounds).select(
        "node", "component", "size", "shingle"
    )


def _build_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Return the members of each ``group``, keyed by ``cluster`` and ``shingle`` (null for the whole cluster)."""
    component_bounds = F.min("component").alias("lowest"), F.max("component").alias(
        "highest"
    )
    shingle_stats = candidates.groupBy("shingle").agg(
        *component_bounds, F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Adjacent shingles usually have the same members, so deduplicate them by member set.
    by_members = shingle_stats.filter(F.col("lowest") < F.col("highest")).groupBy(
        "members", "lowest", "highest"
    )
    deduplicated = stored(
        join_summary(
            candidates, by_members.agg(F.min("shingle").alias("shingle")), "shingle"
        ),
        "distinct-meetings",
    )
    deduplicated = with_component(
        deduplicated,
        connected_components(deduplicated.select("component", "lowest")),
        "component",
        "cluster",
    )
    exploded = deduplicated.withColumn(
        "shingle", F.explode(F.array("shingle", F.lit(None)))
    )
    members = exploded.select(
        "node", "component", "size", F.struct("cluster", "shingle").alias("group")
    )
    return stored(members.distinct(), "group-members")


def _assign_tiles(members: DataFrame, shingles_per_chunk: int) -> DataFrame:
    """Assign each node a ``chunk`` in its group, to be compared with the chunks numbered below ``partners``.

    Chunks of the group's largest component (its core) come last and are not compared with each other.
    """
    cost = F.col("size") + _PER_SET_OVERHEAD
    layout = (
        members.groupBy("group", "component")
        .agg(F.sum(cost).alias("cost"))
        .groupBy("group")
        .agg(
            F.max(F.struct("cost", "component"))["component"].alias("core"),
            F.ceil(F.max("cost") / shingles_per_chunk).alias("core_chunks"),
            F.ceil((F.sum("cost") - F.max("cost")) / shingles_per_chunk).alias(
                "other_chunks"
            ),
            (F.sum("cost") <= shingles_per_chunk).alias("is_one_chunk"),
        )
    )
    has_core = ~F.col("is_one_chunk")
    node_hash = F.xxhash64("node")
    in_core = has_core & (F.col("component") == F.col("core"))
    chunk = F.when(
        in_core, F.col("other_chunks") + F.pmod(node_hash, "core_chunks")
    ).otherwise(F.pmod(node_hash, "other_chunks"))
    num_partner_chunks = F.col("other_chunks") + F.when(
        has_core & ~in_core, F.col("core_chunks")
    ).otherwise(0)
    return join_summary(members, layout, "group").select(
        "node",
        "group",
        chunk.alias("chunk"),
        num_partner_chunks.alias("partners"),
        (cost * num_partner_chunks).alias("moved"),
    )


def _select_cheapest_tiling(tiles: DataFrame) -> DataFrame:
    """Choose whole-cluster or per-shingle tiling for each cluster by shuffle cost. Both find all its edges."""
    tiles = tiles.withColumn("cluster", F.col("group.cluster"))
    is_whole_cluster = F.col("group.shingle").isNull()
    cluster_cost = sum_where(is_whole_cluster, F.col("moved"))
    per_shingle_cost = sum_where(~is_whole_cluster, F.col("moved"))
    strategies = tiles.groupBy("cluster").agg(
        (cluster_cost <= per_shingle_cost).alias("as_whole")
    )
    return join_summary(tiles, strategies, "cluster").filter(
        is_whole_cluster == F.col("as_whole")
    )


def _compare_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare the left and right chunks' sets and link each component to the lowest one it is connected to."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    distinct_shingles, shingle_ids = np.unique(
        sets.flatten().to_numpy(), return_inverse=True
    )
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    chunk_ids = tile["chunk"].to_numpy()
    offsets = counts_to_offsets(sizes)

    is_right = chunk_ids == tile["right"][0].as_py()
    right_sizes = sizes[is_right]
    right_component_indices = component_indices[is_right]
    right_shingle_ids = shingle_ids[np.repeat(is_right, sizes)]
    right_starts = counts_to_offsets(right_sizes)[:-1]
    roots = np.arange(len(components))
    in_left_set = np.zeros(len(distinct_shingles), np.int32)
    for left_row in np.flatnonzero(chunk_ids == tile["left"][0].as_py()):
        is_disconnected = (
            roots[right_component_indices] != roots[component_indices[left_row]]
        )
        if not is_disconnected.any():
            continue
        left_shingle_ids = shingle_ids[offsets[left_row] : offsets[left_row + 1]]
        in_left_set[left_shingle_ids] = 1
        intersection_sizes = np.add.reduceat(
            in_left_set[right_shingle_ids], right_starts, dtype=np.int32
        ).astype(np.int64)
        in_left_set[left_shingle_ids] = 0
        is_similar = (100 + min_percent) * intersection_sizes >= min_percent * (
            sizes[left_row] + right_sizes
        )
        if (is_disconnected & is_similar).any():
            roots_to_merge = sorted_distinct(
                roots[
                    np.append(
                        right_component_indices[is_similar], component_indices[left_row]
                    )
                ]
            )
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    is_merged = components[roots] != components
    return pa.table(
        {"component": components[is_merged], "joins": components[roots][is_merged]}
    )
