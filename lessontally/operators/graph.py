"""Graph algorithms on edge tables.

Every iteration is materialized. Losing an executor then costs at most one iteration, and each join reads
plain tables on both sides, which Spark needs in order to split the skewed partition of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lessontally.operators.skew import with_group_min
from lessontally.scratch import materialize
from lessontally.session import overridden

# Number of Arrow batches of edges a task contracts at a time, which bounds its memory use.
_BATCHES_PER_COLLAPSE = 200

# Shuffle files are no longer needed once an iteration is materialized.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_shared_key_edges(df: DataFrame, keys: Sequence[str], node: str) -> DataFrame:
    """Build ``(high, low)`` edges connecting all nodes with equal, non-null ``keys``.

    Each node links to the minimum node in its group, so n nodes need n - 1 edges rather than all pairs.
    """
    groups = df.groupBy(*keys).agg(
        F.min(node).alias("low"), F.max(node).alias("highest")
    )
    shared_keys = materialize(
        groups.filter(F.col("low") < F.col("highest")).drop("highest"), "shared-keys"
    )
    edges = df.join(shared_keys, list(keys)).select(F.col(node).alias("high"), "low")
    return edges.filter(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(high, low)`` edges with its ``component``, the minimum reachable node.

    Each task first contracts its own range of edges. Components that span partitions are merged by the
    alternating star operations of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the edge count never grows, and a chain converges in a logarithmic number of iterations.
    """
    edges = materialize(_contract_edge_ranges(edges), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(edges.select("low").distinct().select("low", "low"))


def normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Return each edge's ``source``, ``target`` and ``share`` of its source's total outgoing ``weight``."""
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")), "outflow"
    )
    share = F.col("weight") / F.col("outflow")
    return edges.join(out_weights.hint("shuffle_hash"), "source").select(
        "source", "target", share.alias("share")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a weighted PageRank ``score`` for each ``node`` in ``nodes``, given ``(source, target, weight)`` edges.

    Scores start uniform and sum to 1. Rank that does not follow an edge, because of damping or
    dangling nodes, is redistributed uniformly across all nodes.

    Joins are forced to shuffle. The materialized scores look small enough to broadcast, which would
    collect them all on the driver in every iteration.
    """
    normalized_edges = materialize(normalize_edge_weights(edges), "shares")

    # A node's score is a scalar base score plus the contributions from its incoming edges.
    node_count = max(nodes.count(), 1)
    base_score = 1 / node_count
    contribs = nodes.select("node", F.lit(0.0).alias("received"))
    for _ in range(iterations):
        edge_contrib = (
            damping * F.col("share") * (F.zeroifnull("received") + base_score)
        )
        next_contribs = (
            normalized_edges.join(
                contribs.hint("shuffle_hash"), F.col("source") == F.col("node"), "left"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(edge_contrib).alias("received"))
        )
        observation = Observation()
        with overridden(nodes.sparkSession, _DROP_SHUFFLE_FILES):
            contribs = materialize(
                next_contribs.observe(observation, F.sum("received").alias("received")),
                "scores",
            )
        base_score = (1 - (observation.get["received"] or 0)) / node_count

    score = F.zeroifnull("received") + base_score
    return nodes.join(contribs.hint("shuffle_hash"), "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _contract_edge_ranges(edges: DataFrame) -> DataFrame:
    """Contract the edges of each range partition into stars using union-find, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_COLLAPSE)):
            endpoint_ids = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, edge_index = np.unique(endpoint_ids, return_inverse=True)
            edge_index = edge_index.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[edge_index[0]] != roots[edge_index[1]]).any():
                np.minimum.at(
                    roots, roots[edge_index].max(axis=0), roots[edge_index].min(axis=0)
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch(
                {"high": nodes[is_leaf], "low": nodes[roots][is_leaf]}
            )

    # Sort for determinism: a retried task sees the same chunks and emits the same edges.
    sorted_edges = (
        edges.select("high", "low")
        .repartitionByRange("low", "high")
        .sortWithinPartitions("low", "high")
    )
    return sorted_edges.mapInArrow(contract_partition, sorted_edges.schema).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = F.array(F.array("high", "low"), F.array("low", "high"))
    pair = F.col("pair")
    return edges.select(F.explode(pairs).alias("pair")).select(
        pair[0].alias("node"), pair[1].alias("neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    return (
        with_group_min(_symmetrize_edges(edges), ["node"], "neighbour", "lowest")
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("high"), F.least("node", "lowest").alias("low")
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    relinked_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_min(edges, ["high"], "low", "lowest")
        .select(relinked_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
