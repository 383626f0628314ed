"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, and
both find a node's minimum neighbour by partial aggregation, so no task holds a whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontally.llm.frames import join_summary, stored


def connected_components(
    node_pairs: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the minimum node id it can reach (the root).

    ``node_pairs`` holds undirected edges as two integer columns. Each step is materialized, so executor
    loss recomputes at most one. Graphs of up to ``edges_per_task`` edges run the same steps without shuffles.
    """
    high = F.greatest(*node_pairs.columns).alias("high")
    low = F.least(*node_pairs.columns).alias("low")
    edges = stored(
        node_pairs.select(high, low).filter(F.col("high") > F.col("low")).distinct(),
        "edges",
    )
    is_small = edges.count() <= edges_per_task

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if is_small else df

    while not _is_star_forest(coalesce_if_small(edges)):
        for step in (_large_star, _small_star):
            edges = stored(step(coalesce_if_small(edges)).distinct(), "edges")
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``. An isolated node is its own component."""
    labelled = join_summary(df, components.toDF(node_col, output_col), node_col, "left")
    return labelled.withColumn(output_col, F.coalesce(output_col, node_col))


def _get_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    joined = join_summary(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_summary(edges, _get_min_neighbours(edges, "high"), "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
