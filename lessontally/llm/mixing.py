"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions.

Each source's documents map to consecutive intervals whose length is the expected number of copies. The
intervals are shifted by one random offset, and a document is sampled once per integer in its interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.llm.frames import (
    join_summary,
    stored,
    unique_column_name,
    sanitized_text,
    workspace,
)
from lessontally.llm.words import WORD_PATTERN

_RANDOM_BITS = 40


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in pattern])[position % len(pattern)]


def with_source_targets(
    sources: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` size to a DataFrame of ``source`` and ``source_size``.

    A budget of ``total_share`` times the total size is allocated by ``weight``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Null or negative weights count as 0.
    """
    cap = F.col("source_size") * float(max_epochs)
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    global_window = Window.partitionBy()
    # Water-filling: sources reach their caps in this order. Assuming the wrong number of capped
    # sources underestimates the level, so the maximum candidate level is the correct one.
    cap_order = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    capped_size = F.zeroifnull(
        F.sum(cap).over(cap_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(cap_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(total_share) - capped_size
    )
    levels = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, remaining_budget / uncapped_weight)
    )
    target = F.least(
        cap, F.col("weight") * F.zeroifnull(F.max("level").over(global_window))
    )
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    ``weight`` is an expression over ``source``; see ``with_source_targets``. A document's expected number of
    copies is target / source size, and the actual number is that value rounded up or down. Because documents
    are sorted by size, a source's sampled word count differs from its target by less than its longest document.

    The result depends only on the rows and ``seed``. A null source is treated as a separate source, null text
    has size 0, and duplicate rows are separate documents. A source with no words gets no copies.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = stored(
        docs.select(
            "doc_id",
            "source",
            _size().alias("size"),
            _document_sampling_hash(seed).alias("lot"),
        ),
        "sizes",
    )
    planned, plan_col = _with_plan(
        doc_sizes, F.col("size"), F.col("lot"), weight, total_share, max_epochs, seed
    )
    return planned.select("doc_id", f"{plan_col}.*")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, keeping all columns and adding a 1-based ``copy`` number.

    If a ``copy`` column already exists, underscores are added to the new column's name.
    """
    planned, plan_col = _with_plan(
        docs,
        _size(),
        _document_sampling_hash(seed),
        weight,
        total_share,
        max_epochs,
        seed,
    )
    copies = F.col(f"{plan_col}.copies")
    copy_number = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    return planned.withColumn(unique_column_name(docs, "copy"), copy_number).drop(
        plan_col
    )


def _with_plan(
    docs: DataFrame,
    size: Column,
    doc_hash: Column,
    weight: Column,
    total_share: float,
    max_epochs: float,
    seed: int,
) -> tuple[DataFrame, str]:
    """Add the sampling plan to ``docs`` as a struct column, and return the DataFrame and the column name."""
    cell_col, hash_col, stats_col, plan_col = (
        unique_column_name(docs, name) for name in ("cell", "draw", "facts", "plan")
    )
    # Equal-sized documents are ordered by hash and bucketed by its leading bits, so each cell fits in a task.
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.shiftright(F.col(hash_col) * num_buckets, _RANDOM_BITS)
    # Cast the key to its stored type to avoid another shuffle between the join and the window.
    cell_key = F.struct("source", size, bucket).cast(
        "struct<source string, size long, piece long>"
    )
    bucketed = docs.withColumn(hash_col, doc_hash).withColumn(cell_col, cell_key)

    with workspace(docs.sparkSession, "mix-cells") as materialise:
        counts = stored(
            bucketed.groupBy(F.col(cell_col).alias("cell")).count(), "cell-counts"
        )
        sources = counts.groupBy("cell.source").agg(
            F.sum(F.col("cell.size") * F.col("count")).alias("source_size")
        )
        targets = with_source_targets(sources, weight, total_share, max_epochs)
        cells = join_summary(_with_cell_offsets(counts), targets, "source")
        cells = materialise(
            cells.select(
                F.col("cell").alias(cell_col),
                F.struct("ahead", "source_size", "target").alias(stats_col),
            )
        )

    cell_offset, source_size, target = (
        F.col(stats_col)[name] for name in ("ahead", "source_size", "target")
    )
    expected = F.zeroifnull(F.try_divide(target, source_size))
    offset = _sampling_hash(seed, F.col(cell_col)["source"]) / (1 << _RANDOM_BITS)
    rank = cell_offset + F.row_number().over(
        Window.partitionBy(cell_col).orderBy(hash_col, "doc_id")
    )
    # Split off the integer part first, so that rounding error can never add a copy beyond the cap.
    fraction = expected - F.floor(expected)
    copies = (
        F.floor(expected)
        + F.floor(offset + fraction * rank)
        - F.floor(offset + fraction * (rank - 1))
    )
    plan = F.struct(
        f"{cell_col}.size",
        f"{stats_col}.source_size",
        f"{stats_col}.target",
        copies.alias("copies"),
    )
    return (
        bucketed.join(cells, cell_col)
        .withColumn(plan_col, plan)
        .drop(cell_col, hash_col, stats_col),
        plan_col,
    )


def _size() -> Column:
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")


def _document_sampling_hash(seed: int) -> Column:
    return _sampling_hash(seed, F.col("doc_id"), sanitized_text())


def _sampling_hash(seed: int, *values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 64 - _RANDOM_BITS)


def _with_cell_offsets(counts: DataFrame) -> DataFrame:
    """Compute each cell's offset ``ahead``: the number of documents that precede it within its source.

    The prefix sum has two levels: over a source's distinct sizes, and over the cells of one size.
    """

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("count")

    cells = counts.withColumn("stratum", F.struct("cell.source", "cell.size"))
    strata = cells.groupBy("stratum").agg(F.sum("count").alias("count"))
    size_window = Window.partitionBy("stratum.source").orderBy("stratum.size")
    stratum_offsets = strata.select(
        "stratum", exclusive_prefix_sum(size_window).alias("smaller")
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("stratum").orderBy("cell.piece")
    )
    return cells.join(stratum_offsets, "stratum").select(
        "cell", "cell.source", (F.col("smaller") + local_offset).alias("ahead")
    )
