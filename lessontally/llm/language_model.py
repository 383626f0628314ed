"""An n-gram language model, trained on a full corpus and stored as a sliced Elias-Fano trie.

A sliding window of ``order`` tokens starts at every position of a text. Windows are range-partitioned,
so each slice is a contiguous part of one trie and a frequent context can span many slices. For scoring,
each block of documents looks up its distinct windows in the slices, which return the quantised values
along each window's trie path. The model is never broadcast or collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.llm import ngram_trie, packets
from lessontally.llm.arrays import (
    mmap_arrays,
    mix,
    list_element_positions,
    reduce_lists,
    save_arrays,
    decode_byte_stream_split,
)
from lessontally.llm.frames import join_summary, stored, workspace
from lessontally.llm.ngram_trie import PROBABILITY_OF_CODE, Level
from lessontally.llm.packets import MAX_SHARDS, PACKET_SCHEMA
from lessontally.llm.vocabulary import (
    END,
    UNKNOWN,
    Vocabulary,
    build_vocabulary,
    encode_tokens,
    tokenise,
)
from lessontally.operators.skew import with_global_row_number
from lessontally.scratch import new_scratch_path, scratch_scope
from lessontally.storage import StoragePath

_SAMPLES_PER_SLICE = 32
_OUTER_NODE = pa.struct(
    {
        "node": pa.int64(),
        "gram": pa.list_(pa.int64()),
        "count": pa.int64(),
        "inner_successors": pa.int64(),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """A trained model whose vocabulary shards and trie slices are stored in ``vocabulary.folder``."""

    vocabulary: Vocabulary
    order: int
    discount: float
    slice_starts: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model that ``train_and_score`` saved to ``folder``."""
        fields = json.loads((StoragePath(spark, folder) / "model.json").read_text())
        vocabulary_fields = fields["vocabulary"] | {
            "folder": StoragePath(spark, folder).qualified()
        }
        return cls(**fields | {"vocabulary": Vocabulary(**vocabulary_fields)})

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as ``train_and_score``."""
        with workspace(docs.sparkSession, "text-scores") as persist_result:
            with workspace(docs.sparkSession, "token-blocks") as persist_blocks:
                blocks = persist_blocks(
                    encode_tokens(tokenise(docs, F.lit(False)), self.vocabulary)
                )
            return persist_result(_score_blocks(self, blocks))

    @property
    def slices(self) -> int:
        """The number of trie slices."""
        return len(self.slice_starts) + 1

    def slice_file(self, index: int) -> str:
        """Return the file path of a trie slice."""
        return f"{self.vocabulary.folder}/trie-{index}.arrow"


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    *,
    order: int = 3,
    discount: float = 1.0,
    folder: str | None = None,
    keys_per_slice: int = 1 << 19,
) -> tuple[NgramModel, DataFrame]:
    """Train on the documents matching ``train_filter``, then score every document.

    Text is split on ASCII whitespace with A to Z lowercased, and one end token is appended.
    Smoothing is interpolated absolute discounting, backing off to a uniform distribution over the known
    tokens plus one unknown token. A ``discount`` of 1 fully discounts n-grams seen once, so a training
    document's own rare phrases do not inflate its score. With a smaller discount, the trie stores every n-gram.

    Returns the model, saved in ``folder``, and one row per input row with ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigram log10 probability with
    add-0.1 smoothing) and ``score`` (log10 probability under the model). ``keys_per_slice`` controls
    task size and does not affect the scores.

    Null or empty text produces only the end token. A null ``train_filter`` is treated as false. Rows with
    duplicate or null ids are trained on and scored normally. With no training data, every score is 0.
    Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    spark = docs.sparkSession
    model_path = StoragePath(spark, folder or new_scratch_path(spark, "language-model"))
    with workspace(spark, "text-scores") as persist_result:
        with workspace(spark, "token-blocks") as persist_blocks:
            tokenised = tokenise(docs, train_filter)
            vocabulary = build_vocabulary(
                tokenised, model_path.qualified(), keys_per_slice
            )
            blocks = persist_blocks(encode_tokens(tokenised, vocabulary))
        slice_size = max(
            keys_per_slice,
            math.ceil((vocabulary.tokens + vocabulary.texts) / MAX_SHARDS),
        )
        model = NgramModel(vocabulary, order, discount, slice_starts=[])
        model = replace(
            model, slice_starts=_estimate_slice_boundaries(model, blocks, slice_size)
        )
        with scratch_scope(spark):
            counts_folder = StoragePath(
                spark, new_scratch_path(spark, "gram-levels")
            ).qualified()
            _write_slices(
                model,
                stored(_count_slices(model, blocks, counts_folder), "gram-counts"),
                counts_folder,
            )
        (model_path / "model.json").write_text(json.dumps(asdict(model)))
        return model, persist_result(_score_blocks(model, blocks))


class _Block:
    """A decoded row of ``encode_tokens``. ``columns`` holds the window starting at each token, as indices into ``ids``.

    N-grams do not extend past the end of a text or an unknown word, so the rest of the window is padded with ``END``.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, model: NgramModel) -> None:
        id_type = model.vocabulary.id_type
        self.ids = np.cumsum(
            np.frombuffer(row["id_gaps"][0].as_buffer(), id_type), dtype=id_type
        )
        self.sizes = row["n_words"][0].values.to_numpy() + 2
        self.is_learned = np.repeat(
            row["learned"][0].values.to_numpy(zero_copy_only=False), self.sizes
        )
        self.columns = [decode_byte_stream_split(row["tokens"][0].as_buffer())]
        for offset in range(1, model.order):
            can_extend = (self.columns[-1] != END) & (self.columns[-1] != UNKNOWN)
            self.columns.append(
                np.where(can_extend, np.roll(self.columns[0], -offset), END)
            )

    def windows(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids of the windows at the given positions."""
        return np.column_stack(
            [self.ids.take(column[positions]) for column in self.columns]
        )


def _map_blocks(
    model: NgramModel,
    blocks: DataFrame,
    func: Callable[[int, _Block], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func(block_id, block)`` to each block and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block_id in enumerate(batch["block"].to_pylist()):
                yield func(block_id, _Block(batch.slice(index, 1), model))

    return blocks.select("block", "learned", "n_words", "tokens", "id_gaps").mapInArrow(
        map_partition, schema
    )


def _estimate_slice_boundaries(
    model: NgramModel, blocks: DataFrame, slice_size: int
) -> list[list[int]]:
    """Sample the windows the blocks will emit to estimate range boundaries about ``slice_size`` windows apart."""

    def sample_windows(block_id: int, block: _Block) -> pa.RecordBatch:
        # A block emits each distinct window once, so all its occurrences in the block share one sampling decision.
        coeffs = np.random.default_rng(block_id).integers(
            1 << 64, size=model.order + 1, dtype=np.uint64
        )
        hashes = mix(
            sum(
                (
                    column.view(np.uint32) * coeff
                    for column, coeff in zip(block.columns, coeffs)
                ),
                coeffs[-1],
            )
        )
        positions = np.flatnonzero(
            block.is_learned & (hashes < (_SAMPLES_PER_SLICE << 64) // slice_size)
        )
        windows = np.unique(block.windows(positions), axis=0)
        return pa.record_batch(
            {"window": pa.array(windows.tolist(), pa.list_(pa.int64()))}
        )

    with scratch_scope(blocks.sparkSession):
        samples = stored(
            _map_blocks(model, blocks, sample_windows, "window array<long>"),
            "window-sample",
        )
        boundaries = with_global_row_number(samples, [F.col("window")], "place").filter(
            F.col("place") % _SAMPLES_PER_SLICE == 0
        )
        return sorted(
            row.window for row in boundaries.select("window").distinct().collect()
        )


def _build_window_packets(
    model: NgramModel, blocks: DataFrame, counted: bool
) -> DataFrame:
    """Partition each block's distinct windows by slice. If ``counted``, emit only training windows, with counts."""

    def to_sort_keys(windows: np.ndarray | list[list[int]]) -> np.ndarray:
        return (
            np.ascontiguousarray(windows, ">u8")
            .reshape(-1, model.order)
            .view(f"S{8 * model.order}")
            .ravel()
        )

    boundary_keys = to_sort_keys(model.slice_starts)

    def partition_windows(block_id: int, block: _Block) -> pa.RecordBatch:
        if counted:
            block.columns = [column[block.is_learned] for column in block.columns]
        sort_order, is_run_start = packets.sort_rows(block.columns)
        run_starts = np.flatnonzero(is_run_start)
        rows = block.windows(sort_order[run_starts])
        split_points = np.searchsorted(to_sort_keys(rows), boundary_keys)
        if counted:
            rows = np.column_stack(
                [
                    *rows.T,
                    np.diff(run_starts, append=len(is_run_start)).astype(rows.dtype),
                ]
            )
        return packets.partition_into_packets(block_id, rows, split_points)

    return _map_blocks(model, blocks, partition_windows, PACKET_SCHEMA)


def _save_level(folder: str, shard: int, depth: int, level: Level) -> None:
    downcast = {
        name: arr.astype(np.min_scalar_type(arr.max(initial=0)))
        for name, arr in level._asdict().items()
    }
    save_arrays(f"{folder}/{shard}-{depth}.arrow", downcast, compression="zstd")


def _load_level(folder: str, shard: int, depth: int) -> Level:
    downcast = mmap_arrays(f"{folder}/{shard}-{depth}.arrow")
    return Level(**{name: arr.astype(np.int64) for name, arr in downcast.items()})


def _count_slices(model: NgramModel, blocks: DataFrame, folder: str) -> DataFrame:
    """Count each slice's n-grams and write its trie levels to ``folder``.

    Returns one row per slice, where ``outer`` lists the boundary nodes that may span other slices.
    The levels go to files because they take tens of megabytes. Stored in a row, they would be copied by
    every reader, shuffle and Arrow batch.
    """

    def build_levels(
        shard: int, windows: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        # An unseen window at the end of this range may share a prefix with the next slice's first window.
        if next_start := model.slice_starts[shard : shard + 1]:
            windows = np.concatenate([windows, next_start])
            counts = np.append(counts, 0)
        boundary_nodes = []
        for depth, (level, nodes) in enumerate(
            ngram_trie.count_levels(windows, counts, model.discount)
        ):
            _save_level(folder, shard, depth, level)
            boundary_nodes += nodes
        return pa.record_batch(
            {
                "shard": [shard],
                "outer": pa.array([boundary_nodes], pa.list_(_OUTER_NODE)),
            }
        )

    node_type = "struct<node long, gram array<long>, count long, inner_successors long>"
    schema = f"shard long, outer array<{node_type}>"
    count_packets = _build_window_packets(model, blocks, counted=True)
    return packets.count_by_shard(
        count_packets,
        model.slices,
        model.vocabulary.id_type,
        model.order,
        build_levels,
        schema,
    )


def _write_slices(model: NgramModel, slices: DataFrame, folder: str) -> None:
    """Aggregate boundary node counts across slices, then smooth, encode and write each slice counted in ``folder``."""
    boundary_nodes = slices.select("shard", F.inline("outer"))
    partial_counts = boundary_nodes.select(
        "gram", "count", F.col("inner_successors").alias("successors")
    )
    context = F.slice("gram", 1, F.size("gram") - 1)
    totals = (
        partial_counts.union(
            boundary_nodes.select("gram").distinct().select(context, F.lit(0), F.lit(1))
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"), F.sum("successors").alias("successors"))
    )
    node_total = F.struct(
        (F.size("gram") - 1).alias("depth"), "node", "count", "successors"
    )
    by_slice = join_summary(
        boundary_nodes.select("shard", "node", "gram"), totals, "gram"
    ).groupBy("shard")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = [
                    _load_level(folder, row["shard"], depth)
                    for depth in range(model.order)
                ]
                for node in row["totals"] or []:
                    levels[node["depth"]].count[node["node"]] = node["count"]
                    levels[node["depth"]].successors[node["node"]] = node["successors"]
                arrays = ngram_trie.encode(
                    levels, model.vocabulary.tokens, model.discount
                )
                save_arrays(model.slice_file(row["shard"]), arrays)
            yield batch.select(["shard"])

    slice_totals = slices.drop("outer").join(
        by_slice.agg(F.collect_list(node_total).alias("totals")), "shard", "left"
    )
    partitioned = slice_totals.repartitionById(model.slices, F.col("shard").cast("int"))
    stored(partitioned.mapInArrow(write_partition, "shard long"), "written-slices")


def _score_blocks(model: NgramModel, blocks: DataFrame) -> DataFrame:
    order = model.order
    num_tokens = model.vocabulary.tokens
    vocab_size = model.vocabulary.distinct_tokens
    uniform_term = (
        model.discount * vocab_size / num_tokens / (vocab_size + 1)
        if num_tokens
        else 1.0
    )

    def open_slice(index: int):
        return partial(ngram_trie.look_up, mmap_arrays(model.slice_file(index)))

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(row, model)
        sort_order, is_run_start = packets.sort_rows(block.columns)
        response_indices = np.empty_like(sort_order)
        response_indices[sort_order] = np.cumsum(is_run_start) - 1
        codes = packets.decode_payloads(
            responses.sort_by("shard"), np.uint8, 2 * order - 1
        )
        path_values = (
            PROBABILITY_OF_CODE.take(column[response_indices]) for column in codes.T
        )

        # The n-gram ending at a token and its context are both on the trie path of an earlier window.
        probs = next(path_values) + uniform_term
        history_lengths = list_element_positions(block.sizes)
        for context_len, (backoff, ngram_probs) in enumerate(
            zip(path_values, path_values), start=1
        ):
            interpolated = (
                ngram_probs[:-context_len]
                + backoff[:-context_len] * probs[context_len:]
            )
            np.copyto(
                probs[context_len:],
                interpolated,
                where=history_lengths[context_len:] >= context_len,
            )
        probs[history_lengths == 0] = 1
        scores = reduce_lists(np.log10(np.minimum(probs, 1)), block.sizes)
        doc_columns = {
            name: row[name][0].values
            for name in ("doc_id", "learned", "n_known", "base_score")
        }
        return pa.table(doc_columns | {"n_tokens": block.sizes - 1, "score": scores})

    requests = _build_window_packets(model, blocks, counted=False)
    responses = packets.query_shards(
        requests, model.slices, model.vocabulary.id_type, order, open_slice
    )
    responses = stored(responses, "gram-codes")
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
