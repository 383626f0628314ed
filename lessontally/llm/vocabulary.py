"""Count the words in a corpus and encode it as blocks of dense word ids.

The vocabulary is sharded by word hash and never collected on one node. Words are identified by a 63-bit
hash, so a corpus with a hundred million distinct words has about a 1 in 1,800 chance of a collision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.llm import elias_fano, packets
from lessontally.llm.arrays import (
    to_list_array,
    mmap_arrays,
    reduce_lists,
    save_arrays,
    encode_byte_stream_split,
    decode_byte_stream_split,
)
from lessontally.llm.frames import stored, select_texts
from lessontally.llm.packets import MAX_SHARDS, PACKET_SCHEMA
from lessontally.llm.words import tokenise_on_whitespace, iter_text_chunks
from lessontally.shipping import ship_package

# Reserved ids for special tokens. Word ids start at FIRST_WORD.
END, START, UNKNOWN, FIRST_WORD = range(4)

# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1

_BLOCK_BYTES = 5 << 20
_DOCUMENT_COLUMNS = "doc_id array<long>, learned array<boolean>, n_words array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """Shard location and training corpus totals. Token counts include each text's ``END`` token."""

    folder: str
    shards: int
    texts: int
    tokens: int
    distinct_tokens: int
    highest_id: int

    @property
    def id_type(self) -> type[np.signedinteger]:
        """An integer dtype wide enough for every word id."""
        return np.int32 if self.highest_id < 1 << 31 else np.int64


def tokenise(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenise whole documents into materialised blocks, whose ``words`` index their distinct word ``hashes``."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_chunks(batches, _BLOCK_BYTES):
            word_batches = [
                tokenise_on_whitespace(chunk["text"])
                for chunk in iter_text_chunks([block])
            ]
            lengths = np.concatenate([batch.counts for batch in word_batches])
            hashes, word_indices = np.unique(
                np.concatenate([batch.hashes for batch in word_batches]) >> 1,
                return_inverse=True,
            )
            training_mask = block["learned"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                word_indices[np.repeat(training_mask, lengths)], minlength=len(hashes)
            )
            doc_columns = {
                "doc_id": block["doc_id"],
                "learned": training_mask,
                "n_words": lengths,
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, [len(values)])
                    for name, values in doc_columns.items()
                }
                | {
                    "words": [encode_byte_stream_split(word_indices)],
                    "hashes": [hashes.tobytes()],
                    "counts": [encode_byte_stream_split(counts)],
                }
                | {
                    "learned_texts": [training_mask.sum()],
                    "distinct_words": [len(hashes)],
                }
            )

    ship_package(docs.sparkSession)
    texts = select_texts(docs, F.coalesce(is_training, F.lit(False)).alias("learned"))
    schema = "words binary, hashes binary, counts binary, learned_texts long, distinct_words long"
    blocks = texts.mapInArrow(to_blocks, f"{_DOCUMENT_COLUMNS}, {schema}")
    return stored(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )


def build_vocabulary(
    blocks: DataFrame, output_dir: str, keys_per_shard: int
) -> Vocabulary:
    """Write sharded word counts for the training documents to ``output_dir``. Frequent words get small ids."""
    num_texts, num_entries = blocks.agg(
        F.zeroifnull(F.sum("learned_texts")), F.sum("distinct_words")
    ).first()
    num_shards = min(math.ceil((num_entries or 1) / keys_per_shard), MAX_SHARDS)

    def write_shard(
        shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        ranks = np.empty(len(counts), np.uint32)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        arrays = {
            "hashes": elias_fano.encode(hashes[:, 0]),
            "ranks": ranks,
            "counts": downcast_counts,
        }
        save_arrays(_shard_path(output_dir, shard), arrays)
        return pa.record_batch(
            {"words": [counts.sum()], "distinct_words": [len(counts)]}
        )

    count_packets = _build_word_packets(
        blocks.select("block", "hashes", "counts"), num_shards
    )
    shard_stats = packets.count_by_shard(
        count_packets,
        num_shards,
        np.int64,
        1,
        write_shard,
        "words long, distinct_words long",
    )
    totals = stored(shard_stats, "word-totals").agg(
        F.sum("words"), F.sum("distinct_words"), F.max("distinct_words")
    )
    num_words, num_distinct_words, max_shard_size = totals.first()
    return Vocabulary(
        output_dir,
        num_shards,
        num_texts,
        num_words + num_texts,
        num_distinct_words + bool(num_texts),
        FIRST_WORD + max_shard_size * num_shards,
    )


def encode_tokens(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each block as ``tokens`` that index its sorted word ids, wrapping each text in ``START`` and ``END``.

    The ids are delta-encoded in ``id_gaps``. Each document also gets ``n_known`` and its unigram ``base_score``.
    """
    log_denominator = math.log10(
        vocabulary.tokens + PSEUDO_COUNT * (vocabulary.distinct_tokens + 1)
    )
    end_score = math.log10(vocabulary.texts + PSEUDO_COUNT) - log_denominator

    def open_shard(shard: int):
        arrays = mmap_arrays(_shard_path(vocabulary.folder, shard))

        def lookup_ids_and_counts(hashes: np.ndarray) -> np.ndarray:
            index, is_known = elias_fano.EliasFano(arrays["hashes"]).successor(
                hashes[:, 0]
            )
            ids = np.full(len(hashes), UNKNOWN)
            counts = np.zeros(len(hashes), np.int64)
            index = index[is_known]
            ids[is_known] = (
                FIRST_WORD
                + arrays["ranks"][index].astype(np.int64) * vocabulary.shards
                + shard
            )
            counts[is_known] = arrays["counts"][index]
            return np.column_stack([ids, counts])

        return lookup_ids_and_counts

    def encode_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ids, counts = packets.decode_payloads(
            lookup_results.sort_by("shard"), np.int64, 2
        ).T
        word_indices = decode_byte_stream_split(block["words"][0].as_buffer())
        lengths = block["n_words"][0].values.to_numpy()
        sorted_ids, id_indices = np.unique(
            np.concatenate([range(FIRST_WORD), ids]), return_inverse=True
        )
        id_gaps = np.diff(sorted_ids, prepend=0).astype(vocabulary.id_type)
        ends = np.cumsum(lengths)
        doc_boundaries = np.column_stack([ends - lengths, ends]).ravel()
        tokens = np.insert(
            id_indices[FIRST_WORD:].astype(np.int32)[word_indices],
            doc_boundaries,
            np.tile([START, END], len(lengths)),
        )
        n_known = reduce_lists((counts > 0)[word_indices], lengths) + (
            vocabulary.texts > 0
        )
        scores = (
            reduce_lists(
                (np.log10(counts + PSEUDO_COUNT) - log_denominator)[word_indices],
                lengths,
            )
            + end_score
        )
        return pa.table(
            {name: block[name] for name in ("block", "doc_id", "learned", "n_words")}
            | {
                "n_known": to_list_array(n_known, [len(n_known)]),
                "base_score": to_list_array(scores, [len(scores)]),
            }
            | {
                "tokens": [encode_byte_stream_split(tokens)],
                "id_gaps": [id_gaps.tobytes()],
            }
        )

    lookup_requests = _build_word_packets(
        blocks.select("block", "hashes"), vocabulary.shards
    )
    lookup_results = packets.query_shards(
        lookup_requests, vocabulary.shards, np.int64, 1, open_shard
    ).groupBy("block")
    encoded_schema = (
        "n_known array<long>, base_score array<double>, tokens binary, id_gaps binary"
    )
    by_block = blocks.select("block", "doc_id", "learned", "n_words", "words").groupBy(
        "block"
    )
    return by_block.cogroup(lookup_results).applyInArrow(
        encode_block, f"block long, {_DOCUMENT_COLUMNS}, {encoded_schema}"
    )


def _build_word_packets(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Partition each block's word hashes by shard. If ``counts`` is present, include it and drop zero counts."""

    def partition_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_boundaries = np.arange(1, num_shards) * (
            np.iinfo(np.int64).max // num_shards
        )
        for block in (row for batch in batches for row in batch.to_pylist()):
            rows = np.frombuffer(block["hashes"], np.int64)[:, None]
            if "counts" in block:
                counts = decode_byte_stream_split(block["counts"])
                rows = np.column_stack([rows, counts]).compress(counts > 0, axis=0)
            yield packets.partition_into_packets(
                block["block"], rows, np.searchsorted(rows[:, 0], shard_boundaries)
            )

    return blocks.mapInArrow(partition_by_shard, PACKET_SCHEMA)


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/words-{shard}.arrow"
