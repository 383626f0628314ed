"""Detect benchmark contamination in training documents, including edited copies.

Documents and benchmark items are split into overlapping chunks of bounded length, called passages and
pieces respectively. The pieces' word n-grams are the seeds: a passage that shares two seeds with a
piece is aligned to it using Smith-Waterman, which scores word substitutions, insertions and deletions.

Seeds are not filtered by frequency. The most duplicated copies have the most frequent n-grams in the
corpus, and many items can share an n-gram, such as questions about the same reading passage. Only the
alignment score separates common phrases from copies. Passages and pieces are deduplicated before alignment.

Only a fixed-size Bloom filter is broadcast, so the benchmark can be of any size. The filter lets the
corpus scan drop passages without seeds before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    list_parent_indices,
    list_element_positions,
    reduce_lists,
)
from lessontally.llm.bit_filter import BitFilter
from lessontally.llm.frames import (
    ROW_KEY_TYPE,
    join_summary,
    row_key,
    stored,
    select_texts,
    unique_column_name,
    sanitized_text,
    workspace,
)
from lessontally.llm.words import (
    WordBatch,
    grams,
    tokenise_alphanumeric,
    iter_text_chunks,
)
from lessontally.shipping import ship_package

MATCH, MISMATCH, GAP = 2, -1, -1
ITEM_CHUNK_WORDS = 64
PASSAGE_WORDS = 256

_MIN_SEED_MATCHES = 2
_PAIRS_PER_ALIGNMENT = 512


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    seed_words: int = 3,
    min_similarity: float = 0.5,
    min_words: int = 7,
    long_match_words: int = 16,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Matching ignores case and punctuation. ``aligned_words`` is the best alignment score in units of one
    matching word, and ``similarity`` divides it by the length of the item, or of the piece for a long item.
    ``end_word`` is the word offset in the document where the match ends. A match must reach ``min_words``
    and either ``min_similarity`` or ``long_match_words``. A span shared by several items counts as a
    match for each of them.

    Null, empty and very short items and documents therefore never match. Duplicate rows on either side
    produce one match. Ties between alignments go to the earliest.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """

    def is_match(aligned_words: Column, similarity: Column) -> Column:
        return (aligned_words >= min_words) & (
            (similarity >= min_similarity) | (aligned_words >= long_match_words)
        )

    spark = docs.sparkSession
    ship_package(spark)
    texts = select_texts(docs, row_key().alias("row")).drop("doc_id")
    with workspace(spark, "benchmark-matches") as save_result:
        pieces = stored(
            _chunk_benchmark_items(items, seed_words).filter(
                F.size("piece_words") >= min_words
            ),
            "pieces",
        )
        distinct_pieces = stored(pieces.drop("item_id").distinct(), "distinct-pieces")
        seeds = distinct_pieces.select(
            "piece", F.explode(F.array_distinct("grams")).alias("gram")
        )
        passages = stored(
            _find_candidate_passages(
                texts, BitFilter(seeds, F.col("gram")), seed_words
            ),
            "passages",
        )

        hits = (
            passages.select("passage", "grams")
            .distinct()
            .select("passage", F.explode("grams").alias("gram"))
        )
        pairs = (
            hits.join(seeds, "gram")
            .groupBy("passage", "piece")
            .count()
            .filter(F.col("count") >= _MIN_SEED_MATCHES)
        )
        pairs = pairs.join(passages.select("passage", "words").distinct(), "passage")
        # Join the pieces last, so Spark splits a skewed piece's partition by the byte size of its passages.
        pairs = pairs.join(distinct_pieces.drop("grams"), "piece")
        # Words missing from the passage cannot match. This upper bound prunes most pairs that share only a phrase.
        upper_bound = F.size("piece_words") - F.size(
            F.array_except("piece_words", "words")
        )
        aligned = _align_pairs(
            pairs.filter(is_match(upper_bound, upper_bound / F.size("piece_words")))
        )

        aligned_words = F.col("aligned_words")
        similarity = F.col("similarity")
        matches = aligned.filter(is_match(aligned_words, similarity)).join(
            pieces.select("piece", "item_id"), "piece"
        )
        matches = matches.join(
            passages.select("passage", "row", "first_word"), "passage"
        )
        matches = matches.withColumn("end_word", F.col("first_word") + F.col("end"))
        best_match = F.max(
            F.struct(aligned_words, similarity, -F.col("end_word"), "end_word")
        ).alias("best")
        return save_result(
            matches.groupBy("row", "item_id")
            .agg(best_match)
            .select(
                "row.doc_id",
                "item_id",
                "best.aligned_words",
                "best.similarity",
                "best.end_word",
                "row",
            )
        )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best ``benchmark_matches`` result.

    Ties in similarity go to the lowest item id. Duplicate rows get identical results.
    """
    best_match = F.min(
        F.struct(
            -F.col("similarity"), "item_id", "similarity", "aligned_words", "end_word"
        )
    )
    matches = benchmark_matches(docs, items, **options)
    match_summary = matches.groupBy("row").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return join_summary(
        docs.select(row_key().alias("row")), match_summary, "row", "left"
    ).select(
        "row.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("best.similarity").alias("similarity"),
        F.zeroifnull("best.aligned_words").alias("aligned_words"),
        "best.item_id",
        "best.end_word",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``benchmark_matches``, preserving all columns."""
    key_col = unique_column_name(docs, "row")
    contaminated_keys = benchmark_matches(docs, items, **options).select(
        F.col("row").alias(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def smith_waterman(
    pieces: pa.ListArray, passages: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its end offset in the passage for each pair of word lists."""
    queries = _pad_sequences(pieces, -1)
    targets = _pad_sequences(passages, -2)
    gap_costs = -GAP * np.arange(1, targets.shape[1] + 1, dtype=np.int16)
    row, best_scores = np.zeros((2, len(targets), targets.shape[1] + 1), np.int16)
    for words in queries.T:
        diagonal = row[:, :-1] + np.where(
            targets == words[:, None], np.int16(MATCH), np.int16(MISMATCH)
        )
        diagonal_or_up = np.maximum(diagonal, row[:, 1:] + GAP).clip(min=0)
        # With a linear gap cost, the best gap from the left is a running maximum.
        row[:, 1:] = (
            np.maximum.accumulate(diagonal_or_up + gap_costs, axis=1) - gap_costs
        )
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=1), best_scores.argmax(axis=1)


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max(initial=0)), pad_value, np.int64)
    matrix[list_parent_indices(lengths), list_element_positions(lengths)] = (
        sequences.flatten().to_numpy()
    )
    return matrix


def _sliding_windows(
    word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and length of windows with 50% overlap.

    The last window of each text is aligned to the end of that text.
    """
    stride = width // 2
    last_start = np.maximum(word_counts - width, 0)
    n_windows = -(-last_start // stride) + 1
    text_idx = list_parent_indices(n_windows)
    return (
        text_idx,
        np.minimum(list_element_positions(n_windows) * stride, last_start[text_idx]),
        np.minimum(word_counts, width)[text_idx],
    )


def _slice_words(
    words: WordBatch, text_idx: np.ndarray, start: np.ndarray, length: np.ndarray
) -> WordBatch:
    word_indices = np.repeat(
        counts_to_offsets(words.counts)[text_idx] + start, length
    ) + list_element_positions(length)
    return WordBatch(
        words.hashes[word_indices], words.byte_lengths[word_indices], length
    )


def _to_hash_list_array(hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return to_list_array(hashes.view(np.int64), counts)


def _chunk_benchmark_items(items: DataFrame, seed_words: int) -> DataFrame:
    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = tokenise_alphanumeric(chunk["text"])
            text_idx, start, length = _sliding_windows(words.counts, ITEM_CHUNK_WORDS)
            pieces = _slice_words(words, text_idx, start, length)
            columns = [
                chunk["item_id"].take(text_idx),
                _to_hash_list_array(pieces.hashes, length),
            ]
            columns.append(_to_hash_list_array(*grams(pieces, range(seed_words))))
            yield pa.record_batch(columns, names=["item_id", "piece_words", "grams"])

    distinct_items = items.select(
        F.col("item_id").cast("long"), sanitized_text()
    ).distinct()
    pieces = distinct_items.mapInArrow(
        split_items, "item_id long, piece_words array<long>, grams array<long>"
    )
    return pieces.withColumn("piece", F.xxhash64("piece_words"))


def _find_candidate_passages(
    texts: DataFrame, bit_filter: BitFilter, seed_words: int
) -> DataFrame:
    """Return passages with enough n-gram hits in the filter, with the hits as ``grams``. Duplicates share an id."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = tokenise_alphanumeric(chunk["text"])
            hashes, counts = grams(words, range(seed_words))
            text_idx, start, length = _sliding_windows(words.counts, PASSAGE_WORDS)
            cumulative_hits = counts_to_offsets(bit_filter.passes(hashes))
            gram_start = counts_to_offsets(counts)[text_idx] + start
            hits = (
                cumulative_hits[gram_start + np.maximum(length - seed_words + 1, 0)]
                - cumulative_hits[gram_start]
            )
            text_idx, start, length = (
                column[hits >= _MIN_SEED_MATCHES]
                for column in (text_idx, start, length)
            )

            passages = _slice_words(words, text_idx, start, length)
            hashes, counts = grams(passages, range(seed_words))
            hit_mask = bit_filter.passes(hashes)
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(text_idx),
                    "first_word": start,
                    "words": _to_hash_list_array(passages.hashes, length),
                    "grams": _to_hash_list_array(
                        hashes[hit_mask], reduce_lists(hit_mask, counts)
                    ),
                }
            )

    passages = texts.mapInArrow(
        extract_passages,
        f"row {ROW_KEY_TYPE}, first_word long, words array<long>, grams array<long>",
    )
    return passages.withColumn("passage", F.xxhash64("words"))


def _align_pairs(pairs: DataFrame) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAIRS_PER_ALIGNMENT):
                chunk = batch.slice(offset, _PAIRS_PER_ALIGNMENT)
                scores, ends = smith_waterman(chunk["piece_words"], chunk["words"])
                yield pa.record_batch(
                    {
                        "passage": chunk["passage"],
                        "piece": chunk["piece"],
                        "aligned_words": scores / MATCH,
                        "similarity": scores
                        / MATCH
                        / chunk["piece_words"].value_lengths().to_numpy(),
                        "end": ends,
                    }
                )

    schema = (
        "passage long, piece long, aligned_words double, similarity double, end long"
    )
    return pairs.select("passage", "piece", "piece_words", "words").mapInArrow(
        align, schema
    )
