"""Tests comparing the Elias-Fano trie and the language model with a dictionary-based reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lessontally.llm import elias_fano, language_model, packets
from lessontally.llm.arrays import encode_byte_stream_split, decode_byte_stream_split
from lessontally.llm.language_model import NgramModel, train_and_score
from lessontally.llm.ngram_trie import PROBABILITY_OF_CODE, quantise_probabilities
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
    words_of,
)

numbers = st.lists(st.integers(0, 300) | st.integers(0, 2**62), max_size=200)


@given(numbers, numbers)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    index, is_equal = encoded.successor(targets)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert index.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_has_low_space_overhead():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert 8 * elias_fano.encode(values).nbytes / len(values) < 15


@given(st.lists(st.integers(0, 2**31 - 1)))
def test_byte_stream_split_round_trip(values):
    assert (
        decode_byte_stream_split(
            encode_byte_stream_split(np.array(values, np.int64))
        ).tolist()
        == values
    )


def test_probability_quantisation_error_is_bounded():
    exact = np.logspace(-9, 0, 500)
    assert (
        np.abs(
            np.log10(PROBABILITY_OF_CODE[quantise_probabilities(exact)] / exact)
        ).max()
        < 0.05
    )


def brute_force_scores(train_texts, texts, order, discount):
    """Yield the token count, known token count, unigram score and model score for each text."""
    counts = Counter()
    for train_text in train_texts:
        tokens = [0, *words_of(train_text), 1]
        for length in range(1, order + 1):
            counts.update(zip(*(tokens[offset:] for offset in range(length))))
    successor_counts = Counter(ngram[:-1] for ngram in counts if ngram != (0,))
    total = counts[()] = sum(
        count for ngram, count in counts.items() if len(ngram) == 1 and ngram != (0,)
    )
    vocab_size = successor_counts[()]

    def quantise(probability):
        return PROBABILITY_OF_CODE[quantise_probabilities(np.array(probability))]

    for text in texts:
        tokens, base_score, score = [0, *words_of(text), 1], 0.0, 0.0
        for end in range(1, len(tokens)):
            unigram_count = counts[(tokens[end],)]
            base_score += math.log10(
                (unigram_count + 0.1) / (total + 0.1 * (vocab_size + 1))
            )
            probability = quantise(
                (unigram_count - discount) / total
            ) + discount * vocab_size / total / (vocab_size + 1)
            for length in range(1, min(order - 1, end) + 1):
                context = tuple(tokens[end - length : end])
                if context_count := counts[context]:
                    backoff = quantise(
                        discount * successor_counts[context] / context_count
                    )
                    probability = (
                        quantise(
                            (counts[(*context, tokens[end])] - discount) / context_count
                        )
                        + backoff * probability
                    )
            score += math.log10(min(probability, 1))
        n_known = sum(counts[(token,)] > 0 for token in tokens[1:])
        yield len(tokens) - 1, n_known, round(base_score, 5), round(score, 5)


def collect_scores(scores_df):
    return collect_sorted_tuples(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        F.round("base_score", 5),
        F.round("score", 5),
    )


def expected(train_texts, rows, order, discount):
    results = brute_force_scores(
        train_texts, [text for _, text in rows], order, discount
    )
    return sorted(
        ((doc_id, *result) for (doc_id, _), result in zip(rows, results)), key=repr
    )


@pytest.mark.parametrize(
    ("order", "discount", "keys_per_slice"),
    [(3, 1.0, 150), (4, 0.6, 400), (1, 1.0, 10**6)],
)
def test_scores_match_brute_force_regardless_of_trie_slice_size(
    spark, order, discount, keys_per_slice
):
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id % 50, 60, 300)))
        for doc_id in range(70)
    ]
    # Skew the data: one context accounts for a third of all tokens, so it spans many slices.
    rows += [(71, " The ".join(generate_random_words(71, 5000, 2000))), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    _, scores_df = train_and_score(
        docs,
        F.col("doc_id") % 7 != 0,
        order=order,
        discount=discount,
        keys_per_slice=keys_per_slice,
    )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 7]
    assert collect_scores(scores_df) == expected(train_texts, rows, order, discount)


def test_saved_model_scores_new_texts_and_prefers_training_word_order(spark, tmp_path):
    train_texts = ["the cat sat on the mat"] * 5 + ["a dog ran"]
    train_and_score(
        documents(spark, list(enumerate(train_texts))),
        F.lit(True),
        folder=str(tmp_path),
    )
    rows = [
        (1, "The cat sat on the mat"),
        (2, "mat the on sat cat the"),
        (3, "never seen"),
    ]
    result = collect_scores(
        NgramModel.load(spark, str(tmp_path)).score(documents(spark, rows))
    )
    assert result == expected(train_texts, rows, 3, 1.0)
    assert result[0][4] > result[0][3] == result[1][3] > result[1][4]


def test_empty_training_set_gives_zero_scores(spark):
    model, scores_df = train_and_score(
        documents(spark, [(1, "some words")]), F.lit(False)
    )
    assert model.vocabulary.tokens == 0
    assert collect_scores(scores_df) == [(1, 3, 0, 0.0, 0.0)]


def test_slice_counts_are_not_packed_into_a_single_row(spark, monkeypatch):
    max_row_sizes = {}
    original_stored = language_model.stored

    def store_and_record_row_size(df, purpose):
        stored_df = original_stored(df, purpose)
        max_row_sizes[purpose] = stored_df.agg(
            F.max(F.length(F.to_json(F.struct("*"))))
        ).first()[0]
        return stored_df

    monkeypatch.setattr(language_model, "stored", store_and_record_row_size)
    rows = [(1, " ".join(f"w{i}" for i in range(3000)))]
    _, scores_df = train_and_score(documents(spark, rows), F.lit(True), discount=0.75)
    assert max_row_sizes["gram-counts"] < 1000
    assert collect_scores(scores_df) == expected([rows[0][1]], rows, 3, 0.75)


def test_packets_round_trip_and_compress_constant_bytes():
    word_ids = np.random.default_rng(0).integers(0, 1 << 16, (6000, 2))
    rows = np.column_stack([np.full(6000, 7), word_ids, np.ones(6000)]).astype(np.int32)
    packet_batch = packets.partition_into_packets(0, rows, np.array([0, 1, 2500, 2500]))
    assert packets.decode_payloads(packet_batch, np.int32, 4).tolist() == rows.tolist()
    assert (
        packets.decode_payloads(packet_batch.slice(1, 1), np.int32, 4).tolist()
        == rows[1:2500].tolist()
    )
    assert len(
        pa.compress(b"".join(packet_batch["payload"].to_pylist()), "lz4")
    ) < 5 * len(rows)
