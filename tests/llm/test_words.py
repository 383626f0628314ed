"""Tests for word and n-gram hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lessontally.llm.words import (
    grams,
    tokenise_alphanumeric,
    tokenise_on_whitespace,
    iter_text_chunks,
)
from tests.llm.support import words_of

texts = st.lists(
    st.text("aAbÉé \t\n\x0b\x1c\xa0\x00😀.", max_size=40), min_size=1, max_size=6
)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(texts)
def test_words_map_one_to_one_to_hashes(texts):
    words = tokenise_on_whitespace(pa.array(["left out", *texts])[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(words.hashes, [word for text in texts for word in words_of(text)])


@given(texts, st.integers(1, 4))
def test_ngrams_do_not_cross_document_boundaries(texts, length):
    hashes, counts = grams(
        tokenise_on_whitespace(pa.array(texts)), range(length), keep_short=True
    )
    expected = [
        [
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert counts.tolist() == [len(ngrams) for ngrams in expected]
    assert_one_to_one(hashes, [ngram for ngrams in expected for ngram in ngrams])


def test_alphanumeric_tokeniser_ignores_case_and_punctuation():
    words = tokenise_alphanumeric(
        pa.array(["“Été” — c’est\xa0文字!", "été c est 文 字"])
    )
    assert words.counts.tolist() == [5, 5]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


def test_chunking_keeps_rows_intact():
    batch = pa.record_batch({"text": ["", "a" * 100, "b", "c", "", "d" * 9, ""]})
    assert pa.concat_batches(list(iter_text_chunks([batch, batch[:0]], 10))) == batch
