"""Tokenise batches of text into 64-bit word and n-gram hashes without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lessontally.llm.arrays import (
    mix,
    counts_to_offsets,
    list_element_positions,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in _LOWERCASE_TABLE
)
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE
    for byte in _LOWERCASE_TABLE
)
# Matches a character from a script written without spaces, or non-ASCII punctuation.
_UNSPACED_OR_PUNCTUATION = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM\x00-\x7f]"
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """Flattened word hashes and byte lengths for a batch of texts, with the word count per text."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    counts: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(sizes)[:-1] // chunk_bytes)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def to_terminated_bytes(texts: pa.Array, terminator: str) -> tuple[bytes, np.ndarray]:
    """Append ``terminator`` to non-null texts and return their concatenated UTF-8 bytes and resulting sizes."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", terminator)
    sizes = pc.binary_length(terminated).to_numpy().astype(np.int64)
    return terminated.buffers()[2][: sizes.sum()].to_pybytes(), sizes


def tokenise_on_whitespace(texts: pa.Array) -> WordBatch:
    """Tokenise texts into matches of ``WORD_PATTERN``, lowercasing ASCII letters only."""
    data, sizes = to_terminated_bytes(texts, " ")
    return split_bytes(data.translate(_WHITESPACE_TO_SPACE_TABLE), sizes, _SPACE)


def tokenise_alphanumeric(texts: pa.Array) -> WordBatch:
    """Tokenise texts into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_OR_PUNCTUATION, r" \1 "
    )
    data, sizes = to_terminated_bytes(texts, " ")
    return split_bytes(data.translate(_PUNCTUATION_TO_SPACE_TABLE), sizes, _SPACE)


def split_bytes(data: bytes, sizes: np.ndarray, separator: int) -> WordBatch:
    """Split on ``separator`` and hash the non-empty tokens. Each text must end with the separator."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != separator, prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts

    # A word's hash is the sum of its 8-byte block hashes, each salted with its distance from the word's end.
    block_counts = (lengths + 7) >> 3
    remaining_bytes = np.repeat(lengths, block_counts) - (
        list_element_positions(block_counts) << 3
    )
    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    blocks = (
        uint64_windows[np.repeat(ends, block_counts) - remaining_bytes]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(
        mix(blocks ^ remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)
    )[np.cumsum(block_counts) - 1]
    counts = np.diff(np.searchsorted(starts, counts_to_offsets(sizes)))
    return WordBatch(np.diff(prefix_sums, prepend=np.uint64(0)), lengths, counts)


def grams(
    words: WordBatch, offsets: Sequence[int], keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes for the words at ascending ``offsets`` from each position, and the count per text.

    ``range(3)`` gives trigrams and ``(0, 2)`` gives skip-grams that skip one word. With ``keep_short``, a
    non-empty text that is too short for a full n-gram yields its whole word sequence as a single n-gram.
    """
    remaining_words = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(
        len(words.hashes)
    )
    padded = np.concatenate([words.hashes, np.zeros(offsets[-1], np.uint64)])
    hashes = np.zeros(len(words.hashes), np.uint64)
    for offset in offsets:
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)] * (remaining_words > offset)
    counts = np.maximum(words.counts - offsets[-1], (words.counts > 0) & keep_short)
    return (
        mix(hashes[remaining_words > np.repeat(words.counts - counts, words.counts)]),
        counts,
    )
