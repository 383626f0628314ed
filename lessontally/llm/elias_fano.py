"""Elias-Fano encoding of a non-decreasing sequence, with batched access and successor search.

n values below u take about 2 + log2(u / n) bits each: the low bits of each value are stored verbatim,
and the high bits in unary. See Vigna, "Quasi-succinct indices" (2013).
"""

from __future__ import annotations

import numpy as np

from lessontally.llm.arrays import (
    counts_to_offsets,
    list_element_positions,
    sorted_distinct,
)

_HEADER_WORDS = 3
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BIT_POSITIONS = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing, non-negative integers as 64-bit words readable by ``EliasFano``."""
    size = len(values)
    max_value = int(values.max(initial=0))
    width = (max_value // max(size, 1)).bit_length()

    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    bit_offsets = np.arange(size) * width
    shift = (bit_offsets & 63).view(np.uint64)
    lows = np.zeros(size * width // 64 + 2, np.uint64)
    np.add.at(lows, bit_offsets >> 6, low_bits << shift)
    np.add.at(lows, (bit_offsets >> 6) + 1, low_bits >> 1 >> (63 - shift))

    # Each bucket of equal high bits is terminated by a zero, and an empty bucket follows the last value.
    unary = np.zeros((size + (max_value >> width) + 65) // 64 * 64, bool)
    unary[(values >> width) + np.arange(size)] = True
    highs = np.packbits(unary, bitorder="little").view(np.uint64)
    ones_before = counts_to_offsets(np.bitwise_count(highs))[:-1]
    rank_directory = np.concatenate(
        [ones_before, np.arange(len(highs)) * 64 - ones_before]
    ).astype(np.uint32)
    header = np.array([size, width, len(highs)], np.uint64)
    return np.concatenate([header, highs, rank_directory.view(np.uint64), lows])


class EliasFano:
    """A zero-copy view of up to a billion encoded values. ``words`` may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self._size, self._width, n_high_words = map(int, words[:_HEADER_WORDS])
        self._highs, rank_directory, self._lows = np.split(
            words[_HEADER_WORDS:], [n_high_words, 2 * n_high_words]
        )
        self._ones_before, self._zeros_before = rank_directory.view(np.uint32).reshape(
            2, -1
        )
        self._low_mask = (1 << self._width) - 1

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes
        ) << self._width | self._low_bits(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The high bits identify a target's bucket. Only those buckets are decoded, each once per call.
        """
        last_bucket = 64 * len(self._highs) - self._size - 1
        buckets = sorted_distinct(np.minimum(targets >> self._width, last_bucket))
        previous = np.maximum(buckets - 1, 0)
        starts = np.where(buckets > 0, self._select(previous, ones=False) - previous, 0)
        sizes = self._select(buckets, ones=False) - buckets - starts + 1
        indexes = np.repeat(starts, sizes) + list_element_positions(sizes)

        # Double the values so each bucket can end with an odd sentinel greater than all of its values.
        lows = self._low_bits(indexes).view(np.uint64) << 1
        lows[np.cumsum(sizes) - 1] = 2 * self._low_mask + 1
        values = np.repeat(buckets.view(np.uint64) << self._width << 1, sizes) | lows
        search_keys = targets.view(np.uint64) << 1
        positions = np.minimum(np.searchsorted(values, search_keys), len(values) - 1)
        return indexes[positions], values[positions] == search_keys

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = self._lows[word_idx] >> shift | self._lows[word_idx + 1] << 1 << (
            63 - shift
        )
        return bits.view(np.int64) & self._low_mask

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1-bit (or 0-bit, if ``ones`` is false) of each rank in the unary bit vector."""
        rank_directory = self._ones_before if ones else self._zeros_before
        word_idx = (
            np.searchsorted(rank_directory, ranks.astype(np.uint32), side="right") - 1
        )
        bits = self._highs[word_idx] if ones else ~self._highs[word_idx]
        remaining_rank = (ranks - rank_directory[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(bits.astype(dtype))
            in_upper_half = (remaining_rank >= lower_popcount).view(np.uint8)
            remaining_rank -= in_upper_half * lower_popcount
            bit_offsets += in_upper_half * half_width
            bits = (bits >> in_upper_half * half_width).astype(dtype)
        return (
            (word_idx << 6)
            + bit_offsets
            + _SET_BIT_POSITIONS[bits.astype(np.int64) << 3 | remaining_rank]
        )
