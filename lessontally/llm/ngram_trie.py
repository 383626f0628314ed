"""One shard of an n-gram trie with Elias-Fano encoded levels and 8-bit quantised probabilities.

The layout follows Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019). Level k
lists the k-grams in sorted order. Monotone pointers map each context to its range of successors. A successor
is stored as its word id plus the last value of the previous range, which makes the whole level monotone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from lessontally.llm import elias_fano
from lessontally.llm.arrays import counts_to_offsets, reduce_lists, run_start_mask
from lessontally.llm.elias_fano import EliasFano

# Code c decodes to 10 ** -(c / 64) ** 2: resolution is finest near 1 and the range extends down to 1e-16.
_CODES_PER_ROOT = 64
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITY_OF_CODE = np.append(
    10.0 ** -((np.arange(IMPOSSIBLE) / _CODES_PER_ROOT) ** 2), 0.0
)


class Level(NamedTuple):
    """Per-node arrays of one trie level: last word id and counts of occurrences, distinct successors and children."""

    word: np.ndarray
    count: np.ndarray
    successors: np.ndarray
    children: np.ndarray


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Map probabilities to the nearest codes. The codebook is fixed, so scores do not depend on sharding."""
    roots = np.sqrt(-np.log10(np.clip(probabilities, PROBABILITY_OF_CODE[-2], 1)))
    return np.where(
        probabilities > 0, np.rint(roots * _CODES_PER_ROOT), IMPOSSIBLE
    ).astype(np.uint8)


def count_levels(
    windows: np.ndarray, counts: np.ndarray, discount: float
) -> Iterator[tuple[Level, list[dict]]]:
    """Yield each level and metadata for its boundary (first and last) nodes, given distinct, sorted windows.

    Only boundary nodes can span shards. Any other node is pruned if its count does not exceed the
    discount, as it then has no probability mass of its own and backs off with weight 1.
    """
    cumulative_counts = counts_to_offsets(counts)
    is_node_start = np.zeros(len(windows), bool)
    layers = []
    for column in windows.T:
        is_node_start |= run_start_mask(column)
        offsets = np.append(np.flatnonzero(is_node_start), len(windows))
        keep_mask = np.diff(cumulative_counts[offsets]) > discount
        keep_mask[:1] = keep_mask[-1:] = True
        retained_nodes = np.flatnonzero(keep_mask)
        begin = offsets[retained_nodes]
        layers.append(
            (
                offsets[:-1],
                begin,
                np.union1d(begin[:1], begin[-1:]),
                offsets[retained_nodes + 1],
            )
        )

    for depth, (_, begin, boundary_begin, end) in enumerate(layers):
        child_starts = (
            layers[depth + 1][:3] if depth + 1 < len(layers) else [begin[:0]] * 3
        )
        num_successors, num_children, num_boundary = (
            np.searchsorted(starts, end) - np.searchsorted(starts, begin)
            for starts in child_starts
        )
        level = Level(
            windows[begin, depth],
            cumulative_counts[end] - cumulative_counts[begin],
            num_successors,
            num_children,
        )
        yield level, [
            {
                "node": node,
                "gram": windows[begin[node], : depth + 1].tolist(),
                "count": level.count[node],
                "inner_successors": num_successors[node] - num_boundary[node],
            }
            for node in np.searchsorted(begin, boundary_begin)
        ]


def encode(
    levels: Sequence[Level], total_count: int, discount: float
) -> dict[str, np.ndarray]:
    """Encode the trie levels as arrays, smoothed by interpolated absolute discounting.

    Each node stores (count - discount) / context count. Context nodes also store the backoff weight
    discount * distinct successors / count, which is used to interpolate with the next lower order.
    """
    arrays = {}
    context_counts = np.array([total_count])
    child_counts = np.array([len(levels[0].word)])
    for depth, level in enumerate(levels):
        bases = counts_to_offsets(
            reduce_lists(level.word + 1, child_counts, np.maximum)
        )[:-1]
        monotone_ids = np.concatenate(
            [[0], np.repeat(bases, child_counts) + level.word + 1]
        )
        arrays[f"pointers{depth}"] = elias_fano.encode(counts_to_offsets(child_counts))
        arrays[f"words{depth}"] = elias_fano.encode(monotone_ids)
        arrays[f"probabilities{depth}"] = quantise_probabilities(
            (level.count - discount) / np.repeat(context_counts, child_counts)
        )
        if depth + 1 < len(levels):
            arrays[f"backoffs{depth}"] = quantise_probabilities(
                discount * level.successors / level.count
            )
        context_counts = level.count
        child_counts = level.children
    return arrays


def look_up(arrays: Mapping[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Return the alternating probability and backoff codes along each window's path through the trie.

    A prefix shared by adjacent windows is searched only once, so sorted input is fastest.
    """
    order = windows.shape[1]
    codes = np.full((2 * order - 1, len(windows)), CERTAIN, np.uint8)
    codes[::2] = IMPOSSIBLE
    rows = np.arange(len(windows))
    nodes = np.zeros(len(windows), np.int64)
    for depth in range(order):
        words = windows[:, depth][rows]
        is_run_start = run_start_mask(nodes) | run_start_mask(words)
        starts = np.flatnonzero(is_run_start)
        pointers = EliasFano(arrays[f"pointers{depth}"])
        successors = EliasFano(arrays[f"words{depth}"])
        nodes = _find_child_nodes(pointers, successors, nodes[starts], words[starts])[
            np.cumsum(is_run_start) - 1
        ]
        found = np.flatnonzero(nodes >= 0)
        rows, nodes = rows[found], nodes[found]
        codes[2 * depth][rows] = arrays[f"probabilities{depth}"][nodes]
        if depth + 1 < order:
            codes[2 * depth + 1][rows] = arrays[f"backoffs{depth}"][nodes]
    return codes.T


def _find_child_nodes(
    pointers: EliasFano, successors: EliasFano, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node index for each (context, word) pair, or -1 if there is none."""
    unique_contexts = np.flatnonzero(np.bincount(contexts))
    begin = pointers[unique_contexts]
    end = pointers[unique_contexts + 1]
    non_empty = begin < end
    bases, ends = np.zeros((2, len(pointers)), np.int64)
    bases[unique_contexts[non_empty]], ends[unique_contexts[non_empty]] = (
        successors[begin[non_empty]] + 1,
        end[non_empty],
    )

    candidates = np.flatnonzero(ends[contexts] > 0)
    index, is_equal = successors.successor(
        bases[contexts[candidates]] + words[candidates]
    )
    nodes = np.full(len(contexts), -1)
    nodes[candidates] = index * (is_equal & (index <= ends[contexts[candidates]])) - 1
    return nodes
