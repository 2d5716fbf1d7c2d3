"""Apply BPE merges to the distinct words in a batch of texts.

A short word is stored as a contiguous row of token ids and a row of merge ranks for adjacent pairs. Each step scans
for the lowest rank, merges that pair and updates the two neighbouring ranks. Words with the same token count are
stacked into a matrix so that each step is vectorised. Scanning is quadratic in word length, so long words use a
heap to apply the same merges in the same order.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinseg.llm.hashing import to_list_array
from kinseg.operators.kernels import register_pickle_by_value

SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """Merge lookup table: sorted, bit-packed id ``pairs``, their ``ranks``, and ``results`` (merged ids by rank)."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray


def build_merge_table(merges: list[tuple[int, int, int]]) -> MergeTable:
    """Build a lookup table from ``(left_id, right_id, merged_id)`` tuples given in rank order."""
    left, right, merged_ids = np.array(merges, dtype=np.int64).reshape(-1, 3).T
    pairs = left << 32 | right
    order = np.argsort(pairs)
    sentinel = np.iinfo(np.int64).max
    return MergeTable(
        np.append(pairs[order], sentinel),
        np.append(order, _NO_MERGE).astype(np.int32),
        merged_ids,
    )


def _lookup_ranks(
    merges: MergeTable, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    pairs = left.astype(np.int64) << 32 | right
    indices = np.searchsorted(merges.pairs, pairs)
    return np.where(merges.pairs[indices] == pairs, merges.ranks[indices], _NO_MERGE)


def _merge_short_words(
    merges: MergeTable, ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the short words, yielding batches of word indices and final token matrices by descending token count."""
    starts = np.cumsum(lengths) - lengths
    max_width = int(lengths.max(initial=0, where=lengths <= SHORT_WORD_BYTES))
    word_indices, tokens, ranks = (
        np.empty(0, np.int64),
        np.empty((0, max_width), np.int32),
        np.empty((0, max_width), np.int32),
    )
    for width in range(max_width, 0, -1):
        new_indices = np.flatnonzero(lengths == width)
        new_tokens = ids[starts[new_indices, None] + np.arange(width)]
        new_ranks = np.full(new_tokens.shape, _NO_MERGE, np.int32)
        new_ranks[:, :-1] = _lookup_ranks(merges, new_tokens[:, :-1], new_tokens[:, 1:])
        word_indices, tokens, ranks = (
            np.append(word_indices, new_indices),
            np.vstack([tokens, new_tokens]),
            np.vstack([ranks, new_ranks]),
        )

        merge_pos = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(word_indices)), merge_pos] != _NO_MERGE
        yield word_indices[~can_merge], tokens[~can_merge]
        word_indices, tokens, ranks, merge_pos = (
            word_indices[can_merge],
            tokens[can_merge],
            ranks[can_merge],
            merge_pos[can_merge],
        )

        rows = np.arange(len(word_indices))
        tokens[rows, merge_pos] = merges.results[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        tokens, ranks = (
            matrix[keep_mask].reshape(len(word_indices), width - 1)
            for matrix in (tokens, ranks)
        )
        ranks[rows, merge_pos] = _NO_MERGE
        for pair_pos in (merge_pos - 1, merge_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < width - 2)
            row, left = rows[in_bounds], pair_pos[in_bounds]
            ranks[row, left] = _lookup_ranks(
                merges, tokens[row, left], tokens[row, left + 1]
            )


def _merge_long_word(
    pair_to_rank: dict[int, int], merged_ids: np.ndarray, tokens: list[int]
) -> list[int]:
    n_tokens = len(tokens)
    prev_pos = list(range(-1, n_tokens))
    next_pos = list(range(1, n_tokens + 2))
    tokens.append(-1)

    def get_rank(left: int) -> int | None:
        return (
            pair_to_rank.get(tokens[left] << 32 | tokens[next_pos[left]])
            if tokens[left] >= 0
            else None
        )

    heap = sorted(
        (rank, left) for left in range(n_tokens) if (rank := get_rank(left)) is not None
    )
    while heap:
        rank, left = heapq.heappop(heap)
        if get_rank(left) == rank:
            right = next_pos[left]
            tokens[left], tokens[right] = int(merged_ids[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pair_pos in (prev_pos[left], left):
                if (rank := get_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
    return [token for token in tokens if token >= 0]


def merge_words(
    merges: MergeTable, ids: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Return the tokens of each non-empty word, given their concatenated byte ids. Rank ties merge leftmost first."""
    batches = list(_merge_short_words(merges, ids, lengths))
    if len(long_word_indices := np.flatnonzero(lengths > SHORT_WORD_BYTES)):
        pair_to_rank = dict(
            zip(merges.pairs.tolist(), merges.ranks.tolist(), strict=True)
        )
        ends = np.cumsum(lengths)
        for i in long_word_indices:
            tokens = _merge_long_word(
                pair_to_rank,
                merges.results,
                ids[ends[i] - lengths[i] : ends[i]].tolist(),
            )
            batches.append(([i], np.array([tokens], dtype=np.int32)))
    counts = np.zeros(len(lengths), dtype=np.int64)
    for word_indices, tokens in batches:
        counts[word_indices] = tokens.shape[1]
    starts = np.cumsum(counts) - counts
    flat_tokens = np.empty(counts.sum(), dtype=np.int32)
    for word_indices, tokens in batches:
        flat_tokens[starts[word_indices, None] + np.arange(tokens.shape[1])] = tokens
    return to_list_array(flat_tokens, counts)


register_pickle_by_value(__name__)
