"""A trie keyed by character frequencies, used to find words at edit distance 1.

Code points are bucketed into ``NUM_LETTER_GROUPS`` groups, and trie level *g* branches on a word's count for group *g*.
A single edit decrements at most one count and increments at most one other, so a search may deviate from a word's path
twice: once by -1 and once by +1. Applying the decrement first finds each pair in one direction only.

A word's path is packed into one integer with four bits per level. Counts saturate at 15, which only merges leaves.
Traversal is vectorised over arrays of words.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotflow.llm.arrays import (
    slice_by_weight,
    ragged_indices,
    flatten_bytes,
    splitmix64,
    offsets_of,
    run_offsets,
)

NUM_LETTER_GROUPS = 13
# A word's key is its path salted with this many hash bits, so that even a single leaf can be split across key ranges.
SALT_BITS = 10

_COUNT_BITS = 4
_BRANCHING_FACTOR = 1 << _COUNT_BITS
_EDIT_BUDGET = (-1, +1)
_LETTER_BATCH_SIZE = 1 << 18


class WordBatch:
    """Non-empty words stored as a ragged array of code points, with their trie ``paths``."""

    def __init__(self, words: pa.Array) -> None:
        self.letters = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = offsets_of(self.lengths)[:-1]
        bins = (
            np.repeat(np.arange(len(words)) * NUM_LETTER_GROUPS, self.lengths)
            + self.letters % NUM_LETTER_GROUPS
        )
        counts = np.bincount(bins, minlength=len(words) * NUM_LETTER_GROUPS).reshape(
            -1, NUM_LETTER_GROUPS
        )
        self.paths = (
            np.minimum(counts, _BRANCHING_FACTOR - 1)
            << _level_bit_shift(np.arange(NUM_LETTER_GROUPS))
        ).sum(axis=1)

    def halves(self, num_deletions: int) -> np.ndarray:
        """Hash each word's prefix and suffix, sized as the halves of a word ``num_deletions`` characters shorter.

        A single edit leaves at least one of the two halves unchanged.
        """
        word_idx, pos = ragged_indices(self.lengths)
        length = self.lengths - num_deletions
        ends = self.starts + self.lengths
        forward_sums, backward_sums = (
            np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(splitmix64(self.letters, distance))]
            )
            for distance in (pos, self.lengths[word_idx] - pos)
        )
        prefix_hash = (
            forward_sums[self.starts + length // 2] - forward_sums[self.starts]
        )
        suffix_hash = backward_sums[ends] - backward_sums[ends - (length + 1) // 2]
        return np.stack(
            [
                splitmix64(prefix_hash, 2 * length),
                splitmix64(suffix_hash, 2 * length + 1),
            ],
            axis=1,
        )


def _level_bit_shift(level: int | np.ndarray) -> int | np.ndarray:
    return (NUM_LETTER_GROUPS - 1 - level) * _COUNT_BITS


def _depth_first_search(
    paths: np.ndarray, get_children: Callable[..., np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield batches of (path indices, leaves, budget used) for the leaves within each path's edit budget.

    ``get_children(level, query_idx, nodes, counts)`` returns the next nodes to visit, or -1 to prune a branch.
    """
    stack = [(0, 0, np.arange(len(paths)), np.zeros(len(paths), np.int64))]
    while stack:
        level, budget_used, query_idx, nodes = stack.pop()
        if level == NUM_LETTER_GROUPS:
            yield query_idx, nodes, budget_used
            continue
        counts = (paths[query_idx] >> _level_bit_shift(level)) & (_BRANCHING_FACTOR - 1)
        for delta in (0, *_EDIT_BUDGET[budget_used : budget_used + 1]):
            in_range = (
                np.flatnonzero((counts + delta) >> _COUNT_BITS == 0)
                if delta
                else slice(None)
            )
            children = get_children(
                level, query_idx[in_range], nodes[in_range], counts[in_range] + delta
            )
            if len(active := np.flatnonzero(children >= 0)):
                stack.append(
                    (
                        level + 1,
                        budget_used + abs(delta),
                        query_idx[in_range][active],
                        children[active],
                    )
                )


def reachable_ranges(
    paths: np.ndarray, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the path and range indices of every key range that a path's search reaches.

    Each branch stops at the first node contained in a single range.
    """
    num_ranges, encoded_pairs = len(splitters) + 1, []

    def visit_children(
        level: int, query_idx: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        prefix = nodes * _BRANCHING_FACTOR + counts
        suffix_bits = _level_bit_shift(level) + SALT_BITS
        first_range = np.searchsorted(splitters, prefix << suffix_bits, "right")
        num_spanned = (
            np.searchsorted(splitters, (prefix + 1) << suffix_bits, "left")
            - first_range
            + 1
        )
        is_terminal = (num_spanned == 1) | (level == NUM_LETTER_GROUPS - 1)
        row, offset = ragged_indices(num_spanned * is_terminal)
        encoded_pairs.append(query_idx[row] * num_ranges + first_range[row] + offset)
        return np.where(is_terminal, -1, prefix)

    next(_depth_first_search(paths, visit_children), None)
    return np.divmod(_distinct(np.concatenate(encoded_pairs)), num_ranges)


class FrequencyTrie:
    """A character-frequency trie. Each leaf is bucketed by half-word hash to avoid comparing all pairs of anagrams."""

    def __init__(self, words: WordBatch) -> None:
        self.words, self._children = words, []
        nodes = np.zeros(len(words.paths), np.int64)
        num_nodes = 1
        for level in range(NUM_LETTER_GROUPS):
            edges = nodes * _BRANCHING_FACTOR + (
                (words.paths >> _level_bit_shift(level)) & (_BRANCHING_FACTOR - 1)
            )
            is_used = np.bincount(edges, minlength=num_nodes * _BRANCHING_FACTOR) > 0
            self._children.append(np.where(is_used, np.cumsum(is_used) - 1, -1))
            nodes = self._children[-1][edges]
            num_nodes = np.count_nonzero(is_used)
        self._halves, half_ids = np.unique(words.halves(0), return_inverse=True)
        bucket_keys = (nodes[:, None] * len(self._halves) + half_ids).ravel()
        order = np.argsort(bucket_keys)
        self._filed = order // 2
        self._offsets = run_offsets(bucket_keys[order])
        self._drawers = bucket_keys[order[self._offsets[:-1]]]

    def search(self, queries: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices into ``queries`` and the trie's words for pairs at edit distance 1.

        Each pair is found in exactly one direction.
        """
        half_ids = _find_in_sorted(
            self._halves, np.hstack([queries.halves(0), queries.halves(1)])
        )
        for query_idx, leaves, budget_used in _depth_first_search(
            queries.paths, self._child
        ):
            row, column = np.nonzero(half_ids[query_idx] >= 0)
            buckets = _find_in_sorted(
                self._drawers,
                leaves[row] * len(self._halves) + half_ids[query_idx[row], column],
            )
            query_idx = query_idx[row[buckets >= 0]]
            buckets = buckets[buckets >= 0]
            bucket_sizes = self._offsets[buckets + 1] - self._offsets[buckets]
            query_offsets = run_offsets(query_idx)
            letter_counts = np.diff(
                offsets_of(bucket_sizes * queries.lengths[query_idx])[query_offsets]
            )
            for start, end in slice_by_weight(letter_counts, _LETTER_BATCH_SIZE):
                batch = slice(query_offsets[start], query_offsets[end])
                row, offset = ragged_indices(bucket_sizes[batch])
                candidates = self._filed[self._offsets[buckets[batch][row]] + offset]
                pairs = np.divmod(
                    _distinct(query_idx[batch][row] * len(self._filed) + candidates),
                    len(self._filed),
                )
                yield _verify_candidate_pairs(
                    queries, self.words, *pairs, share_a_leaf=budget_used == 0
                )

    def _child(
        self, level: int, _: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return self._children[level][nodes * _BRANCHING_FACTOR + counts]


def _verify_candidate_pairs(
    queries: WordBatch,
    words: WordBatch,
    query_idx: np.ndarray,
    word_idx: np.ndarray,
    share_a_leaf: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in which one substitution or deletion turns the query into the indexed word."""
    has_valid_length = np.isin(
        queries.lengths[query_idx] - words.lengths[word_idx], (0, 1)
    )
    query_idx = query_idx[has_valid_length]
    word_idx = word_idx[has_valid_length]
    lengths = words.lengths[word_idx]
    length_diff = queries.lengths[query_idx] - lengths
    pair_starts = offsets_of(lengths)[:-1]
    pair, pos = ragged_indices(lengths)
    letters = words.letters[words.starts[word_idx][pair] + pos]
    query_pos = queries.starts[query_idx][pair] + pos
    first_mismatch = np.minimum.reduceat(
        np.where(queries.letters[query_pos] != letters, pos, lengths[pair]), pair_starts
    )
    last_mismatch = np.maximum.reduceat(
        np.where(queries.letters[query_pos + length_diff[pair]] != letters, pos, -1),
        pair_starts,
    )
    is_match = np.where(
        length_diff, last_mismatch < first_mismatch, last_mismatch == first_mismatch
    )
    if share_a_leaf:
        # Equal-length words in the same leaf match in both directions, so keep the pair whose query sorts first.
        mismatch_idx = pair_starts + np.maximum(last_mismatch, 0)
        is_match &= (length_diff > 0) | (
            queries.letters[query_pos[mismatch_idx]] < letters[mismatch_idx]
        )
    return query_idx[is_match], word_idx[is_match]


def _find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a non-empty sorted array, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
