"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a fixed depth.

Multikey quicksort sorts the suffixes by their first few bytes. Groups that remain tied have long common prefixes,
which make quicksort slow, so they are sorted with blind tries that skip directly to the mismatching bytes.
Both phases are vectorised across all groups with numpy. A suffix's ``rank`` is the number of suffixes known to be
smaller, so all members of a tied group have the same rank.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slotflow.llm.arrays import uint64_windows, ragged_indices, run_offsets

_SHALLOW_BYTES = 24


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least ``depth`` bytes long.

    Returns the suffix array, as indices into ``starts``, and a mask of the entries whose first ``depth`` bytes equal
    those of the previous entry. The sort is stable.
    """
    shallow_depth = min(_SHALLOW_BYTES, (depth - 1) // 8 * 8)
    rank = np.zeros(len(starts), np.int64)
    _multikey_quicksort(uint64_windows(data, ">"), starts, rank, shallow_depth)
    _blind_trie_sort(
        sliding_window_view(data[shallow_depth:], depth - shallow_depth), starts, rank
    )
    order = np.argsort(rank, kind="stable")
    return order, np.diff(rank[order], prepend=-1) == 0


def _multikey_quicksort(
    windows: np.ndarray, starts: np.ndarray, rank: np.ndarray, max_depth: int
) -> None:
    """Partition each group three ways on an 8-byte pivot; only the equal partition advances to the next 8 bytes."""
    rng = np.random.default_rng(0)
    suffixes = np.arange(len(starts))
    sizes = np.array([len(starts)])
    ranks = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while True:
        is_active = (sizes > 1) & (depths < max_depth)
        suffix_mask = np.repeat(is_active, sizes)
        rank[suffixes[~suffix_mask]] = np.repeat(ranks[~is_active], sizes[~is_active])
        suffixes = suffixes[suffix_mask]
        sizes = sizes[is_active]
        ranks = ranks[is_active]
        depths = depths[is_active]
        if not len(suffixes):
            return
        group_starts = np.cumsum(sizes) - sizes
        keys = windows[starts[suffixes] + np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        is_less, is_equal = keys < pivots, keys == pivots
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (is_less, is_equal)
        )
        suffixes = np.concatenate(
            [suffixes[is_less], suffixes[is_equal], suffixes[~(is_less | is_equal)]]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        ranks = np.concatenate([ranks, ranks + n_less, ranks + n_less + n_equal])
        depths = np.concatenate([depths, depths + 8, depths])


def _blind_trie_sort(tails: np.ndarray, starts: np.ndarray, rank: np.ndarray) -> None:
    """Build a blind trie for each tied group breadth-first, and rank its leaves from left to right.

    Nodes store no text. Each skips to the first byte at which its suffixes differ and branches on that byte only.
    A node whose suffixes are all equal is a leaf.
    """
    suffixes = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    suffixes = suffixes[np.argsort(rank[suffixes])]
    while len(suffixes):
        node_offsets = run_offsets(rank[suffixes])
        node, pos_in_node = ragged_indices(np.diff(node_offsets))
        text = tails[starts[suffixes]]
        is_mismatch = text != text[node_offsets[node]]
        first_mismatch = np.where(
            is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), tails.shape[1]
        )
        lcp = np.minimum.reduceat(first_mismatch, node_offsets[:-1])[node]
        non_leaf = np.flatnonzero(lcp < tails.shape[1])
        branch_keys = node[non_leaf] * 256 + text[non_leaf, lcp[non_leaf]]
        order = np.argsort(branch_keys)
        suffixes = suffixes[non_leaf[order]]
        child_offsets = run_offsets(branch_keys[order])
        sizes = np.diff(child_offsets)
        rank[suffixes] += np.repeat(pos_in_node[non_leaf][child_offsets[:-1]], sizes)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
