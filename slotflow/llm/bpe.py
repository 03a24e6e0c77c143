"""Byte-level BPE encoding and decoding with a published rank file.

Merges are ordered by a hierarchical-bitmap rank queue. The distinct pre-tokens of a batch share one queue, and all
positions queued at the same rank merge in one vectorised step, so a million-byte pre-token costs no more per
byte than a word. Neither encoding nor decoding requires a shuffle.
"""

import base64
import os
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.llm.arrays import (
    slice_by_weight,
    flatten_bytes,
    to_list_array,
    offsets_of,
    run_offsets,
    chunked_udf,
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
# Large batches deduplicate more pre-tokens and amortise each queue step over more positions.
_BATCH_BYTES = 1 << 23
_DECODE_BATCH_SIZE = 1 << 19


class RankQueue:
    """Priority queue with one bucket of positions per rank, popped lowest rank first.

    The bottom bitmap level has one bit per rank, set if its bucket is non-empty. Each higher level has one bit per
    64 bits below it, up to a single word. Following the first set bit on each level finds the next rank.
    """

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, bytearray] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
        ranks = ranks[order]
        positions = memoryview(positions[order].astype(np.int32))
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist()), strict=True
        ):
            if rank not in self._buckets:
                self._buckets[rank] = bytearray()
                for height, level in enumerate(self._levels):
                    level[rank >> 6 * (height + 1)] |= 1 << (rank >> 6 * height & 63)
            self._buckets[rank] += positions[start:end]

    def pop(self) -> tuple[int, np.ndarray]:
        rank = 0
        for level in reversed(self._levels):
            rank = rank * 64 + (level[rank] & -level[rank]).bit_length() - 1
        for height, level in enumerate(self._levels):
            word_idx = rank >> 6 * (height + 1)
            level[word_idx] &= level[word_idx] - 1
            if level[word_idx]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), np.int32)


class MergeTable:
    """Lookup table from a token pair to its merged token. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._edge = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs = np.array(
            [pair_key for pair_key, _ in merges] + [np.iinfo(np.int64).max]
        )
        self._joined = np.array([rank for _, rank in merges] + [_NO_RANK], np.int32)
        self._byte_pairs = self._rank(self._byte_ids[:, None], self._byte_ids)

    def apply(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token to ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        Tokens form a doubly linked list over byte positions. Pre-tokens are delimited by a sentinel that never merges.
        """
        data, offsets = flatten_bytes(pre_tokens)
        boundaries = offsets + np.arange(len(offsets))
        positions = np.arange(boundaries[-1] + 1, dtype=np.int32)
        # Interleave the four per-position fields for cache locality, since they are accessed together.
        ids, pair_ranks, prev_pos, next_pos = np.empty((len(positions), 4), np.int32).T
        ids[:] = np.insert(self._byte_ids[data], offsets, self._edge)
        pair_ranks[:] = np.insert(
            self._byte_pairs[data, np.roll(data, -1)], offsets, _NO_RANK
        )
        pair_ranks[boundaries - 1], prev_pos[:], next_pos[:] = (
            _NO_RANK,
            positions - 1,
            positions + 1,
        )
        queue = RankQueue(self._edge)
        queue.push(pair_ranks, positions)
        while queue:
            rank, queued = queue.pop()
            candidates = np.sort(queued[pair_ranks[queued] == rank]).astype(np.intp)
            if not len(candidates):
                continue
            starts = _drop_overlapping_pairs(candidates, next_pos)
            if self._opens_lower_rank(
                rank, ids[prev_pos[starts]], ids[next_pos[next_pos[starts]]]
            ):
                starts = candidates[
                    run_offsets(np.searchsorted(boundaries, candidates))[:-1]
                ]
                queue.push(pair_ranks[candidates], candidates)
            right_pos = next_pos[starts].astype(np.intp)
            next_pos[starts] = ends = next_pos[right_pos]
            prev_pos[ends] = starts
            ids[starts], ids[right_pos], pair_ranks[right_pos] = rank, -1, _NO_RANK
            changed = np.concatenate(
                [prev_pos[starts][np.append(True, ends[:-1] != starts[1:])], starts]
            )
            pair_ranks[changed] = self._rank(ids[changed], ids[next_pos[changed]])
            queue.push(pair_ranks[changed], changed)
        ids = ids[ids >= 0]
        return to_list_array(
            np.flatnonzero(ids == self._edge) - np.arange(len(boundaries)),
            ids[ids != self._edge],
        )

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_key = np.int64(left) << 32 | right
        idx = self._pairs.searchsorted(pair_key)
        return np.where(self._pairs[idx] == pair_key, self._joined[idx], _NO_RANK)

    def _opens_lower_rank(
        self, rank: int, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> bool:
        """Check whether a merge may enable a lower-ranked one, forcing one merge at a time per pre-token.

        This requires a token ranked before one of its parts, as happens in edited vocabularies.
        """
        return (
            min(
                self._rank(prev_ids, rank).min(),
                self._rank(rank, np.append(next_ids, rank)).min(),
            )
            < rank
        )


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    idx = np.arange(len(starts))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, idx))
    return starts[(idx - run_start) % 2 == 0]


class Tokenizer:
    """BPE tokenizer defined by a vocabulary and a split pattern. Ids are ranks, and there are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._merges = MergeTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``.

        Executors do not need access to the file.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text to token ids. Null and empty texts yield no ids; invalid UTF-8 becomes U+FFFD."""
        return chunked_udf(self._encode, "array<int>", _BATCH_BYTES)(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        return chunked_udf(self._decode, "binary", _DECODE_BATCH_SIZE)(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode each text in one Python worker, returning a struct of ``ids`` and ``decoded`` bytes.

        With ``packed``, ids are little-endian unsigned 32-bit integers, the format that training loaders memory-map.
        Duplicate texts within a chunk, such as upsampled copies in a data mix, are encoded once.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            distinct = texts.dictionary_encode(null_encoding="encode")
            ids = self._encode(distinct.dictionary)
            slices = slice_by_weight(np.diff(ids.offsets), _DECODE_BATCH_SIZE)
            decoded = pa.concat_arrays(
                [self._decode(ids[start:end]) for start, end in slices]
            )
            if packed:
                ids = pa.array(
                    [row.values.to_numpy().astype("<u4").tobytes() for row in ids],
                    pa.binary(),
                )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"]).take(
                distinct.indices
            )

        schema = f"ids {'binary' if packed else 'array<int>'}, decoded binary"
        return chunked_udf(encode_and_decode, schema, _BATCH_BYTES)(
            F.make_valid_utf8(text)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = self._split(texts)
        # A pre-token found in the vocabulary is emitted as one token, whether or not merges would produce it.
        vocab_ids = pc.index_in(pre_tokens.dictionary, self._tokens)
        singleton_ids = to_list_array(np.arange(len(vocab_ids) + 1), vocab_ids)
        pre_token_ids = pc.if_else(
            vocab_ids.is_valid(),
            singleton_ids,
            self._merges.apply(pre_tokens.dictionary),
        )
        ids = [
            pre_token_ids.take(pre_tokens.indices[start:end]).values
            for start, end in pairwise(offsets.tolist())
        ]
        return to_list_array(
            offsets_of([len(row) for row in ids]), pa.concat_arrays(ids)
        )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        matches = [
            pa.array(self._pattern.findall(text.as_py() or ""), pa.binary())
            for text in texts
        ]
        return pa.chunked_array(
            matches
        ).dictionary_encode().combine_chunks(), offsets_of(
            [len(row) for row in matches]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = offsets_of(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_list_array(
                offsets, self._tokens.take(pc.if_else(in_range, flat_ids, None))
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)
