"""Vectorised helpers shared by the operators' UDFs. Ragged arrays are stored as flat values plus row offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_ROW_WEIGHT = 2048
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Half-open code point ranges of scripts written without spaces: Thai to Myanmar, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3000, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_UNSPACED_SCRIPT_BOUNDS = np.array(
    [
        int.from_bytes(chr(bound).encode().ljust(4, b"\0"))
        for bounds in _UNSPACED_SCRIPT_RANGES
        for bound in bounds
    ]
)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = 1 << 19
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``func`` on whole rows, in chunks of about ``chunk_size`` bytes or list items.

    Working memory therefore scales with the longest value rather than with Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            weights = np.maximum(lengths.fill_null(0).to_numpy(), _MIN_ROW_WEIGHT)
            for start, end in slice_by_weight(weights, chunk_size):
                yield func(batch[start:end])
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into slices whose total weight, excluding the last item, is below ``budget``."""
    return pairwise(run_offsets(offsets_of(weights)[:-1] // budget).tolist())


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row index of each value in a ragged array with the given row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - offsets_of(lengths)[row_idx]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a UTF-8 string or binary array as a ragged array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def splitmix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each salt gives a different permutation."""
    state = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GOLDEN_GAMMA
    )
    state ^= state >> 30
    state *= 0xBF58476D1CE4E5B9
    state ^= state >> 27
    state *= 0x94D049BB133111EB
    return state ^ (state >> 31)


def hash_ranges(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range from the data's ``uint64_windows``."""
    block_counts = (ends - starts + 7) // 8
    range_idx, block_idx = ragged_indices(block_counts)
    block_starts = starts[range_idx] + 8 * block_idx
    excess_bytes = np.maximum(block_starts + 8 - ends[range_idx], 0)
    hashes = splitmix64(
        windows[block_starts] << (8 * excess_bytes).astype(np.uint64),
        8 * block_idx + excess_bytes,
    )
    return np.add.reduceat(hashes, offsets_of(block_counts)[:-1])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return case-insensitive word hashes as a ragged array.

    In scripts written without spaces, each character counts as a word.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = np.concatenate(
        [[False], (data != 32) & ((data < 9) | (data > 13)), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    is_boundary[_unspaced_char_boundaries(data)] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return hash_ranges(uint64_windows(data), starts, ends), np.searchsorted(
        starts, offsets
    )


def _unspaced_char_boundaries(data: np.ndarray) -> np.ndarray:
    """Return start and end offsets of unspaced-script characters. Relies on UTF-8 preserving code point order."""
    starts = np.flatnonzero(data >= 0xE0)
    prefixes = uint64_windows(data, ">")[starts] >> 32 if len(starts) else starts
    starts = starts[
        np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, prefixes, "right") % 2 == 1
    ]
    return np.concatenate(
        [starts, np.minimum(starts + 3 + (data[starts] >= 0xF0), len(data))]
    )


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` consecutive words. A shorter text, even an empty one, yields one shingle."""
    lengths = np.diff(offsets)
    padded = np.zeros(len(words) + width * len(lengths), np.uint64)
    padded[
        np.arange(len(words)) + width * np.repeat(np.arange(len(lengths)), lengths)
    ] = words
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(lengths - width + 1, 1)
    text_idx, shingle_idx = ragged_indices(shingle_counts)
    return splitmix64(
        rolling_hashes[offsets[text_idx] + width * text_idx + shingle_idx]
    ), offsets_of(shingle_counts)
