"""One-permutation MinHash fingerprints for estimating document similarity.

Each word shingle is hashed once. The hash selects a bin, and each bin keeps its minimum (Li, Owen and Zhang, 2012).
Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few low-order bits of each bin are
stored (Li and König, 2010). Fingerprinting requires no shuffle, and comparison requires no Python UDF.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.llm.arrays import (
    matrix_to_list_array,
    splitmix64,
    shingle_hashes,
    chunked_udf,
    word_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits. Comparison requires identical settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of each full text as a non-null array of longs.

        Case and whitespace type are ignored. A text shorter than one shingle matches only texts with the same
        words. Null, empty and blank texts are all treated as having no words.
        """
        return chunked_udf(self._fingerprints, "array<bigint>")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The estimate corrects for chance collisions, which affect one in ``2 ** bits`` unrelated bins.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            folded = reduce(
                Column.bitwiseOR,
                (F.shiftrightunsigned(diff_bits, shift) for shift in range(self.bits)),
            )
            return F.bit_count(
                folded if self.bits == 1 else folded.bitwiseAND(low_bit_mask)
            )

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_hashes(*word_hashes(texts), self.shingle_words)
        bin_offsets = np.repeat(np.arange(len(texts)) * self.bins, np.diff(offsets))
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            bin_offsets + (shingles % self.bins).astype(np.int64),
            shingles >> 1,
        )
        # Salt by bin so chance collisions stay independent even when densification copies one hash into many bins.
        low_bits = splitmix64(
            densify(min_hashes.reshape(-1, self.bins)), np.arange(self.bins)
        ) & ((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(len(texts), -1, len(shifts)) << shifts, axis=2
        )
        return matrix_to_list_array(packed.view(np.int64))


def densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence.

    All texts share the same sequences, so two texts are as likely to match on a filled bin as on an original one.
    Every row must have at least one non-empty bin.
    """
    num_bins = min_hashes.shape[1]
    filled = min_hashes.copy()
    row_idx, bin_idx = np.nonzero(min_hashes == _EMPTY_BIN)
    num_attempts = 0
    while len(row_idx):
        attempts = np.arange(num_attempts, num_attempts + min(num_attempts + 2, 32))
        probes = (
            splitmix64(splitmix64(np.arange(num_bins))[:, None], attempts) % num_bins
        ).astype(np.int64)
        candidates = min_hashes[row_idx[:, None], probes[bin_idx]]
        fill_values = candidates[
            np.arange(len(row_idx)), (candidates != _EMPTY_BIN).argmax(axis=1)
        ]
        filled[row_idx, bin_idx] = fill_values
        row_idx = row_idx[fill_values == _EMPTY_BIN]
        bin_idx = bin_idx[fill_values == _EMPTY_BIN]
        num_attempts += len(attempts)
    return filled


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
