"""Exact substring deduplication (Lee et al., 2022) using a partitioned suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the k-gram with the smallest
hash. Equal windows have the same anchor at the same offset, and consecutive windows usually share an anchor, so Spark
can partition the suffix array by anchor without shuffling one row per byte:

1. Hash-partition the documents into blocks and count the anchors in each block. A window whose anchor is unique in
   the corpus cannot be a duplicate.
2. Extract a text *fragment* for each run of windows that share a repeated anchor.
3. Sort the fragment suffixes within each hash bucket. Among suffixes that start with the same window, mark all but
   the first occurrence as duplicates.
4. Remove the bytes covered by duplicate windows from each block.

Hashes are only used for partitioning; window equality is always checked by comparing bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.llm.arrays import (
    uint64_windows,
    slice_by_weight,
    ragged_indices,
    flatten_bytes,
    hash_ranges,
    to_list_array,
    offsets_of,
    run_offsets,
)
from slotflow.llm.frames import get_shuffle_partitions, utf8_bytes
from slotflow.llm.suffix_sort import sort_suffixes
from slotflow.operators.frames import repartition_for_fanout

_CHUNK_SIZE = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 17
_LEAST_GROUP_LIMIT = 512
# Document sort order: by id with nulls last, breaking ties by the CRC-32 of the text.
_DOC_ORDER_COLUMNS = ["no_id", "doc_id", "crc"]
_FRAGMENT_SCHEMA = "group long, no_id boolean, doc_id long, crc long, home int, start int, size int, bytes binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_bytes: int = 100,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Returns one row per input row with the integer ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and
    the ``kept`` bytes, which may contain partial UTF-8 characters. Occurrences are ordered by id, then by byte offset.
    Matches never span documents, may overlap, and are found in the original input. Null text is treated as empty and
    null ids sort last. Different texts with the same id are ordered by CRC-32. Rows with the same id and text count as
    one document and get the same result. Texts are never truncated, and other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = df.select(
        F.col(doc_id).cast("long").alias("doc_id"), utf8_bytes(text).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    num_blocks = max(math.ceil(total_bytes / block_bytes), get_shuffle_partitions(df))
    plan = _PartitionPlan(
        min_bytes,
        num_blocks,
        max(total_bytes // (num_blocks * 4 * min_bytes), _LEAST_GROUP_LIMIT),
    )

    keyed = texts.withColumns(
        {"no_id": F.col("doc_id").isNull(), "crc": F.crc32("text")}
    )
    with_block_id = keyed.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "crc"), F.lit(num_blocks)).cast("int")
    )
    # All three passes over the blocks reuse this shuffle's output.
    blocks = repartition_for_fanout(with_block_id, ["block"]).groupBy("block")
    anchor_counts = blocks.applyInArrow(
        lambda block: plan.count_anchors(block), "anchor long, uses int, home int"
    )
    repeated_anchors = anchor_counts.groupBy(F.shiftright("anchor", 32)).applyInArrow(
        lambda bucket: plan.repeated_anchors(bucket), "anchor long, band int, home int"
    )
    fragments = blocks.cogroup(repeated_anchors.groupBy("home")).applyInArrow(
        lambda block, anchors: plan.cut_fragments(block, anchors), _FRAGMENT_SCHEMA
    )
    repeats = fragments.groupBy(F.shiftright("group", 32)).applyInArrow(
        lambda bucket: plan.find_repeats(bucket), "home int, start int, size int"
    )
    return blocks.cogroup(repeats.groupBy("home")).applyInArrow(
        _remove_repeated_ranges, _RESULT_SCHEMA
    )


class _DocumentBlock:
    """A block's documents, sorted, deduplicated and concatenated into one byte buffer."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by(
            [(name, "ascending") for name in (*_DOC_ORDER_COLUMNS, "text")]
        ).combine_chunks()
        rows = rows.set_column(
            rows.schema.get_field_index("doc_id"), "doc_id", rows["doc_id"].fill_null(0)
        )
        changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
            for name in (*_DOC_ORDER_COLUMNS, "text")
        ]
        is_new = np.append(True, np.any(changes, axis=0))
        self.docs = rows.filter(is_new)
        self.doc_of_row = np.cumsum(is_new) - 1
        self.data, self.offsets = flatten_bytes(self.docs["text"].combine_chunks())
        self.eights = uint64_windows(self.data)
        self.number = rows["block"][0].as_py()


@dataclass(frozen=True)
class _PartitionPlan:
    """Partitioning parameters: window length, bucket count, and the anchor frequency above which a group is split."""

    window: int
    buckets: int
    group_limit: int

    @property
    def anchor(self) -> int:
        return min(max(self.window // 32, 1), 3) * 8

    @property
    def places(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        keys = [
            self._key(block, anchor_pos, anchor_pos + self.anchor)
            for anchor_pos, _, _ in self._runs(block)
        ]
        anchors, freq = np.unique(
            np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True
        )
        return pa.table(
            {
                "anchor": anchors,
                "uses": np.int32(freq),
                "home": np.full(len(freq), block.number, np.int32),
            }
        )

    def repeated_anchors(self, counts: pa.Table) -> pa.Table:
        """Return each block's repeated anchors with their band width, the number of offsets one group may span.

        To limit skew, windows with a frequent anchor are split into bands by anchor offset, then by the bytes that all
        windows in the band cover. At width 1, a group is a single distinct window, whose bytes each block emits once.
        """
        anchor_idx = (
            counts["anchor"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        freq = np.bincount(anchor_idx, counts["uses"].to_numpy())[anchor_idx]
        band = np.clip(self.places * self.group_limit // freq, 1, self.places).astype(
            np.int32
        )
        return pa.table(
            {"anchor": counts["anchor"], "band": band, "home": counts["home"]}
        ).filter(freq > 1)

    def cut_fragments(self, rows: pa.Table, repeated: pa.Table) -> pa.Table:
        """Return one row per fragment, omitting the bytes for exact duplicates of an earlier fragment in the block."""
        block = _DocumentBlock(rows)
        repeated = repeated.sort_by("anchor")
        repeated_keys = np.append(repeated["anchor"].to_numpy(), 2**63 - 1)
        bands = repeated["band"].to_numpy()
        text, seen = block.data.tobytes(), {}
        parts = [np.zeros((4, 0), np.int64)]
        for anchor_pos, first, last in self._runs(block):
            anchors = self._key(block, anchor_pos, anchor_pos + self.anchor)
            idx = np.searchsorted(repeated_keys, anchors)
            mask = repeated_keys[idx] == anchors
            group, start, end = self._fragments(
                block, anchor_pos[mask], first[mask], last[mask], bands[idx[mask]]
            )
            ranges = zip(start.tolist(), end.tolist(), strict=True)
            is_new = np.array(
                [seen.setdefault(text[a:b], a) == a for a, b in ranges], bool
            )
            parts.append(np.stack([group, start, end, is_new])[:, is_new])
            start, end = _merge_intervals(start[~is_new], end[~is_new])
            parts.append(
                np.stack(
                    [
                        (start + block.number) % self.buckets << 32,
                        start,
                        end,
                        np.zeros_like(start),
                    ]
                )
            )
        group, start, end, has_bytes = np.concatenate(parts, axis=1)
        doc_keys = block.docs.select(_DOC_ORDER_COLUMNS).take(
            np.searchsorted(block.offsets, start, "right") - 1
        )
        content = pa.array(list(seen), pa.binary()).take(
            pa.array(np.cumsum(has_bytes) - 1, mask=has_bytes == 0)
        )
        locations = np.stack(
            [np.full(len(start), block.number), start, end - start]
        ).astype(np.int32)
        names = ["group", *_DOC_ORDER_COLUMNS, "home", "start", "size", "bytes"]
        return pa.table([group, *doc_keys.columns, *locations, content], names)

    def find_repeats(self, fragments: pa.Table) -> pa.Table:
        """Return the byte ranges covered by a bucket's duplicate windows, excluding first occurrences."""
        address = (
            fragments["home"].to_numpy().astype(np.int64) << 32
            | fragments["start"].to_numpy()
        )
        size = fragments["size"].to_numpy()
        group = fragments["group"].to_numpy()
        order = pc.sort_indices(
            fragments,
            [
                (name, "ascending")
                for name in ("group", *_DOC_ORDER_COLUMNS, "home", "start")
            ],
        )
        content = fragments["bytes"].combine_chunks().dictionary_encode()
        content_ids, first_idx = np.unique(
            content.indices.take(order).fill_null(-1).to_numpy(), return_index=True
        )
        distinct = order.to_numpy()[np.sort(first_idx[content_ids >= 0])]
        starts = [np.delete(address, distinct)]
        ends = [np.delete(address + size, distinct)]

        group_sizes = np.diff(run_offsets(group[distinct]))
        candidates = distinct[np.repeat(group_sizes > 1, group_sizes)]
        group_offsets = run_offsets(group[candidates])
        window_counts = size[candidates] - self.window + 1
        for first, end in slice_by_weight(
            np.add.reduceat(window_counts, group_offsets[:-1]), _SUFFIX_BATCH_SIZE
        ):
            batch = candidates[group_offsets[first] : group_offsets[end]]
            data, offsets = flatten_bytes(content.take(batch).dictionary_decode())
            fragment_idx, window_offset = ragged_indices(
                window_counts[group_offsets[first] : group_offsets[end]]
            )
            suffixes, is_repeat = sort_suffixes(
                data, offsets[fragment_idx] + window_offset, self.window
            )
            repeats = (address[batch][fragment_idx] + window_offset)[
                suffixes[is_repeat]
            ]
            for bounds, merged in zip(
                (starts, ends),
                _merge_intervals(repeats, repeats + self.window),
                strict=True,
            ):
                bounds.append(merged)
        start = np.concatenate(starts)
        end = np.concatenate(ends)
        return pa.table(
            list(np.stack([start >> 32, start, end - start]).astype(np.int32)),
            ["home", "start", "size"],
        )

    def _runs(
        self, block: _DocumentBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's runs of windows sharing an anchor, as (anchor position, first start, last start)."""
        for base in range(0, len(block.data) - self.window + 1, _CHUNK_SIZE):
            count = min(_CHUNK_SIZE, len(block.data) - self.window + 1 - base)
            hashes = np.zeros(count + self.places - 1, np.uint64)
            for shift in range(0, self.anchor, 8):
                hashes += block.eights[base + shift : base + shift + len(hashes)]
                hashes *= 0x9E3779B97F4A7C15
            hashes = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
            width = 1
            while width < self.places:
                step = min(width, self.places - width)
                hashes = np.minimum(hashes[:-step], hashes[step:])
                width = width + step
            anchor_pos = (hashes & 0xFFFFFF).astype(np.int64)
            ends = (
                block.offsets[
                    slice(
                        *np.searchsorted(
                            block.offsets, [base + 1, base + count + self.window]
                        )
                    )
                ]
                - base
            )
            for end in ends.tolist():
                anchor_pos[max(end - self.window + 1, 0) : end] = -1
            runs = run_offsets(anchor_pos)
            is_valid = anchor_pos[runs[:-1]] >= 0
            yield base + anchor_pos[runs[:-1]][is_valid], base + runs[:-1][
                is_valid
            ], base + runs[1:][is_valid] - 1

    def _fragments(
        self,
        block: _DocumentBlock,
        anchor_pos: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        band: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split runs into one fragment per band of anchor offsets. Return group keys, starts and ends in text order."""
        max_band_idx = (anchor_pos - first) // band
        run_idx, step = ragged_indices(max_band_idx - (anchor_pos - last) // band + 1)
        min_offset = (max_band_idx[run_idx] - step) * band[run_idx]
        max_offset = np.minimum(min_offset + band[run_idx], self.places) - 1
        max_start = anchor_pos[run_idx] - min_offset
        min_start = anchor_pos[run_idx] - max_offset
        group = self._key(block, max_start, min_start + self.window)
        return (
            group,
            np.maximum(min_start, first[run_idx]),
            np.minimum(max_start, last[run_idx]) + self.window,
        )

    def _key(
        self, block: _DocumentBlock, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each byte range to a key made of its bucket id followed by 32 more hash bits."""
        return (hash_ranges(block.eights, starts, ends) % (self.buckets << 32)).astype(
            np.int64
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals less than ``gap`` apart. ``gap=0`` requires overlap, so no result spans two documents."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] - ends[:-1] >= gap
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_repeated_ranges(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    block = _DocumentBlock(rows)
    start = repeats["start"].to_numpy().astype(np.int64)
    packed_start = np.searchsorted(block.offsets, start, "right") - 1 << 32 | start
    start, end = _merge_intervals(
        packed_start, packed_start + repeats["size"].to_numpy(), gap=1
    )
    doc_idx, start, end = start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF

    span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
    spans = pa.StructArray.from_arrays(
        [start - block.offsets[doc_idx], end - block.offsets[doc_idx]], ["start", "end"]
    )
    kept_bytes = b"".join(
        block.data[a:b]
        for a, b in zip([0, *end], [*start, len(block.data)], strict=True)
    )
    deduped = [
        kept_bytes[a:b]
        for a, b in pairwise(
            (block.offsets - offsets_of(end - start)[span_offsets]).tolist()
        )
    ]
    columns = {
        "doc_id": pc.if_else(block.docs["no_id"], None, block.docs["doc_id"]),
        "n_bytes": np.diff(block.offsets),
        "removed": to_list_array(span_offsets, spans),
        "kept": pa.array(deduped, pa.binary()),
    }
    return pa.table(columns).take(block.doc_of_row)
