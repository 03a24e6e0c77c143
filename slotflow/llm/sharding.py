"""Shards of nearly equal size, cut at sampled splitters.

Each record has a key that is a hash of its group followed by a hash of its id. A size-weighted sample of the keys
gives quantile boundaries; the ranges between them are measured over all records, and those that are overfull are
sampled and subdivided again. A shard is a run of consecutive ranges. Only samples and range totals, both bounded by
the number of shards and shuffle partitions, leave the executors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.llm.arrays import offsets_of
from slotflow.llm.frames import unpack_row, get_shuffle_partitions, pack_row
from slotflow.sources.folders import materialize

_ID_BITS = 24
_SAMPLES_PER_RANGE = 8
_SUBDIVISIONS = 16


@dataclass(frozen=True)
class _KeyRanges:
    """The occupied key ranges in order: the least and greatest key in each, its total size and its records."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    rows: np.ndarray

    def extents(self, whole_groups: bool) -> tuple[np.ndarray, np.ndarray]:
        """The sizes up to each range's start and end, or up to its group's."""
        units = self.low >> _ID_BITS if whole_groups else self.low
        edges = offsets_of(self.size)
        return (
            edges[np.searchsorted(units, units, "left")],
            edges[np.searchsorted(units, units, "right")],
        )


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    group: Column | str,
    record_id: Column | str,
    tolerance: float = 0.005,
    whole_groups: bool = False,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, each record's gapless place in it. Both replace columns of those names.

    A group's records are adjacent. A cut misses its ideal place by at most half of ``tolerance`` times the mean shard,
    or by half the record, however long, that lies across it, and may fall inside a group. With ``whole_groups`` it
    never does, and may miss by half a group instead.

    Null is a group and an id like any other, and a null or negative size is 0. Rows alike in both group and id stay
    together, in consecutive slots. Shards stay empty if there are too few records. Row order has no influence.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    group_key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(group), _ID_BITS + 2), _ID_BITS
    )
    id_hash = F.xxhash64(record_id)
    key = group_key + F.pmod(id_hash, F.lit(1 << _ID_BITS))
    keyed = pack_row(
        records, key=key, id_hash=id_hash, size=F.greatest(size, F.lit(0)).cast("long")
    )
    ranges = _plan_ranges(
        materialize(keyed.select("key", "size")), shards, tolerance, whole_groups
    )

    shard_size = max(ranges.size.sum() / shards, 1)
    start, end = ranges.extents(whole_groups)
    shard = np.minimum((start + end) / 2 // shard_size, shards - 1).astype(np.int32)
    rows_before = offsets_of(ranges.rows)[:-1]
    first_slot = rows_before - rows_before[np.searchsorted(shard, shard)]
    placed = keyed.withColumn(
        "range",
        _lookup_range_attributes(ranges.low, shard=shard, first_slot=first_slot),
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy("key", "id_hash"))
    return unpack_row(
        placed, shard=F.col("range.shard"), slot=F.col("range.first_slot") + place - 1
    )


def write_shards(sharded: DataFrame, target_dir: str) -> None:
    """Store the result of ``assign_shards`` as Parquet, with a folder per shard whose files are sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        target_dir
    )


def _plan_ranges(
    keys: DataFrame, shards: int, tolerance: float, whole_groups: bool
) -> _KeyRanges:
    """Subdivide until no range is too large for a task, and none that holds an ideal cut is too coarse for it."""
    ranges = _compute_range_stats(keys, np.zeros(1, np.int64))
    total = int(ranges.size.sum())
    task_size = max(total / max(get_shuffle_partitions(keys), 8 * shards), 1)
    shard_size = max(total / shards, 1)
    attempt = 0
    while True:
        start, end = ranges.extents(whole_groups)
        one_group = ranges.low >> _ID_BITS == ranges.high >> _ID_BITS
        holds_cut = np.ceil(end / shard_size) - start // shard_size > 1
        is_coarse = (
            holds_cut
            & (ranges.size > tolerance * shard_size)
            & ~(one_group & whole_groups)
        )
        is_overfull = (is_coarse | (ranges.size > 4 * task_size)) & (
            ranges.low < ranges.high
        )
        if not is_overfull.any():
            return ranges
        parts = np.maximum(ranges.size / task_size, _SUBDIVISIONS) * is_overfull
        splitters = _sample_split_points(keys, ranges, parts, attempt)
        # Cutting on both sides of a drawn group, or of a record within one, sets a heavy one apart.
        step = np.where(
            one_group[np.searchsorted(ranges.low, splitters, "right") - 1],
            1,
            1 << _ID_BITS,
        )
        before = splitters // step * step
        ranges = _compute_range_stats(
            keys, np.unique(np.concatenate([ranges.low, before, before + step]))
        )
        attempt += 1


def _sample_split_points(
    keys: DataFrame, ranges: _KeyRanges, parts: np.ndarray, attempt: int
) -> np.ndarray:
    """The quantiles that cut each range into its number of parts, from a sample drawn in proportion to size."""
    rate = _lookup_range_attributes(
        ranges.low, rate=_SAMPLES_PER_RANGE * parts / np.maximum(ranges.size, 1)
    )["rate"]
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit(attempt)), 11) / float(2**53)
    drawn = keys.withColumn("expected", rate * F.col("size")).filter(
        chance < F.col("expected")
    )
    sample = (
        drawn.groupBy("key")
        .agg(F.sum(F.round(F.greatest("expected", F.lit(1)))).alias("weight"))
        .toArrow()
    )
    sample = sample.sort_by("key")
    quantile = -(-offsets_of(sample["weight"].to_numpy()) // _SAMPLES_PER_RANGE)
    return sample["key"].to_numpy()[np.diff(quantile) > 0]


def _compute_range_stats(keys: DataFrame, splitters: np.ndarray) -> _KeyRanges:
    totals = keys.groupBy(_lookup_range_attributes(splitters, splitter=splitters)).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    )
    measured = totals.select("low", "high", "size", "rows").toArrow().sort_by("low")
    return _KeyRanges(*(column.to_numpy() for column in measured.columns))


def _lookup_range_attributes(splitters: np.ndarray, **facts: np.ndarray) -> Column:
    """A struct of the facts about the range that each row's key falls in. Splitters are the ranges' least keys."""

    def look_up(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(splitters, keys.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [values[found] for values in facts.values()], list(facts)
        )

    names = {"int32": "int", "int64": "long", "float64": "double"}
    schema = ", ".join(
        f"{name} {names[values.dtype.name]}" for name, values in facts.items()
    )
    return F.arrow_udf(look_up, schema)("key")
