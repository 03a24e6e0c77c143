"""Sweep-line operations on half-open intervals ``[starts, ends)`` over an integer axis: minutes, hours or days.

Intervals are aggregated per boundary before any window function runs, so a window partition has at most one row
per point on the axis, regardless of how many intervals share a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.operators.frames import repartition_for_fanout
from slotflow.operators.joins import allow_skew_split


def compute_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the span of each key's intervals into segments of constant coverage.

    ``depth`` is the number of intervals covering a segment (0 in a gap), and ``opened`` is the number that
    start where the segment starts. Empty intervals are ignored.
    """
    boundaries = intervals.filter("starts < ends").selectExpr(
        *keys, "stack(2, starts, 1, ends, -1) AS (starts, _step)"
    )
    deltas = boundaries.groupBy(*keys, "starts").agg(
        F.sum("_step").alias("_step"), F.expr("count_if(_step > 0)").alias("opened")
    )
    window = Window.partitionBy(*keys).orderBy("starts")
    segments = deltas.withColumns(
        {"ends": F.lead("starts").over(window), "depth": F.sum("_step").over(window)}
    )
    return segments.filter("ends IS NOT NULL").select(
        *keys, "starts", "ends", "depth", "opened"
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals (gaps and islands) and compute aggregates per island.

    Pre-aggregate intervals with identical bounds to keep the window size bounded by the length of the axis.
    """
    window = Window.partitionBy(*keys).orderBy("starts", "ends")
    max_prev_end = F.max("ends").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("_detached", F.col("starts") > max_prev_end)
    islands = flagged.withColumn("_run", F.count_if("_detached").over(window)).groupBy(
        *keys, "_run"
    )
    return islands.agg(
        F.min("starts").alias("starts"), F.max("ends").alias("ends"), *aggregates
    ).drop("_run")


def split_by_bucket(
    intervals: DataFrame, size: int, bucket_col: str, length_col: str
) -> DataFrame:
    """Return one row per interval and overlapping bucket of width ``size``, with the length of the overlap."""
    buckets = F.expr(f"sequence(int(starts div {size}), int((ends - 1) div {size}))")
    overlap = F.expr(
        f"least(ends, (`{bucket_col}` + 1) * {size}) - greatest(starts, `{bucket_col}` * {size})"
    )
    return (
        intervals.filter("starts < ends")
        .withColumn(bucket_col, F.explode(buckets))
        .withColumn(length_col, overlap)
    )


def find_overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of overlapping intervals once, as ``starts``, ``ends``, ``later_starts`` and ``later_ends``.

    Starts must be unique within a key. With intervals indexed by start, each one overlaps the consecutive indices
    after its own, up to the number of starts before its end. Those indices are generated and equi-joined, so the
    cost scales with the output size and no candidate pairs need to be filtered out.
    """
    by_start = Window.partitionBy(*keys).orderBy("starts")
    overlaps_prev = F.col("starts") < F.max("ends").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_next = F.col("ends") > F.lead("starts").over(by_start)
    overlapping = (
        intervals.filter("starts < ends")
        .withColumn("_meets", overlaps_prev | overlaps_next)
        .filter("_meets")
    )
    boundaries = overlapping.selectExpr(
        *keys, "starts", "ends", "stack(2, starts, true, ends, false) AS (_at, _opens)"
    )
    running_start_count = F.count_if("_opens").over(
        Window.partitionBy(*keys).orderBy("_at", "_opens")
    )
    indexed = (
        boundaries.withColumn("_seen", running_start_count)
        .groupBy(*keys, "starts", "ends")
        .agg(F.min("_seen").alias("_number"), F.max("_seen").alias("_last_partner"))
    )
    earlier = repartition_for_fanout(
        indexed.filter("_last_partner > _number"), [*keys, "starts"]
    ).selectExpr(
        *keys,
        "starts",
        "ends",
        "explode(sequence(_number + 1, _last_partner)) AS _number",
    )
    later = indexed.selectExpr(
        *keys, "_number", "starts AS later_starts", "ends AS later_ends"
    )
    return earlier.join(allow_skew_split(later), [*keys, "_number"]).drop("_number")
