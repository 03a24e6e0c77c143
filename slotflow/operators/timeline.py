"""Convert a resource's bookings into a timeline that covers every second of every day.

An interval is the half-open range ``[starts, ends)`` in seconds since midnight, and ``keys`` identify one
resource on one day. Starts must be unique within a resource-day, so deduplicate first. That also limits every
window partition to 86,400 rows, regardless of how many raw rows share a resource-day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotflow.config import SECONDS_PER_DAY, OpeningHours
from slotflow.operators.frames import repartition_for_fanout

# The values of a slot's ``kind``.
BOOKING = "booking"
GAP = "gap"
EDGE_GAP = "edge gap"
EMPTY_DAY = "empty day"
CLOSED = "closed"


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(max(start, end))))


def build_date_spine(
    spark: SparkSession, start: date, end: date, date_col: str
) -> DataFrame:
    """Return every date from ``start`` to ``end`` inclusive, or only ``start`` if it is after ``end``."""
    return spark.range(1, numPartitions=1).select(
        _explode_date_range(start, end).alias(date_col)
    )


def build_resource_date_grid(
    resources: DataFrame,
    start: date,
    end: date,
    date_col: str,
    start_col: str | None = None,
) -> DataFrame:
    """Return one row per distinct resource and date, exploding the dates instead of cross joining them.

    ``start_col`` names a column that gives some resources a later start date.
    """
    distinct = repartition_for_fanout(resources, resources.columns).distinct()
    if start_col is None:
        return distinct.withColumn(date_col, _explode_date_range(start, end))
    resource_start = F.greatest(start_col, F.lit(start))
    end = F.lit(max(start, end))
    return (
        distinct.filter(resource_start <= end)
        .withColumn(date_col, F.explode(F.sequence(resource_start, end)))
        .drop(start_col)
    )


def is_within_hours(hours: OpeningHours) -> Column:
    """Return whether an interval is non-empty and entirely within opening hours."""
    return F.expr(
        f"{hours.opens} <= starts AND starts < ends AND ends <= {hours.closes}"
    )


def filter_within_hours(intervals: DataFrame, hours: OpeningHours) -> DataFrame:
    """Return the non-empty intervals within opening hours. The others are dropped, not clipped."""
    return intervals.filter(is_within_hours(hours))


def blocked_until(keys: Sequence[str], condition: Column | None = None) -> Column:
    """Return the maximum end of the earlier-starting intervals, optionally only those matching ``condition``."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(
        "ends" if condition is None else F.when(condition, F.col("ends"))
    ).over(preceding)


def drop_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each interval that starts before an earlier one ends, even if the earlier one is itself dropped."""
    with_prev_end = intervals.withColumn("_blocked_until", blocked_until(keys))
    return with_prev_end.filter(
        "_blocked_until IS NULL OR starts >= _blocked_until"
    ).drop("_blocked_until")


def drop_overlaps_greedy(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``drop_overlaps``, but drop an interval only if it overlaps an earlier one that was kept.

    Each decision depends on the previous one, which a window function cannot express, so each resource-day is folded
    as an array. The accumulator is copied at every step, so it stores a one-character flag per interval, not intervals.
    """
    interval = F.struct(
        "starts", *(name for name in intervals.columns if name not in (*keys, "starts"))
    )
    resource_days = intervals.groupBy(*keys).agg(
        F.sort_array(F.collect_list(interval)).alias("_interval")
    )

    def make_accumulator(last_end: Column, keep_flags: Column) -> Column:
        return F.struct(
            last_end.cast("bigint").alias("free_from"), keep_flags.alias("verdicts")
        )

    def flag_interval(acc: Column, candidate: Column) -> Column:
        acc_if_kept = make_accumulator(
            candidate["ends"], F.concat(acc["verdicts"], F.lit("y"))
        )
        acc_if_dropped = make_accumulator(
            acc["free_from"], F.concat(acc["verdicts"], F.lit("n"))
        )
        return F.when(candidate["starts"] >= acc["free_from"], acc_if_kept).otherwise(
            acc_if_dropped
        )

    keep_flags = F.aggregate(
        "_interval", make_accumulator(F.lit(0), F.lit("")), flag_interval
    )["verdicts"]
    return (
        resource_days.withColumn("_verdict", F.split(keep_flags, ""))
        .select(*keys, F.inline(F.arrays_zip("_interval", "_verdict")))
        .filter("_verdict = 'y'")
        .select(*keys, "_interval.*")
    )


def find_empty_days(
    grid: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the grid rows that have no matching interval."""
    return grid.join(intervals.select(*keys).distinct(), list(keys), "left_anti")


def build_day_slots(
    intervals: DataFrame,
    grid: DataFrame | None,
    keys: Sequence[str],
    hours: OpeningHours,
    range_keys: Sequence[str] = (),
) -> DataFrame:
    """Split each resource-day into contiguous, non-overlapping slots.

    Adds ``kind``: a ``BOOKING`` that is within hours and overlaps no earlier one, a ``GAP`` between two of
    them, an ``EDGE_GAP`` before the first or after the last and, only for days in the grid, the ``CLOSED``
    hours and the opening hours of an ``EMPTY_DAY``. Other columns are null except on bookings.

    The grid is unioned in rather than joined. Each grid row becomes a sentinel with null times that sorts first in
    its window, so one shuffle and one sort serve the whole timeline and any downstream aggregation by ``keys``.
    Pass the keys in any order as ``range_keys`` to range partition by that order in the same shuffle.
    """
    df = filter_within_hours(intervals, hours)
    if grid is not None:
        df = df.unionByName(grid.select(*keys), allowMissingColumns=True)
    if range_keys:
        # The number of partitions is explicit for the same reason as in ``repartition_for_fanout``.
        df = df.repartitionByRange(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *range_keys
        )
    day_window = Window.partitionBy(*keys).orderBy("starts")
    adjacent_starts = {
        "_previous": F.lag("starts").over(day_window),
        "_next": F.lead("starts").over(day_window),
    }
    slots = (
        drop_overlaps(df, keys)
        .withColumns(adjacent_starts)
        .selectExpr(
            "*", f"inline({_candidate_slots_sql(hours)}) AS (kind, _from, _until)"
        )
        .filter("_from < _until")
    )
    passthrough_cols = (
        name for name in intervals.columns if name not in (*keys, "starts", "ends")
    )
    return slots.selectExpr(
        *keys,
        "kind",
        "_from AS starts",
        "_until AS ends",
        *(
            f"IF(kind = '{BOOKING}', `{name}`, NULL) AS `{name}`"
            for name in passthrough_cols
        ),
    )


def _candidate_slots_sql(hours: OpeningHours) -> str:
    """Build SQL for the three candidate slots of a sentinel or booking row. Inapplicable slots have zero length."""
    opens, closes = hours

    def build_slot_sql(kind: str, starts: str | int, ends: str | int) -> str:
        return f"named_struct('kind', '{kind}', 'starts', {starts}, 'ends', {ends})"

    sentinel_slots = (
        build_slot_sql(CLOSED, 0, opens),
        build_slot_sql(EMPTY_DAY, opens, f"IF(_next IS NULL, {closes}, {opens})"),
        build_slot_sql(CLOSED, closes, SECONDS_PER_DAY),
    )
    booking_slots = (
        build_slot_sql(EDGE_GAP, f"IF(_previous IS NULL, {opens}, starts)", "starts"),
        build_slot_sql(BOOKING, "starts", "ends"),
        f"IF(_next IS NULL, {build_slot_sql(EDGE_GAP, 'ends', closes)}, {build_slot_sql(GAP, 'ends', '_next')})",
    )
    return f"IF(starts IS NULL, array({', '.join(sentinel_slots)}), array({', '.join(booking_slots)}))"


def find_gaps(
    intervals: DataFrame, keys: Sequence[str], hours: OpeningHours
) -> DataFrame:
    """Return the free slots between consecutive bookings on the same day."""
    return build_day_slots(
        intervals.select(*keys, "starts", "ends"), None, keys, hours
    ).filter(F.col("kind") == GAP)


def find_edge_gaps(
    intervals: DataFrame, keys: Sequence[str], hours: OpeningHours
) -> DataFrame:
    """Return the free slots from opening to a day's first booking, and from its last booking to closing."""
    return build_day_slots(
        intervals.select(*keys, "starts", "ends"), None, keys, hours
    ).filter(F.col("kind") == EDGE_GAP)
