"""Joins between a large, possibly skewed table and a table with one row per key.

These joins use no broadcast hints, because the dimensions grow with the club. Spark broadcasts a side whose
estimated size is under its threshold; see ``disable_broadcast`` for when that estimate is wrong. Otherwise it
shuffles both sides, and adaptive query execution splits skewed partitions across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.operators.dedup import dedup_earliest

_MAX_PARTITIONS = 2**31 - 1
# With a few key columns, this many rows produce a hash table of about 20 MB.
_MAX_BROADCAST_ROWS = 100_000


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner so that skew join optimization applies to an adjacent join.

    Spark silently skips the optimization if a join shares its partitioning with an adjacent operator: an input or
    a downstream step that groups or deduplicates by the join key. Wrap that input, or the join's result.
    ``coalesce`` to the maximum partition count has this effect without a shuffle.
    """
    return df.coalesce(_MAX_PARTITIONS)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint the next join to use sort-merge, regardless of this DataFrame's estimated size.

    Spark estimates size from file bytes. Sorted keys take a byte or less each in Parquet but well over a hundred in a
    hash table, so millions of them can fall under the broadcast threshold and be collected on the driver.
    """
    return df.hint("merge")


def allow_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply ``disable_broadcast`` unless the row count is small. Intended for stored data, which is cheap to count."""
    return df if df.count() <= _MAX_BROADCAST_ROWS else disable_broadcast(df)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Left join a dimension's attributes, each ``column`` or ``column AS name``. Unmatched facts get nulls."""
    return facts.join(
        allow_skew_split(dimension.selectExpr(*keys, *attributes)), list(keys), "left"
    )


def join_dimension_on_string_key(
    facts: DataFrame, dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Apply ``join_dimension`` to facts that store a numeric key as a string. ``007`` does not match 7.

    The dimension is not broadcast, because as strings its keys take far more memory than its file size suggests.
    """
    string_keyed_dim = dimension.withColumn(key, F.col(key).cast("string"))
    return join_dimension(facts, disable_broadcast(string_keyed_dim), [key], attributes)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with at least one null-safe key match in ``other``."""
    return _join_on_null_safe_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no null-safe key match in ``other``, the complement of ``semi_join``."""
    return _join_on_null_safe_keys(df, other, keys, "left_anti")


def _join_on_null_safe_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = other.selectExpr(
        *(f"`{key}` AS `_known_{key}`" for key in keys)
    ).distinct()
    return df.join(
        allow_skew_split(distinct_keys),
        [F.expr(f"`{key}` <=> `_known_{key}`") for key in keys],
        how,
    )


def get_first_per_hour(
    series: DataFrame, keys: Sequence[str], ts_col: str, day_col: str, hour_col: str
) -> DataFrame:
    """Return the earliest observation per key and clock hour, adding ``day_col`` and ``hour_col`` as join keys.

    Joining to this instead of the raw series prevents fan-out from sub-hourly readings.
    """
    buckets = {day_col: F.col(ts_col).cast("date"), hour_col: F.hour(ts_col)}
    bucketed = series.filter(F.col(ts_col).isNotNull()).withColumns(buckets)
    return dedup_earliest(bucketed, [*keys, day_col, hour_col], [ts_col])
