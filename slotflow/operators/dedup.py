"""Deterministic deduplication: the result depends only on values, never on row order or partitioning.

Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle. Each map task therefore emits
one row per key, so even a heavily skewed key sends at most one row per map task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_stable(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one row per key, treating null as a regular key value.

    Duplicates are ranked by ``order_by``, then by every non-key column in schema order, ascending with nulls last.
    """
    tiebreakers = [F.asc_nulls_last(name) for name in df.columns if name not in keys]
    if not tiebreakers:
        return df.distinct()
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, *tiebreakers)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``. Nulls count as the latest."""
    return dedup_stable(df, keys, [F.desc_nulls_first(name) for name in order_by])


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key according to ``order_by``, preferring non-null values."""
    return dedup_stable(df, keys, [F.asc_nulls_last(name) for name in order_by])
