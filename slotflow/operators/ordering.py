"""Lag, lead and ranking for groups that may be too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.operators.joins import join_dimension


def with_lag(
    df: DataFrame, key: str, ts_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's previous row by timestamp, like ``lag``. Timestamps must be unique per key."""
    return _with_adjacent_value(
        df, key, ts_col, F.lag(value), F.lag(ts_col), output_col
    )


def with_lead(
    df: DataFrame, key: str, ts_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's next row by timestamp, like ``lead``. Timestamps must be unique per key."""
    return _with_adjacent_value(
        df, key, ts_col, F.lead(value), F.lead(ts_col), output_col
    )


def _with_adjacent_value(
    df: DataFrame,
    key: str,
    ts_col: str,
    value: Column,
    adjacent_ts: Column,
    output_col: str,
) -> DataFrame:
    """Compute a lag or lead per key and day, then across days using only each day's first and last rows."""
    day = F.col(ts_col).cast("date")
    day_window = Window.partitionBy(key, day).orderBy(ts_col)
    is_interior = (
        F.lag(ts_col).over(day_window).isNotNull()
        & F.lead(ts_col).over(day_window).isNotNull()
    )
    intraday_df = df.withColumns(
        {
            "_near": value.over(day_window),
            "_has_near": adjacent_ts.over(day_window).isNotNull(),
            "_inner_day": F.when(is_interior, day),
        }
    )
    cross_day_value = value.over(Window.partitionBy(key, "_inner_day").orderBy(ts_col))
    adjacent_value = F.when(F.col("_has_near"), F.col("_near")).otherwise(
        cross_day_value
    )
    return intraday_df.withColumn(output_col, adjacent_value).drop(
        "_near", "_has_near", "_inner_day"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], scores: Sequence[str], output_col: str
) -> DataFrame:
    """Add the rank within ``keys`` by descending ``scores``; ties share a rank and leave a gap.

    Only each group's distinct scores are sorted, which suits low-cardinality scores such as win counts. The ranks
    are then joined back, so the rows stay distributed.
    """
    join_key = F.struct(*keys, *scores)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, scores))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.coalesce(F.sum("count").over(preceding), F.lit(0)) + 1).cast("int")
    ranks = (
        df.groupBy(*keys, *scores)
        .count()
        .select(join_key.alias("_standing"), rank.alias(output_col))
    )
    return join_dimension(
        df.withColumn("_standing", join_key), ranks, ["_standing"], [output_col]
    ).drop("_standing")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group with their row number. Each map task shuffles at most ``n`` per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
