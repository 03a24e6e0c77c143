"""Data quality checks. Each check returns its failures, so an empty result means it passed."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotflow.functions import ColumnOrName
from slotflow.operators.joins import disable_broadcast, allow_skew_split

UNEXPECTED_DUPLICATE_REASON = "unexpected duplicate timestamp shape"
MULTIPLE_DST_FALLBACKS_REASON = "multiple DST fallback duplicate groups in one year"


def _unpivot_columns(df: DataFrame, row_key: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``row_key``, ``column_name`` and ``value`` strings, so several columns are checked in one scan."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    return df.selectExpr(
        f"string(`{row_key}`) AS row_key",
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


def check_not_null(df: DataFrame, row_key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``row_key`` and ``column_name`` for every null in ``columns``."""
    rows_with_nulls = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return (
        _unpivot_columns(rows_with_nulls, row_key, columns)
        .filter("value IS NULL")
        .drop("value")
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def check_unique(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null values within each ``group_cols`` group, with their ``row_count``."""
    return check_unique_combination(
        df.filter(F.col(column).isNotNull()), [column, *group_cols]
    )


def check_between(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return the rows with a value outside the inclusive range. Nulls pass."""
    return df.filter(~F.col(column).between(min_value, max_value))


def check_not_future(df: DataFrame, column: str, as_of: date) -> DataFrame:
    """Return the rows dated after ``as_of``."""
    return df.filter(F.col(column) > as_of)


def check_foreign_key(
    df: DataFrame,
    row_key: str,
    columns: Sequence[str],
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``value`` for every non-null value missing from the parent.

    Values are compared as strings, so a string column can be checked against a numeric parent key.
    """
    parent_keys = disable_broadcast(
        parent.selectExpr(f"string(`{parent_col}`) AS value").distinct()
    )
    return (
        _unpivot_columns(df, row_key, columns)
        .filter("value IS NOT NULL")
        .join(allow_skew_split(parent_keys), "value", "left_anti")
    )


def check_totals(
    df: DataFrame, keys: Sequence[str], column: str, expected: int
) -> DataFrame:
    """Return the groups where ``column`` does not sum to ``expected``, with the sum as ``total_<column>``."""
    totals = df.groupBy(*keys).agg(F.sum(column).alias(f"total_{column}"))
    return totals.filter(~F.col(f"total_{column}").eqNullSafe(expected))


def check_equal_coverage(
    df: DataFrame, group_col: str, subgroup_col: str, value_col: str
) -> DataFrame:
    """Return the subgroups with fewer distinct values (``part_values``) than their group (``group_values``)."""
    counts = (
        df.select(group_col, subgroup_col, value_col)
        .distinct()
        .groupingSets([[group_col, subgroup_col], [group_col]], group_col, subgroup_col)
        .agg(F.count_distinct(value_col).alias("part_values"))
    )
    # The group's subtotal row has the maximum count, so the filter always drops it.
    with_group_counts = counts.withColumn(
        "group_values", F.max("part_values").over(Window.partitionBy(group_col))
    )
    return with_group_counts.filter("part_values < group_values")


def check_dst_duplicates(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return duplicate local timestamps that are not explained by the European DST fallback.

    The 02:00 hour occurs twice that night, so one pair of rows per key and year is allowed. The result includes the
    timestamp, ``row_count`` and ``issue_type``; multiple fallback pairs in one year are reported as a single row.
    """
    ts = F.col(timestamp_col)
    is_last_october_sunday = (
        (F.month(ts) == 10) & (F.dayofmonth(ts) >= 25) & (F.dayofweek(ts) == 1)
    )
    is_dst_pair = F.coalesce(
        is_last_october_sunday & (F.hour(ts) == 2) & (F.col("row_count") == 2),
        F.lit(False),
    )
    violations = (
        check_unique_combination(df, [*keys, timestamp_col])
        .groupBy(
            *keys, is_dst_pair.alias("_excused"), F.year(ts), F.when(~is_dst_pair, ts)
        )
        .agg(F.min(ts).alias(timestamp_col), F.sum("row_count").alias("row_count"))
        .filter("NOT _excused OR row_count > 2")
    )
    issue_type = F.when(F.col("_excused"), MULTIPLE_DST_FALLBACKS_REASON).otherwise(
        UNEXPECTED_DUPLICATE_REASON
    )
    return violations.select(
        *keys, timestamp_col, "row_count", issue_type.alias("issue_type")
    )


def compare_tables(
    df_a: DataFrame, df_b: DataFrame, group_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Count the rows ``in_both``, ``only_in_a`` and ``only_in_b``. The comparison is null-safe and counts duplicates."""
    combined = df_a.selectExpr("*", "1 AS _a", "0 AS _b").unionByName(
        df_b.selectExpr("*", "0 AS _a", "1 AS _b")
    )
    row_counts = combined.groupBy(*df_a.columns).agg(
        F.sum("_a").alias("_a"), F.sum("_b").alias("_b")
    )
    return row_counts.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(least(_a, _b)), 0) AS in_both"),
        F.expr("coalesce(sum(greatest(_a - _b, 0)), 0) AS only_in_a"),
        F.expr("coalesce(sum(greatest(_b - _a, 0)), 0) AS only_in_b"),
    )


def compare_partitioned(
    df_a: DataFrame, df_b: DataFrame, partition_col: str
) -> DataFrame:
    """Run ``compare_tables`` on tables partitioned by ``partition_col``, shuffling only the partitions that differ.

    Partitions are treated as equal if their row counts and two checksums (sums of 64-bit full-row hashes) match.
    """
    # xxhash64 skips nulls, so each column's null flag is hashed too.
    hashes = (
        F.xxhash64(F.lit(seed), *df_a.columns, *map(F.isnull, df_a.columns))
        for seed in (1, 2)
    )
    checksums = [F.sum(row_hash.cast("decimal(20,0)")) for row_hash in hashes]
    stats_a, stats_b = (
        {*map(tuple, df.groupBy(partition_col).agg(F.count("*"), *checksums).collect())}
        for df in (df_a, df_b)
    )
    matched_counts = {
        name: count for name, count, *_ in stats_a & stats_b if name is not None
    }
    needs_comparison = F.isnull(partition_col) | ~F.col(partition_col).isin(
        *matched_counts
    )
    counts = compare_tables(
        df_a.filter(needs_comparison), df_b.filter(needs_comparison)
    )
    return counts.withColumn("in_both", F.col("in_both") + sum(matched_counts.values()))


class SchemaDrift(NamedTuple):
    """A single difference from the expected schema: ``missing``, ``extra`` or ``type``."""

    column_name: str
    issue: str
    expected_type: str | None
    actual_type: str | None


def check_schema_contract(
    actual: StructType, expected: StructType
) -> list[SchemaDrift]:
    """Return the differences between two schemas, ignoring column order and nullability."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}

    def classify_drift(name: str) -> str:
        return (
            "missing"
            if name not in actual_types
            else "extra" if name not in expected_types else "type"
        )

    drifted_cols = (
        name
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    )
    return [
        SchemaDrift(
            name, classify_drift(name), expected_types.get(name), actual_types.get(name)
        )
        for name in drifted_cols
    ]
