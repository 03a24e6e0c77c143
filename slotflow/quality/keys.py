"""Unique key and not-null checks. Parquet enforces neither constraint, so they have to be tested."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.numbers import sum_if
from slotflow.operators.frames import union_by_name
from slotflow.plans.club import Club
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.quality.report import CheckResult
from slotflow.quality.suite import ERROR
from slotflow.sources.folders import materialize

UNIQUE, NOT_NULL = "unique", "not_null"

# SQL over key columns only: grouping expressions shared by adjacent rows, then a small integer unique in the group.
_KEY_PARTS = {
    "fct_court_usage": (
        "substring_index(slot_key, '_', 3)",
        "right(slot_key, 5)",
        "substr(slot_key, -8, 2)",
    ),
    "fct_daily_court_stats": (
        "substring_index(daily_court_key, '-', 2)",
        "right(daily_court_key, 2)",
    ),
    "fct_weather": (
        "venue_id",
        "date(datetime)",
        "minute(datetime)",
        "second(datetime)",
        "hour(datetime)",
    ),
    "fct_hourly_weather_usage": (
        "venue_id",
        "reservation_date",
        "court_number",
        "start_hour",
    ),
}


def compute_key_profile(
    rows: DataFrame,
    key: Sequence[str],
    required: Sequence[str] = (),
    key_parts: Sequence[str] = (),
) -> Row:
    """Compute ``row_count``, ``key_count``, ``repeated_keys`` and the ``nulls`` count of each required column.

    Null counts as a key value, but is a duplicate only within a composite key. Without a key, no rows are shuffled.

    A string key is first shuffled as a 64-bit hash. Distinct hashes imply distinct keys, so the result is exact for a
    table without duplicates. If any hash repeats, the keys themselves are counted.

    ``key_parts`` enables a cheaper check: rows are grouped by all but the last part, which sets one bit in a 64-bit
    bitmap. Duplicate keys set the same bit, so the keys are unique if the number of set bits equals the row count.
    """
    if (
        key_parts
        and (profile := _profile_with_bitmap(rows, key_parts, required)).key_count
        == profile.row_count
    ):
        return profile
    if [rows.schema[name].dataType for name in key] == [StringType()]:
        hashed_df = rows.withColumn(
            "_hash", F.when(F.isnotnull(*key), F.xxhash64(*key))
        )
        if not (
            profile := _profile_with_group_by(hashed_df, ["_hash"], required)
        ).repeated_keys:
            return profile
    return _profile_with_group_by(rows, key, required)


def _profile_with_group_by(
    rows: DataFrame, key: Sequence[str], required: Sequence[str]
) -> Row:
    groups_df = rows.groupBy(*key).agg(*_counts(required))
    allows_duplicates = F.isnull(key[0]) if len(key) == 1 else F.lit(not key)
    return _aggregate_profile(
        groups_df,
        F.count("*"),
        F.count_if((F.col("_rows") > 1) & ~allows_duplicates),
        required,
    )


def _profile_with_bitmap(
    rows: DataFrame, key_parts: Sequence[str], required: Sequence[str]
) -> Row:
    *group_cols, bit_position = map(F.expr, key_parts)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_position.try_cast("int")
    )
    groups_df = rows.groupBy(F.xxhash64(*group_cols)).agg(
        *_counts(required), F.bit_or(bit_mask).alias("_bits")
    )
    return _aggregate_profile(
        groups_df, F.zeroifnull(F.sum(F.bit_count("_bits"))), F.lit(0), required
    )


def _counts(required: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        *(F.count_if(F.isnull(name)).alias(f"_nulls_{name}") for name in required),
    ]


def _aggregate_profile(
    groups_df: DataFrame, keys: Column, repeated_keys: Column, required: Sequence[str]
) -> Row:
    return groups_df.agg(
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        keys.alias("key_count"),
        repeated_keys.alias("repeated_keys"),
        F.struct(
            *(F.zeroifnull(F.sum(f"_nulls_{name}")).alias(name) for name in required)
        ).alias("nulls"),
    ).first()


def profile_published_table(
    rows: DataFrame, table: str, nulls: Sequence[int] | None = None
) -> Row:
    """Run ``compute_key_profile`` on a published table. If ``nulls`` were counted on write, only the key is read."""
    key = TABLE_CONTRACTS[table].key
    required = TABLE_CONTRACTS[table].not_null
    key_parts = _KEY_PARTS.get(table, ())
    if nulls is None:
        return compute_key_profile(rows, key, required, key_parts)
    return Row(
        **compute_key_profile(rows, key, (), key_parts).asDict()
        | {"nulls": dict(zip(required, nulls, strict=True))}
    )


def build_key_results(table: str, profile: Row | None) -> list[CheckResult]:
    """Build a published table's uniqueness and not-null test results. No profile means the tests could not run."""
    results = [
        CheckResult(table, UNIQUE, table, ERROR, profile and profile.repeated_keys)
    ]
    for name in TABLE_CONTRACTS[table].not_null:
        results.append(
            CheckResult(
                table,
                NOT_NULL,
                f"{table}.{name}",
                ERROR,
                profile and profile.nulls[name],
            )
        )
    return results


def count_key_violations(rows: DataFrame, table: str) -> DataFrame:
    """Return one row with a published table's counts of rows, rows with a null key column, and duplicate keys."""
    key = TABLE_CONTRACTS[table].key
    counts_df = rows.groupBy(*key).count()
    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in key))
    return counts_df.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        sum_if(has_null_key, "count").alias("null_keys"),
        F.count_if(~has_null_key & (F.col("count") > 1)).alias("repeated_keys"),
    )


def check_published_keys(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Count the null and duplicate keys that each of the 19 published tables would have if it were built now."""
    club = Club(spark, source_dir, config)
    club = club.using(
        {name: materialize(club[name]) for name in ("bookings", "dim_members")}
    )
    return union_by_name(
        count_key_violations(club[table], table) for table in TABLE_CONTRACTS
    )
