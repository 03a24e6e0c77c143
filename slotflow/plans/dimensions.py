"""Dimension tables with one row per date, member, coach, tournament or product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.dates import elapsed_months, elapsed_years
from slotflow.functions.numbers import bucket_decades
from slotflow.operators.dedup import dedup_earliest, dedup_latest, dedup_stable
from slotflow.operators.history import build_scd2_versions
from slotflow.operators.timeline import build_date_spine

# A change in any of these columns creates a new SCD Type 2 version in the member history.
TRACKED_MEMBER_COLUMNS = (
    "current_type_of_membership",
    "is_club_member",
    "city",
    "reasons_for_cancellation",
    "singles_level",
    "doubles_level",
)


def calendar(spark: SparkSession, *, start_date: date, as_of: date) -> DataFrame:
    """Build the date spine from ``start_date`` through ``as_of``."""
    return build_date_spine(spark, start_date, as_of, "date_key")


def members(roster_loads: DataFrame, *, as_of: date) -> DataFrame:
    """Return the latest load of each member's most recent registration, with age and membership length."""
    age = elapsed_years("birth_date", F.lit(as_of))
    return (
        dedup_latest(roster_loads, ["member_id"], ["member_since", "loaded_at"])
        .drop("loaded_at")
        .withColumns(
            {
                "age": age,
                "age_group": bucket_decades(age),
                "membership_length_in_months": elapsed_months(
                    "member_since", F.lit(as_of)
                ),
            }
        )
    )


def member_states(roster_loads: DataFrame) -> DataFrame:
    """Deduplicate by member and load, keeping the most recent registration."""
    return dedup_latest(roster_loads, ["member_id", "loaded_at"], ["member_since"])


def member_history(states: DataFrame) -> DataFrame:
    """Build the SCD Type 2 member history from all roster loads."""
    return build_scd2_versions(states, "member_id", TRACKED_MEMBER_COLUMNS, "loaded_at")


def coaches(staged: DataFrame, *, as_of: date) -> DataFrame:
    """Deduplicate coaches, keeping the record with the earliest hire date."""
    return dedup_earliest(staged, ["coach_id"], ["hire_date"]).withColumns(
        {
            "full_name": F.concat("first_name", F.lit(" "), "last_name"),
            "years_at_club": elapsed_years("hire_date", F.lit(as_of)),
        }
    )


def tournaments(staged: DataFrame) -> DataFrame:
    """Deduplicate tournaments, keeping the record with the earliest start date."""
    return dedup_earliest(staged, ["tournament_id"], ["start_date"]).selectExpr(
        "*",
        "bigint(datediff(end_date, start_date)) + 1 AS duration_days",
        "end_date > start_date AS is_multi_day",
    )


def products(staged: DataFrame) -> DataFrame:
    """Deduplicate products. There is no ordering column, so the record that sorts first by value is kept."""
    return dedup_stable(staged, ["product_id"]).selectExpr(
        "*", "category = 'Services' AS is_service", "stock_quantity > 0 AS is_in_stock"
    )
