"""Staging layer jobs: one for each of the 13 staged sources, and one that registers them all as SQL views.

The three text sources also quarantine unparseable data. With ``strict_parsing`` enabled in the config, reading them
fails on such a value; the quarantine is written first, so it still lists everything that needs fixing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import union_by_name
from slotflow.plans.club import Club
from slotflow.plans.graph import STAGING
from slotflow.plans.publish import publish


def _get_staged_relation(
    club: Club, name: str, quarantine_table: str, target_dir: str | None
) -> DataFrame:
    publish(club, quarantine_table, target_dir)
    return club[name]


def stg_reservations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Return typed bookings. Rows with an unparseable date, time or court are quarantined with the reason."""
    return _get_staged_relation(
        Club(spark, source_dir, config),
        "stg_reservations",
        "unreadable_bookings",
        target_dir,
    )


def stg_club_members(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """The typed roster. Unreadable birth and joining dates and oversized numbers become null and are reported."""
    return _get_staged_relation(
        Club(spark, source_dir, config),
        "stg_club_members",
        "lost_member_values",
        target_dir,
    )


def stg_weather(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Return typed weather readings. Out-of-range numbers are nulled and reported."""
    return _get_staged_relation(
        Club(spark, source_dir, config),
        "stg_weather",
        "lost_weather_values",
        target_dir,
    )


def stg_coaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged coach records, including duplicates."""
    return Club(spark, source_dir)["stg_coaches"]


def stg_tournaments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged tournament records, including duplicates."""
    return Club(spark, source_dir)["stg_tournaments"]


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged product records, including duplicates."""
    return Club(spark, source_dir)["stg_products"]


def stg_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged lessons with their court number."""
    return Club(spark, source_dir)["stg_lessons"]


def stg_tournament_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged tournament entries, parsed from their CSV dumps."""
    return Club(spark, source_dir)["stg_tournament_entries"]


def stg_tournament_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged matches with their court number."""
    return Club(spark, source_dir)["stg_tournament_matches"]


def stg_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged invoices in their latest state."""
    return Club(spark, source_dir)["stg_invoices"]


def stg_invoice_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged invoice lines, including credit lines."""
    return Club(spark, source_dir)["stg_invoice_line_items"]


def stg_sales_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged shop sales, including returns."""
    return Club(spark, source_dir)["stg_sales_transactions"]


def stg_equipment_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged equipment rentals, parsed from their CSV dumps."""
    return Club(spark, source_dir)["stg_equipment_rentals"]


def publish_staging_views(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Register each staged source as a temporary view, and return row and null counts per column."""
    club = Club(spark, source_dir, config)
    for name in STAGING:
        club[name].createOrReplaceTempView(name)
    return union_by_name(
        _profile_completeness(spark.table(name), name) for name in STAGING
    )


def _profile_completeness(df: DataFrame, name: str) -> DataFrame:
    """Count rows and nulls for all columns in a single scan."""
    non_null_counts_sql = ", ".join(
        f"'{column}', count(`{column}`)" for column in df.columns
    )
    return (
        df.agg(
            F.count("*").alias("row_count"),
            F.expr(f"map({non_null_counts_sql})").alias("filled"),
        )
        .selectExpr("row_count", "explode(filled) AS (column_name, value_count)")
        .selectExpr(
            f"'{name}' AS view_name",
            "column_name",
            "row_count",
            "row_count - value_count AS null_count",
        )
    )
