"""Jobs that list the failing rows for each type of data test, so they can be fixed."""

from pyspark.sql import DataFrame, SparkSession

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.operators.frames import union_by_name
from slotflow.plans.club import Club
from slotflow.quality.suite import DATA_TESTS, unique


def get_failing_rows(club: Club, check_name: str) -> DataFrame:
    """Return the failing rows of all tests with the given check name."""
    return union_by_name(
        test.failures(club) for test in DATA_TESTS if test.check_name == check_name
    )


def check_required_values(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return published rows that are missing a required value, once per missing value."""
    return get_failing_rows(Club(spark, source_dir, config), "check_required_values")


def check_unique_keys(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return duplicate keys in the raw sources, across all loads, with their row counts."""
    club = Club(spark, source_dir, config)
    tests = (test for test in DATA_TESTS if test.check_name == "check_unique_keys")
    return union_by_name(
        unique(test.table, *test.columns).failures(club) for test in tests
    )


def check_duplicate_bookings(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return duplicate court and start time combinations in the booking exports, with their counts."""
    return get_failing_rows(Club(spark, source_dir, config), "check_duplicate_bookings")


def check_court_range(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return staged bookings whose court number does not exist at the club."""
    return get_failing_rows(Club(spark, source_dir, config), "check_court_range")


def check_foreign_keys(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return fact rows that reference a nonexistent coach, tournament, invoice or product."""
    return get_failing_rows(Club(spark, source_dir, config), "check_foreign_keys")


def check_member_references(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return fact rows whose member ID, compared as a string, is not on the roster."""
    return get_failing_rows(Club(spark, source_dir, config), "check_member_references")


def check_day_totals(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return court-days whose slots do not sum to a full day, as happens when times are not aligned to the grid."""
    return get_failing_rows(Club(spark, source_dir, config), "check_day_totals")


def check_court_coverage(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return courts whose timeline covers fewer days than their venue's."""
    return get_failing_rows(Club(spark, source_dir, config), "check_court_coverage")


def check_future_reservations(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return bookings dated after the as-of date."""
    return get_failing_rows(
        Club(spark, source_dir, config), "check_future_reservations"
    )


def check_weather_duplicates(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return duplicate weather timestamps not explained by the autumn DST transition."""
    return get_failing_rows(Club(spark, source_dir, config), "check_weather_duplicates")
